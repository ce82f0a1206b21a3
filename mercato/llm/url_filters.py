"""Captures judged by the entries of a blocklist that were active when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.ordering import stored


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or final dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and all domains above it, longest first."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """``entries`` (domain, dated, category) as (domain, category, since, until), until not included.

    An entry holds until the next one for its domain; one whose category is null takes the domain off the
    list. Of entries with the same date the largest category counts. Entries without domain or date are void.
    """
    dated = (entries.where("domain is not null and dated is not null")
             .groupBy(F.lower("domain").alias("domain"), F.col("dated").alias("since")).agg(F.max("category").alias("category")))
    until = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return dated.withColumn("until", until).where("category is not null").select("domain", "category", "since", "until")


def judged(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched) plus ``listed``, the domain that was on the list at that time, and ``category``.

    Of several active entries that of the longest domain counts. Captures without host or time are on no list;
    equal rows stay. Hosts are matched once per time of fetching, however many captures share them.
    Columns named listed or category are replaced.
    """
    captures = captures.drop("listed", "category").withColumn("_host", host(F.col("url")))
    spans = stored(intervals(entries), "intervals")
    asked = captures.where("_host is not null and fetched is not null").select("_host", "fetched").distinct()
    asked = asked.withColumn("domain", F.explode(domains(F.col("_host"))))
    active = (F.col("fetched") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))
    hits = (asked.join(spans, "domain").where(active).groupBy(F.col("_host").alias("_h"), F.col("fetched").alias("_f"))
            .agg(F.max(F.struct(F.length("domain"), "domain", "category")).alias("_hit")))
    hits = stored(hits, "listed")
    return (captures.join(hits, (F.col("_host") == F.col("_h")) & (F.col("fetched") == F.col("_f")), "left")
            .withColumns({"listed": F.col("_hit.domain"), "category": F.col("_hit.category")})
            .drop("_host", "_h", "_f", "_hit"))
