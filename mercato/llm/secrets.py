"""Secret scans that link the parts of multipart credentials.

Some secrets can be told by their own form: assignments to names such as
``password``, access identifiers, long hex digests. Others, such as a bare
40-character key or a service address, look like ordinary text. These weak
candidates are reported only if a part that completes them starts within ``SCOPE``
characters: an access identifier for a key; an identifier or an assigned secret
for an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ordering import stored
from mercato.sources.tables import read_table

#: Patterns of the kinds that stand alone, in the order in which equal starts are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Patterns of the parts that count only near an access identifier.
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"
KINDS = ("assign", "access", "hex", "key", "endpoint")
#: What completes a weak candidate, by kind.
COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign")}
SCOPE = 400


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, rank of the kind, end, match).

    Starts and ends count code points. They follow from the lengths of the matches and
    of the pieces between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>").alias("all"))

    def step(seen: Column, part: Column) -> Column:
        begin = seen["end"] + F.char_length(part["gap"])
        end = begin + F.char_length(part["match"])
        here = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        part["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(seen["all"], F.array(here)).alias("all"))

    # Most texts have no match, and needn't be split.
    return F.when(F.size(found) == 0, start["all"]).otherwise(
        F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), start, step)["all"])


def _listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(name, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def linked(parts: DataFrame, key: list[str], scope: int = SCOPE) -> DataFrame:
    """The weak candidates of ``parts`` that have a complement in scope, as one array ``linked`` per ``key``.

    An interval join in steps of ``scope``: of the completing parts that start in a step,
    only the first and the last are kept, which decide for every candidate in this
    step and the two beside it. So a text full of parts gives no pairs of parts.
    """
    step = lambda c: F.floor(F.col(c) / scope)
    needs = F.create_map(*[x for kind, by in COMPLEMENTS.items() for x in (
        F.lit(KINDS.index(kind)), F.array(*[F.lit(KINDS.index(k)) for k in by]))])
    spans = parts.select(*key, F.explode(F.concat(*KINDS)).alias("s")).select(*key, "s.*").distinct()
    anchors = (spans.where(F.col("kind").isin([KINDS.index(k) for by in COMPLEMENTS.values() for k in by]))
               .groupBy(*[F.col(k).alias(f"_{k}") for k in key], F.col("kind").alias("_kind"), step("start").alias("_step"))
               .agg(F.min("start").alias("_first"), F.max("start").alias("_last")))
    weak = (spans.where(F.col("kind").isin([KINDS.index(k) for k in COMPLEMENTS]))
            .withColumn("need", F.explode(needs[F.col("kind")]))
            .withColumn("step", F.explode(F.array(*[step("start") + d for d in (-1, 0, 1)]))))
    same = (F.col("need") == F.col("_kind")) & (F.col("step") == F.col("_step"))
    for k in key:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    near = (F.col("_first") <= F.col("start") + scope) & (F.col("_last") >= F.col("start") - scope)
    return (weak.join(anchors, same & near, "left_semi")
            .groupBy(*[F.col(k).alias(f"_{k}") for k in key])
            .agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked")))


def scanned(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets of every whole text: doc_id, an array of (start, kind, end) for each kind that stands alone, and ``linked``.

    A null text counts as empty and has no secrets; a text is scanned as a whole, however
    long; equal rows each keep their result; an empty table gives an empty one. Columns
    other than doc_id and text are left aside.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGN, 2)) >= ASSIGN_LEAST
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    parts = stored(docs.select("doc_id", F.xxhash64(text).alias("text_key"),
                               bare(F.filter(matches(text, ASSIGN, "assign"), long_enough)).alias("assign"),
                               *[bare(matches(text, p, k)).alias(k) for k, p in
                                 (("access", ACCESS), ("hex", HEX), ("key", KEY), ("endpoint", ENDPOINT))]), "secrets")
    key = ["doc_id", "text_key"]
    found = linked(parts, key, scope)
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    return parts.join(found, same, "left").select(
        "doc_id", "assign", "access", "hex",
        F.coalesce("linked", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("linked"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    base = F.concat("assign", "access", "hex")
    return scanned(read_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, "linked")).alias("spans"))
