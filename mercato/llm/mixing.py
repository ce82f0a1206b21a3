"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words. Every document of a source is expected
to appear target / size times. These expectations are summed in order of document
length from one random offset, and a document is taken once for every whole number
its step crosses. So counts are exact to one, and long and short documents are
taken in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.ordering import numbered, stored
from mercato.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, each source's share of all words.

    Weights go round the sources in code-point order, null last. A target stops at
    ``most`` times its source's size; the rest is shared by weight among the others.
    In order of size / weight, the stopped sources come first: a source is stopped if
    what those before it leave, shared by weight, would exceed its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    s = sizes.withColumn("_weight", weight.cast("double")).withColumn("_limit", F.col("source_size") * float(most))
    rising = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    s = s.withColumn("_level", left / F.sum("_weight").over(onwards))
    free = F.col("_level") * F.col("_weight") <= F.col("_limit")
    level = F.min_by("_level", F.when(free, F.col("_limit") / F.col("_weight"))).over(everything)
    return s.select("source", "source_size",
                    F.least(F.col("_limit"), F.coalesce(level, F.lit(0.0)) * F.col("_weight")).alias("target"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (with source and size) plus source_size, target and ``copies``, how often the mix takes each row.

    A null source is a source of its own. Empty documents have size 0 and are taken
    like others; a source of nothing but such has no target and gives none. Equal rows are
    sampled one by one. The same rows and seed give the same mix. Columns named
    source_size, target or copies are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    rows = numbered(docs, [F.col("size"), F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])],
                    "_number", "source")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stored(targets.withColumnRenamed("source", "_source"), "targets")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), F.lit(1 << 30)) / float(1 << 30)
    each = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    crossed = F.floor((F.col("_number") + 1) * each + offset) - F.floor(F.col("_number") * each + offset)
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select(*docs.columns, "source_size", "target", crossed.alias("copies")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of the sources weighted 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed(docs).select("doc_id", "size", "source_size", "target",
                              (F.col("size") * F.col("copies")).alias("taken"))
