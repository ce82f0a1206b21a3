"""A reproducible shuffle of a corpus into shards by a permutation of row numbers.

Every row gets a global number in a fixed order. A Feistel network permutes the
numbers, so a row's place in the shuffled corpus, and with it its shard and its
slot in the shard, can be computed from its number alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ordering import column_hash, numbered
from mercato.sources.tables import read_table

ROUNDS = 6
SHARDS = 40


def _sides(n: int) -> tuple[int, int]:
    """Two near-equal factors whose product is at least ``n`` and exceeds it as little as can be found."""
    low = isqrt(max(n - 1, 0)) + 1
    a = min(range(low, min(2 * low, low + 100_000) + 1), key=lambda x: -(-n // x) * x)
    return a, -(-n // a)


def permuted(df: DataFrame, number: str, n: int, seed: int = 0) -> DataFrame:
    """``df`` with ``number`` (0 to n-1) replaced by its image under a permutation of 0 to n-1.

    The network permutes a rectangle of a little more than ``n`` cells. A number
    that lands outside 0 to n-1 is permuted again until it falls inside, which takes at
    most one more step than there are surplus cells.
    """
    a, b = _sides(n)
    for step in range(a * b - n + 1):
        outside = F.col(number) >= n if step else F.lit(True)
        df = df.withColumns({"_row": F.expr(f"`{number}` div {b}"), "_column": F.col(number) % b})
        for r in range(ROUNDS):
            side, other, size = ("_row", "_column", a) if r % 2 == 0 else ("_column", "_row", b)
            turn = F.pmod(F.xxhash64(F.lit(seed), F.lit(r), F.col(other)), F.lit(size))
            df = df.withColumn(side, (F.col(side) + turn) % size)
        df = df.withColumn(number, F.when(outside, F.col("_row") * b + F.col("_column")).otherwise(F.col(number)))
    return df.drop("_row", "_column")


def shuffled_shards(df: DataFrame, shards: int, seed: int = 0, by: list[Column] | None = None) -> DataFrame:
    """``df`` with ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    The shards' row counts differ by one at most. ``by`` is the order of the row
    numbers, by default doc_id and then a hash of all columns; the result depends on
    the rows, the seed and the number of shards, not on how the rows are partitioned.
    Nulls are values like any other; equal rows each get a place of their own; an
    empty table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    rows = numbered(df, by or [F.col("doc_id"), column_hash(df)], "_number")
    placed = permuted(rows, "_number", max(rows.count(), 1), seed)
    return placed.select(*df.columns, (F.col("_number") % shards).cast("int").alias("shard"),
                         F.expr(f"_number div {shards}").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a shuffled corpus of 40 shards with equal row counts."""
    text = F.col("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shuffled_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
