"""Keyed merges of change logs: first write wins, and partial upsert.

Callers project the columns they need first: fields packed into the
aggregated struct are not pruned by the optimizer, so the projection is what
keeps the scan narrow.

Both reductions are one aggregate per key using ``min_by`` / ``max_by``
over the arrival order, so Spark combines each key map-side before the
shuffle. A key holding a third of all messages still costs one small partial
row per task instead of one giant group in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.model import ARRIVAL


def order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def without_copies(df: DataFrame, key: Sequence[str], checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per ``key``, of which ``df`` holds equal copies.

    Only the keys are counted across tasks, and only rows that have copies are brought together.
    ``checkpoint`` writes a frame and reads it back.
    """
    copied = checkpoint(df.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1").select(*key))
    if copied.isEmpty():
        return df
    single = df.join(copied, list(key), "left_anti")
    return single.unionByName(df.join(copied, list(key), "left_semi").dropDuplicates(list(key)))


def first_arrivals(df: DataFrame, key: str, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Per non-null ``key``, its first row in ``order``; columns keep their positions."""
    rest = [c for c in df.columns if c != key]
    keyed = df.where(F.col(key).isNotNull()).groupBy(key)
    if not rest:
        return df.where(F.col(key).isNotNull()).select(key).distinct()
    return (keyed.agg(F.min_by(F.struct(*rest), order_struct(order)).alias("_first"))
                 .select(*[F.col(key) if c == key else F.col(f"_first.{c}") for c in df.columns]))


def current_rows(df: DataFrame, key: str, mutable: Sequence[str],
                 order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Partial upsert in arrival order.

    Per non-null ``key``: the ``mutable`` columns come from the last arrival,
    NULLs included; every other column from the first. Columns keep their
    positions, and the arrival columns describe the first arrival.
    """
    mutable = [c for c in mutable if c in df.columns]
    fixed = [c for c in df.columns if c != key and c not in mutable]
    seq = order_struct(order)
    aggs = []
    if fixed:
        aggs.append(F.min_by(F.struct(*fixed), seq).alias("_first"))
    if mutable:
        aggs.append(F.max_by(F.struct(*mutable), seq).alias("_last"))
    reduced = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return reduced.select(*[
        F.col(key) if c == key else F.col(f"_last.{c}") if c in mutable else F.col(f"_first.{c}")
        for c in df.columns
    ])


def insert_if_absent(current: DataFrame, incoming: DataFrame, key: str,
                     order: Sequence[str] = ARRIVAL) -> DataFrame:
    """First write wins for good: ``current`` unchanged, plus the first incoming
    row of every key ``current`` lacks."""
    fresh = first_arrivals(incoming, key, order).join(current.select(key), key, "left_anti")
    return current.unionByName(fresh.select(*current.columns))


def upsert_columns(current: DataFrame, incoming: DataFrame, key: str, mutable: Sequence[str],
                   order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Merge ``incoming`` into ``current``: stored rows sort before incoming ones
    (``order`` breaks ties within each side), then :func:`current_rows`."""
    cols = current.columns
    both = (current.select(*cols).withColumn("_side", F.lit(0))
            .unionByName(incoming.select(*cols).withColumn("_side", F.lit(1))))
    merged = current_rows(both, key, mutable, ("_side", *order))
    return merged.select(*cols)
