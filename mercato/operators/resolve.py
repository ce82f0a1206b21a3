"""Keyed admission of a batch, equal to applying its rows one at a time.

Row by row, in arrival order, a table with a primary key ``k`` and another
unique key ``u`` treats a row so:

* ``k`` already stored: the row is ignored (first write wins) or, for a
  table with mutable columns, applied as an update;
* otherwise, if its references fail, it is rejected;
* otherwise, if ``u`` (all parts set) is already held, it is rejected;
* otherwise it is inserted, and ``k`` and ``u`` become held.

Most keys come once and share their unique values with no other key. Counting their hashes shows that, and their
rows are inserted without being looked up. A key that only shares a hash is looked up too, with the same outcome. For a key that comes again, the first row with
valid references is inserted, which one aggregate per key finds; its row
number then marks the row itself, so a key with a third of all rows never
gathers them in one task. The few keys that compete for a value are settled in rounds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, IGNORED, REJECTED = "insert", "update", "ignored", "rejected"


def resolve_keys(rows: DataFrame, held_keys: DataFrame | None, held_unique: DataFrame | None, *, updatable: bool,
                 unique_label: str, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label the rows that are not plainly inserted ``update``, ``ignored`` or ``rejected``; all others are inserts.

    ``rows`` needs ``_row`` (unique id), ``_k``, ``_u`` (NULL when the unique
    key has a NULL part or the table has none), ``_seq`` (orderable, unique)
    and ``_refs_ok`` (references hold; only consulted for inserts).
    ``held_keys`` (``_k``) and ``held_unique`` (``_u``) hold stored state, if there is any.
    ``checkpoint`` writes a frame and reads it back.
    Returns ``_row, _outcome, _reason``; the reason ``ref`` stands for failed references.
    """
    kept = UPDATE if updatable else IGNORED
    if held_keys is not None:
        held_keys = checkpoint(rows.select("_k").distinct().join(held_keys, "_k", "left_semi"))
    decided = []
    if unique_label:
        fresh = rows if held_keys is None else rows.join(held_keys, "_k", "left_anti")
        claims = fresh.where(F.col("_refs_ok") & F.col("_u").isNotNull()).select("_k", "_u")
        claims = claims.withColumn("_hash", F.xxhash64("_u"))
        shared = _repeated(claims, "_hash")
        if held_unique is not None:
            held_unique = checkpoint(claims.select("_u").distinct().join(held_unique, "_u", "left_semi"))
            shared = shared.union(held_unique.select(F.xxhash64("_u"))).distinct()
        claims = claims.join(checkpoint(shared), "_hash", "left_semi")
        disputed = claims.groupBy("_u").agg(F.min("_k").alias("a"), F.max("_k").alias("b")).where("a != b").select("_u")
        if held_unique is not None:
            disputed = disputed.union(held_unique).distinct()
        competing = checkpoint(claims.join(disputed, "_u", "left_semi").select("_k").distinct())
        if not competing.isEmpty():
            settled = _rounds(rows.join(competing, "_k", "left_semi"), held_unique, kept, unique_label, checkpoint)
            decided.append(settled.where(F.col("_outcome") != INSERT))
            rows = rows.join(competing, "_k", "left_anti")
    rows = rows.withColumn("_hash", F.xxhash64("_k"))
    several = _repeated(rows, "_hash")
    several = checkpoint(several if held_keys is None else several.union(held_keys.select(F.xxhash64("_k"))).distinct())
    lone = rows.where(~F.col("_refs_ok")).join(several, "_hash", "left_anti")
    decided.append(lone.select("_row", F.lit(REJECTED if updatable else kept).alias("_outcome"),
                               F.lit("ref" if updatable else None).cast("string").alias("_reason")))
    rows = rows.join(several, "_hash", "left_semi")
    fresh = rows if held_keys is None else rows.join(held_keys, "_k", "left_anti")
    first = (fresh.where("_refs_ok").groupBy("_k")
             .agg(F.min_by("_row", "_seq").alias("_row"), F.min("_seq").alias("_first")))
    marks = first.select("_row", F.lit(INSERT).alias("_mark"))
    if updatable:
        # Before a key's first row with valid references, rows without are turned away.
        early = fresh.where(~F.col("_refs_ok")).join(first.select("_k", "_first"), "_k", "left")
        early = early.where(F.col("_first").isNull() | (F.col("_seq") < F.col("_first")))
        marks = marks.union(early.select("_row", F.lit(REJECTED)))
    outcome = F.coalesce("_mark", F.lit(kept))
    decided.append(rows.select("_row").join(marks, "_row", "left").select(
        "_row", outcome.alias("_outcome"), F.when(outcome == REJECTED, "ref").alias("_reason")).where(F.col("_outcome") != INSERT))
    return reduce(DataFrame.union, decided)


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """The values that ``column`` holds in several rows."""
    return rows.groupBy(column).agg(F.count("*").alias("_n")).where("_n > 1").select(column)


def _rounds(rows: DataFrame, held_u: DataFrame | None, kept: str, unique_label: str,
            checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The outcomes of keys that compete for unique values; none of the keys is stored yet.

    A key's candidate is its first open row with valid references. It is decided once no earlier open row claims the same
    value: it is rejected if the value is held, and inserted otherwise. The earliest open row can always be decided,
    so the rounds end.
    """
    held = rows.select("_u").limit(0) if held_u is None else held_u.select("_u")
    open_rows, decided = checkpoint(rows.select("_row", "_k", "_u", "_seq", "_refs_ok")), []
    while not open_rows.isEmpty():
        first_k = open_rows.where("_refs_ok").groupBy("_k").agg(F.min("_seq").alias("_fk"))
        first_u = open_rows.where(F.col("_refs_ok") & F.col("_u").isNotNull()).groupBy("_u").agg(F.min("_seq").alias("_fu"))
        marked = (open_rows.join(first_k, "_k", "left").join(first_u, "_u", "left")
                  .join(held.distinct().withColumn("_held", F.lit(True)), "_u", "left"))
        taken = F.col("_held").isNotNull()
        decides = (F.col("_seq") == F.col("_fk")) & (F.col("_u").isNull() | taken | (F.col("_seq") == F.col("_fu")))
        early = ~F.col("_refs_ok") & (F.col("_fk").isNull() | (F.col("_seq") < F.col("_fk")))
        marked = checkpoint(marked.select(
            "_row", "_k", "_u", "_seq", "_refs_ok",
            F.when(early | (decides & taken), REJECTED).when(decides, INSERT).alias("_outcome"),
            F.when(early, "ref").when(decides & taken, f"unique:{unique_label}").alias("_reason")))
        inserted = marked.where(F.col("_outcome") == INSERT)
        held = held.union(inserted.where(F.col("_u").isNotNull()).select("_u"))
        # The other rows of a key just inserted come later, so they are settled too.
        rest = marked.where(F.col("_outcome").isNull()).join(inserted.select("_k", F.lit(True).alias("_in")), "_k", "left")
        decided += [marked.where(F.col("_outcome").isNotNull()).select("_row", "_outcome", "_reason"),
                    rest.where("_in").select("_row", F.lit(kept).alias("_outcome"), F.lit(None).cast("string").alias("_reason"))]
        open_rows = checkpoint(rest.where(F.col("_in").isNull()).drop("_in", "_outcome", "_reason"))
    out = decided[0]
    for more in decided[1:]:
        out = out.union(more)
    return out
