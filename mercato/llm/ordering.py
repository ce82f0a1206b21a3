"""Written intermediate results, and global row numbers without a global window."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import work_folder
from mercato.sources.tables import remove_folder

_WITHIN = (1 << 33) - 1
#: Folders of intermediate results that this process wrote, oldest first.
_written: list[str] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage in a way that survives lost executors, and gives later
    joins a plain scan, whose hot keys adaptive execution can split.
    """
    folder = work_folder(df.sparkSession, purpose)
    _written.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_folders(folders: list[str]) -> Iterator[None]:
    """Adds to ``folders`` what :func:`stored` writes meanwhile, for :func:`discard`."""
    start = len(_written)
    yield
    folders += _written[start:]


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete intermediate results that no frame reads any more."""
    while folders:
        remove_folder(spark, folders.pop())


def column_hash(df: DataFrame) -> Column:
    """A hash of all of a row's columns; rows that are equal share it."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def numbered(df: DataFrame, by: list[Column], number: str, group: str | None = None) -> DataFrame:
    """``df`` with a gapless row number from 0 in the order ``by``, within ``group`` if given.

    Rows are sorted by range partitions and written; each partition's number of
    rows then gives the first number of the next. No task sees more than one
    range, whatever the size of a group. Rows equal in ``by`` are numbered in
    any order, so ``by`` should tell different rows apart. ``number`` must not
    be a column of ``df``.
    """
    keys = [F.col(group)] if group else []
    place = f"{number}_place"
    rows = stored(
        df.repartitionByRange(*keys, *by).sortWithinPartitions(*keys, *by)
        .withColumn(place, F.monotonically_increasing_id()), "numbered")
    range_no, at = F.shiftright(place, 33), F.col(place).bitwiseAND(_WITHIN)
    sizes = rows.groupBy(*keys, range_no.alias("_range")).agg(F.count("*").alias("_n"), F.min(at).alias("_from"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[k.alias("_group") for k in keys], "_range",
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).alias("_shift"))
    if group:
        starts = stored(starts, "starts")  # with a known size, so that a few starts don't make Spark move all rows
        match = range_no.eqNullSafe(F.col("_range")) & F.col(group).eqNullSafe(F.col("_group"))
    else:
        starts, match = F.broadcast(starts), range_no == F.col("_range")  # one row per partition
    return rows.join(starts, match).withColumn(number, at + F.col("_shift")).select(*df.columns, number)


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)
