"""Writers for reports, partitioned exports, table loads and catalogue copies.

A *target* is a folder of ``<table>.parquet`` directories or a
:class:`~mercato.sources.tables.JdbcSource`, the same as a source.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.model import TableSpec
from mercato.sources.tables import JdbcSource, list_tables, read_table, table_exists, table_path


def write_report(df: DataFrame, root: str, name: str) -> None:
    """Replace ``<root>/<name>`` with the frame as Parquet."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")


def write_table(df: DataFrame, target, table: str, mode: str = "overwrite", batch_size: int = 1000) -> None:
    if isinstance(target, JdbcSource):
        (df.write.mode(mode).option("batchsize", str(batch_size))
         .jdbc(target.url, table, properties=target.properties))
    else:
        df.write.mode(mode).parquet(table_path(target, table))


def append_table(df: DataFrame, target, table: str, batch_size: int = 1000) -> None:
    """Bulk append; over JDBC the rows go in batches of ``batch_size``."""
    write_table(df, target, table, "append", batch_size)


def ensure_table(spark: SparkSession, target, spec: TableSpec) -> bool:
    """Create the table empty with its declared columns if it is missing.

    An existing table is never touched, whatever its schema. True when created.
    """
    if table_exists(spark, target, spec.name):
        return False
    write_table(spark.createDataFrame([], spec.schema()), target, spec.name, "ignore")
    return True


def write_months(df: DataFrame, path: str, year: str = "year", month: str = "month") -> None:
    """Write ``df`` split into folders of its year and month columns, replacing only the months it holds.

    Spark joins a small month's rows into one file and splits a large month, whatever the number of tasks.
    """
    (df.hint("rebalance", year, month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(year, month).parquet(path))


def write_partitioned(df: DataFrame, path: str, ts_col: str) -> DataFrame:
    """Write ``df`` split into ``year=YYYY/month=M`` folders of ``ts_col`` (see :func:`write_months`).

    Rows with a null time go to the null partition. Returns the rows written per partition.
    """
    parts = df.withColumns({"year": F.year(ts_col), "month": F.month(ts_col)})
    held = parts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_months(held, path)
        counts = held.groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders")).collect()
    finally:
        held.unpersist()
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                           T.StructField("orders", T.LongType())])
    return df.sparkSession.createDataFrame([tuple(r) for r in counts], schema)


def like_to_regex(pattern: str) -> str:
    """SQL ``LIKE`` pattern (``%`` any run, ``_`` one character) as an anchored regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def copy_tables(spark: SparkSession, source, target, pattern: str = "%",
                tables: Iterable[str] | None = None) -> DataFrame:
    """Fully reload every source table matching ``pattern`` into ``target``.

    Rows are copied as they are, repeats included, with no change capture.
    Returns the exact row count of each copy, counted on the copy.
    """
    names = list(tables) if tables is not None else list_tables(spark, source)
    rx = re.compile(like_to_regex(pattern))
    chosen = [t for t in names if rx.match(t)]
    for t in chosen:
        write_table(read_table(spark, source, t), target, t, "overwrite")
    counts = [read_table(spark, target, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in chosen]
    out = spark.createDataFrame([], "table_name string, row_count bigint")
    for c in counts:
        out = out.unionByName(c)
    return out


def describe_tables(spark: SparkSession, source, tables: Iterable[str] | None = None) -> DataFrame:
    """Columns of every table with their 1-based position and Spark SQL type."""
    names = list(tables) if tables is not None else list_tables(spark, source)
    rows = []
    for t in names:
        for i, f in enumerate(read_table(spark, source, t).schema.fields, start=1):
            rows.append((t, f.name, i, f.dataType.simpleString()))
    schema = "table_name string, column_name string, ordinal int, data_type string"
    return spark.createDataFrame(rows, schema)


def ensure_tables(spark: SparkSession, target, specs: Iterable[TableSpec]) -> DataFrame:
    """Create every missing table; report whether each was created and its rows after."""
    created = {s.name: ensure_table(spark, target, s) for s in specs}
    counts = [read_table(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(flag).alias("created"), "row_count")
              for name, flag in created.items()]
    out = spark.createDataFrame([], "table_name string, created boolean, row_count bigint")
    for c in counts:
        out = out.unionByName(c)
    return out
