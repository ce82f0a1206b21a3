"""Batch access to named tables held as Parquet or behind JDBC.

A *source* is either a folder holding one ``<table>.parquet`` entry per table,
or a :class:`JdbcSource`. Both give the same ``DataFrame`` for a table name, so
every job runs unchanged against files or a database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcSource:
    """A database reachable over JDBC.

    ``partitions`` maps a table to ``(column, lower, upper, num_partitions)`` for
    a parallel range scan; ``predicates`` maps a table to a list of WHERE
    clauses, one partition each. A table with neither is read by one task.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)
    predicates: dict[str, list[str]] = field(default_factory=dict)
    fetch_size: int = 10_000
    batch_size: int = 1_000


Source = "str | JdbcSource"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Full scan of one table; filters and projections applied later reach the scan."""
    if isinstance(source, JdbcSource):
        props = {"fetchsize": str(source.fetch_size), "preferTimestampNTZ": "true", **source.properties}
        if table in source.partitions:
            col, lo, hi, n = source.partitions[table]
            return spark.read.jdbc(source.url, table, column=col, lowerBound=lo, upperBound=hi,
                                   numPartitions=n, properties=props)
        if table in source.predicates:
            return spark.read.jdbc(source.url, table, predicates=source.predicates[table], properties=props)
        return spark.read.jdbc(source.url, table, properties=props)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(source, table))


def table_exists(spark: SparkSession, source, table: str) -> bool:
    if isinstance(source, JdbcSource):
        try:
            spark.read.jdbc(source.url, f"(SELECT * FROM {table} WHERE 1 = 0) probe",
                            properties=source.properties).schema
            return True
        except Exception:
            return False
    return path_exists(spark, table_path(source, table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system, so any URI scheme works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (callers pass only their own scratch paths)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def list_tables(spark: SparkSession, source) -> list[str]:
    """Names of the tables a Parquet folder holds, sorted."""
    if isinstance(source, JdbcSource):
        raise NotImplementedError("list JDBC tables through the database catalogue")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))
