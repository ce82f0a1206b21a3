"""Captures are read whole, whether a table is one file or a folder of part files."""

from pyspark.sql.types import StructType

from mercato.sources import sinks


def test_copying_no_table_gives_no_rows(spark, scratch):
    assert sinks.copy_tables(spark, scratch, scratch, "nothing", tables=["users"]).count() == 0
