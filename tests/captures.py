"""Write small capture files for streaming tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T


def arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DecimalType):
        return pa.decimal128(dt.precision, dt.scale)
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return pa.timestamp("us")
    raise TypeError(dt)


def write_rows(path: str, rows: list[dict], schema: T.StructType) -> None:
    """One Parquet file holding ``rows`` (missing keys are NULL) with ``schema``."""
    arrow = pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in schema.fields])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    pq.write_table(pa.table(cols, schema=arrow), path)


def uid(n: int, prefix: str = "0") -> str:
    """A well-formed made-up id."""
    return f"{prefix * 8}-0000-4000-8000-{n:012d}"
