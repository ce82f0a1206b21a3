"""Set-based data-quality checks standing in for the database's constraints.

Row checks add reasons to an array column, so one pass flags every problem of
a row; :func:`quarantine` then splits accepted from rejected rows. Reasons read
``<check>:<column>``: ``null``, ``id`` (not 8-4-4-4-12 hex after lower-casing),
``width`` (too many characters), ``ip``, ``price`` (text price not a plain
decimal), ``json``, ``overflow``, ``ref`` (unknown parent) and ``unique``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import is_ip, is_uuid, too_long, trimmed
from mercato.model import TableSpec

REASONS = "_reasons"

# A text price: optional sign, at most 8 integer digits, optional fraction.
PRICE_PATTERN = r"^[+-]?[0-9]{1,8}(\.[0-9]+)?$|^[+-]?\.[0-9]+$"


def add_reasons(df: DataFrame, reasons: Sequence[Column]) -> DataFrame:
    """Add the non-null entries of ``reasons`` to the row's reason list (no repeats)."""
    new = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    if REASONS in df.columns:
        return df.withColumn(REASONS, F.array_distinct(F.concat(F.col(REASONS), new)))
    return df.withColumn(REASONS, new)


def _reason(cond: Column, text: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(text))


def type_reasons(df: DataFrame, spec: TableSpec, key_required: bool = True) -> list[Column]:
    """Malformed ids, IP addresses and JSON, over-long text and out-of-range decimals."""
    out = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        col = F.col(c.name)
        if c.dtype == "id":
            if c.name == spec.key and key_required:
                out.append(_reason(col.isNull(), f"null:{c.name}"))
            out.append(_reason(col.isNotNull() & ~is_uuid(col), f"id:{c.name}"))
        elif c.dtype == "ip":
            out.append(_reason(col.isNotNull() & ~is_ip(col), f"ip:{c.name}"))
        elif c.dtype == "json":
            out.append(_reason(col.isNotNull() & F.try_parse_json(col).isNull(), f"json:{c.name}"))
        elif c.dtype == "money" and dict(df.dtypes)[c.name] != "string":
            out.append(_reason(col.isNotNull() & col.try_cast("decimal(10,2)").isNull(), f"overflow:{c.name}"))
        if c.width is not None:
            out.append(_reason(col.isNotNull() & too_long(col, c.width), f"width:{c.name}"))
    return out


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    return add_reasons(df, type_reasons(df, spec))


def not_null_reasons(spec: TableSpec, strict: bool = False, columns: Sequence[str] | None = None) -> list[Column]:
    cols = list(columns) if columns is not None else [spec.key, *(spec.strict if strict else ())]
    seen = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return [_reason(F.col(c).isNull(), f"null:{c}") for c in seen]


def check_not_null(df: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """Null primary keys, and with ``strict`` the stricter not-null profile."""
    required = [spec.key, *[c for c in ("email", "password_hash") if c in spec.strict]]
    if strict:
        required += list(spec.strict)
    return add_reasons(df, not_null_reasons(spec, columns=[c for c in required if c in df.columns]))


def parse_price(text: Column) -> tuple[Column, Column]:
    """(decimal(10,2) value rounded half up, True when the trimmed text is a plain decimal)."""
    t = trimmed(text)
    ok = t.rlike(PRICE_PATTERN)
    # The third fraction digit decides; more would be rounded twice.
    value = F.when(ok, F.round(F.regexp_extract(t, r"^[^.]*(\.[0-9]{0,3})?", 0).try_cast("decimal(12,3)"), 2).try_cast("decimal(10,2)"))
    return value, ok & value.isNotNull()


def apply_defaults(df: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Fill columns ``df`` omits with the table defaults: one ``now`` for every
    omitted timestamp, ``true`` for omitted flags. Present columns, explicit
    nulls included, are left alone; the result has the table's columns in order."""
    stamp = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    fills = {}
    for c in spec.columns:
        if c.name in df.columns:
            continue
        d = spec.defaults.get(c.name)
        if d == "now":
            fills[c.name] = stamp
        elif d == "true":
            fills[c.name] = F.lit(True)
        else:
            fills[c.name] = F.lit(None).cast(spec.spark_type(c.name))
    return df.withColumns(fills).select(*spec.column_names) if fills else df.select(*spec.column_names)


def reference_flags(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``_ref_<col>`` = False for a set value found in no parent key.

    ``parents`` maps a child column to a one-column frame of parent keys. The
    parent keys are first cut to the values the child rows mention (a semi-join
    against the child's distinct values) and de-duplicated, so a small batch
    never joins a parent table's whole key set and each parent appears once.
    """
    out = df
    for col, keys in parents.items():
        mentioned = df.where(F.col(col).isNotNull()).select(F.col(col).alias(f"_pk_{col}")).distinct()
        k = (keys.select(F.col(keys.columns[0]).alias(f"_pk_{col}")).where(F.col(f"_pk_{col}").isNotNull())
             .join(mentioned, f"_pk_{col}", "left_semi").distinct())
        out = (out.join(k, out[col] == k[f"_pk_{col}"], "left")
               .withColumn(f"_ref_{col}", F.col(col).isNull() | F.col(f"_pk_{col}").isNotNull())
               .drop(f"_pk_{col}"))
    return out


def check_references(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Flag orphans: a set reference matching no parent key. NULL passes."""
    flagged = reference_flags(df, parents)
    reasons = [_reason(~F.col(f"_ref_{c}"), f"ref:{c}") for c in parents]
    return add_reasons(flagged, reasons).drop(*[f"_ref_{c}" for c in parents])


def orphan_counts(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Number of child rows whose set ``column`` matches no parent key (one row)."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(column)).distinct()
    return refs.join(keys, column, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def check_unique(df: DataFrame, cols: Sequence[str], order: Sequence[str], current: DataFrame | None = None,
                 label: str | None = None) -> DataFrame:
    """Flag every row but the first per value of ``cols`` (in ``order``), and any
    row whose value is already in ``current``. A value with a NULL never collides."""
    name = label or ",".join(cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    seq = F.struct(*[F.col(c) for c in order])
    firsts = df.where(~any_null).groupBy(*cols).agg(F.min(seq).alias("_first_seq"))
    out = df.join(firsts, list(cols), "left")
    dup = out["_first_seq"].isNotNull() & (seq != out["_first_seq"])
    if current is not None:
        held = current.select(*cols).dropna().distinct().withColumn("_held", F.lit(True))
        out = out.join(held, list(cols), "left")
        dup = dup | F.col("_held").isNotNull()
    out = add_reasons(out, [_reason(dup, f"unique:{name}")])
    return out.drop("_first_seq", *(["_held"] if current is not None else []))


def duplicate_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows beyond the first per value of ``cols``; a value with a NULL never collides (one row)."""
    filled = df.select(*cols).dropna()
    per = filled.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by their reason list: (accepted, rejected with ``reasons``)."""
    ok = F.size(F.col(REASONS)) == 0
    accepted = checked.where(ok).drop(REASONS)
    rejected = checked.where(~ok).withColumnRenamed(REASONS, "reasons")
    return accepted, rejected
