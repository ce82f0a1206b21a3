"""Audits of stored tables against the constraints the shop database enforced.

Each audit returns one row per checked column, key or reference, zero counts
included, so a clean table reads as a column of zeros rather than no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import is_ip, is_uuid, too_long
from mercato.model import ORDERS, SESSIONS
from mercato.operators.quality import duplicate_rows, orphan_counts
from mercato.plans.snapshot import CART_IDS, CART_MUTABLE, ORDER_MUTABLE, current_sql, stored_sql


def _unpivot_counts(row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return row.unpivot([], list(names), name_col, value_col).select(
        name_col, F.col(value_col).cast("bigint").alias(value_col))


def audit_types(sessions: DataFrame) -> DataFrame:
    """Session messages with malformed ids or IP addresses or over-long text, per column."""
    distinct = sessions.dropDuplicates(["topic_partition", "topic_offset"])
    checks = {
        "session_id": F.col("session_id").isNotNull() & ~is_uuid("session_id"),
        "user_id": F.col("user_id").isNotNull() & ~is_uuid("user_id"),
        "ip_address": F.col("ip_address").isNotNull() & ~is_ip("ip_address"),
    }
    for col, width in SESSIONS.widths.items():
        checks[col] = F.col(col).isNotNull() & too_long(col, width)
    row = distinct.agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    return _unpivot_counts(row, list(checks), "column_name", "bad_messages")


def audit_not_null(orders: DataFrame, columns: Sequence[str] = ORDERS.strict) -> DataFrame:
    """Current orders with a NULL in each column of the strict profile."""
    row = orders.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(row, columns, "column_name", "null_rows")


def audit_unique_keys(keyed: Sequence[tuple[str, str, DataFrame, Sequence]]) -> DataFrame:
    """Rows beyond the first per value of each key; a key with a NULL never collides.

    ``keyed`` lists (table name, key label, frame, key columns or expressions).
    """
    parts = []
    for table, label, df, cols in keyed:
        exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
        names = [f"_k{i}" for i in range(len(exprs))]
        d = duplicate_rows(df.select(*[e.alias(n) for e, n in zip(exprs, names)]), names)
        parts.append(d.select(F.lit(table).alias("table_name"), F.lit(label).alias("key_columns"), "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_references(refs: Sequence[tuple[str, str, str, DataFrame, DataFrame]]) -> DataFrame:
    """Orphan child rows for each (child table, column, parent table, child frame, parent keys)."""
    parts = [orphan_counts(child, col, keys).select(
        F.lit(ct).alias("child_table"), F.lit(col).alias("child_column"), F.lit(pt).alias("parent_table"),
        "orphan_rows") for ct, col, pt, child, keys in refs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The foreign keys audited among the stored tables: (child, column, parent, parent key).
REFERENCES = (
    ("product_categories", "parent_category_id", "product_categories", "category_id"),
    ("products", "category_id", "product_categories", "category_id"),
    ("user_demographics", "user_id", "users", "user_id"),
    ("user_addresses", "user_id", "users", "user_id"),
    ("sessions", "user_id", "users", "user_id"),
    ("cart_events", "user_id", "users", "user_id"),
    ("order_events", "user_id", "users", "user_id"),
    ("product_views", "session_id", "sessions", "session_id"),
    ("cart_events", "session_id", "sessions", "session_id"),
    ("product_views", "product_id", "products", "product_id"),
    ("cart_items", "product_id", "products", "product_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("cart_items", "cart_id", "cart_events", "cart_id"),
    ("order_events", "cart_id", "cart_events", "cart_id"),
    ("order_events", "billing_address_id", "user_addresses", "address_id"),
    ("order_events", "shipping_address_id", "user_addresses", "address_id"),
    ("order_items", "order_id", "order_events", "order_id"),
)


def references_from(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str, DataFrame, DataFrame]]:
    """Pair each foreign key with its child frame and its parent's key column."""
    return [(child, col, parent, tables[child], tables[parent].select(key))
            for child, col, parent, key in REFERENCES]


# ---------------------------------------------------------------- reference SQL

AUDIT_NOT_NULL_SQL = f"""
WITH o AS ({current_sql("order_events", "order_id", ORDER_MUTABLE)})
SELECT * FROM (
  SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM o UNION ALL
  SELECT 'cart_id', count(*) FILTER (WHERE cart_id IS NULL) FROM o UNION ALL
  SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM o UNION ALL
  SELECT 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM o UNION ALL
  SELECT 'tax_amount', count(*) FILTER (WHERE tax_amount IS NULL) FROM o UNION ALL
  SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM o UNION ALL
  SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM o)
"""

_S = stored_sql("sessions", "session_id", ("session_id", "user_id"))
_PV = stored_sql("product_views", "view_id", ("view_id", "session_id", "product_id"))
_CI = stored_sql("cart_items", "cart_item_id", ("cart_item_id", "cart_id", "product_id"))
_OE = current_sql("order_events", "order_id", ORDER_MUTABLE,
                  ("order_id", "user_id", "cart_id", "billing_address_id", "shipping_address_id"))


def _dups(table: str, label: str, src: str, cols: str, nonnull: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{label}' AS key_columns, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM "
            f"(SELECT count(*) AS n FROM {src} WHERE {nonnull} GROUP BY {cols})")


AUDIT_UNIQUE_KEYS_SQL = " UNION ALL ".join([
    _dups("users", "email", "users", "email", "email IS NOT NULL"),
    _dups("users", "lower(trim(email))", "users", "lower(trim(email))", "email IS NOT NULL"),
    _dups("products", "sku", "products", "sku", "sku IS NOT NULL"),
    _dups("sessions", "user_id,timestamp_start", f"({_S})", "user_id, timestamp_start",
          "user_id IS NOT NULL AND timestamp_start IS NOT NULL"),
    _dups("product_views", "session_id,view_timestamp", f"({_PV})", "session_id, view_timestamp",
          "session_id IS NOT NULL AND view_timestamp IS NOT NULL"),
    _dups("cart_items", "cart_id,added_timestamp", f"({_CI})", "cart_id, added_timestamp",
          "cart_id IS NOT NULL AND added_timestamp IS NOT NULL"),
    _dups("order_events", "user_id,created_at", f"({_OE})", "user_id, created_at",
          "user_id IS NOT NULL AND created_at IS NOT NULL"),
])


def _lower_all(table: str, cols: Sequence[str]) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'lower({c}) AS {c}' for c in cols)}) FROM {table})"


_AUDIT_SOURCES = {
    "product_categories": _lower_all("product_categories", ("category_id", "parent_category_id")),
    "products": _lower_all("products", ("product_id", "category_id")),
    "users": _lower_all("users", ("user_id",)),
    "user_demographics": _lower_all("user_demographics", ("demographic_id", "user_id")),
    "user_addresses": _lower_all("user_addresses", ("address_id", "user_id")),
    "sessions": f"({_S})",
    "product_views": f"({_PV})",
    "cart_events": f"({current_sql('cart_events', 'cart_id', CART_MUTABLE, CART_IDS)})",
    "cart_items": f"({_CI})",
    "order_events": f"({_OE})",
    "order_items": f"({stored_sql('order_items', 'order_item_id', ('order_item_id', 'order_id', 'product_id'))})",
}

AUDIT_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows FROM {_AUDIT_SOURCES[c]} ch "
    f"WHERE ch.{col} IS NOT NULL AND ch.{col} NOT IN (SELECT {k} FROM {_AUDIT_SOURCES[p]} WHERE {k} IS NOT NULL)"
    for c, col, p, k in REFERENCES)
