"""The stored shop tables as the topic captures imply them.

A capture holds every message as delivered, repeats included. The stored
table is the first arrival per key (insert-if-absent topics) or the partial
upsert per key (carts and orders). These are the inputs of every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import lower_ids
from mercato.model import ARRIVAL, CARTS, CART_ITEMS, ORDERS, ORDER_ITEMS, PRODUCT_VIEWS, SESSIONS, TableSpec
from mercato.operators.merge import current_rows, first_arrivals


def _table_columns(spec: TableSpec, df: DataFrame) -> list[str]:
    return [c for c in spec.column_names if c in df.columns]


def _project(capture: DataFrame, spec: TableSpec, columns) -> DataFrame:
    """Key, the requested table columns (all by default) and the arrival order."""
    wanted = _table_columns(spec, capture) if columns is None else [c for c in columns if c != spec.key]
    cols = [spec.key, *[c for c in wanted if c != spec.key]]
    return capture.select(*cols, *ARRIVAL)


def stored(capture: DataFrame, spec: TableSpec, lower: bool = False, columns=None) -> DataFrame:
    """First arrival per non-null key, with the table's columns as captured.

    ``columns`` narrows the result (and the scan) to the columns a job reads.
    """
    df = _project(capture, spec, columns)
    df = lower_ids(df, spec.id_columns) if lower else df
    out = first_arrivals(df, spec.key)
    return out.drop(*ARRIVAL)


def current(capture: DataFrame, spec: TableSpec, lower: bool = False, columns=None) -> DataFrame:
    """Partial upsert per non-null key: mutable columns from the last arrival."""
    df = _project(capture, spec, columns)
    df = lower_ids(df, spec.id_columns) if lower else df
    return current_rows(df, spec.key, spec.mutable).drop(*ARRIVAL)


def stored_order_items(capture: DataFrame, lower: bool = False, columns=None) -> DataFrame:
    return stored(capture, ORDER_ITEMS, lower, columns)


def stored_cart_items(capture: DataFrame, lower: bool = False, columns=None) -> DataFrame:
    """Cart items keep the captured text price; reports never read it."""
    return stored(capture, CART_ITEMS, lower, columns)


def stored_views(capture: DataFrame, lower: bool = False, columns=None) -> DataFrame:
    return stored(capture, PRODUCT_VIEWS, lower, columns)


def stored_sessions(capture: DataFrame, lower: bool = False, columns=None) -> DataFrame:
    return stored(capture, SESSIONS, lower, columns)


def current_orders(capture: DataFrame, lower: bool = False, columns=None) -> DataFrame:
    return current(capture, ORDERS, lower, columns)


def current_carts(capture: DataFrame, lower: bool = False, columns=None) -> DataFrame:
    return current(capture, CARTS, lower, columns)


def in_window(df: DataFrame, ts_col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts_col < end``; an open bound keeps everything on that side."""
    if start is not None:
        df = df.where(F.col(ts_col) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col(ts_col) < F.lit(end).cast("timestamp_ntz"))
    return df


#: The white space that status texts are trimmed of, in DuckDB.
WHITE_SPACE_SQL = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"


# DuckDB text of the same reductions, used as common table expressions by the
# reference SQL of the reports.
def stored_sql(table: str, key: str, lower: tuple[str, ...] = ()) -> str:
    src = (f"(SELECT * REPLACE ({', '.join(f'lower({c}) AS {c}' for c in lower)}) FROM {table})"
           if lower else table)
    return (f"SELECT * FROM {src} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY received_at, topic_partition, topic_offset) = 1")


def current_sql(table: str, key: str, mutable: tuple[str, ...], lower: tuple[str, ...] = ()) -> str:
    src = (f"(SELECT * REPLACE ({', '.join(f'lower({c}) AS {c}' for c in lower)}) FROM {table})"
           if lower else table)
    lasts = ", ".join(
        f"last_value({m}) OVER (PARTITION BY {key} ORDER BY received_at, topic_partition, topic_offset "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {m}" for m in mutable)
    return (f"SELECT * REPLACE ({lasts}) FROM {src} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY received_at, topic_partition, topic_offset) = 1")


ORDER_IDS = ("order_id", "user_id", "cart_id", "billing_address_id", "shipping_address_id")
ORDER_MUTABLE = ("status", "total_amount", "tax_amount", "updated_at")
CART_IDS = ("cart_id", "user_id", "session_id")
CART_MUTABLE = ("status", "updated_at")


_ORDER_COLUMNS = ("order_id, user_id, cart_id, status, total_amount, tax_amount, shipping_amount, discount_amount, "
                  "payment_method, delivery_method, billing_address_id, shipping_address_id, created_at, updated_at")
_SESSION_COLUMNS = ("session_id, user_id, timestamp_start, timestamp_end, device_type, os_info, browser_info, "
                    "ip_address, referral_source, utm_source, utm_medium, utm_campaign, created_at")

CURRENT_ORDERS_SQL = f"SELECT {_ORDER_COLUMNS} FROM ({current_sql('order_events', 'order_id', ORDER_MUTABLE)})"

CURRENT_CARTS_SQL = ("SELECT cart_id, user_id, session_id, status, created_at, updated_at "
                     f"FROM ({current_sql('cart_events', 'cart_id', CART_MUTABLE)})")

# Merging any later batch into the earlier stored sessions equals the first
# arrival per key over the whole capture.
INSERT_NEW_SESSIONS_SQL = f"SELECT {_SESSION_COLUMNS} FROM ({stored_sql('sessions', 'session_id')})"

EXPORT_ORDERS_BY_MONTH_SQL = (
    "SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, "
    f"count(*) AS orders FROM ({current_sql('order_events', 'order_id', ORDER_MUTABLE)}) GROUP BY ALL")
