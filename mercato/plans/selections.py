"""Lookups that pick the inputs for new shop activity.

Pairings (cart x product, order x product, user x product) are paged in a
total order. A page never needs the full product of both sides: the first
``offset + limit`` pairs in (left key, right key) order only involve the first
``offset + limit`` keys of each side, and pair number ``i`` is left key
``i // n`` with right key ``i % n`` (``n`` right keys). So each side is cut to
a bounded top-k first and the page is built by equi-joins on those indexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.ids import lower_ids
from mercato.plans.snapshot import ORDER_IDS, ORDER_MUTABLE, current_sql, stored_sql


def active_users(users: DataFrame) -> DataFrame:
    return users.where(F.col("is_active") == F.lit(True)).select("user_id")


def active_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("is_active") == F.lit(True)).select("product_id")


def active_user_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions of active users, ended or not (ids compared in lower case)."""
    s = lower_ids(sessions, ["session_id", "user_id"])
    u = lower_ids(active_users(users), ["user_id"])
    return s.join(u, "user_id", "left_semi").select("session_id", "user_id")


def page(df: DataFrame, order_by: list[str], limit: int = 100, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``df`` in a total order."""
    return df.orderBy(*[F.col(c).asc() for c in order_by]).offset(offset).limit(limit)


def _top_keys(df: DataFrame, key: str, k: int, idx: str) -> DataFrame:
    """The ``k`` smallest keys with their 0-based rank; at most ``k`` rows."""
    top = df.orderBy(F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(key).asc())
    return top.withColumn(idx, F.row_number().over(w) - 1)


def pair_page(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
              limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of ``left x right`` ordered by (left key, right key).

    Keys must be unique on each side. Work and memory are bounded by
    ``offset + limit`` whatever the sizes of the two sides.
    """
    k = offset + max(limit, 0)
    lt = _top_keys(left, left_key, k, "_li")
    rt = _top_keys(right, right_key, k, "_ri").withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    # Pair i = li * n + ri for every page position i in [offset, k).
    lo = F.greatest(F.lit(0), F.ceil((F.lit(offset) - F.col("_ri")) / F.col("_n")))
    hi = F.floor((F.lit(k - 1) - F.col("_ri")) / F.col("_n"))
    lefts = F.when(hi >= lo, F.sequence(lo.cast("int"), hi.cast("int"))).otherwise(F.array().cast("array<int>"))
    pairs = rt.withColumn("_li", F.explode(lefts)).join(lt, "_li", "inner")
    pos = F.col("_li") * F.col("_n") + F.col("_ri")
    return (pairs.where((pos >= offset) & (pos < k))
            .orderBy(pos)
            .drop("_li", "_ri", "_n"))


def cart_product_candidates(carts: DataFrame, products: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of active carts paired with active products."""
    c = carts.where(F.col("status") == "active").select("cart_id", "user_id", "session_id")
    p = products.where(F.col("is_active") == F.lit(True)).select("product_id", "price")
    return pair_page(c, "cart_id", p, "product_id", limit, offset).select(
        "cart_id", "user_id", "session_id", "product_id", "price")


def order_product_candidates(orders: DataFrame, products: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of completed orders paired with active products."""
    o = orders.where(F.col("status") == "completed").select("order_id")
    p = products.where(F.col("is_active") == F.lit(True)).select("product_id", "price")
    return pair_page(o, "order_id", p, "product_id", limit, offset).select("order_id", "product_id", "price")


def wishlist_candidates(users: DataFrame, products: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of active users paired with active products."""
    return pair_page(active_users(users), "user_id", active_products(products), "product_id",
                     limit, offset).select("user_id", "product_id")


def checkout_candidates(carts: DataFrame, users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Active carts of known users with their default billing and shipping addresses.

    No default gives NULL; several defaults of a type give one row per combination.
    """
    c = (lower_ids(carts, ["cart_id", "user_id"]).where(F.col("status") == "active")
         .join(lower_ids(users, ["user_id"]).select("user_id"), "user_id", "left_semi"))
    a = lower_ids(addresses, ["address_id", "user_id"]).where(F.col("is_default") == F.lit(True))
    billing = a.where(F.col("address_type") == "billing").select(
        "user_id", F.col("address_id").alias("billing_address_id"))
    shipping = a.where(F.col("address_type") == "shipping").select(
        "user_id", F.col("address_id").alias("shipping_address_id"))
    return (c.select("cart_id", "user_id")
            .join(billing, "user_id", "left")
            .join(shipping, "user_id", "left")
            .select("cart_id", "user_id", "billing_address_id", "shipping_address_id"))


def completed_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Completed orders of known users, active or not."""
    o = lower_ids(orders, ["order_id", "user_id"]).where(F.col("status") == "completed")
    return o.join(lower_ids(users, ["user_id"]).select("user_id"), "user_id", "left_semi").select("order_id", "user_id")


def open_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets whose first version is Open or In Progress."""
    return tickets.where(F.col("status").isin("Open", "In Progress")).select("ticket_id")


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null combinations of ``cols``."""
    return df.select(*cols).dropna(how="all").distinct()


def existing_skus(products: DataFrame) -> DataFrame:
    return products.where(F.col("sku").isNotNull()).select("sku").distinct()


# ---------------------------------------------------------------- reference SQL

ACTIVE_USERS_SQL = "SELECT user_id FROM users WHERE is_active"
ACTIVE_PRODUCTS_SQL = "SELECT product_id FROM products WHERE is_active"

ACTIVE_USER_SESSIONS_SQL = f"""
WITH s AS ({stored_sql("sessions", "session_id", ("session_id", "user_id"))})
SELECT session_id, user_id FROM s WHERE user_id IN (SELECT lower(user_id) FROM users WHERE is_active)
"""

COMPLETED_ORDERS_SQL = f"""
WITH o AS ({current_sql("order_events", "order_id", ORDER_MUTABLE, ORDER_IDS)})
SELECT order_id, user_id FROM o
WHERE status = 'completed' AND user_id IN (SELECT lower(user_id) FROM users)
"""

OPEN_TICKETS_SQL = """
WITH m AS (
  SELECT lower(json_extract_string(value, '$.ticket_id')) AS ticket_id,
         json_extract_string(value, '$.status') AS status, received_at, topic_partition, topic_offset
  FROM topic_messages
  WHERE topic = 'support_tickets' AND json_valid(value) AND json_type(value) = 'OBJECT'
), f AS (
  SELECT * FROM m WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at, topic_partition, topic_offset) = 1
)
SELECT ticket_id FROM f WHERE status IN ('Open', 'In Progress')
"""

EXISTING_SKUS_SQL = "SELECT DISTINCT sku FROM products WHERE sku IS NOT NULL"
