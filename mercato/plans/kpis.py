"""The shop's key performance indicators as DataFrame functions.

Each function takes stored or current tables (see :mod:`mercato.plans.snapshot`)
and returns a small result frame. Revenue is always ``unit_price * quantity``
summed exactly as decimals; discounts, tax, shipping and order status are
ignored. Every ratio uses ``try_divide`` so an empty or zero divisor gives
NULL instead of an error. Fact tables are aggregated to one row per join key
before they are joined, so the joins see one row per product, order or cart
rather than one per line, and a hot key is combined map-side.

Each ``*_SQL`` constant is the same query in DuckDB over the raw captures,
kept as an independent statement of what the function returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import trimmed
from mercato.plans.snapshot import CART_IDS, CART_MUTABLE, ORDER_IDS, ORDER_MUTABLE, current_sql, stored_sql


def _revenue():
    return F.col("unit_price") * F.col("quantity")


def _pct(num, den):
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def _norm_status(col: str = "status"):
    return F.lower(trimmed(col))


def total_revenue(order_items: DataFrame) -> DataFrame:
    """One row: the exact decimal sum of line revenue; NULL when no line has both factors."""
    return order_items.agg(F.sum(_revenue()).alias("total_revenue"))


def order_values(order_items: DataFrame) -> DataFrame:
    """Revenue per order id, from its stored lines."""
    return (order_items.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.sum(_revenue()).alias("order_value")))


def average_order_value(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Mean revenue per order over the orders that have at least one line."""
    per_order = order_values(order_items).join(orders.select("order_id"), "order_id", "left_semi")
    return per_order.agg(
        F.try_divide(F.sum("order_value").cast("double"), F.count("order_id").cast("double"))
        .alias("average_order_value"))


def revenue_growth(order_items: DataFrame, cutoff, ts_col: str = "created_at") -> DataFrame:
    """Revenue from the cutoff on, before it, and the growth between them as a fraction."""
    ts = F.col(ts_col)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    sums = order_items.agg(
        F.sum(F.when(ts >= cut, _revenue())).alias("current_revenue"),
        F.sum(F.when(ts < cut, _revenue())).alias("previous_revenue"))
    cur, prev = F.col("current_revenue").cast("double"), F.col("previous_revenue").cast("double")
    return sums.withColumn("revenue_growth_rate", F.try_divide(cur - prev, prev))


def refund_rate(orders: DataFrame, statuses: Sequence[str] = ("refunded",)) -> DataFrame:
    """100 x orders whose trimmed, case-folded status is listed / all orders."""
    listed = [s.strip().lower() for s in statuses]
    return orders.agg(_pct(F.count_if(_norm_status().isin(listed)), F.count(F.lit(1))).alias("refund_rate"))


def abandoned_cart_rate(cart_items: DataFrame, carts: DataFrame, grain: str = "item") -> DataFrame:
    """Share of cart items (``grain="item"``) or of carts with items (``grain="cart"``)
    whose cart is currently abandoned, as a percentage."""
    abandoned = carts.select("cart_id", (_norm_status() == "abandoned").alias("abandoned"))
    if grain == "cart":
        counted = abandoned.join(cart_items.select("cart_id"), "cart_id", "left_semi")
        return counted.agg(_pct(F.count_if("abandoned"), F.count(F.lit(1))).alias("abandoned_cart_rate"))
    if grain != "item":
        raise ValueError("grain is 'item' or 'cart'")
    # Items are counted per cart first, so the join sees one row per cart.
    per_cart = cart_items.groupBy("cart_id").agg(F.count(F.lit(1)).alias("items"))
    joined = per_cart.join(abandoned, "cart_id", "left")
    return joined.agg(_pct(F.sum(F.when(F.col("abandoned"), F.col("items")).otherwise(0)),
                           F.sum("items")).alias("abandoned_cart_rate"))


def units_sold(order_items: DataFrame) -> DataFrame:
    return (order_items.where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("quantity").alias("total_sales")))


def top_selling_products(order_items: DataFrame, products: DataFrame, n: int | None = None) -> DataFrame:
    """Units sold per known product with all product columns, best first.

    Ties break by product id, so ``n`` cuts the ranking exactly.
    """
    ranked = (units_sold(order_items).withColumnRenamed("product_id", "_sold")
              .join(products, F.col("_sold") == F.lower("product_id"), "inner")
              .select("product_id", "total_sales", *[c for c in products.columns if c != "product_id"])
              .orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc()))
    return ranked.limit(n) if n is not None else ranked


def low_stock_products(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Products whose stock is below the threshold, active or not."""
    return products.where(F.col("stock_quantity") < F.lit(threshold))


def _count_by_product(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias(name))


def product_conversion_rate(product_views: DataFrame, order_items: DataFrame, how: str = "inner") -> DataFrame:
    """Views and order lines per product, and 100 x lines / views (not capped).

    ``how="left"`` keeps every viewed product, with zero lines.
    """
    views = _count_by_product(product_views, "views")
    lines = _count_by_product(order_items, "orders")
    joined = views.join(lines, "product_id", how)
    if how == "left":
        joined = joined.fillna(0, ["orders"])
    return joined.withColumn("conversion_rate", _pct(F.col("orders"), F.col("views")))


def sales_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per direct category of the matched products (no roll-up)."""
    per_product = (order_items.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum(_revenue()).alias("revenue")))
    known = products.select(F.lower("product_id").alias("product_id"), F.lower("category_id").alias("category_id"))
    return (per_product.join(known, "product_id", "inner")
            .groupBy("category_id").agg(F.sum("revenue").cast("decimal(31,2)").alias("total_revenue")))


def customer_reviews(ratings: DataFrame) -> DataFrame:
    """Per product, by lower-cased id: sum, non-null count and mean of the ratings."""
    return (ratings.groupBy(F.lower("product_id").alias("product_id"))
            .agg(F.sum("rating").alias("total_ratings"), F.count("rating").alias("num_ratings"))
            .withColumn("average_rating",
                        F.try_divide(F.col("total_ratings").cast("double"), F.col("num_ratings").cast("double"))))


def payment_method_usage(orders: DataFrame) -> DataFrame:
    """Orders per payment method, NULL being its own group."""
    return orders.groupBy("payment_method").agg(F.count(F.lit(1)).alias("usage_count"))


def churn_rate(orders: DataFrame, denominator: str = "orders") -> DataFrame:
    """100 x users with exactly one order, over all orders (``"orders"``, as the
    original report defines it) or over ordering users (``"customers"``)."""
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    if denominator == "orders":
        den = F.sum("n")
    elif denominator == "customers":
        den = F.count(F.lit(1))
    else:
        raise ValueError("denominator is 'orders' or 'customers'")
    return per_user.agg(_pct(F.count_if(F.col("n") == 1), den).alias("churn_rate"))


def conversion_funnel(product_views: DataFrame, cart_items: DataFrame, order_items: DataFrame,
                      how: str = "inner") -> DataFrame:
    """Views, cart additions and purchase lines per product, with stage conversions.

    ``how="inner"`` keeps products present in all three stages; ``how="left"``
    keeps every viewed product with zero counts for missing stages.
    """
    views = _count_by_product(product_views, "views")
    adds = _count_by_product(cart_items, "cart_adds")
    buys = _count_by_product(order_items, "purchases")
    joined = views.join(adds, "product_id", how).join(buys, "product_id", how)
    if how == "left":
        joined = joined.fillna(0, ["cart_adds", "purchases"])
    return joined.select(
        "product_id", "views", "cart_adds", "purchases",
        _pct(F.col("cart_adds"), F.col("views")).alias("cart_conversion"),
        _pct(F.col("purchases"), F.col("cart_adds")).alias("purchase_conversion"))


def daily_revenue(order_items: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Per calendar day of the line time: revenue, order lines and distinct orders, by day.

    Lines without a time are left out; a line with a null factor adds no revenue.
    """
    day = F.to_date(F.col(ts_col))
    return (order_items.where(F.col(ts_col).isNotNull())
            .groupBy(day.alias("day"))
            .agg(F.sum(_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"))
            .orderBy("day"))


def abandonment_by_device(carts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Carts, abandoned carts and their share per device type of the cart's session.

    Carts are counted per session first, so the join sees one row per session;
    carts of unknown sessions, or of sessions without a device, form the NULL group.
    """
    per_session = (carts.groupBy("session_id")
                   .agg(F.count(F.lit(1)).alias("carts"),
                        F.count_if(_norm_status() == "abandoned").alias("abandoned")))
    devices = sessions.select("session_id", "device_type")
    return (per_session.join(devices, "session_id", "left")
            .groupBy("device_type")
            .agg(F.sum("carts").alias("carts"), F.sum("abandoned").alias("abandoned"))
            .withColumn("abandonment_rate", _pct(F.col("abandoned"), F.col("carts"))))


# ---------------------------------------------------------------- reference SQL

_OI = stored_sql("order_items", "order_item_id")
_OI_LOWER = stored_sql("order_items", "order_item_id", ("order_item_id", "order_id", "product_id"))
_ORDERS = current_sql("order_events", "order_id", ORDER_MUTABLE)
_ORDERS_LOWER = current_sql("order_events", "order_id", ORDER_MUTABLE, ORDER_IDS)
_CARTS_LOWER = current_sql("cart_events", "cart_id", CART_MUTABLE, CART_IDS)
_CI_LOWER = stored_sql("cart_items", "cart_item_id", ("cart_item_id", "cart_id", "product_id"))
_PV_LOWER = stored_sql("product_views", "view_id", ("view_id", "session_id", "product_id"))

CUSTOMER_REVIEWS_SQL = """
SELECT lower(product_id) AS product_id, CAST(sum(rating) AS BIGINT) AS total_ratings, count(rating) AS num_ratings,
       avg(rating) AS average_rating FROM ratings GROUP BY 1
"""

TOTAL_REVENUE_SQL = f"""
WITH oi AS ({_OI})
SELECT sum(unit_price * quantity) AS total_revenue FROM oi
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH oi AS ({_OI_LOWER}), o AS ({_ORDERS_LOWER}),
v AS (SELECT order_id, sum(unit_price * quantity) AS order_value FROM oi
      WHERE order_id IN (SELECT order_id FROM o) GROUP BY order_id)
SELECT CAST(sum(order_value) AS DOUBLE) / nullif(count(*), 0) AS average_order_value FROM v
"""

REVENUE_GROWTH_SQL = f"""
WITH oi AS ({_OI}),
s AS (SELECT sum(CASE WHEN created_at >= TIMESTAMP '2024-04-01 00:00:00' THEN unit_price * quantity END) AS cur,
             sum(CASE WHEN created_at < TIMESTAMP '2024-04-01 00:00:00' THEN unit_price * quantity END) AS prev
      FROM oi)
SELECT cur AS current_revenue, prev AS previous_revenue,
       (CAST(cur AS DOUBLE) - CAST(prev AS DOUBLE)) / nullif(CAST(prev AS DOUBLE), 0) AS revenue_growth_rate
FROM s
"""

REFUND_RATE_SQL = f"""
WITH o AS ({_ORDERS})
SELECT 100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'refunded') / nullif(count(*), 0) AS refund_rate FROM o
"""

ABANDONED_CART_RATE_SQL = f"""
WITH ci AS ({_CI_LOWER}), c AS ({_CARTS_LOWER})
SELECT 100.0 * count(*) FILTER (WHERE lower(trim(c.status)) = 'abandoned') / nullif(count(*), 0) AS abandoned_cart_rate
FROM ci LEFT JOIN c ON ci.cart_id = c.cart_id
"""

ABANDONED_CART_RATE_BY_CART_SQL = f"""
WITH ci AS ({_CI_LOWER}), c AS ({_CARTS_LOWER})
SELECT 100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'abandoned') / nullif(count(*), 0) AS abandoned_cart_rate
FROM c WHERE cart_id IN (SELECT cart_id FROM ci)
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH oi AS ({_OI_LOWER}),
s AS (SELECT product_id, sum(quantity) AS total_sales FROM oi WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, s.total_sales, p.sku, p.name, p.description, p.category_id, p.price, p.cost,
       p.stock_quantity, p.is_active, p.created_at, p.updated_at
FROM s JOIN products p ON s.product_id = p.product_id
ORDER BY s.total_sales DESC NULLS LAST, p.product_id
"""

TOP_N_SELLING_PRODUCTS_SQL = TOP_SELLING_PRODUCTS_SQL + "LIMIT 10\n"

LOW_STOCK_PRODUCTS_SQL = "SELECT * FROM products WHERE stock_quantity < 10"

PRODUCT_CONVERSION_RATE_SQL = f"""
WITH pv AS ({_PV_LOWER}), oi AS ({_OI_LOWER}),
v AS (SELECT product_id, count(*) AS views FROM pv WHERE product_id IS NOT NULL GROUP BY 1),
o AS (SELECT product_id, count(*) AS orders FROM oi WHERE product_id IS NOT NULL GROUP BY 1)
SELECT v.product_id, views, orders, 100.0 * orders / views AS conversion_rate
FROM v JOIN o USING (product_id)
"""

SALES_BY_CATEGORY_SQL = f"""
WITH oi AS ({_OI_LOWER})
SELECT p.category_id, sum(oi.unit_price * oi.quantity) AS total_revenue
FROM oi JOIN products p ON oi.product_id = p.product_id
GROUP BY p.category_id
"""

PAYMENT_METHOD_USAGE_SQL = f"""
WITH o AS ({_ORDERS})
SELECT payment_method, count(*) AS usage_count FROM o GROUP BY payment_method
"""

CHURN_RATE_SQL = f"""
WITH o AS ({_ORDERS}), u AS (SELECT user_id, count(*) AS n FROM o GROUP BY user_id)
SELECT 100.0 * count(*) FILTER (WHERE n = 1) / nullif(sum(n), 0) AS churn_rate FROM u
"""

CHURN_RATE_BY_CUSTOMERS_SQL = f"""
WITH o AS ({_ORDERS}), u AS (SELECT user_id, count(*) AS n FROM o GROUP BY user_id)
SELECT 100.0 * count(*) FILTER (WHERE n = 1) / nullif(count(*), 0) AS churn_rate FROM u
"""

_FUNNEL_COUNTS = f"""
WITH pv AS ({_PV_LOWER}), ci AS ({_CI_LOWER}), oi AS ({_OI_LOWER}),
v AS (SELECT product_id, count(*) AS views FROM pv WHERE product_id IS NOT NULL GROUP BY 1),
a AS (SELECT product_id, count(*) AS cart_adds FROM ci WHERE product_id IS NOT NULL GROUP BY 1),
b AS (SELECT product_id, count(*) AS purchases FROM oi WHERE product_id IS NOT NULL GROUP BY 1)
"""

CONVERSION_FUNNEL_SQL = _FUNNEL_COUNTS + """
SELECT v.product_id, views, cart_adds, purchases,
       100.0 * cart_adds / views AS cart_conversion, 100.0 * purchases / cart_adds AS purchase_conversion
FROM v JOIN a USING (product_id) JOIN b USING (product_id)
"""

CONVERSION_FUNNEL_ALL_PRODUCTS_SQL = _FUNNEL_COUNTS + """
SELECT v.product_id, views, coalesce(cart_adds, 0) AS cart_adds, coalesce(purchases, 0) AS purchases,
       100.0 * coalesce(cart_adds, 0) / views AS cart_conversion,
       100.0 * coalesce(purchases, 0) / nullif(coalesce(cart_adds, 0), 0) AS purchase_conversion
FROM v LEFT JOIN a USING (product_id) LEFT JOIN b USING (product_id)
"""

DAILY_REVENUE_SQL = f"""
WITH oi AS ({_OI_LOWER})
SELECT CAST(created_at AS DATE) AS day, sum(unit_price * quantity) AS revenue, count(*) AS lines,
       count(DISTINCT order_id) AS orders
FROM oi WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ABANDONMENT_BY_DEVICE_SQL = f"""
WITH c AS ({_CARTS_LOWER}), s AS ({stored_sql("sessions", "session_id", ("session_id", "user_id"))})
SELECT s.device_type, count(*) AS carts,
       count(*) FILTER (WHERE lower(trim(c.status)) = 'abandoned') AS abandoned,
       100.0 * count(*) FILTER (WHERE lower(trim(c.status)) = 'abandoned') / count(*) AS abandonment_rate
FROM c LEFT JOIN s ON c.session_id = s.session_id
GROUP BY s.device_type
"""
