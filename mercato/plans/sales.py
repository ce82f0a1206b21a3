"""Sales seen from the order line: the dashboards' fact table, and what each marketing campaign brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.plans.customers import line_revenue
from mercato.plans.snapshot import stored_sql


def _spread(key: str, row: str) -> Column:
    """``key``, or a text of the row's own if it is null: lines without a match then don't gather in one task."""
    return F.coalesce(key, F.concat(F.lit("~"), F.col(row)))


def sales_fact(order_items: DataFrame, orders: DataFrame, carts: DataFrame, sessions: DataFrame, products: DataFrame,
               categories: DataFrame) -> DataFrame:
    """Every order line with its order, category and traffic source; what is null or not found stays null.

    Orders find their traffic source before they meet their lines, so the long table takes part in two joins only. Ids are lower-cased.
    """
    visits = carts.where(F.col("session_id").isNotNull()).select("cart_id", "session_id").join(
        sessions.select("session_id", "device_type", "utm_medium", "utm_campaign"), "session_id").drop("session_id")
    sold = (orders.withColumn("_cart", _spread("cart_id", "order_id")).join(visits.withColumnRenamed("cart_id", "_cart"), "_cart", "left")
            .select(F.col("order_id").alias("_order"), "user_id", F.col("status").alias("order_status"), "payment_method",
                    "device_type", "utm_medium", "utm_campaign"))
    parents = categories.select(F.col("category_id").alias("_parent"), F.col("name").alias("_parent_name"))
    named = categories.join(parents, F.col("parent_category_id") == F.col("_parent"), "left").select(
        F.col("category_id").alias("_category"), F.when(F.col("parent_category_id").isNull(), F.col("name"))
        .otherwise(F.col("_parent_name")).alias("main_category"))
    goods = products.join(named, F.col("category_id") == F.col("_category"), "left").select(
        F.col("product_id").alias("_product"), "category_id", "main_category")
    lines = (order_items.join(sold, _spread("order_id", "order_item_id") == F.col("_order"), "left")
             .join(goods, _spread("product_id", "order_item_id") == F.col("_product"), "left"))
    ordered = F.col("created_at")
    return lines.select(
        "order_item_id", "order_id", "product_id", "user_id", "category_id", "main_category", ordered.alias("ordered_at"), "quantity",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)").alias("revenue"), "order_status", "payment_method",
        "device_type", "utm_medium", "utm_campaign", F.year(ordered).alias("year"), F.month(ordered).alias("month"))


def campaign_performance(sessions: DataFrame, carts: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per marketing medium and campaign: sessions, the orders and revenue they led to, and the share of sessions with an order.

    An order belongs to the session of its cart. Lines are summed per order, and orders per session, before sessions are grouped.
    """
    values = line_revenue(order_items).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    bought = (orders.select("order_id", "cart_id").join(carts.select("cart_id", "session_id"), "cart_id").join(values, "order_id", "left")
              .groupBy("session_id").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    return sessions.join(bought, "session_id", "left").groupBy("utm_medium", "utm_campaign").agg(
        F.count("*").alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"), (F.lit(100.0) * F.count("orders") / F.count("*")).alias("conversion_rate"))


def _first(table: str, key: str) -> str:
    return stored_sql(table, key, (key,))


BUILD_SALES_FACT_SQL = f"""
WITH s AS ({_first("sessions", "session_id")}), c AS ({_first("cart_events", "cart_id")}), o AS ({_first("order_events", "order_id")}),
l AS (SELECT lower(order_id) AS order_id, arg_max(status, (received_at, topic_partition, topic_offset)) FILTER (true) AS s
      FROM (SELECT order_id, {{'s': status}} AS status, received_at, topic_partition, topic_offset FROM order_events) GROUP BY 1),
g AS (SELECT lower(c.category_id) AS category_id, CASE WHEN c.parent_category_id IS NULL THEN c.name ELSE p.name END AS name
      FROM product_categories c LEFT JOIN product_categories p ON lower(c.parent_category_id) = lower(p.category_id))
SELECT order_item_id, lower(i.order_id) AS order_id, lower(i.product_id) AS product_id, lower(o.user_id) AS user_id,
       lower(p.category_id) AS category_id, g.name AS main_category, i.created_at AS ordered_at, i.quantity,
       CAST(i.unit_price * i.quantity AS DECIMAL(21,2)) AS revenue, l.s.s AS order_status, o.payment_method,
       s.device_type, s.utm_medium, s.utm_campaign, CAST(year(i.created_at) AS INTEGER) AS year, CAST(month(i.created_at) AS INTEGER) AS month
FROM ({_first("order_items", "order_item_id")}) i LEFT JOIN o ON o.order_id = lower(i.order_id) LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN c ON c.cart_id = lower(o.cart_id) LEFT JOIN s ON s.session_id = lower(c.session_id)
LEFT JOIN products p ON lower(p.product_id) = lower(i.product_id) LEFT JOIN g ON g.category_id = lower(p.category_id)
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH s AS ({_first("sessions", "session_id")}), c AS ({_first("cart_events", "cart_id")}), o AS ({_first("order_events", "order_id")}),
v AS (SELECT lower(order_id) AS order_id, sum(unit_price * quantity) AS r FROM ({_first("order_items", "order_item_id")}) GROUP BY 1),
b AS (SELECT lower(c.session_id) AS session_id, count(*) AS n, sum(r) AS r
      FROM o JOIN c ON c.cart_id = lower(o.cart_id) LEFT JOIN v ON v.order_id = o.order_id GROUP BY 1)
SELECT utm_medium, utm_campaign, count(*) AS sessions, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders,
       CAST(sum(r) AS DECIMAL(31,2)) AS revenue, 100.0::DOUBLE * count(n) / count(*) AS conversion_rate
FROM s LEFT JOIN b USING (session_id) GROUP BY 1, 2
"""
