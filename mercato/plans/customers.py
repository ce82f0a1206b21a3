"""What customers do over time: profiles of their activity, and how many come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.snapshot import stored_sql


def line_revenue(order_items: DataFrame) -> DataFrame:
    """Lines with both a price and a quantity, with their ``revenue``."""
    return order_items.withColumn("revenue", F.col("unit_price") * F.col("quantity")).where(F.col("revenue").isNotNull())


def customer_profiles(users: DataFrame, sessions: DataFrame, views: DataFrame, orders: DataFrame, order_items: DataFrame,
                      products: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per user with the counts, revenue and times of all their activity.

    Every table is reduced to one row per user before they meet, and they meet in one aggregate
    instead of a join each, so a shared account with very many sessions costs a row per task. Ids are lower-cased except in ``users``.
    """
    def per_user(df: DataFrame, **measures) -> DataFrame:
        return df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*[m.alias(name) for name, m in measures.items()])

    seen = views.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count("*").alias("n"))
    sales = (line_revenue(order_items).select("order_id", "product_id", "revenue")
             .join(orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id"), "order_id")
             .groupBy("user_id", "product_id").agg(F.sum("revenue").alias("revenue"))
             .join(products.select("product_id", "category_id"), "product_id", "left")
             .groupBy("user_id", "category_id").agg(F.sum("revenue").alias("revenue")))
    parts = [
        per_user(sessions, sessions=F.count("*"), last_seen=F.max("timestamp_start")),
        per_user(sessions.join(seen, "session_id"), views=F.sum("n")),
        per_user(orders, orders=F.count("*"), first_order_at=F.min("created_at"), last_order_at=F.max("created_at"),
                 last_seen=F.max("created_at")),
        per_user(sales, revenue=F.sum("revenue"),
                 top_category_id=F.min_by("category_id", F.when(F.col("category_id").isNotNull(), F.struct(-F.col("revenue"), "category_id")))),
        per_user(tickets, tickets=F.count("*")),
    ]
    activity = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(F.col("user_id").alias("_user")).agg(
        *[F.sum(c).alias(c) for c in ("sessions", "views", "orders", "tickets")],
        *[F.max(c).alias(c) for c in ("revenue", "first_order_at", "last_order_at", "last_seen", "top_category_id")])
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("sessions", "views", "orders", "tickets")}
    return users.join(activity, F.lower("user_id") == F.col("_user"), "left").select(
        "user_id", "registration_date", counts["sessions"].alias("sessions"), counts["views"].alias("views"),
        counts["orders"].alias("orders"), F.col("revenue").cast("decimal(31,2)").alias("revenue"), "first_order_at", "last_order_at",
        counts["tickets"].alias("tickets"), F.greatest("last_login", "last_seen").alias("last_seen"), "top_category_id")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first orders and later month: how many of its customers ordered then, and their share in percent."""
    months = (orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .select("user_id", F.trunc("created_at", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("user_id"))  # a customer has one row for each month
    since = F.months_between("month", "cohort_month").cast("int")
    found = (months.withColumn("cohort_month", first).withColumn("months_since", since)
             .groupBy("cohort_month", "months_since").agg(F.count("*").alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return found.withColumn("cohort_size", size).withColumn("retention_rate", F.lit(100.0) * F.col("customers") / F.col("cohort_size"))


GROUPS = ("age_range", "gender", "income_bracket")


def sales_by_customer_group(orders: DataFrame, order_items: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers, orders and revenue for every combination of age range, gender and income, with all subtotals.

    ``grouped_by`` names the attributes that a row is about; the others are null. A customer's attributes come from the
    latest row about them. Each customer has one combination, so customers are summed per combination first, and the subtotals
    are sums over those few rows.
    """
    values = line_revenue(order_items).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    bought = (orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id").join(values, "order_id", "left")
              .groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    latest = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc_nulls_last(), "demographic_id")  # a few rows each
    known = (demographics.where(F.col("user_id").isNotNull()).withColumn("_place", F.row_number().over(latest))
             .where("_place = 1").select("user_id", *GROUPS))
    combined = bought.join(known, "user_id", "left").groupBy(*GROUPS).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    names = F.concat_ws(",", *[F.when(F.grouping(g) == 0, g) for g in GROUPS])
    return combined.cube(*GROUPS).agg(
        names.alias("grouped_by"), F.sum("customers").alias("customers"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue")).select("grouped_by", *GROUPS, "customers", "orders", "revenue")


_ORDERS = f"SELECT * REPLACE (lower(user_id) AS user_id) FROM ({stored_sql('order_events', 'order_id', ('order_id',))})"

CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM ({_ORDERS})
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM o GROUP BY 1),
n AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers,
       size AS cohort_size, 100.0::DOUBLE * count(*) / size AS retention_rate
FROM o JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY cohort, month, size
"""

CUSTOMER_PROFILES_SQL = f"""
WITH s AS (SELECT session_id, lower(user_id) AS u, timestamp_start AS t FROM ({stored_sql("sessions", "session_id", ("session_id",))})),
v AS (SELECT lower(session_id) AS session_id FROM ({stored_sql("product_views", "view_id", ("view_id",))})),
o AS (SELECT order_id, user_id AS u, created_at AS t FROM ({_ORDERS})),
i AS (SELECT u, lower(p.category_id) AS category, unit_price * quantity AS r
      FROM ({stored_sql("order_items", "order_item_id", ("order_item_id",))}) i JOIN o ON o.order_id = lower(i.order_id)
      LEFT JOIN products p ON lower(p.product_id) = lower(i.product_id)),
top AS (SELECT u, category FROM i WHERE r IS NOT NULL AND category IS NOT NULL GROUP BY u, category
        QUALIFY row_number() OVER (PARTITION BY u ORDER BY sum(r) DESC, category) = 1),
k AS (SELECT lower(value ->> 'ticket_id') AS id, lower(value ->> 'user_id') AS u FROM topic_messages
      WHERE topic = 'support_tickets' AND json_valid(value) AND json_type(value) = 'OBJECT' AND id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, topic_partition, topic_offset) = 1)
SELECT user_id, registration_date, (SELECT count(*) FROM s WHERE u = lower(user_id)) AS sessions,
       (SELECT count(*) FROM v JOIN s USING (session_id) WHERE u = lower(user_id)) AS views,
       (SELECT count(*) FROM o WHERE u = lower(user_id)) AS orders,
       (SELECT CAST(sum(r) AS DECIMAL(31,2)) FROM i WHERE u = lower(user_id)) AS revenue,
       (SELECT min(t) FROM o WHERE u = lower(user_id)) AS first_order_at, (SELECT max(t) FROM o WHERE u = lower(user_id)) AS last_order_at,
       (SELECT count(*) FROM k WHERE u = lower(user_id)) AS tickets,
       greatest(last_login, (SELECT max(t) FROM s WHERE u = lower(user_id)), (SELECT max(t) FROM o WHERE u = lower(user_id))) AS last_seen,
       (SELECT category FROM top WHERE u = lower(user_id)) AS top_category_id
FROM users
"""

SALES_BY_CUSTOMER_GROUP_SQL = f"""
WITH d AS (SELECT lower(user_id) AS user_id, age_range, gender, income_bracket FROM user_demographics
           QUALIFY row_number() OVER (PARTITION BY lower(user_id) ORDER BY updated_at DESC NULLS LAST, lower(demographic_id)) = 1),
v AS (SELECT lower(order_id) AS order_id, sum(unit_price * quantity) AS r
      FROM ({stored_sql("order_items", "order_item_id", ("order_item_id",))}) GROUP BY 1)
SELECT concat_ws(',', CASE WHEN grouping(age_range) = 0 THEN 'age_range' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(income_bracket) = 0 THEN 'income_bracket' END) AS grouped_by,
       age_range, gender, income_bracket, count(DISTINCT o.user_id) AS customers, count(*) AS orders, CAST(sum(r) AS DECIMAL(31,2)) AS revenue
FROM ({_ORDERS}) o LEFT JOIN d ON d.user_id = o.user_id LEFT JOIN v ON v.order_id = o.order_id
WHERE o.user_id IS NOT NULL GROUP BY CUBE (age_range, gender, income_bracket)
"""
