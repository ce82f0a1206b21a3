"""Whom to remind of the products they left in a cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import user_preferences
from mercato.functions.ids import trimmed
from mercato.model import ARRIVAL
from mercato.operators.merge import order_struct
from mercato.plans.snapshot import CART_MUTABLE, WHITE_SPACE_SQL, current_sql, stored_sql


def remaining_items(cart_items: DataFrame) -> DataFrame:
    """Cart items as first sent, without those that any message calls removed."""
    first = F.min_by(F.struct("cart_id", "product_id", "added_timestamp"), order_struct(ARRIVAL))
    return (cart_items.where(F.col("cart_item_id").isNotNull()).groupBy("cart_item_id")
            .agg(first.alias("_first"), F.count("removed_timestamp").alias("_removed")).where("_removed = 0").select("cart_item_id", "_first.*"))


def abandoned_cart_reminders(users: DataFrame, carts: DataFrame, items: DataFrame, products: DataFrame, orders: DataFrame,
                             order_items: DataFrame) -> DataFrame:
    """Active users who want emails, with the available products of their abandoned carts that they haven't ordered since.

    ``carts`` have their latest status and ``items`` come from :func:`remaining_items`. Ids are lower-cased except in ``users``.
    An item without a time, or an order without one, never counts as ordered since. Items and orders are reduced to one row per
    user and product before they meet.
    """
    key = ["user_id", "product_id"]
    wanted = users.join(user_preferences(users).select("user_id", "email_notifications"), "user_id").where("is_active AND email_notifications")
    wanted = wanted.select(F.lower("user_id").alias("_user"), "user_id", "email")
    left = carts.where(F.lower(trimmed("status")) == "abandoned").select("cart_id", "user_id")
    on_sale = products.where("is_active AND stock_quantity > 0").select("product_id")
    carted = (items.join(left, "cart_id").join(on_sale, "product_id", "left_semi").groupBy(*key)
              .agg(F.max("added_timestamp").alias("_added"), F.bool_or(F.col("added_timestamp").isNull()).alias("_undated")))
    ordered = order_items.select("order_id", "product_id").join(orders.select("order_id", "user_id", "created_at"), "order_id").groupBy(*key).agg(
        F.max("created_at").alias("_ordered"))
    open_products = carted.join(ordered, key, "left").where("_undated OR _ordered IS NULL OR _ordered < _added")
    chosen = open_products.groupBy(F.col("user_id").alias("_user")).agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    return wanted.join(chosen, "_user").select("user_id", "email", "product_ids")


ABANDONED_CART_REMINDERS_SQL = f"""
WITH c AS (SELECT cart_id, lower(user_id) AS u FROM ({current_sql("cart_events", "cart_id", CART_MUTABLE, ("cart_id",))})
           WHERE lower(trim(status, {WHITE_SPACE_SQL})) = 'abandoned'),
i AS (SELECT lower(cart_id) AS cart_id, lower(product_id) AS p, added_timestamp AS t
      FROM ({stored_sql("cart_items", "cart_item_id", ("cart_item_id",))})
      WHERE cart_item_id NOT IN (SELECT lower(cart_item_id) FROM cart_items WHERE removed_timestamp IS NOT NULL AND cart_item_id IS NOT NULL)),
o AS (SELECT lower(o.user_id) AS u, lower(l.product_id) AS p, o.created_at AS t
      FROM ({stored_sql("order_events", "order_id", ("order_id",))}) o
      JOIN ({stored_sql("order_items", "order_item_id", ("order_item_id",))}) l ON lower(l.order_id) = o.order_id)
SELECT user_id, email, list_sort(list(DISTINCT i.p)) AS product_ids
FROM users JOIN c ON c.u = lower(user_id) JOIN i USING (cart_id) JOIN products ON lower(product_id) = i.p
WHERE users.is_active AND json_extract(CASE WHEN json_valid(preferences) THEN preferences END, '$.email_notifications')::VARCHAR = 'true'
  AND products.is_active AND stock_quantity > 0 AND NOT EXISTS (SELECT 1 FROM o WHERE o.u = c.u AND o.p = i.p AND o.t >= i.t)
GROUP BY 1, 2
"""
