"""The statuses that orders went through, kept as periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.ids import trimmed
from mercato.model import ARRIVAL
from mercato.plans.snapshot import WHITE_SPACE_SQL

HISTORY = ("order_id", "version", "status", "valid_from", "valid_to", "is_current")


def _periods(changes: DataFrame) -> DataFrame:
    """One row per stretch of equal statuses, with the arrival of its first message."""
    order = Window.partitionBy("order_id").orderBy(*ARRIVAL)
    first = F.row_number().over(order) == 1
    starts = changes.withColumn("_new", first | ~F.lag("status").over(order).eqNullSafe(F.col("status"))).where("_new")
    following = F.lead("received_at").over(order)
    return starts.select("order_id", F.row_number().over(order).alias("version"), "status", F.col("received_at").alias("valid_from"),
                         following.alias("valid_to"), following.isNull().alias("is_current"), "topic_partition", "topic_offset")


def status_history(messages: DataFrame) -> DataFrame:
    """Each order's status periods, in arrival order of its messages.

    Statuses are trimmed and lower-cased, and null is one of them. Besides the columns of ``HISTORY``, a period keeps the
    partition and offset of its first message, by which :func:`extended_history` places later ones.
    """
    return _periods(messages.where(F.col("order_id").isNotNull()).select(
        F.lower("order_id").alias("order_id"), F.lower(trimmed("status")).alias("status"), *ARRIVAL))


def extended_history(history: DataFrame, messages: DataFrame) -> DataFrame:
    """``history`` with more messages, equal to a history of all messages.

    A message inside a period has that period's status, so the periods' first messages stand for all earlier ones, and a
    message delivered again changes nothing. Orders without new messages are left as they are.
    """
    new = messages.where(F.col("order_id").isNotNull()).select(
        F.lower("order_id").alias("order_id"), F.lower(trimmed("status")).alias("status"), *ARRIVAL)
    touched = new.select("order_id").distinct()
    known = history.join(touched, "order_id", "left_semi").select(
        "order_id", "status", F.col("valid_from").alias("received_at"), "topic_partition", "topic_offset")
    return history.join(touched, "order_id", "left_anti").unionByName(_periods(known.unionByName(new)))


ORDER_STATUS_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT lower(order_id) AS order_id, lower(trim(status, {WHITE_SPACE_SQL})) AS status,
                  received_at, topic_partition AS p, topic_offset AS o FROM order_events WHERE order_id IS NOT NULL),
c AS (SELECT *, row_number() OVER w AS i, lag(status) OVER w AS before FROM m
      WINDOW w AS (PARTITION BY order_id ORDER BY received_at, p, o)),
s AS (SELECT * FROM c WHERE i = 1 OR status IS DISTINCT FROM before)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, status, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(i) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY order_id ORDER BY received_at, p, o)
"""
