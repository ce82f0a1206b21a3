"""Visits to the shop over time: how many ran at once, and which ones led up to an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.customers import line_revenue
from mercato.plans.snapshot import stored_sql

_SECOND, _HOUR = 1_000_000, 3_600_000_000  # in microseconds


def _hour_number(at: Column) -> Column:
    """Clock hours since 1970."""
    return F.datediff(at.cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)


def _into_hour(at: Column) -> Column:
    """Microseconds since the clock hour began."""
    return F.minute(at) * F.lit(60 * _SECOND).cast("long") + (F.extract(F.lit("SECOND"), at) * _SECOND).cast("long")


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per clock hour with an open session: the most that were open at one instant, and their average over the hour.

    A session is open from its start up to, not including, its end; one without both, or that doesn't end after it starts, is left out.
    Openings and closings are netted per instant, then summed up through seconds and hours. So no task holds more than
    the instants of one second, the seconds of one hour, or one row for each hour of the calendar, however many sessions there are.
    """
    ends = [F.struct(F.col(c).alias("at"), F.lit(n).cast("long").alias("change")) for c, n in (("timestamp_start", 1), ("timestamp_end", -1))]
    changes = sessions.where("timestamp_end > timestamp_start").select(F.explode(F.array(*ends)).alias("_e")).select("_e.*")
    instants = (changes.select(_hour_number(F.col("at")).alias("hour"), _into_hour(F.col("at")).alias("instant"), "change")
                .groupBy("hour", F.expr(f"instant div {_SECOND}").alias("second"), "instant").agg(F.sum("change").alias("change")))
    seconds = instants.withColumn("open", F.sum("change").over(Window.partitionBy("hour", "second").orderBy("instant"))).groupBy("hour", "second").agg(
        F.sum("change").alias("change"), F.max("open").alias("peak"), F.sum(F.col("change") * (F.lit(_HOUR) - F.col("instant"))).alias("time"),
        F.sum(F.when(F.col("instant") == 0, F.col("change")).otherwise(0)).alias("opening"))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("second")) - F.col("change")
    hours = seconds.withColumn("peak", before + F.col("peak")).groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("peak").alias("peak"), F.sum("time").alias("time"), F.sum("opening").alias("opening"))
    calendar = Window.orderBy("hour")
    hours = hours.withColumns({"after": F.sum("change").over(calendar), "next": F.lead("hour").over(calendar)})
    before = F.col("after") - F.col("change")
    busy = hours.select("hour", (before + F.greatest("opening", "peak")).alias("peak_sessions"), (before + F.col("time") / _HOUR).alias("average_sessions"))
    # Hours in which no session starts or ends, but some stay open.
    quiet = hours.where("after > 0 AND next > hour + 1").select(
        F.explode(F.expr("sequence(hour + 1, next - 1)")).alias("hour"), F.col("after").alias("peak_sessions"), F.col("after").cast("double").alias("average_sessions"))
    clock = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))
    return busy.unionByName(quiet).where("peak_sessions > 0").withColumn("hour", clock)


def visits_before_orders(visits: DataFrame, order_times: DataFrame) -> DataFrame:
    """``visits`` with ``ordered_at``: the user's first order time that is not before ``timestamp_start``, else null.

    Users' time lines are cut into days. A visit looks for an order within its day, and only then at the user's
    next day with one, so that a shared account with very many visits is split over tasks.
    """
    order = F.col("ordered_at")
    known = visits.where(F.col("user_id").isNotNull() & F.col("timestamp_start").isNotNull())
    moments = known.withColumn("_at", F.col("timestamp_start")).unionByName(
        order_times.select("user_id", "ordered_at", order.alias("_at")), allowMissingColumns=True).withColumn("_day", F.col("_at").cast("date"))
    timed = moments.withColumn("_today", F.min("ordered_at").over(Window.partitionBy("user_id", "_day").orderBy(F.desc("_at"))))
    later = Window.partitionBy("user_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("user_id", "_day").agg(F.min("ordered_at").alias("_first")).withColumn("_later", F.min("_first").over(later))
    found = timed.where("timestamp_start IS NOT NULL").join(days.drop("_first"), ["user_id", "_day"])
    rest = visits.where(F.col("user_id").isNull() | F.col("timestamp_start").isNull())
    return found.select(*visits.columns, F.coalesce("_today", "_later").alias("ordered_at")).unionByName(rest, allowMissingColumns=True)


def channel_attribution(sessions: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per marketing medium and campaign: its sessions, the orders they helped, and their equal shares of orders and revenue.

    An order is shared among the user's sessions since their previous order. Orders of one user at the same
    instant have the same sessions. Sessions are counted per order and channel before they meet the orders.
    """
    channel = ["utm_medium", "utm_campaign"]
    values = line_revenue(order_items).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    bought = (orders.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).join(values, "order_id", "left")
              .groupBy("user_id", F.col("created_at").alias("ordered_at")).agg(F.count("*").alias("orders"), F.sum("revenue").cast("double").alias("revenue")))
    visits = visits_before_orders(sessions.select("user_id", "timestamp_start", *channel), bought.select("user_id", "ordered_at"))
    buyer = F.when(F.col("ordered_at").isNotNull(), F.col("user_id"))
    counted = visits.groupBy(buyer.alias("user_id"), "ordered_at", *channel).agg(F.count("*").alias("visits"))
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("user_id", "ordered_at"))

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return counted.withColumn("share", share).join(bought, ["user_id", "ordered_at"], "left").groupBy(*channel).agg(
        F.sum("visits").alias("sessions"), total("orders").alias("assisted_orders"),
        total(F.col("orders") * F.col("share")).alias("attributed_orders"), total(F.col("revenue") * F.col("share")).alias("attributed_revenue"))


_SESSIONS = stored_sql("sessions", "session_id", ("session_id",))

CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT timestamp_start AS a, timestamp_end AS b FROM ({_SESSIONS}) WHERE timestamp_end > timestamp_start),
h AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM s),
e AS (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT DISTINCT hour, 0 FROM h),
l AS (SELECT t, sum(d) OVER (ORDER BY t) AS n FROM e),
p AS (SELECT date_trunc('hour', t) AS hour, max(n) AS n FROM l GROUP BY 1)
SELECT hour, CAST(any_value(n) AS BIGINT) AS peak_sessions,
       sum(epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) / 3.6e9 AS average_sessions
FROM h JOIN p USING (hour) GROUP BY hour
"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH s AS (SELECT session_id, lower(user_id) AS u, timestamp_start AS t, utm_medium, utm_campaign FROM ({_SESSIONS})),
o AS (SELECT order_id, lower(user_id) AS u, created_at AS t FROM ({stored_sql("order_events", "order_id", ("order_id",))})),
r AS (SELECT lower(order_id) AS order_id, sum(unit_price * quantity) AS r
      FROM ({stored_sql("order_items", "order_item_id", ("order_item_id",))}) GROUP BY 1),
p AS (SELECT o.*, (SELECT max(b.t) FROM o b WHERE b.u = o.u AND b.t < o.t) AS previous FROM o),
v AS (SELECT p.order_id, s.session_id, 1.0 / count(*) OVER (PARTITION BY p.order_id) AS share
      FROM p JOIN s ON s.u = p.u AND s.t <= p.t AND (previous IS NULL OR s.t > previous))
SELECT utm_medium, utm_campaign, count(DISTINCT s.session_id) AS sessions, count(DISTINCT v.order_id) AS assisted_orders,
       CAST(coalesce(sum(share), 0) AS DOUBLE) AS attributed_orders, CAST(coalesce(sum(share * r), 0) AS DOUBLE) AS attributed_revenue
FROM s LEFT JOIN v USING (session_id) LEFT JOIN r ON r.order_id = v.order_id GROUP BY 1, 2
"""
