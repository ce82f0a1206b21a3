"""How fast and how well support tickets are answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.events import TIMESTAMP_PATTERN, json_object
from mercato.operators.merge import first_arrivals

_MICROSECONDS = 60_000_000


def first_versions(messages: DataFrame, topic: str, key: str, fields: dict[str, str]) -> DataFrame:
    """A raw JSON topic's records as first sent: per lower-cased ``key`` of a JSON-object message, its first arrival.

    ``fields`` maps names to ``id`` (lower-cased text), ``ts`` (ISO text, else null) or a Spark type. There is no other validation.
    """
    def typed(name: str, kind: str) -> Column:
        text = F.try_variant_get("_json", f"$.{name}", "string" if kind in ("id", "ts") else kind)
        if kind == "ts":
            return F.when(text.rlike(TIMESTAMP_PATTERN), F.replace(text, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))
        return F.lower(text) if kind == "id" else text

    parsed = messages.where(F.col("topic") == topic).withColumn("_json", json_object(F.col("value"))).where("_json IS NOT NULL")
    rows = parsed.select(*[typed(n, k).alias(n) for n, k in {key: "id", **fields}.items()], "received_at", "topic_partition", "topic_offset")
    return first_arrivals(rows, key)


def exact_medians(df: DataFrame, group: list[str], value: str, bits: int = 26) -> DataFrame:
    """The median of the whole number ``value`` per group, the mean of the middle two for an even count.

    Values are counted first by their upper bits, which tells the ranges that hold the middle ones, and only those are
    counted one by one. So no task holds a group's values, however large the group is.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    wide = counts.groupBy(*group, F.shiftright("_value", bits).alias("_range")).agg(F.sum("_n").alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_range")
    wide = wide.withColumns({"_before": F.sum("_n").over(upto) - F.col("_n"), "_all": F.sum("_n").over(Window.partitionBy(*group))})
    middle = (F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1"))  # their places, from 1

    def holds(place: Column) -> Column:
        return (F.col("_before") < place) & (place <= F.col("_before") + F.col("_n"))

    ranges = wide.where(holds(middle[0]) | holds(middle[1])).select(
        *[F.col(g).alias(f"_of_{g}") for g in group], F.col("_range").alias("_in"), F.col("_before").alias("_start"), "_all")
    match = F.shiftright("_value", bits) == F.col("_in")
    for g in group:
        match = match & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    within = Window.partitionBy(*group, "_in").orderBy("_value")
    near = counts.join(ranges, match).withColumn("_before", F.col("_start") + F.sum("_n").over(within) - F.col("_n"))
    low, high = (F.max(F.when(holds(place), F.col("_value"))) for place in middle)
    return near.groupBy(*group).agg(((low + high) / 2).alias("median"))


def support_performance(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per issue type and priority: tickets, median minutes to the first answer, mean hours to resolution, mean satisfaction.

    A ticket's answer is the earliest message of a support agent that is not older than the ticket.
    """
    group = ["issue_type", "priority"]
    replies = messages.where(F.col("sender_type") == "Support Agent").select("ticket_id", F.col("created_at").alias("replied_at"))
    answers = (replies.join(tickets.select("ticket_id", "created_at"), "ticket_id").where("replied_at >= created_at")
               .groupBy("ticket_id").agg(F.min("replied_at").alias("replied_at")))
    timed = tickets.join(answers, "ticket_id", "left").withColumns({
        "waited": F.timestamp_diff("MICROSECOND", "created_at", "replied_at"),
        "open": F.timestamp_diff("MICROSECOND", "created_at", "resolved_at")})
    measured = timed.groupBy(*group).agg(
        F.count("*").alias("tickets"), F.count("waited").alias("answered"),
        (F.avg("open") / (60 * _MICROSECONDS)).alias("mean_resolution_hours"), F.avg("satisfaction_score").alias("mean_satisfaction"))
    medians = exact_medians(timed, group, "waited").toDF("_issue", "_priority", "_median")
    same = F.col("issue_type").eqNullSafe(F.col("_issue")) & F.col("priority").eqNullSafe(F.col("_priority"))
    return measured.join(medians, same, "left").select(
        *group, "tickets", "answered", (F.col("_median") / _MICROSECONDS).alias("median_response_minutes"),
        "mean_resolution_hours", "mean_satisfaction")


def _first_sql(topic: str, key: str) -> str:
    return (f"SELECT value AS v, lower(value ->> '{key}') AS id FROM topic_messages WHERE topic = '{topic}' AND json_valid(value) "
            f"AND json_type(value) = 'OBJECT' AND id IS NOT NULL "
            "QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, topic_partition, topic_offset) = 1")


def _time_sql(field: str) -> str:
    return (rf"CASE WHEN regexp_full_match(v ->> '{field}', '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?') "
            f"THEN TRY_CAST(v ->> '{field}' AS TIMESTAMP) END")


SUPPORT_PERFORMANCE_SQL = f"""
WITH t AS (SELECT id, v ->> 'issue_type' AS issue_type, v ->> 'priority' AS priority, {_time_sql("created_at")} AS c,
                  {_time_sql("resolved_at")} AS r, TRY_CAST(v ->> 'satisfaction_score' AS DOUBLE) AS s FROM ({_first_sql("support_tickets", "ticket_id")})),
m AS (SELECT lower(v ->> 'ticket_id') AS id, {_time_sql("created_at")} AS a FROM ({_first_sql("ticket_messages", "message_id")})
      WHERE v ->> 'sender_type' = 'Support Agent'),
f AS (SELECT t.id, min(a) AS a FROM t JOIN m ON t.id = m.id AND a >= c GROUP BY 1)
SELECT issue_type, priority, count(*) AS tickets, count(a) AS answered,
       median((epoch_us(a) - epoch_us(c)) / 6e7) AS median_response_minutes,
       avg((epoch_us(r) - epoch_us(c)) / 3.6e9) AS mean_resolution_hours, avg(s) AS mean_satisfaction
FROM t LEFT JOIN f USING (id) GROUP BY 1, 2
"""
