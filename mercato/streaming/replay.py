"""Captured topics published again as the JSON messages that their producers send, and stored rows in the same form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import duration_seconds
from mercato.model import ARRIVAL, MESSAGE_ID
from mercato.operators.events import json_value
from mercato.operators.merge import without_copies
from mercato.sources.tables import read_table
from mercato.sources.topics import JsonTopics, KafkaTopics, publish
from mercato.streaming.ingest import RULES, IngestContext, scratch_tables, stored_table

# Topics whose captures hold typed columns.
TYPED_TOPICS = tuple(t for t, rule in RULES.items() if not rule.json)


def _separator(table: str) -> str:
    """Cart messages write their timestamps with a space, all others with a T."""
    return " " if table == "carts" else "T"


def publish_capture(ctx: IngestContext, table: str, target: JsonTopics | KafkaTopics) -> None:
    """Send every distinct message of a typed capture to its topic, keyed by the table's key."""
    rule = RULES[table]
    with scratch_tables(ctx, table) as checkpoint:
        capture = without_copies(read_table(ctx.spark, ctx.tables, rule.capture), MESSAGE_ID, checkpoint)
        value = json_value([c for c in capture.columns if c not in ARRIVAL], _separator(table))
        publish(capture.select(*ARRIVAL, F.col(rule.spec.key).alias("key"), value.alias("value")), target, rule.topic)


def stored_messages(ctx: IngestContext, table: str) -> DataFrame:
    """The stored rows as keyed JSON messages: durations in whole seconds, prices as numbers."""
    rows, spec = stored_table(ctx, table), RULES[table].spec
    seconds = {c.name: duration_seconds(F.col(c.name)) for c in spec.columns if c.dtype == "interval"}
    rows = rows.withColumns(seconds) if seconds else rows
    return rows.select(F.lit(RULES[table].topic).alias("topic"), F.col(spec.key).alias("record_key"),
                       json_value(spec.column_names, _separator(table)).alias("value"))
