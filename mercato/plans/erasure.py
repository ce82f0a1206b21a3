"""Erase the personal data of customers who closed their account, from the tables and the message logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.ids import trimmed
from mercato.operators.events import json_object
from mercato.plans.snapshot import WHITE_SPACE_SQL
from mercato.sources.sinks import write_table
from mercato.sources.tables import read_table

#: Tables whose rows about an erased customer are deleted.
PERSONAL = ("users", "user_demographics", "user_addresses")
#: Tables that keep such rows for the reports, but without the columns that lead to the customer.
ANONYMISED = {"ratings": ("user_id",), "sessions": ("user_id", "ip_address"), "product_views": ("user_id",), "cart_events": ("user_id",),
              "order_events": ("user_id", "billing_address_id", "shipping_address_id")}
MESSAGE_LOGS = ("topic_messages", "user_messages")
REPORT = "erasure_report"


def _mark(df: DataFrame, key: str, erased: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: whether ``key``, in lower case, is in the one column of ``erased``.

    ``erased`` has no repeated values, so no row of ``df`` is repeated, and Spark can split a frequent key.
    """
    named = erased.toDF(f"_of_{flag}")
    return df.join(named, F.lower(key) == F.col(f"_of_{flag}"), "left").withColumn(flag, F.col(f"_of_{flag}").isNotNull()).drop(f"_of_{flag}")


def without_customers(df: DataFrame, users: DataFrame) -> DataFrame:
    """Marks the rows of erased customers as ``_deleted``."""
    return _mark(df, "user_id", users, "_deleted").withColumn("_changed", F.lit(False))


def anonymised(df: DataFrame, columns: tuple[str, ...], users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Clears ``columns`` where they lead to an erased customer; ``_changed`` tells in which rows."""
    df = _mark(df, "user_id", users, "_erased_user")
    named = {c: "_erased_user" for c in columns}
    for c in (c for c in columns if c.endswith("address_id")):
        named[c] = f"_erased_{c}"
        df = _mark(df, c, addresses, named[c])
    changed = reduce(lambda a, b: a | b, [F.col(flag) & F.col(c).isNotNull() for c, flag in named.items()])
    df = df.withColumns({"_changed": changed, "_deleted": F.lit(False)})
    return df.withColumns({c: F.when(~F.col(flag), F.col(c)) for c, flag in named.items()}).drop(*set(named.values()))


def parsed_messages(log: DataFrame) -> DataFrame:
    """A message log with the fields that lead to a customer; ``_object`` is false if a value isn't one JSON object."""
    fields = {f"_{n}": F.try_variant_get("_json", f"$.{n}", "string") for n in ("user_id", "ticket_id", "email")}
    return log.withColumn("_json", json_object(F.col("value"))).withColumns(
        {**fields, "_email": trimmed(fields["_email"]), "_object": F.col("_json").isNotNull()}).drop("_json")


def without_messages(log: DataFrame, users: DataFrame, tickets: DataFrame, emails: DataFrame) -> DataFrame:
    """Marks messages from or about erased customers as ``_deleted``, and those that can't be read, since their owner is unknown."""
    df = parsed_messages(log)
    for key, erased in (("_user_id", users), ("_ticket_id", tickets), ("_email", emails)):
        df = _mark(df, key, erased, f"_erased{key}")
    gone = ~F.col("_object") | F.col("_erased_user_id") | F.col("_erased_ticket_id") | F.col("_erased_email")
    return df.select(*log.columns, gone.alias("_deleted"), F.lit(False).alias("_changed"))


def erase_customers(spark: SparkSession, source, target) -> DataFrame:
    """Write every table that holds personal data anew to ``target``, without that of users who aren't active.

    ``source`` stays as it is. The report is written last, as ``erasure_report``: once it exists, the new tables are complete and
    can take the place of the old ones. Returns it: rows before, rows deleted, and rows changed among those kept.
    """
    if source == target:
        raise ValueError("the tables are written anew, so the target must be another folder or database")
    closed = read_table(spark, source, "users").where("NOT is_active")
    users = closed.select(F.lower("user_id")).distinct()
    emails = closed.select(F.lower(trimmed("email"))).distinct()
    addresses = _mark(read_table(spark, source, "user_addresses"), "user_id", users, "_erased").where("_erased").select(F.lower("address_id")).distinct()
    logs = {t: read_table(spark, source, t) for t in MESSAGE_LOGS}
    opened = reduce(DataFrame.unionByName, [parsed_messages(log.where("topic = 'support_tickets'")) for log in logs.values()])
    tickets = _mark(opened, "_user_id", users, "_erased").where("_erased AND _ticket_id IS NOT NULL").select(F.lower("_ticket_id")).distinct()

    marked = {t: without_customers(read_table(spark, source, t), users) for t in PERSONAL}
    marked |= {t: anonymised(read_table(spark, source, t), columns, users, addresses) for t, columns in ANONYMISED.items()}
    marked |= {t: without_messages(log, users, tickets, emails) for t, log in logs.items()}
    for table, df in marked.items():
        write_table(df.where("NOT _deleted").drop("_deleted", "_changed"), target, table)
    counts = [df.agg(F.lit(table).alias("table_name"), F.count("*").alias("rows_before"), F.count_if("_deleted").alias("rows_deleted"),
                     F.count_if("_changed").alias("rows_changed")) for table, df in marked.items()]
    write_table(reduce(DataFrame.unionByName, counts), target, REPORT)
    return read_table(spark, target, REPORT)


def _counts_sql(table: str, deleted: str, changed: str = "false") -> str:
    return f"SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER ({deleted}) AS rows_deleted, count(*) FILTER ({changed}) AS rows_changed FROM {table}"


def _message_sql(log: str) -> str:
    field = "lower(CASE WHEN json_valid(value) THEN value ->> '{}' END)".format
    return _counts_sql(log, f"""NOT json_valid(value) OR json_type(CASE WHEN json_valid(value) THEN value END) <> 'OBJECT'
        OR coalesce({field("user_id")} IN (FROM u), false) OR coalesce({field("ticket_id")} IN (FROM t), false)
        OR coalesce(trim({field("email")}, {WHITE_SPACE_SQL}) IN (FROM e), false)""")


_OF_ERASED = "coalesce(lower(user_id) IN (FROM u), false)"
ERASE_CUSTOMERS_SQL = f"""
WITH u AS (SELECT lower(user_id) FROM users WHERE NOT is_active), e AS (SELECT lower(trim(email, {WHITE_SPACE_SQL})) FROM users WHERE NOT is_active),
a AS (SELECT lower(address_id) FROM user_addresses WHERE lower(user_id) IN (FROM u)),
m AS (SELECT topic, CASE WHEN json_valid(value) THEN value END AS v FROM (FROM topic_messages UNION ALL FROM user_messages)),
t AS (SELECT lower(v ->> 'ticket_id') FROM m WHERE topic = 'support_tickets' AND lower(v ->> 'user_id') IN (FROM u) AND v ->> 'ticket_id' IS NOT NULL)
{" UNION ALL ".join([_counts_sql(t, _OF_ERASED) for t in PERSONAL]
                    + [_counts_sql(t, "false", _OF_ERASED) for t in ANONYMISED if t != "order_events"]
                    + [_counts_sql("order_events", "false", _OF_ERASED + " OR lower(billing_address_id) IN (FROM a) OR lower(shipping_address_id) IN (FROM a)")]
                    + [_message_sql(t) for t in MESSAGE_LOGS])}
"""
