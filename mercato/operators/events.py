"""JSON event messages to typed rows, and typed rows to JSON messages.

Decoding parses each message once into a VARIANT, then checks every declared
field: absent (``missing:F``), present with the wrong JSON type (``type:F``),
a malformed id (``id:F``), or an explicit null primary key (``null_key``).
A value that is not one JSON object gets ``bad_json`` and nothing else.
Unknown fields are ignored. All checks are column expressions, so a batch of
any size is decoded in one pass with no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.ids import UUID_PATTERN
from mercato.model import TABLES, TableSpec

# ISO local timestamp with T or a space and an optional fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_INTEGER = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
_NUMBER = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# How a field of each kind is written in JSON and typed afterwards; other kinds are text.
_KINDS = {"id": "id", "ts": "ts", "int": "int", "money": "money", "bool": "bool", "interval": "int"}
_TYPES = {"ts": "timestamp_ntz", "int": "int", "money": "decimal(10,2)", "bool": "boolean"}


def topic_fields(spec: TableSpec) -> list[tuple[str, str]]:
    """(field, kind) of a topic's payload: kinds are id, string, ts, int, money and bool.

    Durations are whole seconds, and a cart item's price is text, as their producers send them.
    """
    text = {"unit_price"} if spec.name == "cart_items" else set()
    return [(c.name, "string" if c.name in text else _KINDS.get(c.dtype, "string")) for c in spec.columns]


# The three topics captured as raw JSON, with their declared payload fields.
JSON_TOPICS = {t: topic_fields(TABLES[t]) for t in ("support_tickets", "ticket_messages", "wishlists")}


def _field_checks(node: Column, name: str, kind: str, first: bool) -> tuple[Column, list[Column]]:
    """The typed value and the reasons of one field, given its parsed node."""
    present = node.isNotNull()
    is_null = present & F.is_variant_null(node)
    vtype = F.schema_of_variant(node)
    if kind in ("int", "money", "bool"):
        value = F.try_variant_get(node, "$", _TYPES[kind])
        type_ok = (vtype == "BOOLEAN" if kind == "bool" else vtype.rlike(_INTEGER if kind == "int" else _NUMBER)) & value.isNotNull()
    else:
        value = F.try_variant_get(node, "$", "string")
        type_ok = vtype == F.lit("STRING")
        if kind == "ts":
            parsed = F.regexp_replace(value, "T", " ").try_cast("timestamp_ntz")
            type_ok = type_ok & value.rlike(TIMESTAMP_PATTERN) & parsed.isNotNull()
            value = parsed
        elif kind == "id":
            value = F.lower(value)
    typed_bad = present & ~is_null & ~F.coalesce(type_ok, F.lit(False))
    reasons = [
        F.when(~present, F.lit(f"missing:{name}")),
        F.when(typed_bad, F.lit(f"type:{name}")),
    ]
    if kind == "id":
        reasons.append(F.when(present & ~is_null & ~typed_bad & ~value.rlike(UUID_PATTERN), F.lit(f"id:{name}")))
    if first:
        reasons.append(F.when(is_null, F.lit("null_key")))
    return F.when(present & ~is_null & ~typed_bad, value), reasons


def json_object(text: Column) -> Column:
    """The JSON object that ``text`` is, as a VARIANT; NULL if it isn't exactly one.

    Spark's parser stops after the first value and accepts anything behind it. Inside a list, only a further item or an
    early end of the list can follow the object; the latter needs a second look, within an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    within = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & F.when(text.rlike(r"\}\s*\]"), within.isNotNull()).otherwise(True)
    value = F.try_variant_get(listed, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def decode_events(raw: DataFrame, fields: Sequence[tuple[str, str]], value_col: str = "value") -> DataFrame:
    """Decode one topic's JSON messages.

    Adds ``record_key`` (the first field when it is a JSON string), ``reasons``
    (sorted), ``ok`` and one typed column per field (NULL when the field is
    absent, null or mistyped; ids lower-cased; timestamps as ``timestamp_ntz``).
    """
    kept = [c for c in raw.columns if c not in {n for n, _ in fields}]
    # The message and its fields are columns of their own, so that each is parsed once, not once for every check.
    parsed = raw.select(*kept, json_object(F.col(value_col)).alias("_json"))
    parsed = parsed.select(*kept, F.col("_json").isNotNull().alias("_object"),
                           *[F.try_variant_get("_json", f"$.{n}", "variant").alias(f"_node_{n}") for n, _ in fields])
    typed, reasons = {}, []
    for i, (name, kind) in enumerate(fields):
        typed[name], rs = _field_checks(F.col(f"_node_{name}"), name, kind, i == 0)
        reasons += rs
    all_reasons = F.when(~F.col("_object"), F.array(F.lit("bad_json"))).otherwise(F.array_sort(F.array_compact(F.array(*reasons))))
    first = F.col(f"_node_{fields[0][0]}")
    record_key = F.when(F.schema_of_variant(first) == "STRING", F.try_variant_get(first, "$", "string"))
    decoded = parsed.select(*kept, record_key.alias("record_key"), all_reasons.alias("reasons"), *[c.alias(n) for n, c in typed.items()])
    return decoded.withColumn("ok", F.size("reasons") == 0)


def decode_topic_messages(messages: DataFrame, topics: dict[str, list[tuple[str, str]]] = JSON_TOPICS) -> DataFrame:
    """One row per distinct message of the JSON topics with its key, status and reasons."""
    distinct = messages.dropDuplicates(["topic", "topic_partition", "topic_offset"])
    parts = []
    for topic, fields in topics.items():
        d = decode_events(distinct.where(F.col("topic") == topic), fields)
        parts.append(d.select("topic", "topic_partition", "topic_offset", "record_key", "ok", "reasons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def json_value(columns: Sequence[str], separator: str = "T") -> Column:
    """A row's ``columns`` as one JSON object: compact, nulls written, timestamps with six fraction digits and
    ``separator`` before the time, decimals with their full scale, non-ASCII text kept raw."""
    stamp = f"yyyy-MM-dd'{separator}'HH:mm:ss.SSSSSS"
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false", "timestampNTZFormat": stamp, "timestampFormat": stamp})


def encode_events(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows as keyed JSON messages (see :func:`json_value`)."""
    return df.select(F.col(key).cast("string").alias("key"), json_value(columns or df.columns).alias("value"))


def decode_values(messages: DataFrame, spec: TableSpec, value_col: str = "value") -> DataFrame:
    """Typed columns of a table from its JSON messages (the inverse of :func:`encode_events`)."""
    return messages.select(F.from_json(F.col(value_col), spec.schema(),
                                       {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("_r")).select("_r.*")
