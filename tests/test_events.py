"""JSON decoding reasons and the encode/decode round trip."""

import json

from pyspark.sql import functions as F

from mercato import jobs
from mercato.model import ORDERS
from mercato.operators.events import JSON_TOPICS, decode_events, decode_values, json_object


def decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [(r.record_key, r.reasons, r.ok) for r in decode_events(df, JSON_TOPICS["wishlists"]).collect()]


GOOD = {"wishlist_id": "6940A8C1-2262-4d21-a78c-25e434510cc0", "user_id": None,
        "product_id": "17898fe3-4e86-4b6b-ab42-13174ef90610", "added_timestamp": "2024-05-08 02:27:00",
        "removed_timestamp": None, "notes": "café"}


def test_reasons_per_message(spark):
    values = [
        json.dumps(GOOD),
        json.dumps({**GOOD, "extra": 1}),
        json.dumps({k: v for k, v in GOOD.items() if k != "notes"}),
        json.dumps({**GOOD, "wishlist_id": None}),
        json.dumps({**GOOD, "product_id": "17898fe3-4e86"}),
        json.dumps({**GOOD, "notes": 7, "added_timestamp": "2024-05-08"}),
        json.dumps(GOOD)[:40],
        "[1, 2]",
        json.dumps({**GOOD, "wishlist_id": 12}),
    ]
    got = decode(spark, values)
    assert got[0] == (GOOD["wishlist_id"], [], True)
    assert got[1][1:] == ([], True)
    assert got[2][1] == ["missing:notes"]
    assert got[3] == (None, ["null_key"], False)
    assert got[4][1] == ["id:product_id"]
    assert got[5][1] == ["type:added_timestamp", "type:notes"]
    assert got[6] == (None, ["bad_json"], False)
    assert got[7] == (None, ["bad_json"], False)
    assert got[8] == (None, ["type:wishlist_id"], False)


def test_encoded_orders_decode_to_the_same_rows(spark, sf001):
    encoded = jobs.encode_events(spark, sf001)
    current = jobs.current_orders(spark, sf001)
    back = decode_values(encoded, ORDERS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, current.collect()))
    sample = json.loads(encoded.first().value)
    assert list(sample) == ORDERS.column_names
    text = encoded.first().value
    assert ", " not in text and '": ' not in text


def test_decode_topic_messages_has_one_row_per_message(spark, data_root):
    root = f"{data_root}/odd"
    out = jobs.decode_topic_messages(spark, root)
    n = spark.read.parquet(f"{root}/topic_messages.parquet").dropDuplicates(
        ["topic", "topic_partition", "topic_offset"]).count()
    assert out.count() == n
    assert out.where("ok != (size(reasons) = 0)").count() == 0


def test_only_one_whole_object_is_a_message(spark):
    values = {'{"a": [{"b": 1}]}': True, ' {} ': True, '{} {}': False, '{},{}': False, '{}]': False, '{}],[{}': False, '{}} ': False, '{} x': False,
              '[]': False, '1': False, '': False, '{"a": 1': False, '{"a": "} ]"}': True, '{}, "k": 1': False}
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", json_object(F.col("v")).isNotNull().alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == values
