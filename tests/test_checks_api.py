"""The check and column helpers on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.functions.columns import activity_end, campaign_tag
from mercato.model import SESSIONS, USERS
from mercato.operators.quality import (check_not_null, check_references, check_types, check_unique,
                                       quarantine)
from mercato.plans.selections import distinct_keys, page

ID1 = "00000000-0000-4000-8000-000000000001"
ID2 = "00000000-0000-4000-8000-000000000002"


def reasons(df):
    return {r[0]: sorted(r["_reasons"]) for r in df.collect()}


def test_type_and_null_checks(spark):
    # Made-up users and sessions with deliberately broken values.
    users = spark.createDataFrame(
        [(ID1, "a@x.test", "h", '{"theme": "dark"}'), ("BAD", None, "h", "{oops"), (None, "b@x.test", None, None)],
        "user_id string, email string, password_hash string, preferences string")
    got = reasons(check_not_null(check_types(users, USERS), USERS, strict=True))
    assert got[ID1] == []
    assert got["BAD"] == ["id:user_id", "json:preferences", "null:email"]
    assert got[None] == ["null:password_hash", "null:user_id"]
    sessions = spark.createDataFrame([(ID1, "10.0.0.256", "x" * 51)], "session_id string, ip_address string, "
                                                                      "utm_campaign string")
    assert reasons(check_types(sessions, SESSIONS))[ID1] == ["ip:ip_address", "width:utm_campaign"]


def test_unique_and_reference_checks_then_quarantine(spark):
    rows = spark.createDataFrame(
        [("a", "u1", 1), ("b", "u1", 2), ("c", None, 3), ("d", None, 4), ("e", "u9", 5)],
        "id string, user_id string, seq int")
    users = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    checked = check_references(check_unique(rows, ["user_id"], ["seq"]), {"user_id": users})
    got = reasons(checked.select("id", "_reasons"))
    assert got == {"a": [], "b": ["unique:user_id"], "c": [], "d": [], "e": ["ref:user_id"]}
    held = spark.createDataFrame([("u9",)], "user_id string")
    again = reasons(check_unique(rows, ["user_id"], ["seq"], current=held).select("id", "_reasons"))
    assert again["e"] == ["unique:user_id"]
    accepted, rejected = quarantine(checked)
    assert sorted(r.id for r in accepted.collect()) == ["a", "c", "d"]
    assert rejected.columns[-1] == "reasons"


def test_campaign_tag_and_activity_end(spark):
    t = dt.datetime(2024, 3, 5, 10, 0)
    df = spark.createDataFrame([("paid_search", "spring", t), ("social", "x", t)], "channel string, slug string, ts timestamp_ntz")
    tags = [r[0] for r in df.select(campaign_tag(F.col("channel"), F.col("slug"), F.col("ts"))).collect()]
    assert tags == ["paid_search_spring_202403", None]
    ends = df.select(activity_end(F.col("ts"), minutes=F.lit(90)), activity_end(F.col("ts"), days=F.lit(2))).first()
    assert tuple(ends) == (t + dt.timedelta(minutes=90), t + dt.timedelta(days=2))


def test_page_and_distinct_keys(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "k int, v int")
    assert [r.v for r in page(df, ["v"], limit=3, offset=4).collect()] == [4, 5, 6]
    assert sorted(r.k for r in distinct_keys(df, ["k"]).collect()) == [0, 1, 2]
