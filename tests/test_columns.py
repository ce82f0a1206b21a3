"""Column rules against plain-Python versions on small made-up rows."""

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pyarrow.parquet as pq

from mercato import jobs
from mercato.functions import columns as cols


def test_email_fingerprints_match_hashlib(spark, sf001):
    got = {r.user_id: r.email_sha256 for r in jobs.email_fingerprints(spark, sf001).collect()}
    users = pq.read_table(f"{sf001}/users.parquet").to_pylist()
    assert got == {u["user_id"]: hashlib.sha256(u["email"].encode()).hexdigest() for u in users}


def test_preferences_are_typed_without_coercion(spark):
    # Made-up preference documents, including malformed ones.
    docs = [
        ("u1", json.dumps({"language": "en", "currency": "EUR", "theme": "dark", "email_notifications": True,
                           "marketing": {"promotions": False, "newsletters": True, "product_updates": False}})),
        ("u2", json.dumps({"language": 5, "email_notifications": "true", "marketing": None, "extra": 1})),
        ("u3", '{"language": "fr", "theme": null'),
        ("u4", None),
        ("u5", json.dumps({"language": "café", "marketing": {"promotions": "yes"}})),
    ]
    df = spark.createDataFrame(docs, "user_id string, preferences string")
    got = {r.user_id: tuple(r)[1:] for r in cols.user_preferences(df).collect()}
    assert got["u1"] == ("en", "EUR", "dark", True, False, True, False)
    assert got["u2"] == (None,) * 7
    assert got["u3"] == (None,) * 7
    assert got["u4"] == (None,) * 7
    assert got["u5"] == ("café", None, None, None, None, None, None)


def test_preferences_round_trip(spark, sf001):
    typed = jobs.user_preferences(spark, sf001)
    back = cols.user_preferences(cols.preferences_to_json(typed))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, back.collect()))
    doc = json.loads(cols.preferences_to_json(typed).where("language IS NULL OR true").first().preferences)
    assert set(doc) == {"language", "currency", "theme", "email_notifications", "marketing"}


def test_derived_skus_are_unique_and_share_stored_prefixes(spark, sf001):
    derived = {r.product_id: r.sku for r in jobs.derive_sku(spark, sf001).collect()}
    non_null = [s for s in derived.values() if s is not None]
    assert len(non_null) == len(set(non_null))
    stored = {p["product_id"]: p["sku"] for p in pq.read_table(f"{sf001}/products.parquet").to_pylist()}
    for pid, sku in stored.items():
        if sku is not None and derived[pid] is not None:
            assert derived[pid].split("-")[0] == sku.split("-")[0]
    assert all(len(s.split("-")[1]) == 8 and s.split("-")[1].isupper() for s in non_null
               if any(c.isalpha() for c in s.split("-")[1]))


def test_sku_prefix_rules(spark):
    names = [("Tech & Gadgets",), ("Garden",), ("  Home  Kitchen ",), ("Bicycles Parts ",)]
    df = spark.createDataFrame(names, "name string")
    got = [r[0] for r in df.select(cols.sku_prefix(df["name"])).collect()]
    assert got == ["T&", "G", "HK", "BP"]


def test_unique_skus_redraw_collisions(spark):
    coded = spark.createDataFrame(
        [("p1", "AB", 0, "AB-00000000"), ("p2", "AB", 0, "AB-00000000"), ("p3", "AB", 0, "AB-TAKEN00")],
        "product_id string, _prefix string, _salt int, sku string")
    taken = spark.createDataFrame([("AB-TAKEN00",)], "sku string")
    out = {r.product_id: r.sku for r in cols.unique_skus(coded, taken).collect()}
    assert out["p1"] == "AB-00000000"
    assert len(set(out.values())) == 3 and "AB-TAKEN00" not in out.values()


def test_category_bands_first_matching_rule(spark):
    cats = spark.createDataFrame([("c1", "Tech Wear"), ("c2", "Garden Tools"), ("c3", "tech"), ("c4", None)],
                                 "category_id string, name string")
    prods = spark.createDataFrame([("p1", "c1"), ("p2", "c2"), ("p3", "c3"), ("p4", None), ("p5", "c9")],
                                  "product_id string, category_id string")
    got = {r.product_id: (r.rule_key, r.price_low, r.stock_high) for r in cols.category_bands(prods, cats).collect()}
    assert got == {"p1": ("Tech", 100.0, 100), "p2": ("Garden", 30.0, 150), "p3": (None, 10.0, 100),
                   "p4": (None, 10.0, 100), "p5": (None, 10.0, 100)}


def test_order_charges_round_half_up(spark):
    rows = [("o1", Decimal("100.05"), Decimal("10.01"), Decimal("20.00")),
            ("o2", Decimal("300.00"), Decimal("29.00"), Decimal("50.01")),
            ("o3", None, Decimal("1.00"), None),
            ("o4", Decimal("99999999.99"), Decimal("10000000.00"), Decimal("50.00"))]
    df = spark.createDataFrame(rows, "order_id string, total_amount decimal(10,2), tax_amount decimal(10,2), "
                                     "discount_amount decimal(10,2)")
    got = {r.order_id: tuple(r)[1:] for r in cols.order_charges(df).collect()}
    assert got["o1"] == (Decimal("10.01"), Decimal("20.01"), True, True)
    assert got["o2"] == (Decimal("30.00"), Decimal("50.00"), False, False)
    assert got["o3"] == (None, None, None, None)
    assert got["o4"] == (Decimal("10000000.00"), Decimal("50.00"), True, True)


def test_activity_times(spark):
    as_of = dt.datetime(2024, 7, 1)
    rows = [("u1", as_of - dt.timedelta(days=3, hours=23), None),
            ("u2", as_of + dt.timedelta(days=1, hours=12), as_of),
            ("u3", None, None)]
    df = spark.createDataFrame(rows, "user_id string, registration_date timestamp_ntz, last_login timestamp_ntz")
    got = {r.user_id: (r.days_since_registration, r.last_activity) for r in cols.user_activity(df, as_of).collect()}
    assert got == {"u1": (3, rows[0][1]), "u2": (-1, as_of), "u3": (None, None)}


def test_session_peak_flags(spark):
    t = dt.datetime(2024, 1, 1, 22, 59, 30)
    rows = [("s1", t, t + dt.timedelta(minutes=4, seconds=59)), ("s2", t.replace(hour=23), None),
            ("s3", t.replace(hour=17), t.replace(hour=17) - dt.timedelta(seconds=30))]
    df = spark.createDataFrame(rows, "session_id string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz")
    got = {r.session_id: tuple(r)[1:] for r in cols.session_peak_flags(df).collect()}
    assert got == {"s1": (22, True, 4), "s2": (23, False, None), "s3": (17, False, -1)}


def test_view_duration_interval(spark):
    df = spark.createDataFrame([(125,), (0,), (None,)], "s int")
    got = [r[0] for r in df.select(cols.view_duration(df["s"])).collect()]
    assert got == [dt.timedelta(minutes=2, seconds=5), dt.timedelta(0), None]


def test_flatten_categories_keys(spark):
    nested = spark.createDataFrame(
        [("Tech", "all tech", {"Phones": "phones", "Laptops ": "laptops"}), ("Empty", "nothing", {})],
        "name string, description string, subcategories map<string,string>")
    rows = {(r.main_category, r.subcategory): r for r in cols.flatten_categories(nested).collect()}
    assert set(rows) == {("Tech", None), ("Tech", "Phones"), ("Tech", "Laptops "), ("Empty", None)}
    root = rows[("Tech", None)]
    assert root.parent_key is None and rows[("Tech", "Phones")].parent_key == root.category_key
    assert len({r.category_key for r in rows.values()}) == 4
    again = {(r.main_category, r.subcategory): r.category_key for r in cols.flatten_categories(nested).collect()}
    assert again == {k: r.category_key for k, r in rows.items()}
