"""Customer, support, sales and lookup jobs: against DuckDB statements, and in hand-worked cases with made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions import columns
from mercato.functions.ids import is_ip
from mercato.operators.quality import parse_price
from mercato.plans import customers, history, kpis, recommendations, sales, selections, support
from mercato.sources import sinks
from tests.oracle import assert_same

T0 = dt.datetime(2024, 1, 10, 12)
CASES = [
    (jobs.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    (jobs.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    (jobs.support_performance, support.SUPPORT_PERFORMANCE_SQL),
    (jobs.customer_profiles, customers.CUSTOMER_PROFILES_SQL),
    (jobs.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (jobs.sales_by_customer_group, customers.SALES_BY_CUSTOMER_GROUP_SQL),
    (jobs.build_sales_fact, sales.BUILD_SALES_FACT_SQL),
    (jobs.customer_reviews, kpis.CUSTOMER_REVIEWS_SQL),
    (jobs.campaign_performance, sales.CAMPAIGN_PERFORMANCE_SQL),
    (jobs.campaign_tag, columns.CAMPAIGN_TAGS_SQL),
    (jobs.active_user_sessions, selections.ACTIVE_USER_SESSIONS_SQL),
    (jobs.completed_orders, selections.COMPLETED_ORDERS_SQL),
    (jobs.open_tickets, selections.OPEN_TICKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same(job(spark, root), root, sql)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def later(**kw):
    return T0 + dt.timedelta(**kw)


def test_recommendations_of_a_long_session_do_not_depend_on_its_pieces(spark):
    views = [("long", f"p{i}") for i in range(12)] + [("a", "p1"), ("a", "p2"), ("b", "p1"), ("b", "p2"), ("b", None), (None, "p3")]
    views = spark.createDataFrame(views, "session_id string, product_id string")
    pairs = views.dropna().distinct()
    every = pairs.select("product_id").distinct()
    whole, split = (rows(recommendations.viewed_together(pairs, every, piece)) for piece in (200, 3))
    assert whole == split and len(whole) == 12 * 11
    products = spark.createDataFrame([(f"p{i}", i != 1) for i in range(12)], "product_id string, is_active boolean")
    best = {(r.product_id, r.rank): r for r in recommendations.product_recommendations(views, products, 2).collect()}
    assert (best["p1", 1].recommended_id, best["p1", 1].shared_sessions, best["p1", 1].score) == ("p2", 3, 1.0)
    assert (best["p2", 1].recommended_id, best["p2", 1].score) == ("p0", 1 / 3)  # p1 is not active


def test_recommendations_count_each_two_products_once(spark):
    ids = [f"{i}{'0' * 7}-0000-4000-8000-{'0' * 12}" for i in range(3)] + ["1 odd id"]
    views = spark.createDataFrame([(s, p) for s in ("a", "b") for p in ids], "session_id string, product_id string")
    products = spark.createDataFrame([(p, p != ids[0]) for p in ids], "product_id string, is_active boolean")
    marked = recommendations._marked(views, products.where("is_active"))
    assert recommendations._pairs_once(marked, ["product_id", "_active"], 200).count() == 6
    found = rows(recommendations.product_recommendations(views, products).where(F.col("product_id") == ids[0]))
    assert [r[1:] for r in found] == [(1, ids[3], 2, 1.0), (2, ids[1], 2, 1.0), (3, ids[2], 2, 1.0)]  # ties go by the text


def test_a_history_built_in_steps_equals_one_built_at_once(spark):
    sent = [("A", " Pending"), ("A", "pending\t"), ("a", "completed"), ("B", None), ("B", None), ("a", "pending"), ("b", "refunded"), (None, "x")]
    messages = [(o, s, later(minutes=i // 2), 0, i) for i, (o, s) in enumerate(sent)]
    schema = "order_id string, status string, received_at timestamp_ntz, topic_partition int, topic_offset long"
    whole = history.status_history(spark.createDataFrame(messages + messages[:3], schema))
    found = rows(whole.select("order_id", "version", "status", "is_current"))
    assert found == [("a", 1, "pending", False), ("a", 2, "completed", False), ("a", 3, "pending", True),
                     ("b", 1, None, False), ("b", 2, "refunded", True)]
    for cut in (2, 3, 5):
        early = history.status_history(spark.createDataFrame(messages[:cut], schema))
        again = history.extended_history(early, spark.createDataFrame(messages[cut - 2:], schema))  # two are delivered again
        assert rows(again) == rows(whole)


def test_support_medians_and_tickets_without_a_reply(spark):
    tickets = spark.createDataFrame([(f"t{i}", "Other", None, T0, later(hours=i) if i else None, float(i)) for i in range(5)],
                                    "ticket_id string, issue_type string, priority string, created_at timestamp_ntz, "
                                    "resolved_at timestamp_ntz, satisfaction_score double")
    agent = "Support Agent"
    messages = [("t0", agent, later(minutes=-5)), ("t0", "Customer", later(minutes=1)), ("t1", agent, later(minutes=9)),
                ("t1", agent, later(minutes=4)), ("t2", agent, later(minutes=7)), ("t3", agent, later(hours=9)), ("t4", agent, T0)]
    messages = spark.createDataFrame(messages, "ticket_id string, sender_type string, created_at timestamp_ntz")
    assert rows(support.support_performance(tickets, messages)) == [("Other", None, 5, 4, 5.5, 2.5, 2.0)]
    alone = support.support_performance(tickets.where("ticket_id = 't0'"), messages)
    assert rows(alone) == [("Other", None, 1, 0, None, None, 0.0)]


@pytest.mark.parametrize("bits", [0, 2, 26])
def test_exact_medians_by_ranges(spark, bits):
    values = {"odd": [5, 1, 900, 900, 7], "even": [3, 8, 8, 100], "one": [4], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    assert rows(support.exact_medians(df, ["g"], "v", bits)) == [("even", 8.0), ("odd", 7.0), ("one", 4.0)]


def test_every_cohort_starts_whole(spark):
    orders = [("u", T0), ("u", later(days=1)), ("u", later(days=60)), ("v", later(days=5)), (None, T0), ("w", None)]
    found = customers.customer_retention(spark.createDataFrame(orders, "user_id string, created_at timestamp_ntz"))
    january = dt.date(2024, 1, 1)
    assert rows(found) == [(january, 0, 2, 2, 100.0), (january, 2, 1, 2, 50.0)]


def test_subtotals_count_each_customer_once(spark):
    orders = spark.createDataFrame([("o1", "u"), ("o2", "u"), ("o3", "v"), ("o4", None)], "order_id string, user_id string")
    items = spark.createDataFrame([("o1", 2, Decimal("1.50")), ("o3", None, Decimal("9.00"))], "order_id string, quantity int, unit_price decimal(10,2)")
    about = spark.createDataFrame([("d1", "u", "old", None), ("d2", "u", "18-24", T0), ("d0", "u", "18-24", T0)],
                                  "demographic_id string, user_id string, age_range string, updated_at timestamp_ntz")
    about = about.withColumns({"gender": F.lit(None).cast("string"), "income_bracket": F.lit("low")})
    found = {(r.grouped_by, r.age_range): tuple(r)[4:] for r in customers.sales_by_customer_group(orders, items, about).collect()}
    assert found["", None] == (2, 3, Decimal("3.00"))
    assert found["age_range", "18-24"] == (1, 2, Decimal("3.00")) and found["age_range", None] == (1, 1, None)


def test_months_written_again_replace_only_themselves(spark, scratch):
    def write(values):
        sinks.write_months(spark.createDataFrame(values, "n int, year int, month int"), f"{scratch}/fact")
        return rows(spark.read.parquet(f"{scratch}/fact"))

    write([(1, 2024, 1), (2, 2024, 2), (3, None, None)])
    assert write([(4, 2024, 2)]) == [(1, 2024, 1), (3, None, None), (4, 2024, 2)]


def test_weekly_bundle_writes_three_reports(spark, data_root):
    assert {r.report for r in jobs.weekly_kpi_report(spark, f"{data_root}/odd").collect()} == {
        "sales_by_category", "payment_method_usage", "customer_reviews"}


def test_white_space_and_case_do_not_matter(spark):
    orders = spark.createDataFrame([("\tRefunded\n",), ("paid",)], "status string")
    assert kpis.refund_rate(orders).first()[0] == 50.0
    products = spark.createDataFrame([("AB", "C1")], "product_id string, category_id string")
    items = spark.createDataFrame([("ab", 2, Decimal("1.50"))], "product_id string, quantity int, unit_price decimal(10,2)")
    assert kpis.top_selling_products(items, products).first().total_sales == 2
    assert kpis.sales_by_category(items, products).first().total_revenue == Decimal("3.00")


def test_prices_are_rounded_once(spark):
    texts = {"\t19.99 ": "19.99", "0.004999999999999999999999": "0.00", "2.675": "2.68", "-1.005": "-1.01", ".5": "0.50", "1e3": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_price(F.col("t"))[0].alias("v"))
    assert {r.t: None if r.v is None else str(r.v) for r in df.collect()} == texts


def test_addresses_with_an_ipv4_tail(spark):
    texts = {"::FFFF:192.0.2.1": True, "::abcd:1.2.3.4": True, "1::2:1.2.3.4": True, "1:2:3:4:5:6:1.2.3.4": True,
             "1:2:3:4:5:6:7:1.2.3.4": False, "::1.2.3.256": False, "1::2::1.2.3.4": False, "::": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_ip("t").alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == texts


def test_campaign_tags_follow_the_channel(spark):
    sessions = [("a", "cpc", "paid_search_spring_202401"), ("b", "cpc", "paid_search_spring_202402"), ("c", "email", "email_"),
                ("d", "social", None), ("e", None, "email_x_202401"), ("f", "cpc", None)]
    df = spark.createDataFrame([(*s, T0) for s in sessions], "session_id string, utm_medium string, utm_campaign string, timestamp_start timestamp_ntz")
    assert rows(columns.campaign_tags(df)) == [
        ("a", "paid_search_spring_202401", True), ("b", "paid_search_spring_202401", False), ("c", None, False),
        ("d", None, True), ("e", None, False), ("f", None, False)]


def test_lookups_and_profiles(spark):
    users = spark.createDataFrame([("U1", True, T0, None), ("u2", False, T0, T0), ("u3", None, later(days=1), T0)],
                                  "user_id string, is_active boolean, registration_date timestamp_ntz, last_login timestamp_ntz")
    assert rows(selections.active_users(users)) == [("U1",)]
    products = spark.createDataFrame([("p1", True, "S1"), ("p2", None, "S1"), ("p3", False, None)], "product_id string, is_active boolean, sku string")
    assert rows(selections.active_products(products)) == [("p1",)]
    assert rows(selections.existing_skus(products)) == [("S1",)]
    carts = spark.createDataFrame([("c1", "u1", "active"), ("c2", "u2", "completed"), ("c3", "u9", "active"), ("c4", "u2", "active")],
                                  "cart_id string, user_id string, status string")
    addresses = spark.createDataFrame([("a1", "u1", "billing", True), ("a2", "u1", "shipping", False), ("a3", "u2", "shipping", True)],
                                      "address_id string, user_id string, address_type string, is_default boolean")
    assert rows(selections.checkout_candidates(carts, users, addresses)) == [("c1", "u1", "a1", None), ("c4", "u2", None, "a3")]
