"""The KPIs on a small hand-worked shop, one expectation per decision they encode."""

import datetime as dt
from decimal import Decimal

import pytest

from mercato.plans import kpis

TS = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame(
        [("p1", "c1", 5), ("p2", "c1", 10), ("p3", "c2", 50)],
        "product_id string, category_id string, stock_quantity int")
    orders = spark.createDataFrame(
        [("o1", "u1", "completed", "credit_card"), ("o2", "u1", "Refunded", "paypal"),
         ("o3", "u2", "cancelled", "credit_card"), ("o4", "u3", "pending", "bank_transfer")],
        "order_id string, user_id string, status string, payment_method string")
    items = spark.createDataFrame(
        [("o1", "p1", 2, Decimal("10.00"), TS(2023, 11, 30, 23, 59, 59)),
         ("o1", "p2", 1, Decimal("5.50"), TS(2023, 11, 30, 23, 59, 59)),
         ("o2", "p1", 1, Decimal("10.00"), TS(2023, 12, 1)),
         ("o3", "p2", 4, Decimal("5.50"), TS(2023, 12, 2))],
        "order_id string, product_id string, quantity int, unit_price decimal(10,2), created_at timestamp_ntz")
    carts = spark.createDataFrame([("k1", "abandoned"), ("k2", "completed")], "cart_id string, status string")
    cart_items = spark.createDataFrame([("k1", "p1"), ("k1", "p1"), ("k1", "p3"), ("k2", "p1")],
                                       "cart_id string, product_id string")
    views = spark.createDataFrame([("p1",)] * 4 + [("p2",)] + [("p3",)] * 2, "product_id string")
    ratings = spark.createDataFrame([("p1", 5), ("p1", 4), ("p1", None)], "product_id string, rating int")
    return dict(products=products, orders=orders, items=items, carts=carts, cart_items=cart_items,
                views=views, ratings=ratings)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_total_revenue_counts_every_status(shop):
    assert one(kpis.total_revenue(shop["items"])).total_revenue == Decimal("57.50")


def test_average_order_value_skips_orders_without_lines(shop):
    v = one(kpis.average_order_value(shop["orders"], shop["items"])).average_order_value
    assert v == pytest.approx(19.166667, abs=1e-6)


def test_revenue_growth_cutoff_instant_is_current(shop):
    r = one(kpis.revenue_growth(shop["items"], "2023-12-01 00:00:00"))
    assert (r.current_revenue, r.previous_revenue) == (Decimal("32.00"), Decimal("25.50"))
    assert r.revenue_growth_rate == pytest.approx(0.254902, abs=1e-6)


def test_refund_rate_ignores_case(shop):
    assert one(kpis.refund_rate(shop["orders"])).refund_rate == 25.0


def test_abandoned_cart_rate_by_item_and_by_cart(shop):
    assert one(kpis.abandoned_cart_rate(shop["cart_items"], shop["carts"])).abandoned_cart_rate == 75.0
    by_cart = kpis.abandoned_cart_rate(shop["cart_items"], shop["carts"], grain="cart")
    assert one(by_cart).abandoned_cart_rate == 50.0


def test_top_selling_ranks_by_units_and_drops_unsold(shop):
    rows = kpis.top_selling_products(shop["items"], shop["products"]).collect()
    assert [(r.product_id, r.total_sales) for r in rows] == [("p2", 5), ("p1", 3)]
    top1 = kpis.top_selling_products(shop["items"], shop["products"], n=1).collect()
    assert [r.product_id for r in top1] == ["p2"]


def test_low_stock_is_strictly_below(shop):
    assert [r.product_id for r in kpis.low_stock_products(shop["products"]).collect()] == ["p1"]


def test_product_conversion_rate_can_exceed_100(shop):
    rows = sorted(tuple(r) for r in kpis.product_conversion_rate(shop["views"], shop["items"]).collect())
    assert rows == [("p1", 4, 2, 50.0), ("p2", 1, 2, 200.0)]


def test_sales_by_category_uses_direct_category(shop):
    rows = [tuple(r) for r in kpis.sales_by_category(shop["items"], shop["products"]).collect()]
    assert rows == [("c1", Decimal("57.50"))]


def test_customer_reviews_skip_null_ratings(shop):
    assert tuple(one(kpis.customer_reviews(shop["ratings"]))) == ("p1", 9, 2, 4.5)


def test_payment_method_usage_counts_all_statuses(shop):
    rows = dict(tuple(r) for r in kpis.payment_method_usage(shop["orders"]).collect())
    assert rows == {"credit_card": 2, "paypal": 1, "bank_transfer": 1}


def test_churn_rate_denominators(shop):
    assert one(kpis.churn_rate(shop["orders"])).churn_rate == 50.0
    assert one(kpis.churn_rate(shop["orders"], "customers")).churn_rate == pytest.approx(66.666667, abs=1e-6)


def test_conversion_funnel_needs_all_stages(shop):
    rows = [tuple(r) for r in kpis.conversion_funnel(shop["views"], shop["cart_items"], shop["items"]).collect()]
    assert len(rows) == 1
    pid, views, adds, buys, cart_conv, buy_conv = rows[0]
    assert (pid, views, adds, buys, cart_conv) == ("p1", 4, 3, 2, 75.0)
    assert buy_conv == pytest.approx(66.666667, abs=1e-6)


def test_conversion_funnel_left_keeps_viewed_products(shop):
    rows = {r.product_id: r for r in
            kpis.conversion_funnel(shop["views"], shop["cart_items"], shop["items"], how="left").collect()}
    assert set(rows) == {"p1", "p2", "p3"}
    assert (rows["p2"].cart_adds, rows["p2"].purchase_conversion) == (0, None)
    assert rows["p3"].purchases == 0


def test_empty_inputs_give_null_not_errors(spark, shop):
    empty_items = shop["items"].limit(0)
    assert one(kpis.total_revenue(empty_items)).total_revenue is None
    assert one(kpis.refund_rate(shop["orders"].limit(0))).refund_rate is None
    assert one(kpis.churn_rate(shop["orders"].limit(0))).churn_rate is None
    r = one(kpis.revenue_growth(empty_items, "2023-12-01 00:00:00"))
    assert (r.current_revenue, r.previous_revenue, r.revenue_growth_rate) == (None, None, None)
