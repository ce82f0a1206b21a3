"""Physical plans: filters and projections reach the scan, and no Python runs in a plan."""

import pytest

from mercato import jobs


def plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_low_stock_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan(jobs.low_stock_products(spark, sf001))
    assert "PushedFilters: [IsNotNull(stock_quantity), LessThan(stock_quantity,10)]" in text


def test_total_revenue_reads_only_needed_columns(spark, sf001):
    text = plan(jobs.total_revenue(spark, sf001))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    for needed in ("order_item_id", "quantity", "unit_price", "received_at"):
        assert needed in schema
    for unused in ("discount_amount", "created_at", "order_id"):
        assert unused not in schema


NAMES = ["total_revenue", "average_order_value", "revenue_growth", "refund_rate", "abandoned_cart_rate",
         "top_selling_products", "product_conversion_rate", "sales_by_category", "payment_method_usage",
         "churn_rate", "conversion_funnel", "checkout_candidates", "cart_product_candidates",
         "user_preferences", "decode_topic_messages", "audit_references", "derive_sku"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_pair_page_never_plans_a_cartesian_product(spark, sf001):
    text = plan(jobs.cart_product_candidates(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
