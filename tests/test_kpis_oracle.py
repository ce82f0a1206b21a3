"""Each KPI job against its DuckDB statement over the sf0.01 tables."""

import pytest

from mercato import jobs
from mercato.plans import kpis
from tests.oracle import assert_same

CASES = [
    (jobs.total_revenue, kpis.TOTAL_REVENUE_SQL, False),
    (jobs.average_order_value, kpis.AVERAGE_ORDER_VALUE_SQL, False),
    (jobs.revenue_growth, kpis.REVENUE_GROWTH_SQL, False),
    (jobs.refund_rate, kpis.REFUND_RATE_SQL, False),
    (jobs.abandoned_cart_rate, kpis.ABANDONED_CART_RATE_SQL, False),
    (jobs.abandoned_cart_rate_by_cart, kpis.ABANDONED_CART_RATE_BY_CART_SQL, False),
    (jobs.top_selling_products, kpis.TOP_SELLING_PRODUCTS_SQL, True),
    (jobs.top_n_selling_products, kpis.TOP_N_SELLING_PRODUCTS_SQL, True),
    (jobs.low_stock_products, kpis.LOW_STOCK_PRODUCTS_SQL, False),
    (jobs.product_conversion_rate, kpis.PRODUCT_CONVERSION_RATE_SQL, False),
    (jobs.sales_by_category, kpis.SALES_BY_CATEGORY_SQL, False),
    (jobs.payment_method_usage, kpis.PAYMENT_METHOD_USAGE_SQL, False),
    (jobs.churn_rate, kpis.CHURN_RATE_SQL, False),
    (jobs.churn_rate_by_customers, kpis.CHURN_RATE_BY_CUSTOMERS_SQL, False),
    (jobs.conversion_funnel, kpis.CONVERSION_FUNNEL_SQL, False),
    (jobs.conversion_funnel_all_products, kpis.CONVERSION_FUNNEL_ALL_PRODUCTS_SQL, False),
    (jobs.daily_revenue, kpis.DAILY_REVENUE_SQL, True),
    (jobs.abandonment_by_device, kpis.ABANDONMENT_BY_DEVICE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kpi_matches_sql(spark, data_root, job, sql, ordered, scale):
    root = f"{data_root}/{scale}"
    assert_same(job(spark, root), root, sql, ordered)
