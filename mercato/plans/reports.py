"""Scheduled KPI bundles written as Parquet directories.

A bundle reduces each capture once to the stored or current table (held for the
run if several KPIs need it, released after), applies the optional
``[start, end)`` window to each fact table's time column, computes its KPIs
and replaces ``<root>/<cadence>_kpis/<report>`` for each. It returns the
written reports with their row counts, counted on the written files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import kpis
from mercato.plans import snapshot as snap
from mercato.sources.sinks import write_report

# Time column of each fact table, used by the report window.
WINDOW_COLUMNS = {"order_items": "created_at", "order_events": "created_at",
                  "cart_items": "added_timestamp", "product_views": "view_timestamp", "ratings": "created_at"}

CADENCE_INPUTS = {
    "daily": ("order_items", "order_events", "cart_items", "cart_events", "products", "product_views"),
    "weekly": ("order_items", "order_events", "products"),
    "monthly": ("order_events", "product_views", "cart_items", "order_items"),
}


# The columns that the KPIs read of each capture, besides its key.
FACT_COLUMNS = {
    "order_items": ("order_id", "product_id", "quantity", "unit_price", "created_at"),
    "order_events": ("user_id", "status", "payment_method", "created_at"),
    "cart_items": ("cart_id", "product_id", "added_timestamp"),
    "cart_events": ("status",),
    "product_views": ("product_id", "view_timestamp"),
}


class _Facts:
    """Stored and current tables of one snapshot, windowed on their time columns.

    A capture is reduced once, to the columns that KPIs read; the result is kept on the executors if more than one KPI asks for it.
    """

    def __init__(self, tables: Mapping[str, DataFrame], start=None, end=None):
        self.t, self.start, self.end = tables, start, end
        self.reduced: dict[tuple[str, bool], DataFrame] = {}
        self.kept: list[DataFrame] = []

    def _fact(self, capture: str, reduce: Callable[..., DataFrame], lower: bool) -> DataFrame:
        df = self.reduced.get((capture, lower))
        if df is None:
            df = reduce(self.t[capture], lower, FACT_COLUMNS[capture])
            if capture in WINDOW_COLUMNS:
                df = snap.in_window(df, WINDOW_COLUMNS[capture], self.start, self.end)
            self.reduced[capture, lower] = df
        elif all(df is not k for k in self.kept):
            self.kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))  # the first KPI uses it too, as none has run yet
        return df

    def release(self) -> None:
        for df in self.kept:
            df.unpersist()

    def order_items(self, lower: bool) -> DataFrame:
        return self._fact("order_items", snap.stored_order_items, lower)

    def orders(self, lower: bool) -> DataFrame:
        return self._fact("order_events", snap.current_orders, lower)

    def cart_items(self) -> DataFrame:
        return self._fact("cart_items", snap.stored_cart_items, True)

    def carts(self) -> DataFrame:
        return self._fact("cart_events", snap.current_carts, True)

    def views(self) -> DataFrame:
        return self._fact("product_views", snap.stored_views, True)

    def products(self) -> DataFrame:
        return self.t["products"]


def daily_kpis(f: _Facts, cutoff, low_stock: int = 10) -> dict[str, DataFrame]:
    return {
        "total_revenue": kpis.total_revenue(f.order_items(False)),
        "aov": kpis.average_order_value(f.orders(True), f.order_items(True)),
        "revenue_growth": kpis.revenue_growth(f.order_items(False), cutoff),
        "refund_rate": kpis.refund_rate(f.orders(False)),
        "abandoned_cart_rate": kpis.abandoned_cart_rate(f.cart_items(), f.carts()),
        "top_selling_products": kpis.top_selling_products(f.order_items(True), f.products()),
        "low_stock_products": kpis.low_stock_products(f.products(), low_stock),
        "product_conversion_rate": kpis.product_conversion_rate(f.views(), f.order_items(True)),
    }


def weekly_kpis(f: _Facts, ratings: DataFrame | None = None) -> dict[str, DataFrame]:
    out = {
        "sales_by_category": kpis.sales_by_category(f.order_items(True), f.products()),
        "payment_method_usage": kpis.payment_method_usage(f.orders(False)),
    }
    if ratings is not None:
        out["customer_reviews"] = kpis.customer_reviews(snap.in_window(ratings, WINDOW_COLUMNS["ratings"], f.start, f.end))
    return out


def monthly_kpis(f: _Facts) -> dict[str, DataFrame]:
    return {
        "churn_rate": kpis.churn_rate(f.orders(False)),
        "conversion_funnel": kpis.conversion_funnel(f.views(), f.cart_items(), f.order_items(True)),
    }


def run_reports(spark: SparkSession, tables: Mapping[str, DataFrame], cadence: str, root: str,
                start=None, end=None, cutoff="2024-04-01 00:00:00", ratings: DataFrame | None = None) -> DataFrame:
    """Write one cadence's bundle under ``<root>/<cadence>_kpis`` and list what was written."""
    facts = _Facts(tables, start, end)
    try:
        if cadence == "daily":
            frames = daily_kpis(facts, cutoff)
        elif cadence == "weekly":
            frames = weekly_kpis(facts, ratings)
        elif cadence == "monthly":
            frames = monthly_kpis(facts)
        else:
            raise ValueError("cadence is daily, weekly or monthly")
        folder = f"{root.rstrip('/')}/{cadence}_kpis"
        for name, df in frames.items():
            write_report(df, folder, name)
    finally:
        facts.release()
    counts = [spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count") for name in frames]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
