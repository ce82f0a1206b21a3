"""Bulk loads, catalogue copies, partitioned export, audits and report bundles."""

import datetime as dt
import ipaddress
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

from mercato import jobs
from mercato.model import TABLES
from mercato.plans import reports
from mercato.sources import sinks
from mercato.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1)


def users_frame(spark, rows):
    cols = ["user_id", "email", "password_hash", "first_name", "preferences", "created_at"]
    schema = "user_id string, email string, password_hash string, first_name string, preferences string, " \
             "created_at timestamp_ntz"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def test_load_user_profiles_counts_add_up(spark, sf001):
    out = {r.table_name: (r.accepted, r.rejected) for r in jobs.load_user_profiles(spark, sf001).collect()}
    for name, (acc, rej) in out.items():
        assert acc + rej == pq.read_metadata(f"{sf001}/{name}.parquet").num_rows


def test_copy_describe_and_ensure(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in
              sinks.copy_tables(spark, sf001, scratch, "user%", ["users", "user_addresses", "products"]).collect()}
    assert counts == {t: pq.read_metadata(f"{sf001}/{t}.parquet").num_rows for t in ("users", "user_addresses")}
    described = {(r.table_name, r.column_name): (r.ordinal, r.data_type)
                 for r in sinks.describe_tables(spark, scratch, ["users"]).collect()}
    assert described[("users", "user_id")] == (1, "string")
    assert described[("users", "registration_date")][1] == "timestamp_ntz"
    first = {r.table_name: (r.created, r.row_count) for r in sinks.ensure_tables(spark, scratch, TABLES.values()).collect()}
    assert first["users"] == (False, counts["users"]) and first["orders"] == (True, 0)
    again = {r.table_name: r.created for r in sinks.ensure_tables(spark, scratch, TABLES.values()).collect()}
    assert not any(again.values())
    assert read_table(spark, scratch, "orders").schema == TABLES["orders"].schema()


def test_partitioned_export_replaces_only_written_partitions(spark, scratch):
    path = os.path.join(scratch, "orders")
    schema = "order_id string, created_at timestamp_ntz"
    first = spark.createDataFrame([("a", dt.datetime(2024, 1, 5)), ("b", dt.datetime(2024, 2, 5)), ("c", None)], schema)
    sinks.write_partitioned(first, path, "created_at")
    second = spark.createDataFrame([("d", dt.datetime(2024, 2, 9))], schema)
    written = [tuple(r) for r in sinks.write_partitioned(second, path, "created_at").collect()]
    assert written == [(2024, 2, 1)]
    back = sorted((r.order_id, r.year, r.month) for r in spark.read.parquet(path).collect())
    assert back == [("a", 2024, 1), ("c", None, None), ("d", 2024, 2)]


def test_audit_types_matches_python(spark, data_root):
    root = f"{data_root}/odd"
    got = {r.column_name: r.bad_messages for r in jobs.audit_types(spark, root).collect()}
    rows = pq.read_table(f"{root}/sessions.parquet").to_pylist()
    seen, distinct = set(), []
    for r in rows:
        if (r["topic_partition"], r["topic_offset"]) not in seen:
            seen.add((r["topic_partition"], r["topic_offset"]))
            distinct.append(r)
    uuid = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")

    def bad_ip(s):
        try:
            ipaddress.ip_address(s)
            return False
        except ValueError:
            return True

    want = {"session_id": sum(1 for r in distinct if r["session_id"] and not uuid.fullmatch(r["session_id"].lower())),
            "user_id": sum(1 for r in distinct if r["user_id"] and not uuid.fullmatch(r["user_id"].lower())),
            "ip_address": sum(1 for r in distinct if r["ip_address"] is not None and bad_ip(r["ip_address"]))}
    for col, width in TABLES["sessions"].widths.items():
        want[col] = sum(1 for r in distinct if r[col] is not None and len(r[col]) > width)
    assert got == want


def test_daily_report_holds_the_kpi_rows_and_reruns_the_same(spark, sf001, scratch):
    tables = {t: read_table(spark, sf001, t) for t in reports.CADENCE_INPUTS["daily"]}
    listed = {r.report: r.row_count for r in reports.run_reports(spark, tables, "daily", scratch).collect()}
    assert set(listed) == {"total_revenue", "aov", "revenue_growth", "refund_rate", "abandoned_cart_rate",
                           "top_selling_products", "low_stock_products", "product_conversion_rate"}
    top = spark.read.parquet(f"{scratch}/daily_kpis/top_selling_products")
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, jobs.top_selling_products(spark, sf001).collect()))
    aov = spark.read.parquet(f"{scratch}/daily_kpis/aov").first()[0]
    assert aov == jobs.average_order_value(spark, sf001).first()[0]
    again = {r.report: r.row_count for r in reports.run_reports(spark, tables, "daily", scratch).collect()}
    assert again == listed


def test_report_window_filters_fact_tables(spark, sf001, scratch):
    tables = {t: read_table(spark, sf001, t) for t in reports.CADENCE_INPUTS["weekly"]}
    reports.run_reports(spark, tables, "weekly", scratch, start="2024-02-01", end="2024-03-01")
    total = sum((r.total_revenue or Decimal(0)) for r in
                spark.read.parquet(f"{scratch}/weekly_kpis/sales_by_category").collect())
    items = pq.read_table(f"{sf001}/order_items.parquet").to_pylist()
    items.sort(key=lambda r: (r["received_at"], r["topic_partition"], r["topic_offset"]))
    first, products = {}, {p["product_id"] for p in pq.read_table(f"{sf001}/products.parquet").to_pylist()}
    for r in items:
        if r["order_item_id"] is not None:
            first.setdefault(r["order_item_id"], r)
    want = sum(r["unit_price"] * r["quantity"] for r in first.values()
               if r["created_at"] and dt.datetime(2024, 2, 1) <= r["created_at"] < dt.datetime(2024, 3, 1)
               and r["product_id"] and r["product_id"].lower() in products
               and r["unit_price"] is not None and r["quantity"] is not None)
    assert total == want
