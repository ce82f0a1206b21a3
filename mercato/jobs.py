"""Ready-to-run jobs over a catalogue folder.

Each function takes a session and the folder holding the shop's tables (one
``<table>.parquet`` per table) and returns the job's result frame. They read
the topic captures, reduce them to the stored tables and call the library's
operators with the shop's standard parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as cols
from mercato.functions.ids import lower_ids, short_key, trimmed
from mercato.model import ARRIVAL, CATALOGUE, ORDERS, SESSIONS, TABLES
from mercato.operators import events
from mercato.operators.merge import current_rows, first_arrivals, insert_if_absent
from mercato.plans import (audits, customers, erasure, history, kpis, loads, profiles, recommendations, reminders, reports, sales,
                           selections, support, visits)
from mercato.plans import snapshot as snap
from mercato.session import checkpoint_root, work_folder
from mercato.sources import sinks
from mercato.sources.tables import read_table, table_path
from mercato.sources.topics import JsonTopics
from mercato.streaming import ingest as stream_ingest
from mercato.streaming import replay

# Parameters of the standard reports.
GROWTH_CUTOFF = "2024-04-01 00:00:00"
TOP_N = 10
LOW_STOCK_THRESHOLD = 10


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------- KPIs

# Columns each report reads from the reduced captures; projecting them before
# the keyed reduction keeps every scan to those columns.
REVENUE = ("quantity", "unit_price")


def total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_revenue(snap.stored_order_items(_t(spark, root, "order_items"), columns=REVENUE))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return kpis.average_order_value(
        snap.current_orders(_t(spark, root, "order_events"), lower=True, columns=()),
        snap.stored_order_items(_t(spark, root, "order_items"), lower=True, columns=("order_id", *REVENUE)))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpis.revenue_growth(snap.stored_order_items(_t(spark, root, "order_items"),
                                                       columns=(*REVENUE, "created_at")), GROWTH_CUTOFF)


def refund_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.refund_rate(snap.current_orders(_t(spark, root, "order_events"), columns=("status",)))


def abandoned_cart_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.abandoned_cart_rate(snap.stored_cart_items(_t(spark, root, "cart_items"), True, ("cart_id",)),
                                    snap.current_carts(_t(spark, root, "cart_events"), True, ("status",)))


def abandoned_cart_rate_by_cart(spark: SparkSession, root: str) -> DataFrame:
    return kpis.abandoned_cart_rate(snap.stored_cart_items(_t(spark, root, "cart_items"), True, ("cart_id",)),
                                    snap.current_carts(_t(spark, root, "cart_events"), True, ("status",)),
                                    grain="cart")


def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_selling_products(
        snap.stored_order_items(_t(spark, root, "order_items"), True, ("product_id", "quantity")),
        _t(spark, root, "products"))


def top_n_selling_products(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_selling_products(
        snap.stored_order_items(_t(spark, root, "order_items"), True, ("product_id", "quantity")),
        _t(spark, root, "products"), n=TOP_N)


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return kpis.low_stock_products(_t(spark, root, "products"), LOW_STOCK_THRESHOLD)


def product_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.product_conversion_rate(snap.stored_views(_t(spark, root, "product_views"), True, ("product_id",)),
                                        snap.stored_order_items(_t(spark, root, "order_items"), True, ("product_id",)))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return kpis.sales_by_category(
        snap.stored_order_items(_t(spark, root, "order_items"), True, ("product_id", *REVENUE)),
        _t(spark, root, "products"))


def payment_method_usage(spark: SparkSession, root: str) -> DataFrame:
    return kpis.payment_method_usage(snap.current_orders(_t(spark, root, "order_events"), columns=("payment_method",)))


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.churn_rate(snap.current_orders(_t(spark, root, "order_events"), columns=("user_id",)))


def churn_rate_by_customers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.churn_rate(snap.current_orders(_t(spark, root, "order_events"), columns=("user_id",)),
                           denominator="customers")


def _funnel_stages(spark: SparkSession, root: str):
    pid = ("product_id",)
    return (snap.stored_views(_t(spark, root, "product_views"), True, pid),
            snap.stored_cart_items(_t(spark, root, "cart_items"), True, pid),
            snap.stored_order_items(_t(spark, root, "order_items"), True, pid))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.conversion_funnel(*_funnel_stages(spark, root))


def conversion_funnel_all_products(spark: SparkSession, root: str) -> DataFrame:
    return kpis.conversion_funnel(*_funnel_stages(spark, root), how="left")


# ------------------------------------------------------------- selections

PAGE_LIMIT = 100
PAGE_OFFSET = 0
ACTIVITY_AS_OF = "2024-07-01 00:00:00"


def active_users(spark: SparkSession, root: str) -> DataFrame:
    return selections.active_users(_t(spark, root, "users"))


def active_products(spark: SparkSession, root: str) -> DataFrame:
    return selections.active_products(_t(spark, root, "products"))


def active_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return selections.active_user_sessions(snap.stored_sessions(_t(spark, root, "sessions"), True, ("user_id",)),
                                           _t(spark, root, "users"))


def cart_product_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.cart_product_candidates(snap.current_carts(_t(spark, root, "cart_events"),
                                                                 columns=("user_id", "session_id", "status")),
                                              _t(spark, root, "products"), PAGE_LIMIT, PAGE_OFFSET)


def order_product_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.order_product_candidates(snap.current_orders(_t(spark, root, "order_events"),
                                                                   columns=("status",)),
                                               _t(spark, root, "products"), PAGE_LIMIT, PAGE_OFFSET)


def wishlist_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.wishlist_candidates(_t(spark, root, "users"), _t(spark, root, "products"),
                                          PAGE_LIMIT, PAGE_OFFSET)


def checkout_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.checkout_candidates(snap.current_carts(_t(spark, root, "cart_events"), True,
                                                             ("user_id", "status")),
                                          _t(spark, root, "users"), _t(spark, root, "user_addresses"))


def completed_orders(spark: SparkSession, root: str) -> DataFrame:
    return selections.completed_orders(snap.current_orders(_t(spark, root, "order_events"), True,
                                                           ("user_id", "status")),
                                       _t(spark, root, "users"))


def _tickets(spark: SparkSession, root: str, **fields: str) -> DataFrame:
    """Support tickets as first sent, with the given fields (name to kind)."""
    return support.first_versions(_t(spark, root, "topic_messages"), "support_tickets", "ticket_id", fields)


def open_tickets(spark: SparkSession, root: str) -> DataFrame:
    return selections.open_tickets(_tickets(spark, root, status="string"))


def existing_skus(spark: SparkSession, root: str) -> DataFrame:
    return selections.existing_skus(_t(spark, root, "products"))


# --------------------------------------------------------------- profiles

def user_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiles.user_stats(_t(spark, root, "users"))


def age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.age_distribution(_t(spark, root, "user_demographics"))


def address_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.address_distribution(_t(spark, root, "user_addresses"))


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    return profiles.category_tree(_t(spark, root, "product_categories"))


def product_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.product_distribution(_t(spark, root, "product_categories"), _t(spark, root, "products"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.table_row_counts({t: _t(spark, root, t) for t in CATALOGUE})


# --------------------------------------------------------- column rules

def email_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return cols.hash_column(_t(spark, root, "users"), "email", "email_sha256").select("user_id", "email_sha256")


def user_preferences(spark: SparkSession, root: str) -> DataFrame:
    return cols.user_preferences(_t(spark, root, "users"))


def preferences_to_json(spark: SparkSession, root: str) -> DataFrame:
    return cols.preferences_to_json(cols.user_preferences(_t(spark, root, "users")))


def derive_sku(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return cols.derive_sku(_t(spark, root, "products"), _t(spark, root, "product_categories"))


def category_bands(spark: SparkSession, root: str) -> DataFrame:
    return cols.category_bands(_t(spark, root, "products"), _t(spark, root, "product_categories"))


def order_charges(spark: SparkSession, root: str) -> DataFrame:
    return cols.order_charges(snap.current_orders(_t(spark, root, "order_events"),
                                                  columns=("total_amount", "tax_amount", "discount_amount")))


def line_discount_caps(spark: SparkSession, root: str) -> DataFrame:
    return cols.line_discount_caps(snap.stored_order_items(_t(spark, root, "order_items"),
                                                           columns=(*REVENUE, "discount_amount")))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return cols.user_activity(_t(spark, root, "users"), ACTIVITY_AS_OF)


def session_peak_flags(spark: SparkSession, root: str) -> DataFrame:
    return cols.session_peak_flags(snap.stored_sessions(_t(spark, root, "sessions"),
                                                        columns=("timestamp_start", "timestamp_end")))


def view_durations(spark: SparkSession, root: str) -> DataFrame:
    v = snap.stored_views(_t(spark, root, "product_views"), columns=("view_duration",))
    return v.select("view_id", cols.view_duration(v["view_duration"]).alias("view_duration"))


# ---------------------------------------------------------------- events

def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return events.decode_topic_messages(_t(spark, root, "topic_messages"))


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    return events.encode_events(snap.current_orders(_t(spark, root, "order_events")), "order_id")


# ---------------------------------------------------------------- ingest

def _ingest(spark: SparkSession, root: str, table: str, strict: bool = False) -> DataFrame:
    """Stream the captures in ``root`` into a fresh stored catalogue; return one table."""
    ctx = stream_ingest.IngestContext(spark, root, work_folder(spark, "ingest"))
    stream_ingest.ingest(ctx, root, [table], strict=[table] if strict else [])
    return stream_ingest.stored_table(ctx, table)


def ingest_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "sessions")


def ingest_product_views(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "product_views")


def ingest_carts(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "carts")


def ingest_carts_strict(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "carts", strict=True)


def ingest_cart_items(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "cart_items")


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "orders")


def ingest_orders_strict(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "orders", strict=True)


def ingest_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "order_items")


def ingest_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "support_tickets")


def ingest_ticket_messages(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "ticket_messages")


def ingest_wishlists(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "wishlists")


def ingest_users_topic(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups streamed into the users table beside the users loaded in bulk."""
    return _ingest(spark, root, "users")


def replay_topics_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish the typed captures as JSON messages, ingest those, and return the stored rows in the same form."""
    ctx = stream_ingest.IngestContext(spark, root, work_folder(spark, "ingest"))
    topics = JsonTopics(work_folder(spark, "topics"))
    for table in replay.TYPED_TOPICS:
        replay.publish_capture(ctx, table, topics)
    stream_ingest.ingest(ctx, topics, replay.TYPED_TOPICS)
    return reduce(DataFrame.unionByName, [replay.stored_messages(ctx, table) for table in replay.TYPED_TOPICS])


def _backfill(spark: SparkSession, root: str) -> stream_ingest.IngestContext:
    ctx = stream_ingest.IngestContext(spark, root, work_folder(spark, "backfill"))
    stream_ingest.ingest(ctx, root, stream_ingest.INGEST_ORDER)
    return ctx


def backfill_all_topics(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest.backfill_report(_backfill(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest.quarantine_report(_backfill(spark, root))


# ------------------------------------------------------------ change logs

SESSION_MERGE_CUTOFF = "2024-04-01 00:00:00"


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    return snap.current_orders(_t(spark, root, "order_events"))


def current_carts(spark: SparkSession, root: str) -> DataFrame:
    return snap.current_carts(_t(spark, root, "cart_events"))


def insert_new_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions up to the cutoff, merged with the messages received after it."""
    capture = _t(spark, root, "sessions")
    cut = F.lit(SESSION_MERGE_CUTOFF).cast("timestamp_ntz")
    current = first_arrivals(capture.where(F.col("received_at") < cut), "session_id")
    incoming = capture.where(F.col("received_at") >= cut)
    return insert_if_absent(current, incoming, "session_id").select(*SESSIONS.column_names)


# ----------------------------------------------------------------- audits

def audit_types(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_types(_t(spark, root, "sessions"))


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_not_null(snap.current_orders(_t(spark, root, "order_events"), columns=ORDERS.strict))


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    users = _t(spark, root, "users")
    return audits.audit_unique_keys([
        ("users", "email", users, ["email"]),
        ("users", "lower(trim(email))", users, [F.lower(trimmed("email"))]),
        ("products", "sku", _t(spark, root, "products"), ["sku"]),
        ("sessions", "user_id,timestamp_start",
         snap.stored_sessions(_t(spark, root, "sessions"), True, ("user_id", "timestamp_start")),
         ["user_id", "timestamp_start"]),
        ("product_views", "session_id,view_timestamp",
         snap.stored_views(_t(spark, root, "product_views"), True, ("session_id", "view_timestamp")),
         ["session_id", "view_timestamp"]),
        ("cart_items", "cart_id,added_timestamp",
         snap.stored_cart_items(_t(spark, root, "cart_items"), True, ("cart_id", "added_timestamp")),
         ["cart_id", "added_timestamp"]),
        ("order_events", "user_id,created_at",
         snap.current_orders(_t(spark, root, "order_events"), True, ("user_id", "created_at")),
         ["user_id", "created_at"]),
    ])


def _references(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The keys and references of each audited table, lower-cased: static tables as they are, captures reduced."""
    reduced = {"sessions": snap.stored_sessions, "product_views": snap.stored_views, "cart_events": snap.current_carts,
               "cart_items": snap.stored_cart_items, "order_events": snap.current_orders, "order_items": snap.stored_order_items}
    found = {}
    for table in {t for child, _, parent, _ in audits.REFERENCES for t in (child, parent)}:
        columns = [c for child, c, _, _ in audits.REFERENCES if child == table]
        if table in reduced:
            found[table] = reduced[table](_t(spark, root, table), True, columns)
        else:
            found[table] = _ids(spark, root, table).select(TABLES[table].key, *columns)
    return found


def audit_references(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_references(audits.references_from(_references(spark, root)))


# ---------------------------------------------------------------- reports

def _report(spark: SparkSession, root: str, cadence: str, ratings: DataFrame | None = None) -> DataFrame:
    tables = {t: _t(spark, root, t) for t in reports.CADENCE_INPUTS[cadence]}
    return reports.run_reports(spark, tables, cadence, work_folder(spark, "reports"), cutoff=GROWTH_CUTOFF, ratings=ratings)


def daily_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "daily")


def weekly_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "weekly", ratings=_t(spark, root, "ratings"))


def monthly_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, "monthly")


# -------------------------------------------------------------- catalogue

def copy_tables(spark: SparkSession, root: str) -> DataFrame:
    return sinks.copy_tables(spark, root, work_folder(spark, "copy"), "%", CATALOGUE)


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    return sinks.describe_tables(spark, root, CATALOGUE)


def export_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    orders = snap.current_orders(_t(spark, root, "order_events"))
    return sinks.write_partitioned(orders, f"{work_folder(spark, 'export')}/orders", "created_at")


# ------------------------------------------------------------------ loads

def load_categories(spark: SparkSession, root: str) -> DataFrame:
    """Load the category rows twice into an empty target; the second load changes nothing."""
    target = work_folder(spark, "load")
    frame = _t(spark, root, "product_categories")
    loads.load_categories(spark, frame, target)
    loads.load_categories(spark, frame, target)
    return read_table(spark, target, "product_categories")


def load_users(spark: SparkSession, root: str) -> DataFrame:
    target = work_folder(spark, "load")
    loads.load_users(spark, _t(spark, root, "users"), target)
    return read_table(spark, target, "users")


def load_products(spark: SparkSession, root: str) -> DataFrame:
    target = work_folder(spark, "load")
    loads.load_products(spark, _t(spark, root, "products"), _t(spark, root, "product_categories"), target)
    return read_table(spark, target, "products")


def load_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    target = work_folder(spark, "load")
    users = _t(spark, root, "users")
    results = {spec.name: loads.load_profiles(spark, _t(spark, root, spec.name), spec, users, target)
               for spec in loads.PROFILE_SPECS}
    return loads.load_counts(results)


# ------------------------------------------------------- added shop reports

def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and orders per day of the stored order lines."""
    return kpis.daily_revenue(snap.stored_order_items(_t(spark, root, "order_items"), True,
                                                      ("order_id", *REVENUE, "created_at")))


def abandonment_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Current carts and their abandonment share per device of the cart's session."""
    return kpis.abandonment_by_device(
        snap.current_carts(_t(spark, root, "cart_events"), True, ("session_id", "status")),
        snap.stored_sessions(_t(spark, root, "sessions"), True, ("device_type",)))


def customer_reviews(spark: SparkSession, root: str) -> DataFrame:
    return kpis.customer_reviews(_t(spark, root, "ratings"))


def campaign_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each stored session's campaign tag as the naming rule makes it, and whether its campaign follows the rule."""
    return cols.campaign_tags(snap.stored_sessions(_t(spark, root, "sessions"), True,
                                                   ("utm_medium", "utm_campaign", "timestamp_start")))


def _ids(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A static table with its ids in lower case."""
    return lower_ids(_t(spark, root, table), TABLES[table].id_columns)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each viewed product the five active products most often viewed in the same sessions."""
    short = {c: short_key(c) for c in ("view_id", "session_id")}
    views = _ids(spark, root, "product_views").withColumns(short)
    views = snap.stored_views(views, columns=("session_id", "product_id"))
    return recommendations.product_recommendations(views, _ids(spark, root, "products"))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.status_history(_t(spark, root, "order_events")).select(*history.HISTORY)


def support_performance(spark: SparkSession, root: str) -> DataFrame:
    tickets = _tickets(spark, root, issue_type="string", priority="string", created_at="ts", resolved_at="ts", satisfaction_score="double")
    messages = support.first_versions(_t(spark, root, "topic_messages"), "ticket_messages", "message_id",
                                      {"ticket_id": "id", "sender_type": "string", "created_at": "ts"})
    return support.support_performance(tickets, messages)


def _first_orders(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Orders as first sent."""
    return snap.stored(_t(spark, root, "order_events"), ORDERS, True, columns)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention(_first_orders(spark, root, "user_id", "created_at"))


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per customer, written as a table that replaces the old one."""
    profiled = customers.customer_profiles(
        _t(spark, root, "users"), snap.stored_sessions(_t(spark, root, "sessions"), True, ("user_id", "timestamp_start")),
        snap.stored_views(_t(spark, root, "product_views"), True, ("session_id",)),
        _first_orders(spark, root, "user_id", "created_at"),
        snap.stored_order_items(_t(spark, root, "order_items"), True, ("order_id", "product_id", *REVENUE)),
        _ids(spark, root, "products"), _tickets(spark, root, user_id="id"))
    target = work_folder(spark, "profiles")
    sinks.write_table(profiled, target, "customer_profiles")
    return read_table(spark, target, "customer_profiles")


def sales_by_customer_group(spark: SparkSession, root: str) -> DataFrame:
    return customers.sales_by_customer_group(
        _first_orders(spark, root, "user_id"), snap.stored_order_items(_t(spark, root, "order_items"), True, ("order_id", *REVENUE)),
        _ids(spark, root, "user_demographics"))


def _first_carts(spark: SparkSession, root: str) -> DataFrame:
    """The session of each cart, as first sent."""
    return snap.stored(_t(spark, root, "cart_events"), TABLES["carts"], True, ("session_id",))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return sales.campaign_performance(
        snap.stored_sessions(_t(spark, root, "sessions"), True, ("utm_medium", "utm_campaign")), _first_carts(spark, root),
        _first_orders(spark, root, "cart_id"), snap.stored_order_items(_t(spark, root, "order_items"), True, ("order_id", *REVENUE)))


def build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The dashboards' sales table, written by year and month, as it was written."""
    orders = _t(spark, root, "order_events").select("order_id", "user_id", "cart_id", "status", "payment_method", *ARRIVAL)
    fact = sales.sales_fact(
        snap.stored_order_items(_t(spark, root, "order_items"), True, ("order_id", "product_id", *REVENUE, "created_at")),
        current_rows(lower_ids(orders, ORDERS.id_columns), "order_id", ("status",)), _first_carts(spark, root),
        snap.stored_sessions(_t(spark, root, "sessions"), True, ("device_type", "utm_medium", "utm_campaign")),
        _ids(spark, root, "products"), _ids(spark, root, "product_categories"))
    path = table_path(work_folder(spark, "sales"), "sales_fact")
    sinks.write_months(fact, path)
    return spark.read.schema(fact.schema).parquet(path)


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visits.concurrent_sessions(snap.stored_sessions(_t(spark, root, "sessions"), True, ("timestamp_start", "timestamp_end")))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    return visits.channel_attribution(
        snap.stored_sessions(_t(spark, root, "sessions"), True, ("user_id", "timestamp_start", "utm_medium", "utm_campaign")),
        _first_orders(spark, root, "user_id", "created_at"), snap.stored_order_items(_t(spark, root, "order_items"), True, ("order_id", *REVENUE)))


def abandoned_cart_reminders(spark: SparkSession, root: str) -> DataFrame:
    return reminders.abandoned_cart_reminders(
        _t(spark, root, "users"), snap.current_carts(_t(spark, root, "cart_events"), True, ("user_id", "status")),
        reminders.remaining_items(_ids(spark, root, "cart_items")), _ids(spark, root, "products"),
        _first_orders(spark, root, "user_id", "created_at"),
        snap.stored_order_items(_t(spark, root, "order_items"), True, ("order_id", "product_id")))


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables anew without the customers who closed their account, and report what went."""
    return erasure.erase_customers(spark, root, work_folder(spark, "erasure"))
