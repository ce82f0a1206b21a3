"""A brute-force model of topic ingestion: one message at a time, in arrival order.

It reads the Parquet tables with pyarrow and keeps the stored tables in plain
dictionaries, so it shares no code with the Spark jobs it checks.
"""

from __future__ import annotations

import datetime as dt
import decimal
import ipaddress
import json
import re

import pyarrow.parquet as pq

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
TS = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")
PRICE = re.compile(r"-?[0-9]{1,8}(\.[0-9]+)?")

WIDTHS = {
    "sessions": {"device_type": 50, "os_info": 100, "browser_info": 100, "referral_source": 255,
                 "utm_source": 50, "utm_medium": 50, "utm_campaign": 50},
    "product_views": {"source_page": 255},
    "carts": {"status": 20},
    "cart_items": {},
    "orders": {"status": 20, "payment_method": 50, "delivery_method": 50},
    "order_items": {},
    "support_tickets": {"issue_type": 50, "priority": 20, "status": 20},
    "ticket_messages": {"sender_type": 20},
    "wishlists": {},
}
COLUMNS = {
    "sessions": ["session_id", "user_id", "timestamp_start", "timestamp_end", "device_type", "os_info",
                 "browser_info", "ip_address", "referral_source", "utm_source", "utm_medium", "utm_campaign",
                 "created_at"],
    "product_views": ["view_id", "session_id", "product_id", "view_timestamp", "view_duration", "source_page"],
    "carts": ["cart_id", "user_id", "session_id", "status", "created_at", "updated_at"],
    "cart_items": ["cart_item_id", "cart_id", "product_id", "quantity", "added_timestamp", "removed_timestamp",
                   "unit_price"],
    "orders": ["order_id", "user_id", "cart_id", "status", "total_amount", "tax_amount", "shipping_amount",
               "discount_amount", "payment_method", "delivery_method", "billing_address_id",
               "shipping_address_id", "created_at", "updated_at"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
                    "created_at"],
    "support_tickets": ["ticket_id", "user_id", "order_id", "issue_type", "priority", "status", "created_at",
                        "resolved_at", "satisfaction_score"],
    "ticket_messages": ["message_id", "ticket_id", "sender_type", "message_text", "created_at"],
    "wishlists": ["wishlist_id", "user_id", "product_id", "added_timestamp", "removed_timestamp", "notes"],
}
CAPTURE = {"sessions": "sessions", "product_views": "product_views", "carts": "cart_events",
           "cart_items": "cart_items", "orders": "order_events", "order_items": "order_items",
           "support_tickets": "topic_messages", "ticket_messages": "topic_messages", "wishlists": "topic_messages"}
PARENTS = {
    "sessions": {"user_id": "users"},
    "product_views": {"session_id": "sessions", "product_id": "products"},
    "carts": {"user_id": "users", "session_id": "sessions"},
    "cart_items": {"cart_id": "carts", "product_id": "products"},
    "orders": {"user_id": "users", "cart_id": "carts", "billing_address_id": "user_addresses",
               "shipping_address_id": "user_addresses"},
    "order_items": {"order_id": "orders", "product_id": "products"},
    "support_tickets": {"user_id": "users", "order_id": "orders"},
    "ticket_messages": {"ticket_id": "support_tickets"},
    "wishlists": {"user_id": "users", "product_id": "products"},
}
UNIQUE = {"sessions": ("user_id", "timestamp_start"), "product_views": ("session_id", "view_timestamp"),
          "cart_items": ("cart_id", "added_timestamp"), "orders": ("user_id", "created_at"),
          "support_tickets": ("user_id", "created_at")}
MUTABLE = {"carts": ("status", "updated_at"), "orders": ("status", "total_amount", "tax_amount", "updated_at")}
STRICT = {"carts": ("user_id", "session_id", "status", "created_at", "updated_at"),
          "orders": ("user_id", "cart_id", "status", "total_amount", "tax_amount", "created_at", "updated_at")}
ORDER = ["sessions", "product_views", "wishlists", "carts", "cart_items", "orders", "order_items",
         "support_tickets", "ticket_messages"]
KINDS = {"satisfaction_score": "int", "created_at": "ts", "resolved_at": "ts", "added_timestamp": "ts",
         "removed_timestamp": "ts"}


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _ip_ok(s):
    try:
        ipaddress.ip_address(s)
        return True
    except ValueError:
        return False


def _decode(value, cols):
    """(typed dict or None, reasons) for a JSON message."""
    try:
        doc = json.loads(value)
    except ValueError:
        return None, ["bad_json"]
    if not isinstance(doc, dict):
        return None, ["bad_json"]
    out, reasons = {}, []
    for i, c in enumerate(cols):
        if c not in doc:
            reasons.append(f"missing:{c}")
            out[c] = None
            continue
        v = doc[c]
        if v is None:
            out[c] = None
            if i == 0:
                reasons.append("null_key")
            continue
        kind = KINDS.get(c, "id" if c.endswith("_id") else "string")
        if kind == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        elif kind == "ts":
            ok = isinstance(v, str) and TS.fullmatch(v) is not None
            if ok:
                try:
                    v = dt.datetime.fromisoformat(v.replace("T", " "))
                except ValueError:
                    ok = False
        else:
            ok = isinstance(v, str)
        if not ok:
            reasons.append(f"type:{c}")
            out[c] = None
            continue
        if kind == "id":
            v = v.lower()
            if not UUID.fullmatch(v):
                reasons.append(f"id:{c}")
        out[c] = v
    return out, reasons


def _price(text):
    if text is None:
        return None, True
    t = text.strip()
    if not PRICE.fullmatch(t):
        return None, False
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if abs(v) >= decimal.Decimal("100000000"):
        return None, False
    return v, True


def ingest_table(root, table, stored, strict=False):
    """Return (stored dict key -> row, outcome per message id) for one topic."""
    cols = COLUMNS[table]
    key = cols[0]
    raw = _rows(root, CAPTURE[table])
    if CAPTURE[table] == "topic_messages":
        raw = [r for r in raw if r["topic"] == table]
    raw.sort(key=lambda r: (r["received_at"], r["topic_partition"], r["topic_offset"]))
    seen, msgs = set(), []
    for r in raw:
        mid = (r["topic_partition"], r["topic_offset"])
        if mid not in seen:
            seen.add(mid)
            msgs.append(r)
    static = {
        "users": {u["user_id"].lower() for u in _rows(root, "users")},
        "products": {p["product_id"].lower() for p in _rows(root, "products")},
        "user_addresses": {a["address_id"].lower() for a in _rows(root, "user_addresses")},
    }
    table_rows: dict = {}
    held_u: set = set()
    result = {}
    for m in msgs:
        mid = (m["topic_partition"], m["topic_offset"])
        reasons = []
        if CAPTURE[table] == "topic_messages":
            row, reasons = _decode(m["value"], cols)
            if row is None:
                result[mid] = "rejected"
                continue
        else:
            row = {c: m[c] for c in cols}
            for c in cols:
                if c.endswith("_id") and row[c] is not None:
                    row[c] = row[c].lower()
            if row[key] is None:
                reasons.append("null")
        for c in cols:
            if c.endswith("_id") and row[c] is not None and not UUID.fullmatch(row[c]):
                reasons.append(f"id:{c}")
        for c, w in WIDTHS[table].items():
            if row[c] is not None and len(row[c]) > w:
                reasons.append(f"width:{c}")
        if table == "sessions" and row["ip_address"] is not None and not _ip_ok(row["ip_address"]):
            reasons.append("ip")
        if table == "cart_items":
            row["unit_price"], ok = _price(row["unit_price"])
            if not ok:
                reasons.append("price")
        if table == "product_views" and row["view_duration"] is not None:
            row["view_duration"] = dt.timedelta(seconds=row["view_duration"])
        if strict:
            reasons += [f"null:{c}" for c in STRICT[table] if row[c] is None]
        refs_ok = True
        for c, parent in PARENTS[table].items():
            keys = static.get(parent) or stored.get(parent, {})
            if row[c] is not None and row[c] not in keys:
                refs_ok = False
        if table not in MUTABLE and not refs_ok:
            reasons.append("ref")
        if reasons:
            result[mid] = "rejected"
            continue
        k = row[key]
        if k in table_rows:
            if table in MUTABLE:
                for c in MUTABLE[table]:
                    table_rows[k][c] = row[c]
                result[mid] = "applied"
            else:
                result[mid] = "ignored"
            continue
        if not refs_ok:
            result[mid] = "rejected"
            continue
        u = None
        if table in UNIQUE:
            parts = tuple(row[c] for c in UNIQUE[table])
            if all(p is not None for p in parts):
                u = parts
        if u is not None and u in held_u:
            result[mid] = "rejected"
            continue
        table_rows[k] = dict(row)
        if u is not None:
            held_u.add(u)
        result[mid] = "applied"
    return table_rows, result


def backfill(root):
    stored, outcomes = {}, {}
    for t in ORDER:
        stored[t], outcomes[t] = ingest_table(root, t, stored)
    return stored, outcomes
