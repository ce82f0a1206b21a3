"""Hand-worked ingest cases: each message below is made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mercato.functions.ids import id_text, packed_id
from tests.captures import uid

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
U1, U2, P1, A1 = uid(1, "a"), uid(2, "a"), uid(1, "b"), uid(1, "c")


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def session(n: int, user=U1, minute=0, **kw):
    return {"session_id": uid(n), "user_id": user, "timestamp_start": at(minute), "timestamp_end": at(minute + 5),
            "device_type": "mobile", "ip_address": "192.0.2.1", "created_at": at(minute), **kw}


def order(n: int, status: str, total: str, shipping: str, minute: int, **kw):
    return {"order_id": uid(n, "d"), "user_id": U1, "status": status, "total_amount": Decimal(total),
            "tax_amount": Decimal(total) / 10, "shipping_amount": Decimal(shipping), "payment_method": "paypal",
            "billing_address_id": A1, "created_at": at(minute), "updated_at": at(minute), **kw}


def cart(n: int, status, updated: int, **kw):
    return {"cart_id": uid(n, "e"), "user_id": U1, "session_id": None, "status": status,
            "created_at": at(0), "updated_at": at(updated), **kw}


def ticket(n: int, status: str, minute: int, **kw):
    return {"ticket_id": uid(n, "7"), "user_id": U1, "order_id": None, "issue_type": "Other", "priority": "Low",
            "status": status, "created_at": (T0 + dt.timedelta(minutes=minute)).isoformat(),
            "resolved_at": None, "satisfaction_score": None, **kw}


def cart_item(n: int, price, minute: int, **kw):
    return {"cart_item_id": uid(n, "9"), "cart_id": None, "product_id": P1, "quantity": 1,
            "added_timestamp": at(minute), "unit_price": price, **kw}


def view(n: int, session_id, minute: int, duration=125):
    return {"view_id": uid(n, "5"), "session_id": session_id, "product_id": P1.upper(), "view_timestamp": at(minute),
            "view_duration": duration, "source_page": "search", "user_id": U1}


def item(n: int, order_id: str, minute: int):
    return {"order_item_id": uid(n, "3"), "order_id": order_id, "product_id": P1, "quantity": 2,
            "unit_price": Decimal("5.00"), "created_at": at(minute)}


def sign_up(n: int, **kw):
    return {"user_id": uid(n, "a"), "email": f"new{n}@example.test", "password_hash": "2" * 64, "first_name": "Ada", "last_name": None,
            "registration_date": "2024-03-01T12:00:00", "last_login": None, "is_active": True, "preferences": '{"theme": "dark"}',
            "created_at": "2024-03-01 12:00:00.5", "updated_at": None, **kw}


def test_ids_in_sixteen_bytes_come_back_as_text(spark):
    made = spark.createDataFrame([(U1,), (None,), ("no id",)], "id string").select(packed_id("id").alias("p"))
    assert [r[0] for r in made.select(id_text("p")).collect()] == [U1, None, None]
