"""Declarative definitions of the shop's stored tables and their event topics.

Every job in the library is driven by these specs: the column list and types
(with the character widths the database enforces), the primary key, any other
unique key, the foreign keys, the columns an update may change, the opt-in
``strict`` not-null profile and the column defaults used by bulk loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Arrival order of a captured message: broker receive time, then partition and
# offset, which together identify a message.
ARRIVAL = ("received_at", "topic_partition", "topic_offset")
MESSAGE_ID = ("topic_partition", "topic_offset")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    mutable: tuple[str, ...] = ()
    strict: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    capture: str | None = None
    topic: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def id_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype == "id"]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}

    def spark_type(self, name: str) -> T.DataType:
        return _SPARK_TYPES[next(c.dtype for c in self.columns if c.name == name)]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.dtype], True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {_SPARK_TYPES[c.dtype].simpleString()}" for c in self.columns)


_SPARK_TYPES: dict[str, T.DataType] = {
    "id": T.StringType(),
    "string": T.StringType(),
    "json": T.StringType(),
    "ip": T.StringType(),
    "ts": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "bool": T.BooleanType(),
    "money": T.DecimalType(10, 2),
    "interval": T.DayTimeIntervalType(0, 3),
}


def _cols(*items: tuple) -> tuple[Column, ...]:
    return tuple(Column(*i) for i in items)


NOW = "now"

PRODUCT_CATEGORIES = TableSpec(
    "product_categories",
    _cols(("category_id", "id"), ("parent_category_id", "id"), ("name", "string", 100),
          ("description", "string"), ("created_at", "ts"), ("updated_at", "ts")),
    key="category_id",
    references={"parent_category_id": "product_categories"},
    defaults={"created_at": NOW, "updated_at": NOW},
)

USERS = TableSpec(
    "users",
    _cols(("user_id", "id"), ("email", "string", 255), ("password_hash", "string", 255),
          ("first_name", "string", 50), ("last_name", "string", 50), ("registration_date", "ts"),
          ("last_login", "ts"), ("is_active", "bool"), ("preferences", "json"),
          ("created_at", "ts"), ("updated_at", "ts")),
    key="user_id",
    unique=("email",),
    strict=("email", "password_hash"),
    defaults={"registration_date": NOW, "is_active": "true", "created_at": NOW, "updated_at": NOW},
)

USER_DEMOGRAPHICS = TableSpec(
    "user_demographics",
    _cols(("demographic_id", "id"), ("user_id", "id"), ("age_range", "string", 20),
          ("gender", "string", 20), ("income_bracket", "string", 20), ("occupation", "string", 100),
          ("created_at", "ts"), ("updated_at", "ts")),
    key="demographic_id",
    references={"user_id": "users"},
    defaults={"created_at": NOW, "updated_at": NOW},
)

USER_ADDRESSES = TableSpec(
    "user_addresses",
    _cols(("address_id", "id"), ("user_id", "id"), ("address_type", "string", 20),
          ("street_address", "string"), ("city", "string", 255), ("state", "string", 100),
          ("country", "string", 100), ("postal_code", "string", 100), ("is_default", "bool"),
          ("created_at", "ts"), ("updated_at", "ts")),
    key="address_id",
    references={"user_id": "users"},
    defaults={"created_at": NOW, "updated_at": NOW},
)

PRODUCTS = TableSpec(
    "products",
    _cols(("product_id", "id"), ("sku", "string", 50), ("name", "string", 255),
          ("description", "string"), ("category_id", "id"), ("price", "money"), ("cost", "money"),
          ("stock_quantity", "int"), ("is_active", "bool"), ("created_at", "ts"), ("updated_at", "ts")),
    key="product_id",
    unique=("sku",),
    references={"category_id": "product_categories"},
    defaults={"is_active": "true", "created_at": NOW, "updated_at": NOW},
)

SESSIONS = TableSpec(
    "sessions",
    _cols(("session_id", "id"), ("user_id", "id"), ("timestamp_start", "ts"), ("timestamp_end", "ts"),
          ("device_type", "string", 50), ("os_info", "string", 100), ("browser_info", "string", 100),
          ("ip_address", "ip"), ("referral_source", "string", 255), ("utm_source", "string", 50),
          ("utm_medium", "string", 50), ("utm_campaign", "string", 50), ("created_at", "ts")),
    key="session_id",
    unique=("user_id", "timestamp_start"),
    references={"user_id": "users"},
    strict=("user_id", "timestamp_start", "timestamp_end", "created_at"),
    defaults={"timestamp_start": NOW, "created_at": NOW},
    capture="sessions",
    topic="sessions",
)

PRODUCT_VIEWS = TableSpec(
    "product_views",
    _cols(("view_id", "id"), ("session_id", "id"), ("product_id", "id"), ("view_timestamp", "ts"),
          ("view_duration", "interval"), ("source_page", "string", 255)),
    key="view_id",
    unique=("session_id", "view_timestamp"),
    references={"session_id": "sessions", "product_id": "products"},
    defaults={"view_timestamp": NOW},
    capture="product_views",
    topic="product_views",
)

WISHLISTS = TableSpec(
    "wishlists",
    _cols(("wishlist_id", "id"), ("user_id", "id"), ("product_id", "id"), ("added_timestamp", "ts"),
          ("removed_timestamp", "ts"), ("notes", "string")),
    key="wishlist_id",
    references={"user_id": "users", "product_id": "products"},
    strict=("user_id", "product_id", "added_timestamp"),
    defaults={"added_timestamp": NOW},
    capture="topic_messages",
    topic="wishlists",
)

CARTS = TableSpec(
    "carts",
    _cols(("cart_id", "id"), ("user_id", "id"), ("session_id", "id"), ("status", "string", 20),
          ("created_at", "ts"), ("updated_at", "ts")),
    key="cart_id",
    references={"user_id": "users", "session_id": "sessions"},
    mutable=("status", "updated_at"),
    strict=("user_id", "session_id", "status", "created_at", "updated_at"),
    defaults={"created_at": NOW, "updated_at": NOW},
    capture="cart_events",
    topic="carts",
)

CART_ITEMS = TableSpec(
    "cart_items",
    _cols(("cart_item_id", "id"), ("cart_id", "id"), ("product_id", "id"), ("quantity", "int"),
          ("added_timestamp", "ts"), ("removed_timestamp", "ts"), ("unit_price", "money")),
    key="cart_item_id",
    unique=("cart_id", "added_timestamp"),
    references={"cart_id": "carts", "product_id": "products"},
    strict=("cart_id", "product_id", "quantity", "added_timestamp", "unit_price"),
    defaults={"added_timestamp": NOW},
    capture="cart_items",
    topic="cart_items",
)

ORDERS = TableSpec(
    "orders",
    _cols(("order_id", "id"), ("user_id", "id"), ("cart_id", "id"), ("status", "string", 20),
          ("total_amount", "money"), ("tax_amount", "money"), ("shipping_amount", "money"),
          ("discount_amount", "money"), ("payment_method", "string", 50),
          ("delivery_method", "string", 50), ("billing_address_id", "id"),
          ("shipping_address_id", "id"), ("created_at", "ts"), ("updated_at", "ts")),
    key="order_id",
    unique=("user_id", "created_at"),
    references={"user_id": "users", "cart_id": "carts", "billing_address_id": "user_addresses",
                "shipping_address_id": "user_addresses"},
    mutable=("status", "total_amount", "tax_amount", "updated_at"),
    strict=("user_id", "cart_id", "status", "total_amount", "tax_amount", "created_at", "updated_at"),
    defaults={"created_at": NOW, "updated_at": NOW},
    capture="order_events",
    topic="orders",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _cols(("order_item_id", "id"), ("order_id", "id"), ("product_id", "id"), ("quantity", "int"),
          ("unit_price", "money"), ("discount_amount", "money"), ("created_at", "ts")),
    key="order_item_id",
    references={"order_id": "orders", "product_id": "products"},
    strict=("order_id", "product_id", "quantity", "unit_price", "created_at"),
    defaults={"created_at": NOW},
    capture="order_items",
    topic="order_items",
)

SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    _cols(("ticket_id", "id"), ("user_id", "id"), ("order_id", "id"), ("issue_type", "string", 50),
          ("priority", "string", 20), ("status", "string", 20), ("created_at", "ts"),
          ("resolved_at", "ts"), ("satisfaction_score", "int")),
    key="ticket_id",
    unique=("user_id", "created_at"),
    references={"user_id": "users", "order_id": "orders"},
    strict=("user_id", "created_at"),
    defaults={"created_at": NOW},
    capture="topic_messages",
    topic="support_tickets",
)

TICKET_MESSAGES = TableSpec(
    "ticket_messages",
    _cols(("message_id", "id"), ("ticket_id", "id"), ("sender_type", "string", 20),
          ("message_text", "string"), ("created_at", "ts")),
    key="message_id",
    references={"ticket_id": "support_tickets"},
    strict=("ticket_id", "created_at"),
    defaults={"created_at": NOW},
    capture="topic_messages",
    topic="ticket_messages",
)

TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (PRODUCT_CATEGORIES, USERS, USER_DEMOGRAPHICS, USER_ADDRESSES, PRODUCTS, SESSIONS,
              PRODUCT_VIEWS, WISHLISTS, CARTS, CART_ITEMS, ORDERS, ORDER_ITEMS, SUPPORT_TICKETS,
              TICKET_MESSAGES)
}

# Tables held as captured topics rather than as stored rows, by capture name.
CAPTURES = {s.capture: s for s in TABLES.values() if s.capture and s.capture != "topic_messages"}

# The twelve tables that make up a catalogue snapshot: five static tables, six
# topic captures and the raw JSON topic messages.
CATALOGUE = ("product_categories", "products", "users", "user_demographics", "user_addresses",
             "sessions", "product_views", "cart_events", "cart_items", "order_events",
             "order_items", "topic_messages")

# Parents are ingested before children.
INGEST_ORDER = ("sessions", "product_views", "wishlists", "carts", "cart_items", "orders",
                "order_items", "support_tickets", "ticket_messages")
