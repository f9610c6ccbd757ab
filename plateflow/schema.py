"""Schemas and constraints for the six stored tables and eight request feeds.

Parquet does not enforce constraints. They are declared here as metadata, and the checks, loads,
inserts and deletes all derive their conditions from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
EXACT_SUM = DecimalType(38, 2)

# Allowed values for the status and method columns.
ORDER_STATUSES = ("pending", "confirmed", "completed", "cancelled")
PAYMENT_METHODS = ("Cash", "Card", "JazzCash", "EasyPaisa")
PAYMENT_STATUSES = ("pending", "completed", "failed")

# The default business time, used to timestamp new rows and to calculate ages.
# With `as_of=None`, jobs use the current UTC time instead; streams read it once per micro-batch.
DEFAULT_AS_OF = datetime(2026, 1, 15)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key. The referencing column has the same name as the parent's primary key."""

    table: str
    missing_reason: str
    cascade: bool = False


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `stamped` defaults the column to the business time. `derived` marks a value that is always
    computed and never taken from an insert. Setting `duplicate_reason` adds a unique constraint.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()
    positive: bool = False
    default: str | None = None
    stamped: bool = False
    derived: bool = False
    parent: ForeignKey | None = None
    duplicate_reason: str | None = None


@dataclass(frozen=True)
class Table:
    """The schema of a stored table or feed: a 64-bit key followed by the other fields."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *(field.name for field in self.fields)]

    @property
    def struct(self) -> StructType:
        non_key_fields = [StructField(field.name, field.type) for field in self.fields]
        return StructType([StructField(self.key, ID), *non_key_fields])

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.duplicate_reason]

    @property
    def insertable_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.derived]

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


RESTAURANTS = Table(
    "restaurants",
    "restaurant_id",
    (
        Field("name", TEXT, required=True, width=100),
        Field("location", TEXT, required=True, width=200),
        Field("contact_number", TEXT, width=20),
    ),
)

CUSTOMERS = Table(
    "customers",
    "customer_id",
    (
        Field("name", TEXT, required=True, width=100),
        Field(
            "email", TEXT, required=True, width=150, duplicate_reason="duplicate_email"
        ),
        Field("phone", TEXT, width=20),
        Field("address", TEXT, width=300),
        Field("password_hash", TEXT, required=True, width=256),
    ),
)

MENU_ITEMS = Table(
    "menu_items",
    "item_id",
    (
        Field(
            "restaurant_id",
            ID,
            required=True,
            parent=ForeignKey("restaurants", "unknown_restaurant", cascade=True),
        ),
        Field("name", TEXT, required=True, width=100),
        Field("category", TEXT, width=50),
        Field("price", MONEY, required=True),
    ),
)

FOOD_ORDERS = Table(
    "food_orders",
    "order_id",
    (
        Field(
            "customer_id",
            ID,
            required=True,
            parent=ForeignKey("customers", "unknown_customer"),
        ),
        Field("order_date", TIME, stamped=True),
        Field(
            "status",
            TEXT,
            required=True,
            width=50,
            allowed=ORDER_STATUSES,
            default="pending",
        ),
        Field("total_amount", MONEY),
    ),
)

ORDER_LINES = Table(
    "order_lines",
    "order_detail_id",
    (
        Field(
            "order_id",
            ID,
            required=True,
            parent=ForeignKey("food_orders", "unknown_order", cascade=True),
        ),
        Field(
            "item_id",
            ID,
            required=True,
            parent=ForeignKey("menu_items", "unknown_item"),
        ),
        Field("quantity", INT, required=True, positive=True),
        Field("subtotal", MONEY, derived=True),
    ),
)

PAYMENTS = Table(
    "payments",
    "payment_id",
    (
        Field(
            "order_id",
            ID,
            required=True,
            parent=ForeignKey("food_orders", "no_such_order"),
            duplicate_reason="duplicate_payment",
        ),
        Field("payment_method", TEXT, width=50, allowed=PAYMENT_METHODS),
        Field(
            "payment_status",
            TEXT,
            required=True,
            width=50,
            allowed=PAYMENT_STATUSES,
            default="pending",
        ),
        Field("amount", MONEY, required=True),
        Field("payment_date", TIME, stamped=True),
    ),
)

# In dependency order: parent tables come before their children.
STORED_TABLES = {
    table.name: table
    for table in (
        RESTAURANTS,
        CUSTOMERS,
        MENU_ITEMS,
        FOOD_ORDERS,
        ORDER_LINES,
        PAYMENTS,
    )
}


def _define_feed(feed_name: str, **columns: DataType) -> Table:
    fields = [Field(name, data_type) for name, data_type in columns.items()]
    return Table(feed_name, "request_id", (Field("requested_at", TIME), *fields))


# Feeds have at-least-once delivery: request_id defines the arrival order, and rows with the same
# request_id are duplicates. Any other column may be null or invalid.
FEEDS = {
    feed.name: feed
    for feed in (
        _define_feed(
            "account_requests",
            action=TEXT,
            name=TEXT,
            email=TEXT,
            phone=TEXT,
            address=TEXT,
            password=TEXT,
        ),
        _define_feed("basket_requests", customer_id=ID, item_ids=TEXT, quantities=TEXT),
        _define_feed(
            "payment_requests", order_id=ID, payment_method=TEXT, payment_status=TEXT
        ),
        _define_feed(
            "line_changes",
            op=TEXT,
            order_detail_id=ID,
            order_id=ID,
            item_id=ID,
            quantity=INT,
        ),
        _define_feed(
            "admin_requests",
            action=TEXT,
            restaurant_id=ID,
            item_id=ID,
            customer_id=ID,
            order_id=ID,
            name=TEXT,
            category=TEXT,
            price=MONEY,
            status=TEXT,
        ),
        _define_feed("insert_requests", table_name=TEXT, payload=TEXT),
    )
}

# These feeds reference an earlier request by ID, because the customer or order had not been
# assigned a key when the follow-up was sent.
FOLLOW_UP_FEEDS = {
    feed.name: feed
    for feed in (
        _define_feed(
            "newcomer_baskets", account_request_id=ID, item_ids=TEXT, quantities=TEXT
        ),
        _define_feed(
            "basket_payments",
            basket_request_id=ID,
            payment_method=TEXT,
            payment_status=TEXT,
        ),
    )
}

DECLARED_TABLES = STORED_TABLES | FEEDS | FOLLOW_UP_FEEDS


def get_child_tables(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return the tables that reference `parent`, each with its foreign key."""
    return [
        (child, field.parent)
        for child in STORED_TABLES.values()
        for field in child.foreign_keys
        if field.parent.table == parent.name
    ]
