"""Declared data model of the parts shop.

Everything the shop's source database declares about its eight entity tables is
stated here once, as data: column types, primary keys, NOT NULL columns, unique
columns, value lists, CHECK ranges, text length limits, defaults and foreign
keys. The quality checks, the nightly load and the maintenance jobs all read
their rules from these tables instead of repeating them.

Types follow the source with two deliberate changes: integer keys are 64-bit
(32-bit keys run out at scale) and times are ``timestamp_ntz`` holding UTC, so
no result depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared column types of every table the library reads.
SCHEMAS: dict[str, T.StructType] = {
    "category": _struct(("ID", LONG), ("Name", STR), ("Parts", STR), ("Status", STR), ("Description", STR)),
    "app_user": _struct(("ID", LONG), ("Name", STR), ("Email", STR), ("Role", STR)),
    "vendor": _struct(("ID", LONG), ("Name", STR), ("Phone", STR), ("Email", STR), ("Address", STR)),
    "product": _struct(
        ("ID", LONG), ("Name", STR), ("Description", STR), ("Price", MONEY), ("Brand", STR), ("Category_ID", LONG)
    ),
    "product_supplier": _struct(("Product_ID", LONG), ("Supplier_ID", LONG)),
    "stock": _struct(
        ("ID", LONG), ("Quantity", INT), ("LastUpdated", TS), ("Product_ID", LONG), ("Supplier_ID", LONG)
    ),
    "purchase_order": _struct(
        ("ID", LONG), ("OrderDate", TS), ("ArrivalDate", DATE), ("Status", STR), ("Supplier_ID", LONG), ("User_ID", LONG)
    ),
    "purchase_order_item": _struct(
        ("ID", LONG), ("QuantityOrdered", INT), ("UnitCost", MONEY), ("Product_ID", LONG), ("PurchaseOrder_ID", LONG)
    ),
    "purchase_receipt": _struct(
        ("ID", LONG), ("QuantityReceived", INT), ("ReceivedDate", DATE), ("PurchaseOrderItem_ID", LONG)
    ),
    "sale_receipt": _struct(("ID", LONG), ("SoldAt", TS), ("Amount", MONEY)),
    "sale_line": _struct(
        ("ID", LONG), ("Quantity", INT), ("UnitPrice", MONEY), ("Product_ID", LONG), ("SaleReceipt_ID", LONG)
    ),
    "activity_log": _struct(
        ("ID", LONG), ("OccurredAt", TS), ("User_ID", LONG), ("Kind", STR), ("Product_ID", LONG), ("Order_ID", LONG)
    ),
    "access_log": _struct(("ID", LONG), ("OccurredAt", TS), ("Email", STR)),
    "stock_change": _struct(
        ("Seq", LONG), ("ID", LONG), ("Quantity", STR), ("Product_ID", LONG), ("Supplier_ID", LONG), ("ChangedAt", TS)
    ),
}

# The eight tables of the source schema, parents before children.
ENTITIES: tuple[str, ...] = (
    "category",
    "app_user",
    "vendor",
    "product",
    "product_supplier",
    "stock",
    "purchase_order",
    "purchase_order_item",
)

# Order in which the nightly load judges tables: a level's foreign keys point
# only at tables of earlier levels.
LOAD_LEVELS: tuple[tuple[str, ...], ...] = (
    ("category", "app_user", "vendor"),
    ("product",),
    ("stock", "product_supplier", "purchase_order"),
    ("purchase_order_item",),
)

# Primary key columns. Seven tables use an auto-increment ID.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "category": ("ID",),
    "app_user": ("ID",),
    "vendor": ("ID",),
    "product": ("ID",),
    "product_supplier": ("Product_ID", "Supplier_ID"),
    "stock": ("ID",),
    "purchase_order": ("ID",),
    "purchase_order_item": ("ID",),
    "stock_change": ("Seq",),
}

# Columns declared NOT NULL, other than the primary key (the password column
# is never ingested, so it is not listed).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "app_user": ("Name", "Email", "Role"),
    "category": ("Name",),
    "product": ("Name", "Price", "Brand", "Category_ID"),
    "vendor": ("Name", "Phone", "Email", "Address"),
    "stock": ("Product_ID", "Supplier_ID"),
    "purchase_order": ("Supplier_ID", "User_ID"),
    "purchase_order_item": ("QuantityOrdered", "UnitCost", "Product_ID", "PurchaseOrder_ID"),
    "product_supplier": ("Product_ID", "Supplier_ID"),
}

# Columns declared UNIQUE. The source's collation ignores case and accents.
UNIQUE: dict[str, tuple[str, ...]] = {
    "app_user": ("Email",),
    "category": ("Name",),
    "product": ("Name",),
    "vendor": ("Phone", "Email"),
}

# Declared value lists (ENUM columns).
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("app_user", "Role"): ("Admin", "User", "Viewer"),
    ("category", "Status"): ("Active", "Inactive", "Archived"),
    ("purchase_order", "Status"): ("Pending", "Approved", "Ordered", "Received", "Cancelled"),
}


@dataclass(frozen=True)
class RangeRule:
    """A CHECK constraint of the form ``column > bound`` or ``column >= bound``."""

    table: str
    column: str
    bound: int
    inclusive: bool


# Declared CHECK constraints.
RANGES: tuple[RangeRule, ...] = (
    RangeRule("product", "Price", 0, inclusive=False),
    RangeRule("stock", "Quantity", 0, inclusive=True),
    RangeRule("purchase_order_item", "QuantityOrdered", 0, inclusive=False),
    RangeRule("purchase_order_item", "UnitCost", 0, inclusive=False),
)

# VARCHAR limits in characters.
CHAR_LIMITS: dict[tuple[str, str], int] = {
    ("app_user", "Name"): 100,
    ("app_user", "Email"): 254,
    ("category", "Name"): 255,
    ("category", "Parts"): 255,
    ("product", "Name"): 255,
    ("product", "Brand"): 255,
    ("vendor", "Name"): 255,
    ("vendor", "Phone"): 20,
    ("vendor", "Email"): 254,
    ("vendor", "Address"): 255,
}

# TEXT columns hold at most this many bytes.
TEXT_BYTES = 65535
BYTE_LIMITS: dict[tuple[str, str], int] = {
    ("category", "Description"): TEXT_BYTES,
    ("product", "Description"): TEXT_BYTES,
}

# Declared column defaults. The string "now" stands for the time of the insert.
DEFAULTS: dict[str, dict[str, object]] = {
    "category": {"Parts": "N/A", "Status": "Inactive"},
    "stock": {"Quantity": 0, "LastUpdated": "now"},
    "purchase_order": {"OrderDate": "now", "Status": "Pending"},
}


@dataclass(frozen=True)
class ForeignKey:
    """A child column referencing a parent table's ID."""

    child: str
    column: str
    parent: str
    cascade: bool  # True: ON DELETE CASCADE; False: the delete is blocked


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("product", "Category_ID", "category", cascade=False),
    ForeignKey("stock", "Product_ID", "product", cascade=False),
    ForeignKey("stock", "Supplier_ID", "vendor", cascade=False),
    ForeignKey("purchase_order", "Supplier_ID", "vendor", cascade=False),
    ForeignKey("purchase_order", "User_ID", "app_user", cascade=False),
    ForeignKey("purchase_order_item", "Product_ID", "product", cascade=False),
    ForeignKey("purchase_order_item", "PurchaseOrder_ID", "purchase_order", cascade=True),
    ForeignKey("product_supplier", "Product_ID", "product", cascade=True),
    ForeignKey("product_supplier", "Supplier_ID", "vendor", cascade=True),
)

# Status values with a business meaning used across reports.
ORDER_PENDING = "Pending"
ORDER_CANCELLED = "Cancelled"
ORDER_RECEIVED = "Received"
OPEN_ORDER_STATUSES = ("Pending", "Approved", "Ordered")
IN_TRANSIT_STATUSES = ("Approved", "Ordered")

# Kinds of the dashboard's transaction log.
ACTIVITY_KINDS = ("stock_added", "sold", "stock_updated", "order_processed")

# Collation used for text that the source compares ignoring case and accents.
CI_AI = "UNICODE_CI_AI"
