"""A small hand-made shop, small enough to work out every report by hand.

The first three products, their categories and quantities follow the shop's
dashboard mock-up (32, 6 and 0 units: one in each stock band). Names,
addresses and e-mails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockroom.schema import SCHEMAS
from stockroom.sources.tables import tables_from

D = Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


ROWS = {
    "app_user": [
        (1, "Ana Admin", "admin@example.com", "Admin"),
        (2, "Uma User", "user@example.com", "User"),
        (3, "Vic Viewer", "viewer@example.com", "Viewer"),
    ],
    "category": [
        (1, "CPU", "N/A", "Active", None),
        (2, "GPU", "N/A", "Active", None),
        (3, "Storage", "N/A", "Active", None),
        (4, "Accessories", "N/A", "Archived", None),
        (5, "Cooling", "N/A", "Inactive", None),
    ],
    "product": [
        (1, "Ryzen 5 Processor", None, D("8999.00"), "AMD", 1),
        (201, "512GB NVMe SSD", "fast", D("2100.00"), "Kingston", 3),
        (550, "RTX Graphics Card", None, D("35000.00"), "NVIDIA", 2),
        (600, "Gaming Mouse", None, D("900.00"), "Logi", 4),
        (601, "USB Cable", None, D("150.00"), "Generic", 4),
        (1234, "Desk Mat", None, D("300.00"), "Generic", 4),
    ],
    "vendor": [
        (1, "North Parts", "555-0001", "north@example.com", "1 Main St"),
        (2, "South Parts", "555-0002", "south@example.com", "2 Main St"),
        (3, "North Parts", "555-0003", "north3@example.com", "3 Main St"),
    ],
    "stock": [
        (1, 32, ts("2024-01-01 00:00:00"), 1, 1),
        (2, 6, ts("2024-01-01 00:00:00"), 201, 1),
        (3, 0, ts("2024-01-01 00:00:00"), 550, 2),
        (4, 9, ts("2024-01-01 00:00:00"), 600, 1),
        (5, 10, ts("2024-01-01 00:00:00"), 600, 2),
        (6, None, ts("2024-01-01 00:00:00"), 601, 2),
    ],
    "product_supplier": [(1, 1), (201, 1), (550, 2), (600, 1), (1234, 3)],
    "purchase_order": [
        (1, ts("2024-01-10 23:59:59"), day("2024-01-16"), "Ordered", 1, 1),
        (2, ts("2024-01-11 00:00:00"), day("2024-01-16"), "Cancelled", 2, 2),
        (3, ts("2024-01-15 08:00:00"), None, "Pending", 1, 1),
    ],
    "purchase_order_item": [
        (1, 3, D("8000.10"), 1, 1),
        (2, 10, D("1999.99"), 201, 1),
        (3, 2, D("99999999.99"), 550, 2),
    ],
    "sale_receipt": [
        (1, ts("2024-01-15 00:00:00"), D("22000.00")),
        (2, ts("2024-01-15 23:59:59"), D("2500.00")),
        (3, ts("2024-01-13 12:00:00"), D("4900.00")),
        (4, ts("2024-01-16 00:00:00"), D("800.00")),
    ],
    "activity_log": [
        (1, ts("2024-01-15 09:00:00"), 1, "stock_added", 201, None),
        (2, ts("2024-01-15 10:00:00"), 2, "sold", 600, None),
        (3, ts("2024-01-15 10:00:00"), 2, "order_processed", None, 2031),
    ],
    "access_log": [
        (1, ts("2024-01-15 08:00:00"), "ADMIN@example.com"),
        (2, ts("2024-01-15 09:00:00"), "viewer@example.com"),
        (3, ts("2024-01-15 10:00:00"), "nobody@example.com"),
    ],
    "stock_change": [],
    "sale_line": [],
    "purchase_receipt": [],
}

AS_OF = day("2024-01-15")


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def golden_tables(spark, **overrides):
    frames = {name: frame(spark, name, rows) for name, rows in ROWS.items()}
    for name, rows in overrides.items():
        frames[name] = frame(spark, name, rows)
    return tables_from(spark, **frames)
