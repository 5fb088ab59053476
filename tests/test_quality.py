"""Each integrity rule catches the fault injected for it and passes clean data."""

from decimal import Decimal

from stockroom.functions import feed
from stockroom.operators import quality
from stockroom.plans import nightly
from stockroom.schema import SCHEMAS
from tests.fixtures import ROWS, golden_tables, ts

CHECKS = [
    quality.check_not_null, quality.check_primary_keys, quality.check_unique,
    quality.check_foreign_keys, quality.check_ranges, quality.check_enums, quality.check_lengths,
]


def flags(df):
    return {(r.Table_Name, r.Rule, r.Row_Key) for r in df.collect()}


def with_rows(table, *extra, replace=None):
    rows = list(ROWS[table])
    if replace:
        rows = [replace.get(r[0], r) for r in rows]
    return rows + list(extra)


def test_clean_data_has_no_violations(spark):
    t = golden_tables(spark)
    for check in CHECKS:
        assert check(t).count() == 0, check.__name__


def test_not_null(spark):
    t = golden_tables(spark, product=with_rows("product", replace={
        601: (601, "USB Cable", None, Decimal("150.00"), None, 4)}))
    assert flags(quality.check_not_null(t)) == {("product", "not_null:Brand", "601")}


def test_primary_keys(spark):
    t = golden_tables(
        spark,
        stock=with_rows("stock", (6, None, ts("2024-01-01 00:00:00"), 601, 2), (7, 1, None, 1, 1)),
        product_supplier=with_rows("product_supplier", (1, 1), (None, 2)),
    )
    assert flags(quality.check_primary_keys(t)) == {
        ("stock", "primary_key", "6"), ("product_supplier", "primary_key", "1,1"),
        ("product_supplier", "primary_key", None),
    }


def test_unique_ignores_case_but_allows_repeated_vendor_names(spark):
    # The upper-case e-mail is made up for the test.
    t = golden_tables(spark, app_user=with_rows("app_user", (4, "Copy", "USER@EXAMPLE.COM", "User")))
    assert flags(quality.check_unique(t)) == {("app_user", "unique:Email", "2"), ("app_user", "unique:Email", "4")}


def test_foreign_keys(spark):
    t = golden_tables(
        spark,
        product=with_rows("product", (9, "Orphan", None, Decimal("1.00"), "X", -1)),
        purchase_order_item=with_rows("purchase_order_item", (9, 1, Decimal("1.00"), 1, -1)),
        product_supplier=with_rows("product_supplier", (1, -1)),
    )
    assert flags(quality.check_foreign_keys(t)) == {
        ("product", "foreign_key:Category_ID", "9"),
        ("purchase_order_item", "foreign_key:PurchaseOrder_ID", "9"),
        ("product_supplier", "foreign_key:Supplier_ID", "1,-1"),
    }


def test_ranges(spark):
    t = golden_tables(
        spark,
        product=with_rows("product", replace={601: (601, "USB Cable", None, Decimal("0.00"), "G", 4)}),
        stock=with_rows("stock", (7, -1, None, 1, 1), (8, 0, None, 1, 1)),
        purchase_order_item=with_rows("purchase_order_item", (9, 0, Decimal("0.00"), 1, 1)),
    )
    assert flags(quality.check_ranges(t)) == {
        ("product", "range:Price", "601"), ("stock", "range:Quantity", "7"),
        ("purchase_order_item", "range:QuantityOrdered", "9"), ("purchase_order_item", "range:UnitCost", "9"),
    }


def test_enums_are_case_sensitive(spark):
    t = golden_tables(
        spark,
        app_user=with_rows("app_user", (4, "Cash", "c@example.com", "Cashier"), (5, "Low", "l@example.com", "admin")),
        purchase_order=with_rows("purchase_order", (4, None, None, "Shipped", 1, 1), (5, None, None, None, 1, 1)),
    )
    assert flags(quality.check_enums(t)) == {
        ("app_user", "enum:Role", "4"), ("app_user", "enum:Role", "5"), ("purchase_order", "enum:Status", "4")}


def test_lengths_and_feed_types(spark):
    t = golden_tables(
        spark,
        vendor=with_rows("vendor", (4, "Long Phone", "1" * 21, "lp@example.com", "x"),
                         (5, "Ok Phone", "2" * 20, "ok@example.com", "x")),
        product=with_rows("product", (9, "Big", "é" * 40000, Decimal("1.00"), "X", 1)),
        stock_change=[
            (1, 1, "12", 1, 1, ts("2024-01-01 00:00:00")),
            (2, 1, " -7 ", 1, 1, ts("2024-01-01 00:00:00")),
            (3, 1, "abc", 1, 1, ts("2024-01-01 00:00:00")),
            (4, 1, "2147483648", 1, 1, ts("2024-01-01 00:00:00")),
            (5, 1, "１２", 1, 1, ts("2024-01-01 00:00:00")),
            (6, 1, None, 1, 1, ts("2024-01-01 00:00:00")),
            (7, 1, "-2147483648", 1, 1, ts("2024-01-01 00:00:00")),
        ],
    )
    assert flags(quality.check_types(t)) == {
        ("vendor", "length:Phone", "4"), ("product", "length:Description", "9"),
        ("stock_change", "type:Quantity", "3"), ("stock_change", "type:Quantity", "4"),
        ("stock_change", "type:Quantity", "5"),
    }


def test_admit_batch_rejects_every_row_of_a_key_clash(spark):
    at = ts("2024-02-01 00:00:00")
    t = golden_tables(spark)
    batch = spark.createDataFrame([
        (10, 100, "5", 1, 1, at),      # clean
        (11, 1, "5", 1, 1, at),        # ID already in stock
        (12, 200, "5", 1, 1, at),      # same ID as the next row
        (13, 200, "5", 1, 1, at),
        (14, 300, "x", 1, 1, at),      # not an integer
        (15, 301, "-3", 1, 1, at),     # negative
        (16, 302, None, 99, 1, at),    # unknown product, NULL quantity allowed
        (16, 302, None, 99, 1, at),    # a repeated delivery of the same row
    ], SCHEMAS["stock_change"])
    got = {r.Seq: (r.Accepted, r.Violations) for r in quality.admit_stock_batch(t, batch).collect()}
    assert got == {
        10: (True, ""), 11: (False, "primary_key"), 12: (False, "primary_key"), 13: (False, "primary_key"),
        14: (False, "type"), 15: (False, "range"), 16: (False, "foreign_key"),
    }


def test_nightly_load_judges_children_against_accepted_parents(spark, out_dir, tmp_path):
    t = golden_tables(
        spark,
        category=with_rows("category", replace={5: (5, "Cooling", "N/A", "Frozen", None)}),
        product=with_rows("product", (9, "Fan", None, Decimal("10.00"), "Breeze", 5)),
    )
    root = str(tmp_path / "extract")
    for name in SCHEMAS:
        t[name].write.parquet(f"{root}/{name}.parquet")
    report = nightly.load_entity_snapshot_job(spark, root, out=out_dir("load"))
    got = {(r.Table_Name, r.Row_Key): r.Violations for r in report.collect()}
    assert got[("category", "5")] == "enum"
    assert got[("product", "9")] == "foreign_key"
    assert got[("product", "1")] == ""
    assert sum(1 for v in got.values() if v) == 2
    assert spark.table("product_catalog").count() == 6


def test_admit_batch_checks_rows_within_the_batch_and_against_the_table(spark):
    t = golden_tables(spark)
    batch = spark.createDataFrame([
        (6, "Monitors", "N/A", "Active", None),
        (6, "Monitors", "N/A", "Active", None),       # repeated row: counts once
        (2, "Webcams", "N/A", "Active", None),        # ID already used
        (7, "Fans", "N/A", "Active", None),
        (7, "Cables", "N/A", "Active", None),         # two batch rows share an ID
        (8, "cpu", "N/A", "Active", None),            # existing name, other case
        (9, "Mémoire", "N/A", "Active", None),
        (10, "memoire", "N/A", "Active", None),       # equal to row 9 ignoring accents
        (11, None, "N/A", "Retired", None),
        (12, "x" * 256, "N/A", "Active", None),
    ], t["category"].schema)
    got = sorted((r.ID, r.Name, r.Accepted, r.Violations) for r in quality.admit_batch(t, "category", batch).collect())
    assert got == [
        (2, "Webcams", False, "primary_key"),
        (6, "Monitors", True, ""),
        (7, "Cables", False, "primary_key"),
        (7, "Fans", False, "primary_key"),
        (8, "cpu", False, "unique"),
        (9, "Mémoire", False, "unique"),
        (10, "memoire", False, "unique"),
        (11, None, False, "enum,not_null"),
        (12, "x" * 256, False, "length"),
    ]
    products = spark.createDataFrame([
        (700, "Keyboard", None, Decimal("0.00"), "Logi", 99),
        (701, "Headset", None, Decimal("50.00"), "Logi", 4),
    ], t["product"].schema)
    got = {r.ID: r.Violations for r in quality.admit_batch(t, "product", products).collect()}
    assert got == {700: "foreign_key,range", 701: ""}


def test_line_breaks_are_not_part_of_a_quantity(spark):
    # Quantities made up for the test.
    df = spark.createDataFrame([("12",), (" 12 ",), ("12\n",), ("12\r\n",), ("-12\n",)], "Quantity string")
    flags = df.select(feed.upsert_quantity_valid(), feed.int32_text_valid()).collect()
    assert [tuple(r) for r in flags] == [(True, True), (True, True), (False, False), (False, False), (False, False)]


def test_unique_rule_flags_only_the_row_with_the_clashing_value(spark):
    # Accounts made up for the test; the first two share an ID.
    users = [(1, "A", "same@example.com", "User"), (1, "A", "own@example.com", "User"), (2, "B", "SAME@example.com", "User")]
    judged = quality.judge_table("app_user", spark.createDataFrame(users, SCHEMAS["app_user"]), {})
    assert {r.Email for r in judged.where("Violations like '%unique%'").collect()} == {"same@example.com", "SAME@example.com"}
