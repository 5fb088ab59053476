"""Purchasing, stock and activity reports over a hand-made shop, every result worked out by hand."""

import pytest

from stockroom.operators import procurement
from stockroom.plans import  nightly
from stockroom.sources.tables import load_entities
from tests.fixtures import ROWS, D, day, frame, golden_tables, ts

# Made up for these tests: an order without a date, one dated ahead, a cancelled
# one, one without lines, a repeated stock row, a refund and an empty receipt.
SHOP = ROWS | {
    "purchase_order": [
        (1, ts("2024-11-05 09:00:00"), day("2024-11-15"), "Received", 1, 1),
        (2, ts("2024-11-20 23:59:59"), day("2024-12-10"), "Received", 1, 2),
        (3, ts("2024-12-28 10:00:00"), None, "Pending", 1, 1),
        (4, None, None, "Approved", 2, 1),
        (5, ts("2025-01-05 00:00:00"), day("2025-01-20"), "Ordered", 2, 1),
        (6, ts("2024-12-01 00:00:00"), day("2024-12-05"), "Cancelled", 2, 2),
        (7, ts("2024-09-01 12:00:00"), day("2024-09-10"), "Ordered", 3, 3),
    ],
    "purchase_order_item": [
        (1, 10, D("100.00"), 1, 1),
        (2, 5, D("20.50"), 201, 1),
        (3, 4, D("110.00"), 1, 2),
        (4, 3, D("30.00"), 600, 3),
        (5, 2, D("7.00"), 601, 4),
        (6, 1, D("9.00"), 600, 5),
        (7, 100, D("1.00"), 601, 6),
    ],
    "stock": [*ROWS["stock"], ROWS["stock"][0], (7, 4, ts("2024-12-30 00:00:00"), 1, 2)],
    "sale_receipt": [
        *ROWS["sale_receipt"],
        (5, ts("2024-01-16 10:00:00"), D("-100.00")),
        (6, ts("2024-01-16 11:00:00"), None),
    ],
    "activity_log": [*ROWS["activity_log"], (4, ts("2024-01-16 00:00:00"), 2, "Sold", 600, None)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    for name, rows in SHOP.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


OLD = ts("2024-01-01 00:00:00")


def test_costs_against_the_list_price_and_supplier_shares(spark, shop):
    t = load_entities(spark, shop)
    costs = {r.Product_ID: (r.Units, r.Paid, r.Avg_Unit_Cost, r.Variance_Pct) for r in procurement.purchase_cost_variance(t).collect()}
    assert costs[600] == (4, D("99.00"), 24.75, pytest.approx(100 * (24.75 - 900) / 900))
    assert costs[601][:2] == (102, D("114.00")) and set(costs) == {1, 201, 600, 601}
    shares = {r.Product_ID: (r.Suppliers, r.Top_Supplier_ID, r.Top_Share, r.HHI) for r in procurement.supplier_concentration(t).collect()}
    assert shares[600] == (2, 1, pytest.approx(90 / 99), pytest.approx((90 / 99) ** 2 + (9 / 99) ** 2))
    assert shares[601] == (1, 2, 1.0, 1.0)


def test_dashboard_cards(spark, shop):
    assert tuple(nightly.refresh_dashboard_job(spark, shop, as_of="2024-01-15").first()) == (6, 1, D("24500.00"), 1)


def test_names_that_differ_only_in_case_accents_and_outer_spaces(spark):
    names = [(1, " Café Table"), (2, "CAFE TABLE\t"), (3, "Cafe  Table"), (3, "Cafe  Table"), (4, None), (5, None)]
    t = golden_tables(spark, product=[(i, name, None, D("1.00"), None, 1) for i, name in names])
    assert {(r.Product_ID, r.Name_Key) for r in procurement.duplicate_product_names(t).collect()} == {(1, "cafe table"), (2, "cafe table")}
