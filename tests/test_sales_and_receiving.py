"""Till and receiving jobs on rows made up for the tests, with results worked out by hand."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from stockroom.operators import receiving, sales
from stockroom.plans import analytics, maintenance
from stockroom.schema import SCHEMAS
from tests.fixtures import D, day, golden_tables, ts


def write_tables(t, root):
    for name in SCHEMAS:
        t[name].coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_units_sold_cost_what_came_in_first(spark):
    t = golden_tables(
        spark,
        purchase_order_item=[(1, 9, D("2.00"), 7, 1), (2, 9, D("3.50"), 7, 1), (3, 9, D("5.00"), 8, 1)],
        purchase_receipt=[
            (10, 4, day("2024-02-01"), 1), (10, 4, day("2024-02-01"), 1),  # a copy counts once
            (12, 3, day("2024-01-05"), 2), (11, 2, None, 2), (13, -2, day("2024-01-01"), 1), (14, 5, day("2024-01-01"), 99),
        ],
        sale_receipt=[(1, ts("2024-01-31 23:00:00"), None), (2, ts("2024-02-01 00:00:00"), None), (3, ts("2024-03-09 10:00:00"), None)],
        sale_line=[
            (1, 5, D("10.00"), 7, 1), (2, 3, D("4.00"), 7, 2), (3, 1, None, 7, 2), (4, -1, D("10.00"), 7, 2),
            (5, 2, D("10.00"), 7, 3), (6, 1, D("9.99"), 8, 3), (7, 1, D("9.99"), 7, 99),
        ],
    )
    # In order of date, undated last: 3 units at 3.50, 4 at 2.00, 2 at 3.50.
    assert rows(sales.fifo_gross_margin(t).where("Margin is not null")) == [
        (7, day("2024-01-01"), 5, D("50.00"), 0, D("14.50"), D("35.50")),
        (7, day("2024-02-01"), 4, D("12.00"), 0, D("11.00"), D("1.00")),
    ]
    assert rows(sales.fifo_gross_margin(t).where("Margin is null").drop("Margin")) == [
        (7, day("2024-03-01"), 2, D("20.00"), 2, D("0.00")), (8, day("2024-03-01"), 1, D("9.99"), 1, D("0.00"))
    ]


@pytest.mark.parametrize("least", [1, 2, 5])
def test_pairs_with_a_few_very_large_receipts(spark, least):
    draw = random.Random(least)
    receipts = [draw.sample(range(40), draw.choice([1, 2, 3, 4])) for _ in range(300)] + [range(60), range(20, 50), range(45), [5]]
    lines = [(1000 * r + i, draw.choice([1, 3]), D("1.00"), p, r) for r, held in enumerate(receipts) for i, p in enumerate(held)]
    lines += [(500_000, -1, D("1.00"), 55, 0), (500_001, 1, D("1.00"), receipts[0][0], 0)]
    found = rows(sales.frequently_bought_together(golden_tables(spark, sale_line=lines), least))
    on = {p: {r for r, held in enumerate(receipts) if p in held} for p in range(60)}
    expected = [(a, b, len(on[a] & on[b])) for a, b in combinations(range(60), 2) if len(on[a] & on[b]) >= least]
    assert [r[:3] for r in found] == expected
    for a, b, n, first, second, lift in found:
        assert (first, second) == (n / len(on[a]), n / len(on[b]))
        assert lift == pytest.approx(first / (len(on[b]) / len(receipts)))


def test_cost_on_the_day_of_sale(spark):
    t = golden_tables(
        spark,
        purchase_order_item=[(1, 9, D("2.00"), 7, 1), (2, 9, D("0.00"), 7, 1)],
        purchase_receipt=[(1, 1, day("2024-01-10"), 1), (2, 1, day("2024-01-10"), 2), (3, 1, day("2024-01-12"), 1), (4, -1, day("2024-01-13"), 1)],
        sale_receipt=[(i, ts(f"2024-01-{i:02} 23:59:59"), None) for i in (9, 10, 13)],
        sale_line=[(1, 1, D("5.00"), 7, 9), (2, -1, D("5.00"), 7, 10), (3, 1, None, 7, 13), (4, 1, D("1.50"), 7, 13), (5, 1, D("1.50"), 8, 13)],
    )
    assert [tuple(r) for r in sales.sale_cost_as_of(t).orderBy("ID").collect()] == [
        (1, 7, None, None, None), (2, 7, D("0.00"), day("2024-01-10"), D("5.00")), (3, 7, D("2.00"), day("2024-01-12"), None),
        (4, 7, D("2.00"), day("2024-01-12"), D("-0.50")), (5, 8, None, None, None),
    ]


def test_weekly_forecast(spark):
    # Sale weeks of product 7: 4 units, then 10 two weeks later, then 5 in the next week.
    days = ["2024-01-01", "2024-01-07", "2024-01-15", "2024-01-22", "2024-01-28"]
    t = golden_tables(
        spark, sale_receipt=[(i, ts(f"{d} 12:00:00"), None) for i, d in enumerate(days)],
        sale_line=[(1, 3, None, 7, 0), (2, 1, None, 7, 1), (3, 10, None, 7, 2), (4, 5, None, 7, 3), (5, -9, None, 7, 4), (6, 2, None, 8, 4)],
    )
    found = {r.Product_ID: tuple(r)[1:] for r in sales.intermittent_demand_forecast(t).collect()}
    size, gap = 4.6 + 0.1 * (5 - 4.6), 2 + 0.1 * (1 - 2)
    assert found[7] == pytest.approx((3, size, gap, size / gap)) and found[8] == (1, 2.0, None, None)


def test_orders_close_once_everything_is_there(spark, tmp_path, out_dir):
    t = golden_tables(
        spark,
        purchase_order=[(i, None, arrival, status, 1, 1) for i, arrival, status in [
            (1, None, "Ordered"), (2, day("2024-01-03"), None), (3, None, "Cancelled"), (4, None, "Pending"), (5, None, "Ordered"), (6, None, "received")]],
        purchase_order_item=[(10 * i + k, n, D("1.00"), 1, i) for i, k, n in [
            (1, 1, 5), (1, 2, 3), (2, 1, 4), (3, 1, 1), (4, 1, 2), (4, 2, 2), (6, 1, 0), (99, 1, 1)]],
        purchase_receipt=[
            (1, 6, day("2024-01-02"), 11), (2, -1, day("2024-01-09"), 11), (3, 3, None, 12), (4, 5, day("2024-02-01"), 21), (4, 5, day("2024-02-01"), 21),
            (5, 1, day("2024-01-05"), 31), (6, 2, day("2024-01-05"), 41), (7, None, day("2024-01-05"), 42), (8, 1, None, 991), (9, 1, None, 7)],
    )
    out = out_dir("close")
    report = maintenance.close_received_orders_job(spark, write_tables(t, tmp_path / "in"), out=out)
    assert [tuple(r) for r in report.orderBy("ID").collect()] == [
        (1, "Received", day("2024-01-09"), True, 0, 0), (2, "Received", day("2024-01-03"), True, 0, 1), (3, "Cancelled", None, False, 0, 0),
        (4, "Pending", None, False, 1, 0), (5, "Ordered", None, False, 0, 0), (6, "received", None, False, 0, 0)]
    assert [r.ID for r in spark.read.parquet(f"{out}/quarantine").orderBy("ID").collect()] == [8, 9]
    assert {r.ID for r in spark.read.parquet(f"{out}/differences").collect()} == {21, 42}
    closed = spark.read.schema(SCHEMAS["purchase_order"]).parquet(f"{out}/purchase_order")
    again = receiving.close_received_orders(t.with_(purchase_order=closed), receiving.received_lines(t))
    assert not again.where("Closed").count() and rows(again.select("ID", "Status").dropna()) == rows(closed.select("ID", "Status").dropna())


def test_merging_suppliers(spark, tmp_path, out_dir):
    vendors = [
        (1, "A", "1", "a@x", "-"), (2, "B", "2", "b@x", "-"), (3, " b", "3", "c@x", "-"), (4, "D", "4", "C@x ", "-"), (5, "E", "5", "e@x", "-")]
    t = golden_tables(
        spark, vendor=vendors,
        stock=[(1, 1, None, 7, 4), (1, 1, None, 7, 4), (2, 1, None, 8, 2), (3, 1, None, 8, 77)],
        purchase_order=[(1, None, None, None, 3, 1), (2, None, None, None, 5, 1)],
        product_supplier=[(7, 2), (7, 3), (8, 4), (8, 4), (9, 1), (9, 77)],
    )
    out = out_dir("merge")
    report = maintenance.merge_duplicate_vendors_job(spark, write_tables(t, tmp_path / "in"), out=out)
    assert rows(report) == [(1, "A", 0, 0, 0, 1), (2, "B", 2, 2, 1, 2), (5, "E", 0, 0, 1, 0)]
    assert rows(spark.read.parquet(f"{out}/merged")) == [(3, 2), (4, 2)]
    assert rows(spark.read.parquet(f"{out}/product_supplier")) == [(7, 2), (8, 2), (9, 1), (9, 77)]
    assert rows(spark.read.parquet(f"{out}/stock").select("ID", "Supplier_ID")) == [(1, 2), (1, 2), (2, 2), (3, 77)]
    new = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{out}/{n}") for n in ("vendor", "stock", "purchase_order", "product_supplier")}
    second = maintenance.merge_duplicate_vendors_job(spark, write_tables(t.with_(**new), tmp_path / "again"), out=out_dir("merge"))
    assert rows(second) == [(i, n, 0, *held) for i, n, _, *held in rows(report)]


def test_share_still_undelivered(spark, tmp_path):
    placed = ts("2024-12-01 23:00:00")
    t = golden_tables(
        spark,
        purchase_order=[(i, when, None, status, 1, 1) for i, when, status in [
            (1, placed, "Received"), (2, placed, "Ordered"), (3, placed, "Approved"), (4, ts("2024-12-28 00:00:00"), "Ordered"),
            (5, placed, "Pending"), (6, placed, "Ordered"), (7, None, "Ordered")]],
        purchase_order_item=[(i, 1, D("1.00"), 1, i) for i in (1, 2, 3, 4, 5, 7)],
        purchase_receipt=[(1, 1, day("2024-12-05"), 1), (2, 1, day("2024-12-11"), 2), (3, 1, day("2024-12-06"), 2), (4, 1, day("2025-01-01"), 3), (5, -1, day("2024-12-02"), 3)],
    )
    # Ages: 4 and 5 days delivered; 30 and 3 days still open.
    found = analytics.supplier_delivery_survival_job(spark, write_tables(t, tmp_path))
    assert [tuple(r) for r in found.orderBy("Days").collect()] == [(1, 4, 3, 1, pytest.approx(2 / 3)), (1, 5, 2, 1, pytest.approx(1 / 3))]


@pytest.mark.parametrize("penalty", [0.0, 2.0, 15.0])
def test_cheapest_cut_of_all(penalty):
    draw = np.random.default_rng(1)
    units = np.vstack([draw.integers(0, high, (40, 7)) for high in (2, 4, 60)])
    level = lambda part: -2 * sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0.0
    for row, starts in zip(units.tolist(), sales.best_cuts(units, penalty).tolist()):
        cuts = [c for n in range(7) for c in combinations(range(1, 7), n)]
        price = lambda c: round(sum(level(row[i:j]) for i, j in zip((0, *c), (*c, 7))) + penalty * len(c), 7)
        assert [i for i in range(1, 7) if starts[i]] == list(min(cuts, key=lambda c: (price(c), len(c), c)))


def test_level_of_monthly_sales(spark):
    sold = [(2023, m, 2) for m in range(1, 13)] + [(2024, m, 40) for m in range(3, 13)] + [(2022, 12, 500)]
    t = golden_tables(
        spark, sale_receipt=[(i, ts(f"{y}-{m:02}-28 12:00:00"), None) for i, (y, m, _) in enumerate(sold)],
        sale_line=[(i, n, None, 7, i) for i, (_, _, n) in enumerate(sold)] + [(99, 3, None, 8, 5), (100, -3, None, 9, 5)],
    )
    assert rows(sales.demand_change_points(t)) == [
        (7, day("2023-01-01"), day("2024-02-01"), 24, 24 / 14), (7, day("2024-03-01"), day("2024-12-01"), 400, 40.0),
        (8, day("2023-01-01"), day("2024-12-01"), 3, 3 / 24),
    ]


def test_orders_past_their_date(spark):
    t = golden_tables(
        spark, purchase_order=[(i, None, day("2024-03-10"), "Ordered", 5, 1) for i in (1, 2, 3, 4)],
        purchase_order_item=[(11, 4, None, 1, 1), (12, 2, None, 1, 1), (21, 3, None, 1, 2), (31, 1, None, 1, 3)],
    )
    received = spark.createDataFrame([
        (11, day("2024-03-09"), 3), (12, day("2024-03-10"), 2), (12, day("2024-03-11"), -1), (11, day("2024-03-12"), 1),
        (12, day("2024-03-15"), 1), (12, day("2024-03-16"), -2), (31, day("2024-03-01"), 1)], "PurchaseOrderItem_ID long, ReceivedDate date, Units long")
    assert rows(receiving.overdue_orders(t, received, "2024-12-31")) == [
        (1, 5, day("2024-03-10"), 1, 1, day("2024-03-15")), (2, 5, day("2024-03-10"), 1, 3, None)]
