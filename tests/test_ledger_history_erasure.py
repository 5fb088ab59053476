"""Stock ledger, event history, erased accounts and the reorder replay, on rows made up for the tests."""

import numpy as np
import pytest

from stockroom.operators import sales
from stockroom.plans import maintenance, nightly
from tests.fixtures import D, day, golden_tables, ts
from tests.test_sales_and_receiving import rows, write_tables


def test_balance_is_tied_to_the_stock_on_hand(spark, tmp_path, out_dir):
    t = golden_tables(
        spark,
        stock=[(1, 4, None, 7, 1), (1, 4, None, 7, 1), (2, 3, None, 7, 2), (3, None, None, 8, 1)],
        purchase_order_item=[(1, 9, D("2.00"), 7, 1)],
        purchase_receipt=[(1, 9, day("2024-01-02"), 1), (1, 9, day("2024-01-02"), 1), (2, -1, day("2024-01-04"), 1), (3, 5, None, 1), (4, None, day("2024-01-02"), 1), (5, 2, day("2024-01-02"), 99)],
        sale_receipt=[(1, ts("2024-01-01 23:59:59"), None), (2, ts("2024-01-04 08:00:00"), None)],
        sale_line=[(1, 3, None, 7, 1), (2, 2, None, 7, 2), (3, -1, None, 7, 2), (4, 1, None, 8, 2), (5, 6, None, 8, 99)],
    )
    out = out_dir("ledger")
    assert rows(nightly.stock_ledger_job(spark, write_tables(t, tmp_path), out=out)) == [
        (7, day("2024-01-01"), 0, 3, 0), (7, day("2024-01-02"), 9, 0, 9), (7, day("2024-01-04"), -1, 1, 7), (8, day("2024-01-04"), 0, 1, 0),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine").select("Table_Name", "ID", "Problem")) == [
        ("purchase_receipt", 3, "no date"), ("purchase_receipt", 4, "no quantity"), ("purchase_receipt", 5, "no such order line"), ("sale_line", 5, "no such till receipt"),
    ]
    assert spark.read.parquet(f"{out}/negative").isEmpty()
    short = nightly.stock_ledger_job(spark, write_tables(t.with_(stock=t["stock"].where("ID = 2")), tmp_path / "short"), out=out_dir("ledger"))
    assert [r.Balance for r in short.where("Product_ID = 7").orderBy("Day").collect()] == [-4, 5, 3]


def test_history_grows_without_repeats(spark, tmp_path, out_dir):
    log = [(1, ts("2024-01-31 23:00:00"), 1, "sold", 1, None), (1, ts("2024-01-31 23:00:00"), 1, "sold", 1, None), (2, ts("2024-02-01 00:00:00"), 77, "sold", 78, None)]
    old = golden_tables(
        spark, activity_log=log, sale_receipt=[(1, ts("2024-01-05 10:00:00"), D("1.00"))], purchase_receipt=[(1, 2, None, None)],
        sale_line=[(1, 1, D("1.00"), 1, 1), (2, 1, D("1.00"), 1, 2)],
    )
    out = out_dir("history")
    held = lambda table: rows(spark.read.parquet(f"{out}/{table}").selectExpr("ID", "boolean(Accepted)", "Month", "Broken"))
    first = nightly.load_event_history_job(spark, write_tables(old, tmp_path / "old"), out=out)
    expected = [
        ("activity_log", day("2024-01-01"), 1, 0), ("activity_log", day("2024-02-01"), 0, 1), ("purchase_receipt", None, 1, 0),
        ("sale_line", None, 0, 1), ("sale_line", day("2024-01-01"), 1, 0), ("sale_receipt", day("2024-01-01"), 1, 0),
    ]
    by_text = lambda report: sorted(map(tuple, report.collect()), key=str)
    assert by_text(first) == sorted(expected, key=str)
    assert held("activity_log") == [(1, True, day("2024-01-01"), []), (2, False, day("2024-02-01"), ["User_ID", "Product_ID"])]
    before = held("sale_line")
    assert by_text(nightly.load_event_history_job(spark, str(tmp_path / "old"), out=out)) == sorted(expected, key=str)
    assert held("sale_line") == before == [(1, True, day("2024-01-01"), []), (2, False, None, ["SaleReceipt_ID"])]

    later = old.with_(sale_receipt=golden_tables(spark, sale_receipt=[(2, ts("2024-01-09 10:00:00"), None), (1, ts("2024-01-05 10:00:00"), D("1.00"))])["sale_receipt"])
    nightly.load_event_history_job(spark, write_tables(later, tmp_path / "later"), out=out)
    accepted = spark.read.parquet(f"{out}/sale_line").where("Accepted = 'true'")
    assert rows(accepted.select("ID", "Month")) == [(1, day("2024-01-01")), (2, day("2024-01-01"))]


def test_erased_accounts_leave_no_address(spark, tmp_path, out_dir):
    t = golden_tables(
        spark,
        app_user=[(1, "Ana", "zoe@example.com", "Admin"), (2, "Zoë", " Zoë@example.com", "Viewer"), (3, "Vic", "vic@example.com", "Viewer"), (4, "Lee", "lee@example.com", "viewer")],
        access_log=[(i, ts("2024-01-01 00:00:00"), e) for i, e in enumerate(["ZOE@example.com ", "zoë@example.com", "lee@example.com", None, "erased-3", "vic@example.co"])],
        purchase_order=[(1, None, None, "Ordered", 1, 2), (2, None, None, None, 1, 2), (3, None, None, None, 1, 1)],
    )
    out = out_dir("erase")
    assert rows(maintenance.erase_accounts_job(spark, write_tables(t, tmp_path / "in"), out=out)) == [(2, "erased-2", 2, 2), (3, "erased-3", 0, 0)]
    new = {name: spark.read.parquet(f"{out}/{name}") for name in ("app_user", "access_log")}
    assert rows(new["app_user"]) == [
        (1, "Ana", "zoe@example.com", "Admin"), (2, "Erased", "erased-2", "Viewer"), (3, "Erased", "erased-3", "Viewer"), (4, "Lee", "lee@example.com", "viewer")]
    assert [r.Email for r in new["access_log"].orderBy("ID").collect()] == [None, None, "lee@example.com", None, "erased-3", "vic@example.co"]
    again = out_dir("erase")
    second = maintenance.erase_accounts_job(spark, write_tables(t.with_(**new), tmp_path / "again"), out=again)
    assert rows(second) == [(2, "erased-2", 2, 0), (3, "erased-3", 0, 0)]
    for name, df in new.items():
        assert sorted(map(str, df.collect())) == sorted(map(str, spark.read.parquet(f"{again}/{name}").collect()))


def replayed_alone(demand, low, refill, lead):
    stock, due, lost, orders, ends = refill, {}, 0, 0, []
    for i, wanted in enumerate(demand):
        stock += due.pop(i, 0)
        lost += max(0, wanted - stock)
        stock = max(0, stock - wanted)
        on_order = sum(due.values())
        if stock + on_order < low:
            due[i + lead] = refill - stock - on_order
            orders += 1
        ends.append(stock)
    return lost, orders, ends.count(0), sum(ends) / len(ends)


@pytest.mark.parametrize("low,refill,lead", [(10, 20, 14), (3, 3, 1), (0, 5, 2), (8, 30, 40)])
def test_replay_of_a_reorder_rule(low, refill, lead):
    draw = np.random.default_rng(lead)
    units = draw.integers(0, 9, (60, 35)) * (draw.random((60, 35)) < draw.random((60, 1)))
    found = list(zip(*(c.tolist() for c in sales.replay(units, low, refill, lead))))
    assert found == [pytest.approx(replayed_alone(row, low, refill, lead)) for row in units.tolist()]


def test_products_replayed_over_the_period(spark):
    t = golden_tables(
        spark, sale_receipt=[(1, ts("2023-01-01 00:00:00"), None), (2, ts("2024-12-31 23:59:59"), None), (3, ts("2025-01-01 00:00:00"), None)],
        sale_line=[(1, 25, None, 7, 1), (1, 25, None, 7, 1), (2, 4, None, 7, 2), (3, -9, None, 7, 2), (4, 5, None, 8, 3), (5, 5, None, 9, 99)],
    )
    # Empty for the 14 days until the order comes in, then 20 units until the last of 731 days.
    assert rows(sales.reorder_rule_backtest(t)) == [(7, 29, 5, 1, 14, (716 * 20 + 16) / 731)]
