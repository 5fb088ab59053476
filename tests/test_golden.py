"""Hand-worked results on the small hand-made shop (see tests/fixtures.py)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.operators import dashboard, maintenance, planning
from tests.fixtures import AS_OF, ROWS, day, golden_tables, ts


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def _requests(spark):
    return spark.createDataFrame(
        [(1, 600, 9), (2, 600, 15), (3, 550, 1), (4, 1, 32)], "Demand_ID long, Product_ID long, Requested int"
    )


def test_restrict_and_cascade_delete(spark):
    t = golden_tables(spark)

    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "ID long")

    blocked = by_key(maintenance.restrict_delete(t, "product", ids(600, 1234)), "ID")
    assert (blocked[600].Blocking_Rows, blocked[600].Allowed) == (2, False)
    assert (blocked[1234].Blocking_Rows, blocked[1234].Allowed) == (0, True)
    cats = by_key(maintenance.restrict_delete(t, "category", ids(4, 5)), "ID")
    assert (cats[4].Blocking_Rows, cats[5].Blocking_Rows) == (3, 0)
    users = by_key(maintenance.restrict_delete(t, "app_user", ids(1)), "ID")
    assert users[1].Blocking_Rows == 2

    new, report = maintenance.cascade_delete(t, "purchase_order", ids(1))
    assert {(r.Table_Name, r.Row_Key) for r in report.collect()} == {
        ("purchase_order", "1"), ("purchase_order_item", "1"), ("purchase_order_item", "2")}
    assert new["purchase_order_item"].count() == 1
    new, report = maintenance.cascade_delete(t, "product", ids(1234, 600))
    assert {(r.Table_Name, r.Row_Key) for r in report.collect()} == {
        ("product", "1234"), ("product_supplier", "1234,3")}
    new, report = maintenance.cascade_delete(t, "vendor", ids(3))
    assert {(r.Table_Name, r.Row_Key) for r in report.collect()} == {
        ("vendor", "3"), ("product_supplier", "1234,3")}


def test_on_hand_and_cards(spark):
    t = golden_tables(spark)
    oh = by_key(dashboard.on_hand(t), "Product_ID")
    assert [oh[p].On_Hand for p in (1, 201, 550, 600, 601, 1234)] == [32, 6, 0, 19, 0, 0]
    assert dashboard.total_skus(t).first()[0] == 6
    assert dashboard.low_stock_count(t).first()[0] == 1
    assert dashboard.sales_today(t["sale_receipt"], AS_OF).first()[0] == Decimal("24500.00")
    assert dashboard.pending_orders(t).first()[0] == 1


def test_inventory_table_skus_and_alerts(spark):
    t = golden_tables(spark)
    inv = by_key(dashboard.inventory_table(t, prefixes={"Storage": "SSD"}), "Product_ID")
    assert [inv[p].SKU for p in (1, 201, 550, 600, 601, 1234)] == [
        "CPU-001", "SSD-201", "GPU-550", "ACC-600", "ACC-601", "ACC-1234"]
    assert inv[201].Status == "Reorder Soon" and inv[550].Status == "Out of Stock"
    feed = dashboard.alert_feed(t, AS_OF, prefixes={"Storage": "SSD"}).collect()
    assert [(r.Priority, r.Subject) for r in feed] == [
        (1, "ACC-1234"), (1, "ACC-601"), (1, "GPU-550"), (2, "SSD-201"), (3, "1")]
    assert feed[0].Message == "ACC-1234 is OUT OF STOCK" and feed[3].Message == "SSD-201 needs reorder soon"


def test_sales_trend_fills_days(spark):
    t = golden_tables(spark)
    rows = sorted(dashboard.sales_trend(t["sale_receipt"], AS_OF).collect(), key=lambda r: r.Day)
    assert [r.Day.day for r in rows] == [10, 11, 12, 13, 14, 15]
    assert [r.Sales for r in rows] == [Decimal(x) for x in ("0", "0", "0", "4900", "0", "24500")]
    assert [r.Pct_Of_Max for r in rows] == [Decimal(x) for x in ("0", "0", "0", "20", "0", "100")]


def test_category_breakdown_shares(spark):
    t = golden_tables(spark)
    got = {r.Category: r.Share_Pct for r in dashboard.category_breakdown(t).collect()}
    assert got == {"CPU": Decimal("56.14"), "GPU": Decimal("0.00"), "Storage": Decimal("10.53"),
                   "Accessories": Decimal("33.33"), "Cooling": Decimal("0.00")}


def test_percentages_round_half_away_from_zero(spark):
    from stockroom.functions.common import percent_half_up

    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0)], "p long, w long")
    got = [r[0] for r in df.select(percent_half_up(F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), None]
    ties = spark.createDataFrame([(1, 800)], "p long, w long")  # 0.125 % exactly
    assert ties.select(percent_half_up(F.col("p"), F.col("w"))).first()[0] == Decimal("0.13")


def test_recent_transactions_wording(spark):
    t = golden_tables(spark)
    rows = dashboard.recent_transactions(t, n=2).collect()
    got = {r.ID: r.Message for r in rows}
    assert got == {3: "User processed order #2031", 2: "User sold Gaming Mouse"}
    all_rows = {r.ID: r.Message for r in dashboard.recent_transactions(t, n=10).collect()}
    assert all_rows[1] == "Admin added new 512GB NVMe SSD stock"


def test_supplier_price_trend_compares_with_the_previous_month(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    orders = [
        (1, ts("2024-01-10 23:59:59"), None, "Received", 1, 1),
        (2, ts("2024-01-31 10:00:00"), None, "Cancelled", 1, 1),   # left out
        (3, ts("2024-03-01 00:00:00"), None, "Pending", 1, 1),
        (4, None, None, "Ordered", 1, 1),                          # undated: left out
        (5, ts("2024-04-02 00:00:00"), None, None, 1, 1),          # NULL status counts
    ]
    lines = [
        (1, 2, Decimal("100.00"), 600, 1),
        (2, 2, Decimal("200.00"), 601, 1),
        (3, 5, Decimal("1.00"), 600, 2),
        (4, 4, Decimal("150.00"), 600, 3),
        (5, 1, Decimal("99.00"), 600, 4),
        (6, 0, Decimal("10.00"), 600, 5),
    ]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines)
    got = {r.Month: r for r in procurement.supplier_price_trend(t).collect()}
    assert sorted(got) == [day("2024-01-01"), day("2024-03-01"), day("2024-04-01")]
    jan, mar, apr = got[day("2024-01-01")], got[day("2024-03-01")], got[day("2024-04-01")]
    # January: 2 mice at 100 and 2 cables at 200; list values 2*900 + 2*150.
    assert (jan.Category_ID, jan.Lines, jan.Units, jan.Paid) == (4, 2, 4, Decimal("600.00"))
    assert jan.Avg_Unit_Cost == 150.0 and jan.Avg_List_Price == 525.0
    assert jan.Prev_Month is None and jan.Cost_Change_Pct is None
    assert mar.Avg_Unit_Cost == 150.0 and mar.Avg_List_Price == 900.0
    assert mar.Prev_Month == day("2024-01-01")
    assert mar.Cost_Change_Pct == 0.0 and abs(mar.List_Change_Pct - 100.0 * (900 / 525 - 1)) < 1e-9
    # April holds only a zero-quantity line: no averages, so no change either.
    assert (apr.Units, apr.Avg_Unit_Cost, apr.Cost_Change_Pct) == (0, None, None)


def test_abc_classes_keep_the_product_that_crosses_each_line(spark):
    from stockroom.operators import procurement

    orders = [(1, None, None, "Received", 1, 1), (2, None, None, "Cancelled", 1, 1)]
    lines = [
        (1, 1, Decimal("700.00"), 1, 1),      # 70 % of spend: A
        (2, 1, Decimal("200.00"), 201, 1),    # 70 % before it: still A, crosses 80 %
        (3, 1, Decimal("60.00"), 550, 1),     # 90 % before it: B
        (4, 1, Decimal("40.00"), 600, 1),     # 96 % before it: C
        (5, 9, Decimal("999.00"), 601, 2),    # cancelled: no spend
    ]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines)
    got = {r.Product_ID: (r.Rank, r.Spend, r.Class) for r in procurement.abc_classification(t).collect()}
    assert got == {
        1: (1, Decimal("700.00"), "A"), 201: (2, Decimal("200.00"), "A"), 550: (3, Decimal("60.00"), "B"),
        600: (4, Decimal("40.00"), "C"), 601: (5, Decimal("0.00"), "C"), 1234: (6, Decimal("0.00"), "C"),
    }
    shares = {r.Product_ID: r.Cum_Share for r in procurement.abc_classification(t).collect()}
    assert shares[201] == 0.9 and shares[1234] == 1.0
    none = procurement.abc_classification(golden_tables(spark, purchase_order_item=[])).collect()
    assert {(r.Class, r.Cum_Share) for r in none} == {("C", None)}


def test_stock_turnover_follows_changes_month_by_month(spark):
    from tests.fixtures import ts

    from stockroom.operators import changefeed

    changes = [
        (1, 1, "40", 1, 1, ts("2024-01-05 00:00:00")),
        (2, 1, "35", 1, 1, ts("2024-01-20 00:00:00")),
        (3, 1, " 30 ", 1, 1, ts("2024-01-10 00:00:00")),   # later Seq, earlier time: not the month's last
        (4, 4, "5", 1, 1, ts("2024-02-03 00:00:00")),      # record 4 moves from the mouse (9) to the CPU
        (5, 7, "abc", 201, 1, ts("2024-02-04 00:00:00")),  # not a quantity: ignored
        (6, 7, None, 201, 1, ts("2024-02-10 00:00:00")),   # new record without a quantity: counts 0
        (7, 2, "0", 201, 1, ts("2024-03-01 00:00:00")),
    ]
    log = [
        (1, ts("2024-01-15 09:00:00"), 2, "sold", 1, None),
        (2, ts("2024-01-16 09:00:00"), 2, "sold", 1, None),
        (2, ts("2024-01-16 09:00:00"), 2, "sold", 1, None),        # repeated row
        (3, ts("2024-03-05 09:00:00"), 2, "sold", 201, None),
        (4, ts("2024-02-01 09:00:00"), 2, "stock_added", 600, None),
    ]
    t = golden_tables(spark, stock_change=changes, activity_log=log)
    got = {(r.Category_ID, r.Month): (r.Units_Sold, r.On_Hand_End, r.Turnover)
           for r in changefeed.stock_turnover(t).collect()}
    assert got == {
        (1, day("2024-01-01")): (2, 35, 2 / 35),
        (1, day("2024-02-01")): (0, 40, 0.0),
        (4, day("2024-02-01")): (0, 10, 0.0),
        (3, day("2024-02-01")): (0, 6, 0.0),
        (3, day("2024-03-01")): (1, 0, None),
    }


def test_dead_stock_lists_stocked_products_without_recent_sales(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    log = [
        (1, ts("2024-06-01 00:00:00"), 2, "sold", 1, None),       # 30 days before: still moving
        (2, ts("2024-01-01 12:00:00"), 2, "sold", 201, None),     # 181.5 days before
        (3, ts("2024-07-02 00:00:00"), 2, "sold", 600, None),     # after as_of: ignored
        (4, ts("2024-06-20 00:00:00"), 2, "stock_added", 600, None),
    ]
    t = golden_tables(spark, activity_log=log)
    got = {r.Product_ID: (r.On_Hand, r.Stock_Value, r.Last_Sold, r.Days_Since_Sale)
           for r in procurement.dead_stock(t, "2024-07-01 00:00:00", days=90).collect()}
    # Products 550 (no stock) and 601 (NULL quantity) hold nothing; 1 sold recently.
    assert got == {
        201: (6, Decimal("12600.00"), ts("2024-01-01 12:00:00"), 181),
        600: (19, Decimal("17100.00"), None, None),
    }


def test_stock_cover_days_at_the_recent_sales_rate(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    log = [
        (1, ts("2024-06-20 00:00:00"), 2, "sold", 600, None),
        (1, ts("2024-06-20 00:00:00"), 2, "sold", 600, None),      # repeated row
        (2, ts("2024-06-01 00:00:00"), 2, "sold", 600, None),      # first moment of the window
        (3, ts("2024-05-31 23:59:59"), 2, "sold", 600, None),      # before the window
        (4, ts("2024-07-01 00:00:00"), 2, "sold", 600, None),      # as_of itself: after the window
        (5, ts("2024-06-10 00:00:00"), 2, "sold", 550, None),
    ]
    t = golden_tables(spark, activity_log=log)
    got = {r.Product_ID: (r.On_Hand, r.Sold, r.Cover_Days)
           for r in procurement.stock_cover_days(t, "2024-07-01 00:00:00", window_days=30).collect()}
    assert got[600] == (19, 2, 19 / (2 / 30))
    assert got[550] == (0, 1, 0.0)          # sold out
    assert got[201] == (6, 0, None)         # no sales: no finite cover
    assert len(got) == 6


def test_sell_through_rate_sets_receipts_against_sales(spark):
    from tests.fixtures import ts

    orders = [
        (1, ts("2024-01-20 00:00:00"), day("2024-02-05"), "Received", 1, 1),
        (2, ts("2024-01-20 00:00:00"), None, "Received", 1, 1),                  # no arrival date
        (3, ts("2024-01-20 00:00:00"), day("2024-02-06"), "received", 1, 1),     # off-domain spelling
        (4, ts("2024-01-20 00:00:00"), day("2024-02-07"), "Cancelled", 1, 1),
        (5, ts("2024-02-20 00:00:00"), day("2024-03-01"), "Received", 1, 1),
    ]
    lines = [
        (1, 4, Decimal("800.00"), 600, 1), (2, 10, Decimal("8000.00"), 1, 1), (3, 7, Decimal("800.00"), 600, 2),
        (4, 7, Decimal("800.00"), 600, 3), (5, 7, Decimal("800.00"), 600, 4),
        (6, 0, Decimal("800.00"), 600, 5),                                            # zero quantity received
    ]
    log = [
        (10, ts("2024-02-10 00:00:00"), 2, "sold", 600, None),
        (10, ts("2024-02-10 00:00:00"), 2, "sold", 600, None),                  # repeated row
        (11, ts("2024-02-29 23:59:59"), 2, "sold", 600, None),
        (12, ts("2024-01-31 12:00:00"), 2, "sold", 600, None),
        (13, ts("2024-02-11 00:00:00"), 2, "sold", None, None),                 # no product
        (14, ts("2024-02-12 00:00:00"), 2, "stock_added", 600, None),
    ]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines, activity_log=log)
    got = {(r.Product_ID, r.Month): (r.Received_Units, r.Sold, r.Sell_Through_Pct)
           for r in planning.sell_through_rate(t).collect()}
    assert got == {
        (600, day("2024-02-01")): (4, 2, 50.0),
        (1, day("2024-02-01")): (10, 0, 0.0),
        (600, day("2024-01-01")): (0, 1, None),
        (600, day("2024-03-01")): (0, 0, None),
    }


def test_reorder_points_match_a_day_by_day_computation(spark):
    import math
    import statistics

    from tests.fixtures import ts

    orders = [
        (1, ts("2024-05-01 10:00:00"), day("2024-05-05"), "Received", 1, 1),   # 4 days
        (2, ts("2024-05-10 00:00:00"), day("2024-05-16"), "Received", 1, 1),   # 6 days
        (3, ts("2024-05-20 00:00:00"), day("2024-05-18"), "Received", 2, 1),   # arrives before it is ordered
        (4, ts("2024-05-01 00:00:00"), day("2024-05-15"), "Received", 3, 1),   # 14 days
        (5, ts("2024-04-01 00:00:00"), None, "Ordered", 1, 1),
    ]
    lines = [
        (1, 5, Decimal("800.00"), 600, 1), (2, 5, Decimal("800.00"), 600, 2), (3, 2, Decimal("2000.00"), 201, 3),
        (4, 1, Decimal("8000.00"), 1, 4), (5, 3, Decimal("800.00"), 600, 5),
    ]
    sales = {600: ["2024-06-21 01:00:00", "2024-06-21 02:00:00", "2024-06-25 00:00:00", "2024-06-25 01:00:00",
                   "2024-06-25 02:00:00", "2024-06-25 03:00:00", "2024-06-30 23:59:59"],
             201: ["2024-06-28 00:00:00", "2024-06-28 01:00:00", "2024-06-28 02:00:00", "2024-06-29 00:00:00",
                   "2024-06-29 01:00:00"]}
    log, next_id = [], 1
    for product, times in sales.items():
        for s in times:
            log.append((next_id, ts(s), 2, "sold", product, None))
            next_id += 1
    log += [
        (1, ts("2024-06-21 01:00:00"), 2, "sold", 600, None),                  # repeated row
        (90, ts("2024-07-01 00:00:00"), 2, "sold", 600, None),                 # as_of itself: outside
        (91, ts("2024-06-20 23:59:59"), 2, "sold", 600, None),                 # before the window
    ]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines, activity_log=log)
    got = {r.Product_ID: r for r in planning.reorder_points(t, "2024-07-01 00:00:00", window_days=10).collect()}

    z = statistics.NormalDist().inv_cdf(0.95)
    window = [dt.date(2024, 6, 21) + dt.timedelta(days=i) for i in range(10)]
    supplier = {600: 1, 201: 2, 1: 3}
    lead = {1: 5.0, 3: 14.0}
    overall = (4 + 6 + 14) / 3
    projected = {1: 32, 201: 6, 550: 0, 600: 22, 601: 0, 1234: 0}
    assert set(got) == set(projected)
    for product, row in got.items():
        counts = [sum(1 for s in sales.get(product, []) if ts(s).date() == d) for d in window]
        mean, std = statistics.fmean(counts), statistics.pstdev(counts)
        lead_days = lead.get(supplier.get(product), overall)
        point = math.ceil(mean * lead_days + z * std * math.sqrt(lead_days))
        assert row.Supplier_ID == supplier.get(product)
        assert math.isclose(row.Lead_Days, lead_days)
        assert math.isclose(row.Daily_Mean, mean) and math.isclose(row.Daily_Std, std, abs_tol=1e-12)
        assert row.Reorder_Point == point and row.Projected == projected[product]
        assert row.Reorder_Now == (mean > 0 and projected[product] <= point)
    assert got[201].Reorder_Now and not got[600].Reorder_Now and not got[1].Reorder_Now


def test_cheapest_supplier_savings_prices_every_unit_at_the_best_average(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    orders = [
        (1, ts("2024-03-01 00:00:00"), None, "Received", 1, 1),
        (2, ts("2024-04-01 00:00:00"), None, "Ordered", 2, 1),
        (3, ts("2024-05-01 00:00:00"), None, "Cancelled", 3, 1),                # cancelled: left out
        (4, ts("2023-06-30 23:59:59"), None, "Received", 3, 1),                 # before the window
        (5, ts("2024-05-02 00:00:00"), None, None, 3, 1),                       # NULL status counts
    ]
    lines = [
        (1, 10, Decimal("100.00"), 600, 1), (2, 10, Decimal("80.00"), 600, 1),  # supplier 1: 90.00 a unit
        (3, 5, Decimal("85.00"), 600, 2),                                       # supplier 2: 85.00
        (4, 5, Decimal("10.00"), 600, 3), (5, 5, Decimal("10.00"), 600, 4),
        (6, 0, Decimal("10.00"), 600, 5), (7, 5, Decimal("0.00"), 600, 5),      # break the range rules
        (8, 2, Decimal("85.00"), 600, 5),                                       # supplier 3: 85.00, ties 2
        (9, 3, Decimal("50.00"), 1, 1),
    ]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines)
    got = {r.Product_ID: r for r in procurement.cheapest_supplier_savings(t, "2024-07-01 00:00:00", days=365).collect()}
    assert set(got) == {600, 1}
    mouse = got[600]
    assert (mouse.Suppliers, mouse.Units, mouse.Paid) == (3, 27, Decimal("2395.00"))
    assert (mouse.Best_Supplier_ID, mouse.Best_Unit_Cost) == (2, 85.0)
    assert abs(mouse.Savings - (2395.0 - 27 * 85.0)) < 1e-9
    assert abs(mouse.Savings_Pct - 100.0 * 100.0 / 2395.0) < 1e-9
    cpu = got[1]
    assert (cpu.Suppliers, cpu.Best_Supplier_ID, cpu.Savings, cpu.Savings_Pct) == (1, 1, 0.0, 0.0)


def test_sales_by_weekday_hour_numbers_monday_one(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    receipts = [
        (1, ts("2024-01-15 09:05:00"), Decimal("100.00")),     # Monday
        (1, ts("2024-01-15 09:05:00"), Decimal("100.00")),     # repeated row
        (2, ts("2024-01-22 09:59:59"), Decimal("-20.00")),     # next Monday, a refund
        (3, ts("2024-01-14 23:00:00"), Decimal("120.00")),     # Sunday
        (4, ts("2024-01-14 23:30:00"), None),
    ]
    t = golden_tables(spark, sale_receipt=receipts)
    got = {(r.Weekday, r.Hour): (r.Receipts, r.Refunds, r.Net, r.Avg_Receipt, r.Share_Pct)
           for r in procurement.sales_by_weekday_hour(t["sale_receipt"]).collect()}
    assert got == {
        (1, 9): (2, 1, Decimal("80.00"), 40.0, 40.0),
        (7, 23): (2, 0, Decimal("120.00"), 60.0, 60.0),
    }


def test_stockout_days_match_a_day_by_day_replay(spark):
    import collections
    import re

    from tests.fixtures import ts

    from stockroom.operators import changefeed

    snapshot = [
        (1, 5, ts("2024-01-01 00:00:00"), 600, 1),
        (2, 0, ts("2024-01-01 00:00:00"), 201, 1),
        (3, None, ts("2024-01-01 00:00:00"), 1, 2),
        (3, None, ts("2024-01-01 00:00:00"), 1, 2),                             # repeated row
    ]
    feed = [
        (1, 1, "0", 600, 1, ts("2024-01-10 08:00:00")),
        (2, 1, "3", 600, 1, ts("2024-01-10 07:00:00")),     # later Seq, earlier time: loses the day
        (3, 1, "4", 600, 1, ts("2024-02-05 00:00:00")),
        (4, 2, "7", 201, 1, ts("2023-12-15 00:00:00")),     # before the period
        (5, 2, "x7", 201, 1, ts("2024-01-20 00:00:00")),    # not a quantity: ignored
        (6, 2, None, 201, 1, ts("2024-01-20 00:00:00")),
        (6, 2, None, 201, 1, ts("2024-01-20 00:00:00")),    # repeated delivery
        (7, 4, "2", 1, 2, ts("2024-02-10 00:00:00")),       # a new record
        (8, 1, "6", 550, 2, ts("2024-02-20 12:00:00")),     # the record moves to another product
        (9, 2, "5", 201, 1, ts("2024-03-01 00:00:00")),     # at the end: ignored
    ]
    t = golden_tables(spark, stock=snapshot, stock_change=feed)
    got = {(r.Product_ID, r.Month): (r.Days_Out, r.Days, r.Out_Pct)
           for r in changefeed.stockout_days(t, "2024-01-01", "2024-03-01").collect()}

    start, end = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    applicable = {seq: row for seq, *row in feed if row[1] is None or re.fullmatch(r"[0-9]{1,9}", row[1].strip())}
    products = {1, 201, 550, 600, 601, 1234}
    expected = collections.Counter()
    day = start
    while day < end:
        state = {sid: (q, p) for sid, q, _, p, _ in snapshot}
        for seq, (sid, q, p, _, at) in sorted(applicable.items(), key=lambda kv: (kv[1][4], kv[0])):
            if at.date() <= day:
                state[sid] = (None if q is None else int(q.strip()), p)
        level = collections.Counter()
        for q, p in state.values():
            level[p] += q or 0
        for p in products:
            if level[p] <= 0:
                expected[(p, day.replace(day=1))] += 1
        day += dt.timedelta(days=1)
    month_days = {dt.date(2024, 1, 1): 31, dt.date(2024, 2, 1): 29}
    assert got == {k: (n, month_days[k[1]], 100.0 * n / month_days[k[1]]) for k, n in expected.items()}
    assert got[(600, dt.date(2024, 1, 1))][0] == 22 and got[(600, dt.date(2024, 2, 1))][0] == 14


def test_order_quantities_follow_the_square_root_rule(spark):
    import math

    from tests.fixtures import ts

    orders = [(1, ts("2024-03-01 00:00:00"), None, "Received", 1, 1),
              (2, ts("2024-04-01 00:00:00"), None, "Cancelled", 1, 1)]
    lines = [(1, 10, Decimal("90.00"), 600, 1), (2, 30, Decimal("110.00"), 600, 1),   # 105.00 a unit
             (3, 10, Decimal("1.00"), 600, 2)]                                        # cancelled order
    log = [(i, ts("2024-05-01 00:00:00") + dt.timedelta(hours=i), 2, "sold", 600, None) for i in range(1, 51)]
    log += [(100, ts("2024-05-01 00:00:00"), 2, "sold", 201, None),
            (100, ts("2024-05-01 00:00:00"), 2, "sold", 201, None)]                    # repeated row
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines, activity_log=log)
    got = {r.Product_ID: r for r in planning.order_quantities(
        t, "2024-07-01 00:00:00", days=365, order_cost=40.0, holding_rate=0.2).collect()}
    mouse = got[600]
    eoq = math.sqrt(2 * 50 * 40.0 / (0.2 * 105.0))
    assert (mouse.Annual_Demand, mouse.Unit_Cost, mouse.Unit_Cost_Source) == (50.0, 105.0, "paid")
    assert math.isclose(mouse.EOQ, eoq) and mouse.Order_Quantity == math.ceil(eoq)
    assert math.isclose(mouse.Orders_Per_Year, 50 / eoq)
    assert math.isclose(mouse.Annual_Cost, 50 / eoq * 40.0 + eoq / 2 * 0.2 * 105.0)
    ssd = got[201]                                                                     # never bought: list price
    assert (ssd.Annual_Demand, ssd.Unit_Cost, ssd.Unit_Cost_Source) == (1.0, 2100.0, "list")
    cpu = got[1]                                                                       # no demand
    assert cpu.EOQ is None and cpu.Order_Quantity is None and cpu.Annual_Demand == 0.0


def test_cash_flow_sets_till_income_against_received_stock(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    receipts = [
        (1, ts("2024-01-05 10:00:00"), Decimal("500.00")),
        (1, ts("2024-01-05 10:00:00"), Decimal("500.00")),                     # repeated row
        (2, ts("2024-01-31 23:59:59"), Decimal("-50.00")),                     # refund
        (3, ts("2024-03-02 00:00:00"), None),
    ]
    orders = [
        (1, ts("2024-01-02 00:00:00"), day("2024-02-10"), "Received", 1, 1),
        (2, ts("2024-01-02 00:00:00"), day("2024-01-20"), "Ordered", 1, 1),     # not received yet
        (3, ts("2024-01-02 00:00:00"), None, "Received", 1, 1),                 # no arrival date
    ]
    lines = [(1, 3, Decimal("100.00"), 600, 1), (2, 1, Decimal("0.50"), 1, 1), (3, 9, Decimal("9.00"), 1, 2),
             (4, 9, Decimal("9.00"), 1, 3)]
    t = golden_tables(spark, sale_receipt=receipts, purchase_order=orders, purchase_order_item=lines)
    got = {r.Month: (r.Sales_In, r.Purchases_Out, r.Net, r.Cumulative_Net)
           for r in procurement.cash_flow_monthly(t).collect()}
    assert got == {
        day("2024-01-01"): (Decimal("450.00"), Decimal("0.00"), Decimal("450.00"), Decimal("450.00")),
        day("2024-02-01"): (Decimal("0.00"), Decimal("300.50"), Decimal("-300.50"), Decimal("149.50")),
        day("2024-03-01"): (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("149.50")),
    }


def test_xyz_classes_by_monthly_demand_variation(spark):
    from tests.fixtures import ts

    per_month = {
        600: [2] * 12,                      # steady: CV 0
        1: [1, 3] * 6,                      # mean 2, deviation 1: CV 0.5, still X
        550: [2, 0] * 6,                    # mean 1, deviation 1: CV 1.0, still Y
        201: [12] + [0] * 11,               # one burst: CV √11
    }
    log, next_id = [], 1
    for product, counts in per_month.items():
        for month, count in enumerate(counts, start=1):
            for k in range(count):
                log.append((next_id, ts(f"2024-{month:02d}-01 00:00:00") + dt.timedelta(hours=k), 2, "sold", product, None))
                next_id += 1
    log += [
        (1, ts("2024-01-01 00:00:00"), 2, "sold", 600, None),                   # repeated row
        (900, ts("2023-12-31 23:59:59"), 2, "sold", 600, None),                 # before the window
        (901, ts("2025-01-01 00:00:00"), 2, "sold", 600, None),                 # after it
    ]
    t = golden_tables(spark, activity_log=log)
    got = {r.Product_ID: (r.Months_With_Sales, r.Monthly_Mean, r.CV, r.Class)
           for r in planning.xyz_classification(t, "2025-01-01", months=12).collect()}
    assert got[600] == (12, 2.0, 0.0, "X")
    assert got[1][:2] == (12, 2.0) and abs(got[1][2] - 0.5) < 1e-12 and got[1][3] == "X"
    assert got[550][:2] == (6, 1.0) and abs(got[550][2] - 1.0) < 1e-12 and got[550][3] == "Y"
    assert got[201][:2] == (1, 1.0) and abs(got[201][2] - 11 ** 0.5) < 1e-12 and got[201][3] == "Z"
    assert got[601] == (0, 0.0, None, None) and got[1234] == (0, 0.0, None, None)


def test_purchase_price_index_keeps_the_base_year_basket(spark):
    from tests.fixtures import ts

    from stockroom.operators import procurement

    orders = [
        (1, ts("2023-06-01 00:00:00"), None, "Received", 1, 1),
        (2, ts("2023-07-01 00:00:00"), None, "Received", 1, 1),
        (3, ts("2024-01-15 00:00:00"), None, "Ordered", 1, 1),
        (4, ts("2024-02-15 00:00:00"), None, "Received", 1, 1),
        (5, ts("2024-02-16 00:00:00"), None, "Cancelled", 1, 1),
    ]
    lines = [
        (1, 10, Decimal("100.00"), 600, 1), (2, 20, Decimal("5.00"), 601, 2),      # base: 600 at 100, 601 at 5
        (3, 3, Decimal("110.00"), 600, 3), (4, 100, Decimal("6.00"), 601, 3),
        (5, 1, Decimal("0.00"), 601, 3),                                          # breaks the range rule
        (6, 2, Decimal("90.00"), 600, 4), (7, 4, Decimal("300.00"), 1234, 4),      # 1234 has no base
        (8, 5, Decimal("1.00"), 600, 5),                                          # cancelled
    ]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines)
    got = {(r.Category_ID, r.Month): (r.Products, r.Index)
           for r in procurement.purchase_price_index(t, base_year=2023).collect()}
    assert set(got) == {(4, day("2023-06-01")), (4, day("2023-07-01")), (4, day("2024-01-01")), (4, day("2024-02-01"))}
    assert got[(4, day("2023-06-01"))] == (1, 100.0) and got[(4, day("2023-07-01"))] == (1, 100.0)
    products, index = got[(4, day("2024-01-01"))]
    assert products == 2 and abs(index - 100.0 * (110 * 10 + 6 * 20) / (100 * 10 + 5 * 20)) < 1e-9
    assert got[(4, day("2024-02-01"))] == (1, 90.0)


def test_lead_time_distribution_uses_nearest_rank_percentiles(spark):
    import math
    import statistics

    from tests.fixtures import ts

    leads = {1: [1, 2, 2, 3, 10], 2: [4, 4], 3: [0, 7, 7, 9, 12, 12, 15, 20, 21, 30, 31]}
    orders, next_id = [], 1
    for supplier, days in leads.items():
        for d in days:
            orders.append((next_id, ts("2024-03-01 10:00:00"), day("2024-03-01") + dt.timedelta(days=d),
                           "Received", supplier, 1))
            next_id += 1
    orders += [
        (100, ts("2024-03-05 00:00:00"), day("2024-03-01"), "Received", 1, 1),      # arrives before it is ordered
        (101, ts("2024-03-01 00:00:00"), day("2024-09-01"), "Ordered", 1, 1),       # not received
        (102, ts("2024-03-01 00:00:00"), None, "Received", 2, 1),
    ]
    t = golden_tables(spark, purchase_order=orders)
    got = {r.Supplier_ID: r for r in planning.lead_time_distribution(t).collect()}
    assert set(got) == set(leads)
    for supplier, days in leads.items():
        ordered = sorted(days)
        row = got[supplier]
        assert row.Orders == len(days) and row.Max_Days == max(days)
        assert math.isclose(row.Mean_Days, statistics.fmean(days))
        assert math.isclose(row.Std_Days, statistics.pstdev(days), abs_tol=1e-12)
        assert row.P50_Days == ordered[math.ceil(0.5 * len(days)) - 1]
        assert row.P90_Days == ordered[math.ceil(0.9 * len(days)) - 1]
    assert (got[1].P50_Days, got[1].P90_Days) == (2, 10)


def test_category_inventory_health_on_the_small_shop(spark):
    t = golden_tables(spark)
    got = {r.Category_ID: tuple(r)[1:] for r in planning.category_inventory_health(
        t, "2024-07-01 00:00:00", dead_days=90).collect()}
    assert got == {
        1: ("CPU", 1, 0, 0, 32, Decimal("287968.00"), 1, Decimal("287968.00")),
        2: ("GPU", 1, 1, 0, 0, Decimal("0.00"), 0, Decimal("0.00")),
        3: ("Storage", 1, 0, 1, 6, Decimal("12600.00"), 1, Decimal("12600.00")),
        4: ("Accessories", 3, 2, 0, 19, Decimal("17100.00"), 1, Decimal("17100.00")),
    }
    # Five days after the mouse sold it is not dead stock yet.
    recent = {r.Category_ID: r.Dead_Stock for r in planning.category_inventory_health(
        t, "2024-01-20 00:00:00", dead_days=90).collect()}
    assert recent[4] == 0


def test_buyer_activity_per_account_and_month(spark):
    from tests.fixtures import ROWS, ts

    from stockroom.operators import procurement

    orders = ROWS["purchase_order"] + [
        (4, ts("2024-02-01 00:00:00"), None, None, 3, 77),      # NULL status, no such account
        (5, None, None, "Pending", 1, 1),                       # no order date
    ]
    t = golden_tables(spark, purchase_order=orders)
    got = {(r.User_ID, r.Month): tuple(r)[1:3] + tuple(r)[4:] for r in procurement.buyer_activity(t).collect()}
    assert got == {
        (1, day("2024-01-01")): ("Ana Admin", "Admin", 2, 0, 2, Decimal("44000.20"), 1),
        (2, day("2024-01-01")): ("Uma User", "User", 1, 1, 0, Decimal("0.00"), 1),
        (77, day("2024-02-01")): (None, None, 1, 0, 0, Decimal("0.00"), 1),
    }


def test_inbound_schedule_groups_due_orders_by_arrival_week(spark):
    from tests.fixtures import ROWS, ts

    from stockroom.operators import procurement

    placed = ts("2024-01-05 00:00:00")
    orders = ROWS["purchase_order"] + [
        (4, placed, day("2024-01-21"), "Approved", 2, 1),      # a Sunday: still the week of the 15th; no lines
        (5, placed, day("2024-01-22"), "Ordered", 1, 1),
        (6, placed, day("2024-01-14"), "Ordered", 1, 1),       # before the window
        (7, placed, day("2024-01-29"), "Ordered", 1, 1),       # first day after the window
        (8, placed, day("2024-01-17"), "Shipped", 1, 1),       # off-domain status
    ]
    lines = ROWS["purchase_order_item"] + [(4, 1, Decimal("5.00"), 600, 5), (5, 9, Decimal("1.00"), 600, 7)]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines)
    got = {r.Week_Start: tuple(r)[1:] for r in procurement.inbound_schedule(t, "2024-01-15", weeks=2).collect()}
    assert got == {
        day("2024-01-15"): (2, 2, 2, 13, Decimal("44000.20")),
        day("2024-01-22"): (1, 1, 1, 1, Decimal("5.00")),
    }


def test_replenishment_plan_orders_due_products(spark):
    from tests.fixtures import ts

    orders = [
        (1, ts("2024-05-01 10:00:00"), day("2024-05-05"), "Received", 1, 1),
        (2, ts("2024-05-10 00:00:00"), day("2024-05-16"), "Received", 1, 1),
        (3, ts("2024-05-20 00:00:00"), day("2024-05-18"), "Received", 2, 1),
        (4, ts("2024-05-01 00:00:00"), day("2024-05-15"), "Received", 3, 1),
        (5, ts("2024-04-01 00:00:00"), None, "Ordered", 1, 1),
    ]
    lines = [
        (1, 5, Decimal("800.00"), 600, 1), (2, 5, Decimal("800.00"), 600, 2), (3, 2, Decimal("2000.00"), 201, 3),
        (4, 1, Decimal("8000.00"), 1, 4), (5, 3, Decimal("800.00"), 600, 5),
    ]
    times = ["2024-06-28 00:00:00", "2024-06-28 01:00:00", "2024-06-28 02:00:00", "2024-06-29 00:00:00",
             "2024-06-29 01:00:00"]
    log = [(i, ts(s), 2, "sold", 201, None) for i, s in enumerate(times, start=1)]
    log += [(20, ts("2024-06-25 00:00:00"), 2, "sold", 600, None)]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines, activity_log=log)
    as_of = "2024-07-01 00:00:00"
    got = {r.Product_ID: r for r in planning.replenishment_plan(t, as_of, window_days=10).collect()}

    due = {r.Product_ID: r for r in planning.reorder_points(t, as_of, window_days=10).collect() if r.Reorder_Now}
    sizes = {r.Product_ID: r for r in planning.order_quantities(t, as_of).collect()}
    expected = {}
    for p, r in due.items():
        quantity = max(sizes[p].Order_Quantity or 0, r.Reorder_Point - r.Projected)
        if quantity > 0:
            cost = sizes[p].Unit_Cost
            expected[p] = (r.Supplier_ID, quantity, cost, None if cost is None else quantity * cost)
    assert {p: (r.Supplier_ID, r.Quantity, r.Unit_Cost, r.Order_Value) for p, r in got.items()} == expected
    ssd = got[201]
    assert (ssd.Projected, ssd.Reorder_Point, ssd.Order_Quantity, ssd.Quantity) == (6, 9, 4, 4)
    assert (ssd.Supplier_ID, ssd.Unit_Cost, ssd.Order_Value) == (2, 2000.0, 8000.0)


def test_sourcing_coverage_counts_distinct_linked_suppliers(spark):
    from stockroom.operators import procurement

    links = [(1, 1), (201, 1), (550, 2), (600, 1), (600, 1), (600, 2), (1234, 3)]   # (600, 1) repeated
    t = golden_tables(spark, product_supplier=links)
    got = {r.Category_ID: tuple(r)[1:5] for r in procurement.sourcing_coverage(t).collect()}
    assert got == {1: (1, 0, 1, 0), 2: (1, 0, 1, 0), 3: (1, 0, 1, 0), 4: (3, 1, 1, 1)}
    pct = {r.Category_ID: r.Single_Source_Pct for r in procurement.sourcing_coverage(t).collect()}
    assert pct[1] == 100.0 and abs(pct[4] - 100.0 / 3) < 1e-12
