"""Streaming jobs over files that arrive in several drops, with stops and
restarts in between: the final tables equal direct constructions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from stockroom.schema import SCHEMAS
from stockroom.streaming import events, stock
from stockroom.streaming.common import append_batch, newest_rows
from tests.fixtures import ROWS, ts
from tests.test_maintenance import CHANGES, _expected_upsert


def drop(spark, root, name, rows):
    """Add one file of rows to table ``name`` under ``root``."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_stock_stream_survives_restarts(spark, tmp_path):
    root, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    drop(spark, root, "stock", ROWS["stock"])

    def initial(s):
        return s.read.schema(SCHEMAS["stock"]).parquet(f"{root}/stock.parquet")

    for chunk in (CHANGES[:3], CHANGES[3:5]):
        drop(spark, root, "stock_change", chunk)
    run(stock.start_stock_streams(spark, root, out, cp, max_files_per_trigger=1))
    for chunk in (CHANGES[5:7], CHANGES[7:]):
        drop(spark, root, "stock_change", chunk)
    run(stock.start_stock_streams(spark, root, out, cp, max_files_per_trigger=1))
    # A restart with nothing new changes nothing.
    run(stock.start_stock_streams(spark, root, out, cp, max_files_per_trigger=1))

    expected = _expected_upsert(ROWS["stock"], CHANGES, lambda at: at)
    got = {r.ID: tuple(r) for r in stock.current_stock(spark, out, initial).collect()}
    assert got == expected
    alerts = {r.ID: r.Severity for r in stock.current_alerts(spark, out, initial).collect()}
    assert alerts == {
        k: ("critical" if v[1] == 0 else "warning") for k, v in expected.items() if v[1] is not None and 0 <= v[1] <= 9
    }
    assert [r.Seq for r in stock.quarantined_changes(spark, out).collect()] == [7]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    first = spark.createDataFrame([(ts("2024-01-01 00:00:00"), ts("2024-01-01 01:00:00"), 2, Decimal("5.00"))],
                                  events.HOURLY_SALES_SCHEMA)
    second = spark.createDataFrame([(ts("2024-01-01 00:00:00"), ts("2024-01-01 01:00:00"), 3, Decimal("7.00"))],
                                   events.HOURLY_SALES_SCHEMA)
    for batch_id, batch in ((0, first), (1, second), (1, second)):  # the last is a replay after a crash
        append_batch(str(tmp_path / "t"), batch, batch_id)
    rows = newest_rows(spark, str(tmp_path / "t"), events.HOURLY_SALES_SCHEMA, ["Window_Start"]).collect()
    assert [(r.Receipts, r.Sales) for r in rows] == [(3, Decimal("7.00"))]


def test_hourly_sales_count_late_and_repeated_receipts(spark, tmp_path):
    root, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    base = dt.datetime(2024, 3, 1, 10, 0)
    batches = [
        [(1, base, Decimal("10.00")), (2, base + dt.timedelta(minutes=5), Decimal("-3.00"))],
        [(2, base + dt.timedelta(minutes=5), Decimal("-3.00")),          # delivered twice
         (3, base + dt.timedelta(days=39), Decimal("1.00"))],
        [(4, base + dt.timedelta(days=6), None),                         # 33 days late
         (5, base + dt.timedelta(minutes=59, seconds=59), Decimal("2.50"))],  # 39 days late
    ]
    for i, rows in enumerate(batches):
        drop(spark, root, "sale_receipt", rows)
        run(events.start_hourly_sales(spark, root, out, cp, max_files_per_trigger=1))
    receipts = {r[0]: r for rows in batches for r in rows}
    hours = defaultdict(list)
    for _, at, amount in receipts.values():
        hours[at.replace(minute=0, second=0, microsecond=0)].append(amount)
    expected = {
        h: (len(a), sum(x for x in a if x is not None) if any(x is not None for x in a) else None)
        for h, a in hours.items()
    }
    got = {r.Window_Start: (r.Receipts, r.Sales) for r in events.hourly_sales(spark, out).collect()}
    assert got == expected


def test_each_hour_of_sales_closes_once(spark, tmp_path):
    root, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    base = dt.datetime(2024, 3, 1, 10, 0)
    closed = []
    for i, after in enumerate([dt.timedelta(0), dt.timedelta(days=39), dt.timedelta(days=41), dt.timedelta(minutes=1)]):
        drop(spark, root, "sale_receipt", [(i, base + after, Decimal("1.00"))])
        run(events.start_hourly_sales(spark, root, out, cp))
        closed.append([(r.Window_Start, r.Receipts) for r in events.closed_hours(spark, out).collect()])
    assert closed == [[], [], [(base, 1)], [(base, 1)]]
    hours = {r.Window_Start: r.Receipts for r in events.hourly_sales(spark, out).collect()}
    assert hours[base] == 2 and len(hours) == 3  # the late receipt still counts


def _sessions(rows, gap=dt.timedelta(minutes=30)):
    by_user = defaultdict(list)
    for _, at, user, *_ in {r[0]: r for r in rows}.values():
        by_user[user].append(at)
    out = set()
    for user, times in by_user.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                out.add((user, start, last + gap, n))
                start = last = t
                n = 1
        out.add((user, start, last + gap, n))
    return out


def test_sessions_merge_when_a_late_event_bridges_them(spark, tmp_path):
    root, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    t0 = dt.datetime(2024, 5, 1, 10, 0)
    minutes = dt.timedelta(minutes=1)
    drops = [
        [(1, t0, 7, "sold", 1, None), (2, t0 + 40 * minutes, 7, "sold", 1, None),
         (3, t0 + 70 * minutes, 7, "sold", 1, None),                    # exactly 30 minutes later: new session
         (4, t0, 8, "sold", 1, None)],
        [(5, t0 + 20 * minutes, 7, "sold", 1, None),                    # late: bridges 10:00 and 10:40
         (2, t0 + 40 * minutes, 7, "sold", 1, None)],                   # repeated delivery
        [(6, t0 + 20 * dt.timedelta(days=1), 8, "sold", 1, None)],
    ]
    for rows in drops:
        drop(spark, root, "activity_log", rows)
        run(events.start_sessions(spark, root, out, cp))
    expected = _sessions([r for rows in drops for r in rows])
    got = {tuple(r) for r in events.sessions(spark, out).collect()}
    assert got == expected
    assert (7, t0, t0 + 70 * minutes, 3) in got


def test_sliding_counts(spark, tmp_path):
    root, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    t0 = dt.datetime(2024, 5, 1, 10, 7)
    rows = [(1, t0, 1, "sold", 1, None), (2, t0 + dt.timedelta(minutes=20), 1, "sold", 1, None),
            (3, t0, 2, "login", None, None)]
    drop(spark, root, "activity_log", rows)
    drop(spark, root, "activity_log", [rows[0]])
    run(events.start_sliding_counts(spark, root, out, cp, max_files_per_trigger=1))
    expected = defaultdict(int)
    for _, at, _, kind, *_ in rows:
        q = at.replace(minute=at.minute - at.minute % 15, second=0, microsecond=0)
        for k in range(4):
            expected[(kind, q - dt.timedelta(minutes=15 * k))] += 1
    got = {(r.Kind, r.Window_Start): r.Events for r in events.sliding_counts(spark, out).collect()}
    assert got == dict(expected)


def test_half_hour_collapse_keeps_sessions(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1, 9, 0)
    rows = []
    for i in range(400):
        # Account 1 is hot; offsets land on and around half-hour edges.
        user = 1 if rnd.random() < 0.7 else rnd.randint(2, 5)
        at = base + dt.timedelta(minutes=rnd.choice([0, 29, 30, 31, 59, 60, 95]) + rnd.randint(0, 400) * 7,
                                 seconds=rnd.choice([0, 59]))
        rows.append((i, at, user))
    df = spark.createDataFrame(rows, "ID long, OccurredAt timestamp_ntz, User_ID long")
    collapsed = events.half_hour_intervals(df)
    assert collapsed.groupBy("User_ID").count().where("User_ID = 1").first()[1] < 280
    got = {
        (r.User_ID, r.Session_Start, r.Session_End, r.Events)
        for r in events.merge_sessions(collapsed).collect()
    }
    assert got == _sessions(rows)


def test_daily_demand_counts_late_and_repeated_sales(spark, tmp_path):
    root, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    base = dt.datetime(2024, 5, 1, 23, 30)
    batches = [
        [(1, base, 1, "sold", 600, None), (2, base + dt.timedelta(hours=1), 1, "sold", 600, None),
         (3, base, 1, "stock_added", 600, None), (4, base, 1, "sold", None, None)],
        [(2, base + dt.timedelta(hours=1), 1, "sold", 600, None),                # delivered twice
         (5, base + dt.timedelta(days=30), 1, "sold", 201, None)],
        [(6, base + dt.timedelta(minutes=10), 1, "sold", 600, None)],            # 30 days late
        [(7, base - dt.timedelta(days=60), 1, "sold", 600, None)],               # 90 days late
    ]
    for rows in batches:
        drop(spark, root, "activity_log", rows)
        run(events.start_daily_demand(spark, root, out, cp, max_files_per_trigger=1))
    expected = defaultdict(int)
    for _, at, _, kind, product, _ in {r[0]: r for rows in batches for r in rows}.values():
        if kind == "sold" and product is not None:
            expected[(product, at.date())] += 1
    got = {(r.Product_ID, r.Day): r.Sold for r in events.daily_demand(spark, out).collect()}
    assert got == dict(expected)
    assert got[(600, dt.date(2024, 5, 1))] == 2 and got[(600, dt.date(2024, 5, 2))] == 1


def test_rows_count_however_late_and_after_a_mistyped_year(spark, tmp_path):
    root, base = str(tmp_path / "in"), dt.datetime(2024, 5, 1, 12, 0)
    for i, at in enumerate([base, base.replace(year=2099), base - dt.timedelta(days=7300)]):
        drop(spark, root, "activity_log", [(i, at, 1, "sold", 600, None)])
        run(events.start_sliding_counts(spark, root, str(tmp_path / "counts"), str(tmp_path / "cp1"), max_files_per_trigger=1))
        run(events.start_sessions(spark, root, str(tmp_path / "sessions"), str(tmp_path / "cp2"), max_files_per_trigger=1))
    assert events.sliding_counts(spark, str(tmp_path / "counts")).count() == 12
    assert events.sessions(spark, str(tmp_path / "sessions")).count() == 3
