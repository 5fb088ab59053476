"""Defaults, ID assignment and the stock upsert, checked against direct
constructions of the expected snapshots."""

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators import maintenance
from stockroom.schema import SCHEMAS
from tests.fixtures import ROWS, frame, ts

NOW = dt.datetime(2025, 1, 1)


def test_apply_defaults_fills_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, "A", None), (2, "B", "text")], "ID long, Name string, Description string")
    rows = {r.ID: r for r in maintenance.apply_defaults("category", batch).collect()}
    assert rows[1].Parts == "N/A" and rows[1].Status == "Inactive" and rows[1].Description is None
    supplied = spark.createDataFrame([(3, "C", None)], "ID long, Name string, Parts string")
    row = maintenance.apply_defaults("category", supplied).first()
    assert row.Parts is None and row.Status == "Inactive"
    stock = spark.createDataFrame([(1, 5, 7)], "ID long, Product_ID long, Supplier_ID long")
    row = maintenance.apply_defaults("stock", stock, now=NOW).first()
    assert (row.Quantity, row.LastUpdated) == (0, NOW)
    assert maintenance.apply_defaults("stock", stock, now=NOW).columns == SCHEMAS["stock"].names


def test_assign_ids_is_consecutive_in_order(spark):
    existing = frame(spark, "stock", ROWS["stock"])
    seqs = [17, 3, 99, 42, 8, 61, 5, 23, 70, 11, 2, 90]
    batch = spark.createDataFrame(
        [(s, None if s % 3 else 5000 + s) for s in seqs], "Seq long, ID long"
    ).repartition(5)
    got = {r.Seq: r.ID for r in maintenance.assign_ids(existing, batch, ["Seq"]).collect()}
    supplied = {s: 5000 + s for s in seqs if s % 3 == 0}
    base = max(supplied.values())
    todo = sorted(s for s in seqs if s % 3)
    expected = {**supplied, **{s: base + i + 1 for i, s in enumerate(todo)}}
    assert got == expected
    high = {r.Seq: r.ID for r in maintenance.assign_ids(existing, batch, ["Seq"], high_water=10**6).collect()}
    assert min(high[s] for s in todo) == 10**6 + 1


def _expected_upsert(stock_rows, changes, stamp):
    snap = {r[0]: r for r in stock_rows}
    valid = {}
    for seq, sid, raw, p, s, at in changes:
        text = None if raw is None else raw.strip(" ")
        if text is not None and not (text.isascii() and text.isdigit() and 1 <= len(text) <= 9):
            continue
        q = None if text is None else int(text)
        if sid not in valid or seq > valid[sid][0]:
            valid[sid] = (seq, q, p, s, at)
    out = dict(snap)
    for sid, (seq, q, p, s, at) in valid.items():
        old = snap.get(sid)
        if old is not None and (old[1], old[3], old[4]) == (q, p, s):
            continue
        out[sid] = (sid, q, stamp(at), p, s)
    return {k: tuple(v) for k, v in out.items()}


CHANGES = [
    (1, 1, "32", 1, 1, ts("2024-02-01 00:00:00")),       # identical: keeps its timestamp
    (2, 2, " 7 ", 201, 1, ts("2024-02-02 00:00:00")),    # changed quantity
    (3, 6, "0", 601, 2, ts("2024-02-03 00:00:00")),      # NULL becomes 0
    (4, 50, "5", 1, 2, ts("2024-02-04 00:00:00")),       # new stock ID
    (5, 3, "4", 550, 2, ts("2024-02-05 00:00:00")),      # two changes to one ID:
    (6, 3, "8", 550, 2, ts("2024-02-01 00:00:00")),      # the higher Seq wins, even if older
    (7, 4, "1,200", 600, 1, ts("2024-02-06 00:00:00")),  # invalid: ignored
    (8, 5, None, 600, 2, ts("2024-02-07 00:00:00")),     # quantity cleared
    (8, 5, None, 600, 2, ts("2024-02-07 00:00:00")),     # repeated delivery
]


def test_upsert_stock_matches_direct_construction(spark):
    stock = frame(spark, "stock", ROWS["stock"])
    feed = frame(spark, "stock_change", CHANGES)
    got = {r.ID: tuple(r) for r in maintenance.upsert_stock(stock, feed, NOW).collect()}
    assert got == _expected_upsert(ROWS["stock"], CHANGES, lambda at: NOW)
    assert {r.Seq for r in maintenance.invalid_changes(feed).collect()} == {7}


def test_upsert_stock_is_idempotent(spark, tmp_path):
    stock = frame(spark, "stock", ROWS["stock"])
    feed = frame(spark, "stock_change", CHANGES)
    once = maintenance.upsert_stock(stock, feed, NOW)
    path = str(tmp_path / "once")
    once.write.parquet(path)
    again = maintenance.upsert_stock(spark.read.parquet(path), feed, dt.datetime(2030, 1, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spark.read.parquet(path).collect()))


def test_upsert_keeps_unchanged_ids(spark):
    stock = frame(spark, "stock", ROWS["stock"])
    empty = frame(spark, "stock_change", [])
    assert sorted(map(tuple, maintenance.upsert_stock(stock, empty, NOW).collect())) == sorted(ROWS["stock"])
    assert maintenance.upsert_stock(stock, empty, NOW).where(F.col("LastUpdated") == NOW).count() == 0
