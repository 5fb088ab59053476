"""Chunked next-row lookup against a direct per-key walk, and its plan."""

import random

import pytest

from stockroom.functions.sequence import lead_along


def brute_force(rows):
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        for i, (s, v) in enumerate(items):
            out[(k, s)] = items[i + 1][1] if i + 1 < len(items) else None
    return out


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_matches_direct_walk(spark, chunk):
    rnd = random.Random(chunk)
    seqs = rnd.sample(range(-50, 400), 300)
    rows = []
    for s in seqs:
        # One hot key with most rows, a few cold ones, NULL values in between.
        k = 1 if rnd.random() < 0.6 else rnd.randint(2, 9)
        v = None if rnd.random() < 0.1 else rnd.randint(0, 99)
        rows.append((k, s, v))
    rows.append((42, 10_000_000, 5))  # a key with one row, far from the others
    df = spark.createDataFrame(rows, "k long, s long, v int")
    got = {(r.k, r.s): r.nxt for r in lead_along(df, "k", "s", "v", "nxt", chunk=chunk).collect()}
    assert got == brute_force(rows)


def test_empty_chunks_are_skipped(spark):
    rows = [(1, 0, 10), (1, 1, 11), (1, 500, 12), (1, 9_999, 13)]
    df = spark.createDataFrame(rows, "k long, s long, v int")
    got = {r.s: r.nxt for r in lead_along(df, "k", "s", "v", "nxt", chunk=2).collect()}
    assert got == {0: 11, 1: 12, 500: 13, 9_999: None}


def test_windows_are_split_by_chunk(spark):
    df = spark.createDataFrame([(1, 1, 1)], "k long, s long, v int")
    plan = lead_along(df, "k", "s", "v", "nxt")._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" in plan


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_sum_matches_a_sorted_walk(spark, partitions):
    from pyspark.sql import functions as F

    from stockroom.functions.sequence import running_sum

    rnd = random.Random(partitions)
    # Many equal values, so the order only becomes total through the ID.
    rows = [(i, None if rnd.random() < 0.05 else rnd.choice([0, 5, 5, 7, 100, -3])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = running_sum(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "v", "run", "rank", partitions)
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    expected, total = {}, None
    for rank, (i, v) in enumerate(ordered, start=1):
        if v is not None:
            total = v if total is None else total + v
        expected[i] = (total, rank)
    assert {r.id: (r.run, r.rank) for r in got.collect()} == expected
