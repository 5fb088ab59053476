"""Approximate statistics stay within their stated error bounds."""

import math
import os
from collections import defaultdict

import pytest

from stockroom.operators import approx
from stockroom.sources.tables import load_entities


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    if not os.path.isdir(root):
        pytest.skip(root)
    return load_entities(spark, root)


def test_quantiles_within_one_percent_of_rank(tables):
    lines = tables["purchase_order_item"]
    costs = defaultdict(list)
    for r in lines.select("Product_ID", "UnitCost").collect():
        costs[r.Product_ID].append(r.UnitCost)
    got = {r.Product_ID: r for r in approx.approx_unit_cost_quantiles(lines).collect()}
    assert set(got) == set(costs)
    for pid, values in costs.items():
        values.sort()
        n = len(values)
        row = got[pid]
        assert row.Lines == n
        for q, v in ((0.5, row.P50), (0.9, row.P90), (0.99, row.P99)):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, max(0, math.ceil((q + 0.01) * n) - 1))]
            assert lo <= v <= hi, (pid, q, v, lo, hi)


def test_heavy_products(tables):
    lines = tables["purchase_order_item"]
    counts = defaultdict(int)
    for r in lines.select("Product_ID").collect():
        counts[r.Product_ID] += 1
    n = sum(counts.values())
    got = {r.Product_ID: r.Lines_Est for r in approx.approx_heavy_products(lines).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(est - counts[p]) <= 0.001 * n for p, est in got.items())


def test_daily_users_within_five_percent(tables):
    activity = tables["activity_log"]
    users = defaultdict(set)
    for r in activity.select("OccurredAt", "User_ID").collect():
        users[r.OccurredAt.date()].add(r.User_ID)
    got = {r.Day: r.Users_Est for r in approx.approx_daily_users(activity).collect()}
    assert set(got) == set(users)
    for day, ids in users.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)
