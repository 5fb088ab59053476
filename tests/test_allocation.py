"""The depletion fill against a direct one-request-at-a-time allocation."""

import os
from collections import defaultdict

import pytest

from stockroom.operators import allocation


def brute_force(stock_rows, requests):
    stock = defaultdict(dict)
    for product, supplier, available in stock_rows:
        if available is not None:
            stock[product][supplier] = available
    far_future = (1, None)
    ordered = sorted(requests, key=lambda r: (r[1], (0, r[3]) if r[3] is not None else far_future, r[0]))
    out = {}
    for demand, product, requested, _ in ordered:
        held = stock[product]
        if held:
            supplier = min(held, key=lambda s: (-held[s], s))
            if requested is not None and held[supplier] >= requested:
                held[supplier] -= requested
                out[demand] = (supplier, held[supplier])
                continue
        out[demand] = (None, None)
    return out


def test_large_ids_stay_exact(spark):
    from tests.fixtures import golden_tables, ts

    big = 2**60
    t = golden_tables(spark, stock=[(1, 10, None, 7, big + 3), (2, 10, None, 7, big + 1)])
    req = spark.createDataFrame(
        [(2**62 + 5, 7, 3, ts("2024-01-02 00:00:00")), (2**62 + 7, 7, 9, ts("2024-01-03 00:00:00"))],
        "Demand_ID long, Product_ID long, Requested int, OrderDate timestamp_ntz",
    )
    got = {r.Demand_ID: (r.Supplier_ID, r.Remaining) for r in allocation.fill_with_depletion(t, req).collect()}
    # Ties go to the lower supplier ID; above 2**53 a float would merge these IDs.
    assert got == {2**62 + 5: (big + 1, 7), 2**62 + 7: (big + 3, 1)}
