"""Vendor grouping against a direct union-find over all linked pairs."""

import os

import pytest

from stockroom.operators.resolution import vendor_entity_resolution
from stockroom.schema import SCHEMAS


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(v, kind):
        if v is None:
            return None
        return v.strip(" ").lower() if kind != "phone" else v

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            linked = any(
                key(a[c], k) is not None and key(a[c], k) == key(b[c], k)
                for c, k in ((1, "name"), (3, "email"), (2, "phone"))
            )
            if linked:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def test_transitive_groups(spark):
    # Vendor details are made up for the test.
    rows = [
        (1, "Acme", "555-1", "a@x.example", "addr"),
        (2, " ACME ", "555-2", "b@x.example", "addr"),     # name links 1–2
        (3, "Other", "555-3", "B@X.EXAMPLE ", "addr"),      # e-mail links 2–3
        (4, "Third", "555-3", "c@x.example", "addr"),       # phone links 3–4
        (5, "Alone", "555-5", "d@x.example", "addr"),
        (6, "Chain", "555-6", "e@x.example", "addr"),
        (7, "chain", "555-7", "f@x.example", "addr"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["vendor"])
    got = {r.Vendor_ID: (r.Entity_ID, r.Group_Size) for r in vendor_entity_resolution(df).collect()}
    assert got == brute_force(rows)
    assert got[4] == (1, 4) and got[5] == (5, 1) and got[7] == (6, 2)


def test_long_chain_converges(spark):
    n = 40
    rows = []
    for i in range(n):
        # Neighbours share alternately a name and a phone, so the chain is n long.
        name = f"n{i // 2}" if i % 2 == 0 else f"n{(i - 1) // 2}"
        phone = f"p{(i + 1) // 2}"
        rows.append((i + 1, name, phone, f"v{i}@x.example", "addr"))
    df = spark.createDataFrame(rows, SCHEMAS["vendor"])
    got = {r.Vendor_ID: (r.Entity_ID, r.Group_Size) for r in vendor_entity_resolution(df).collect()}
    assert got == brute_force(rows)
    assert set(got.values()) == {(1, n)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(root)
    df = spark.read.schema(SCHEMAS["vendor"]).parquet(f"{root}/vendor.parquet")
    rows = [tuple(r) for r in df.collect()]
    got = {r.Vendor_ID: (r.Entity_ID, r.Group_Size) for r in vendor_entity_resolution(df).collect()}
    assert got == brute_force(rows)
