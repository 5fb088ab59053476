"""Benchmark matches against a search of every window in every document."""

import hashlib
import re

import pytest

from stockroom.llm.contamination import benchmark_matches, contamination_job


def words(text):
    low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (own := windows.get(tuple(w[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found))
    return out


ITEMS = [
    (1, "One two THREE four five, six seven eight nine ten eleven twelve thirteen fourteen"), (2, "short item"), (2, "short item"),
    (3, None), (4, " ... "), (None, "alone"), (5, "a a a a a a a a a a a a a a a"), (10, "Ünï cödé"), (6, "short"),
]
LONG = "one two three four five six seven eight nine ten eleven twelve thirteen"
DOCS = [
    (1, f"x {LONG} fourteen y"), (2, f"x {LONG.upper()}. z"), (3, LONG[4:]), (4, None), (5, ""), (6, "a short-item, and short item"),
    (7, "a " * 40), (8, "a " * 12), (9, "ünï\tcödé ÜnÏ cödé"), (10, "alone"), (11, " ".join(f"w{i}" for i in range(50_000)) + " " + LONG),
]


@pytest.mark.parametrize("block", [1_000_000, 3])
def test_every_window_is_found(spark, block):
    rows = [*DOCS, *DOCS[:3], DOCS[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, items string").repartition(3)
    items = spark.createDataFrame([(i, t, 1) for i, t in ITEMS], "item_id long, text string, length int")
    found = [(r.doc_id, (r.n_words, r.n_hit, r["items"])) for r in benchmark_matches(docs, items, block_windows=block).collect()]
    assert dict(found) == brute_force(DOCS, ITEMS) and sorted(i for i, _ in found) == sorted(i for i, _ in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in benchmark_matches(docs, items).collect()] == [(1, 2, 0)]
    assert benchmark_matches(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    table = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    expected = brute_force(table("documents"), table("benchmark"))
    for r in contamination_job(spark, root).collect():
        n, hit, items = expected[r.doc_id]
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, n, hit, len(items), digest, hit > 0 and 20 * hit >= n)
