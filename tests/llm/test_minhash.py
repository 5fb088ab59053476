"""Near-duplicate groups against all pairs of full shingle sets."""

import random
import re

import pytest

from stockroom.llm.minhash import _BITS, _may_link, near_duplicates, near_duplicates_job


def brute_force(docs):
    sets, parent = {}, {}
    for i, text in docs:
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def made_up_documents():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    docs, passage = [], [word() for _ in range(40)]
    base = [word() for _ in range(150)]
    for i in range(60):  # copies of one text with a few words changed
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(150)] = word()
        docs.append(" ".join(copy))
    docs += [" ".join([word() for _ in range(rng.randrange(5, 200))] + passage) for _ in range(60)]
    docs += [docs[70]] * 5 + [None, "", " \n\t", "one", "ONE", "one two three", "one  two\nthree", "a b c d e", "ß É ñ", "ß É ñ"]
    docs.append(docs[3].upper().replace(" ", "\r\n"))
    docs.append(" ".join(word() for _ in range(60_000)))
    rng.shuffle(docs)
    return [(10 * i + 7, text) for i, text in enumerate(docs)]


def test_groups_equal_all_pairs(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "x", i) for i, t in docs], "doc_id long, text string, component_id string, list long")
    assert found(near_duplicates(df.repartition(3))) == brute_force(docs)


def test_pages_with_the_same_boilerplate(spark):
    """Made-up pages: 4 of 5 words are shared by all, some pages are copies but for a word."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    frame, section, docs = [word() for _ in range(240)], [word() for _ in range(12)], []
    for i in range(220):
        own = [word() for _ in range(rng.randrange(40, 80))]
        docs.append(frame + (section if i % 3 else []) + own)
        if i % 5 == 0:
            for _ in range(rng.randrange(1, 4)):
                copy = list(docs[-1])
                copy[rng.randrange(len(copy))] = word()
                docs.append(copy[: len(copy) - rng.randrange(12)])
    rng.shuffle(docs)
    docs = [(i, " ".join(words)) for i, words in enumerate(docs)]
    rows = found(near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)))
    assert rows == brute_force(docs)
    assert 200 < sum(kept for *_, kept in rows.values()) < len(docs)


def test_full_bitmaps_rule_nothing_out(spark):
    def side(name, missing):
        bits = ", ".join(f"{missing if i == 0 else -1}L as new{i}" for i in range(_BITS // 64))
        return spark.sql(f"select 1L as centre, 22000L as own, 10000L as common, {bits}").alias(name)

    assert side("p", -2).crossJoin(side("q", -1)).select(_may_link("p", "q", 85)).first()[0]


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 0, True), (3, 3, True)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").distinct().collect()]
    if len({i for i, _ in docs}) == len(docs):
        assert found(near_duplicates_job(spark, root)) == brute_force(docs)
