"""Shards: balance, what moves when one is added, slots, and odd rows."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.llm.shards import lowest_bid, shard_documents_job, spread_over_shards


def test_documents(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        root = f"{data_dir}/{folder}"
        texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
        expected = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in texts)
        rows = shard_documents_job(spark, root).collect()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
        sizes = Counter(r.shard for r in rows)
        assert sorted((r.shard, r.slot) for r in rows) == sorted((s, i) for s in sizes for i in range(sizes[s]))
        assert all(r.grown_shard in (r.shard, 24) for r in rows)
        if folder == "sf0.1":
            assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.3 * len(rows) / 24
            assert 0.7 / 25 < sum(r.grown_shard == 24 for r in rows) / len(rows) < 1.3 / 25


def test_one_more_shard_and_weights(spark):
    keys = spark.range(60_000).select(
        lowest_bid("id", [1, 1, 2, 4]).shard.alias("four"), lowest_bid("id", [1, 1, 2, 4, 8]).shard.alias("five"),
        lowest_bid(F.col("id").cast("string"), [1, 1, 2, 4]).shard.alias("text"),
    ).collect()
    assert all(r.five in (r.four, 4) and r.text == r.four for r in keys)
    for column, weights in (("four", [1, 1, 2, 4]), ("five", [1, 1, 2, 4, 8])):
        n = Counter(r[column] for r in keys)
        assert all(abs(n[i] / len(keys) - w / sum(weights)) < 0.01 for i, w in enumerate(weights))


def test_repeated_and_missing_keys(spark):
    rows = [*((5, "a"),) * 300, *((None, "b"),) * 50, *((i, None) for i in range(20))]
    table = spark.createDataFrame(rows, "k long, slot string").repartition(5)
    out = spread_over_shards(table, "k", [1.0, 1.0, 1.0]).collect()
    assert len(out) == len(rows) and len({r.shard for r in out if r.k is None}) == len({r.shard for r in out if r.k == 5}) == 1
    n = Counter(r.shard for r in out)
    assert sorted((r.shard, r.slot) for r in out) == sorted((s, i) for s in n for i in range(n[s]))
    assert spread_over_shards(table.limit(0), "k").count() == 0
    assert {r.shard for r in spread_over_shards(table, "k", [2.0]).collect()} == {0}
    with pytest.raises(ValueError):
        spread_over_shards(table, "k", [1.0, 0.0])
