"""Spreading records over shards by rendezvous hashing.

Every shard bids for every record: a number drawn from a hash of the record's key
and the shard's number, divided by the shard's weight. The lowest bid wins. A key
therefore always goes to the same shard, heavier shards win more often, and a new
shard takes records only where its own bid is the lowest: no record moves between
the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.session import saved

SHARDS = 24
CHUNK_BITS = 16  # records numbered in one window: at most 2**16


def bid(key: str | Column, shard: int, weight: float = 1.0) -> Column:
    """What ``shard`` bids for a key: exponentially distributed with rate ``weight``."""
    key = F.col(key) if isinstance(key, str) else key
    # Keys count as text, so that a number keeps its shard when its column's type changes.
    draw = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    return -F.ln((draw + 0.5) / float(1 << 53)) / float(weight)


def lowest_bid(key: str | Column, weights: Sequence[float]) -> Column:
    """The winning shard of a key, as a struct of ``bid`` and ``shard``; weights must be above 0."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need weights above 0")
    bids = [F.struct(bid(key, i, w).alias("bid"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.least(*bids) if len(bids) > 1 else bids[0]


def spread_over_shards(rows: DataFrame, key: str, weights: Sequence[float] = (1.0,) * SHARDS, added: float = 1.0) -> DataFrame:
    """``rows`` plus ``shard``, ``slot`` (their place in it, without gaps from 0)
    and ``grown_shard`` (the shard if one of weight ``added`` joins).

    Columns with these names are replaced. Equal keys share a shard, as do all
    rows without a key. Slots follow the order in which the rows are stored.
    """
    best = rows.drop("shard", "slot", "grown_shard").withColumn("_best", lowest_bid(key, weights))
    extra = bid(key, len(weights), added)
    placed = saved(
        best.select(
            "*", F.col("_best.shard").alias("shard"),
            F.when(extra < F.col("_best.bid"), F.lit(len(weights))).otherwise(F.col("_best.shard")).alias("grown_shard"),
        ).drop("_best").withColumn("_at", F.monotonically_increasing_id()),
        "shards",
    )
    # Each stretch of stored rows is numbered by itself, then moved up by what the stretches before it hold.
    stretch = placed.withColumn("_stretch", F.shiftright("_at", CHUNK_BITS))
    before = Window.partitionBy("shard").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretch.groupBy("shard", "_stretch").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_stretch").orderBy("_at"))
    numbered = stretch.withColumn("_within", within).join(offsets, ["shard", "_stretch"])
    own = [c for c in placed.columns if c not in ("shard", "grown_shard", "_at")]
    return numbered.select(*own, "shard", (F.col("_before") + F.col("_within") - 1).alias("slot"), "grown_shard")


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = read(spark, root, "documents").select(
        F.col("doc_id").cast("bigint"), (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return spread_over_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
