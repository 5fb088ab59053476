"""Near-duplicate embeddings by random-hyperplane hashing.

Vectors with the same label are linked when their cosine reaches a threshold.
Equal vectors form a class first, so a vector that is repeated many times is
compared once. The signs of projections on random directions give each vector
one bucket in every hash table; the number of tables follows from the chance
with which a pair just at the threshold must meet. Buckets are cut into blocks of
bounded size, and one task compares two blocks with a matrix product in double
precision. It returns a link count and a group for each vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.components import connected_components
from stockroom.llm.tables import read
from stockroom.session import saved

COSINE = 0.93
RECALL = 0.9999  # chance that a pair just at the threshold meets in some table
BUCKET_ROWS = 2000  # aimed at on average
BLOCK_ROWS = 1000


def table_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket's code, and how many tables give the wanted recall."""
    bits = max(4, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _codes(bits: int, tables: int, seed: int):
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            codes = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                x = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
                signs = (x @ planes[size] > 0).reshape(len(rows), tables, bits)
                codes[rows] = signs @ (1 << np.arange(bits))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    return hash_vectors


def _compare(cosine: float):
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("class_id")
        table, side = block["hash_table"][0].as_py(), block["side"].to_numpy()
        ids, weight = block["class_id"].to_numpy(), block["copies"].to_numpy()
        x = np.stack(block["vector"].to_numpy())
        codes = np.stack(block["codes"].to_numpy())
        norms = np.sqrt((x * x).sum(axis=1))
        linked = (x @ x.T) / np.outer(norms, norms) >= cosine
        if side.any():  # two blocks: pairs within either are another task's
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        for earlier in range(table):  # pairs that already met were counted there
            linked &= codes[:, earlier, None] != codes[None, :, earlier]
        group = np.arange(len(ids))
        while True:
            near = np.where(linked, group[None, :], len(ids)).min(axis=1, initial=len(ids))
            lower = np.minimum(group, near)
            lower = lower[lower]
            if (lower == group).all():
                break
            group = lower
        some = linked.any(axis=1)
        return pa.table({"class_id": ids[some], "links": (linked @ weight)[some], "root": ids[group[some]]})

    return compare


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, seed: int = 7) -> DataFrame:
    """Groups of near-duplicate vectors, one row per row of ``vectors`` (vec_id,
    embedding, label): ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (true for that one).

    A vector without label, NULL, empty or zero, or with NULL or non-finite
    components stays alone, as do vectors of different lengths towards each
    other. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    classes = saved(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")),
        "similar_vectors",
    )
    bits, tables = table_shape(classes.count(), cosine, recall)
    hashed = classes.mapInArrow(
        _codes(bits, tables, seed), "label " + classes.schema["label"].dataType.simpleString()
        + ", vector array<double>, class_id bigint, copies bigint, codes array<bigint>"
    )
    bucket = ["label", "length", "hash_table", "code"]
    placed = saved(hashed.withColumn("length", F.size("vector")), "similar_vectors").select(
        "*", F.posexplode("codes").alias("hash_table", "code")
    )
    sizes = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"), F.count(F.lit(1)).alias("n"))
    # A vector in block i of n meets every block: pairs (i, i), (i, j) and (j, i).
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    paired = (
        placed.join(sizes.where("n > 1"), bucket).withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(
            *bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"), "class_id", "copies", "vector", "codes",
        )
    )
    # Both blocks of a pair are there: each vector of the lower block has side 0, of the higher side 1.
    found = saved(
        paired.groupBy(*bucket, "low", "high").applyInArrow(_compare(cosine), "class_id bigint, links bigint, root bigint"),
        "similar_vectors",
    )
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "class_id", "root")
    named = (
        usable.join(classes, ["label", "vector"])
        .join(links, "class_id", "left").join(groups, F.col("class_id") == F.col("id"), "left")
        .groupBy("vec_id").agg(
            F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.min(F.coalesce("component", "class_id")).alias("component_id"),
        )
    )
    return rows.select("vec_id").join(named, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_vectors(read(spark, root, "embeddings"))
