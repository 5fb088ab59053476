"""Next-row lookups and running totals along an order, safe at scale.

``lead(x) OVER (PARTITION BY key ORDER BY seq)`` sends every row of a key to
one task, so a key holding a third of the table means one task sorting a
third of the table. When ``seq`` is unique within a key, the same answer can
be built from windows that each hold a bounded number of rows:

1. rows are grouped into chunks of consecutive sequence numbers per key,
   ``(key, seq div chunk)``; since ``seq`` is unique, a chunk holds at most
   ``chunk`` rows (chunk 0, which spans both signs, twice that) however hot
   the key is, and ``lead`` runs per chunk;
2. each chunk's first row is found with a grouped ``min`` (combined map side);
3. a ``lead`` over those per-chunk rows gives every chunk the first row of
   the key's next non-empty chunk, which completes the chunk's last row.

Step 3's window holds one row per chunk, so a key's rows there are bounded
by its sequence range divided by ``chunk``, not by its row count.

Running totals over a whole table (:func:`running_sum`) avoid the window
without a partition key in the same spirit: range partitions each add up
their own rows, and a table with one row per partition carries the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir

SEQ_CHUNK = 65536


def lead_along(df: DataFrame, key: str, seq: str, value: str, alias: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """``df`` plus ``alias``: ``value`` of the row with the next higher ``seq``
    of the same ``key``, NULL for the key's last row.

    ``seq`` must be unique within ``key`` (an integral column); ``value`` may
    hold NULLs, which are carried over as they are.
    """
    if chunk < 1:
        raise ValueError("chunk must be positive")
    # Integer division keeps the chunk exact for any long and is monotone in seq.
    rows = df.withColumn("_chunk", F.expr(f"`{seq}` div {int(chunk)}"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(seq)
    local = rows.withColumn("_next", F.lead(F.struct(F.col(value).alias("v"))).over(in_chunk))
    # Each chunk's first row: a grouped min combined map side, so at most one
    # row per chunk and task is shuffled. Spark reuses the input's exchanges.
    heads = rows.groupBy(key, "_chunk").agg(F.min(F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))).alias("_f"))
    following = heads.select(
        key, "_chunk", F.lead("_f").over(Window.partitionBy(key).orderBy("_chunk")).getField("v").alias("_after")
    )
    joined = local.join(following, [key, "_chunk"], "left")
    out = F.when(F.col("_next").isNull(), F.col("_after")).otherwise(F.col("_next").getField("v"))
    return joined.withColumn(alias, out).drop("_chunk", "_next", "_after")


def running_sum(df: DataFrame, order_by: list[Column], value: str | None, sum_alias: str | None, rank_alias: str,
                partitions: int | None = None) -> DataFrame:
    """``df`` plus the running total of ``value`` (skipped when ``value`` is
    None) and the 1-based position of each row in ``order_by`` order, over
    the whole table.

    ``SUM(value) OVER (ORDER BY ...)`` without a partition key runs in one
    task. Here the rows are range-partitioned on ``order_by`` and checkpointed
    (so the sampled boundaries cannot change between passes); each partition
    takes its own running total, and a table with one row per partition
    supplies the totals of all earlier partitions. ``order_by`` must be a
    total order for the result to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ordered = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    numbered = ordered.withColumn("_part", F.shiftright(F.col("_pos"), 33))
    within = Window.partitionBy("_part").orderBy("_pos")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    local_cols = ["*", F.row_number().over(within).alias("_rank")]
    part_aggs = [F.count(F.lit(1)).alias("_n")]
    offset_cols = ["_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before")]
    if value is not None:
        local_cols.append(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"))
        part_aggs.append(F.sum(value).alias("_s"))
        offset_cols.append(F.sum("_s").over(earlier).alias("_s_before"))
    local = numbered.select(*local_cols)
    # One row per partition: bounded by the partition count, whatever the data size.
    offsets = numbered.groupBy("_part").agg(*part_aggs).select(*offset_cols)
    joined = local.join(F.broadcast(offsets), "_part", "inner")
    out = [*df.columns, (F.col("_n_before") + F.col("_rank")).cast("bigint").alias(rank_alias)]
    if value is not None:
        # NULL values add nothing; a partition of NULLs carries the earlier total.
        run = F.when(F.col("_s_before").isNull(), F.col("_run")).otherwise(
            F.coalesce(F.col("_s_before") + F.col("_run"), F.col("_s_before"))
        )
        out.append(run.alias(sum_alias))
    return joined.select(*out)
