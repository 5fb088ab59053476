"""Allocating open requests to suppliers with depletion.

Requests for a product are served one at a time, in order of their order's
date (NULL last) and then request ID. Each request takes its whole quantity
from the supplier with the most remaining stock of the product (ties to the
lowest supplier ID) if that stock covers it, and that supplier's stock drops;
otherwise the request stays unfilled and stock is unchanged.

Each allocation depends on every earlier one for the same product, so the
order within a product is inherently sequential. The job is still
distributed across products, and each task streams its rows:

1. supplier stock rows and request rows are unioned into one tagged stream;
2. the stream is hash-partitioned by product and sorted within partitions by
   (product, kind, order date, request ID), stock rows first;
3. ``mapInArrow`` walks each partition in Arrow batches, keeping only one
   product's supplier heap in memory at a time.

Memory per task is bounded by the batch size plus one product's suppliers, so
a product holding a third of all requests is processed in one pass without
being collected anywhere; it costs time on one task, not memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.lookups import open_requests, stock_per_supplier

RESULT_SCHEMA = "Demand_ID bigint, Product_ID bigint, Requested int, Supplier_ID bigint, Remaining bigint"


RESULT_ARROW_SCHEMA = pa.schema([
    ("Demand_ID", pa.int64()), ("Product_ID", pa.int64()), ("Requested", pa.int32()),
    ("Supplier_ID", pa.int64()), ("Remaining", pa.int64()),
])


def _allocate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk one partition's tagged rows in order, batch by batch.

    Arrow batches keep 64-bit IDs exact and NULLs as ``None``; the columns
    are turned into Python lists once per batch, so the sequential loop
    touches plain values only.
    """
    product = None
    heap: list[tuple[int, int]] = []  # (-stock, supplier)
    for batch in batches:
        cols = batch.to_pydict()
        out_d, out_p, out_r, out_s, out_rem = [], [], [], [], []
        for prod, kind, sup, avail, demand, req in zip(
            cols["Product_ID"], cols["kind"], cols["Supplier_ID"], cols["Available"], cols["Demand_ID"],
            cols["Requested"],
        ):
            if prod != product:
                product = prod
                heap = []
            if kind == 0:
                if avail is not None:
                    heapq.heappush(heap, (-avail, sup))
                continue
            chosen = None
            remaining = None
            if heap and req is not None and -heap[0][0] >= req:
                neg, s = heapq.heappop(heap)
                remaining = -neg - req
                heapq.heappush(heap, (-remaining, s))
                chosen = s
            out_d.append(demand)
            out_p.append(prod)
            out_r.append(req)
            out_s.append(chosen)
            out_rem.append(remaining)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_d, pa.int64()), pa.array(out_p, pa.int64()), pa.array(out_r, pa.int32()),
             pa.array(out_s, pa.int64()), pa.array(out_rem, pa.int64())],
            schema=RESULT_ARROW_SCHEMA,
        )


def fill_with_depletion(t: Mapping[str, DataFrame], requests: DataFrame | None = None,
                        partitions: int | None = None) -> DataFrame:
    """One row per request: the supplier it was filled from and that
    supplier's remaining stock, or NULLs when it stays unfilled."""
    req = requests if requests is not None else open_requests(t)
    held = stock_per_supplier(t)
    stock_rows = held.select(
        "Product_ID", F.lit(0).alias("kind"), "Supplier_ID", "Available",
        F.lit(None).cast("timestamp_ntz").alias("OrderDate"),
        F.lit(None).cast("bigint").alias("Demand_ID"), F.lit(None).cast("int").alias("Requested"),
    )
    req_rows = req.select(
        "Product_ID", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("Supplier_ID"),
        F.lit(None).cast("bigint").alias("Available"), "OrderDate", "Demand_ID", "Requested",
    )
    spark = req.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    stream = (
        stock_rows.unionByName(req_rows)
        .repartition(n, "Product_ID")
        .sortWithinPartitions(
            "Product_ID", "kind", F.col("OrderDate").asc_nulls_last(), F.col("Demand_ID").asc_nulls_last()
        )
    )
    return stream.mapInArrow(_allocate, RESULT_SCHEMA)
