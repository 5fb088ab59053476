"""The stock table kept current from the change feed, as a stream.

The feed is read as a file stream. Of the applicable changes (see
:mod:`stockroom.functions.feed`), each micro-batch appends the one with the highest
Seq for every stock ID. Readers take the highest Seq over all batches and apply it
to the starting snapshot, exactly as the batch upsert does except that LastUpdated
is the change's ChangedAt. Late, repeated and replayed changes need no special
handling, and the stream itself remembers nothing.

Alerts are read off the current stock: a record whose quantity is 0 is critical,
one with 1 to 9 a warning. Invalid changes go to an append-only quarantine through
a second query with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.feed import upsert_quantity_valid, upsert_quantity_value
from stockroom.operators.maintenance import latest_changes, merge_stock
from stockroom.schema import SCHEMAS
from stockroom.streaming.common import append_batch, appended_rows, table_stream

STOCK_SCHEMA = SCHEMAS["stock"]


def stock_alerts_of(stock: DataFrame) -> DataFrame:
    """Alert rows for stock records that are empty (critical) or low (warning)."""
    q = F.col("Quantity")
    return stock.where((q >= 0) & (q <= 9)).select(
        "ID", "Product_ID", "Quantity",
        F.when(q == 0, F.lit("critical")).otherwise(F.lit("warning")).alias("Severity"),
    )


def _winners(changes: DataFrame) -> DataFrame:
    valid = changes.where(upsert_quantity_valid("Quantity")).withColumn("Quantity", upsert_quantity_value("Quantity"))
    return latest_changes(valid)


InitialStock = Callable[[SparkSession], DataFrame]


def start_stock_streams(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the queries that keep ``out/changes``, from which
    :func:`current_stock` and :func:`current_alerts` are read, and
    ``out/quarantine``. Checkpoints live under ``checkpoint``; restarting with the
    same folders resumes exactly where the run stopped.
    """
    out = out.rstrip("/")
    feed = table_stream(spark, root, "stock_change", max_files_per_trigger)

    def keep(batch: DataFrame, batch_id: int) -> None:
        append_batch(f"{out}/changes", _winners(batch), batch_id)

    writer = feed.writeStream.foreachBatch(keep).option("checkpointLocation", f"{checkpoint}/upsert")
    bad = (
        feed.where(~upsert_quantity_valid("Quantity"))
        .select("Seq", "ID", F.col("Quantity").alias("Raw_Quantity"), "ChangedAt")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", f"{out}/quarantine")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
        bad = bad.trigger(availableNow=True)
    return [writer.start(), bad.start()]


def current_stock(spark: SparkSession, out: str, initial_stock: InitialStock) -> DataFrame:
    """The snapshot that ``initial_stock(spark)`` reads, with all changes so far."""
    start = initial_stock(spark).dropDuplicates(["ID"]).select(*STOCK_SCHEMA.names)
    changes = appended_rows(spark, f"{out.rstrip('/')}/changes", _winners(spark.createDataFrame([], SCHEMAS["stock_change"])).schema)
    return merge_stock(start, latest_changes(changes.drop("_batch")), F.col("ChangedAt")).select(*STOCK_SCHEMA.names)


def current_alerts(spark: SparkSession, out: str, initial_stock: InitialStock) -> DataFrame:
    return stock_alerts_of(current_stock(spark, out, initial_stock))


def quarantined_changes(spark: SparkSession, out: str) -> DataFrame:
    """Invalid changes, each once, however often and late it was delivered."""
    return spark.read.parquet(f"{out.rstrip('/')}/quarantine").dropDuplicates(["Seq"])
