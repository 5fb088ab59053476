"""Event-time streams over the till and the transaction log.

The jobs read a table as a file stream, count each ID once and aggregate by
windows of event time in update mode: a window's totals are sent on whenever they
change, and the sink appends them (see :mod:`stockroom.streaming.common`).

There is no watermark. A row counts however late it comes, and one that is dated
far ahead closes nothing behind it. What the streams remember, the IDs seen and
the totals of each window, therefore grows with the log and belongs in the RocksDB
state store, which keeps it on disk.

Sessions are put together when they are read: the stream stores the stretches of
half an hour in which an account was active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.common import ntz_literal
from stockroom.streaming.common import append_batch, appended_rows, newest_rows, table_stream, to_instant, to_wall_clock

SESSION_GAP_MINUTES = 30
CLOSE_AFTER = dt.timedelta(days=40)

HOURLY_SALES_SCHEMA = T.StructType([
    T.StructField("Window_Start", T.TimestampNTZType()),
    T.StructField("Window_End", T.TimestampNTZType()),
    T.StructField("Receipts", T.LongType()),
    T.StructField("Sales", T.DecimalType(20, 2)),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("User_ID", T.LongType()),
    T.StructField("Session_Start", T.TimestampNTZType()),
    T.StructField("Session_End", T.TimestampNTZType()),
    T.StructField("Events", T.LongType()),
])
SLIDING_SCHEMA = T.StructType([
    T.StructField("Kind", T.StringType()),
    T.StructField("Window_Start", T.TimestampNTZType()),
    T.StructField("Window_End", T.TimestampNTZType()),
    T.StructField("Events", T.LongType()),
])


DAILY_DEMAND_SCHEMA = T.StructType([
    T.StructField("Product_ID", T.LongType()),
    T.StructField("Day", T.DateType()),
    T.StructField("Sold", T.LongType()),
])


INTERVAL_SCHEMA = T.StructType([
    T.StructField("User_ID", T.LongType()),
    T.StructField("first", T.TimestampNTZType()),
    T.StructField("last", T.TimestampNTZType()),
    T.StructField("n", T.LongType()),
])


RECEIVED_SCHEMA = T.StructType([
    T.StructField("PurchaseOrderItem_ID", T.LongType()),
    T.StructField("ReceivedDate", T.DateType()),
    T.StructField("Units", T.LongType()),
])


def hourly_sales(spark: SparkSession, out: str) -> DataFrame:
    return newest_rows(spark, f"{out}/hours", HOURLY_SALES_SCHEMA, ["Window_Start"])


def sliding_counts(spark: SparkSession, out: str) -> DataFrame:
    return newest_rows(spark, out, SLIDING_SCHEMA, ["Kind", "Window_Start"])


def daily_demand(spark: SparkSession, out: str) -> DataFrame:
    return newest_rows(spark, out, DAILY_DEMAND_SCHEMA, ["Product_ID", "Day"])


def sessions(spark: SparkSession, out: str) -> DataFrame:
    """Work sessions per account, from all stretches stored so far."""
    # A replayed micro-batch stores equal stretches again.
    stretches = appended_rows(spark, out, INTERVAL_SCHEMA).distinct()
    return merge_sessions(stretches).select(*SESSION_SCHEMA.names)


def _events(spark: SparkSession, root: str, table: str, time_col: str, max_files: int | None) -> DataFrame:
    s = table_stream(spark, root, table, max_files).dropDuplicates(["ID"])
    return s.withColumn("_t", to_instant(spark, time_col))


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """Hours of sales as they stood when they closed, each once."""
    return appended_rows(spark, f"{out}/closed", HOURLY_SALES_SCHEMA).drop("_batch")


def _keep_and_close(out: str):
    """Append the hours of a micro-batch, then add those that sales have left
    ``CLOSE_AFTER`` behind to the closed ones. A replayed micro-batch finds its
    hours there and appends none twice."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(f"{out}/hours", batch, batch_id)
        spark = batch.sparkSession
        newest = appended_rows(spark, f"{out}/hours", HOURLY_SALES_SCHEMA).agg(F.max("Window_Start")).first()[0]
        if newest is None:
            return
        due = hourly_sales(spark, out).where(F.col("Window_End") <= ntz_literal(newest - CLOSE_AFTER))
        due = due.join(closed_hours(spark, out).select("Window_Start"), "Window_Start", "left_anti")
        if not due.isEmpty():
            append_batch(f"{out}/closed", due, batch_id)

    return apply


def _append_to(out: str):
    return lambda batch, batch_id: append_batch(out, batch, batch_id)


def start_hourly_sales(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Receipts and sales per hour of SoldAt, kept in ``out``; late receipts
    still change their hour there, but not its row among :func:`closed_hours`."""
    s = _events(spark, root, "sale_receipt", "SoldAt", max_files_per_trigger)
    agg = s.groupBy(F.window("_t", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("Receipts"), F.sum("Amount").alias("Sales")
    ).select(
        to_wall_clock(spark, "w.start").alias("Window_Start"),
        to_wall_clock(spark, "w.end").alias("Window_End"),
        F.col("Receipts").cast("bigint"),
        F.col("Sales").cast("decimal(20,2)"),
    )
    return _start(agg, _keep_and_close(out), checkpoint, available_now)


def start_sliding_counts(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Transactions per kind over one-hour windows sliding every 15 minutes."""
    s = _events(spark, root, "activity_log", "OccurredAt", max_files_per_trigger)
    agg = s.groupBy("Kind", F.window("_t", "1 hour", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("Events")
    ).select(
        "Kind",
        to_wall_clock(spark, "w.start").alias("Window_Start"),
        to_wall_clock(spark, "w.end").alias("Window_End"),
        F.col("Events").cast("bigint"),
    )
    return _start(agg, _append_to(out), checkpoint, available_now)


def start_daily_demand(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Sold transactions per product and UTC day, kept in ``out``.

    The daily demand that reorder points and stock cover read, kept current
    as the transaction log arrives. Repeated deliveries count once.
    """
    s = (
        table_stream(spark, root, "activity_log", max_files_per_trigger)
        .where((F.col("Kind") == F.lit("sold")) & F.col("Product_ID").isNotNull())
        .dropDuplicates(["ID"])
        .withColumn("_t", to_instant(spark, "OccurredAt"))
    )
    agg = s.groupBy("Product_ID", F.window("_t", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("Sold")).select(
        "Product_ID", to_wall_clock(spark, "w.start").cast("date").alias("Day"), F.col("Sold").cast("bigint")
    )
    return _start(agg, _append_to(out), checkpoint, available_now)


def _gap():
    return F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge (User_ID, first, last, n) intervals into sessions.

    Intervals are sorted per account by their first event; a new session
    starts when an interval begins 30 minutes or more after the latest event
    seen so far. The window runs per account over its intervals, not its events.
    """
    w = Window.partitionBy("User_ID").orderBy("first", "last")
    seen = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(seen.isNull() | (F.col("first") >= seen + _gap()), 1).otherwise(0)
    marked = intervals.withColumn("_new", starts)
    grouped = marked.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("User_ID", "_sid").agg(
        F.min("first").alias("Session_Start"),
        (F.max("last") + _gap()).alias("Session_End"),
        F.sum("n").cast("bigint").alias("Events"),
    ).drop("_sid")


def half_hour_intervals(events: DataFrame) -> DataFrame:
    """Events collapsed to one (User_ID, first, last, n) interval per account
    and wall-clock half hour.

    Two events in the same half hour are less than one gap apart, so they
    always share a session. Collapsing them first (a map-side-combined
    aggregation) bounds an account's rows in the session window by the time
    its events span, at most 48 a day, however many events it has.
    """
    half = [F.date_trunc("hour", "OccurredAt").alias("_h"), (F.minute("OccurredAt") >= 30).alias("_half")]
    return events.groupBy("User_ID", *half).agg(
        F.min("OccurredAt").alias("first"), F.max("OccurredAt").alias("last"), F.count(F.lit(1)).alias("n")
    ).drop("_h", "_half")


def start_sessions(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep what :func:`sessions` reads: runs of events each less than 30 minutes
    after the previous one; a session ends 30 minutes after its last event. A late
    event lands in its session and can join two sessions into one."""
    s = table_stream(spark, root, "activity_log", max_files_per_trigger).dropDuplicates(["ID"]).select("User_ID", "OccurredAt")

    def keep(batch: DataFrame, batch_id: int) -> None:
        append_batch(out, half_hour_intervals(batch), batch_id)

    w = s.writeStream.outputMode("append").foreachBatch(keep).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def received_units(spark: SparkSession, out: str) -> DataFrame:
    """Units that came in per order line and day, from all goods receipts so far."""
    # A replayed micro-batch stores equal sums again.
    parts = appended_rows(spark, out, RECEIVED_SCHEMA).distinct()
    return parts.groupBy("PurchaseOrderItem_ID", "ReceivedDate").agg(F.sum("Units").alias("Units"))


def start_received_units(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep what :func:`received_units` reads. Each receipt counts once, returns
    subtract, and receipts without a quantity or date are left out."""
    s = table_stream(spark, root, "purchase_receipt", max_files_per_trigger).dropDuplicates(["ID"])

    def keep(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("QuantityReceived is not null and ReceivedDate is not null")
        sums = known.groupBy("PurchaseOrderItem_ID", "ReceivedDate").agg(F.sum("QuantityReceived").alias("Units"))
        append_batch(out, sums, batch_id)

    w = s.writeStream.outputMode("append").foreachBatch(keep).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


HOURLY_SALES_SQL = """
SELECT date_trunc('hour', SoldAt) AS Window_Start, date_trunc('hour', SoldAt) + INTERVAL 1 HOUR AS Window_End,
       CAST(COUNT(*) AS BIGINT) AS Receipts, CAST(SUM(Amount) AS DECIMAL(20,2)) AS Sales
FROM (SELECT DISTINCT ON (ID) * FROM sale_receipt) GROUP BY 1, 2
"""

SLIDING_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM activity_log),
w AS (SELECT Kind, time_bucket(INTERVAL 15 MINUTE, OccurredAt) - k.range * INTERVAL 15 MINUTE AS ws
      FROM a, range(4) k)
SELECT Kind, ws AS Window_Start, ws + INTERVAL 1 HOUR AS Window_End, CAST(COUNT(*) AS BIGINT) AS Events
FROM w GROUP BY 1, 2, 3
"""

SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM activity_log),
g AS (SELECT User_ID, OccurredAt,
             CASE WHEN lag(OccurredAt) OVER (PARTITION BY User_ID ORDER BY OccurredAt) > OccurredAt - INTERVAL 30 MINUTE
                  THEN 0 ELSE 1 END AS brk
      FROM a),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY User_ID ORDER BY OccurredAt ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT User_ID, MIN(OccurredAt) AS Session_Start, MAX(OccurredAt) + INTERVAL 30 MINUTE AS Session_End,
       CAST(COUNT(*) AS BIGINT) AS Events
FROM s GROUP BY User_ID, sid
"""

DAILY_DEMAND_SQL = """
SELECT Product_ID, CAST(OccurredAt AS DATE) AS Day, CAST(COUNT(*) AS BIGINT) AS Sold
FROM (SELECT DISTINCT ON (ID) * FROM activity_log) WHERE Kind = 'sold' AND Product_ID IS NOT NULL
GROUP BY 1, 2
"""
