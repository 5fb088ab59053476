"""Streaming jobs run to the end of the data that is currently available.

Each job starts its streaming queries with an available-now trigger, waits
for them, and returns the table they keep current. Output and checkpoints go
to a fresh run folder unless ``out`` is given; running again with the same
``out`` resumes from the checkpoints and picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import receiving
from stockroom.session import run_dir, saved
from stockroom.sources.tables import load_entities, read_table
from stockroom.streaming import access, events, stock


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stock_change_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "stock_change_stream")).rstrip("/")
    def initial(s: SparkSession) -> DataFrame:
        return read_table(s, root, "stock")

    _await(stock.start_stock_streams(spark, root, f"{target}/tables", f"{target}/checkpoints"))
    return stock.current_stock(spark, f"{target}/tables", initial)


def stock_alert_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "stock_alert_stream")).rstrip("/")
    def initial(s: SparkSession) -> DataFrame:
        return read_table(s, root, "stock")

    _await(stock.start_stock_streams(spark, root, f"{target}/tables", f"{target}/checkpoints"))
    return stock.current_alerts(spark, f"{target}/tables", initial)


def sales_hourly_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "sales_hourly_stream")).rstrip("/")
    _await([events.start_hourly_sales(spark, root, f"{target}/hourly", f"{target}/checkpoint")])
    return events.hourly_sales(spark, f"{target}/hourly")


def activity_session_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "activity_session_stream")).rstrip("/")
    _await([events.start_sessions(spark, root, f"{target}/sessions", f"{target}/checkpoint")])
    return events.sessions(spark, f"{target}/sessions")


def activity_sliding_counts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "activity_sliding_counts")).rstrip("/")
    _await([events.start_sliding_counts(spark, root, f"{target}/counts", f"{target}/checkpoint")])
    return events.sliding_counts(spark, f"{target}/counts")


def daily_demand_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "daily_demand_stream")).rstrip("/")
    _await([events.start_daily_demand(spark, root, f"{target}/demand", f"{target}/checkpoint")])
    return events.daily_demand(spark, f"{target}/demand")


def overdue_receipt_stream_job(spark: SparkSession, root: str, as_of: str = "2024-12-31", out: str | None = None) -> DataFrame:
    """Alerts for purchase orders that passed their arrival date without full
    receipt. The stream keeps what has come in; the alerts for a day, ``as_of``,
    follow from it, so they also rise for orders that never get a receipt."""
    target = (out or run_dir(spark, "overdue_receipt_stream")).rstrip("/")
    _await([events.start_received_units(spark, root, f"{target}/received", f"{target}/checkpoint")])
    alerts = receiving.overdue_orders(load_entities(spark, root), events.received_units(spark, f"{target}/received"), as_of)
    return saved(alerts, "overdue_receipt_alerts")


def access_role_stream_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = (out or run_dir(spark, "access_role_stream")).rstrip("/")
    accounts = load_entities(spark, root)
    _await([access.start_access_tagging(spark, root, accounts, f"{target}/tagged", f"{target}/checkpoint")])
    return access.tagged_attempts(spark, f"{target}/tagged")
