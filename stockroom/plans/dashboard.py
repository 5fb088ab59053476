"""Dashboard jobs: read the shop's tables from a folder and build one figure.

``as_of`` is the reporting day; its default is the day the shop's example
dashboard is drawn for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import dashboard
from stockroom.operators.reports import LOW_STOCK
from stockroom.sources.tables import load_entities

EXAMPLE_DAY = "2024-06-15"


def total_skus_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.total_skus(load_entities(spark, root))


def low_stock_count_job(spark: SparkSession, root: str, low: int = LOW_STOCK) -> DataFrame:
    return dashboard.low_stock_count(load_entities(spark, root), low)


def sales_today_job(spark: SparkSession, root: str, as_of: str = EXAMPLE_DAY) -> DataFrame:
    return dashboard.sales_today(load_entities(spark, root)["sale_receipt"], as_of)


def pending_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.pending_orders(load_entities(spark, root))


def inventory_table_job(spark: SparkSession, root: str, low: int = LOW_STOCK) -> DataFrame:
    return dashboard.inventory_table(load_entities(spark, root), low)


def stock_alerts_job(spark: SparkSession, root: str, low: int = LOW_STOCK) -> DataFrame:
    return dashboard.stock_alerts(load_entities(spark, root), low)


def arriving_shipments_job(spark: SparkSession, root: str, as_of: str = EXAMPLE_DAY) -> DataFrame:
    return dashboard.arriving_shipments(load_entities(spark, root), as_of)


def alert_feed_job(spark: SparkSession, root: str, as_of: str = EXAMPLE_DAY, low: int = LOW_STOCK) -> DataFrame:
    return dashboard.alert_feed(load_entities(spark, root), as_of, low)


def sales_trend_job(spark: SparkSession, root: str, as_of: str = EXAMPLE_DAY, days: int = 6) -> DataFrame:
    return dashboard.sales_trend(load_entities(spark, root)["sale_receipt"], as_of, days)


def category_breakdown_job(spark: SparkSession, root: str, measure: str = "units") -> DataFrame:
    return dashboard.category_breakdown(load_entities(spark, root), measure)


def recent_transactions_job(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return dashboard.recent_transactions(load_entities(spark, root), n)
