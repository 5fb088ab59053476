"""Report jobs: read the shop's tables from a folder and build one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import reports
from stockroom.sources.tables import load_entities


def product_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_catalog(load_entities(spark, root))


def inventory_status_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_status(load_entities(spark, root))


def supplier_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_sources(load_entities(spark, root))


def category_stock_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_stock_levels(load_entities(spark, root))


def category_distinct_products_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_distinct_products(load_entities(spark, root))


def master_archive_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.master_archive(load_entities(spark, root))


def purchase_history_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_history(load_entities(spark, root))
