"""Data-quality jobs over a folder of extracts.

``integrity_audit_job`` and ``load_entity_snapshot_job`` write their detailed
output into a fresh run folder under the cluster's shared folder (see
:func:`stockroom.session.run_dir`) unless ``out`` names another location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import quality
from stockroom.session import run_dir
from stockroom.sources.tables import load_entities


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(load_entities(spark, root))


def check_primary_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(load_entities(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(load_entities(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(load_entities(spark, root))


def check_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(load_entities(spark, root))


def check_enums_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_enums(load_entities(spark, root))


def check_types_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_types(load_entities(spark, root))


def admit_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Admit the stock change feed as a batch of new stock rows."""
    t = load_entities(spark, root)
    return quality.admit_stock_batch(t, t["stock_change"])


def integrity_audit_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit every declared rule; write the detailed violations, return counts.

    The detail table is written first and the counts are read back from it,
    so the audit's many scans run once and the summary is cheap.
    """
    target = out or run_dir(spark, "integrity_audit")
    details_path = f"{target}/violations"
    quality.all_violations(load_entities(spark, root)).write.mode("errorifexists").parquet(details_path)
    details = spark.read.parquet(details_path)
    return quality.violation_counts(details)
