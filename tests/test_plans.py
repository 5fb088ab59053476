"""Physical plans stay JVM-side, free of Cartesian products, and push
filters and column pruning into the Parquet scan."""

import os

import pytest

from stockroom.plans import analytics, quality
from stockroom.sources.tables import load_entities


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    r = f"{data_dir}/sf0.01"
    if not os.path.isdir(r):
        pytest.skip(r)
    return r


def test_scans_read_only_needed_columns(spark, root):
    t = load_entities(spark, root)
    from stockroom.operators import dashboard as d

    p = plan(d.pending_orders(t))
    assert "ReadSchema: struct<Status:string>" in p


def test_sales_window_reaches_the_activity_scan(spark, root):
    df = analytics.reorder_points_job(spark, root)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    p = df._jdf.queryExecution().explainString(mode)
    assert "EqualTo(Kind,sold)" in p
    assert "GreaterThanOrEqual(OccurredAt,2024-10-02T00:00)" in p and "LessThan(OccurredAt,2024-12-31T00:00)" in p


def test_month_window_reaches_the_activity_scan(spark, root):
    df = analytics.xyz_classification_job(spark, root)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    p = df._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(OccurredAt,2024-01-01T00:00)" in p and "LessThan(OccurredAt,2025-01-01T00:00)" in p


def test_arrival_window_reaches_the_order_scan(spark, root):
    df = analytics.inbound_schedule_job(spark, root)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    p = df._jdf.queryExecution().explainString(mode)
    assert "In(Status, [Approved,Ordered])" in p
    assert "GreaterThanOrEqual(ArrivalDate,2024-12-01)" in p and "LessThan(ArrivalDate,2025-01-26)" in p
