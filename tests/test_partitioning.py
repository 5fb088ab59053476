"""Results do not depend on how many partitions the shuffles use: the jobs
whose work follows an order (running totals, chunked next-row lookups,
consecutive IDs, the sequential fill, label propagation) give the same rows
with one shuffle partition as with many."""

import os

import pytest
from pyspark.sql import functions as F

from stockroom.functions.common import distinct_by_id
from stockroom.operators import allocation, history, ledger, maintenance, quality, resolution
from stockroom.plans import analytics
from stockroom.sources.tables import load_entities
from tests.fixtures import day, golden_tables


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _new_ids(spark, root):
    t = load_entities(spark, root)
    batch = t["stock_change"].dropDuplicates(["Seq"]).withColumn("ID", F.lit(None).cast("bigint"))
    return maintenance.assign_ids(t["stock"], batch, ["Seq"]).select("Seq", "ID")


JOBS = {
    "abc_classification": analytics.abc_classification_job,
    "stock_quantity_history": analytics.stock_quantity_history_job,
    "supplier_price_trend": analytics.supplier_price_trend_job,
    "stock_turnover": analytics.stock_turnover_job,
    "assign_ids": _new_ids,
    "fill_with_depletion": lambda spark, root: allocation.fill_with_depletion(load_entities(spark, root)),
    "vendor_entity_resolution": lambda spark, root: resolution.vendor_entity_resolution(
        load_entities(spark, root)["vendor"]),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_same_rows_for_any_partition_count(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    if not os.path.isdir(root):
        pytest.skip(root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(JOBS[name](spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert results[0]


SPREAD = {
    "orphans": lambda t: quality.orphans(t["purchase_order_item"], "Product_ID", t["product"].select("ID")),
    "key_clashes": lambda t: quality.key_clashes("purchase_order_item", t["purchase_order_item"]),
    "distinct_by_id": lambda t: distinct_by_id(t["activity_log"]),
    "judged_events": lambda t: history.judged_events(t, "activity_log"),
    "stock_ledger": lambda t: ledger.stock_ledger(ledger.stock_movements(t), t["stock"]),
}


@pytest.mark.parametrize("name", list(SPREAD))
def test_rows_stay_spread_over_all_tasks(spark, name):
    """Partitions that are small when compressed are not merged: in memory their rows are not small."""
    t = golden_tables(spark, purchase_receipt=[(1, 2, day("2024-01-02"), 1)])
    assert SPREAD[name](t).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_references_are_looked_up_without_sorting(spark):
    """However many rows name the best seller, no task sorts or holds them."""
    t = golden_tables(spark)
    plan = quality.check_foreign_keys(t)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 9
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
