"""Planning models, checked on held-out history against simple baselines."""

import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import models
from stockroom.sources.tables import load_entities
from tests.fixtures import D, golden_tables, ts


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    if not os.path.isdir(root):
        pytest.skip(root)
    return load_entities(spark, root)


def test_arrival_model_is_no_worse_than_the_overall_mean(tables):
    r = models.arrival_delay_holdout(tables).first()
    assert r.Orders > 100
    assert r.Model_MAE <= r.Baseline_MAE * 1.02


def test_arrival_predictions_cover_open_orders(tables):
    pred = models.arrival_delay_model(tables)
    open_orders = tables["purchase_order"].where(
        F.col("Status").isin("Pending", "Approved", "Ordered") & F.col("OrderDate").isNotNull()
    )
    assert pred.count() == open_orders.count()
    assert pred.where(F.col("Predicted_Arrival") < F.col("Order_Date")).count() == 0


def test_cancellation_model_is_calibrated_on_held_out_orders(tables):
    r = models.cancellation_holdout(tables).first()
    assert r.Orders > 100
    assert r.Model_LogLoss <= r.Baseline_LogLoss * 1.02
    assert abs(r.Mean_Risk - r.Cancel_Rate) < 0.05


def test_cancellation_scores_are_probabilities(tables):
    scored = models.order_cancellation_model(tables)
    stats = scored.agg(F.min("Cancel_Risk").alias("lo"), F.max("Cancel_Risk").alias("hi"), F.count("*").alias("n")).first()
    assert stats.n > 0 and 0.0 <= stats.lo <= stats.hi <= 1.0


def test_demand_forecast_beats_simple_forecasts(tables):
    r = models.demand_backtest(tables).first()
    assert r.Model_RMSE < r.Naive_RMSE and r.Model_RMSE < r.Zero_RMSE
    assert abs(r.Forecast_Total - r.Actual_Total) < 0.2 * r.Actual_Total


def test_demand_forecast_has_every_product(tables):
    fc = models.product_demand_forecast(tables, "2025-01-01")
    assert fc.count() == tables["product"].select("ID").distinct().count()
    assert fc.where(F.col("Forecast_Units") < 0).count() == 0


def test_cancellation_risk_ignores_arrival_dates(tables):
    undated = tables.with_(purchase_order=tables["purchase_order"].withColumn("ArrivalDate", F.lit(None).cast("date")))
    a, b = (models.order_cancellation_model(t).select("Order_ID", F.col("Cancel_Risk").alias(c)) for t, c in ((tables, "a"), (undated, "b")))
    assert a.join(b, "Order_ID").where(F.abs(F.col("a") - F.col("b")) > 1e-6).count() == 0


def test_forecast_learns_from_old_orders_and_not_from_later_ones(spark):
    orders = [(1, ts("2023-01-10 00:00:00"), None, "Received", 1, 1), (2, ts("2099-01-01 00:00:00"), None, "Ordered", 1, 1)]
    lines = [(1, 100, D("1.00"), 1, 1), (2, 100, D("1.00"), 201, 2)]
    t = golden_tables(spark, purchase_order=orders, purchase_order_item=lines, activity_log=[])
    got = {r.Product_ID: r for r in models.product_demand_forecast(t, "2024-01-20").collect()}
    assert str(got[1].Forecast_Month) == "2024-01-01" and got[1].Forecast_Units > 0
    assert got[201].Forecast_Units == 0
