"""Learned estimates for procurement planning.

* :func:`arrival_delay_model` learns each supplier's delivery lead time from
  received orders (an empirical-Bayes mean: the supplier's own average,
  shrunk towards the overall average in proportion to how few orders it
  has) and predicts the arrival date of every open order.
* :func:`order_cancellation_model` fits a logistic regression (Spark ML,
  trained with distributed aggregation) on settled orders — received or
  cancelled — and scores every open order's risk of being cancelled.
* :func:`product_demand_forecast` forecasts a month's ordered units per
  product from an exponentially weighted average of all months before it,
  nudged by the trend of the product's sales in the transaction log.

Every function trains on all available history. The ``*_holdout`` helpers
split settled history by a hash of the order or product ID and report the
held-out error next to a simple baseline, so a model can be checked before
it is trusted.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.common import as_date, line_value, not_cancelled
from stockroom.schema import OPEN_ORDER_STATUSES, ORDER_CANCELLED, ORDER_RECEIVED
from stockroom.session import saved

LEAD_SHRINK = 20.0
RATE_SHRINK = 50.0


def _holdout(col: str, pct: int) -> Column:
    """True for the rows held out for evaluation: a stable hash bucket of ``col``."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(100)) < pct


# --- arrival delay ------------------------------------------------------------

def _received_leads(po: DataFrame) -> DataFrame:
    return po.where(
        (F.col("Status") == F.lit(ORDER_RECEIVED)) & F.col("OrderDate").isNotNull() & F.col("ArrivalDate").isNotNull()
    ).select("ID", "Supplier_ID", F.datediff("ArrivalDate", F.col("OrderDate").cast("date")).alias("lead"))


def lead_time_estimates(received: DataFrame, shrink: float = LEAD_SHRINK) -> tuple[DataFrame, float]:
    """Per supplier: shrunk mean lead days, and the overall mean lead days."""
    overall = received.agg(F.avg("lead")).first()[0]
    overall = float(overall) if overall is not None else 0.0
    per_supplier = received.groupBy("Supplier_ID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lead").alias("total")
    ).select(
        "Supplier_ID", F.col("n").alias("History"),
        ((F.col("total") + F.lit(shrink * overall)) / (F.col("n") + F.lit(shrink))).alias("est"),
    )
    return per_supplier, overall


def arrival_delay_model(t: Mapping[str, DataFrame], shrink: float = LEAD_SHRINK) -> DataFrame:
    """Predicted lead days and arrival date for every open order with an order date."""
    po = t["purchase_order"]
    est, overall = lead_time_estimates(_received_leads(po), shrink)
    open_orders = po.where(F.col("Status").isin(*OPEN_ORDER_STATUSES) & F.col("OrderDate").isNotNull())
    j = open_orders.join(est, "Supplier_ID", "left")
    pred = F.coalesce(F.col("est"), F.lit(overall))
    return j.select(
        F.col("ID").alias("Order_ID"),
        "Supplier_ID",
        F.col("OrderDate").cast("date").alias("Order_Date"),
        F.coalesce(F.col("History"), F.lit(0)).cast("bigint").alias("Supplier_History"),
        pred.cast("double").alias("Predicted_Lead_Days"),
        F.date_add(F.col("OrderDate").cast("date"), F.round(pred).cast("int")).alias("Predicted_Arrival"),
    )


def arrival_delay_holdout(t: Mapping[str, DataFrame], pct: int = 20, shrink: float = LEAD_SHRINK) -> DataFrame:
    """Mean absolute error on held-out received orders: the model against the
    overall mean of the training orders."""
    received = _received_leads(t["purchase_order"])
    train = received.where(~_holdout("ID", pct))
    test = received.where(_holdout("ID", pct))
    est, overall = lead_time_estimates(train, shrink)
    j = test.join(est, "Supplier_ID", "left")
    pred = F.coalesce(F.col("est"), F.lit(overall))
    return j.agg(
        F.avg(F.abs(F.col("lead") - pred)).alias("Model_MAE"),
        F.avg(F.abs(F.col("lead") - F.lit(overall))).alias("Baseline_MAE"),
        F.count(F.lit(1)).alias("Orders"),
    )


# --- cancellation risk --------------------------------------------------------

FEATURES = ("supplier_rate", "user_rate", "lines", "log_units", "log_value", "month_sin", "month_cos")


def _order_features(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order with what is known when it is placed: its lines and its month."""
    lines = t["purchase_order_item"].groupBy(F.col("PurchaseOrder_ID").alias("ID")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("QuantityOrdered").alias("units"),
        F.sum(line_value()).cast("double").alias("value"),
    )
    po = t["purchase_order"]
    month = F.month(F.col("OrderDate").cast("date"))
    return po.join(lines, "ID", "left").select(
        "ID", "Supplier_ID", "User_ID", "Status", "OrderDate",
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.log1p(F.greatest(F.coalesce(F.col("units"), F.lit(0)), F.lit(0)).cast("double")).alias("log_units"),
        F.log1p(F.greatest(F.coalesce(F.col("value"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.coalesce(F.sin(month * F.lit(2 * math.pi / 12)), F.lit(0.0)).alias("month_sin"),
        F.coalesce(F.cos(month * F.lit(2 * math.pi / 12)), F.lit(0.0)).alias("month_cos"),
    )


def _rate(train: DataFrame, key: str, name: str) -> DataFrame:
    return train.groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_n"), F.sum("label").alias(f"{name}_k"))


def _with_rates(rows: DataFrame, train: DataFrame, base: float, leave_one_out: bool = False,
                shrink: float = RATE_SHRINK) -> DataFrame:
    """Attach each row's supplier and account cancellation rates, shrunk
    towards ``base``. For training rows (``leave_one_out``) the row's own
    label is taken out of its groups, so the rates carry no trace of the
    answer the model is fitted to."""
    out = rows
    for key, name in (("Supplier_ID", "supplier_rate"), ("User_ID", "user_rate")):
        out = out.join(_rate(train, key, name), key, "left")
        n = F.coalesce(F.col(f"{name}_n"), F.lit(0))
        k = F.coalesce(F.col(f"{name}_k"), F.lit(0.0))
        if leave_one_out:
            n = n - 1
            k = k - F.col("label")
        out = out.withColumn(name, (k + F.lit(shrink * base)) / (n + F.lit(shrink))).drop(f"{name}_n", f"{name}_k")
    return out


def _settled(features: DataFrame) -> DataFrame:
    return features.where(F.col("Status").isin(ORDER_RECEIVED, ORDER_CANCELLED)).withColumn(
        "label", (F.col("Status") == F.lit(ORDER_CANCELLED)).cast("double")
    )


def _fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def order_cancellation_model(t: Mapping[str, DataFrame]) -> DataFrame:
    """Risk of cancellation for every open order, from a model trained on all
    settled orders (received or cancelled)."""
    feats = saved(_order_features(t), "order_features")
    settled = _settled(feats)
    base = settled.agg(F.avg("label")).first()[0] or 0.0
    train = _with_rates(settled, settled, base, leave_one_out=True)
    model = _fit(train)
    open_orders = _with_rates(feats.where(F.col("Status").isin(*OPEN_ORDER_STATUSES)), settled, base)
    scored = model.transform(open_orders)
    return scored.select(
        F.col("ID").alias("Order_ID"), "Supplier_ID", "Status",
        vector_to_array("probability")[1].alias("Cancel_Risk"),
    )


def cancellation_holdout(t: Mapping[str, DataFrame], pct: int = 20) -> DataFrame:
    """Held-out log loss of the model against always predicting the base rate."""
    settled = _settled(_order_features(t))
    train_rows = settled.where(~_holdout("ID", pct))
    test_rows = settled.where(_holdout("ID", pct))
    base = train_rows.agg(F.avg("label")).first()[0] or 0.0
    model = _fit(_with_rates(train_rows, train_rows, base, leave_one_out=True))
    scored = model.transform(_with_rates(test_rows, train_rows, base))
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    b = min(max(base, 1e-9), 1 - 1e-9)
    y = F.col("label")
    return scored.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("Model_LogLoss"),
        F.avg(-(y * F.lit(math.log(b)) + (1 - y) * F.lit(math.log(1 - b)))).alias("Baseline_LogLoss"),
        F.avg(p).alias("Mean_Risk"),
        F.avg(y).alias("Cancel_Rate"),
        F.count(F.lit(1)).alias("Orders"),
    )


# --- demand forecast ----------------------------------------------------------

DECAY = 0.85
TREND_WEIGHT = 0.2
SAFETY = 0.25


def monthly_units(t: Mapping[str, DataFrame]) -> DataFrame:
    """Ordered units per product and month (orders not cancelled, with a date)."""
    po = t["purchase_order"].where(not_cancelled() & F.col("OrderDate").isNotNull()).select(
        F.col("ID").alias("o_id"), F.trunc(F.col("OrderDate").cast("date"), "month").alias("Month")
    )
    li = t["purchase_order_item"]
    return li.join(po, li.PurchaseOrder_ID == po.o_id, "inner").groupBy("Product_ID", "Month").agg(
        F.sum("QuantityOrdered").cast("bigint").alias("units")
    )


def monthly_sales(t: Mapping[str, DataFrame]) -> DataFrame:
    """'sold' transactions per product and month from the transaction log."""
    a = t["activity_log"].where((F.col("Kind") == "sold") & F.col("Product_ID").isNotNull()).dropDuplicates(["ID"])
    return a.groupBy("Product_ID", F.trunc(F.col("OccurredAt").cast("date"), "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("sold")
    )


def _decayed_mean(monthly: DataFrame, value: str) -> Column:
    """Mean per month of ``value`` over all months up to the latest, each
    counting ``DECAY`` times as much as the month after it."""
    months = 1 + (monthly.agg(F.max("age")).first()[0] or 0)
    return F.sum(F.col(value) * F.pow(F.lit(DECAY), F.col("age"))) / F.lit((1 - DECAY**months) / (1 - DECAY))


def _forecast(units: DataFrame, sales: DataFrame, last_month: dt.date, products: DataFrame) -> DataFrame:
    """Forecast for the month after ``last_month`` from all history up to it."""
    age = F.months_between(F.lit(last_month), F.col("Month")).cast("int")
    units, sales = (df.where(F.col("Month") <= F.lit(last_month)).withColumn("age", age) for df in (units, sales))
    bought = units.groupBy("Product_ID").agg(
        _decayed_mean(units, "units").alias("mean_units"),
        F.sum(F.when(F.col("age") == 0, F.col("units"))).alias("last_units"),
    )
    # Sales of a usual quarter against those of the last one.
    trend = sales.groupBy("Product_ID").agg(
        (3 * _decayed_mean(sales, "sold")).alias("usual"),
        F.coalesce(F.sum(F.when(F.col("age") < 3, F.col("sold"))), F.lit(0)).alias("recent"),
    ).select("Product_ID", F.least(
        F.greatest((F.col("recent") + 1) / (F.col("usual") + 1), F.lit(0.5)), F.lit(2.0)
    ).alias("Sales_Trend"))
    j = products.join(bought, "Product_ID", "left").join(trend, "Product_ID", "left")
    # The sales trend nudges the purchase average; measured on held-out
    # months, a full-strength trend adds more noise than signal.
    trend_factor = F.lit(1.0) + F.lit(TREND_WEIGHT) * (F.coalesce(F.col("Sales_Trend"), F.lit(1.0)) - F.lit(1.0))
    forecast = F.coalesce(F.col("mean_units"), F.lit(0.0)) * trend_factor
    return j.select(
        "Product_ID",
        F.add_months(F.lit(last_month), 1).alias("Forecast_Month"),
        F.coalesce(F.col("last_units"), F.lit(0)).cast("bigint").alias("Last_Month_Units"),
        F.coalesce(F.col("Sales_Trend"), F.lit(1.0)).cast("double").alias("Sales_Trend"),
        forecast.cast("double").alias("Forecast_Units"),
        F.ceil(forecast * F.lit(1 + SAFETY)).cast("bigint").alias("Reorder_Level"),
    )


def _month_before(day: dt.date) -> dt.date:
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def product_demand_forecast(t: Mapping[str, DataFrame], month: dt.date | str) -> DataFrame:
    """Ordered units per product expected in ``month`` (any day of it), and a
    reorder level with a safety margin. Learns from all months before it;
    later orders, such as those with a mistyped year, change nothing."""
    products = t["product"].select(F.col("ID").alias("Product_ID")).distinct()
    return _forecast(monthly_units(t), monthly_sales(t), _month_before(as_date(month)), products)


def demand_backtest(t: Mapping[str, DataFrame]) -> DataFrame:
    """Forecast the latest month from the months before it and compare with
    what was ordered: root mean squared error of the model, of repeating the
    previous month, and of forecasting zero. (Demand is intermittent, so
    absolute error would favour forecasting zero; the forecast is a mean.)"""
    units = monthly_units(t)
    last_month = units.agg(F.max("Month")).first()[0]
    fc = product_demand_forecast(t, last_month)
    actual = units.where(F.col("Month") == F.lit(last_month)).select("Product_ID", F.col("units").alias("actual"))
    j = fc.join(actual, "Product_ID", "left").select(
        "Forecast_Units", "Last_Month_Units", F.coalesce(F.col("actual"), F.lit(0)).alias("actual")
    )
    err = F.col("Forecast_Units") - F.col("actual")
    naive = F.col("Last_Month_Units") - F.col("actual")
    return j.agg(
        F.sqrt(F.avg(err * err)).alias("Model_RMSE"),
        F.sqrt(F.avg(naive * naive)).alias("Naive_RMSE"),
        F.sqrt(F.avg(F.col("actual") * F.col("actual"))).alias("Zero_RMSE"),
        F.sum("Forecast_Units").alias("Forecast_Total"),
        F.sum("actual").alias("Actual_Total"),
    )
