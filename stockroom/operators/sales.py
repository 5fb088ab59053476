"""Till sales per product: what the goods sold had cost, what sells together, and how much sells a week.

Sales and goods receipts meet per product and day or month, never line by line.
A best seller with a large part of all lines then counts as a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import as_date, date_literal, distinct_by_id, utc_date
from stockroom.functions.sequence import running_sum
from stockroom.session import saved


def _sold(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each till line once, with the UTC day of its receipt; lines without a receipt are left out."""
    receipts = distinct_by_id(t["sale_receipt"]).select(F.col("ID").alias("SaleReceipt_ID"), utc_date("SoldAt").alias("Day"))
    return distinct_by_id(t["sale_line"]).join(receipts, "SaleReceipt_ID")


def _bought(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each goods receipt with a positive quantity once, with its order line's product and cost."""
    lines = t["purchase_order_item"].select(F.col("ID").alias("PurchaseOrderItem_ID"), "Product_ID", "UnitCost")
    return distinct_by_id(t["purchase_receipt"]).where("QuantityReceived > 0").join(lines, "PurchaseOrderItem_ID")


def fifo_gross_margin(t: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue and cost of the goods sold per product and month, first in, first out.

    The nth unit sold of a product costs what the nth unit bought did. Months
    follow each other in the queue of units sold, so a month is one range of unit
    numbers, and so is a goods receipt. Each receipt is laid against its product's
    months: where the ranges overlap, the month takes that many units at that
    cost. Receipts are numbered over the whole table, so one product's may lie in
    many tasks.
    """
    queue = running_sum(
        _bought(t).select("Product_ID", "ReceivedDate", "ID", F.col("QuantityReceived").cast("bigint").alias("n"), "UnitCost"),
        ["Product_ID", F.col("ReceivedDate").asc_nulls_last(), "ID"], "n", "reach", "position",
    )
    products = queue.groupBy("Product_ID").agg(F.min(F.col("reach") - F.col("n")).alias("before"), F.sum("n").alias("bought"))
    monthly = _sold(t).where("Quantity > 0").groupBy("Product_ID", F.trunc("Day", "month").alias("Month")).agg(
        F.sum("Quantity").cast("bigint").alias("Units"),
        F.coalesce(F.sum(F.col("Quantity") * F.col("UnitPrice")), F.lit(0)).cast("decimal(38,2)").alias("Revenue"),
    )
    so_far = F.sum("Units").over(Window.partitionBy("Product_ID").orderBy("Month"))
    monthly = monthly.withColumn("end", so_far).withColumn("start", F.col("end") - F.col("Units"))
    months = monthly.groupBy("Product_ID").agg(F.collect_list(F.struct("Month", "start", "end")).alias("months"))

    low, high = F.col("reach") - F.col("n") - F.col("before"), F.col("reach") - F.col("before")
    laid = (
        queue.join(products.join(months, "Product_ID"), "Product_ID")
        .select("Product_ID", "UnitCost", low.alias("low"), high.alias("high"), "months")
        .select("Product_ID", "UnitCost", "low", "high", F.explode(F.expr("filter(months, m -> m.start < high and m.end > low)")).alias("m"))
    )
    units = F.least("m.end", "high") - F.greatest("m.start", "low")
    cost = laid.groupBy("Product_ID", F.col("m.Month").alias("Month")).agg(
        F.sum(units).alias("costed"), F.sum(units.cast("decimal(18,0)") * F.col("UnitCost")).cast("decimal(38,2)").alias("Cost")
    )
    uncosted = F.col("Units") - F.coalesce("costed", F.lit(0))
    return monthly.join(cost, ["Product_ID", "Month"], "left").select(
        "Product_ID", "Month", "Units", "Revenue", uncosted.alias("Uncosted_Units"),
        F.coalesce("Cost", F.lit(0)).cast("decimal(38,2)").alias("Cost"),
        F.when(uncosted == 0, F.col("Revenue") - F.coalesce("Cost", F.lit(0))).cast("decimal(38,2)").alias("Margin"),
    )


FIFO_GROSS_MARGIN_SQL = """
WITH b AS (
  SELECT i.Product_ID, r.QuantityReceived AS n, i.UnitCost,
         SUM(r.QuantityReceived) OVER (PARTITION BY i.Product_ID ORDER BY r.ReceivedDate NULLS LAST, r.ID) AS reach
  FROM (SELECT DISTINCT ON (ID) * FROM purchase_receipt) r
  JOIN purchase_order_item i ON i.ID = r.PurchaseOrderItem_ID WHERE r.QuantityReceived > 0),
s AS (
  SELECT l.ID, l.Product_ID, l.Quantity AS n, l.Quantity * l.UnitPrice AS Revenue,
         CAST(date_trunc('month', h.SoldAt) AS DATE) AS Month,
         SUM(l.Quantity) OVER (PARTITION BY l.Product_ID ORDER BY h.SoldAt, l.ID) AS reach
  FROM (SELECT DISTINCT ON (ID) * FROM sale_line) l
  JOIN (SELECT DISTINCT ON (ID) * FROM sale_receipt) h ON h.ID = l.SaleReceipt_ID WHERE l.Quantity > 0),
c AS (
  SELECT s.ID, SUM(LEAST(s.reach, b.reach) - GREATEST(s.reach - s.n, b.reach - b.n)) AS costed,
         SUM((LEAST(s.reach, b.reach) - GREATEST(s.reach - s.n, b.reach - b.n)) * b.UnitCost) AS Cost
  FROM s JOIN b ON b.Product_ID = s.Product_ID AND b.reach > s.reach - s.n AND b.reach - b.n < s.reach GROUP BY s.ID),
m AS (
  SELECT Product_ID, Month, SUM(n) AS Units, COALESCE(SUM(Revenue), 0) AS Revenue,
         SUM(n) - COALESCE(SUM(costed), 0) AS Uncosted, COALESCE(SUM(Cost), 0) AS Cost
  FROM s LEFT JOIN c USING (ID) GROUP BY Product_ID, Month)
SELECT Product_ID, Month, CAST(Units AS BIGINT) AS Units, CAST(Revenue AS DECIMAL(38,2)) AS Revenue,
       CAST(Uncosted AS BIGINT) AS Uncosted_Units, CAST(Cost AS DECIMAL(38,2)) AS Cost,
       CASE WHEN Uncosted = 0 THEN CAST(Revenue - Cost AS DECIMAL(38,2)) END AS Margin
FROM m
"""


def frequently_bought_together(t: Mapping[str, DataFrame], min_receipts: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_receipts`` till receipts, with confidence and lift.

    Products on fewer receipts are dropped before pairs are formed. The largest
    receipts, one fewer than ``min_receipts``, form no pairs either: a pair that is
    frequent enough is on some other receipt too. They are kept as one mark per
    product and receipt, and counted for the pairs found elsewhere.
    """
    lines = t["sale_line"].where("Quantity > 0 and SaleReceipt_ID is not null and Product_ID is not null")
    held = saved(lines.select("SaleReceipt_ID", "Product_ID").distinct(), "frequently_bought_together")
    receipts = held.select("SaleReceipt_ID").distinct().count()
    popular = held.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_receipts)
    held = held.join(popular.select("Product_ID"), "Product_ID")
    sizes = held.groupBy("SaleReceipt_ID").count()
    apart = [r.SaleReceipt_ID for r in sizes.orderBy(F.desc("count"), "SaleReceipt_ID").limit(max(0, min(min_receipts - 1, 60))).collect()]
    ordinary = held.where(~F.col("SaleReceipt_ID").isin(apart))
    bit = F.lit(0).cast("bigint")
    for i, receipt in enumerate(apart):
        bit = F.when(F.col("SaleReceipt_ID") == receipt, F.lit(1 << i).cast("bigint")).otherwise(bit)
    marks = held.where(F.col("SaleReceipt_ID").isin(apart)).groupBy("Product_ID").agg(F.sum(bit).alias("mark"))
    known = popular.join(marks, "Product_ID", "left").select("Product_ID", "n", F.coalesce("mark", F.lit(0)).alias("mark"))

    a, b = ordinary.alias("a"), ordinary.alias("b")
    pairs = (
        a.join(b, (F.col("a.SaleReceipt_ID") == F.col("b.SaleReceipt_ID")) & (F.col("a.Product_ID") < F.col("b.Product_ID")))
        .groupBy(F.col("a.Product_ID").alias("Product_A"), F.col("b.Product_ID").alias("Product_B"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_receipts - len(apart))
    )
    one, other = (known.select(*(F.col(c).alias(f"{c}_{side}") for c in known.columns)) for side in "ab")
    counted = pairs.join(one, F.col("Product_A") == F.col("Product_ID_a")).join(other, F.col("Product_B") == F.col("Product_ID_b"))
    both = F.col("shared") + F.bit_count(F.col("mark_a").bitwiseAND(F.col("mark_b")))
    return counted.withColumn("Receipts", both.cast("bigint")).where(F.col("Receipts") >= min_receipts).select(
        "Product_A", "Product_B", "Receipts",
        (F.col("Receipts") / F.col("n_a")).alias("Confidence_A_B"),
        (F.col("Receipts") / F.col("n_b")).alias("Confidence_B_A"),
        (F.col("Receipts").cast("double") * receipts / F.col("n_a") / F.col("n_b")).alias("Lift"),
    )


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT SaleReceipt_ID AS r, Product_ID AS p FROM sale_line WHERE Quantity > 0),
n AS (SELECT p, COUNT(*) AS n FROM held GROUP BY p),
pairs AS (
  SELECT a.p AS Product_A, b.p AS Product_B, COUNT(*) AS Receipts
  FROM held a JOIN held b ON a.r = b.r AND a.p < b.p GROUP BY a.p, b.p HAVING COUNT(*) >= 5)
SELECT Product_A, Product_B, Receipts, Receipts / a.n AS Confidence_A_B, Receipts / b.n AS Confidence_B_A,
       (Receipts / a.n) / (b.n / (SELECT COUNT(DISTINCT r) FROM held)) AS Lift
FROM pairs JOIN n a ON a.p = Product_A JOIN n b ON b.p = Product_B
"""


def sale_cost_as_of(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each till line with the cost of the goods receipt that came last by the day of sale.

    Receipts shrink to the last one per product and day, sales to the days on
    which a product sold, and only these are put in order of time.
    """
    sold = _sold(t).select("ID", "Product_ID", "UnitPrice", "Day")
    costs = _bought(t).where("ReceivedDate is not null").groupBy("Product_ID", F.col("ReceivedDate").alias("Day")).agg(
        F.max(F.struct("ID", "UnitCost")).alias("last")
    ).select("Product_ID", "Day", F.struct(F.col("Day").alias("Cost_Date"), F.col("last.UnitCost").alias("Unit_Cost")).alias("cost"))
    wanted = sold.select("Product_ID", "Day").distinct()
    days = costs.unionByName(wanted, allowMissingColumns=True).groupBy("Product_ID", "Day").agg(F.max("cost").alias("cost"))
    latest = F.last("cost", ignorenulls=True).over(Window.partitionBy("Product_ID").orderBy("Day"))
    known = days.select("Product_ID", "Day", latest.alias("cost"))
    return sold.join(known, ["Product_ID", "Day"], "left").select(
        "ID", "Product_ID", F.col("cost.Unit_Cost").alias("Unit_Cost"), F.col("cost.Cost_Date").alias("Cost_Date"),
        (F.col("UnitPrice") - F.col("cost.Unit_Cost")).alias("Unit_Margin"),
    )


SALE_COST_AS_OF_SQL = """
WITH b AS (
  SELECT r.ID, r.ReceivedDate, i.Product_ID, i.UnitCost
  FROM (SELECT DISTINCT ON (ID) * FROM purchase_receipt) r
  JOIN purchase_order_item i ON i.ID = r.PurchaseOrderItem_ID WHERE r.QuantityReceived > 0),
s AS (
  SELECT l.*, CAST(h.SoldAt AS DATE) AS Day FROM (SELECT DISTINCT ON (ID) * FROM sale_line) l
  JOIN (SELECT DISTINCT ON (ID) * FROM sale_receipt) h ON h.ID = l.SaleReceipt_ID)
SELECT s.ID, s.Product_ID, b.UnitCost AS Unit_Cost, b.ReceivedDate AS Cost_Date, s.UnitPrice - b.UnitCost AS Unit_Margin
FROM s LEFT JOIN b ON b.Product_ID = s.Product_ID AND b.ReceivedDate <= s.Day
QUALIFY row_number() OVER (PARTITION BY s.ID ORDER BY b.ReceivedDate DESC NULLS LAST, b.ID DESC) = 1
"""


def intermittent_demand_forecast(t: Mapping[str, DataFrame], alpha: float = 0.1) -> DataFrame:
    """Units a week for products that sell now and then (Croston's method).

    The size of a sale week and the gap between sale weeks are smoothed apart; the
    forecast is their ratio. A product has at most one row per week when its
    weeks are put in order.
    """
    weekly = _sold(t).where("Quantity > 0").groupBy("Product_ID", F.trunc("Day", "week").alias("week")).agg(F.sum("Quantity").alias("units"))
    step = f"""
        named_struct(
          'size', if(s.last is null, double(w.units), s.size + {alpha}D * (w.units - s.size)),
          'gap', if(s.last is null or s.gap is null, datediff(w.week, s.last) / 7D,
                    s.gap + {alpha}D * (datediff(w.week, s.last) / 7D - s.gap)),
          'last', w.week)"""
    start = "named_struct('size', double(null), 'gap', double(null), 'last', date(null))"
    products = weekly.groupBy("Product_ID").agg(F.sort_array(F.collect_list(F.struct("week", "units"))).alias("weeks"))
    smoothed = products.withColumn("end", F.expr(f"aggregate(weeks, {start}, (s, w) -> {step})"))
    return smoothed.select(
        "Product_ID", F.size("weeks").cast("bigint").alias("Sale_Weeks"), F.col("end.size").alias("Size"),
        F.col("end.gap").alias("Gap"), (F.col("end.size") / F.col("end.gap")).alias("Weekly_Forecast"),
    )


def best_cuts(units: np.ndarray, penalty: float) -> np.ndarray:
    """For each row of monthly units, true at every month that starts a new run.

    A run of m months with u units costs -2 * u * ln(u / m), every run after the
    first the penalty. The cheapest cut is found from the last month backwards, for
    all rows at once. Of equally cheap cuts, the one with fewer runs is taken, then
    the one whose first runs end earlier.
    """
    n, months = units.shape
    total = np.hstack([np.zeros((n, 1)), np.cumsum(units, axis=1, dtype=float)])
    cost, runs, end = np.zeros((n, months + 1)), np.zeros((n, months + 1), int), np.zeros((n, months), int)
    for i in range(months - 1, -1, -1):
        cost[:, i] = np.inf
        for e in range(i + 1, months + 1):
            u = total[:, e] - total[:, i]
            own = -2 * u * np.log(np.where(u > 0, u, 1) / (e - i)) + cost[:, e] + penalty * (e < months)
            near = 1e-9 * np.maximum(1, np.abs(own))  # sums that differ by rounding only are equal
            better = (own < cost[:, i] - near) | ((own <= cost[:, i] + near) & (runs[:, e] + 1 < runs[:, i]))
            cost[better, i], runs[better, i], end[better, i] = own[better], runs[better, e] + 1, e
    starts, at = np.zeros((n, months + 1), bool), np.zeros(n, int)
    while (at < months).any():
        open_rows = np.flatnonzero(at < months)
        starts[open_rows, at[open_rows]] = True
        at[open_rows] = end[open_rows, at[open_rows]]
    return starts[:, :-1]


def demand_change_points(t: Mapping[str, DataFrame], first: str = "2023-01", last: str = "2024-12", penalty: float = 15.0) -> DataFrame:
    """Each product's monthly sales cut into runs of months where their level changes.

    Sales shrink to one row per product and month, then to one array per product;
    Python sees only these arrays.
    """
    start = date_literal(f"{first}-01")
    (y0, m0), (y1, m1) = (map(int, day.split("-")) for day in (first, last))
    months = 12 * (y1 - y0) + m1 - m0 + 1
    month = (F.year("Day") - y0) * 12 + F.month("Day") - m0
    sold = _sold(t).where("Quantity > 0").groupBy("Product_ID", month.alias("month")).agg(F.sum("Quantity").alias("units")).where(
        f"month between 0 and {months - 1}"
    )
    products = sold.groupBy("Product_ID").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold")).select(
        "Product_ID", F.expr(f"transform(sequence(0, {months - 1}), i -> coalesce(sold[i], 0L))").alias("units")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("units").flatten().to_numpy().reshape(-1, months)
            row, begin = np.nonzero(best_cuts(units, penalty))
            end = np.where(np.append(row[1:] == row[:-1], False), np.append(begin[1:], 0), months)
            so_far = np.hstack([np.zeros((len(units), 1), np.int64), np.cumsum(units, axis=1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("Product_ID").take(pa.array(row)), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array(so_far[row, end] - so_far[row, begin])],
                ["Product_ID", "begin", "end", "Units"],
            )

    return products.mapInArrow(cut, "Product_ID bigint, begin int, end int, Units bigint").select(
        "Product_ID", F.add_months(start, F.col("begin")).alias("From_Month"), F.add_months(start, F.col("end") - 1).alias("To_Month"),
        "Units", (F.col("Units") / (F.col("end") - F.col("begin"))).alias("Level"),
    )


def replay(units: np.ndarray, low: int, refill: int, lead_days: int) -> tuple[np.ndarray, ...]:
    """Run a reorder rule over rows of daily demand, all rows at once: units lost,
    orders placed, days that end without stock and mean stock at the end of the day.

    Each row starts with ``refill`` units. Orders arrive first, then stock meets the
    demand, then stock and units on order are filled up to ``refill`` if below ``low``.
    """
    n, days = units.shape
    stock, coming = np.full(n, refill), np.zeros(n, np.int64)
    arriving = np.zeros((lead_days, n), np.int64)  # a place for each day until an order comes in
    lost, orders, empty, held = (np.zeros(n, np.int64) for _ in range(4))
    for day in range(days):
        arrived = arriving[day % lead_days]
        stock, coming = stock + arrived, coming - arrived
        met = np.minimum(stock, units[:, day])
        stock, lost = stock - met, lost + units[:, day] - met
        ordered = np.where(stock + coming < low, refill - stock - coming, 0)
        arriving[day % lead_days] = ordered
        coming, orders = coming + ordered, orders + (ordered > 0)
        empty, held = empty + (stock == 0), held + stock
    return lost, orders, empty, held / days


def reorder_rule_backtest(t: Mapping[str, DataFrame], low: int = 10, refill: int = 20, lead_days: int = 14,
                          first: str = "2023-01-01", last: str = "2024-12-31") -> DataFrame:
    """What each product would have lost had it been reordered by one rule.

    Sales shrink to one row per product and day, then to one list per product, as
    long as the period at most. ``lead_days`` is one or more and ``low`` no higher
    than ``refill``. Products without demand in the period have no row.
    """
    if lead_days < 1 or low > refill:
        raise ValueError("lead_days must be positive and low no higher than refill")
    start, days = date_literal(first), (as_date(last) - as_date(first)).days + 1
    daily = _sold(t).where(F.col("Quantity") > 0).where(F.col("Day").between(start, date_literal(last))).groupBy(
        "Product_ID", F.date_diff("Day", start).alias("day")
    ).agg(F.sum("Quantity").alias("units"))
    products = daily.groupBy("Product_ID").agg(F.collect_list("day").alias("days"), F.collect_list("units").alias("units"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.zeros((batch.num_rows, days), np.int64)
            row = np.repeat(np.arange(batch.num_rows), batch.column("days").value_lengths().to_numpy())
            units[row, batch.column("days").flatten().to_numpy()] = batch.column("units").flatten().to_numpy()
            results = (units.sum(axis=1), *replay(units, low, refill, lead_days))
            yield pa.RecordBatch.from_arrays([batch.column("Product_ID"), *map(pa.array, results)], names)

    names = ["Product_ID", "Demand", "Lost_Units", "Orders", "Empty_Days", "Average_Stock"]
    return products.mapInArrow(run, ", ".join(f"{n} {'double' if n == 'Average_Stock' else 'bigint'}" for n in names))
