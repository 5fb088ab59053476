"""Inventory planning: how much sells, when to reorder and how much to order.

Sell-through per product and month, reorder points with safety stock,
economic order quantities, XYZ classes by demand variation and the spread of
supplier lead times. Demand is counted from the transaction log's distinct
'sold' transactions (one unit each: the log carries no quantity).

For scale, demand is always counted per (product, period) with map-side
combining first, and deviations come from a count and a sum of squares per
product, so periods without sales never materialise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import as_date, as_datetime, line_value, ntz_literal, not_cancelled
from stockroom.operators.dashboard import ON_HAND_SQL, on_hand
from stockroom.operators.procurement import (
    BACKLOG_SQL,
    last_purchase,
    lead_days,
    open_order_backlog,
    received_orders,
)
from stockroom.operators.reports import LOW_STOCK, availability
from stockroom.schema import ORDER_RECEIVED


def _sold_transactions(t: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct 'sold' transactions with a product: ID, OccurredAt, Product_ID.

    The log repeats whole rows, so distinct rows are distinct sales; the log
    carries no quantity, so each sale counts as one unit.
    """
    return (
        t["activity_log"]
        .where((F.col("Kind") == F.lit("sold")) & F.col("Product_ID").isNotNull())
        .select("ID", "OccurredAt", "Product_ID")
        .distinct()
    )


def sell_through_rate(t: Mapping[str, DataFrame]) -> DataFrame:
    """Units received against units sold, per product and month.

    Received_Units sums the lines of orders with status 'Received' by the
    month of their ArrivalDate; Sold counts the product's distinct 'sold'
    transactions in the month. Sell_Through_Pct is 100 × Sold /
    Received_Units, NULL when nothing (or no positive quantity) arrived.
    Above 100 the month sold from older stock; well below 100 the buying ran
    ahead of demand. A row exists for every product and month with a
    receipt or a sale.

    Both sides are summed per (product, month) before the full outer join,
    so the best seller meets the other side as one row per month.
    """
    po = t["purchase_order"].where(
        (F.col("Status") == F.lit(ORDER_RECEIVED)) & F.col("ArrivalDate").isNotNull()
    ).select(F.col("ID").alias("o_id"), F.trunc(F.col("ArrivalDate"), "month").alias("r_month"))
    li = t["purchase_order_item"]
    received = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .groupBy(F.col("Product_ID").alias("r_product"), "r_month")
        .agg(F.sum("QuantityOrdered").alias("units"))
    )
    sold = (
        _sold_transactions(t)
        .groupBy(
            F.col("Product_ID").alias("s_product"),
            F.trunc(F.col("OccurredAt").cast("date"), "month").alias("s_month"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = received.join(
        sold, (received.r_product == sold.s_product) & (received.r_month == sold.s_month), "full"
    )
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce(F.col("r_product"), F.col("s_product")).alias("Product_ID"),
        F.coalesce(F.col("r_month"), F.col("s_month")).alias("Month"),
        units.alias("Received_Units"),
        n.alias("Sold"),
        F.when(units > 0, F.lit(100.0) * n.cast("double") / units.cast("double")).alias("Sell_Through_Pct"),
    )


SELL_THROUGH_RATE_SQL = """
WITH r AS (
  SELECT i.Product_ID, CAST(date_trunc('month', o.ArrivalDate) AS DATE) AS Month, SUM(i.QuantityOrdered) AS units
  FROM purchase_order_item i JOIN purchase_order o ON o.ID = i.PurchaseOrder_ID
  WHERE o.Status = 'Received' AND o.ArrivalDate IS NOT NULL
  GROUP BY 1, 2),
s AS (
  SELECT Product_ID, CAST(date_trunc('month', OccurredAt) AS DATE) AS Month, COUNT(*) AS n
  FROM (SELECT DISTINCT ID, OccurredAt, Product_ID FROM activity_log WHERE Kind = 'sold' AND Product_ID IS NOT NULL)
  GROUP BY 1, 2)
SELECT COALESCE(r.Product_ID, s.Product_ID) AS Product_ID, COALESCE(r.Month, s.Month) AS Month,
       CAST(COALESCE(r.units, 0) AS BIGINT) AS Received_Units, CAST(COALESCE(s.n, 0) AS BIGINT) AS Sold,
       CASE WHEN COALESCE(r.units, 0) > 0 THEN 100.0 * CAST(COALESCE(s.n, 0) AS DOUBLE) / CAST(r.units AS DOUBLE) END
         AS Sell_Through_Pct
FROM r FULL JOIN s ON r.Product_ID = s.Product_ID AND r.Month = s.Month
"""


def reorder_points(
    t: Mapping[str, DataFrame], as_of: dt.datetime | str, window_days: int = 90, service_level: float = 0.95
) -> DataFrame:
    """Reorder point per product from its sales rate and its supplier's lead time.

    Demand is the product's distinct 'sold' transactions per day over the
    ``window_days`` days before ``as_of`` (as_of - window <= OccurredAt <
    as_of), days without a sale counted as zero: Daily_Mean and Daily_Std
    (population deviation over all days of the window). The supplier is
    the one of the product's latest purchase (:func:`last_purchase`);
    Lead_Days is that supplier's average delivery time over received orders
    whose arrival is not before the order date, or the same average over
    all suppliers when the product or supplier has no such history.

    Safety_Stock = z × Daily_Std × √Lead_Days with z the standard normal
    quantile of ``service_level``; Reorder_Point = ⌈Daily_Mean × Lead_Days +
    Safety_Stock⌉. Projected is on-hand plus open orders, and Reorder_Now
    marks products with demand whose projected stock is at or below the
    reorder point. One row per product.

    Sales are counted per (product, day), then per product as a count and
    a sum of squares, so zero days never materialise and the best seller is
    combined map side; lead times are one row per supplier.
    """
    from statistics import NormalDist

    at = as_datetime(as_of)
    start, end = ntz_literal(at - dt.timedelta(days=window_days)), ntz_literal(at)
    per_day = (
        _sold_transactions(t)
        .where((F.col("OccurredAt") >= start) & (F.col("OccurredAt") < end))
        .groupBy("Product_ID", F.col("OccurredAt").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    demand = per_day.groupBy(F.col("Product_ID").alias("d_product")).agg(
        F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("q")
    )
    delivered = received_orders(t["purchase_order"]).select("Supplier_ID", lead_days().alias("d")).where(F.col("d") >= 0)
    lead = delivered.groupBy(F.col("Supplier_ID").alias("l_supplier")).agg(F.avg("d").alias("supplier_lead"))
    # One number for the whole shop, read once on the driver.
    overall = delivered.agg(F.avg("d")).first()[0]
    z = NormalDist().inv_cdf(service_level)

    backlog = open_order_backlog(t)
    j = (
        backlog.join(last_purchase(t), "Product_ID", "left")
        .join(lead, F.col("Last_Supplier_ID") == F.col("l_supplier"), "left")
        .join(demand, F.col("Product_ID") == F.col("d_product"), "left")
    )
    days = F.lit(float(window_days))
    mean = F.coalesce(F.col("s"), F.lit(0)).cast("double") / days
    var = F.coalesce(F.col("q"), F.lit(0)).cast("double") / days - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    lead_time = F.coalesce(F.col("supplier_lead"), F.lit(overall).cast("double"))
    stats = j.select(
        "Product_ID", F.col("Last_Supplier_ID").alias("Supplier_ID"), lead_time.alias("Lead_Days"),
        mean.alias("Daily_Mean"), std.alias("Daily_Std"), "Projected",
    )
    safety = F.lit(z) * F.col("Daily_Std") * F.sqrt(F.col("Lead_Days"))
    point = F.ceil(F.col("Daily_Mean") * F.col("Lead_Days") + safety).cast("bigint")
    sized = stats.select("*", safety.alias("Safety_Stock"), point.alias("Reorder_Point"))
    return sized.select(
        "Product_ID", "Supplier_ID", "Lead_Days", "Daily_Mean", "Daily_Std", "Safety_Stock", "Reorder_Point",
        "Projected",
        ((F.col("Daily_Mean") > 0) & (F.col("Projected") <= F.col("Reorder_Point"))).alias("Reorder_Now"),
    )


REORDER_POINTS_SQL = BACKLOG_SQL + """,
lines AS (
  SELECT i.Product_ID, o.Supplier_ID,
         row_number() OVER (PARTITION BY i.Product_ID ORDER BY o.OrderDate DESC, i.ID DESC) AS rn
  FROM purchase_order_item i JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' AND o.OrderDate IS NOT NULL),
delivered AS (
  SELECT Supplier_ID, ArrivalDate - CAST(OrderDate AS DATE) AS d FROM purchase_order
  WHERE Status = 'Received' AND OrderDate IS NOT NULL AND ArrivalDate IS NOT NULL
    AND ArrivalDate - CAST(OrderDate AS DATE) >= 0),
lead AS (SELECT Supplier_ID, AVG(d) AS supplier_lead FROM delivered GROUP BY 1),
per_day AS (
  SELECT Product_ID, CAST(OccurredAt AS DATE) AS day, COUNT(*) AS c
  FROM (SELECT DISTINCT ID, OccurredAt, Product_ID FROM activity_log WHERE Kind = 'sold' AND Product_ID IS NOT NULL)
  WHERE OccurredAt >= TIMESTAMP '2024-10-02 00:00:00' AND OccurredAt < TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY 1, 2),
demand AS (SELECT Product_ID, SUM(c) AS s, SUM(c * c) AS q FROM per_day GROUP BY 1),
stats AS (
  SELECT b.Product_ID, l.Supplier_ID,
         COALESCE(ld.supplier_lead, (SELECT AVG(d) FROM delivered)) AS Lead_Days,
         CAST(COALESCE(dm.s, 0) AS DOUBLE) / 90.0 AS Daily_Mean,
         sqrt(GREATEST(CAST(COALESCE(dm.q, 0) AS DOUBLE) / 90.0
                       - (CAST(COALESCE(dm.s, 0) AS DOUBLE) / 90.0) * (CAST(COALESCE(dm.s, 0) AS DOUBLE) / 90.0), 0.0))
           AS Daily_Std,
         b.Projected
  FROM backlog b
  LEFT JOIN lines l ON l.Product_ID = b.Product_ID AND l.rn = 1
  LEFT JOIN lead ld ON ld.Supplier_ID = l.Supplier_ID
  LEFT JOIN demand dm ON dm.Product_ID = b.Product_ID),
sized AS (
  SELECT *, 1.6448536269514715::DOUBLE * Daily_Std * sqrt(Lead_Days) AS Safety_Stock,
         CAST(ceil(Daily_Mean * Lead_Days + 1.6448536269514715::DOUBLE * Daily_Std * sqrt(Lead_Days)) AS BIGINT)
           AS Reorder_Point
  FROM stats)
SELECT Product_ID, Supplier_ID, Lead_Days, Daily_Mean, Daily_Std, Safety_Stock, Reorder_Point, Projected,
       Daily_Mean > 0 AND Projected <= Reorder_Point AS Reorder_Now
FROM sized
"""


def order_quantities(
    t: Mapping[str, DataFrame], as_of: dt.datetime | str, days: int = 365,
    order_cost: float = 500.0, holding_rate: float = 0.25,
) -> DataFrame:
    """Economic order quantity per product.

    Annual_Demand is the product's distinct 'sold' transactions in the
    ``days`` days before ``as_of``, scaled to a year. Unit_Cost is the
    unit-weighted average paid over the same days (orders not cancelled,
    lines with positive quantity and cost), else the positive list price
    (Unit_Cost_Source 'paid', 'list' or NULL). With ``order_cost`` per order
    and a yearly holding cost of ``holding_rate`` × Unit_Cost per unit,
    EOQ = √(2 × Annual_Demand × order_cost / holding cost), Order_Quantity
    its ceiling, Orders_Per_Year = Annual_Demand / EOQ and Annual_Cost the
    ordering plus holding cost at EOQ. EOQ is NULL without demand or cost.
    One row per product; with :func:`reorder_points` this gives each
    product when to order and how much.

    Sales and purchases are each summed per product with map-side combining
    before they meet the catalog.
    """
    at = as_datetime(as_of)
    start, end = ntz_literal(at - dt.timedelta(days=days)), ntz_literal(at)
    sold = (
        _sold_transactions(t).where((F.col("OccurredAt") >= start) & (F.col("OccurredAt") < end))
        .groupBy(F.col("Product_ID").alias("s_product")).agg(F.count(F.lit(1)).alias("n"))
    )
    po = t["purchase_order"].where(
        not_cancelled() & (F.col("OrderDate") >= start) & (F.col("OrderDate") < end)
    ).select(F.col("ID").alias("o_id"))
    li = t["purchase_order_item"].where((F.col("QuantityOrdered") > 0) & (F.col("UnitCost") > 0))
    paid = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "left_semi")
        .groupBy(F.col("Product_ID").alias("c_product"))
        .agg(F.sum("QuantityOrdered").alias("units"), F.sum(line_value()).alias("spent"))
    )
    catalog = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("Product_ID"), "Price")
    j = (
        catalog.join(sold, catalog.Product_ID == sold.s_product, "left")
        .join(paid, catalog.Product_ID == paid.c_product, "left")
    )
    demand = F.coalesce(F.col("n"), F.lit(0)).cast("double") * F.lit(365.0 / days)
    paid_cost = F.col("spent").cast("double") / F.col("units").cast("double")
    cost = F.when(F.col("units").isNotNull(), paid_cost).when(F.col("Price") > 0, F.col("Price").cast("double"))
    source = F.when(F.col("units").isNotNull(), F.lit("paid")).when(F.col("Price") > 0, F.lit("list"))
    base = j.select("Product_ID", demand.alias("Annual_Demand"), cost.alias("Unit_Cost"),
                    source.alias("Unit_Cost_Source"))
    holding = F.lit(holding_rate) * F.col("Unit_Cost")
    eoq = F.when(
        (F.col("Annual_Demand") > 0) & (holding > 0),
        F.sqrt(F.lit(2.0) * F.col("Annual_Demand") * F.lit(float(order_cost)) / holding),
    )
    sized = base.select("*", eoq.alias("EOQ"))
    return sized.select(
        "*",
        F.ceil("EOQ").cast("bigint").alias("Order_Quantity"),
        (F.col("Annual_Demand") / F.col("EOQ")).alias("Orders_Per_Year"),
        (F.col("Annual_Demand") / F.col("EOQ") * F.lit(float(order_cost))
         + F.col("EOQ") / F.lit(2.0) * holding).alias("Annual_Cost"),
    )


ORDER_QUANTITIES_SQL = """
WITH s AS (
  SELECT Product_ID, COUNT(*) AS n
  FROM (SELECT DISTINCT ID, OccurredAt, Product_ID FROM activity_log WHERE Kind = 'sold' AND Product_ID IS NOT NULL)
  WHERE OccurredAt >= TIMESTAMP '2024-01-01 00:00:00' AND OccurredAt < TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY 1),
c AS (
  SELECT Product_ID, SUM(QuantityOrdered) AS units, SUM(QuantityOrdered * UnitCost) AS spent
  FROM purchase_order_item
  WHERE QuantityOrdered > 0 AND UnitCost > 0 AND PurchaseOrder_ID IN (
    SELECT ID FROM purchase_order WHERE Status IS DISTINCT FROM 'Cancelled'
      AND OrderDate >= TIMESTAMP '2024-01-01 00:00:00' AND OrderDate < TIMESTAMP '2024-12-31 00:00:00')
  GROUP BY 1),
b AS (
  SELECT p.ID AS Product_ID, CAST(COALESCE(s.n, 0) AS DOUBLE) * 1.0::DOUBLE AS Annual_Demand,
         CASE WHEN c.units IS NOT NULL THEN CAST(c.spent AS DOUBLE) / CAST(c.units AS DOUBLE)
              WHEN p.Price > 0 THEN CAST(p.Price AS DOUBLE) END AS Unit_Cost,
         CASE WHEN c.units IS NOT NULL THEN 'paid' WHEN p.Price > 0 THEN 'list' END AS Unit_Cost_Source
  FROM (SELECT DISTINCT ON (ID) * FROM product) p
  LEFT JOIN s ON s.Product_ID = p.ID LEFT JOIN c ON c.Product_ID = p.ID),
e AS (
  SELECT *, CASE WHEN Annual_Demand > 0 AND 0.25::DOUBLE * Unit_Cost > 0
                 THEN sqrt(2.0::DOUBLE * Annual_Demand * 500.0::DOUBLE / (0.25::DOUBLE * Unit_Cost)) END AS EOQ
  FROM b)
SELECT *, CAST(ceil(EOQ) AS BIGINT) AS Order_Quantity, Annual_Demand / EOQ AS Orders_Per_Year,
       Annual_Demand / EOQ * 500.0::DOUBLE + EOQ / 2.0::DOUBLE * (0.25::DOUBLE * Unit_Cost) AS Annual_Cost
FROM e
"""


def xyz_classification(t: Mapping[str, DataFrame], as_of: dt.date | str, months: int = 12,
                       x_cv: float = 0.5, y_cv: float = 1.0) -> DataFrame:
    """XYZ analysis of the catalog by how steady monthly demand is.

    Demand is the product's distinct 'sold' transactions per calendar month
    over the ``months`` whole months before the month of ``as_of``, months
    without a sale counted as zero. Monthly_Mean and Monthly_Std (population
    deviation) give CV = Monthly_Std / Monthly_Mean; Class is X when CV <=
    ``x_cv`` (steady), Y when CV <= ``y_cv``, else Z (erratic), and NULL for
    products without sales. Read beside the ABC classes: AX products suit
    tight automatic reordering, CZ products order-on-demand.

    Sales are counted per (product, month) with map-side combining, then
    reduced to a count and a sum of squares per product, so zero months
    never materialise and the best seller is one row per task and month.
    """
    end = as_date(as_of).replace(day=1)
    back = end.year * 12 + end.month - 1 - months
    start = dt.date(back // 12, back % 12 + 1, 1)
    # Bounds on OccurredAt itself, so the filter reaches the Parquet scan.
    per_month = (
        _sold_transactions(t)
        .where((F.col("OccurredAt") >= ntz_literal(start)) & (F.col("OccurredAt") < ntz_literal(end)))
        .groupBy("Product_ID", F.trunc(F.col("OccurredAt").cast("date"), "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    demand = per_month.groupBy(F.col("Product_ID").alias("d_product")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("q")
    )
    catalog = t["product"].select(F.col("ID").alias("Product_ID")).distinct()
    j = catalog.join(demand, catalog.Product_ID == demand.d_product, "left")
    n = F.lit(float(months))
    mean = F.coalesce(F.col("s"), F.lit(0)).cast("double") / n
    var = F.coalesce(F.col("q"), F.lit(0)).cast("double") / n - mean * mean
    stats = j.select(
        "Product_ID", F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("Months_With_Sales"),
        mean.alias("Monthly_Mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("Monthly_Std"),
    )
    cv = F.when(F.col("Monthly_Mean") > 0, F.col("Monthly_Std") / F.col("Monthly_Mean"))
    with_cv = stats.select("*", cv.alias("CV"))
    cls = (
        F.when(F.col("CV") <= F.lit(x_cv), F.lit("X"))
        .when(F.col("CV") <= F.lit(y_cv), F.lit("Y"))
        .when(F.col("CV").isNotNull(), F.lit("Z"))
    )
    return with_cv.select("*", cls.alias("Class"))


XYZ_CLASSIFICATION_SQL = """
WITH pm AS (
  SELECT Product_ID, CAST(date_trunc('month', OccurredAt) AS DATE) AS m, COUNT(*) AS c
  FROM (SELECT DISTINCT ID, OccurredAt, Product_ID FROM activity_log WHERE Kind = 'sold' AND Product_ID IS NOT NULL)
  WHERE CAST(date_trunc('month', OccurredAt) AS DATE) >= DATE '2024-01-01'
    AND CAST(date_trunc('month', OccurredAt) AS DATE) < DATE '2025-01-01'
  GROUP BY 1, 2),
d AS (SELECT Product_ID, COUNT(*) AS k, SUM(c) AS s, SUM(c * c) AS q FROM pm GROUP BY 1),
st AS (
  SELECT p.ID AS Product_ID, CAST(COALESCE(d.k, 0) AS BIGINT) AS Months_With_Sales,
         CAST(COALESCE(d.s, 0) AS DOUBLE) / 12.0 AS Monthly_Mean,
         sqrt(GREATEST(CAST(COALESCE(d.q, 0) AS DOUBLE) / 12.0
                       - (CAST(COALESCE(d.s, 0) AS DOUBLE) / 12.0) * (CAST(COALESCE(d.s, 0) AS DOUBLE) / 12.0), 0.0))
           AS Monthly_Std
  FROM (SELECT DISTINCT ID FROM product) p LEFT JOIN d ON d.Product_ID = p.ID),
c AS (SELECT *, CASE WHEN Monthly_Mean > 0 THEN Monthly_Std / Monthly_Mean END AS CV FROM st)
SELECT *, CASE WHEN CV <= 0.5 THEN 'X' WHEN CV <= 1.0 THEN 'Y' WHEN CV IS NOT NULL THEN 'Z' END AS Class
FROM c
"""


def lead_time_distribution(t: Mapping[str, DataFrame]) -> DataFrame:
    """Spread of delivery lead times per supplier.

    Over received orders with both dates whose arrival is not before the
    order date: Orders, Mean_Days, Std_Days (population deviation) and the
    exact nearest-rank percentiles P50_Days and P90_Days (the smallest lead
    time that at least half, or nine in ten, of the supplier's orders do not
    exceed), and Max_Days. Planners size safety stock on the upper
    percentiles, not on the mean.

    Orders are counted per (supplier, lead days) with map-side combining;
    the percentile window runs over a supplier's distinct lead times, not
    over its orders, so a supplier with a third of all orders costs no more
    than any other.
    """
    d = received_orders(t["purchase_order"]).select("Supplier_ID", lead_days().alias("d")).where(F.col("d") >= 0)
    counts = d.groupBy("Supplier_ID", "d").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("Supplier_ID").orderBy("d")
    totals = Window.partitionBy("Supplier_ID")
    ranked = counts.select(
        "Supplier_ID", "d", "c",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(totals).alias("n"),
    )

    def rank_at(pct: int) -> Column:
        # Nearest rank ceil(pct/100 × n) in integer arithmetic.
        return F.expr(f"(n * {pct} + 99) div 100")

    return ranked.groupBy("Supplier_ID").agg(
        F.sum("c").cast("bigint").alias("Orders"),
        (F.sum(F.col("c") * F.col("d")).cast("double") / F.sum("c").cast("double")).alias("Mean_Days"),
        F.sqrt(F.greatest(
            F.sum(F.col("c") * F.col("d") * F.col("d")).cast("double") / F.sum("c").cast("double")
            - F.pow(F.sum(F.col("c") * F.col("d")).cast("double") / F.sum("c").cast("double"), 2),
            F.lit(0.0),
        )).alias("Std_Days"),
        F.min(F.when(F.col("cum") >= rank_at(50), F.col("d"))).cast("int").alias("P50_Days"),
        F.min(F.when(F.col("cum") >= rank_at(90), F.col("d"))).cast("int").alias("P90_Days"),
        F.max("d").cast("int").alias("Max_Days"),
    )


LEAD_TIME_DISTRIBUTION_SQL = """
WITH d AS (
  SELECT Supplier_ID, ArrivalDate - CAST(OrderDate AS DATE) AS d FROM purchase_order
  WHERE Status = 'Received' AND OrderDate IS NOT NULL AND ArrivalDate IS NOT NULL
    AND ArrivalDate - CAST(OrderDate AS DATE) >= 0),
c AS (SELECT Supplier_ID, d, COUNT(*) AS c FROM d GROUP BY 1, 2),
r AS (
  SELECT *, SUM(c) OVER (PARTITION BY Supplier_ID ORDER BY d ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(c) OVER (PARTITION BY Supplier_ID) AS n
  FROM c)
SELECT Supplier_ID, CAST(SUM(c) AS BIGINT) AS Orders,
       CAST(SUM(c * d) AS DOUBLE) / CAST(SUM(c) AS DOUBLE) AS Mean_Days,
       sqrt(GREATEST(CAST(SUM(c * d * d) AS DOUBLE) / CAST(SUM(c) AS DOUBLE)
                     - pow(CAST(SUM(c * d) AS DOUBLE) / CAST(SUM(c) AS DOUBLE), 2), 0.0)) AS Std_Days,
       CAST(MIN(d) FILTER (WHERE cum >= (n * 50 + 99) // 100) AS INTEGER) AS P50_Days,
       CAST(MIN(d) FILTER (WHERE cum >= (n * 90 + 99) // 100) AS INTEGER) AS P90_Days,
       CAST(MAX(d) AS INTEGER) AS Max_Days
FROM r GROUP BY 1
"""


def category_inventory_health(t: Mapping[str, DataFrame], as_of: dt.datetime | str, low: int = LOW_STOCK,
                              dead_days: int = 180) -> DataFrame:
    """One line of stock health per category, for category managers.

    Per category of the catalog: Products; Out_Of_Stock and Low_Stock, the
    products in the warehouse report's availability bands on their on-hand
    (0 is out of stock, below ``low`` is low); On_Hand and Stock_Value (at
    list price, exact); Dead_Stock and Dead_Stock_Value, the products holding
    stock with no 'sold' transaction in the ``dead_days`` days before
    ``as_of`` (or never sold), and the value they tie up. Category is the
    category's name, NULL for a category ID missing from the category table.

    On-hand and the latest sale are each one grouped row per product, so a
    best seller is combined map side; the per-category step sums product
    rows with partial aggregation.
    """
    at = as_datetime(as_of)
    at_lit = ntz_literal(at)
    last_sale = (
        t["activity_log"].where((F.col("Kind") == F.lit("sold")) & (F.col("OccurredAt") <= at_lit))
        .groupBy(F.col("Product_ID").alias("s_product"))
        .agg(F.max("OccurredAt").alias("last_sold"))
    )
    price = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("p_id"), "Price")
    stock = on_hand(t)
    j = (
        stock.join(price, stock.Product_ID == price.p_id, "inner")
        .join(last_sale, stock.Product_ID == last_sale.s_product, "left")
    )
    cutoff = ntz_literal(at - dt.timedelta(days=dead_days))
    value = F.col("On_Hand").cast("decimal(20,0)") * F.col("Price")
    dead = (F.col("On_Hand") > 0) & (F.col("last_sold").isNull() | (F.col("last_sold") < cutoff))
    band = availability("On_Hand", low)
    per_cat = j.groupBy("Category_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Products"),
        F.count_if(band == F.lit("Out of Stock")).cast("bigint").alias("Out_Of_Stock"),
        F.count_if(band == F.lit("Low Stock")).cast("bigint").alias("Low_Stock"),
        F.sum("On_Hand").cast("bigint").alias("On_Hand"),
        F.sum(value).cast("decimal(38,2)").alias("Stock_Value"),
        F.count_if(dead).cast("bigint").alias("Dead_Stock"),
        F.coalesce(F.sum(F.when(dead, value)), F.lit(0)).cast("decimal(38,2)").alias("Dead_Stock_Value"),
    )
    c = t["category"].dropDuplicates(["ID"]).select(F.col("ID").alias("c_id"), F.col("Name").alias("Category"))
    return per_cat.join(c, per_cat.Category_ID == c.c_id, "left").select(
        "Category_ID", "Category", "Products", "Out_Of_Stock", "Low_Stock", "On_Hand", "Stock_Value",
        "Dead_Stock", "Dead_Stock_Value",
    )


CATEGORY_INVENTORY_HEALTH_SQL = ON_HAND_SQL + """,
s AS (
  SELECT Product_ID, MAX(OccurredAt) AS last_sold FROM activity_log
  WHERE Kind = 'sold' AND OccurredAt <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1),
x AS (
  SELECT o.Category_ID, o.On_Hand, CAST(o.On_Hand AS DECIMAL(20,0)) * p.Price AS value,
         CASE WHEN o.On_Hand = 0 THEN 'Out of Stock' WHEN o.On_Hand < 10 THEN 'Low Stock' ELSE 'In Stock' END AS band,
         o.On_Hand > 0 AND (s.last_sold IS NULL OR s.last_sold < TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY) AS dead
  FROM onhand o JOIN (SELECT DISTINCT ON (ID) * FROM product) p ON p.ID = o.Product_ID
  LEFT JOIN s ON s.Product_ID = o.Product_ID),
g AS (
  SELECT Category_ID, CAST(COUNT(*) AS BIGINT) AS Products,
         CAST(COUNT(*) FILTER (WHERE band = 'Out of Stock') AS BIGINT) AS Out_Of_Stock,
         CAST(COUNT(*) FILTER (WHERE band = 'Low Stock') AS BIGINT) AS Low_Stock,
         CAST(SUM(On_Hand) AS BIGINT) AS On_Hand, CAST(SUM(value) AS DECIMAL(38,2)) AS Stock_Value,
         CAST(COUNT(*) FILTER (WHERE dead) AS BIGINT) AS Dead_Stock,
         CAST(COALESCE(SUM(value) FILTER (WHERE dead), 0) AS DECIMAL(38,2)) AS Dead_Stock_Value
  FROM x GROUP BY 1)
SELECT g.Category_ID, c.Name AS Category, g.Products, g.Out_Of_Stock, g.Low_Stock, g.On_Hand, g.Stock_Value,
       g.Dead_Stock, g.Dead_Stock_Value
FROM g LEFT JOIN (SELECT DISTINCT ON (ID) * FROM category) c ON c.ID = g.Category_ID
"""


def replenishment_plan(
    t: Mapping[str, DataFrame], as_of: dt.datetime | str, window_days: int = 90, service_level: float = 0.95,
    demand_days: int = 365, order_cost: float = 500.0, holding_rate: float = 0.25,
) -> DataFrame:
    """What to order today: products at or below their reorder point.

    Joins :func:`reorder_points` and :func:`order_quantities` (one row per
    product each) and keeps the products whose Reorder_Now is true.
    Quantity is the larger of the economic order quantity (0 when it cannot
    be computed) and the shortfall Reorder_Point - Projected, so one order
    lifts stock back to the reorder point; rows with nothing to order are
    dropped. Supplier_ID is the supplier of the latest purchase, Unit_Cost
    the cost used for the order quantity and Order_Value = Quantity ×
    Unit_Cost (NULL when no cost is known).
    """
    rp = reorder_points(t, as_of, window_days, service_level).where("Reorder_Now")
    oq = order_quantities(t, as_of, demand_days, order_cost, holding_rate).select(
        F.col("Product_ID").alias("q_product"), "Order_Quantity", "Unit_Cost"
    )
    j = rp.join(oq, rp.Product_ID == oq.q_product, "left")
    quantity = F.greatest(
        F.coalesce(F.col("Order_Quantity"), F.lit(0).cast("bigint")), F.col("Reorder_Point") - F.col("Projected")
    )
    planned = j.select(
        "Product_ID", "Supplier_ID", "Projected", "Reorder_Point", "Order_Quantity", quantity.alias("Quantity"),
        "Unit_Cost",
    )
    return planned.where(F.col("Quantity") > 0).select(
        "*", (F.col("Quantity").cast("double") * F.col("Unit_Cost")).alias("Order_Value")
    )


REPLENISHMENT_PLAN_SQL = (
    "SELECT rp.Product_ID, rp.Supplier_ID, rp.Projected, rp.Reorder_Point, oq.Order_Quantity,\n"
    "       GREATEST(COALESCE(oq.Order_Quantity, 0), rp.Reorder_Point - rp.Projected) AS Quantity, oq.Unit_Cost,\n"
    "       CAST(GREATEST(COALESCE(oq.Order_Quantity, 0), rp.Reorder_Point - rp.Projected) AS DOUBLE) * oq.Unit_Cost\n"
    "         AS Order_Value\n"
    "FROM (" + REORDER_POINTS_SQL + ") rp\n"
    "LEFT JOIN (" + ORDER_QUANTITIES_SQL + ") oq ON oq.Product_ID = rp.Product_ID\n"
    "WHERE rp.Reorder_Now AND GREATEST(COALESCE(oq.Order_Quantity, 0), rp.Reorder_Point - rp.Projected) > 0\n"
)
