"""Procurement and stock analytics beyond the source's views: stock value,
supplier spend and lead times, cost variance, open-order backlog, reorder
suggestions, stale stock, catalog hygiene and the spend cube.

Patterns used throughout, for scale:

* order lines are aggregated per order or per product *before* they meet the
  order or product tables, so joins see one row per key and a hot product or
  supplier is combined map side;
* "latest line" style picks use ``max`` over a struct instead of ranking
  windows, for the same reason;
* line values are exact decimals (QuantityOrdered × UnitCost).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import as_date, as_datetime, date_literal, line_value, ntz_literal, not_cancelled
from stockroom.functions.sequence import running_sum
from stockroom.functions.stats import exact_median, exact_median_decimal
from stockroom.functions.text import name_key
from stockroom.operators.dashboard import ON_HAND_SQL, on_hand
from stockroom.operators.reports import LOW_STOCK
from stockroom.schema import IN_TRANSIT_STATUSES, OPEN_ORDER_STATUSES, ORDER_CANCELLED, ORDER_RECEIVED

MONEY_SUM = "decimal(38,2)"


def inventory_valuation(t: Mapping[str, DataFrame]) -> DataFrame:
    """Stock on hand and its value at list price, per product category ID."""
    oh = on_hand(t)
    price = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("Product_ID"), "Price")
    per_cat = (
        oh.join(price, "Product_ID", "inner")
        .groupBy("Category_ID")
        .agg(
            F.sum("On_Hand").cast("bigint").alias("On_Hand"),
            F.sum(F.col("On_Hand").cast("decimal(20,0)") * F.col("Price")).cast(MONEY_SUM).alias("Stock_Value"),
        )
    )
    c = t["category"].dropDuplicates(["ID"]).select(F.col("ID").alias("c_id"), F.col("Name").alias("Category"))
    return per_cat.join(c, per_cat.Category_ID == c.c_id, "left").select(
        "Category_ID", "Category", "On_Hand", "Stock_Value"
    )


INVENTORY_VALUATION_SQL = ON_HAND_SQL + """
SELECT o.Category_ID, c.Name AS Category, CAST(SUM(o.On_Hand) AS BIGINT) AS On_Hand,
       CAST(SUM(CAST(o.On_Hand AS DECIMAL(20,0)) * p.Price) AS DECIMAL(38,2)) AS Stock_Value
FROM onhand o JOIN product p ON p.ID = o.Product_ID
LEFT JOIN (SELECT DISTINCT ON (ID) * FROM category) c ON c.ID = o.Category_ID
GROUP BY o.Category_ID, c.Name
"""


def _order_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per order: summed line value, line count and units (one row per order)."""
    return t["purchase_order_item"].groupBy(F.col("PurchaseOrder_ID").alias("o_id")).agg(
        F.sum(line_value()).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
    )


def supplier_monthly_spend(t: Mapping[str, DataFrame]) -> DataFrame:
    """Spend, orders with lines and lines per supplier and month of order,
    cancelled orders left out (a NULL status counts)."""
    per_order = _order_lines(t)
    po = t["purchase_order"].where(not_cancelled()).select(
        F.col("ID").alias("o_id"), "Supplier_ID", F.trunc(F.col("OrderDate").cast("date"), "month").alias("Month")
    )
    return (
        per_order.join(po, "o_id", "inner")
        .groupBy("Supplier_ID", "Month")
        .agg(
            F.sum("spend").cast(MONEY_SUM).alias("Spend"),
            F.count(F.lit(1)).cast("bigint").alias("Orders"),
            F.sum("lines").cast("bigint").alias("Lines"),
        )
    )


SUPPLIER_MONTHLY_SPEND_SQL = """
SELECT o.Supplier_ID, CAST(date_trunc('month', o.OrderDate) AS DATE) AS Month,
       CAST(SUM(i.QuantityOrdered * i.UnitCost) AS DECIMAL(38,2)) AS Spend,
       CAST(COUNT(DISTINCT o.ID) AS BIGINT) AS Orders, CAST(COUNT(*) AS BIGINT) AS Lines
FROM purchase_order_item i JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
WHERE o.Status IS DISTINCT FROM 'Cancelled'
GROUP BY 1, 2
"""


def purchase_cost_variance(t: Mapping[str, DataFrame]) -> DataFrame:
    """Average price paid per product against its list price."""
    per_product = t["purchase_order_item"].groupBy("Product_ID").agg(
        F.sum("QuantityOrdered").cast("bigint").alias("Units"),
        F.sum(line_value()).cast(MONEY_SUM).alias("Paid"),
    )
    p = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("p_id"), F.col("Price").alias("List_Price"))
    j = per_product.join(p, per_product.Product_ID == p.p_id, "inner")
    avg = F.when(F.col("Units") != 0, F.col("Paid").cast("double") / F.col("Units").cast("double"))
    lp = F.col("List_Price").cast("double")
    return j.select(
        "Product_ID", "Units", "Paid", avg.alias("Avg_Unit_Cost"), "List_Price",
        F.when(avg.isNotNull() & (F.col("List_Price") > 0), F.lit(100.0) * (avg - lp) / lp).alias("Variance_Pct"),
    )


PURCHASE_COST_VARIANCE_SQL = """
WITH a AS (
  SELECT Product_ID, CAST(SUM(QuantityOrdered) AS BIGINT) AS Units,
         CAST(SUM(QuantityOrdered * UnitCost) AS DECIMAL(38,2)) AS Paid
  FROM purchase_order_item GROUP BY Product_ID)
SELECT a.Product_ID, a.Units, a.Paid,
       CASE WHEN a.Units <> 0 THEN CAST(a.Paid AS DOUBLE) / a.Units END AS Avg_Unit_Cost,
       p.Price AS List_Price,
       CASE WHEN a.Units <> 0 AND p.Price > 0
            THEN 100.0 * (CAST(a.Paid AS DOUBLE) / a.Units - CAST(p.Price AS DOUBLE)) / CAST(p.Price AS DOUBLE) END AS Variance_Pct
FROM a JOIN product p ON p.ID = a.Product_ID
"""


def lead_days() -> "F.Column":
    return F.datediff(F.col("ArrivalDate"), F.col("OrderDate").cast("date"))


def received_orders(po: DataFrame) -> DataFrame:
    return po.where(
        (F.col("Status") == F.lit(ORDER_RECEIVED)) & F.col("OrderDate").isNotNull() & F.col("ArrivalDate").isNotNull()
    )


def supplier_lead_time(t: Mapping[str, DataFrame]) -> DataFrame:
    """Delivery lead time per supplier over received orders with both dates."""
    r = received_orders(t["purchase_order"]).select("Supplier_ID", lead_days().alias("d"))
    return r.groupBy("Supplier_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Orders"),
        F.avg("d").cast("double").alias("Avg_Days"),
        F.max("d").cast("int").alias("Max_Days"),
        F.count_if(F.col("d") < 0).cast("bigint").alias("Early_Count"),
    )


SUPPLIER_LEAD_TIME_SQL = """
SELECT Supplier_ID, CAST(COUNT(*) AS BIGINT) AS Orders,
       AVG(ArrivalDate - CAST(OrderDate AS DATE)) AS Avg_Days,
       CAST(MAX(ArrivalDate - CAST(OrderDate AS DATE)) AS INTEGER) AS Max_Days,
       CAST(COUNT(*) FILTER (WHERE ArrivalDate - CAST(OrderDate AS DATE) < 0) AS BIGINT) AS Early_Count
FROM purchase_order
WHERE Status = 'Received' AND OrderDate IS NOT NULL AND ArrivalDate IS NOT NULL
GROUP BY Supplier_ID
"""


def _on_order(t: Mapping[str, DataFrame]) -> DataFrame:
    """Units on open orders per product."""
    open_po = t["purchase_order"].where(F.col("Status").isin(*OPEN_ORDER_STATUSES)).select(F.col("ID").alias("o_id"))
    li = t["purchase_order_item"]
    return (
        li.join(open_po, li.PurchaseOrder_ID == open_po.o_id, "left_semi")
        .groupBy("Product_ID")
        .agg(F.sum("QuantityOrdered").cast("bigint").alias("on_order"))
    )


def open_order_backlog(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per product: stock on hand, units on open orders and their sum."""
    oh = on_hand(t)
    oo = _on_order(t)
    j = oh.join(oo, "Product_ID", "left")
    on_order = F.coalesce(F.col("on_order"), F.lit(0)).cast("bigint")
    return j.select(
        "Product_ID",
        F.col("On_Hand"),
        on_order.alias("On_Order"),
        (F.col("On_Hand") + on_order).cast("bigint").alias("Projected"),
    )


BACKLOG_SQL = ON_HAND_SQL + """,
oo AS (
  SELECT i.Product_ID, SUM(i.QuantityOrdered) AS on_order
  FROM purchase_order_item i
  WHERE i.PurchaseOrder_ID IN (SELECT ID FROM purchase_order WHERE Status IN ('Pending', 'Approved', 'Ordered'))
  GROUP BY i.Product_ID),
backlog AS (
  SELECT o.Product_ID, CAST(o.On_Hand AS BIGINT) AS On_Hand,
         CAST(COALESCE(oo.on_order, 0) AS BIGINT) AS On_Order,
         CAST(o.On_Hand + COALESCE(oo.on_order, 0) AS BIGINT) AS Projected
  FROM onhand o LEFT JOIN oo ON oo.Product_ID = o.Product_ID)
"""

OPEN_ORDER_BACKLOG_SQL = BACKLOG_SQL + "SELECT * FROM backlog"


def last_purchase(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per product, its latest line on an order that is not cancelled and has
    an order date: latest OrderDate, ties to the highest line ID."""
    po = t["purchase_order"].where(not_cancelled() & F.col("OrderDate").isNotNull()).select(
        F.col("ID").alias("o_id"), "OrderDate", F.col("Supplier_ID").alias("o_supplier")
    )
    li = t["purchase_order_item"]
    lines = li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
    best = lines.groupBy("Product_ID").agg(
        F.max(F.struct("OrderDate", F.col("ID").alias("line_id"), "o_supplier", "UnitCost")).alias("b")
    )
    return best.select(
        "Product_ID", F.col("b.o_supplier").alias("Last_Supplier_ID"), F.col("b.UnitCost").alias("Last_Unit_Cost")
    )


def reorder_suggestions(t: Mapping[str, DataFrame], low: int = LOW_STOCK) -> DataFrame:
    """Products whose stock plus open orders is below ``low``, with the
    supplier and unit cost of their last purchase."""
    need = open_order_backlog(t).where(F.col("Projected") < low).select("Product_ID", "Projected")
    return need.join(last_purchase(t), "Product_ID", "left").select(
        "Product_ID", "Projected", "Last_Supplier_ID", "Last_Unit_Cost"
    )


REORDER_SUGGESTIONS_SQL = BACKLOG_SQL + """,
lines AS (
  SELECT i.Product_ID, o.Supplier_ID, i.UnitCost,
         row_number() OVER (PARTITION BY i.Product_ID ORDER BY o.OrderDate DESC, i.ID DESC) AS rn
  FROM purchase_order_item i JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' AND o.OrderDate IS NOT NULL)
SELECT b.Product_ID, b.Projected, l.Supplier_ID AS Last_Supplier_ID, l.UnitCost AS Last_Unit_Cost
FROM backlog b LEFT JOIN lines l ON l.Product_ID = b.Product_ID AND l.rn = 1
WHERE b.Projected < 10
"""


def stale_stock(t: Mapping[str, DataFrame], as_of: dt.datetime | str, days: int = 90) -> DataFrame:
    """Stock records not updated in the ``days`` days before ``as_of`` (or never)."""
    at = as_datetime(as_of)
    cutoff = at - dt.timedelta(days=days)
    s = t["stock"].distinct().where(F.col("LastUpdated").isNull() | (F.col("LastUpdated") < ntz_literal(cutoff)))
    # Whole days between two UTC wall-clock times; no time zone is involved.
    stale = F.timestamp_diff("DAY", F.col("LastUpdated"), ntz_literal(at)).cast("int")
    return s.select("ID", "Product_ID", "Supplier_ID", "Quantity", "LastUpdated", stale.alias("Days_Stale"))


STALE_STOCK_SQL = """
SELECT ID, Product_ID, Supplier_ID, Quantity, LastUpdated,
       CAST(floor(epoch_us(TIMESTAMP '2024-12-31 00:00:00' - LastUpdated) / 86400000000.0) AS INTEGER) AS Days_Stale
FROM (SELECT DISTINCT * FROM stock)
WHERE LastUpdated IS NULL OR LastUpdated < TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 90 DAY
"""


def duplicate_product_names(t: Mapping[str, DataFrame]) -> DataFrame:
    """Products whose name, trimmed, without accents and lower-cased, is
    shared with another product ID."""
    p = t["product"].where(F.col("Name").isNotNull()).select(
        F.col("ID").alias("Product_ID"), name_key(F.col("Name")).alias("Name_Key"), "Name"
    )
    shared = (
        p.groupBy("Name_Key")
        .agg(F.min("Product_ID").alias("lo"), F.max("Product_ID").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("Name_Key")
    )
    return p.join(shared, "Name_Key", "left_semi").select("Product_ID", "Name_Key", "Name").distinct()


def sourcing_link_mismatch(t: Mapping[str, DataFrame]) -> DataFrame:
    """Product–supplier pairs held in stock without a link, and links without stock.

    One aggregation over the tagged union of both pair sets (bit 1: stock,
    bit 2: link) replaces two anti-joins.
    """
    s = t["stock"].select("Product_ID", "Supplier_ID", F.lit(1).alias("src"))
    link = t["product_supplier"].select("Product_ID", "Supplier_ID", F.lit(2).alias("src"))
    tagged = s.unionByName(link).groupBy("Product_ID", "Supplier_ID").agg(F.bit_or("src").alias("src"))
    return tagged.where(F.col("src") != 3).select(
        "Product_ID", "Supplier_ID",
        F.when(F.col("src") == 1, F.lit("stock_without_link")).otherwise(F.lit("link_without_stock")).alias("Kind"),
    )


SOURCING_LINK_MISMATCH_SQL = """
SELECT Product_ID, Supplier_ID, 'stock_without_link' AS Kind FROM
  (SELECT Product_ID, Supplier_ID FROM stock EXCEPT SELECT Product_ID, Supplier_ID FROM product_supplier)
UNION ALL
SELECT Product_ID, Supplier_ID, 'link_without_stock' FROM
  (SELECT Product_ID, Supplier_ID FROM product_supplier EXCEPT SELECT Product_ID, Supplier_ID FROM stock)
"""


def orders_without_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Purchase orders that no order line refers to."""
    po = t["purchase_order"]
    li = t["purchase_order_item"].select(F.col("PurchaseOrder_ID").alias("o_id"))
    return po.join(li, po.ID == li.o_id, "left_anti").select("ID", "OrderDate", "Status", "Supplier_ID")


ORDERS_WITHOUT_LINES_SQL = """
SELECT ID, OrderDate, Status, Supplier_ID FROM purchase_order
WHERE ID NOT IN (SELECT PurchaseOrder_ID FROM purchase_order_item WHERE PurchaseOrder_ID IS NOT NULL)
"""


def _spend_per_product(t: Mapping[str, DataFrame]) -> DataFrame:
    po = t["purchase_order"].where(not_cancelled()).select(F.col("ID").alias("o_id"))
    li = t["purchase_order_item"]
    return (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "left_semi")
        .groupBy("Product_ID")
        .agg(F.sum(line_value()).cast(MONEY_SUM).alias("Spend"))
    )


def top_products_by_spend(t: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` products with the highest purchase spend (cancelled orders
    excluded), ranked 1..n, ties to the lower product ID."""
    top = _spend_per_product(t).orderBy(F.col("Spend").desc(), F.col("Product_ID").asc()).limit(n)
    # The ranking window runs over at most n rows.
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("Spend").desc(), F.col("Product_ID").asc())).alias("Rank"),
        "Product_ID", "Spend",
    )
    p = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("p_id"), F.col("Name").alias("Product"))
    return ranked.join(p, ranked.Product_ID == p.p_id, "left").select(
        F.col("Rank").cast("int"), "Product_ID", "Product", "Spend"
    )


TOP_PRODUCTS_BY_SPEND_SQL = """
WITH s AS (
  SELECT i.Product_ID, CAST(SUM(i.QuantityOrdered * i.UnitCost) AS DECIMAL(38,2)) AS Spend
  FROM purchase_order_item i JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' GROUP BY i.Product_ID),
r AS (SELECT CAST(row_number() OVER (ORDER BY Spend DESC, Product_ID) AS INTEGER) AS Rank, * FROM s)
SELECT r.Rank, r.Product_ID, p.Name AS Product, r.Spend
FROM r LEFT JOIN product p ON p.ID = r.Product_ID WHERE r.Rank <= 10
"""


def purchase_rollup_cube(t: Mapping[str, DataFrame]) -> DataFrame:
    """Spend and line counts over category × supplier × order year, with every
    subtotal. ``Level`` marks rolled-up dimensions (4 category, 2 supplier,
    1 year).

    Lines are first summed at the finest grain; the cube then expands only
    those aggregated rows (eight grouping sets), not the raw lines.
    """
    li = t["purchase_order_item"]
    po = t["purchase_order"].select(
        F.col("ID").alias("o_id"), "Supplier_ID", F.year(F.col("OrderDate").cast("date")).alias("Order_Year")
    )
    p = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("p_id"), "Category_ID")
    fine = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .join(p, li.Product_ID == p.p_id, "inner")
        .groupBy("Category_ID", "Supplier_ID", "Order_Year")
        .agg(F.sum(line_value()).alias("spend"), F.count(F.lit(1)).alias("lines"))
    )
    return fine.cube("Category_ID", "Supplier_ID", "Order_Year").agg(
        F.grouping_id().cast("int").alias("Level"),
        F.sum("spend").cast(MONEY_SUM).alias("Spend"),
        F.sum("lines").cast("bigint").alias("Lines"),
    ).select("Category_ID", "Supplier_ID", F.col("Order_Year").cast("int"), "Level", "Spend", "Lines")


PURCHASE_ROLLUP_CUBE_SQL = """
SELECT p.Category_ID, o.Supplier_ID, CAST(year(o.OrderDate) AS INTEGER) AS Order_Year,
       CAST(GROUPING(p.Category_ID, o.Supplier_ID, year(o.OrderDate)) AS INTEGER) AS Level,
       CAST(SUM(i.QuantityOrdered * i.UnitCost) AS DECIMAL(38,2)) AS Spend, CAST(COUNT(*) AS BIGINT) AS Lines
FROM purchase_order_item i JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
JOIN (SELECT DISTINCT ON (ID) * FROM product) p ON i.Product_ID = p.ID
GROUP BY CUBE (p.Category_ID, o.Supplier_ID, year(o.OrderDate))
"""


def category_price_stats(t: Mapping[str, DataFrame]) -> DataFrame:
    """List price statistics per category over products priced above zero."""
    p = t["product"].where(F.col("Price") > 0).select("Category_ID", "Price")
    stats = p.groupBy("Category_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Products"),
        F.min("Price").alias("Min_Price"),
        F.max("Price").alias("Max_Price"),
        (F.sum("Price").cast("double") / F.count(F.lit(1))).alias("Avg_Price"),
    )
    return stats.join(exact_median(p, "Category_ID", "Price", "Median_Price"), "Category_ID", "left")


CATEGORY_PRICE_STATS_SQL = """
SELECT Category_ID, CAST(COUNT(*) AS BIGINT) AS Products, MIN(Price) AS Min_Price, MAX(Price) AS Max_Price,
       CAST(SUM(Price) AS DOUBLE) / COUNT(*) AS Avg_Price,
       quantile_cont(CAST(Price AS DOUBLE), 0.5) AS Median_Price
FROM product WHERE Price > 0 GROUP BY Category_ID
"""


def unit_cost_anomalies(t: Mapping[str, DataFrame]) -> DataFrame:
    """Order lines whose unit cost is above three times, or below a third of,
    the median unit cost of their product.

    The median is exact (the mean of the two middle values for an even count)
    and is ranked over per-(product, cost) counts (see
    :mod:`stockroom.functions.stats`), so a product on a tenth of all lines
    costs one row per distinct cost, not per line. It has at most three
    decimal places, so the comparisons are made exactly in decimals.
    """
    li = t["purchase_order_item"]
    med = exact_median_decimal(li, "Product_ID", "UnitCost", "m_exact").select(
        F.col("Product_ID").alias("m_product"), F.col("m_exact").cast("double").alias("Median_Cost"), "m_exact"
    )
    j = li.join(med, li.Product_ID == med.m_product, "inner")
    far = (F.col("UnitCost") > F.col("m_exact") * 3) | (F.col("UnitCost") * 3 < F.col("m_exact"))
    return j.where(far).select("ID", "Product_ID", "UnitCost", "Median_Cost")


UNIT_COST_ANOMALIES_SQL = """
WITH m AS (SELECT Product_ID, quantile_cont(CAST(UnitCost AS DOUBLE), 0.5) AS Median_Cost
           FROM purchase_order_item GROUP BY Product_ID)
SELECT i.ID, i.Product_ID, i.UnitCost, m.Median_Cost
FROM purchase_order_item i JOIN m ON m.Product_ID = i.Product_ID
WHERE CAST(i.UnitCost AS DECIMAL(18,3)) > 3 * CAST(round(m.Median_Cost, 3) AS DECIMAL(18,3))
   OR 3 * CAST(i.UnitCost AS DECIMAL(18,3)) < CAST(round(m.Median_Cost, 3) AS DECIMAL(18,3))
"""


def late_arrivals(t: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Approved or ordered purchase orders whose arrival date is before ``as_of``."""
    day = as_date(as_of)
    po = t["purchase_order"].where(
        F.col("Status").isin(*IN_TRANSIT_STATUSES) & (F.col("ArrivalDate") < date_literal(day))
    )
    return po.select(
        "ID", "Supplier_ID", "ArrivalDate", F.datediff(date_literal(day), F.col("ArrivalDate")).cast("int").alias("Days_Late")
    )


LATE_ARRIVALS_SQL = """
SELECT ID, Supplier_ID, ArrivalDate, CAST(DATE '2024-12-31' - ArrivalDate AS INTEGER) AS Days_Late
FROM purchase_order WHERE Status IN ('Approved', 'Ordered') AND ArrivalDate < DATE '2024-12-31'
"""


def supplier_scorecard(t: Mapping[str, DataFrame]) -> DataFrame:
    """One line per supplier: orders, cancellations, spend on orders that are
    not cancelled, and mean delivery lead time of received orders."""
    per_order = _order_lines(t)
    po = t["purchase_order"].select(
        F.col("ID").alias("o_id"), "Supplier_ID", "Status", "OrderDate", "ArrivalDate"
    )
    o = po.join(per_order, "o_id", "left")
    received = (F.col("Status") == F.lit(ORDER_RECEIVED)) & F.col("OrderDate").isNotNull() & F.col("ArrivalDate").isNotNull()
    per_supplier = o.groupBy("Supplier_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Orders"),
        F.count_if(F.col("Status") == F.lit(ORDER_CANCELLED)).cast("bigint").alias("Cancelled"),
        F.sum(F.when(not_cancelled(), F.col("spend"))).alias("spend"),
        F.avg(F.when(received, lead_days())).cast("double").alias("Avg_Lead_Days"),
    )
    v = t["vendor"].select(F.col("ID").alias("Supplier_ID"), "Name")
    j = v.join(per_supplier, "Supplier_ID", "left")
    return j.select(
        "Supplier_ID", "Name",
        F.coalesce(F.col("Orders"), F.lit(0)).cast("bigint").alias("Orders"),
        F.coalesce(F.col("Cancelled"), F.lit(0)).cast("bigint").alias("Cancelled"),
        F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY_SUM).alias("Spend"),
        "Avg_Lead_Days",
    )


SUPPLIER_SCORECARD_SQL = """
WITH lines AS (SELECT PurchaseOrder_ID, SUM(QuantityOrdered * UnitCost) AS spend
               FROM purchase_order_item GROUP BY 1),
o AS (SELECT o.*, l.spend FROM purchase_order o LEFT JOIN lines l ON l.PurchaseOrder_ID = o.ID),
s AS (
  SELECT Supplier_ID, COUNT(*) AS Orders, COUNT(*) FILTER (WHERE Status = 'Cancelled') AS Cancelled,
         SUM(spend) FILTER (WHERE Status IS DISTINCT FROM 'Cancelled') AS spend,
         AVG(ArrivalDate - CAST(OrderDate AS DATE)) FILTER (
           WHERE Status = 'Received' AND OrderDate IS NOT NULL AND ArrivalDate IS NOT NULL) AS Avg_Lead_Days
  FROM o GROUP BY Supplier_ID)
SELECT v.ID AS Supplier_ID, v.Name, CAST(COALESCE(s.Orders, 0) AS BIGINT) AS Orders,
       CAST(COALESCE(s.Cancelled, 0) AS BIGINT) AS Cancelled,
       CAST(COALESCE(s.spend, 0) AS DECIMAL(38,2)) AS Spend, s.Avg_Lead_Days
FROM vendor v LEFT JOIN s ON s.Supplier_ID = v.ID
"""


def daily_sales_summary(sale: DataFrame) -> DataFrame:
    """Per UTC day with receipts: receipts, refunds, gross and net sales."""
    r = sale.dropDuplicates(["ID"])
    return r.groupBy(F.col("SoldAt").cast("date").alias("Day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("Receipts"),
        F.count_if(F.col("Amount") < 0).cast("bigint").alias("Refunds"),
        F.coalesce(F.sum(F.when(F.col("Amount") > 0, F.col("Amount"))), F.lit(0)).cast("decimal(20,2)").alias("Gross"),
        F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(20,2)").alias("Net"),
    )


DAILY_SALES_SUMMARY_SQL = """
SELECT CAST(SoldAt AS DATE) AS Day, CAST(COUNT(*) AS BIGINT) AS Receipts,
       CAST(COUNT(*) FILTER (WHERE Amount < 0) AS BIGINT) AS Refunds,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(20,2)) AS Gross,
       CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(20,2)) AS Net
FROM (SELECT DISTINCT ON (ID) * FROM sale_receipt) GROUP BY 1
"""



DUPLICATE_PRODUCT_NAMES_SQL = """
WITH k AS (SELECT ID AS Product_ID, lower(strip_accents(trim(Name))) AS Name_Key, Name FROM product
           WHERE Name IS NOT NULL)
SELECT DISTINCT Product_ID, Name_Key, Name FROM k
WHERE Name_Key IN (SELECT Name_Key FROM k GROUP BY Name_Key HAVING COUNT(DISTINCT Product_ID) > 1)
"""


def supplier_concentration(t: Mapping[str, DataFrame]) -> DataFrame:
    """Sourcing risk per product: how its purchase spend (orders not
    cancelled) spreads over suppliers.

    Suppliers counts the suppliers it was bought from; Top_Supplier_ID and
    Top_Share name the largest one (ties to the lower ID) and its share of
    spend; HHI is the Herfindahl–Hirschman index, the sum of squared spend
    shares (1.0 for a single source). Spend is summed per (product, supplier)
    first, so one grouped aggregation per product finishes the job.
    """
    po = t["purchase_order"].where(not_cancelled()).select(F.col("ID").alias("o_id"), "Supplier_ID")
    li = t["purchase_order_item"]
    pair = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .groupBy("Product_ID", "Supplier_ID")
        .agg(F.sum(line_value()).cast(MONEY_SUM).alias("s"))
    )
    per_product = pair.groupBy("Product_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Suppliers"),
        F.sum("s").alias("total"),
        F.sum(F.col("s").cast("double") * F.col("s").cast("double")).alias("sq"),
        F.max(F.struct(F.col("s").alias("s"), (-F.col("Supplier_ID")).alias("neg"))).alias("top"),
    )
    total = F.col("total").cast("double")
    return per_product.select(
        "Product_ID", "Suppliers",
        (-F.col("top.neg")).alias("Top_Supplier_ID"),
        F.when(F.col("total") != 0, F.col("top.s").cast("double") / total).alias("Top_Share"),
        F.when(F.col("total") != 0, F.col("sq") / (total * total)).alias("HHI"),
    )


SUPPLIER_CONCENTRATION_SQL = """
WITH pair AS (
  SELECT i.Product_ID, o.Supplier_ID, SUM(i.QuantityOrdered * i.UnitCost) AS s
  FROM purchase_order_item i JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' GROUP BY 1, 2),
top AS (
  SELECT Product_ID, Supplier_ID, s FROM (
    SELECT *, row_number() OVER (PARTITION BY Product_ID ORDER BY s DESC, Supplier_ID) AS rn FROM pair)
  WHERE rn = 1),
agg AS (
  SELECT Product_ID, COUNT(*) AS n, SUM(s) AS total, SUM(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) AS sq
  FROM pair GROUP BY 1)
SELECT a.Product_ID, CAST(a.n AS BIGINT) AS Suppliers, t.Supplier_ID AS Top_Supplier_ID,
       CASE WHEN a.total <> 0 THEN CAST(t.s AS DOUBLE) / CAST(a.total AS DOUBLE) END AS Top_Share,
       CASE WHEN a.total <> 0 THEN a.sq / (CAST(a.total AS DOUBLE) * CAST(a.total AS DOUBLE)) END AS HHI
FROM agg a JOIN top t ON t.Product_ID = a.Product_ID
"""

AGE_BUCKETS = ((0, 7, "0-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, None, "91+"))


def open_order_aging(t: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Open purchase orders (Pending, Approved, Ordered) per supplier and age
    band on ``as_of``: days since the order date in bands 0-7, 8-30, 31-90
    and 91+, "later" for orders dated after ``as_of`` and "undated" for those
    without a date, with their order count, units and value (exact)."""
    day = as_date(as_of)
    po = t["purchase_order"].where(F.col("Status").isin(*OPEN_ORDER_STATUSES)).select(
        F.col("ID").alias("o_id"), "Supplier_ID",
        F.datediff(date_literal(day), F.col("OrderDate").cast("date")).alias("age"),
    )
    band = F.when(F.col("age").isNull(), F.lit("undated")).when(F.col("age") < 0, F.lit("later"))
    for lo, hi, label in AGE_BUCKETS:
        band = band.when((F.col("age") >= lo) if hi is None else F.col("age").between(lo, hi), F.lit(label))
    lines = t["purchase_order_item"].groupBy(F.col("PurchaseOrder_ID").alias("o_id")).agg(
        F.sum("QuantityOrdered").alias("units"), F.sum(line_value()).alias("value")
    )
    j = po.join(lines, "o_id", "left")
    return j.groupBy("Supplier_ID", band.alias("Age_Band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("Orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("Units"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM).alias("Value"),
    )


OPEN_ORDER_AGING_SQL = """
WITH o AS (
  SELECT ID, Supplier_ID, DATE '2024-12-31' - CAST(OrderDate AS DATE) AS age
  FROM purchase_order
  WHERE Status IN ('Pending', 'Approved', 'Ordered')),
l AS (SELECT PurchaseOrder_ID, SUM(QuantityOrdered) AS units, SUM(QuantityOrdered * UnitCost) AS value
      FROM purchase_order_item GROUP BY 1)
SELECT Supplier_ID,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'later' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS Age_Band,
       CAST(COUNT(*) AS BIGINT) AS Orders, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS Units,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS Value
FROM o LEFT JOIN l ON l.PurchaseOrder_ID = o.ID GROUP BY 1, 2
"""


def supplier_price_trend(t: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly prices per supplier and category, against the list price.

    For each supplier, product category and month of order (orders not
    cancelled and dated): order lines, units, exact spend, the unit-weighted
    average cost paid and the unit-weighted average list price of what was
    bought. Against the same supplier and category's previous month with
    purchases, Cost_Change_Pct and List_Change_Pct give the percentage
    change of each average; a cost rising faster than the list price shows
    a supplier raising its prices.

    Lines are summed per (product, supplier, month) before meeting the
    catalog, so a best-selling product joins as a handful of rows; the
    change window holds one row per month of a (supplier, category).
    """
    po = t["purchase_order"].where(not_cancelled() & F.col("OrderDate").isNotNull()).select(
        F.col("ID").alias("o_id"), "Supplier_ID", F.trunc(F.col("OrderDate").cast("date"), "month").alias("Month")
    )
    li = t["purchase_order_item"]
    per_product = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .groupBy("Product_ID", "Supplier_ID", "Month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("QuantityOrdered").alias("units"),
            F.sum(line_value()).alias("paid"),
        )
    )
    p = t["product"].select(F.col("ID").alias("p_id"), "Category_ID", "Price")
    monthly = (
        per_product.join(p, per_product.Product_ID == p.p_id, "inner")
        .groupBy("Supplier_ID", "Category_ID", "Month")
        .agg(
            F.sum("lines").cast("bigint").alias("Lines"),
            F.sum("units").cast("bigint").alias("Units"),
            F.sum("paid").cast(MONEY_SUM).alias("Paid"),
            F.sum(F.col("units").cast("decimal(20,0)") * F.col("Price")).alias("list_value"),
        )
    )
    units = F.col("Units").cast("double")
    avg_cost = F.when(F.col("Units") != 0, F.col("Paid").cast("double") / units)
    avg_list = F.when(F.col("Units") != 0, F.col("list_value").cast("double") / units)
    w = Window.partitionBy("Supplier_ID", "Category_ID").orderBy("Month")

    def change(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(prev > 0, F.lit(100.0) * (F.col(c) / prev - F.lit(1.0)))

    averaged = monthly.select(
        "Supplier_ID", "Category_ID", "Month", "Lines", "Units", "Paid",
        avg_cost.alias("Avg_Unit_Cost"), avg_list.alias("Avg_List_Price"),
    )
    return averaged.select(
        "*",
        F.lag("Month").over(w).alias("Prev_Month"),
        change("Avg_Unit_Cost").alias("Cost_Change_Pct"),
        change("Avg_List_Price").alias("List_Change_Pct"),
    )


SUPPLIER_PRICE_TREND_SQL = """
WITH m AS (
  SELECT o.Supplier_ID, p.Category_ID, CAST(date_trunc('month', o.OrderDate) AS DATE) AS Month,
         COUNT(*) AS Lines, SUM(i.QuantityOrdered) AS Units, SUM(i.QuantityOrdered * i.UnitCost) AS Paid,
         SUM(i.QuantityOrdered * p.Price) AS List_Value
  FROM purchase_order_item i
  JOIN purchase_order o ON i.PurchaseOrder_ID = o.ID
  JOIN product p ON p.ID = i.Product_ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' AND o.OrderDate IS NOT NULL
  GROUP BY 1, 2, 3),
a AS (
  SELECT Supplier_ID, Category_ID, Month, CAST(Lines AS BIGINT) AS Lines, CAST(Units AS BIGINT) AS Units,
         CAST(Paid AS DECIMAL(38,2)) AS Paid,
         CASE WHEN Units <> 0 THEN CAST(Paid AS DOUBLE) / Units END AS Avg_Unit_Cost,
         CASE WHEN Units <> 0 THEN CAST(List_Value AS DOUBLE) / Units END AS Avg_List_Price
  FROM m)
SELECT *,
       lag(Month) OVER w AS Prev_Month,
       CASE WHEN lag(Avg_Unit_Cost) OVER w > 0
            THEN 100.0 * (Avg_Unit_Cost / lag(Avg_Unit_Cost) OVER w - 1.0) END AS Cost_Change_Pct,
       CASE WHEN lag(Avg_List_Price) OVER w > 0
            THEN 100.0 * (Avg_List_Price / lag(Avg_List_Price) OVER w - 1.0) END AS List_Change_Pct
FROM a
WINDOW w AS (PARTITION BY Supplier_ID, Category_ID ORDER BY Month)
"""


def abc_classification(t: Mapping[str, DataFrame], a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """ABC analysis of the catalog by purchase spend (orders not cancelled).

    Products are ranked by spend, highest first (ties to the lower ID);
    Cum_Share is the running spend through a product as a share of all
    spend. A product is class A when the products ranked above it hold less
    than ``a_pct`` percent of spend, B when they hold less than ``b_pct``
    percent, else C, so the product that crosses each line still belongs
    to the higher class. Products never bought have spend 0; with no spend
    at all every product is C and Cum_Share is NULL. The comparisons are
    exact decimal arithmetic.

    Spend is summed per product before meeting the catalog, and the running
    total is distributed (:func:`running_sum`), never a single-task window.
    """
    po = t["purchase_order"].where(not_cancelled()).select(F.col("ID").alias("o_id"))
    li = t["purchase_order_item"]
    spent = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "left_semi")
        .groupBy(F.col("Product_ID").alias("p_id"))
        .agg(F.sum(line_value()).alias("s"))
    )
    p = t["product"].select(F.col("ID").alias("Product_ID"))
    per_product = p.join(spent, p.Product_ID == spent.p_id, "left").select(
        "Product_ID", F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("Spend")
    )
    ranked = running_sum(per_product, [F.col("Spend").desc(), F.col("Product_ID").asc()], "Spend", "_run", "Rank")
    # The total is one number, read once on the driver.
    total = per_product.agg(F.sum("Spend")).first()[0] or 0
    total_lit = F.lit(total).cast(MONEY_SUM)
    before = F.col("_run") - F.col("Spend")
    positive = total_lit > 0
    cls = (
        F.when(positive & (before * 100 < total_lit * a_pct), F.lit("A"))
        .when(positive & (before * 100 < total_lit * b_pct), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select(
        "Product_ID", "Spend", "Rank",
        F.when(positive, F.col("_run").cast("double") / total_lit.cast("double")).alias("Cum_Share"),
        cls.alias("Class"),
    )


ABC_CLASSIFICATION_SQL = """
WITH s AS (
  SELECT i.Product_ID, SUM(i.QuantityOrdered * i.UnitCost) AS s
  FROM purchase_order_item i
  WHERE i.PurchaseOrder_ID IN (SELECT ID FROM purchase_order WHERE Status IS DISTINCT FROM 'Cancelled')
  GROUP BY 1),
p AS (
  SELECT p.ID AS Product_ID, CAST(COALESCE(s.s, 0) AS DECIMAL(38,2)) AS Spend
  FROM product p LEFT JOIN s ON s.Product_ID = p.ID),
r AS (
  SELECT *, row_number() OVER (ORDER BY Spend DESC, Product_ID) AS Rank,
         SUM(Spend) OVER (ORDER BY Spend DESC, Product_ID ROWS UNBOUNDED PRECEDING) AS run,
         SUM(Spend) OVER () AS total
  FROM p)
SELECT Product_ID, Spend, CAST(Rank AS BIGINT) AS Rank,
       CASE WHEN total > 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS Cum_Share,
       CASE WHEN total > 0 AND (run - Spend) * 100 < total * 80 THEN 'A'
            WHEN total > 0 AND (run - Spend) * 100 < total * 95 THEN 'B' ELSE 'C' END AS Class
FROM r
"""


def dead_stock(t: Mapping[str, DataFrame], as_of: dt.datetime | str, days: int = 180) -> DataFrame:
    """Products holding stock that has not sold for ``days`` days before ``as_of``.

    One row per product with positive on-hand whose latest 'sold'
    transaction at or before ``as_of`` is older than ``as_of`` minus
    ``days``, or that has never sold. Stock_Value is on-hand at list price
    (exact); Last_Sold is the latest sale (NULL if none) and Days_Since_Sale
    the whole days from it to ``as_of``. These are the slow movers whose
    capital sits on the shelves.

    The latest sale is a grouped ``max`` per product (combined map side), so
    a best seller with a third of all sales costs one row per task.
    """
    at = as_datetime(as_of)
    at_lit = ntz_literal(at)
    last_sale = (
        t["activity_log"].where((F.col("Kind") == F.lit("sold")) & (F.col("OccurredAt") <= at_lit))
        .groupBy(F.col("Product_ID").alias("s_product"))
        .agg(F.max("OccurredAt").alias("Last_Sold"))
    )
    price = t["product"].select(F.col("ID").alias("p_id"), "Price")
    stocked = on_hand(t).where(F.col("On_Hand") > 0)
    j = (
        stocked.join(price, stocked.Product_ID == price.p_id, "inner")
        .join(last_sale, stocked.Product_ID == last_sale.s_product, "left")
    )
    cutoff = ntz_literal(at - dt.timedelta(days=days))
    return j.where(F.col("Last_Sold").isNull() | (F.col("Last_Sold") < cutoff)).select(
        "Product_ID", "Category_ID", "On_Hand",
        (F.col("On_Hand").cast("decimal(20,0)") * F.col("Price")).cast(MONEY_SUM).alias("Stock_Value"),
        "Last_Sold",
        F.timestamp_diff("DAY", F.col("Last_Sold"), at_lit).cast("int").alias("Days_Since_Sale"),
    )


DEAD_STOCK_SQL = ON_HAND_SQL + """,
s AS (
  SELECT Product_ID, MAX(OccurredAt) AS Last_Sold FROM activity_log
  WHERE Kind = 'sold' AND OccurredAt <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY 1)
SELECT o.Product_ID, o.Category_ID, CAST(o.On_Hand AS BIGINT) AS On_Hand,
       CAST(o.On_Hand * p.Price AS DECIMAL(38,2)) AS Stock_Value, s.Last_Sold,
       CAST(floor(epoch_us(TIMESTAMP '2024-12-31 00:00:00' - s.Last_Sold) / 86400000000.0) AS INTEGER) AS Days_Since_Sale
FROM onhand o JOIN product p ON p.ID = o.Product_ID LEFT JOIN s ON s.Product_ID = o.Product_ID
WHERE o.On_Hand > 0
  AND (s.Last_Sold IS NULL OR s.Last_Sold < TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 180 DAY)
"""


def stock_cover_days(t: Mapping[str, DataFrame], as_of: dt.datetime | str, window_days: int = 30) -> DataFrame:
    """Days of supply per product at its recent sales rate.

    Sold counts the product's distinct 'sold' transactions in the
    ``window_days`` days before ``as_of`` (as_of - window <= OccurredAt <
    as_of); Daily_Rate is Sold / window_days; Cover_Days is On_Hand /
    Daily_Rate, NULL when nothing sold (stock that never runs out at the
    current rate), and 0 for products with no stock. One row per product, so
    products about to run out sort to the top by Cover_Days.

    Sales are counted per product with a map-side-combined aggregation
    before meeting the catalog, so a best seller costs one row per task.
    """
    at = as_datetime(as_of)
    start, end = ntz_literal(at - dt.timedelta(days=window_days)), ntz_literal(at)
    sold = (
        t["activity_log"]
        .where((F.col("Kind") == F.lit("sold")) & (F.col("OccurredAt") >= start) & (F.col("OccurredAt") < end))
        .select("ID", "OccurredAt", "Product_ID").distinct()
        .groupBy(F.col("Product_ID").alias("s_product")).agg(F.count(F.lit(1)).alias("n"))
    )
    stocked = on_hand(t)
    j = stocked.join(sold, stocked.Product_ID == sold.s_product, "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    rate = n.cast("double") / F.lit(float(window_days))
    return j.select(
        "Product_ID", "Category_ID", "On_Hand", n.alias("Sold"), rate.alias("Daily_Rate"),
        F.when(n > 0, F.col("On_Hand").cast("double") / rate).alias("Cover_Days"),
    )


STOCK_COVER_DAYS_SQL = ON_HAND_SQL + """,
s AS (
  SELECT Product_ID, COUNT(*) AS n FROM (
    SELECT DISTINCT ID, OccurredAt, Product_ID FROM activity_log
    WHERE Kind = 'sold' AND OccurredAt >= TIMESTAMP '2024-12-01 00:00:00' AND OccurredAt < TIMESTAMP '2024-12-31 00:00:00')
  GROUP BY 1)
SELECT o.Product_ID, o.Category_ID, CAST(o.On_Hand AS BIGINT) AS On_Hand, CAST(COALESCE(s.n, 0) AS BIGINT) AS Sold,
       COALESCE(s.n, 0) / 30.0 AS Daily_Rate,
       CASE WHEN COALESCE(s.n, 0) > 0 THEN CAST(o.On_Hand AS DOUBLE) / (s.n / 30.0) END AS Cover_Days
FROM onhand o LEFT JOIN s ON s.Product_ID = o.Product_ID
"""


def cheapest_supplier_savings(t: Mapping[str, DataFrame], as_of: dt.datetime | str, days: int = 365) -> DataFrame:
    """What each product would have cost from its cheapest supplier.

    Over order lines of orders that are not cancelled, have a supplier and
    were placed in the ``days`` days before ``as_of`` (as_of - days <=
    OrderDate < as_of), leaving out lines that break the source's range
    rules (quantity and unit cost must be positive): per product, the
    number of suppliers bought from, Units, exact Paid and Avg_Unit_Cost;
    the supplier with the lowest unit-weighted average cost (ties to the
    lower supplier ID) and that cost; Savings = Paid - Units ×
    Best_Unit_Cost, what buying every unit at the best price would have
    saved, and Savings_Pct of Paid. Products bought from one supplier save
    nothing; the largest savings point to prices worth renegotiating.

    Lines are summed per (product, supplier) with map-side combining, so a
    best seller reaches the per-product step as one row per supplier; the
    cheapest supplier is a grouped ``min`` over a struct, not a ranking
    window.
    """
    at = as_datetime(as_of)
    start, end = ntz_literal(at - dt.timedelta(days=days)), ntz_literal(at)
    po = t["purchase_order"].where(
        not_cancelled() & F.col("Supplier_ID").isNotNull()
        & (F.col("OrderDate") >= start) & (F.col("OrderDate") < end)
    ).select(F.col("ID").alias("o_id"), "Supplier_ID")
    li = t["purchase_order_item"].where((F.col("QuantityOrdered") > 0) & (F.col("UnitCost") > 0))
    per_supplier = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .groupBy("Product_ID", "Supplier_ID")
        .agg(F.sum("QuantityOrdered").alias("units"), F.sum(line_value()).alias("paid"))
        .select("*", (F.col("paid").cast("double") / F.col("units").cast("double")).alias("avg_cost"))
    )
    per_product = per_supplier.groupBy("Product_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Suppliers"),
        F.sum("units").cast("bigint").alias("Units"),
        F.sum("paid").cast(MONEY_SUM).alias("Paid"),
        F.min(F.struct("avg_cost", "Supplier_ID")).alias("best"),
    )
    paid = F.col("Paid").cast("double")
    savings = paid - F.col("Units").cast("double") * F.col("best.avg_cost")
    return per_product.select(
        "Product_ID", "Suppliers", "Units", "Paid",
        (paid / F.col("Units").cast("double")).alias("Avg_Unit_Cost"),
        F.col("best.Supplier_ID").alias("Best_Supplier_ID"),
        F.col("best.avg_cost").alias("Best_Unit_Cost"),
        savings.alias("Savings"),
        (F.lit(100.0) * savings / paid).alias("Savings_Pct"),
    )


CHEAPEST_SUPPLIER_SAVINGS_SQL = """
WITH l AS (
  SELECT i.Product_ID, o.Supplier_ID, SUM(i.QuantityOrdered) AS units, SUM(i.QuantityOrdered * i.UnitCost) AS paid
  FROM purchase_order_item i JOIN purchase_order o ON o.ID = i.PurchaseOrder_ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' AND o.Supplier_ID IS NOT NULL
    AND o.OrderDate >= TIMESTAMP '2024-01-01 00:00:00' AND o.OrderDate < TIMESTAMP '2024-12-31 00:00:00'
    AND i.QuantityOrdered > 0 AND i.UnitCost > 0
  GROUP BY 1, 2),
a AS (SELECT *, CAST(paid AS DOUBLE) / CAST(units AS DOUBLE) AS avg_cost,
             row_number() OVER (PARTITION BY Product_ID ORDER BY CAST(paid AS DOUBLE) / CAST(units AS DOUBLE), Supplier_ID) AS rn
      FROM l),
tot AS (SELECT Product_ID, COUNT(*) AS Suppliers, SUM(units) AS Units, SUM(paid) AS Paid FROM a GROUP BY 1)
SELECT tot.Product_ID, CAST(tot.Suppliers AS BIGINT) AS Suppliers, CAST(tot.Units AS BIGINT) AS Units,
       CAST(tot.Paid AS DECIMAL(38,2)) AS Paid,
       CAST(tot.Paid AS DOUBLE) / CAST(tot.Units AS DOUBLE) AS Avg_Unit_Cost,
       a.Supplier_ID AS Best_Supplier_ID, a.avg_cost AS Best_Unit_Cost,
       CAST(tot.Paid AS DOUBLE) - CAST(tot.Units AS DOUBLE) * a.avg_cost AS Savings,
       100.0 * (CAST(tot.Paid AS DOUBLE) - CAST(tot.Units AS DOUBLE) * a.avg_cost) / CAST(tot.Paid AS DOUBLE) AS Savings_Pct
FROM tot JOIN a ON a.Product_ID = tot.Product_ID AND a.rn = 1
"""


def sales_by_weekday_hour(sale: DataFrame) -> DataFrame:
    """Till sales per weekday and hour of day over the whole history.

    Receipts (repeated copies counted once) are grouped by ISO weekday
    (1 = Monday ... 7 = Sunday) and hour of SoldAt: Receipts, Refunds
    (negative amounts), exact Net sales, Avg_Receipt (Net / Receipts) and
    Share_Pct, the slot's share of all net sales (NULL when that total is
    0). Slots without receipts are absent. The busy slots show when the
    shop needs staff at the tills.

    The grouping is combined map side into at most 168 rows per task; the
    share is a window over those aggregated rows only.
    """
    r = sale.dropDuplicates(["ID"])
    slots = r.groupBy(
        (F.weekday(F.col("SoldAt")) + 1).cast("int").alias("Weekday"),
        F.hour(F.col("SoldAt")).cast("int").alias("Hour"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("Receipts"),
        F.count_if(F.col("Amount") < 0).cast("bigint").alias("Refunds"),
        F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(20,2)").alias("Net"),
    )
    total = F.sum("Net").over(Window.partitionBy()).cast("double")
    return slots.select(
        "Weekday", "Hour", "Receipts", "Refunds", "Net",
        (F.col("Net").cast("double") / F.col("Receipts").cast("double")).alias("Avg_Receipt"),
        F.when(total != 0, F.lit(100.0) * F.col("Net").cast("double") / total).alias("Share_Pct"),
    )


SALES_BY_WEEKDAY_HOUR_SQL = """
WITH s AS (
  SELECT CAST(isodow(SoldAt) AS INTEGER) AS Weekday, CAST(hour(SoldAt) AS INTEGER) AS Hour,
         CAST(COUNT(*) AS BIGINT) AS Receipts, CAST(COUNT(*) FILTER (WHERE Amount < 0) AS BIGINT) AS Refunds,
         CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(20,2)) AS Net
  FROM (SELECT DISTINCT ON (ID) * FROM sale_receipt) GROUP BY 1, 2)
SELECT *, CAST(Net AS DOUBLE) / CAST(Receipts AS DOUBLE) AS Avg_Receipt,
       CASE WHEN CAST(SUM(Net) OVER () AS DOUBLE) <> 0
            THEN 100.0 * CAST(Net AS DOUBLE) / CAST(SUM(Net) OVER () AS DOUBLE) END AS Share_Pct
FROM s
"""


def cash_flow_monthly(t: Mapping[str, DataFrame]) -> DataFrame:
    """Money in from the tills against money out for received stock, per month.

    Sales_In sums the month's receipts (repeated copies counted once, refunds
    netted, NULL amounts skipped); Purchases_Out sums the exact line values
    of orders with status 'Received' by the month of their ArrivalDate;
    Net = Sales_In - Purchases_Out and Cumulative_Net its running total
    from the first month. A month with only one side shows 0 for the other.

    Both sides are summed per month with map-side combining; the running
    total is a window over one row per month.
    """
    r = t["sale_receipt"].dropDuplicates(["ID"])
    sales = r.groupBy(F.trunc(F.col("SoldAt").cast("date"), "month").alias("s_month")).agg(
        F.sum("Amount").alias("sales")
    )
    po = t["purchase_order"].where(
        (F.col("Status") == F.lit(ORDER_RECEIVED)) & F.col("ArrivalDate").isNotNull()
    ).select(F.col("ID").alias("o_id"), F.trunc(F.col("ArrivalDate"), "month").alias("p_month"))
    li = t["purchase_order_item"]
    bought = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .groupBy("p_month").agg(F.sum(line_value()).alias("bought"))
    )
    j = sales.join(bought, sales.s_month == bought.p_month, "full").where(
        F.col("s_month").isNotNull() | F.col("p_month").isNotNull()
    )
    sales_in = F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY_SUM)
    out = F.coalesce(F.col("bought"), F.lit(0)).cast(MONEY_SUM)
    monthly = j.select(
        F.coalesce(F.col("s_month"), F.col("p_month")).alias("Month"),
        sales_in.alias("Sales_In"), out.alias("Purchases_Out"), (sales_in - out).cast(MONEY_SUM).alias("Net"),
    )
    running = Window.orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("*", F.sum("Net").over(running).cast(MONEY_SUM).alias("Cumulative_Net"))


CASH_FLOW_MONTHLY_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', SoldAt) AS DATE) AS Month, SUM(Amount) AS sales
  FROM (SELECT DISTINCT ON (ID) * FROM sale_receipt) WHERE SoldAt IS NOT NULL GROUP BY 1),
b AS (
  SELECT CAST(date_trunc('month', o.ArrivalDate) AS DATE) AS Month, SUM(i.QuantityOrdered * i.UnitCost) AS bought
  FROM purchase_order_item i JOIN purchase_order o ON o.ID = i.PurchaseOrder_ID
  WHERE o.Status = 'Received' AND o.ArrivalDate IS NOT NULL GROUP BY 1),
m AS (
  SELECT COALESCE(s.Month, b.Month) AS Month, CAST(COALESCE(s.sales, 0) AS DECIMAL(38,2)) AS Sales_In,
         CAST(COALESCE(b.bought, 0) AS DECIMAL(38,2)) AS Purchases_Out
  FROM s FULL JOIN b ON s.Month = b.Month)
SELECT Month, Sales_In, Purchases_Out, CAST(Sales_In - Purchases_Out AS DECIMAL(38,2)) AS Net,
       CAST(SUM(Sales_In - Purchases_Out) OVER (ORDER BY Month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS Cumulative_Net
FROM m
"""


def purchase_price_index(t: Mapping[str, DataFrame], base_year: int = 2023) -> DataFrame:
    """Monthly purchase price index per category on a fixed basket (Laspeyres).

    Over lines of orders that are not cancelled and are dated, with positive
    quantity and unit cost: each product's base price p0 and quantity q0 are
    its unit-weighted average cost and units in ``base_year``; its price in
    a month is that month's unit-weighted average cost. For each category
    and month, Index = 100 × Σ p × q0 / Σ p0 × q0 over the category's
    products bought both in the base year and in the month (Products counts
    them). The basket stays fixed, so the index moves with prices only, not
    with what was bought; above 100 the category costs more than in the
    base year.

    Lines are summed per (product, month) with map-side combining, so the
    best seller reaches the join with its base as one row per month.
    """
    po = t["purchase_order"].where(not_cancelled() & F.col("OrderDate").isNotNull()).select(
        F.col("ID").alias("o_id"), F.trunc(F.col("OrderDate").cast("date"), "month").alias("Month")
    )
    li = t["purchase_order_item"].where((F.col("QuantityOrdered") > 0) & (F.col("UnitCost") > 0))
    monthly = (
        li.join(po, li.PurchaseOrder_ID == po.o_id, "inner")
        .groupBy("Product_ID", "Month")
        .agg(F.sum("QuantityOrdered").alias("units"), F.sum(line_value()).alias("paid"))
    )
    base = (
        monthly.where(F.year("Month") == F.lit(base_year))
        .groupBy(F.col("Product_ID").alias("b_product"))
        .agg(F.sum("units").alias("q0"), F.sum("paid").alias("paid0"))
    )
    p = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("p_id"), "Category_ID")
    priced = (
        monthly.join(base, monthly.Product_ID == base.b_product, "inner")
        .join(p, monthly.Product_ID == p.p_id, "inner")
        .select(
            "Category_ID", "Month", "Product_ID",
            (F.col("paid").cast("double") / F.col("units").cast("double") * F.col("q0").cast("double")).alias("cur_value"),
            F.col("paid0").cast("double").alias("base_value"),
        )
    )
    return priced.groupBy("Category_ID", "Month").agg(
        F.count(F.lit(1)).cast("bigint").alias("Products"),
        (F.lit(100.0) * F.sum("cur_value") / F.sum("base_value")).alias("Index"),
    )


PURCHASE_PRICE_INDEX_SQL = """
WITH m AS (
  SELECT i.Product_ID, CAST(date_trunc('month', o.OrderDate) AS DATE) AS Month,
         SUM(i.QuantityOrdered) AS units, SUM(i.QuantityOrdered * i.UnitCost) AS paid
  FROM purchase_order_item i JOIN purchase_order o ON o.ID = i.PurchaseOrder_ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' AND o.OrderDate IS NOT NULL AND i.QuantityOrdered > 0 AND i.UnitCost > 0
  GROUP BY 1, 2),
b AS (SELECT Product_ID, SUM(units) AS q0, SUM(paid) AS paid0 FROM m WHERE year(Month) = 2023 GROUP BY 1),
x AS (
  SELECT p.Category_ID, m.Month,
         CAST(m.paid AS DOUBLE) / CAST(m.units AS DOUBLE) * CAST(b.q0 AS DOUBLE) AS cur_value, CAST(b.paid0 AS DOUBLE) AS base_value
  FROM m JOIN b ON b.Product_ID = m.Product_ID JOIN (SELECT DISTINCT ON (ID) * FROM product) p ON p.ID = m.Product_ID)
SELECT Category_ID, Month, CAST(COUNT(*) AS BIGINT) AS Products, 100.0 * SUM(cur_value) / SUM(base_value) AS Index
FROM x GROUP BY 1, 2
"""


def buyer_activity(t: Mapping[str, DataFrame]) -> DataFrame:
    """Purchasing per account and month of order.

    For orders with an order date, per placing account (User_ID) and month:
    Orders placed, Cancelled among them (status exactly 'Cancelled'), Lines
    and exact Spend over the orders that are not cancelled, and Suppliers,
    the distinct suppliers ordered from. Name and Role come from the
    account (NULL for an account that does not exist). Shows who buys how
    much from how many suppliers, and whose orders end up cancelled.

    Lines are summed per order before meeting the headers, and the grouping
    per (account, month) is combined map side, so the service account that
    places many orders costs one row per task and month.
    """
    po = t["purchase_order"].where(F.col("OrderDate").isNotNull()).select(
        F.col("ID").alias("o_id"), "User_ID", "Supplier_ID", "Status",
        F.trunc(F.col("OrderDate").cast("date"), "month").alias("Month"),
    )
    j = po.join(_order_lines(t), "o_id", "left")
    kept = not_cancelled()
    per_month = j.groupBy("User_ID", "Month").agg(
        F.count(F.lit(1)).cast("bigint").alias("Orders"),
        F.count_if(~kept).cast("bigint").alias("Cancelled"),
        F.coalesce(F.sum(F.when(kept, F.col("lines"))), F.lit(0)).cast("bigint").alias("Lines"),
        F.coalesce(F.sum(F.when(kept, F.col("spend"))), F.lit(0)).cast(MONEY_SUM).alias("Spend"),
        F.count_distinct("Supplier_ID").cast("bigint").alias("Suppliers"),
    )
    u = t["app_user"].dropDuplicates(["ID"]).select(F.col("ID").alias("u_id"), "Name", "Role")
    return per_month.join(u, per_month.User_ID == u.u_id, "left").select(
        "User_ID", "Name", "Role", "Month", "Orders", "Cancelled", "Lines", "Spend", "Suppliers"
    )


BUYER_ACTIVITY_SQL = """
WITH l AS (
  SELECT PurchaseOrder_ID, COUNT(*) AS lines, SUM(QuantityOrdered * UnitCost) AS spend
  FROM purchase_order_item GROUP BY 1),
o AS (
  SELECT o.User_ID, o.Supplier_ID, CAST(date_trunc('month', o.OrderDate) AS DATE) AS Month,
         o.Status IS NOT DISTINCT FROM 'Cancelled' AS cancelled, l.lines, l.spend
  FROM purchase_order o LEFT JOIN l ON l.PurchaseOrder_ID = o.ID
  WHERE o.OrderDate IS NOT NULL),
g AS (
  SELECT User_ID, Month, CAST(COUNT(*) AS BIGINT) AS Orders,
         CAST(COUNT(*) FILTER (WHERE cancelled) AS BIGINT) AS Cancelled,
         CAST(COALESCE(SUM(lines) FILTER (WHERE NOT cancelled), 0) AS BIGINT) AS Lines,
         CAST(COALESCE(SUM(spend) FILTER (WHERE NOT cancelled), 0) AS DECIMAL(38,2)) AS Spend,
         CAST(COUNT(DISTINCT Supplier_ID) AS BIGINT) AS Suppliers
  FROM o GROUP BY 1, 2)
SELECT g.User_ID, u.Name, u.Role, g.Month, g.Orders, g.Cancelled, g.Lines, g.Spend, g.Suppliers
FROM g LEFT JOIN (SELECT DISTINCT ON (ID) * FROM app_user) u ON u.ID = g.User_ID
"""


def inbound_schedule(t: Mapping[str, DataFrame], as_of: dt.date | str, weeks: int = 8) -> DataFrame:
    """Deliveries due per week, for the receiving dock and for cash planning.

    Orders in transit (status Approved or Ordered) whose ArrivalDate falls
    in the ``weeks`` weeks from ``as_of`` (as_of <= ArrivalDate < as_of + 7
    × weeks) are grouped by the Monday of their arrival week: Orders,
    Suppliers (distinct), and over their lines Lines, Units and exact Value.
    Orders without lines count as orders with nothing on them. Weeks without
    a delivery are absent.

    Lines are semi-joined to the due orders before they are summed per
    order, so only lines of due orders are shuffled; the weekly step groups
    one row per order.
    """
    start = as_date(as_of)
    end = start + dt.timedelta(days=7 * weeks)
    due = t["purchase_order"].where(
        F.col("Status").isin(*IN_TRANSIT_STATUSES)
        & (F.col("ArrivalDate") >= F.lit(start)) & (F.col("ArrivalDate") < F.lit(end))
    ).select(F.col("ID").alias("o_id"), "Supplier_ID",
             F.date_trunc("week", F.col("ArrivalDate")).cast("date").alias("Week_Start"))
    li = t["purchase_order_item"]
    per_order = (
        li.join(due, li.PurchaseOrder_ID == due.o_id, "left_semi")
        .groupBy(F.col("PurchaseOrder_ID").alias("l_order"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("QuantityOrdered").alias("units"),
             F.sum(line_value()).alias("value"))
    )
    j = due.join(per_order, due.o_id == per_order.l_order, "left")
    return j.groupBy("Week_Start").agg(
        F.count(F.lit(1)).cast("bigint").alias("Orders"),
        F.count_distinct("Supplier_ID").cast("bigint").alias("Suppliers"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("Lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("Units"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM).alias("Value"),
    )


INBOUND_SCHEDULE_SQL = """
WITH due AS (
  SELECT ID, Supplier_ID, CAST(date_trunc('week', ArrivalDate) AS DATE) AS Week_Start FROM purchase_order
  WHERE Status IN ('Approved', 'Ordered') AND ArrivalDate >= DATE '2024-12-01' AND ArrivalDate < DATE '2025-01-26'),
l AS (
  SELECT PurchaseOrder_ID, COUNT(*) AS lines, SUM(QuantityOrdered) AS units, SUM(QuantityOrdered * UnitCost) AS value
  FROM purchase_order_item GROUP BY 1)
SELECT Week_Start, CAST(COUNT(*) AS BIGINT) AS Orders, CAST(COUNT(DISTINCT Supplier_ID) AS BIGINT) AS Suppliers,
       CAST(COALESCE(SUM(lines), 0) AS BIGINT) AS Lines, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS Units,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS Value
FROM due LEFT JOIN l ON l.PurchaseOrder_ID = due.ID GROUP BY 1
"""


def sourcing_coverage(t: Mapping[str, DataFrame]) -> DataFrame:
    """How many suppliers may provide each category's products.

    Per category of the catalog, by the distinct suppliers linked to each
    product in product_supplier: Products, No_Supplier (no link),
    Single_Source (one supplier) and Multi_Source (two or more), and
    Single_Source_Pct of Products. Single-sourced products stop selling
    when their one supplier fails; products without a link cannot be
    reordered at all.

    Links are counted per product before meeting the catalog, so the join
    and the per-category step see one row per product.
    """
    links = t["product_supplier"].groupBy(F.col("Product_ID").alias("l_product")).agg(
        F.count_distinct("Supplier_ID").alias("n")
    )
    p = t["product"].dropDuplicates(["ID"]).select(F.col("ID").alias("Product_ID"), "Category_ID")
    n = F.coalesce(F.col("n"), F.lit(0))
    per_cat = p.join(links, p.Product_ID == links.l_product, "left").groupBy("Category_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("Products"),
        F.count_if(n == 0).cast("bigint").alias("No_Supplier"),
        F.count_if(n == 1).cast("bigint").alias("Single_Source"),
        F.count_if(n >= 2).cast("bigint").alias("Multi_Source"),
    )
    return per_cat.select(
        "*", (F.lit(100.0) * F.col("Single_Source").cast("double") / F.col("Products").cast("double"))
        .alias("Single_Source_Pct"),
    )


SOURCING_COVERAGE_SQL = """
WITH l AS (SELECT Product_ID, COUNT(DISTINCT Supplier_ID) AS n FROM product_supplier GROUP BY 1),
x AS (
  SELECT p.Category_ID, COALESCE(l.n, 0) AS n
  FROM (SELECT DISTINCT ON (ID) * FROM product) p LEFT JOIN l ON l.Product_ID = p.ID)
SELECT Category_ID, CAST(COUNT(*) AS BIGINT) AS Products,
       CAST(COUNT(*) FILTER (WHERE n = 0) AS BIGINT) AS No_Supplier,
       CAST(COUNT(*) FILTER (WHERE n = 1) AS BIGINT) AS Single_Source,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS Multi_Source,
       100.0 * CAST(COUNT(*) FILTER (WHERE n = 1) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS Single_Source_Pct
FROM x GROUP BY 1
"""
