"""Figures of the stock dashboard: headline cards, the inventory table,
alerts, the sales chart, category shares and the recent-activity list.

On-hand stock of a product is the sum of non-NULL quantities over its
distinct stock rows (by ID), 0 when it has none; negative quantities count as
given. It is computed once per product with a map-side-combined aggregation
and then joined to the (much smaller) product table.

Reporting days are arguments; a day's window is the half-open range
``[day 00:00, next day 00:00)`` on UTC ``timestamp_ntz`` values, which Parquet
can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import as_date, date_literal, ntz_literal, percent_half_up
from stockroom.operators.reports import LOW_STOCK
from stockroom.schema import ACTIVITY_KINDS, IN_TRANSIT_STATUSES, ORDER_PENDING


def on_hand(t: Mapping[str, DataFrame]) -> DataFrame:
    """Product_ID, Category_ID and On_Hand for every distinct product.

    When the mapping already holds ``_on_hand`` (written once by a job that
    draws several figures), that table is used instead of recomputing it.
    """
    if "_on_hand" in t:
        return t["_on_hand"]
    held = (
        t["stock"].dropDuplicates(["ID"])
        .groupBy("Product_ID")
        .agg(F.sum("Quantity").cast("bigint").alias("held"))
    )
    p = t["product"].select(F.col("ID").alias("Product_ID"), "Category_ID").dropDuplicates(["Product_ID"])
    return p.join(held, "Product_ID", "left").select(
        "Product_ID", "Category_ID", F.coalesce(F.col("held"), F.lit(0).cast("bigint")).alias("On_Hand")
    )


ON_HAND_SQL = """
WITH held AS (
  SELECT Product_ID, CAST(SUM(Quantity) AS BIGINT) AS held
  FROM (SELECT DISTINCT ON (ID) * FROM stock) GROUP BY Product_ID),
onhand AS (
  SELECT p.ID AS Product_ID, p.Category_ID, COALESCE(h.held, 0) AS On_Hand
  FROM (SELECT DISTINCT ON (ID) * FROM product) p LEFT JOIN held h ON h.Product_ID = p.ID)
"""


def total_skus(t: Mapping[str, DataFrame]) -> DataFrame:
    """Number of distinct product IDs."""
    return t["product"].agg(F.count_distinct("ID").cast("bigint").alias("Total_SKUs"))


TOTAL_SKUS_SQL = "SELECT CAST(COUNT(DISTINCT ID) AS BIGINT) AS Total_SKUs FROM product"


def low_stock_count(t: Mapping[str, DataFrame], low: int = LOW_STOCK) -> DataFrame:
    """Number of products whose on-hand stock is above 0 and below ``low``."""
    oh = on_hand(t)
    return oh.agg(
        F.count_if((F.col("On_Hand") > 0) & (F.col("On_Hand") < low)).cast("bigint").alias("Low_Stock_Products")
    )


LOW_STOCK_COUNT_SQL = ON_HAND_SQL + """
SELECT CAST(COUNT(*) FILTER (WHERE On_Hand > 0 AND On_Hand < 10) AS BIGINT) AS Low_Stock_Products FROM onhand
"""


def day_receipts(sale: DataFrame, day: dt.date | str) -> DataFrame:
    """Distinct receipts (by ID) of one UTC day."""
    d = as_date(day)
    return _day_receipts(sale, d, d + dt.timedelta(days=1))


def _day_receipts(sale: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Distinct receipts (by ID) sold in ``[start, end_exclusive)``. The time
    filter comes first so it reaches the scan."""
    return sale.where(
        (F.col("SoldAt") >= ntz_literal(start)) & (F.col("SoldAt") < ntz_literal(end_exclusive))
    ).dropDuplicates(["ID"])


def sales_today(sale: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Total of one day's receipts, refunds included; 0.00 when there are none."""
    day = as_date(as_of)
    r = _day_receipts(sale, day, day + dt.timedelta(days=1))
    return r.agg(F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(20,2)").alias("Sales"))


SALES_TODAY_SQL = """
SELECT CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(20,2)) AS Sales
FROM (SELECT DISTINCT ON (ID) * FROM sale_receipt
      WHERE SoldAt >= TIMESTAMP '2024-06-15' AND SoldAt < TIMESTAMP '2024-06-16')
"""


def pending_orders(t: Mapping[str, DataFrame]) -> DataFrame:
    """Number of purchase orders whose status is exactly 'Pending'."""
    return t["purchase_order"].agg(
        F.count_if(F.col("Status") == F.lit(ORDER_PENDING)).cast("bigint").alias("Pending_Orders")
    )


PENDING_ORDERS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE Status = 'Pending') AS BIGINT) AS Pending_Orders FROM purchase_order
"""


def inventory_table(
    t: Mapping[str, DataFrame], low: int = LOW_STOCK, prefixes: Mapping[str, str] | None = None
) -> DataFrame:
    """One line per product: SKU, name, category, on-hand quantity and status.

    The SKU is a prefix, a hyphen and the product ID padded to at least three
    digits. The prefix comes from ``prefixes`` (category name → prefix) when it
    names the category, else from the category name's first three characters
    in upper case. Products of a missing category have no SKU.
    """
    oh = on_hand(t)
    c = t["category"].select(F.col("ID").alias("c_id"), F.col("Name").alias("Category"))
    p = t["product"].select(F.col("ID").alias("p_id"), F.col("Name").alias("Product"))
    j = oh.join(p, oh.Product_ID == p.p_id, "inner").join(c, F.col("Category_ID") == c.c_id, "left")
    default_prefix = F.upper(F.substring(F.col("Category"), 1, 3))
    if prefixes:
        mapping = F.create_map(*[F.lit(x) for kv in prefixes.items() for x in kv])
        prefix = F.coalesce(F.element_at(mapping, F.col("Category")), default_prefix)
    else:
        prefix = default_prefix
    sku = F.when(
        F.col("Category").isNotNull(),
        F.concat(prefix, F.lit("-"), F.format_string("%03d", F.col("Product_ID"))),
    )
    return j.select(
        "Product_ID",
        sku.alias("SKU"),
        "Product",
        "Category",
        F.col("On_Hand").alias("Qty"),
        F.when(F.col("On_Hand") == 0, F.lit("Out of Stock"))
        .when(F.col("On_Hand") < low, F.lit("Reorder Soon"))
        .otherwise(F.lit("In Stock"))
        .alias("Status"),
    )


INVENTORY_TABLE_SQL = ON_HAND_SQL + """
SELECT o.Product_ID,
       CASE WHEN c.Name IS NOT NULL THEN upper(substring(c.Name, 1, 3)) || '-' || printf('%03d', o.Product_ID) END AS SKU,
       p.Name AS Product, c.Name AS Category, o.On_Hand AS Qty,
       CASE WHEN o.On_Hand = 0 THEN 'Out of Stock' WHEN o.On_Hand < 10 THEN 'Reorder Soon' ELSE 'In Stock' END AS Status
FROM onhand o JOIN product p ON p.ID = o.Product_ID LEFT JOIN category c ON c.ID = o.Category_ID
"""


def stock_alerts(
    t: Mapping[str, DataFrame], low: int = LOW_STOCK, prefixes: Mapping[str, str] | None = None
) -> DataFrame:
    """Critical alerts for products out of stock, warnings for those due for reorder."""
    inv = inventory_table(t, low, prefixes).where(
        F.col("SKU").isNotNull() & F.col("Status").isin("Out of Stock", "Reorder Soon")
    )
    critical = F.col("Status") == F.lit("Out of Stock")
    return inv.select(
        "Product_ID",
        F.when(critical, F.lit("critical")).otherwise(F.lit("warning")).alias("Severity"),
        F.col("SKU").alias("Subject"),
        F.when(critical, F.concat(F.col("SKU"), F.lit(" is OUT OF STOCK")))
        .otherwise(F.concat(F.col("SKU"), F.lit(" needs reorder soon")))
        .alias("Message"),
    )


STOCK_ALERTS_SQL = ON_HAND_SQL + """,
inv AS (
  SELECT o.Product_ID,
         CASE WHEN c.Name IS NOT NULL THEN upper(substring(c.Name, 1, 3)) || '-' || printf('%03d', o.Product_ID) END AS SKU,
         o.On_Hand AS Qty
  FROM onhand o JOIN product p ON p.ID = o.Product_ID LEFT JOIN category c ON c.ID = o.Category_ID)
SELECT Product_ID,
       CASE WHEN Qty = 0 THEN 'critical' ELSE 'warning' END AS Severity,
       SKU AS Subject,
       CASE WHEN Qty = 0 THEN SKU || ' is OUT OF STOCK' ELSE SKU || ' needs reorder soon' END AS Message
FROM inv WHERE SKU IS NOT NULL AND Qty < 10
"""


def arriving_shipments(t: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Approved or ordered purchase orders due the day after ``as_of``."""
    due = as_date(as_of) + dt.timedelta(days=1)
    po = t["purchase_order"].where(
        (F.col("ArrivalDate") == date_literal(due)) & F.col("Status").isin(*IN_TRANSIT_STATUSES)
    )
    v = t["vendor"].select(F.col("ID").alias("v_id"), F.col("Name").alias("Supplier"))
    return po.join(v, po.Supplier_ID == v.v_id, "inner").select(
        F.col("ID").alias("Order_Number"), "Supplier", "ArrivalDate"
    )


ARRIVING_SHIPMENTS_SQL = """
SELECT o.ID AS Order_Number, v.Name AS Supplier, o.ArrivalDate
FROM purchase_order o JOIN vendor v ON o.Supplier_ID = v.ID
WHERE o.Status IN ('Approved', 'Ordered') AND o.ArrivalDate = DATE '2024-06-16'
"""


def alert_feed(
    t: Mapping[str, DataFrame], as_of: dt.date | str, low: int = LOW_STOCK,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stock alerts plus one notice per shipment arriving tomorrow, in priority
    order (critical, warning, info), then by subject in code-point order."""
    alerts = stock_alerts(t, low, prefixes).select(
        F.when(F.col("Severity") == "critical", F.lit(1)).otherwise(F.lit(2)).alias("Priority"),
        "Severity", "Subject", "Message",
    )
    ships = arriving_shipments(t, as_of).select(
        F.lit(3).alias("Priority"),
        F.lit("info").alias("Severity"),
        F.col("Order_Number").cast("string").alias("Subject"),
        F.lit("New shipment arriving tomorrow").alias("Message"),
    )
    return alerts.unionByName(ships).orderBy("Priority", "Subject")


ALERT_FEED_SQL = STOCK_ALERTS_SQL.replace(
    "SELECT Product_ID,\n       CASE WHEN Qty = 0 THEN 'critical'",
    "SELECT CASE WHEN Qty = 0 THEN 1 ELSE 2 END AS Priority,\n       CASE WHEN Qty = 0 THEN 'critical'",
) + """
UNION ALL
SELECT 3, 'info', CAST(o.ID AS VARCHAR), 'New shipment arriving tomorrow'
FROM purchase_order o JOIN vendor v ON o.Supplier_ID = v.ID
WHERE o.Status IN ('Approved', 'Ordered') AND o.ArrivalDate = DATE '2024-06-16'
ORDER BY 1, 3 COLLATE C
"""


def sales_trend(sale: DataFrame, as_of: dt.date | str, days: int = 6) -> DataFrame:
    """Daily sales for the ``days`` days ending on ``as_of``, every day present,
    each as a percentage of the window's largest day (NULL when that is not
    above zero)."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    spark = sale.sparkSession
    spine = spark.range(days).select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("Day"))
    daily = (
        _day_receipts(sale, start, end + dt.timedelta(days=1))
        .groupBy(F.col("SoldAt").cast("date").alias("d"))
        .agg(F.sum("Amount").alias("amt"))
    )
    filled = spine.join(daily, spine.Day == daily.d, "left").select(
        "Day", F.coalesce(F.col("amt"), F.lit(0)).cast("decimal(20,2)").alias("Sales")
    )
    # The window runs over at most ``days`` aggregated rows.
    top = F.max("Sales").over(Window.partitionBy(F.lit(0)))
    return filled.select(
        "Day", "Sales", F.when(top > 0, percent_half_up(F.col("Sales"), top)).alias("Pct_Of_Max")
    )


SALES_TREND_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS Day FROM range(DATE '2024-06-10', DATE '2024-06-16', INTERVAL 1 DAY) t(d)),
r AS (SELECT DISTINCT ON (ID) * FROM sale_receipt WHERE SoldAt >= TIMESTAMP '2024-06-10' AND SoldAt < TIMESTAMP '2024-06-16'),
daily AS (SELECT CAST(SoldAt AS DATE) AS d, SUM(Amount) AS amt FROM r GROUP BY 1),
f AS (SELECT Day, CAST(COALESCE(amt, 0) AS DECIMAL(20,2)) AS Sales FROM days LEFT JOIN daily ON d = Day),
m AS (SELECT MAX(Sales) AS top FROM f)
SELECT Day, Sales,
       CASE WHEN top > 0 THEN CAST(sign(Sales) * ((CAST(abs(Sales) * 100 AS HUGEINT) * 20000 + CAST(top * 100 AS HUGEINT))
                                  // (2 * CAST(top * 100 AS HUGEINT))) / 100 AS DECIMAL(7,2)) END AS Pct_Of_Max
FROM f, m
"""


def category_breakdown(t: Mapping[str, DataFrame], measure: str = "units") -> DataFrame:
    """Each category's share of on-hand units (``"units"``) or of products
    (``"products"``), in percent to two places; empty categories included."""
    if measure not in ("units", "products"):
        raise ValueError("measure must be 'units' or 'products'")
    oh = on_hand(t)
    per_cat = oh.groupBy("Category_ID").agg(
        (F.sum("On_Hand") if measure == "units" else F.count(F.lit(1))).cast("bigint").alias("v")
    )
    c = t["category"].dropDuplicates(["ID"]).select(F.col("ID").alias("Category_ID"), F.col("Name").alias("Category"))
    rows = c.join(per_cat, "Category_ID", "left").select(
        "Category_ID", "Category", F.coalesce(F.col("v"), F.lit(0).cast("bigint")).alias("Value")
    )
    # The window runs over one aggregated row per category.
    total = F.sum("Value").over(Window.partitionBy(F.lit(0)))
    return rows.select("Category_ID", "Category", "Value", percent_half_up(F.col("Value"), total).alias("Share_Pct"))


CATEGORY_BREAKDOWN_SQL = ON_HAND_SQL + """,
cat AS (SELECT DISTINCT ON (ID) ID, Name FROM category),
v AS (
  SELECT c.ID AS Category_ID, c.Name AS Category, CAST(COALESCE(SUM(o.On_Hand), 0) AS BIGINT) AS Value
  FROM cat c LEFT JOIN onhand o ON o.Category_ID = c.ID GROUP BY 1, 2),
tot AS (SELECT SUM(Value) AS total FROM v)
SELECT Category_ID, Category, Value,
       CASE WHEN total <> 0 THEN CAST(sign(Value) * sign(total) * ((CAST(abs(Value) AS HUGEINT) * 20000 + CAST(abs(total) AS HUGEINT))
                                     // (2 * CAST(abs(total) AS HUGEINT))) / 100 AS DECIMAL(7,2)) END AS Share_Pct
FROM v, tot
"""


_PHRASES = {
    "stock_added": ("added new ", " stock"),
    "sold": ("sold ", ""),
    "stock_updated": ("updated ", " inventory"),
}


def recent_transactions(t: Mapping[str, DataFrame], n: int = 4) -> DataFrame:
    """The ``n`` latest transactions (by time, then ID) worded as sentences.

    The latest rows are picked first (each partition keeps its own top ``n``),
    so the account and product lookups only join ``n`` rows.
    """
    a = (
        t["activity_log"].where(F.col("Kind").isin(*ACTIVITY_KINDS))
        .dropDuplicates(["ID"])
        .orderBy(F.col("OccurredAt").desc(), F.col("ID").desc())
        .limit(n)
    )
    u = t["app_user"].select(F.col("ID").alias("u_id"), "Role")
    p = t["product"].select(F.col("ID").alias("p_id"), F.col("Name").alias("pname"))
    j = a.join(u, a.User_ID == u.u_id, "left").join(p, a.Product_ID == p.p_id, "left")
    kind = F.col("Kind")
    phrase = F.when(kind == "order_processed", F.concat(F.lit("processed order #"), F.col("Order_ID").cast("string")))
    for k, (before, after) in _PHRASES.items():
        phrase = phrase.when(kind == k, F.concat(F.lit(before), F.col("pname"), F.lit(after)))
    message = F.when(F.col("u_id").isNotNull(), F.concat(F.col("Role"), F.lit(" "), phrase))
    return j.select("ID", "OccurredAt", message.alias("Message"))


RECENT_TRANSACTIONS_SQL = """
WITH a AS (
  SELECT * FROM (SELECT DISTINCT ON (ID) * FROM activity_log
                 WHERE Kind IN ('stock_added', 'sold', 'stock_updated', 'order_processed'))
  ORDER BY OccurredAt DESC, ID DESC LIMIT 4)
SELECT a.ID, a.OccurredAt,
       CASE WHEN u.ID IS NOT NULL THEN
         u.Role || ' ' ||
           CASE a.Kind WHEN 'order_processed' THEN 'processed order #' || CAST(a.Order_ID AS VARCHAR)
                       WHEN 'stock_added' THEN 'added new ' || p.Name || ' stock'
                       WHEN 'sold' THEN 'sold ' || p.Name
                       WHEN 'stock_updated' THEN 'updated ' || p.Name || ' inventory' END
       END AS Message
FROM a LEFT JOIN app_user u ON a.User_ID = u.ID LEFT JOIN product p ON a.Product_ID = p.ID
"""
