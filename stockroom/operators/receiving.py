"""Goods receipts against purchase orders: what came in, when, and what is missing.

Receipts are summed per order line before anything else, so deliveries in many
parts cost no more than one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import date_literal, distinct_by_id, not_cancelled, utc_date
from stockroom.schema import IN_TRANSIT_STATUSES, ORDER_CANCELLED, ORDER_RECEIVED


def received_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Order lines with ``Received`` (units, returns subtracted, 0 if none) and
    ``Last_Date``, the latest date of their receipts; ``Receipts`` counts these."""
    received = distinct_by_id(t["purchase_receipt"]).groupBy(F.col("PurchaseOrderItem_ID").alias("ID")).agg(
        F.sum("QuantityReceived").alias("Received"), F.max("ReceivedDate").alias("Last_Date"), F.count(F.lit(1)).alias("Receipts")
    )
    return t["purchase_order_item"].join(received, "ID", "left").fillna(0, ["Received", "Receipts"])


def close_received_orders(t: Mapping[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Purchase orders after matching their ``lines`` (from :func:`received_lines`).

    An order is complete if something came in and no line is short. It is then
    closed: its status becomes Received and a missing arrival date the latest date
    of its receipts. Received and cancelled orders stay as they are. Adds
    ``Closed``, ``Short_Lines`` and ``Over_Lines``.
    """
    matched = lines.groupBy(F.col("PurchaseOrder_ID").alias("ID")).agg(
        F.count_if(F.col("Received") < F.col("QuantityOrdered")).alias("Short_Lines"),
        F.count_if(F.col("Received") > F.col("QuantityOrdered")).alias("Over_Lines"),
        F.max(F.col("Received") > 0).alias("some"),
        F.max("Last_Date").alias("Last_Date"),
    )
    orders = t["purchase_order"]
    final = F.coalesce(F.col("Status").isin(ORDER_RECEIVED, ORDER_CANCELLED), F.lit(False))
    closed = F.coalesce(F.col("some") & (F.col("Short_Lines") == 0), F.lit(False)) & ~final
    values = {
        "Status": F.when(F.col("Closed"), F.lit(ORDER_RECEIVED)).otherwise(F.col("Status")),
        "ArrivalDate": F.when(F.col("Closed"), F.coalesce("ArrivalDate", "Last_Date")).otherwise(F.col("ArrivalDate")),
    }
    return orders.join(matched, "ID", "left").withColumn("Closed", closed).select(
        *(values.get(c, F.col(c)).alias(c) for c in orders.columns), "Closed",
        F.coalesce("Short_Lines", F.lit(0)).alias("Short_Lines"), F.coalesce("Over_Lines", F.lit(0)).alias("Over_Lines"),
    )


CLOSE_RECEIVED_ORDERS_SQL = """
WITH l AS (
  SELECT i.PurchaseOrder_ID AS ID, i.QuantityOrdered AS wanted, MAX(r.ReceivedDate) AS last_date,
         COALESCE(SUM(r.QuantityReceived), 0) AS got
  FROM purchase_order_item i LEFT JOIN (SELECT DISTINCT ON (ID) * FROM purchase_receipt) r ON r.PurchaseOrderItem_ID = i.ID
  GROUP BY i.ID, i.PurchaseOrder_ID, i.QuantityOrdered),
m AS (
  SELECT ID, COUNT(*) FILTER (WHERE got < wanted) AS short, COUNT(*) FILTER (WHERE got > wanted) AS over,
         bool_or(got > 0) AS arrived, MAX(last_date) AS last_date FROM l GROUP BY ID),
o AS (
  SELECT p.*, COALESCE(short, 0) AS short, COALESCE(over, 0) AS over, last_date,
         COALESCE(arrived AND short = 0, FALSE) AND COALESCE(Status NOT IN ('Received', 'Cancelled'), TRUE) AS Closed
  FROM purchase_order p LEFT JOIN m USING (ID))
SELECT ID, CASE WHEN Closed THEN 'Received' ELSE Status END AS Status,
       CASE WHEN Closed THEN COALESCE(ArrivalDate, last_date) ELSE ArrivalDate END AS ArrivalDate,
       Closed, short AS Short_Lines, over AS Over_Lines
FROM o
"""


def supplier_fill_rate(t: Mapping[str, DataFrame], as_of: str | dt.date) -> DataFrame:
    """Share of due order lines that each supplier delivered in full and on time, by month due."""
    due = t["purchase_order"].where(not_cancelled() & (F.col("ArrivalDate") <= date_literal(as_of))).select(
        F.col("ID").alias("PurchaseOrder_ID"), "ArrivalDate", "Supplier_ID"
    )
    lines = t["purchase_order_item"].select(F.col("ID").alias("PurchaseOrderItem_ID"), "QuantityOrdered", "PurchaseOrder_ID").join(
        due, "PurchaseOrder_ID"
    )
    receipts = distinct_by_id(t["purchase_receipt"]).select("PurchaseOrderItem_ID", "QuantityReceived", "ReceivedDate")
    total = lambda units: F.coalesce(F.sum(units), F.lit(0)) >= F.col("QuantityOrdered")
    judged = lines.join(receipts, "PurchaseOrderItem_ID", "left").groupBy(
        "PurchaseOrderItem_ID", "Supplier_ID", "ArrivalDate", "QuantityOrdered"
    ).agg(
        total(F.col("QuantityReceived")).alias("full"),
        total(F.when(F.col("ReceivedDate") <= F.col("ArrivalDate"), F.col("QuantityReceived"))).alias("on_time"),
    )
    return judged.groupBy("Supplier_ID", F.trunc("ArrivalDate", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Lines"), F.count_if("full").alias("In_Full"),
        F.count_if(F.col("full") & F.col("on_time")).alias("In_Full_On_Time"),
    ).withColumn("Fill_Rate", F.col("In_Full_On_Time") / F.col("Lines"))


SUPPLIER_FILL_RATE_SQL = """
WITH l AS (
  SELECT i.ID, o.Supplier_ID, o.ArrivalDate, i.QuantityOrdered AS wanted,
         COALESCE(SUM(r.QuantityReceived), 0) AS got,
         COALESCE(SUM(r.QuantityReceived) FILTER (WHERE r.ReceivedDate <= o.ArrivalDate), 0) AS in_time
  FROM purchase_order_item i
  JOIN purchase_order o ON o.ID = i.PurchaseOrder_ID AND o.Status IS DISTINCT FROM 'Cancelled' AND o.ArrivalDate <= DATE '2024-12-31'
  LEFT JOIN (SELECT DISTINCT ON (ID) * FROM purchase_receipt) r ON r.PurchaseOrderItem_ID = i.ID
  GROUP BY ALL)
SELECT Supplier_ID, CAST(date_trunc('month', ArrivalDate) AS DATE) AS Month, COUNT(*) AS Lines,
       COUNT(*) FILTER (WHERE got >= wanted) AS In_Full,
       COUNT(*) FILTER (WHERE got >= wanted AND in_time >= wanted) AS In_Full_On_Time,
       COUNT(*) FILTER (WHERE got >= wanted AND in_time >= wanted) / COUNT(*) AS Fill_Rate
FROM l GROUP BY ALL
"""


def supplier_delivery_survival(t: Mapping[str, DataFrame], as_of: str | dt.date) -> DataFrame:
    """Chance per supplier that an order is still undelivered after so many days (Kaplan–Meier).

    Open orders count as not yet delivered for as long as they have been open.
    Orders are counted per supplier and age first; only these counts, at most one
    per day, are put in order.
    """
    end = date_literal(as_of)
    lines = t["purchase_order_item"].select(F.col("ID").alias("PurchaseOrderItem_ID"), F.col("PurchaseOrder_ID").alias("ID"))
    came = distinct_by_id(t["purchase_receipt"]).where((F.col("QuantityReceived") > 0) & (F.col("ReceivedDate") <= end))
    dated = lines.join(came.select("PurchaseOrderItem_ID", "ReceivedDate"), "PurchaseOrderItem_ID", "left").groupBy("ID").agg(
        F.min("ReceivedDate").alias("came")
    )
    orders = t["purchase_order"].where(F.col("Status").isin(*IN_TRANSIT_STATUSES, ORDER_RECEIVED) & F.col("OrderDate").isNotNull())
    age = F.date_diff(F.coalesce("came", end), utc_date("OrderDate"))
    counts = orders.join(dated, "ID").select("Supplier_ID", age.alias("Days"), F.col("came").isNotNull().alias("here")).where(
        "Days >= 0"
    ).groupBy("Supplier_ID", "Days").agg(F.count(F.lit(1)).alias("n"), F.count_if("here").alias("Delivered"))
    by_age = Window.partitionBy("Supplier_ID").orderBy("Days")
    at_risk = F.sum("n").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return counts.withColumn("At_Risk", at_risk).withColumn(
        "Open_Share", F.product(1 - F.col("Delivered") / F.col("At_Risk")).over(by_age)
    ).where("Delivered > 0").select("Supplier_ID", "Days", "At_Risk", "Delivered", "Open_Share")


SUPPLIER_DELIVERY_SURVIVAL_SQL = """
WITH o AS (
  SELECT o.ID, o.Supplier_ID, CAST(o.OrderDate AS DATE) AS placed, MIN(r.ReceivedDate) AS came
  FROM purchase_order o JOIN purchase_order_item i ON i.PurchaseOrder_ID = o.ID
  LEFT JOIN purchase_receipt r ON r.PurchaseOrderItem_ID = i.ID AND r.QuantityReceived > 0 AND r.ReceivedDate <= DATE '2024-12-31'
  WHERE o.Status IN ('Approved', 'Ordered', 'Received') AND o.OrderDate IS NOT NULL GROUP BY ALL),
a AS (SELECT Supplier_ID, COALESCE(came, DATE '2024-12-31') - placed AS Days, came IS NOT NULL AS here FROM o),
d AS (SELECT DISTINCT Supplier_ID, Days FROM a WHERE here AND Days >= 0),
k AS (
  SELECT d.Supplier_ID, d.Days, COUNT(*) AS At_Risk, COUNT(*) FILTER (WHERE a.here AND a.Days = d.Days) AS Delivered
  FROM d JOIN a ON a.Supplier_ID = d.Supplier_ID AND a.Days >= d.Days GROUP BY ALL)
SELECT Supplier_ID, CAST(Days AS INTEGER) AS Days, At_Risk, Delivered,
       product(1 - Delivered / At_Risk) OVER (PARTITION BY Supplier_ID ORDER BY Days) AS Open_Share
FROM k
"""


def overdue_orders(t: Mapping[str, DataFrame], received: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Purchase orders that were not fully there on their arrival date, and the day they were.

    ``received`` has the units (``Units``) that came in per order line
    (``PurchaseOrderItem_ID``) and ``ReceivedDate``. Going through its days in
    order, a line becomes complete or, by a return, incomplete again; an order is
    complete on the first day on which all its lines are.
    """
    end = date_literal(as_of)
    due = t["purchase_order"].where(not_cancelled() & (F.col("ArrivalDate") < end)).select(
        F.col("ID").alias("PurchaseOrder_ID"), "Supplier_ID", "ArrivalDate"
    )
    lines = t["purchase_order_item"].select(F.col("ID").alias("PurchaseOrderItem_ID"), "QuantityOrdered", "PurchaseOrder_ID").join(due, "PurchaseOrder_ID")
    days = lines.join(received.where(F.col("ReceivedDate") <= end), "PurchaseOrderItem_ID")
    by_day = Window.partitionBy("PurchaseOrderItem_ID").orderBy("ReceivedDate")
    complete = (F.sum("Units").over(by_day) >= F.col("QuantityOrdered")).cast("int")
    before = F.lag("complete", 1).over(by_day)
    turns = days.withColumn("complete", complete).withColumn(
        "turn", F.col("complete") - F.coalesce(before, (F.col("QuantityOrdered") <= 0).cast("int"))
    ).groupBy("PurchaseOrder_ID", "ArrivalDate", "ReceivedDate").agg(F.sum("turn").alias("turn"))

    in_time = days.where("ReceivedDate <= ArrivalDate").groupBy("PurchaseOrderItem_ID").agg(F.sum("Units").alias("in_time"))
    missing = F.col("QuantityOrdered") - F.coalesce("in_time", F.lit(0))
    orders = lines.join(in_time, "PurchaseOrderItem_ID", "left").groupBy("PurchaseOrder_ID", "Supplier_ID", "ArrivalDate").agg(
        F.count_if(missing > 0).alias("Overdue_Lines"), F.sum(F.greatest(missing, F.lit(0))).cast("bigint").alias("Missing_Units"),
        F.count_if(F.col("QuantityOrdered") > 0).alias("open"),  # lines that are incomplete without any receipt
    ).where("Overdue_Lines > 0")
    so_far = F.sum("turn").over(Window.partitionBy("PurchaseOrder_ID").orderBy("ReceivedDate"))
    done = turns.withColumn("done", so_far).join(orders.select("PurchaseOrder_ID", "open"), "PurchaseOrder_ID").where(
        "ReceivedDate > ArrivalDate and done = open"
    ).groupBy("PurchaseOrder_ID").agg(F.min("ReceivedDate").alias("Completed_On"))
    return orders.join(done, "PurchaseOrder_ID", "left").select(
        F.col("PurchaseOrder_ID").alias("ID"), "Supplier_ID", "ArrivalDate", "Overdue_Lines", "Missing_Units", "Completed_On"
    )


OVERDUE_ORDERS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (ID) * FROM purchase_receipt WHERE QuantityReceived IS NOT NULL AND ReceivedDate <= DATE '2024-12-31'),
l AS (
  SELECT o.ID, o.Supplier_ID, o.ArrivalDate, i.ID AS line, i.QuantityOrdered AS wanted
  FROM purchase_order o JOIN purchase_order_item i ON i.PurchaseOrder_ID = o.ID
  WHERE o.Status IS DISTINCT FROM 'Cancelled' AND o.ArrivalDate < DATE '2024-12-31'),
d AS (
  SELECT ID, ArrivalDate AS Day FROM l UNION
  SELECT l.ID, r.ReceivedDate FROM l JOIN r ON r.PurchaseOrderItem_ID = l.line WHERE r.ReceivedDate > l.ArrivalDate),
s AS (
  SELECT l.ID, l.Supplier_ID, l.ArrivalDate, l.line, d.Day, GREATEST(0, l.wanted - COALESCE(SUM(r.QuantityReceived), 0)) AS missing
  FROM d JOIN l USING (ID) LEFT JOIN r ON r.PurchaseOrderItem_ID = l.line AND r.ReceivedDate <= d.Day
  GROUP BY l.ID, l.Supplier_ID, l.ArrivalDate, l.line, l.wanted, d.Day),
o AS (
  SELECT ID, Supplier_ID, ArrivalDate, Day, COUNT(*) FILTER (WHERE missing > 0) AS n, SUM(missing) AS units FROM s GROUP BY ALL)
SELECT a.ID, a.Supplier_ID, a.ArrivalDate, a.n AS Overdue_Lines, CAST(a.units AS BIGINT) AS Missing_Units,
       (SELECT MIN(b.Day) FROM o b WHERE b.ID = a.ID AND b.Day > a.ArrivalDate AND b.n = 0) AS Completed_On
FROM o a WHERE a.Day = a.ArrivalDate AND a.n > 0
"""
