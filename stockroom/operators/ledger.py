"""Stock movements per product and day: what came in, what was sold and what was left.

Goods receipts and till lines are summed per product and day before they meet,
so the best seller has as many rows as it has days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import dealt, distinct_by_id, utc_date


def stock_movements(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each goods receipt and till line once: ``Table_Name``, ``ID``, ``Product_ID``,
    ``Day``, ``Received``, ``Sold`` and ``Problem``, which says why it cannot be
    booked (NULL if it can)."""
    lines = dealt(t["purchase_order_item"].select(F.col("ID").alias("PurchaseOrderItem_ID"), "Product_ID", F.lit(True).alias("known")), "PurchaseOrderItem_ID")
    sold = dealt(t["sale_receipt"].select(F.col("ID").alias("SaleReceipt_ID"), utc_date("SoldAt").alias("Day")), "SaleReceipt_ID")
    receipts = sold.groupBy("SaleReceipt_ID").agg(F.min("Day").alias("Day"), F.lit(True).alias("known"))

    def problem(missing: str, quantity: str) -> Column:
        return (
            F.when(F.col("known").isNull(), F.lit(missing))
            .when(F.col(quantity).isNull(), F.lit("no quantity"))
            .when(F.col("Day").isNull(), F.lit("no date"))
        )

    def movements(name: str, rows: DataFrame, received: Column, sold: Column, why: Column) -> DataFrame:
        return rows.select(
            F.lit(name).alias("Table_Name"), "ID", "Product_ID", "Day",
            received.cast("bigint").alias("Received"), sold.cast("bigint").alias("Sold"), why.alias("Problem"),
        )

    nothing = F.lit(0)
    came = distinct_by_id(t["purchase_receipt"]).withColumnRenamed("ReceivedDate", "Day").join(lines, "PurchaseOrderItem_ID", "left")
    went = distinct_by_id(t["sale_line"]).join(receipts, "SaleReceipt_ID", "left")
    return movements("purchase_receipt", came, F.col("QuantityReceived"), nothing, problem("no such order line", "QuantityReceived")).union(
        movements("sale_line", went, nothing, F.col("Quantity"), problem("no such till receipt", "Quantity"))
    )


def stock_ledger(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Units received and sold per product and day, with the balance at its end.

    The stock on hand is the balance of a product's last day. Earlier ones follow
    from it by taking back what was booked later, so a missing booking shows as a
    negative balance.
    """
    booked = dealt(movements.where("Problem is null").select("Product_ID", "Day", "Received", "Sold"), "Product_ID", "Day")
    days = dealt(booked.groupBy("Product_ID", "Day").agg(F.sum("Received").alias("Received"), F.sum("Sold").alias("Sold")), "Product_ID")
    on_hand = distinct_by_id(stock).groupBy("Product_ID").agg(F.sum("Quantity").alias("On_Hand"))
    later = Window.partitionBy("Product_ID").orderBy("Day").rowsBetween(1, Window.unboundedFollowing)
    booked_later = F.coalesce(F.sum(F.col("Received") - F.col("Sold")).over(later), F.lit(0))
    return days.withColumn("later", booked_later).join(on_hand, "Product_ID", "left").select(
        "Product_ID", "Day", "Received", "Sold", (F.coalesce("On_Hand", F.lit(0)) - F.col("later")).alias("Balance")
    )


STOCK_LEDGER_SQL = """
WITH b AS (
  SELECT i.Product_ID, r.ReceivedDate AS Day, r.QuantityReceived AS came, 0 AS went
  FROM (SELECT DISTINCT ON (ID) * FROM purchase_receipt) r JOIN purchase_order_item i ON i.ID = r.PurchaseOrderItem_ID
  WHERE r.QuantityReceived IS NOT NULL AND r.ReceivedDate IS NOT NULL
  UNION ALL
  SELECT l.Product_ID, CAST(h.SoldAt AS DATE), 0, l.Quantity
  FROM (SELECT DISTINCT ON (ID) * FROM sale_line) l JOIN (SELECT DISTINCT ON (ID) * FROM sale_receipt) h ON h.ID = l.SaleReceipt_ID),
d AS (SELECT Product_ID, Day, SUM(came) AS Received, SUM(went) AS Sold FROM b GROUP BY ALL),
s AS (SELECT Product_ID, SUM(Quantity) AS held FROM (SELECT DISTINCT ON (ID) * FROM stock) GROUP BY Product_ID)
SELECT d.Product_ID, Day, CAST(Received AS BIGINT) AS Received, CAST(Sold AS BIGINT) AS Sold,
       CAST(COALESCE(held, 0) - SUM(Received - Sold) OVER (PARTITION BY d.Product_ID)
            + SUM(Received - Sold) OVER (PARTITION BY d.Product_ID ORDER BY Day) AS BIGINT) AS Balance
FROM d LEFT JOIN s ON s.Product_ID = d.Product_ID
"""
