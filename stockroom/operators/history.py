"""History tables of the shop's events: which month each row belongs to and whether its references hold."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.common import dealt, distinct_by_id, utc_date
from stockroom.operators.quality import orphans

# References of each event table: column and the table whose ID it names.
EVENT_REFERENCES: dict[str, dict[str, str]] = {
    "sale_receipt": {},
    "sale_line": {"SaleReceipt_ID": "sale_receipt", "Product_ID": "product"},
    "purchase_receipt": {"PurchaseOrderItem_ID": "purchase_order_item"},
    "activity_log": {"User_ID": "app_user", "Product_ID": "product", "Order_ID": "purchase_order"},
}
# When an event took place; a till line takes the time of its receipt.
EVENT_TIMES = {"sale_receipt": "SoldAt", "purchase_receipt": "ReceivedDate", "activity_log": "OccurredAt"}


def judged_events(t: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Rows of an event table, each once, with ``Broken`` (names of the columns
    whose value no parent row has), ``Accepted`` (none is broken) and ``Month``.

    Broken references are found apart and joined by the row's own ID, so rows
    without a reference, or with the same one, do not meet in one task.
    """
    rows = distinct_by_id(t[table])
    columns, references = rows.columns, EVENT_REFERENCES[table]
    names = F.array().cast("array<string>")
    if references:
        broken = reduce(DataFrame.unionAll, [
            orphans(t[table].select("ID", column), column, t[parent].select("ID")).select("ID", F.lit(column).alias("_column"))
            for column, parent in references.items()
        ])
        flags = [F.bool_or(F.col("_column") == column).alias(f"_{column}") for column in references]
        rows = rows.join(broken.groupBy("ID").agg(*flags), "ID", "left")
        names = F.array_compact(F.array(*[F.when(F.col(f"_{column}"), F.lit(column)) for column in references]))
    if table not in EVENT_TIMES:
        receipts = dealt(t["sale_receipt"].select(F.col("ID").alias("SaleReceipt_ID"), "SoldAt"), "SaleReceipt_ID")
        rows = rows.join(receipts.groupBy("SaleReceipt_ID").agg(F.min("SoldAt").alias("_SoldAt")), "SaleReceipt_ID", "left")
    month = F.trunc(utc_date(EVENT_TIMES.get(table, "_SoldAt")), "month")
    return rows.withColumn("Broken", names).select(*columns, "Broken", (F.size("Broken") == 0).alias("Accepted"), month.alias("Month"))


EVENT_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (ID) * FROM sale_receipt),
e AS (
  SELECT 'sale_receipt' AS Table_Name, SoldAt AS happened, FALSE AS broken FROM h
  UNION ALL
  SELECT 'sale_line', h.SoldAt, (l.SaleReceipt_ID IS NOT NULL AND h.ID IS NULL) OR
         (l.Product_ID IS NOT NULL AND NOT EXISTS (FROM product p WHERE p.ID = l.Product_ID))
  FROM (SELECT DISTINCT ON (ID) * FROM sale_line) l LEFT JOIN h ON h.ID = l.SaleReceipt_ID
  UNION ALL
  SELECT 'purchase_receipt', ReceivedDate, PurchaseOrderItem_ID IS NOT NULL AND
         NOT EXISTS (FROM purchase_order_item i WHERE i.ID = PurchaseOrderItem_ID)
  FROM (SELECT DISTINCT ON (ID) * FROM purchase_receipt)
  UNION ALL
  SELECT 'activity_log', OccurredAt,
         (User_ID IS NOT NULL AND NOT EXISTS (FROM app_user u WHERE u.ID = User_ID)) OR
         (Product_ID IS NOT NULL AND NOT EXISTS (FROM product p WHERE p.ID = Product_ID)) OR
         (Order_ID IS NOT NULL AND NOT EXISTS (FROM purchase_order o WHERE o.ID = Order_ID))
  FROM (SELECT DISTINCT ON (ID) * FROM activity_log))
SELECT Table_Name, CAST(date_trunc('month', happened) AS DATE) AS Month,
       COUNT(*) FILTER (WHERE NOT broken) AS Loaded, COUNT(*) FILTER (WHERE broken) AS Rejected
FROM e GROUP BY ALL
"""
