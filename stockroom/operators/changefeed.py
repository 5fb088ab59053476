"""History of stock quantities from the change feed.

Only applicable changes count: distinct Seq rows whose quantity is NULL or
one to nine ASCII digits after trimming (see :mod:`stockroom.functions.feed`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.common import as_date, as_datetime, ntz_literal
from stockroom.functions.sequence import lead_along
from stockroom.operators.maintenance import valid_changes


def stock_quantity_history(feed: DataFrame) -> DataFrame:
    """One row per applicable change: its quantity and validity interval.

    ``Valid_To`` is the ChangedAt of the next applicable change of the same
    stock ID in Seq order (NULL for the last). Late rows can give a
    ``Valid_To`` before ``Valid_From``; they are kept as they are.

    Seq is unique after de-duplication, so the next change is found per
    chunk of consecutive Seq values (:func:`lead_along`): a stock record
    with a third of all changes is spread over many tasks.
    """
    c = valid_changes(feed).select("ID", "Seq", "Quantity", F.col("ChangedAt").alias("Valid_From"))
    return lead_along(c, "ID", "Seq", "Valid_From", "Valid_To").select(
        "ID", "Seq", "Quantity", "Valid_From", "Valid_To"
    )


STOCK_QUANTITY_HISTORY_SQL = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT ON (Seq) * FROM stock_change)
  WHERE Quantity IS NULL OR regexp_full_match(trim(Quantity), '[0-9]{1,9}'))
SELECT ID, Seq, CAST(trim(Quantity) AS INTEGER) AS Quantity, ChangedAt AS Valid_From,
       lead(ChangedAt) OVER (PARTITION BY ID ORDER BY Seq) AS Valid_To
FROM c
"""


def stock_as_of(feed: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Quantity of each stock record as of ``at``: its latest applicable change
    by ChangedAt (ties to the higher Seq) among those at or before ``at``.

    A grouped ``max`` over (ChangedAt, Seq), combined map side.
    """
    c = valid_changes(feed).where(F.col("ChangedAt") <= ntz_literal(as_datetime(at)))
    best = c.groupBy("ID").agg(F.max(F.struct("ChangedAt", "Seq", "Quantity")).alias("b"))
    return best.select("ID", F.col("b.Quantity").alias("Quantity"), F.col("b.Seq").alias("Seq"))


STOCK_AS_OF_SQL = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT ON (Seq) * FROM stock_change)
  WHERE (Quantity IS NULL OR regexp_full_match(trim(Quantity), '[0-9]{1,9}'))
    AND ChangedAt <= TIMESTAMP '2024-06-30 00:00:00')
SELECT ID, CAST(trim(Quantity) AS INTEGER) AS Quantity, Seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY ChangedAt DESC, Seq DESC) AS rn FROM c)
WHERE rn = 1
"""


def _month_of(col: str) -> Column:
    return F.trunc(F.col(col).cast("date"), "month")


def stock_turnover(t: Mapping[str, DataFrame]) -> DataFrame:
    """Sales against stock on hand per category and month.

    Units_Sold counts the month's distinct 'sold' transactions of the
    category's products (the log records one transaction per unit, with no
    quantity). On_Hand_End is the category's stock at the end of the month:
    the stock snapshot is the starting state, and each stock record then
    holds the quantity of its latest applicable change (by ChangedAt, ties
    to the higher Seq) in the product that change names; NULL counts as 0.
    Turnover is Units_Sold / On_Hand_End when stock is positive. One row per
    category and month with a sale or a stock change.

    Nothing is expanded to a record × month grid. Each record's last change
    per month becomes a delta (+new quantity in its product, -previous
    quantity in the previous product) and a running sum of the deltas over
    months gives on-hand. The per-record window holds one row per month with
    changes and the per-category window one row per month, however many
    changes or sales a record or category has.
    """
    changes = valid_changes(t["stock_change"])
    last = changes.groupBy("ID", _month_of("ChangedAt").alias("Month")).agg(
        F.max(F.struct("ChangedAt", "Seq", "Quantity", "Product_ID")).alias("w")
    ).select("ID", "Month", F.col("w.Quantity").alias("q"), F.col("w.Product_ID").alias("p"))
    start = t["stock"].dropDuplicates(["ID"]).select(
        "ID", F.lit(None).cast("date").alias("Month"), F.col("Quantity").alias("q"), F.col("Product_ID").alias("p")
    )
    w = Window.partitionBy("ID").orderBy(F.col("Month").asc_nulls_first())
    steps = last.unionByName(start).select(
        "Month", "q", "p", F.lag("q").over(w).alias("pq"), F.lag("p").over(w).alias("pp"),
        (F.row_number().over(w) > 1).alias("has_prev"),
    )
    deltas = steps.select(F.col("p").alias("Product_ID"), "Month", F.coalesce("q", F.lit(0)).cast("bigint").alias("dq")).unionByName(
        steps.where("has_prev").select(
            F.col("pp").alias("Product_ID"), "Month", (-F.coalesce("pq", F.lit(0))).cast("bigint").alias("dq")
        )
    ).groupBy("Product_ID", "Month").agg(F.sum("dq").alias("dq"), F.lit(0).cast("bigint").alias("n"))
    sold = (
        t["activity_log"].where(F.col("Kind") == F.lit("sold")).select("ID", "OccurredAt", "Product_ID").distinct()
        .groupBy("Product_ID", _month_of("OccurredAt").alias("Month"))
        .agg(F.lit(0).cast("bigint").alias("dq"), F.count(F.lit(1)).alias("n"))
    )
    categories = t["product"].select(F.col("ID").alias("Product_ID"), "Category_ID")
    per_month = (
        deltas.unionByName(sold).join(categories, "Product_ID", "inner")
        .groupBy("Category_ID", "Month").agg(F.sum("dq").alias("dq"), F.sum("n").alias("n"))
    )
    running = Window.partitionBy("Category_ID").orderBy(F.col("Month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    on_hand = F.sum("dq").over(running)
    out = per_month.select("Category_ID", "Month", F.col("n").cast("bigint").alias("Units_Sold"),
                           on_hand.cast("bigint").alias("On_Hand_End"))
    return out.where(F.col("Month").isNotNull()).select(
        "*",
        F.when(F.col("On_Hand_End") > 0, F.col("Units_Sold").cast("double") / F.col("On_Hand_End")).alias("Turnover"),
    )


STOCK_TURNOVER_SQL = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT ON (Seq) * FROM stock_change)
  WHERE Quantity IS NULL OR regexp_full_match(trim(Quantity), '[0-9]{1,9}')),
last AS (
  SELECT ID, Month, q, p FROM (
    SELECT ID, CAST(date_trunc('month', ChangedAt) AS DATE) AS Month, CAST(trim(Quantity) AS INTEGER) AS q,
           Product_ID AS p,
           row_number() OVER (PARTITION BY ID, date_trunc('month', ChangedAt) ORDER BY ChangedAt DESC, Seq DESC) AS rn
    FROM c)
  WHERE rn = 1),
start AS (SELECT ID, DATE '0001-01-01' AS Month, Quantity AS q, Product_ID AS p FROM (SELECT DISTINCT ON (ID) * FROM stock)),
s AS (SELECT * FROM last UNION ALL SELECT * FROM start),
d AS (
  SELECT Month, q, p, lag(q) OVER w AS pq, lag(p) OVER w AS pp, row_number() OVER w AS k
  FROM s WINDOW w AS (PARTITION BY ID ORDER BY Month)),
delta AS (
  SELECT p AS Product_ID, Month, COALESCE(q, 0) AS dq, 0 AS n FROM d
  UNION ALL
  SELECT pp, Month, -COALESCE(pq, 0), 0 FROM d WHERE k > 1),
sold AS (
  SELECT Product_ID, CAST(date_trunc('month', OccurredAt) AS DATE) AS Month, 0 AS dq, 1 AS n
  FROM (SELECT DISTINCT ID, OccurredAt, Product_ID FROM activity_log WHERE Kind = 'sold')),
m AS (
  SELECT pr.Category_ID, x.Month, SUM(x.dq) AS dq, SUM(x.n) AS n
  FROM (SELECT * FROM delta UNION ALL SELECT * FROM sold) x JOIN product pr ON pr.ID = x.Product_ID
  GROUP BY 1, 2),
r AS (SELECT *, SUM(dq) OVER (PARTITION BY Category_ID ORDER BY Month ROWS UNBOUNDED PRECEDING) AS oh FROM m)
SELECT Category_ID, Month, CAST(n AS BIGINT) AS Units_Sold, CAST(oh AS BIGINT) AS On_Hand_End,
       CASE WHEN oh > 0 THEN CAST(n AS DOUBLE) / CAST(oh AS DOUBLE) END AS Turnover
FROM r WHERE Month > DATE '0001-01-01'
"""


def stockout_days(t: Mapping[str, DataFrame], start: dt.date | str = "2023-01-01",
                  end: dt.date | str = "2025-01-01") -> DataFrame:
    """Days each product ended out of stock, per month of [start, end).

    The stock snapshot is the state at ``start``; each stock record then
    holds, at the end of each day, the quantity of its latest applicable
    change of that day or before (by ChangedAt, ties to the higher Seq) in
    the product that change names, NULL counting as 0; changes before
    ``start`` are folded into the first day and changes from ``end`` on are
    ignored. A catalog product is out of stock on a day that ends with its
    summed quantity at or below 0 (also when it has no stock record at all).
    One row per product and month with such days: Days_Out, Days (the days
    of the month inside the period) and Out_Pct, to measure availability
    and find products that keep running dry.

    Nothing is expanded to a record × day grid. Each record's last change
    per day becomes deltas (+new quantity in its product, -previous quantity
    in the previous product); a running sum per product over the days with
    deltas gives end-of-day stock, ``lead`` gives how long each level holds,
    and out-of-stock stretches are split over the months they cover. Each
    window holds at most one row per day of a record or product.
    """
    first, stop = as_date(start), as_date(end)
    first_lit, stop_lit = F.lit(first), F.lit(stop)
    changes = valid_changes(t["stock_change"]).where(F.col("ChangedAt") < ntz_literal(stop))
    day = F.greatest(F.col("ChangedAt").cast("date"), first_lit)
    last = changes.groupBy("ID", day.alias("Day")).agg(
        F.max(F.struct("ChangedAt", "Seq", "Quantity", "Product_ID")).alias("w")
    ).select("ID", "Day", F.col("w.Quantity").alias("q"), F.col("w.Product_ID").alias("p"))
    snapshot = t["stock"].dropDuplicates(["ID"]).select(
        "ID", F.lit(None).cast("date").alias("Day"), F.col("Quantity").alias("q"), F.col("Product_ID").alias("p")
    )
    w = Window.partitionBy("ID").orderBy(F.col("Day").asc_nulls_first())
    steps = last.unionByName(snapshot).select(
        F.coalesce(F.col("Day"), first_lit).alias("Day"), "q", "p",
        F.lag("q").over(w).alias("pq"), F.lag("p").over(w).alias("pp"), (F.row_number().over(w) > 1).alias("has_prev"),
    )
    catalog = t["product"].select(F.col("ID").alias("Product_ID")).distinct()
    deltas = (
        steps.select(F.col("p").alias("Product_ID"), "Day", F.coalesce("q", F.lit(0)).cast("bigint").alias("dq"))
        .unionByName(steps.where("has_prev").select(
            F.col("pp").alias("Product_ID"), "Day", (-F.coalesce("pq", F.lit(0))).cast("bigint").alias("dq")))
        .unionByName(catalog.select("Product_ID", first_lit.alias("Day"), F.lit(0).cast("bigint").alias("dq")))
        .join(catalog, "Product_ID", "left_semi")
        .groupBy("Product_ID", "Day").agg(F.sum("dq").alias("dq"))
    )
    pw = Window.partitionBy("Product_ID").orderBy("Day")
    levels = deltas.select(
        "Product_ID", "Day",
        F.sum("dq").over(pw.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("level"),
        F.coalesce(F.lead("Day").over(pw), stop_lit).alias("until"),
    )
    out = levels.where((F.col("level") <= 0) & (F.col("Day") < F.col("until")))
    months = out.select(
        "Product_ID", "Day", "until",
        F.explode(F.sequence(F.trunc("Day", "month"), F.trunc(F.date_sub("until", 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("Month"),
    )
    month_end = F.add_months(F.col("Month"), 1)
    overlap = F.datediff(F.least(F.col("until"), month_end), F.greatest(F.col("Day"), F.col("Month")))
    per_month = months.groupBy("Product_ID", "Month").agg(F.sum(overlap).cast("int").alias("Days_Out"))
    days = F.datediff(F.least(stop_lit, month_end), F.greatest(first_lit, F.col("Month"))).cast("int")
    return per_month.select(
        "Product_ID", "Month", "Days_Out", days.alias("Days"),
        (F.lit(100.0) * F.col("Days_Out").cast("double") / days.cast("double")).alias("Out_Pct"),
    )


STOCKOUT_DAYS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT DISTINCT ON (Seq) * FROM stock_change)
  WHERE (Quantity IS NULL OR regexp_full_match(trim(Quantity), '[0-9]{1,9}'))
    AND ChangedAt < TIMESTAMP '2025-01-01 00:00:00'),
last AS (
  SELECT ID, Day, q, p FROM (
    SELECT ID, GREATEST(CAST(ChangedAt AS DATE), DATE '2023-01-01') AS Day, CAST(trim(Quantity) AS INTEGER) AS q,
           Product_ID AS p,
           row_number() OVER (PARTITION BY ID, GREATEST(CAST(ChangedAt AS DATE), DATE '2023-01-01')
                              ORDER BY ChangedAt DESC, Seq DESC) AS rn
    FROM c)
  WHERE rn = 1),
snap AS (SELECT ID, CAST(NULL AS DATE) AS Day, Quantity AS q, Product_ID AS p FROM (SELECT DISTINCT ON (ID) * FROM stock)),
s AS (SELECT * FROM last UNION ALL SELECT * FROM snap),
d AS (
  SELECT COALESCE(Day, DATE '2023-01-01') AS Day, q, p, lag(q) OVER w AS pq, lag(p) OVER w AS pp, row_number() OVER w AS k
  FROM s WINDOW w AS (PARTITION BY ID ORDER BY Day NULLS FIRST)),
delta AS (
  SELECT p AS Product_ID, Day, COALESCE(q, 0) AS dq FROM d
  UNION ALL SELECT pp, Day, -COALESCE(pq, 0) FROM d WHERE k > 1
  UNION ALL SELECT DISTINCT ID, DATE '2023-01-01', 0 FROM product),
pd AS (SELECT Product_ID, Day, SUM(dq) AS dq FROM delta WHERE Product_ID IN (SELECT ID FROM product) GROUP BY 1, 2),
r AS (
  SELECT Product_ID, Day, SUM(dq) OVER (PARTITION BY Product_ID ORDER BY Day ROWS UNBOUNDED PRECEDING) AS level,
         COALESCE(lead(Day) OVER (PARTITION BY Product_ID ORDER BY Day), DATE '2025-01-01') AS until
  FROM pd),
o AS (SELECT * FROM r WHERE level <= 0 AND Day < until),
m AS (
  SELECT Product_ID, Day, until,
         CAST(unnest(generate_series(date_trunc('month', Day), date_trunc('month', until - 1), INTERVAL 1 MONTH)) AS DATE) AS Month
  FROM o),
pm AS (
  SELECT Product_ID, Month,
         CAST(SUM(LEAST(until, CAST(Month + INTERVAL 1 MONTH AS DATE)) - GREATEST(Day, Month)) AS INTEGER) AS Days_Out
  FROM m GROUP BY 1, 2)
SELECT Product_ID, Month, Days_Out,
       CAST(LEAST(DATE '2025-01-01', CAST(Month + INTERVAL 1 MONTH AS DATE)) - GREATEST(DATE '2023-01-01', Month) AS INTEGER) AS Days,
       100.0 * Days_Out / CAST(LEAST(DATE '2025-01-01', CAST(Month + INTERVAL 1 MONTH AS DATE)) - GREATEST(DATE '2023-01-01', Month) AS DOUBLE)
         AS Out_Pct
FROM pm
"""
