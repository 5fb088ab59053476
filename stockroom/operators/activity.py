"""Transaction-log analytics: per-account activity and daily active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.schema import ACTIVITY_KINDS


def user_activity_pivot(activity: DataFrame) -> DataFrame:
    """Per account: one count column per transaction kind, plus ``Other``.

    Conditional counts in a single aggregation (rather than ``pivot``, which
    first needs the distinct kinds) keep it to one pass and one shuffle.
    """
    a = activity.distinct()
    kind = F.col("Kind")
    counts = [F.count_if(kind == k).cast("bigint").alias(k.title()) for k in ACTIVITY_KINDS]
    other = F.count_if(~F.coalesce(kind.isin(*ACTIVITY_KINDS), F.lit(False))).cast("bigint").alias("Other")
    out = a.groupBy("User_ID").agg(*counts, other)
    return out.select(
        "User_ID",
        F.col("Stock_Added"), F.col("Sold"), F.col("Stock_Updated"), F.col("Order_Processed"), "Other",
    )


USER_ACTIVITY_PIVOT_SQL = """
SELECT User_ID,
       CAST(COUNT(*) FILTER (WHERE Kind = 'stock_added') AS BIGINT) AS Stock_Added,
       CAST(COUNT(*) FILTER (WHERE Kind = 'sold') AS BIGINT) AS Sold,
       CAST(COUNT(*) FILTER (WHERE Kind = 'stock_updated') AS BIGINT) AS Stock_Updated,
       CAST(COUNT(*) FILTER (WHERE Kind = 'order_processed') AS BIGINT) AS Order_Processed,
       CAST(COUNT(*) FILTER (WHERE Kind IS NULL OR Kind NOT IN ('stock_added', 'sold', 'stock_updated', 'order_processed')) AS BIGINT) AS Other
FROM (SELECT DISTINCT * FROM activity_log) GROUP BY User_ID
"""


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per UTC day with activity: distinct accounts and number of events.

    Events are counted per (day, account) first; the second aggregation then
    counts accounts and sums events, so no distinct-count state is needed.
    """
    a = activity.distinct()
    per_user = a.groupBy(F.col("OccurredAt").cast("date").alias("Day"), "User_ID").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("Day").agg(
        F.count("User_ID").cast("bigint").alias("Active_Users"),
        F.sum("n").cast("bigint").alias("Events"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(OccurredAt AS DATE) AS Day, CAST(COUNT(DISTINCT User_ID) AS BIGINT) AS Active_Users,
       CAST(COUNT(*) AS BIGINT) AS Events
FROM (SELECT DISTINCT * FROM activity_log) GROUP BY 1
"""
