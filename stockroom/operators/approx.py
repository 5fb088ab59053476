"""Approximate statistics with bounded error, computed with mergeable
sketches (quantile summaries, HyperLogLog++) that Spark combines map side.

* unit-cost quantiles per product: ``percentile_approx`` with accuracy 10,000,
  i.e. a rank error of at most 0.01 % of each product's line count;
* heavy products: exact counts per product (a partial aggregation whose
  state is one counter per product and task) filtered by their share; exact
  counts meet any error bound;
* daily active accounts: a DataSketches HLL sketch per day (lgK 14, about
  0.8 % relative standard error). Unlike HyperLogLog++ it keeps small sets
  in an exact sparse list, so a day with a handful of accounts is not
  misjudged by a register collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def approx_unit_cost_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: line count and approximate 50th, 90th and 99th percentile unit cost."""
    q = F.percentile_approx("UnitCost", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("Product_ID").agg(F.count(F.lit(1)).cast("bigint").alias("Lines"), q.alias("q"))
    return out.select(
        "Product_ID", "Lines",
        F.col("q")[0].cast("decimal(10,2)").alias("P50"),
        F.col("q")[1].cast("decimal(10,2)").alias("P90"),
        F.col("q")[2].cast("decimal(10,2)").alias("P99"),
    )


def approx_heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts."""
    per_product = lines.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1)).alias("N"))
    # The total line count is a single number, read once on the driver.
    n_total = total.first()["N"]
    return per_product.where(F.col("n") >= F.lit(share * n_total)).select(
        "Product_ID", F.col("n").cast("bigint").alias("Lines_Est")
    )


APPROX_HEAVY_PRODUCTS_SQL = """
SELECT Product_ID, CAST(COUNT(*) AS BIGINT) AS Lines_Est FROM purchase_order_item
GROUP BY Product_ID HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM purchase_order_item)
"""


def approx_daily_users(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day with activity: estimated number of distinct accounts."""
    sketches = activity.groupBy(F.col("OccurredAt").cast("date").alias("Day")).agg(
        F.hll_sketch_agg("User_ID", lg_config_k).alias("sketch")
    )
    return sketches.select("Day", F.hll_sketch_estimate("sketch").cast("bigint").alias("Users_Est"))
