"""Exact order statistics that stay safe when one key holds a third of all rows.

Spark's exact ``median``/``percentile`` aggregate keeps every distinct value
of a group in an in-memory map that cannot spill. Here the rows are first
counted per (key, value), a map-side-combined aggregation hashed on both
columns, so no key is concentrated yet. A window over those counts, sorted
by value within each key, then gives each value's rank range. The window
holds one row per distinct value (never one per input row), and sorts spill
to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _middle_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """The one or two rows of distinct values per key that hold the middle ranks."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    ranked = counts.select(
        key, value, "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_hi"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    first = F.col("_hi") - F.col("_c") + 1
    holds = ((first <= lo_rank) & (F.col("_hi") >= lo_rank)) | ((first <= hi_rank) & (F.col("_hi") >= hi_rank))
    return ranked.where(holds)


def exact_median(df: DataFrame, key: str, value: str, alias: str = "median") -> DataFrame:
    """Per ``key``: the median of ``value`` (NULLs ignored) as a double, the
    mean of the two middle values for an even count."""
    return _middle_values(df, key, value).groupBy(key).agg(
        ((F.min(value).cast("double") + F.max(value).cast("double")) / 2).alias(alias)
    )


def exact_median_decimal(df: DataFrame, key: str, value: str, alias: str = "median", scale: int = 3) -> DataFrame:
    """As :func:`exact_median`, but exact in decimals: for values with two
    decimal places the median has at most three."""
    return _middle_values(df, key, value).groupBy(key).agg(
        ((F.min(value) + F.max(value)) / 2).cast(f"decimal(38,{scale})").alias(alias)
    )
