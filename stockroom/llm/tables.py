"""Reading the document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def broadcast_ids(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``ids``, one number a row, sent to all executors if there are at most
    ``most`` (8 MB); more are left to a shuffle join. Texts that are joined
    with few documents then stay where they are."""
    return F.broadcast(ids) if ids.count() <= most else ids
