"""Tagging login attempts as they arrive.

A stream–static join: the access log is read as a file stream and left-joined
to the accounts table (one account per e-mail compared ignoring case and
accents, the lowest ID winning), which does not change during the run. Each
tagged row is appended to a Parquet sink; the sink's log and the checkpoint
together make the output exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators.lookups import resolve_roles
from stockroom.sources.tables import Tables
from stockroom.streaming.common import table_stream


def start_access_tagging(spark: SparkSession, root: str, accounts: Tables, out: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ID, User_ID and Access for every arriving access-log row to ``out``."""
    attempts = table_stream(spark, root, "access_log", max_files_per_trigger)
    tagged = resolve_roles(accounts, attempts)
    w = tagged.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def tagged_attempts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
