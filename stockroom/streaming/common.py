"""Building blocks shared by the streaming jobs.

Sources
    :func:`table_stream` reads one of the shop's tables as a file stream with
    its declared schema, so new files dropped into the table's folder arrive
    as new micro-batches.

Event time
    The tables hold UTC wall-clock times (``timestamp_ntz``); watermarks need
    instants. :func:`to_instant` and :func:`to_wall_clock` convert between the
    two exactly, whatever the session time zone.

Tables kept current
    Each micro-batch appends its rows, with the number of the batch, to plain
    Parquet. :func:`newest_rows` reads them back and takes the row of the latest
    batch for each key. A batch that is replayed after a crash has the same
    number and rows, so it changes nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.common import instant_to_ntz, ntz_to_instant
from stockroom.schema import SCHEMAS
from stockroom.session import local_path
from stockroom.sources.tables import table_path


def _is_single_file(path: str) -> bool:
    """True when ``path`` is one local file rather than a folder of files.

    Tables written by Spark are folders; single-file extracts appear in local
    test data. Remote paths are treated as folders.
    """
    if "://" in path and not path.startswith("file:"):
        return False
    return os.path.isfile(local_path(path))


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``root``, with its declared schema.

    A table stored as a folder is watched as such; a table stored as a single
    file is watched through its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(root.rstrip("/"))
    return reader.load(path)


def to_instant(spark: SparkSession, col: Column | str) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as the instant it denotes."""
    return ntz_to_instant(col)


def to_wall_clock(spark: SparkSession, col: Column | str) -> Column:
    """An instant as UTC wall-clock ``timestamp_ntz``."""
    return instant_to_ntz(col)


def append_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to the table at ``path``."""
    batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def appended_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended at ``path`` with their ``_batch``; none if nothing was."""
    stored = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    try:
        return spark.read.schema(stored).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], stored)
        raise


def newest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The row of the latest micro-batch for each key."""
    rows = appended_rows(spark, path, schema)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.names), "_batch").alias("row"))
    return newest.select("row.*")
