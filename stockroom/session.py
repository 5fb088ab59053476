"""Session helpers: recommended settings and the shared work folder.

Jobs that write snapshots or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is
read from the session and only filled in when unset (local runs and tests).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings that the library's jobs are written for. AQE re-plans joins at run
# time (broadcast when a side proves small, split skewed partitions) and
# coalesces the many small shuffle partitions of small inputs.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember which rows they have seen; on disk that need not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stockroom", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). When neither is set, a local session uses a folder under
    its SQL warehouse and registers it as the checkpoint folder; on a cluster
    that folder could be on one machine only, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    chosen = f"{warehouse}/_stockroom_work"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, not the steps before.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the local file system."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))


def run_concurrently(tasks: Sequence[Callable[[], T]], max_workers: int | None = None) -> list[T]:
    """Run independent driver-side steps (each submitting its own Spark jobs)
    from a thread pool and return their results in order.

    Spark schedules jobs from different threads side by side, so several
    small writes fill the cluster together instead of one after another.
    The first failure is raised once every step has finished.
    """
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures)
        return [f.result() for f in futures]
