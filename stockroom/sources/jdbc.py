"""Parallel ingest of an operational table over JDBC.

The shop's tables live in a relational database. ``jdbc_ingest`` reads one
table with several concurrent connections, each fetching one key range, so a
large table loads in parallel instead of through a single cursor. The ranges
cover every key: the first also takes keys below the lower bound and NULL
keys, the last takes keys above the upper bound. Credentials come from the
caller in ``properties``; connection failures raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``partitions`` ranges.

    Together they select every row exactly once, NULL keys included.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if upper < lower:
        raise ValueError("upper must not be below lower")
    if partitions == 1:
        return ["1=1"]
    span = upper - lower + 1
    step = max(1, -(-span // partitions))
    bounds = [lower + i * step for i in range(1, partitions) if lower + i * step <= upper]
    preds = []
    prev = None
    for b in bounds:
        if prev is None:
            preds.append(f"{column} < {b} OR {column} IS NULL")
        else:
            preds.append(f"{column} >= {prev} AND {column} < {b}")
        prev = b
    preds.append(f"{column} >= {prev}" if prev is not None else "1=1")
    return preds


def jdbc_ingest(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: dict[str, str] | None = None,
                fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in ``partitions`` key ranges of ``column``.

    ``lower`` and ``upper`` only shape the ranges; no row is filtered out.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, predicates=key_range_predicates(column, lower, upper, partitions),
                           properties=props)
