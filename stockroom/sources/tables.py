"""Typed scans of the shop's tables.

Each table lives at ``{root}/{name}.{format}`` (a file or a folder of files)
and is read with its declared schema, never with inference. Reads are lazy:
a table is only resolved when a job touches it, so a report over two tables
never lists the files of the other ten.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from stockroom.schema import SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


class Tables(Mapping[str, DataFrame]):
    """A name → DataFrame mapping over one folder of extracts, read on demand.

    Entries can be replaced (for example by a new snapshot) with ``with_``,
    which returns a new mapping and leaves this one unchanged.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.root is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, merged)


def load_entities(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    """Typed, lazy scans of every table under ``root``."""
    return Tables(spark, root, fmt)


def tables_from(spark: SparkSession, **frames: DataFrame) -> Tables:
    """A mapping over DataFrames already in hand (tests, snapshots)."""
    return Tables(spark, None, "parquet", frames)
