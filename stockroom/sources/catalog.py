"""Publishing tables and views to Spark's catalog.

``publish_tables`` saves DataFrames as tables of a catalog database, creating
the database if it is absent and replacing older copies (external tables over
freshly written folders, so replacing a copy never deletes files). ``register_views``
exposes the six reports under replaceable temporary view names, so analysts
can query them with SQL and bound parameters::

    register_views(spark, tables)
    spark.sql("SELECT * FROM purchase_history WHERE Order_Number = :n", args={"n": 42})
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators.reports import VIEWS
from stockroom.session import run_concurrently, run_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database if it does not exist yet."""
    db = _checked(database)
    if spark.catalog.databaseExists(db):
        return
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                   location: str | None = None, out: str | None = None) -> list[str]:
    """Save each DataFrame as table ``database.name``, replacing an older copy.

    The data goes to a new folder (``out``, or a fresh run folder in the
    shared folder), one subfolder per table, and each table is registered as
    an external Parquet table over its subfolder. Replacing an older copy
    only drops that table's catalog entry: its files stay where they are,
    since this job did not write them. An older *managed* table of the same
    name is refused instead, because dropping it would delete its data.
    ``location`` is used only when the database has to be created. Returns
    the qualified table names.
    """
    ensure_database(spark, database, location)
    target = (out or run_dir(spark, f"published_{_checked(database)}")).rstrip("/")
    names = {name: f"{_checked(database)}.{_checked(name)}" for name in tables}
    # The tables are independent: their writes run side by side.
    run_concurrently([
        partial(df.write.mode("errorifexists").parquet, f"{target}/{name}") for name, df in tables.items()
    ])
    for name, qualified in names.items():
        if spark.catalog.tableExists(qualified):
            kind = spark.catalog.getTable(qualified).tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{qualified} is a {kind.lower()} table; drop it before publishing over it")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=f"{target}/{name}", source="parquet", schema=tables[name].schema)
    return list(names.values())


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register the six report views over ``tables`` as temporary views."""
    names = []
    for name, view in VIEWS.items():
        view(tables).createOrReplaceTempView(name)
        names.append(name)
    return names


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL over registered views with named parameters bound safely."""
    return spark.sql(sql, args=params or None)
