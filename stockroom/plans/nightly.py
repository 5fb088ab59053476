"""Nightly jobs that write several tables: the entity load, report
publishing, the dashboard refresh and the index-ordered copies.

Every job writes into a fresh run folder under the cluster's shared folder
unless ``out`` names another location, reads its intermediate results back
from there (which also cuts long lineages), and returns a small summary or
report DataFrame.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import dashboard, history, ledger, quality
from stockroom.operators.reports import LOW_STOCK, VIEWS
from stockroom.plans.dashboard import EXAMPLE_DAY
from stockroom.schema import LOAD_LEVELS, ORDER_PENDING, SCHEMAS
from stockroom.session import run_concurrently, run_dir, saved
from stockroom.sources.catalog import ensure_database, publish_tables, register_views
from stockroom.sources.layout import write_index_layouts
from stockroom.sources.tables import load_entities, read_table, tables_from


def load_entity_snapshot_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the eight entity extracts, validate them parents first, publish
    accepted rows as snapshots and quarantine the rest.

    Every distinct row is written once, to ``<table>/Accepted=true`` (the
    snapshot) or ``<table>/Accepted=false`` (the quarantine) under ``out``, with
    its key and the rules it breaks beside the declared columns. The report
    views are registered over the new snapshot.
    Returns Table_Name, Row_Key, Accepted, Violations for every distinct row.
    """
    target = (out or run_dir(spark, "load_entity_snapshot")).rstrip("/")
    accepted_ids: dict[str, DataFrame] = {}
    snapshots: dict[str, DataFrame] = {}
    reports = []

    def load(table: str) -> tuple[str, DataFrame, DataFrame]:
        path = f"{target}/{table}"
        judged = quality.judge_table(table, read_table(spark, root, table), accepted_ids)
        judged.write.mode("errorifexists").partitionBy("Accepted").parquet(path)
        judged = spark.read.schema(judged.schema).parquet(path)
        snap = judged.where("Accepted").select(*SCHEMAS[table].names)
        return table, snap, judged.select(F.lit(table).alias("Table_Name"), "Row_Key", "Accepted", "Violations")

    # Tables of one level only reference parents of earlier levels, so a
    # level's tables are judged and written side by side.
    for level in LOAD_LEVELS:
        for table, snap, report in run_concurrently([partial(load, table) for table in level]):
            snapshots[table] = snap
            if "ID" in SCHEMAS[table].names:
                accepted_ids[table] = snap.select("ID")
            reports.append(report)
    register_views(tables_from(spark, **snapshots))
    return reduce(lambda a, b: a.unionByName(b), reports)


def load_event_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the event extracts to history tables, each row once.

    Rows go to ``<table>/Accepted=true/Month=...`` under ``out`` (the history), or to
    ``Accepted=false`` (the quarantine) with the references they break. Rows that
    ``out`` holds from an earlier load are left out, so loading the same extracts
    again changes nothing; a rejected row whose parent has come since is accepted.
    Returns how many rows of these extracts were accepted and rejected per month.
    """
    target = (out or run_dir(spark, "load_event_history")).rstrip("/")
    t = load_entities(spark, root)

    def load(table: str) -> DataFrame:
        judged = history.judged_events(t, table)
        report = saved(judged.groupBy(F.lit(table).alias("Table_Name"), "Month").agg(
            F.count_if("Accepted").alias("Loaded"), F.count_if(~F.col("Accepted")).alias("Rejected")
        ), "load_event_history_report")
        new, path = judged, f"{target}/{table}"
        try:
            months = [r.Month for r in report.where("Month is not null").select("Month").collect()]
            stored = spark.read.schema(judged.schema).parquet(path).where(F.col("Month").isNull() | F.col("Month").isin(months))
            known = stored.groupBy(F.col("ID").alias("_ID")).agg(F.max("Accepted").alias("_loaded"))
            new = judged.join(known, (F.col("ID") == F.col("_ID")) & (F.col("_loaded") | ~F.col("Accepted")), "left_anti")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        # Few files per month, however unevenly the rows are spread over the months.
        new.hint("rebalance", "Accepted", "Month").write.mode("append").partitionBy("Accepted", "Month").parquet(path)
        return report

    return reduce(lambda a, b: a.unionByName(b), run_concurrently([partial(load, table) for table in history.EVENT_REFERENCES]))


def stock_ledger_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the daily stock ledger and what it shows to be missing.

    Under ``out``: ``ledger``, ``quarantine`` (goods receipts and till lines that
    cannot be booked, with the reason) and ``negative`` (products whose balance is
    ever below zero, with the first such day). Returns the ledger.
    """
    target = (out or run_dir(spark, "stock_ledger")).rstrip("/")
    t = load_entities(spark, root)
    movements = ledger.stock_movements(t)
    days = ledger.stock_ledger(movements, t["stock"])
    outputs = {"ledger": days, "quarantine": movements.where("Problem is not null")}
    run_concurrently([partial(df.write.mode("errorifexists").parquet, f"{target}/{name}") for name, df in outputs.items()])
    days = spark.read.schema(days.schema).parquet(f"{target}/ledger")
    negative = days.where("Balance < 0").groupBy("Product_ID").agg(F.min("Day").alias("First_Day"))
    negative.write.mode("errorifexists").parquet(f"{target}/negative")
    return days


def publish_report_tables_job(spark: SparkSession, root: str, database: str = "stockroom_reports",
                              location: str | None = None) -> DataFrame:
    """Save the six report views as tables of ``database`` and count their rows.

    The database is created if absent (at ``location``, or in a fresh run
    folder); each table replaces an older copy. The views are also registered
    as temporary views for SQL with bound parameters.
    """
    t = load_entities(spark, root)
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, location or f"{run_dir(spark, 'catalog')}/{database}.db")
    names = publish_tables(spark, {name: view(t) for name, view in VIEWS.items()}, database)
    register_views(t)
    counts = [
        spark.table(qualified).agg(F.count(F.lit(1)).cast("bigint").alias("Row_Count")).select(
            F.lit(name).alias("View_Name"), "Row_Count"
        )
        for name, qualified in zip(VIEWS, names)
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def refresh_dashboard_job(spark: SparkSession, root: str, as_of: str = EXAMPLE_DAY, low: int = LOW_STOCK,
                          out: str | None = None) -> DataFrame:
    """Refresh the dashboard for one day.

    Writes the inventory table, alert feed, sales trend, category shares and
    recent activity under ``out`` and returns the four headline cards as one
    row. On-hand stock is computed once, written, and shared by every figure.
    """
    target = (out or run_dir(spark, "refresh_dashboard")).rstrip("/")
    t = load_entities(spark, root)
    dashboard.on_hand(t).write.mode("errorifexists").parquet(f"{target}/_on_hand")
    t = t.with_(_on_hand=spark.read.parquet(f"{target}/_on_hand"))
    sale = t["sale_receipt"]
    side = {
        "inventory_table": dashboard.inventory_table(t, low),
        "alert_feed": dashboard.alert_feed(t, as_of, low),
        "sales_trend": dashboard.sales_trend(sale, as_of),
        "category_breakdown": dashboard.category_breakdown(t),
        "recent_transactions": dashboard.recent_transactions(t),
    }
    run_concurrently([
        partial(df.write.mode("errorifexists").parquet, f"{target}/{name}") for name, df in side.items()
    ])
    # The four cards come from one aggregation over a tagged union, so no
    # single-row results have to be joined together.
    oh = t["_on_hand"].select(F.lit("sku").alias("k"), F.col("On_Hand").alias("q"),
                             F.lit(None).cast("decimal(10,2)").alias("amt"), F.lit(False).alias("pending"))
    day = dashboard.day_receipts(sale, as_of).select(
        F.lit("sale").alias("k"), F.lit(None).cast("bigint").alias("q"), F.col("Amount").alias("amt"),
        F.lit(False).alias("pending"))
    po = t["purchase_order"].select(
        F.lit("po").alias("k"), F.lit(None).cast("bigint").alias("q"),
        F.lit(None).cast("decimal(10,2)").alias("amt"),
        F.coalesce(F.col("Status") == F.lit(ORDER_PENDING), F.lit(False)).alias("pending"))
    k = F.col("k")
    return oh.unionByName(day).unionByName(po).agg(
        F.count_if(k == "sku").cast("bigint").alias("Total_SKUs"),
        F.count_if((k == "sku") & (F.col("q") > 0) & (F.col("q") < low)).cast("bigint").alias("Low_Stock_Products"),
        F.coalesce(F.sum(F.when(k == "sale", F.col("amt"))), F.lit(0)).cast("decimal(20,2)").alias("Sales"),
        F.count_if((k == "po") & F.col("pending")).cast("bigint").alias("Pending_Orders"),
    )


REFRESH_DASHBOARD_SQL = """
WITH held AS (
  SELECT Product_ID, SUM(Quantity) AS held FROM (SELECT DISTINCT ON (ID) * FROM stock) GROUP BY Product_ID),
oh AS (SELECT p.ID, COALESCE(h.held, 0) AS q FROM (SELECT DISTINCT ID FROM product) p
       LEFT JOIN held h ON h.Product_ID = p.ID)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM oh) AS Total_SKUs,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM oh WHERE q > 0 AND q < 10) AS Low_Stock_Products,
       (SELECT CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(20,2)) FROM
          (SELECT DISTINCT ON (ID) * FROM sale_receipt
           WHERE SoldAt >= TIMESTAMP '2024-06-15' AND SoldAt < TIMESTAMP '2024-06-16')) AS Sales,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM purchase_order WHERE Status = 'Pending') AS Pending_Orders
"""


def clustered_write_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five index-ordered copies and return the stock copy read back."""
    target = (out or run_dir(spark, "clustered_write")).rstrip("/")
    paths = write_index_layouts(load_entities(spark, root), target)
    return spark.read.schema(SCHEMAS["stock"]).parquet(paths["stock_by_product_supplier"])


CLUSTERED_WRITE_SQL = "SELECT * FROM stock"
