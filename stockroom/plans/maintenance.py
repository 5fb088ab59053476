"""Table maintenance jobs: each writes new snapshots into a fresh folder and
never over its input.

Output folders default to a new run folder under the cluster's shared folder
(:func:`stockroom.session.run_dir`); pass ``out`` to choose another location.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import erasure, maintenance, receiving, resolution
from stockroom.schema import ORDER_CANCELLED, SCHEMAS
from stockroom.session import run_concurrently, run_dir
from stockroom.sources.tables import load_entities

FEED_CUTOFF = "2025-01-01 00:00:00"


def stock_change_upsert_job(spark: SparkSession, root: str, now: str | dt.datetime = FEED_CUTOFF,
                            out: str | None = None) -> DataFrame:
    """Apply the stock change feed to the stock snapshot.

    Writes ``quarantine`` (invalid changes: Seq, ID, raw text) and ``stock``
    (the new snapshot) under ``out`` and returns the snapshot read back.
    """
    target = out or run_dir(spark, "stock_change_upsert")
    t = load_entities(spark, root)
    feed = t["stock_change"]
    maintenance.invalid_changes(feed).write.mode("errorifexists").parquet(f"{target}/quarantine")
    snapshot = maintenance.upsert_stock(t["stock"], feed, now)
    snapshot.write.mode("errorifexists").parquet(f"{target}/stock")
    return spark.read.schema(SCHEMAS["stock"]).parquet(f"{target}/stock")


def delete_rows_job(spark: SparkSession, root: str, table: str, ids: DataFrame,
                    out: str | None = None) -> DataFrame:
    """Delete the allowed ``ids`` of ``table`` with their cascading children.

    Writes the new snapshot of every changed table under ``out`` and returns
    the deleted rows (Table_Name, Row_Key).
    """
    target = out or run_dir(spark, f"delete_{table}")
    t = load_entities(spark, root)
    new, report = maintenance.cascade_delete(t, table, ids)
    report.write.mode("errorifexists").parquet(f"{target}/deleted")
    for name, df in new.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/deleted")


def purge_cancelled_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove cancelled purchase orders and, by the cascading key, their lines.

    Orders have no blocking children, which :func:`maintenance.restrict_delete`
    confirms before anything is removed. Returns row counts before and after.
    """
    target = out or run_dir(spark, "purge_cancelled_orders")
    t = load_entities(spark, root)
    orders = t["purchase_order"]
    ids = orders.where(F.col("Status") == F.lit(ORDER_CANCELLED)).select("ID")
    checked = maintenance.restrict_delete(t, "purchase_order", ids)
    blocked = checked.where(~F.col("Allowed")).limit(1).count()
    if blocked:
        raise RuntimeError("cancelled orders are referenced by restricting child rows")
    new, _ = maintenance.cascade_delete(t, "purchase_order", ids)
    parts = []
    for name in ("purchase_order", "purchase_order_item"):
        new[name].write.mode("errorifexists").parquet(f"{target}/{name}")
        after = spark.read.parquet(f"{target}/{name}")
        # Both counts in one aggregation over the tagged union of old and new rows.
        tagged = t[name].select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
            after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))
        )
        counts = tagged.agg(F.sum("b").cast("bigint").alias("b"), F.sum("a").cast("bigint").alias("a"))
        parts.append(
            counts.select(
                F.lit(name).alias("Table_Name"),
                F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("Rows_Before"),
                F.coalesce(F.col("b") - F.col("a"), F.lit(0)).cast("bigint").alias("Rows_Deleted"),
                F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("Rows_After"),
            )
        )
    return parts[0].unionByName(parts[1])


PURGE_CANCELLED_ORDERS_SQL = """
SELECT 'purchase_order' AS Table_Name, CAST(COUNT(*) AS BIGINT) AS Rows_Before,
       CAST(COUNT(*) FILTER (WHERE Status = 'Cancelled') AS BIGINT) AS Rows_Deleted,
       CAST(COUNT(*) FILTER (WHERE Status IS DISTINCT FROM 'Cancelled') AS BIGINT) AS Rows_After
FROM purchase_order
UNION ALL
SELECT 'purchase_order_item', COUNT(*),
       COUNT(*) FILTER (WHERE PurchaseOrder_ID IN (SELECT ID FROM purchase_order WHERE Status = 'Cancelled')),
       COUNT(*) FILTER (WHERE PurchaseOrder_ID NOT IN (SELECT ID FROM purchase_order WHERE Status = 'Cancelled'))
FROM purchase_order_item
"""


def merge_duplicate_vendors_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge supplier records that are the same business into the one with the lowest ID.

    Writes under ``out``: ``merged`` (each vendor that goes and its survivor),
    ``vendor`` (survivors only), and ``stock``, ``purchase_order`` and
    ``product_supplier`` with the survivors' IDs, each link once. Suppliers that no
    vendor record has stay as they are. Returns one row per survivor with what it
    holds afterwards. A second run on the output finds nothing to merge.
    """
    target = (out or run_dir(spark, "merge_duplicate_vendors")).rstrip("/")
    t = load_entities(spark, root)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
        return spark.read.schema(df.schema).parquet(f"{target}/{name}")

    groups = resolution.vendor_entity_resolution(t["vendor"]).where("Vendor_ID != Entity_ID")
    merged = write("merged", groups.select("Vendor_ID", F.col("Entity_ID").alias("Survivor_ID")))

    def moved(name: str) -> DataFrame:
        rows = t[name]
        survivor = F.coalesce("Survivor_ID", "Supplier_ID").alias("Supplier_ID")
        new = rows.join(merged, F.col("Supplier_ID") == F.col("Vendor_ID"), "left").select(
            *(survivor if c == "Supplier_ID" else F.col(c) for c in rows.columns)
        )
        return new.distinct() if name == "product_supplier" else new

    vendors = t["vendor"].join(merged, F.col("ID") == F.col("Vendor_ID"), "left_anti")
    vendors, stock, orders, links = run_concurrently([
        partial(write, "vendor", vendors), *(partial(write, n, moved(n)) for n in ("stock", "purchase_order", "product_supplier"))
    ])

    def held(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select("Supplier_ID", key).distinct().groupBy("Supplier_ID").agg(F.count(key).alias(name))

    counts = ["Merged", "Stock_Records", "Orders", "Products"]
    return (
        vendors.select(F.col("ID").alias("Supplier_ID"), "Name").distinct()
        .join(merged.groupBy(F.col("Survivor_ID").alias("Supplier_ID")).agg(F.count(F.lit(1)).alias("Merged")), "Supplier_ID", "left")
        .join(held(stock, "ID", "Stock_Records"), "Supplier_ID", "left")
        .join(held(orders, "ID", "Orders"), "Supplier_ID", "left")
        .join(held(links, "Product_ID", "Products"), "Supplier_ID", "left")
        .fillna(0, counts).select("Supplier_ID", "Name", *counts)
    )


def close_received_orders_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Close the purchase orders whose goods have all arrived.

    Writes under ``out``: ``quarantine`` (receipts whose order line or order does
    not exist), ``differences`` (short and over-delivered lines of orders that have
    receipts) and ``purchase_order``, the new snapshot, with the outcome of the
    matching beside the declared columns. Returns that outcome for every order. A
    second run on the output changes nothing.
    """
    target = (out or run_dir(spark, "close_received_orders")).rstrip("/")
    t = load_entities(spark, root)
    matched = receiving.received_lines(t)
    matched.write.mode("errorifexists").parquet(f"{target}/_lines")
    lines = spark.read.schema(matched.schema).parquet(f"{target}/_lines")
    known = t["purchase_order_item"].join(t["purchase_order"].select(F.col("ID").alias("PurchaseOrder_ID")), "PurchaseOrder_ID", "left_semi")
    lost = t["purchase_receipt"].distinct().join(known.select(F.col("ID").alias("PurchaseOrderItem_ID")), "PurchaseOrderItem_ID", "left_anti")
    with_receipts = lines.where("Receipts > 0").select("PurchaseOrder_ID").distinct()
    differing = lines.where("Received != QuantityOrdered").join(with_receipts, "PurchaseOrder_ID", "left_semi")
    orders = receiving.close_received_orders(t, lines)
    outputs = {"quarantine": lost, "differences": differing, "purchase_order": orders}
    run_concurrently([partial(df.write.mode("errorifexists").parquet, f"{target}/{name}") for name, df in outputs.items()])
    return spark.read.schema(orders.schema).parquet(f"{target}/purchase_order").select(
        "ID", "Status", "ArrivalDate", "Closed", "Short_Lines", "Over_Lines"
    )


def erase_accounts_job(spark: SparkSession, root: str, ids: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Erase the personal data of the accounts in ``ids`` (by default every Viewer).

    Writes new ``app_user`` and ``access_log`` tables under ``out``. Accounts keep
    their ID and role, so their purchase orders stay valid; logins keep their time.
    Fails if the written log still holds an erased address. Returns each account
    with its new e-mail, its orders and the logins that named it. A second run on
    the output changes nothing.
    """
    target = (out or run_dir(spark, "erase_accounts")).rstrip("/")
    t = load_entities(spark, root)
    users, log = t["app_user"], t["access_log"]
    ids = users.where(F.col("Role") == F.lit("Viewer")).select("ID") if ids is None else ids
    addresses = erasure.account_addresses(users, ids)
    outputs = {"app_user": erasure.erase_users(users, ids), "access_log": erasure.erase_logins(log, addresses)}
    run_concurrently([partial(df.write.mode("errorifexists").parquet, f"{target}/{name}") for name, df in outputs.items()])
    written = spark.read.schema(SCHEMAS["access_log"]).parquet(f"{target}/access_log")
    if not erasure.logins_by_account(written, addresses).isEmpty():
        raise RuntimeError(f"erased e-mail addresses are left in {target}/access_log")
    orders = t["purchase_order"].groupBy(F.col("User_ID").alias("Account_ID")).agg(F.count(F.lit(1)).alias("Orders"))
    erased = users.join(ids, "ID", "left_semi").select(F.col("ID").alias("Account_ID")).distinct()
    return erased.join(orders, "Account_ID", "left").join(erasure.logins_by_account(log, addresses), "Account_ID", "left").select(
        F.col("Account_ID").alias("ID"), erasure.erased_email(F.col("Account_ID")).alias("Email"),
        F.coalesce("Orders", F.lit(0)).alias("Orders"), F.coalesce("Login_Rows", F.lit(0)).alias("Login_Rows"),
    )
