"""Write rules of the source schema, as bulk table maintenance.

Parquet tables have no UPDATE, DELETE, MERGE or identity columns, so each
rule returns a new snapshot (a DataFrame) that the caller writes to a new
location, never over its own input:

* :func:`apply_defaults` fills columns an insert batch omits;
* :func:`assign_ids` gives new rows consecutive auto-increment IDs;
* :func:`upsert_stock` applies the stock change feed (latest change wins);
* :func:`restrict_delete` / :func:`cascade_delete` delete parents the way the
  source's foreign keys allow, with their cascading children.

"now" is always an argument, so a rerun gives the same snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.common import as_datetime, ntz_literal, row_key
from stockroom.functions.feed import upsert_quantity_valid, upsert_quantity_value
from stockroom.functions.sequence import running_sum
from stockroom.schema import DEFAULTS, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, ForeignKey
from stockroom.session import saved


def apply_defaults(table: str, batch: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Fill the columns that ``batch`` omits with the table's declared defaults.

    Only absent columns are filled; a column the batch supplies is never
    changed, even where it holds NULL. The result has the table's declared
    columns in order (columns without a default that are absent become NULL).
    """
    schema = SCHEMAS[table]
    present = set(batch.columns)
    out = []
    for field in schema.fields:
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        if default == "now":
            if now is None:
                raise ValueError(f"{table}.{field.name} defaults to the insert time: pass now")
            value: Column = ntz_literal(as_datetime(now))
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*out)


def assign_ids(
    existing: DataFrame,
    batch: DataFrame,
    order_by: list[str],
    high_water: int = 0,
    id_col: str = "ID",
) -> DataFrame:
    """Give batch rows without an ID consecutive IDs above every used one.

    Let M be the largest of the existing IDs, the IDs the batch already
    carries and ``high_water`` (pass the table's auto-increment counter so
    deleted IDs are not reused). Rows whose ID is NULL get M+1, M+2, ... in
    ``order_by`` order, which must be a total order.

    Numbering is distributed (:func:`running_sum`): the rows are
    range-partitioned on ``order_by``, checkpointed so that the sampled
    range boundaries cannot change between passes, and counted per
    partition. Each row's ID is M + (rows in earlier partitions) + its
    position in its own partition. No step moves all rows to one task.
    """
    used = existing.select(F.col(id_col).alias("_id")).unionByName(batch.select(F.col(id_col).alias("_id")))
    # A single number comes back to the driver: the largest ID in use.
    top = used.agg(F.max("_id")).first()[0]
    base = max(int(top) if top is not None else 0, int(high_water))
    keep = batch.where(F.col(id_col).isNotNull())
    todo = batch.where(F.col(id_col).isNull())
    ranked = running_sum(todo, [F.col(c) for c in order_by], None, None, "_rank")
    assigned = ranked.withColumn(id_col, (F.lit(base) + F.col("_rank")).cast("bigint"))
    return keep.unionByName(assigned.select(*batch.columns))


# --- stock change feed ------------------------------------------------------

def valid_changes(feed: DataFrame) -> DataFrame:
    """Distinct changes (by Seq) whose quantity may be applied, parsed to int."""
    return (
        feed.dropDuplicates(["Seq"])
        .where(upsert_quantity_valid("Quantity"))
        .withColumn("Quantity", upsert_quantity_value("Quantity"))
    )


def invalid_changes(feed: DataFrame) -> DataFrame:
    """Changes that cannot be applied: Seq and the raw quantity text."""
    return (
        feed.dropDuplicates(["Seq"])
        .where(~upsert_quantity_valid("Quantity"))
        .select("Seq", "ID", F.col("Quantity").alias("Raw_Quantity"))
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning (highest Seq) change per stock ID.

    A grouped ``max`` over a struct led by Seq: combined map side and
    insensitive to repeated deliveries, so one hot stock ID cannot overload a
    task and the result is the same however the feed is split.
    """
    win = changes.groupBy("ID").agg(
        F.max(
            F.struct(
                F.col("Seq").alias("seq"),
                F.col("Quantity").alias("q"),
                F.col("Product_ID").alias("p"),
                F.col("Supplier_ID").alias("s"),
                F.col("ChangedAt").alias("at"),
            )
        ).alias("w")
    )
    return win.select(
        "ID",
        F.col("w.seq").alias("Seq"),
        F.col("w.q").alias("Quantity"),
        F.col("w.p").alias("Product_ID"),
        F.col("w.s").alias("Supplier_ID"),
        F.col("w.at").alias("ChangedAt"),
    )


def merge_stock(stock: DataFrame, winners: DataFrame, stamp: Column) -> DataFrame:
    """Apply winning changes to a stock snapshot.

    ``stamp`` is evaluated over the winner's columns and becomes LastUpdated
    for new IDs and for IDs whose Quantity (NULL equal to NULL), Product_ID
    or Supplier_ID change; otherwise the snapshot row is kept as it is.
    """
    s = stock.dropDuplicates(["ID"]).select(
        "ID",
        F.col("Quantity").alias("s_q"),
        F.col("LastUpdated").alias("s_at"),
        F.col("Product_ID").alias("s_p"),
        F.col("Supplier_ID").alias("s_s"),
        F.lit(True).alias("s_has"),
    )
    w = winners.select(
        F.col("ID"),
        F.col("Quantity").alias("w_q"),
        F.col("Product_ID").alias("w_p"),
        F.col("Supplier_ID").alias("w_s"),
        stamp.alias("w_at"),
        F.lit(True).alias("w_has"),
    )
    j = s.join(w, "ID", "full")
    same = (
        F.col("s_q").eqNullSafe(F.col("w_q"))
        & F.col("s_p").eqNullSafe(F.col("w_p"))
        & F.col("s_s").eqNullSafe(F.col("w_s"))
    )
    keep_old = F.col("w_has").isNull() | (F.col("s_has").isNotNull() & same)
    return j.select(
        "ID",
        F.when(keep_old, F.col("s_q")).otherwise(F.col("w_q")).alias("Quantity"),
        F.when(keep_old, F.col("s_at")).otherwise(F.col("w_at")).alias("LastUpdated"),
        F.when(keep_old, F.col("s_p")).otherwise(F.col("w_p")).alias("Product_ID"),
        F.when(keep_old, F.col("s_s")).otherwise(F.col("w_s")).alias("Supplier_ID"),
    )


def upsert_stock(stock: DataFrame, feed: DataFrame, now: dt.datetime | str) -> DataFrame:
    """The stock snapshot after applying the change feed.

    Invalid changes are ignored (see :func:`invalid_changes` to quarantine
    them); the highest Seq per ID wins; LastUpdated becomes ``now`` only for
    new or really changed rows. Applying the same feed to the result again
    changes nothing.
    """
    winners = latest_changes(valid_changes(feed))
    return merge_stock(stock, winners, ntz_literal(as_datetime(now)))


# --- deletes ------------------------------------------------------------------

def _ids(ids: DataFrame) -> DataFrame:
    return ids.select(F.col(ids.columns[0]).alias("_del")).where(F.col("_del").isNotNull()).distinct()


def _references(t: Mapping[str, DataFrame], fk: ForeignKey, want: DataFrame) -> DataFrame:
    """One row per child row that refers to an ID of ``want``. Only these few
    rows are shuffled to count repeated copies once."""
    rows = t[fk.child].select(F.col(fk.column).alias("_del"), *PRIMARY_KEYS[fk.child])
    return rows.join(want, "_del", "left_semi").distinct().select("_del")


def restrict_delete(t: Mapping[str, DataFrame], table: str, ids: DataFrame) -> DataFrame:
    """For each requested ID: the number of child rows whose non-cascading
    foreign key points at it, and whether the delete is allowed."""
    want = _ids(ids)
    blockers = [fk for fk in FOREIGN_KEYS if fk.parent == table and not fk.cascade]
    refs = [_references(t, fk, want) for fk in blockers]
    if refs:
        counts = reduce(lambda a, b: a.unionAll(b), refs).groupBy("_del").agg(F.count(F.lit(1)).alias("_n"))
        j = want.join(counts, "_del", "left")
        n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    else:
        j = want
        n = F.lit(0).cast("bigint")
    return j.select(F.col("_del").alias("ID"), n.alias("Blocking_Rows"), (n == 0).alias("Allowed"))


def cascade_delete(t: Mapping[str, DataFrame], table: str, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the requested parents that :func:`restrict_delete` allows,
    with every row of a cascading child table that refers to them.

    Returns the new snapshots of the tables that changed and a report of the
    deleted rows (Table_Name, Row_Key), one row per distinct deleted row. The
    allowed IDs are saved first, as every snapshot and the report need them.
    """
    allowed = saved(restrict_delete(t, table, ids).where("Allowed").select(F.col("ID").alias("_del")), "allowed_deletes")
    parent = t[table]
    new = {table: parent.join(allowed, parent.ID == allowed._del, "left_anti")}
    gone = [
        parent.join(allowed, parent.ID == allowed._del, "left_semi").select(
            F.lit(table).alias("Table_Name"), row_key(table).alias("Row_Key")
        )
    ]
    for fk in FOREIGN_KEYS:
        if fk.parent == table and fk.cascade:
            child = t[fk.child]
            new[fk.child] = child.join(allowed, child[fk.column] == allowed._del, "left_anti")
            gone.append(
                child.join(allowed, child[fk.column] == allowed._del, "left_semi").select(
                    F.lit(fk.child).alias("Table_Name"), row_key(fk.child).alias("Row_Key")
                )
            )
    report = reduce(lambda a, b: a.unionByName(b), gone).distinct()
    return new, report


_FEED_WINNERS_SQL = """
WITH s AS (SELECT DISTINCT ON (ID) * FROM stock),
c AS (
  SELECT *, CAST(trim(Quantity) AS INTEGER) AS q FROM (SELECT DISTINCT ON (Seq) * FROM stock_change)
  WHERE Quantity IS NULL OR regexp_full_match(trim(Quantity), '[0-9]{1,9}')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY Seq DESC) AS rn FROM c) WHERE rn = 1),
j AS (
  SELECT COALESCE(s.ID, w.ID) AS ID, s.Quantity AS s_q, s.LastUpdated AS s_at, s.Product_ID AS s_p,
         s.Supplier_ID AS s_s, w.q AS w_q, w.Product_ID AS w_p, w.Supplier_ID AS w_s, w.ChangedAt AS w_at,
         w.ID IS NULL OR (s.ID IS NOT NULL AND s.Quantity IS NOT DISTINCT FROM w.q
                          AND s.Product_ID IS NOT DISTINCT FROM w.Product_ID
                          AND s.Supplier_ID IS NOT DISTINCT FROM w.Supplier_ID) AS keep
  FROM s FULL JOIN w ON s.ID = w.ID)
"""

STOCK_CHANGE_UPSERT_SQL = _FEED_WINNERS_SQL + """
SELECT ID, CASE WHEN keep THEN s_q ELSE w_q END AS Quantity,
       CASE WHEN keep THEN s_at ELSE TIMESTAMP '2025-01-01 00:00:00' END AS LastUpdated,
       CASE WHEN keep THEN s_p ELSE w_p END AS Product_ID,
       CASE WHEN keep THEN s_s ELSE w_s END AS Supplier_ID
FROM j
"""

STOCK_CHANGE_STREAM_SQL = _FEED_WINNERS_SQL + """
SELECT ID, CASE WHEN keep THEN s_q ELSE w_q END AS Quantity,
       CASE WHEN keep THEN s_at ELSE w_at END AS LastUpdated,
       CASE WHEN keep THEN s_p ELSE w_p END AS Product_ID,
       CASE WHEN keep THEN s_s ELSE w_s END AS Supplier_ID
FROM j
"""

STOCK_ALERT_STREAM_SQL = "SELECT ID, Product_ID, Quantity, CASE WHEN Quantity = 0 THEN 'critical' ELSE 'warning' END AS Severity FROM (" + STOCK_CHANGE_STREAM_SQL + ") WHERE Quantity BETWEEN 0 AND 9"
