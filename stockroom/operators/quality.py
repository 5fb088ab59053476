"""Integrity rules of the source schema, run as data-quality jobs.

Spark's Parquet tables do not enforce primary keys, UNIQUE, CHECK or foreign
keys, so each declared rule becomes a bulk check. The rules are read from
:mod:`stockroom.schema`; nothing here restates them.

Every ``check_*`` operator returns ``Table_Name, Rule, Row_Key``: one row per
offending row and rule (repeated input rows give one row). ``Row_Key`` is the
row's ID as text, or ``Product_ID,Supplier_ID`` for the link table.

Scale notes: per-row rules are evaluated in one pass per table. Keys are
dealt to all tasks and counted there; uniqueness checks group first (map-side
combined) and only join the few offending keys back; foreign keys are looked up
in hash tables of the distinct parent keys, one share of them per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.common import ci_ai, dealt, known_ids, row_key
from stockroom.functions.feed import int32_text_valid, int32_text_value
from stockroom.schema import (
    BYTE_LIMITS,
    CHAR_LIMITS,
    ENTITIES,
    ENUMS,
    FOREIGN_KEYS,
    NOT_NULL,
    PRIMARY_KEYS,
    RANGES,
    SCHEMAS,
    UNIQUE,
)

OUT_COLUMNS = ("Table_Name", "Rule", "Row_Key")


# --- per-row rules --------------------------------------------------------

def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, ())]


def range_rules(table: str) -> list[tuple[str, Column]]:
    out = []
    for r in RANGES:
        if r.table == table:
            breach = F.col(r.column) < r.bound if r.inclusive else F.col(r.column) <= r.bound
            out.append((f"range:{r.column}", F.coalesce(breach, F.lit(False))))
    return out


def enum_rules(table: str) -> list[tuple[str, Column]]:
    return [
        (f"enum:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*values))
        for (tbl, col), values in ENUMS.items()
        if tbl == table
    ]


def length_rules(table: str) -> list[tuple[str, Column]]:
    out = [
        (f"length:{col}", F.coalesce(F.char_length(col) > n, F.lit(False)))
        for (tbl, col), n in CHAR_LIMITS.items()
        if tbl == table
    ]
    out += [
        (f"length:{col}", F.coalesce(F.octet_length(col) > n, F.lit(False)))
        for (tbl, col), n in BYTE_LIMITS.items()
        if tbl == table
    ]
    return out


def _flag_rows(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame | None:
    """One scan of ``df``: every (rule, row key) pair whose condition holds."""
    if not rules:
        return None
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return (
        df.select(row_key(table).alias("Row_Key"), F.explode(tags).alias("Rule"))
        .select(F.lit(table).alias("Table_Name"), "Rule", "Row_Key")
    )


def _union(parts: Iterable[DataFrame | None]) -> DataFrame:
    frames = [p for p in parts if p is not None]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_table_rules(t: Mapping[str, DataFrame], rule_fn) -> DataFrame:
    return _union(_flag_rows(tbl, t[tbl], rule_fn(tbl)) for tbl in ENTITIES).distinct()


def check_not_null(t: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs in columns declared NOT NULL (keys are left to the key check)."""
    return _per_table_rules(t, not_null_rules)


def check_ranges(t: Mapping[str, DataFrame]) -> DataFrame:
    """Breaches of the CHECK constraints on prices, costs and quantities; NULL passes."""
    return _per_table_rules(t, range_rules)


def check_enums(t: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the declared lists, spelled exactly; NULL passes."""
    return _per_table_rules(t, enum_rules)


# --- keys -----------------------------------------------------------------

def key_clashes(table: str, df: DataFrame) -> DataFrame:
    """Row keys that are NULL or held by more than one row of ``df``."""
    key = list(PRIMARY_KEYS[table])
    # Nearly every key is held once, so counting them per input file first would save nothing.
    counted = dealt(df.select(*key), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counted.where(null_key | (F.col("n") > 1)).select(*key)


def _primary_key_parts(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        key_clashes(tbl, t[tbl]).select(
            F.lit(tbl).alias("Table_Name"), F.lit("primary_key").alias("Rule"), row_key(tbl).alias("Row_Key")
        )
        for tbl in ENTITIES
    ]


def check_primary_keys(t: Mapping[str, DataFrame]) -> DataFrame:
    """NULL keys (one row per table, Row_Key NULL) and keys held by several rows."""
    return _union(_primary_key_parts(t)).distinct()


def unique_clashes(table: str, column: str, df: DataFrame) -> DataFrame:
    """Keys of rows whose ``column`` equals (ignoring case and accents) the
    value of a row with a different key, and that value as ``_v``. NULL values
    never clash.

    (value, key) pairs are made distinct first, so a value shared by a third
    of all rows is combined map side; only clashing values are joined back.
    """
    key = list(PRIMARY_KEYS[table])
    pairs = df.where(F.col(column).isNotNull()).select(ci_ai(column).alias("_v"), *key).distinct()
    shared = pairs.groupBy("_v").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("_v")
    return pairs.join(shared, "_v", "left_semi").select(*key, "_v")


def _unique_parts(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        unique_clashes(tbl, col, t[tbl]).select(
            F.lit(tbl).alias("Table_Name"), F.lit(f"unique:{col}").alias("Rule"), row_key(tbl).alias("Row_Key")
        )
        for tbl, cols in UNIQUE.items()
        for col in cols
    ]


def check_unique(t: Mapping[str, DataFrame]) -> DataFrame:
    """Declared unique columns whose value another row repeats, ignoring case and accents."""
    return _union(_unique_parts(t)).distinct()


def orphans(child: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ID."""
    return child.where(F.col(column).isNotNull()).join(known_ids(parent_ids, "_pid"), F.col(column) == F.col("_pid"), "left_anti")


def _foreign_key_parts(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        orphans(t[fk.child], fk.column, t[fk.parent].select("ID")).select(
            F.lit(fk.child).alias("Table_Name"),
            F.lit(f"foreign_key:{fk.column}").alias("Rule"),
            row_key(fk.child).alias("Row_Key"),
        )
        for fk in FOREIGN_KEYS
    ]


def check_foreign_keys(t: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references with no parent row, on all nine foreign keys."""
    return _union(_foreign_key_parts(t)).distinct()


def check_lengths(t: Mapping[str, DataFrame]) -> DataFrame:
    """Text longer than its declared limit (characters, or UTF-8 bytes for TEXT)."""
    return _per_table_rules(t, length_rules)


def check_types(t: Mapping[str, DataFrame], feed: DataFrame | None = None) -> DataFrame:
    """Length breaches of the entity tables, plus change-feed quantities that
    are not valid 32-bit integers (keyed by Seq)."""
    lengths = check_lengths(t)
    changes = feed if feed is not None else t["stock_change"]
    bad = changes.where(F.col("Quantity").isNotNull() & ~F.coalesce(int32_text_valid("Quantity"), F.lit(False)))
    typed = bad.select(
        F.lit("stock_change").alias("Table_Name"),
        F.lit("type:Quantity").alias("Rule"),
        F.col("Seq").cast("string").alias("Row_Key"),
    )
    return lengths.unionByName(typed).distinct()


def all_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule across the eight entity tables.

    All per-row rules of a table (NOT NULL, ranges, value lists, lengths) are
    checked in one scan of it; keys, uniqueness and foreign keys add their
    grouped checks; a single ``distinct`` ends the plan.
    """

    def row_rules(tbl: str) -> list[tuple[str, Column]]:
        return not_null_rules(tbl) + range_rules(tbl) + enum_rules(tbl) + length_rules(tbl)

    per_row = [_flag_rows(tbl, t[tbl], row_rules(tbl)) for tbl in ENTITIES]
    return _union(per_row + _primary_key_parts(t) + _unique_parts(t) + _foreign_key_parts(t)).distinct()


def violation_counts(details: DataFrame) -> DataFrame:
    """Offending keys per table and rule. ``details`` holds distinct
    (Table_Name, Rule, Row_Key) rows, so counting rows counts distinct keys,
    a NULL key once."""
    return details.groupBy("Table_Name", "Rule").agg(F.count(F.lit(1)).cast("bigint").alias("Offending_Rows"))


# --- admitting a batch of new stock rows ----------------------------------

def _sorted_tags(tags: list[Column]) -> Column:
    return F.array_join(F.array_sort(F.array_compact(F.array(*tags))), ",")


def admit_batch(t: Mapping[str, DataFrame], table: str, batch: DataFrame) -> DataFrame:
    """Check an insert batch for ``table`` within itself and against the
    existing rows in ``t``, the way the declared rules would on insert.

    ``batch`` holds the table's declared columns, with defaults and IDs
    already applied (see ``apply_defaults`` and ``assign_ids``); exact
    repeated rows count once. Rules: ``not_null``, ``range``, ``enum`` and
    ``length`` as the bulk checks; ``primary_key`` for a NULL key, a key the
    table already holds, or a key another batch row uses (every row of such
    a clash is rejected); ``unique`` for a value equal, ignoring case and
    accents, to that of an existing or batch row with a different key;
    ``foreign_key`` for a non-NULL reference with no row in the parent table.
    Returns the batch's columns plus ``Accepted`` and ``Violations`` (sorted,
    comma-joined rule names; '' when accepted).

    Every flag is joined back on the key or the compared value, against one
    row per key or value, so no join fans out; grouped counts are combined
    map side, so a key or value shared by many rows stays cheap.
    """
    key = list(PRIMARY_KEYS[table])
    cols = SCHEMAS[table].names
    b = batch.select(*cols).distinct()
    existing = t[table]

    in_table = existing.select(*key).dropna().distinct().withColumn("_held", F.lit(True))
    repeated = (
        b.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
        .withColumn("_twice", F.lit(True))
    )
    j = b.join(in_table, key, "left").join(repeated, key, "left")
    null_key = reduce(lambda x, y: x | y, [F.col(k).isNull() for k in key])
    pk = null_key | F.coalesce(F.col("_held"), F.lit(False)) | F.coalesce(F.col("_twice"), F.lit(False))

    uniq_flags = []
    for i, col in enumerate(UNIQUE.get(table, ())):
        v, flag = f"_v{i}", f"_u{i}"
        pairs = (
            existing.select(col, *key).unionByName(b.select(col, *key))
            .where(F.col(col).isNotNull()).select(ci_ai(col).alias(v), *key).distinct()
        )
        shared = pairs.groupBy(v).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).select(
            v, F.lit(True).alias(flag)
        )
        j = j.withColumn(v, ci_ai(col)).join(shared, v, "left")
        uniq_flags.append(F.coalesce(F.col(flag), F.lit(False)))

    fk_flags = []
    for i, fk in enumerate([fk for fk in FOREIGN_KEYS if fk.child == table]):
        alias = f"_f{i}"
        j = j.join(known_ids(t[fk.parent].select("ID"), alias), F.col(fk.column) == F.col(alias), "left")
        fk_flags.append(F.col(fk.column).isNotNull() & F.col(alias).isNull())

    def any_of(flags: list[Column]) -> Column:
        return reduce(lambda x, y: x | y, flags) if flags else F.lit(False)

    tags = [
        F.when(any_of([c for _, c in enum_rules(table)]), F.lit("enum")),
        F.when(any_of(fk_flags), F.lit("foreign_key")),
        F.when(any_of([c for _, c in length_rules(table)]), F.lit("length")),
        F.when(any_of([c for _, c in not_null_rules(table)]), F.lit("not_null")),
        F.when(pk, F.lit("primary_key")),
        F.when(any_of([c for _, c in range_rules(table)]), F.lit("range")),
        F.when(any_of(uniq_flags), F.lit("unique")),
    ]
    violations = _sorted_tags(tags)
    return j.select(*cols, (violations == F.lit("")).alias("Accepted"), violations.alias("Violations"))


def admit_stock_batch(t: Mapping[str, DataFrame], batch: DataFrame) -> DataFrame:
    """Check a batch of new stock rows, within itself and against existing data.

    ``batch`` carries ``Seq`` (the batch row's identity), ``ID``, a raw text
    ``Quantity``, ``Product_ID`` and ``Supplier_ID``. Rules: ``type`` (a
    non-NULL quantity that is not a 32-bit integer), ``range`` (negative
    quantity), ``primary_key`` (the ID exists in stock, or another batch row
    uses it: every row of such a clash is rejected), ``not_null`` and
    ``foreign_key`` (unknown product or supplier). Returns Seq, ID, Accepted
    and Violations (sorted, comma-joined rule names; '' when accepted).
    """
    b = batch.dropDuplicates(["Seq"])
    existing = t["stock"].select("ID").where(F.col("ID").isNotNull()).distinct()
    # One aggregation answers both key questions: batch rows per ID, and
    # whether the ID is already taken.
    id_use = (
        b.select("ID", F.lit(1).alias("in_batch"), F.lit(0).alias("taken"))
        .unionByName(existing.select("ID", F.lit(0).alias("in_batch"), F.lit(1).alias("taken")))
        .groupBy("ID")
        .agg(F.sum("in_batch").alias("batch_rows"), F.max("taken").alias("taken"))
    )
    products = known_ids(t["product"].select("ID"), "_p")
    vendors = known_ids(t["vendor"].select("ID"), "_v")
    j = (
        b.join(id_use, "ID", "left")
        .join(products, F.col("Product_ID") == F.col("_p"), "left")
        .join(vendors, F.col("Supplier_ID") == F.col("_v"), "left")
    )
    parsed = int32_text_value("Quantity")
    tags = [
        F.when(F.col("Quantity").isNotNull() & ~F.coalesce(int32_text_valid("Quantity"), F.lit(False)), F.lit("type")),
        F.when(parsed < 0, F.lit("range")),
        F.when(F.col("ID").isNull() | (F.col("taken") == 1) | (F.col("batch_rows") > 1), F.lit("primary_key")),
        F.when(F.col("Product_ID").isNull() | F.col("Supplier_ID").isNull(), F.lit("not_null")),
        F.when(
            (F.col("Product_ID").isNotNull() & F.col("_p").isNull())
            | (F.col("Supplier_ID").isNotNull() & F.col("_v").isNull()),
            F.lit("foreign_key"),
        ),
    ]
    violations = _sorted_tags(tags)
    return j.select("Seq", "ID", (violations == F.lit("")).alias("Accepted"), violations.alias("Violations"))


# --- judging whole tables (nightly load) ----------------------------------

LOAD_RULES = ("enum", "foreign_key", "length", "not_null", "primary_key", "range", "unique")


def judge_table(table: str, df: DataFrame, accepted_parent_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each distinct row of ``table`` with the rules it breaks.

    ``accepted_parent_ids`` maps each parent table to a one-column DataFrame
    of the IDs that were accepted there. Returns the row's own columns plus
    ``Row_Key``, ``Violations`` (sorted, comma-joined) and ``Accepted``.
    """
    key = list(PRIMARY_KEYS[table])
    rows = df.distinct()
    cols = rows.columns

    def any_of(rules: list[tuple[str, Column]]) -> Column:
        return reduce(lambda a, b: a | b, [c for _, c in rules]) if rules else F.lit(False)

    j = rows
    pk = key_clashes(table, rows).withColumn("_pk", F.lit(True))
    j = j.join(pk, key, "left")
    uniq_flags = []
    for i, col in enumerate(UNIQUE.get(table, ())):
        flag = f"_u{i}"
        # Of rows that share a key, only those with the clashing value are flagged.
        clash = unique_clashes(table, col, rows).distinct().withColumn(flag, F.lit(True))
        j = j.withColumn("_v", ci_ai(col)).join(clash, [*key, "_v"], "left").drop("_v")
        uniq_flags.append(F.coalesce(F.col(flag), F.lit(False)))
    fk_flags = []
    for i, fk in enumerate([fk for fk in FOREIGN_KEYS if fk.child == table]):
        alias = f"_f{i}"
        j = j.join(known_ids(accepted_parent_ids[fk.parent], alias), F.col(fk.column) == F.col(alias), "left")
        fk_flags.append(F.col(fk.column).isNotNull() & F.col(alias).isNull())

    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    tags = [
        F.when(any_of(enum_rules(table)), F.lit("enum")),
        F.when(reduce(lambda a, b: a | b, fk_flags) if fk_flags else F.lit(False), F.lit("foreign_key")),
        F.when(any_of(length_rules(table)), F.lit("length")),
        F.when(any_of(not_null_rules(table)), F.lit("not_null")),
        F.when(null_key | F.coalesce(F.col("_pk"), F.lit(False)), F.lit("primary_key")),
        F.when(any_of(range_rules(table)), F.lit("range")),
        F.when(reduce(lambda a, b: a | b, uniq_flags) if uniq_flags else F.lit(False), F.lit("unique")),
    ]
    violations = _sorted_tags(tags)
    return j.select(
        *cols,
        row_key(table).alias("Row_Key"),
        violations.alias("Violations"),
        (violations == F.lit("")).alias("Accepted"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

def _key_sql(table: str) -> str:
    if table == "product_supplier":
        return "CAST(Product_ID AS VARCHAR) || ',' || CAST(Supplier_ID AS VARCHAR)"
    return "CAST(ID AS VARCHAR)"


def _distinct_union(selects: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(selects) + "\n)"


CHECK_NOT_NULL_SQL = _distinct_union([
    f"SELECT '{t}' AS Table_Name, 'not_null:{c}' AS Rule, {_key_sql(t)} AS Row_Key FROM {t} WHERE {c} IS NULL"
    for t in ENTITIES for c in NOT_NULL.get(t, ())
])

CHECK_PRIMARY_KEYS_SQL = _distinct_union([
    f"SELECT '{t}' AS Table_Name, 'primary_key' AS Rule, {_key_sql(t)} AS Row_Key FROM {t} "
    f"GROUP BY {', '.join(PRIMARY_KEYS[t])} "
    f"HAVING COUNT(*) > 1 OR {' OR '.join(k + ' IS NULL' for k in PRIMARY_KEYS[t])}"
    for t in ENTITIES
])

CHECK_UNIQUE_SQL = _distinct_union([
    f"SELECT '{t}' AS Table_Name, 'unique:{c}' AS Rule, CAST(ID AS VARCHAR) AS Row_Key FROM "
    f"(SELECT DISTINCT lower(strip_accents({c})) AS v, ID FROM {t} WHERE {c} IS NOT NULL) p "
    f"WHERE v IN (SELECT v FROM (SELECT DISTINCT lower(strip_accents({c})) AS v, ID FROM {t} "
    f"WHERE {c} IS NOT NULL) GROUP BY v HAVING COUNT(*) > 1)"
    for t, cols in UNIQUE.items() for c in cols
])

CHECK_FOREIGN_KEYS_SQL = _distinct_union([
    f"SELECT '{fk.child}' AS Table_Name, 'foreign_key:{fk.column}' AS Rule, {_key_sql(fk.child)} AS Row_Key "
    f"FROM {fk.child} WHERE {fk.column} IS NOT NULL "
    f"AND {fk.column} NOT IN (SELECT ID FROM {fk.parent} WHERE ID IS NOT NULL)"
    for fk in FOREIGN_KEYS
])

CHECK_RANGES_SQL = _distinct_union([
    f"SELECT '{r.table}' AS Table_Name, 'range:{r.column}' AS Rule, {_key_sql(r.table)} AS Row_Key "
    f"FROM {r.table} WHERE {r.column} {'<' if r.inclusive else '<='} {r.bound}"
    for r in RANGES
])

CHECK_ENUMS_SQL = _distinct_union([
    f"SELECT '{t}' AS Table_Name, 'enum:{c}' AS Rule, {_key_sql(t)} AS Row_Key FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)})"
    for (t, c), values in ENUMS.items()
])

_LENGTH_SELECTS = [
    f"SELECT '{t}' AS Table_Name, 'length:{c}' AS Rule, {_key_sql(t)} AS Row_Key FROM {t} WHERE length({c}) > {n}"
    for (t, c), n in CHAR_LIMITS.items()
] + [
    f"SELECT '{t}' AS Table_Name, 'length:{c}' AS Rule, {_key_sql(t)} AS Row_Key FROM {t} WHERE strlen({c}) > {n}"
    for (t, c), n in BYTE_LIMITS.items()
]

CHECK_TYPES_SQL = _distinct_union(_LENGTH_SELECTS + [
    "SELECT 'stock_change' AS Table_Name, 'type:Quantity' AS Rule, CAST(Seq AS VARCHAR) AS Row_Key "
    "FROM stock_change WHERE Quantity IS NOT NULL AND NOT ("
    "regexp_full_match(trim(Quantity), '-?[0-9]{1,10}') "
    "AND TRY_CAST(trim(Quantity) AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
])

INTEGRITY_AUDIT_SQL = (
    "SELECT Table_Name, Rule, CAST(COUNT(*) AS BIGINT) AS Offending_Rows FROM ("
    + _distinct_union([
        CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEYS_SQL, CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL,
        CHECK_RANGES_SQL, CHECK_ENUMS_SQL, _distinct_union(_LENGTH_SELECTS),
    ])
    + ") GROUP BY Table_Name, Rule"
)

ADMIT_BATCH_SQL = """
WITH b AS (SELECT DISTINCT ON (Seq) * FROM stock_change),
ok AS (
  SELECT *, regexp_full_match(trim(Quantity), '-?[0-9]{1,10}')
            AND TRY_CAST(trim(Quantity) AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS typed
  FROM b),
uses AS (SELECT ID, COUNT(*) AS n FROM b GROUP BY ID),
tags AS (
  SELECT ok.Seq, ok.ID,
    list_filter([
      CASE WHEN Product_ID NOT IN (SELECT ID FROM product WHERE ID IS NOT NULL)
             OR Supplier_ID NOT IN (SELECT ID FROM vendor WHERE ID IS NOT NULL) THEN 'foreign_key' END,
      CASE WHEN ok.ID IN (SELECT ID FROM stock WHERE ID IS NOT NULL) OR uses.n > 1 THEN 'primary_key' END,
      CASE WHEN typed AND TRY_CAST(trim(Quantity) AS BIGINT) < 0 THEN 'range' END,
      CASE WHEN Quantity IS NOT NULL AND NOT coalesce(typed, false) THEN 'type' END
    ], lambda x: x IS NOT NULL) AS v
  FROM ok JOIN uses ON uses.ID = ok.ID)
SELECT Seq, ID, len(v) = 0 AS Accepted, array_to_string(v, ',') AS Violations FROM tags
"""
