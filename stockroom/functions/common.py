"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.schema import CI_AI


def ci_ai(col: Column | str) -> Column:
    """Text compared ignoring case and accents (spaces still count)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, CI_AI)


def text_equals(col: Column | str, value: str, exact: bool = False) -> Column:
    """``col = value``; case- and accent-insensitive unless ``exact``.

    The exact form compares code points and can be pushed into the Parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    if exact:
        return c == F.lit(value)
    return ci_ai(c) == ci_ai(F.lit(value))


def text_startswith(col: Column | str, prefix: str, exact: bool = False) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if exact:
        return c.startswith(F.lit(prefix))
    return F.startswith(ci_ai(c), ci_ai(F.lit(prefix)))


def row_key(table: str) -> Column:
    """Text key of a row: its ID, or ``Product_ID,Supplier_ID`` for the link table."""
    if table == "product_supplier":
        return F.concat(
            F.col("Product_ID").cast("string"), F.lit(","), F.col("Supplier_ID").cast("string")
        )
    return F.col("ID").cast("string")


def line_value() -> Column:
    """Exact value of an order line: QuantityOrdered × UnitCost, decimal(21,2)."""
    return F.col("QuantityOrdered") * F.col("UnitCost")


def not_cancelled(status: Column | str = "Status") -> Column:
    """True unless the status is exactly 'Cancelled' (NULL counts as not cancelled)."""
    c = F.col(status) if isinstance(status, str) else status
    return ~c.eqNullSafe(F.lit("Cancelled"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC ``timestamp_ntz``; independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (a date means its midnight).

    Built from ISO text: a Python datetime literal would pass through the
    session time zone and come out shifted in any zone but UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


_DAY_US = 86_400_000_000


def ntz_to_instant(ts: Column | str) -> Column:
    """The instant a UTC wall-clock ``timestamp_ntz`` denotes, exactly and
    whatever the session time zone (no local-time conversion is involved)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_timestamp(c)
    frac = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint") % 1_000_000
    # unix_timestamp truncates towards zero; before 1970 a fraction needs the second below.
    whole = F.when((secs <= 0) & (frac > 0) & (c < ntz_literal("1970-01-01")), secs - 1).otherwise(secs)
    return F.timestamp_micros(whole * 1_000_000 + frac)


def instant_to_ntz(ts: Column | str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of an instant, built from its epoch
    microseconds so that no time zone rule can shift it."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    days = F.floor(micros / F.lit(_DAY_US)).cast("int")
    tod = micros - days.cast("bigint") * _DAY_US
    d = F.date_add(F.lit(dt.date(1970, 1, 1)), days)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(tod / F.lit(3_600_000_000)).cast("int"),
        (F.floor(tod / F.lit(60_000_000)) % 60).cast("int"),
        ((tod % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places, exactly.

    Both inputs are exact numbers (integers or decimals with at most two
    places). The quotient is formed in integers so that ties are decided
    exactly; the result is ``decimal(7,2)`` and NULL when ``whole`` is 0 or NULL.
    """
    p = (part * 100).cast("decimal(38,0)")
    w = (whole * 100).cast("decimal(38,0)")
    num = F.abs(p) * 20000 + F.abs(w)
    den = F.abs(w) * 2
    # num - (num mod den) is a multiple of den, so this division is exact.
    hundredths = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    negative = (p < 0) != (w < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    value = (signed / 100).cast("decimal(7,2)")
    return F.when(w != 0, value)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges shuffle partitions that are small when compressed,
    however much work or memory their rows take later on. It leaves these alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def known_ids(ids: DataFrame, alias: str) -> DataFrame:
    """The distinct non-NULL values of a one-column table as ``alias``, to join references with.

    Each task keeps its share of them in a hash table and lets the references
    pass by, so these are never sorted or held, however many name the same row.
    """
    values = ids.select(F.col(ids.columns[0]).alias(alias)).where(F.col(alias).isNotNull())
    return dealt(values, alias).distinct().hint("shuffle_hash")


def distinct_by_id(df: DataFrame, key: str = "ID") -> DataFrame:
    """Drop repeated copies of a row, for tables whose rows equal in key are copies.

    Copies are few, so rows are dealt by key first: looking for copies in each
    input file would hold nearly all of its rows in memory and drop hardly any.
    """
    return dealt(df, key).dropDuplicates([key])
