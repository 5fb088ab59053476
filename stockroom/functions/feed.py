"""Parsing raw quantities from the stock change feed.

The feed carries quantities as text exactly as received. Two rules apply:

* an **upsert** accepts NULL (no quantity) or one to nine ASCII digits after
  removing outer spaces, so every accepted value fits a 32-bit integer;
* the **type check** accepts an optional minus sign and one to ten ASCII
  digits, provided the value lies in the signed 32-bit range.

Both are plain Spark expressions (regular expression plus ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def upsert_quantity_valid(col: Column | str = "Quantity") -> Column:
    """True when a change's quantity may be applied: NULL or 1–9 ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | _trimmed(c).rlike("^[0-9]{1,9}\\z")


def upsert_quantity_value(col: Column | str = "Quantity") -> Column:
    """The integer value of a valid change quantity (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(_trimmed(c).rlike("^[0-9]{1,9}\\z"), _trimmed(c).try_cast("int"))


def int32_text_valid(col: Column | str = "Quantity") -> Column:
    """True when non-NULL text is an optional minus and 1–10 digits within int32."""
    c = F.col(col) if isinstance(col, str) else col
    t = _trimmed(c)
    as_long = t.try_cast("bigint")
    return t.rlike("^-?[0-9]{1,10}\\z") & as_long.between(INT32_MIN, INT32_MAX)


def int32_text_value(col: Column | str = "Quantity") -> Column:
    """The integer value of text that passes :func:`int32_text_valid`, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(int32_text_valid(c), _trimmed(c).try_cast("int"))
