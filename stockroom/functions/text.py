"""Text normalisation that Spark has no built-in for.

Spark compares text ignoring case and accents through collations (see
:func:`stockroom.functions.common.ci_ai`), but it cannot *produce* the
normalised text. :func:`name_key` does, as an Arrow-batched pandas UDF over
whole column batches: outer white space removed, Unicode NFD decomposition
with combining marks dropped, then lower case.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Trimmed, accent-free, lower-case form of one string."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.strip())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


def name_key(col: Column) -> Column:
    """The comparison key of a name: see :func:`fold_text`."""
    return _name_key(col)
