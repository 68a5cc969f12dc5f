"""Unicode normalisation helpers (Arrow-batched pandas UDFs).

Spark has no built-in NFKC/NFKD; these run vectorised per Arrow batch and
return ASCII input unchanged without calling into ``unicodedata``.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _normalize(form: str, s: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        return v if v.isascii() else unicodedata.normalize(form, v)

    return s.map(one)


# Ship these functions by value so executors need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC form (full-width letters become ASCII)."""
    return _normalize("NFKC", s)


@pandas_udf(StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """NFKD form with every non-ASCII character removed."""

    def one(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        if v.isascii():
            return v
        return unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")

    return s.map(one)


def slugify(ascii_col: Column) -> Column:
    """URL slug of ASCII text: lower-cased, runs of characters other than
    a-z and 0-9 replaced by '-', leading and trailing '-' removed."""
    s = F.regexp_replace(F.lower(ascii_col), "[^a-z0-9]+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")
