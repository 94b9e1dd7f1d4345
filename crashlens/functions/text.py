"""Normalization of free-text categorical values (street names, vehicle types).

Normalized text is: Unicode NFKC, every Unicode dash punctuation character
(category Pd) as '-', leading and trailing blanks removed, inner blank runs
as one space, upper case.  Spark SQL has no Unicode normalization function,
so NFKC alone runs in an Arrow-batched pandas UDF; everything else is
built-in and stays in generated code.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from crashlens.functions.parse import col_of, is_missing_text


@pandas_udf(StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC form of each value; ASCII values pass through untouched."""

    def one(v):
        if not isinstance(v, str) or v.isascii():
            return v
        return unicodedata.normalize("NFKC", v)

    return values.map(one)


def fold_text(c: str | Column) -> Column:
    """Dash, blank and case folding of already NFKC-normalized text (built-ins only)."""
    c = col_of(c)
    dashed = F.regexp_replace(c, r"\p{Pd}", "-")
    spaced = F.regexp_replace(dashed, r"\s+", " ")
    return F.upper(F.regexp_replace(spaced, r"^ | $", ""))


def normalize_text(c: str | Column) -> Column:
    """Full normalization; NULL and missing-value tokens give NULL."""
    c = col_of(c)
    return F.when(~is_missing_text(c), fold_text(nfkc(c)))


def normalized_or_null(c: str | Column) -> Column:
    """Normalized text, NULL when missing or empty after normalizing."""
    n = normalize_text(c)
    return F.when(n != "", n)
