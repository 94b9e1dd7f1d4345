"""Column expressions: parsing, missing-value tokens, normalization, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.functions import (
    NA_TOKENS,
    na_to_null,
    normalize_text,
    parse_date,
    parse_int,
    parse_time,
    percent_2dp,
    percent_2dp_or_zero,
    try_parse_int,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_accepts_both_layouts_and_rejects_impossible_days(spark):
    values = ["01/15/2016", "1/5/2016", "2016-01-15T00:00:00.000", "2016-01-15", "02/30/2016", "13/01/2019",
              "00/00/0000", "unknown", "", None, "N/A", "1/5/16", "2016-1-5", " 01/15/2016"]
    got = one_column(spark, values, parse_date)
    assert got == [dt.date(2016, 1, 15), dt.date(2016, 1, 5), dt.date(2016, 1, 15), dt.date(2016, 1, 15),
                   None, None, None, None, None, None, None, None, None, None]


def test_parse_time_pads_and_rejects_invalid(spark):
    values = ["9:05", "09:59", "0:00", "23:59", "24:00", "7:60", "9.30", "noon", "", None, "9:5"]
    assert one_column(spark, values, parse_time) == [
        "09:05:00", "09:59:00", "00:00:00", "23:59:00", None, None, None, None, None, None, None]


def test_parse_int_accepts_float_zeros_and_tokens(spark):
    values = ["2", "2.0", "-3", "+4", "0.000", "N/A", "NULL", "", None]
    assert one_column(spark, values, lambda c: parse_int(c, "n")) == [2, 2, -3, 4, 0, None, None, None, None]


def test_parse_int_fails_on_junk(spark):
    with pytest.raises(Exception, match="invalid integer text"):
        one_column(spark, ["3", "three"], lambda c: parse_int(c, "n"))


def test_try_parse_int_never_fails(spark):
    assert one_column(spark, ["3", "three", "2.5", None], try_parse_int) == [3, None, None, None]


def test_tokens_become_null_but_none_survives(spark):
    values = list(NA_TOKENS) + ["None", "Unspecified", " N/A", "n/a "]
    got = one_column(spark, values, na_to_null)
    assert got[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert got[len(NA_TOKENS):] == ["None", "Unspecified", " N/A", "n/a "]


def test_normalization_laws(spark):
    # Made-up spellings of one value: case, blanks, a non-breaking hyphen and a
    # decomposed accent must all fold together; different words stay apart.
    variants = ["E-Bike", " e-bike ", "E\u2011Bike", "e  -bike", "CAF\u00c9", "CAFE\u0301", "Caf\u00e9", "Sedan", "SEDAN", "Sedans"]
    got = one_column(spark, variants, normalize_text)
    assert got[0] == got[1] == got[2] == "E-BIKE"
    assert got[3] == "E -BIKE"
    assert got[4] == got[5] == got[6] == "CAF\u00c9"
    assert got[7] == got[8] == "SEDAN" != got[9]
    assert one_column(spark, [None, "N/A", "   "], normalize_text) == [None, None, ""]


def test_percent_rounds_exactly_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 20000), (-201, 20000), (1, 3), (2, 3), (0, 5), (5, 0), (5, None)], "n bigint, d bigint")
    got = [r[0] for r in df.select(percent_2dp("n", "d")).collect()]
    assert got == [1.01, -1.01, 33.33, 66.67, 0.0, None, None]
    zero = [r[0] for r in df.select(percent_2dp_or_zero("n", "d")).collect()]
    assert zero[-2:] == [0.0, 0.0]
