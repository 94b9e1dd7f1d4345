"""Lenient parsing of raw feed text into typed columns.

Every function here returns a Column built from built-in Spark SQL
expressions, so parsing stays inside whole-stage code generation and is
evaluated on the executors next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.tokens import NA_TOKENS

# Month/day/year with one- or two-digit month and day.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
# ISO year-month-day, optionally followed by 'T' and a time part.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}(T.*)?\z"
# Hour and minute: H:mm or HH:mm.
TIME_PATTERN = r"^(\d{1,2}):(\d{2})\z"
# Integer text: optional sign, digits, optionally '.' and zeros ('2.0').
INTEGER_PATTERN = r"^[+-]?\d+(\.0*)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: str | Column) -> Column:
    """True when the text equals one of the missing-value tokens."""
    return col_of(c).isin(*NA_TOKENS)


def is_missing_text(c: str | Column) -> Column:
    """True when the text is NULL or a missing-value token."""
    c = col_of(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def na_to_null(c: str | Column) -> Column:
    """Missing-value tokens become NULL; any other text is kept exactly."""
    c = col_of(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def parse_date(c: str | Column) -> Column:
    """Text to DATE, NULL when the text names no real day.

    Accepts ``M/d/yyyy`` (one- or two-digit month and day) and
    ``yyyy-MM-dd`` optionally followed by ``T`` and anything.  Impossible
    days such as 02/30/2016 give NULL (the date parser is strict).
    """
    c = col_of(c)
    return (
        F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    )


def parse_time(c: str | Column) -> Column:
    """``H:mm`` or ``HH:mm`` text to ``HH:mm:ss``; NULL when invalid."""
    c = col_of(c)
    # Once the pattern matched, the parts are plain digit runs around the colon,
    # so cheap string functions split them (no second regex pass).
    hour = F.substring_index(c, ":", 1)
    minute = F.substring_index(c, ":", -1)
    valid = c.rlike(TIME_PATTERN) & (hour.try_cast("int") <= 23) & (minute.try_cast("int") <= 59)
    return F.when(valid, F.concat(F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":00")))


def hour_of_time(time_text: str | Column) -> Column:
    """Hour of an ``HH:mm:ss`` value produced by :func:`parse_time`."""
    return F.substring(col_of(time_text), 1, 2).cast("int")


def is_integer_text(c: str | Column) -> Column:
    return col_of(c).rlike(INTEGER_PATTERN)


def try_parse_int(c: str | Column) -> Column:
    """Integer text to INT, NULL for anything else (never fails)."""
    c = col_of(c)
    return F.when(is_integer_text(c), F.substring_index(c, ".", 1).try_cast("int"))


def parse_int(c: str | Column, name: str = "value") -> Column:
    """Strict integer text to INT.

    ``2``, ``-3`` and ``2.0`` parse; NULL and missing-value tokens give
    NULL; any other text raises an error that fails the job, because it
    means the feed does not have the declared shape.
    """
    c = col_of(c)
    digits = F.substring_index(c, ".", 1)
    return (
        F.when(is_integer_text(c), digits.cast("int"))
        .when(is_missing_text(c), F.lit(None).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid integer text in {name}: "), c)).cast("int"))
    )


def parse_double(c: str | Column) -> Column:
    """Decimal text to DOUBLE; missing-value tokens and junk give NULL."""
    return na_to_null(c).try_cast("double")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_wall_clock(day: str | Column, time_text: str | Column) -> Column:
    """Timestamp of a date plus an ``HH:mm:ss`` time, read as UTC wall-clock time."""
    seconds = (
        F.unix_date(col_of(day)).cast("bigint") * 86400
        + F.substring(col_of(time_text), 1, 2).cast("bigint") * 3600
        + F.substring(col_of(time_text), 4, 2).cast("bigint") * 60
    )
    return F.timestamp_seconds(seconds)
