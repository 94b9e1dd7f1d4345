"""Column expressions shared by the jobs."""

from crashlens.functions.numeric import percent_2dp, percent_2dp_or_zero, ratio
from crashlens.functions.parse import (
    hour_of_time,
    is_missing_text,
    is_na_token,
    na_to_null,
    parse_date,
    parse_double,
    parse_int,
    parse_time,
    try_parse_int,
    utc_date,
    utc_wall_clock,
)
from crashlens.functions.text import fold_text, nfkc, normalize_text, normalized_or_null
from crashlens.functions.tokens import NA_TOKENS

__all__ = [
    "NA_TOKENS",
    "fold_text",
    "hour_of_time",
    "is_missing_text",
    "is_na_token",
    "na_to_null",
    "nfkc",
    "normalize_text",
    "normalized_or_null",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_time",
    "percent_2dp",
    "percent_2dp_or_zero",
    "ratio",
    "try_parse_int",
    "utc_date",
    "utc_wall_clock",
]
