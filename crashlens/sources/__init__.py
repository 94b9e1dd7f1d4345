"""Raw feed readers, feed specs, storage layouts and connectors."""

from crashlens.sources.feeds import CRASHES, DEFAULT_YEARS, FEEDS, FEEDS_BY_CODE, PERSONS, VEHICLES, FeedSpec, typed_feed
from crashlens.sources.raw import RAW_TABLES, CrashData, read_feed_csv, read_table

__all__ = [
    "CRASHES",
    "DEFAULT_YEARS",
    "FEEDS",
    "FEEDS_BY_CODE",
    "PERSONS",
    "RAW_TABLES",
    "VEHICLES",
    "CrashData",
    "FeedSpec",
    "read_feed_csv",
    "read_table",
    "typed_feed",
]
