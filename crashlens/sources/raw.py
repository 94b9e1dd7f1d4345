"""Readers for the raw feed tables and the loader request log.

Raw tables are Parquet, one table per name under a data directory
(``<dir>/<name>.parquet``).  CSV feeds as published (header row, quoted
fields) are read with :func:`read_feed_csv`, which yields the same raw
shape: every field text, columns named in snake case.
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.feeds import CRASHES, DEFAULT_YEARS, FEEDS, PERSONS, VEHICLES, FeedSpec, typed_feed
from crashlens.sources.split_csv import BLOCK_BYTES, read_split_csv

RAW_TABLES = ("crash_reports", "vehicle_reports", "person_reports")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snake_case(header: str) -> str:
    """Raw CSV header to column name: 'CRASH DATE' -> 'crash_date'."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_feed_csv(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read a published CSV feed as text columns named in snake case.

    Columns are matched by header name, never by position, so extra or
    reordered columns are harmless.  Doubled quotes inside quoted fields
    are unescaped, quoted fields may hold line breaks, and blanks around values
    are kept, since padded text is data.  Several tasks share a file of more than
    ``block_bytes``.  Id columns are cast to BIGINT as in the Parquet feeds.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df = read_split_csv(spark, path, options, block_bytes)
    renamed = df.toDF(*[snake_case(c) for c in df.columns])
    ids = [c for c in ("collision_id", "unique_id", "vehicle_id") if c in renamed.columns]
    return renamed.withColumns({c: F.col(c).cast("bigint") for c in ids})


class CrashData:
    """The raw feeds of one data directory, with their typed projections."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_crashes(self) -> DataFrame:
        return self.raw(CRASHES.raw_table)

    @cached_property
    def raw_vehicles(self) -> DataFrame:
        return self.raw(VEHICLES.raw_table)

    @cached_property
    def raw_persons(self) -> DataFrame:
        return self.raw(PERSONS.raw_table)

    def raw_feed(self, spec: FeedSpec) -> DataFrame:
        return self.raw(spec.raw_table)

    def typed(self, feed: str, years=DEFAULT_YEARS) -> DataFrame:
        spec = FEEDS[feed]
        return typed_feed(self.raw_feed(spec), spec, years)

    def crashes(self, years=DEFAULT_YEARS) -> DataFrame:
        return self.typed("crashes", years)

    def vehicles(self, years=DEFAULT_YEARS) -> DataFrame:
        return self.typed("vehicles", years)

    def persons(self, years=DEFAULT_YEARS) -> DataFrame:
        return self.typed("persons", years)

    def crashes_with_coordinate_text(self, years=DEFAULT_YEARS) -> DataFrame:
        """Typed crash rows that also carry the raw coordinate text (``lat_text``, ``lon_text``)."""
        extra = {"lat_text": F.col("latitude"), "lon_text": F.col("longitude")}
        return typed_feed(self.raw_crashes, CRASHES, years, extra=extra)

    def load_requests(self) -> DataFrame:
        return self.raw("load_requests")
