"""The daily run: merge newly landed rows into stored tables and update the yearly summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parse import parse_date, parse_int
from crashlens.operators.current import merge_current, read_current, replace_current
from crashlens.sources import storage
from crashlens.sources.feeds import DEFAULT_YEARS, FEEDS

FIGURES = ("crashes", "injured", "killed", "vehicles", "persons")


def load_then_merge(raw: dict[str, DataFrame], root: str, cutoff: str, between=lambda: None) -> None:
    """Store what landed before ``cutoff`` as a first run, then merge the rest as a second one.

    ``between`` runs after the first run.  A marker names the cutoff while the
    second run is due, so that a restart after a stop goes on from there.
    """
    spark = next(iter(raw.values())).sparkSession
    moment = F.lit(cutoff).cast("timestamp")
    due = f"{root}/_merge_due"
    if storage.read_marker(spark, due) != cutoff:
        for feed, rows in raw.items():
            replace_current(rows.where(F.col("landed_at") < moment), f"{root}/{feed}", FEEDS[feed].id_column)
        between()
        storage.write_marker(spark, due, cutoff)
    for feed, rows in raw.items():
        merge_current(rows.where(F.col("landed_at") >= moment), f"{root}/{feed}", FEEDS[feed].id_column)
    storage.write_marker(spark, due)


def yearly_summary(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Current records and casualties of each year from 2012 to 2023, read from the stored tables.

    A record counts in the year of its own crash date.
    """
    counted = []
    for feed, rows in raw.items():
        casualties = {"injured": "number_of_persons_injured", "killed": "number_of_persons_killed"} if feed == "crashes" else {}
        current = read_current(spark, f"{root}/{feed}", rows.schema, FEEDS[feed].id_column, "crash_date", *casualties.values())
        figures = {name: F.lit(0) for name in FIGURES} | {feed: F.lit(1)}
        figures |= {name: F.coalesce(parse_int(column, name), F.lit(0)) for name, column in casualties.items()}
        counted.append(current.select(F.year(parse_date("crash_date")).alias("year"), *[c.alias(n) for n, c in figures.items()]))
    per_year = reduce(DataFrame.unionByName, counted).groupBy("year").agg(*[F.sum(name).alias(name) for name in FIGURES])
    years = spark.range(DEFAULT_YEARS[0], DEFAULT_YEARS[-1] + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(per_year, "year", "left").select("year", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in FIGURES])


def refresh_incrementally(spark: SparkSession, raw: dict[str, DataFrame], root: str, cutoff: str) -> DataFrame:
    """Run both loads and return the summary, with whether the second one changed a year."""
    before, after = f"{root}/summary_before", f"{root}/summary"
    load_then_merge(raw, root, cutoff, lambda: storage.publish_snapshot(yearly_summary(spark, raw, root), before))
    new = storage.publish_snapshot(yearly_summary(spark, raw, root), after)
    old = storage.read_snapshot(spark, before).select("year", F.struct(*FIGURES).alias("_old"))
    return new.join(old, "year").select("year", *FIGURES, (F.struct(*FIGURES) != F.col("_old")).alias("changed")).orderBy("year")
