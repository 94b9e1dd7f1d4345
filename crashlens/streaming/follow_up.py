"""Alerts for crashes that no person record followed in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.current import merge_current, read_current
from crashlens.streaming.jobs import _run

_ARRIVALS = "collision_id bigint, feed string, first timestamp, last timestamp"
_ALERTS = "collision_id bigint, first_landed timestamp, deadline timestamp"


def _span(rows: DataFrame, key: str) -> DataFrame:
    """When the first and last record of each crash arrived in each feed."""
    return rows.groupBy(key, "feed").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _once(rows: DataFrame, key: str) -> DataFrame:
    return rows.dropDuplicates([key])


def due_alerts(arrivals: DataFrame, days: int) -> DataFrame:
    """Crashes without a person record by their deadline, once both feeds have passed it."""
    reached = arrivals.groupBy().pivot("feed", ["crashes", "persons"]).agg(F.max("last"))
    passed = reached.select(F.when(F.col("crashes").isNotNull() & F.col("persons").isNotNull(), F.least("crashes", "persons")).alias("passed"))
    # Days of 24 hours, also where a time zone has shorter ones.
    deadline = F.timestamp_micros(F.unix_micros("first") + F.lit(days * 86_400_000_000))
    crashes = arrivals.where("feed = 'crashes'").select("collision_id", F.col("first").alias("first_landed"), deadline.alias("deadline"))
    persons = arrivals.where("feed = 'persons'").select(F.col("collision_id").alias("of"), "first")
    late = crashes.join(F.broadcast(passed), F.col("deadline") < F.col("passed")).drop("passed")
    return late.join(persons, (F.col("collision_id") == F.col("of")) & (F.col("first") <= F.col("deadline")), "left_anti")


def missing_person_stream(crashes: DataFrame, persons: DataFrame, table: str, checkpoint: str, days: int = 7) -> None:
    """Alert to each crash that has no person record ``days`` after its first record.

    Batches only note when records arrived.  Once everything that is there has been read,
    alerts that are due and were not delivered before are added in one step, so files may
    come in any order within a run, and a run stopped half-way delivers nothing twice.
    """
    spark = crashes.sparkSession
    rows = None
    for feed, stream in (("crashes", crashes), ("persons", persons)):
        own = stream.where("collision_id is not null").select(
            "collision_id", F.lit(feed).alias("feed"), F.col("landed_at").alias("first"), F.col("landed_at").alias("last")
        )
        rows = own if rows is None else rows.unionByName(own)
    _run(rows.writeStream.foreachBatch(lambda batch, _: merge_current(batch, f"{table}/arrivals", "collision_id", pick=_span)), checkpoint)
    due = due_alerts(read_current(spark, f"{table}/arrivals", _ARRIVALS, "collision_id", pick=_span), days)
    merge_current(due.join(read_missing_person_alerts(spark, table), "collision_id", "left_anti"), f"{table}/alerts", "collision_id", pick=_once)


def read_missing_person_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts so far: the crash, its first arrival and its deadline."""
    return read_current(spark, f"{table}/alerts", _ALERTS, "collision_id", pick=_once)
