"""The dashboard cards, kept up to date while rows of all three feeds arrive.

After each micro-batch two tables get a version named by the batch's number: the
counts over all rows so far, and the cards computed from them.  Counts are those of the
version before plus the batch's own, so a batch that is replayed after a stop
writes the same again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import summaries
from crashlens.sources import storage
from crashlens.sources.feeds import DEFAULT_YEARS, FEEDS, typed_feed
from crashlens.streaming.jobs import _run, _write_batch

_KEYS = {"feed": "string", "year": "int", "month": "int", "vhc_type": "string", "contr_f": "string"}
_COUNTS = f"{', '.join(f'{name} {kind}' for name, kind in _KEYS.items())}, amount bigint, injured bigint"


def _arriving(feeds: Mapping[str, DataFrame], years) -> DataFrame:
    """The columns that the cards need of all feeds; vehicles and persons only count."""
    rows = None
    for name, raw in feeds.items():
        typed = typed_feed(raw, FEEDS[name], years)
        own = {"month": F.month("crash_date"), "vhc_type": F.col("vhc_1_code"), "contr_f": F.col("contr_f_vhc_1"), "injured": F.col("injured")}
        none = {"month": F.lit(None).cast("int"), "vhc_type": F.lit(None).cast("string"), "contr_f": F.lit(None).cast("string"), "injured": F.lit(None).cast("int")}
        added = [c.alias(column) for column, c in (own if name == "crashes" else none).items()]
        part = typed.select(F.lit(name).alias("feed"), "year", "collision_id", *added)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def _cards(counts: DataFrame) -> DataFrame:
    """All four cards, one row for each number on them."""
    crashes = counts.where("feed = 'crashes'")
    profile = crashes.select("vhc_type", "contr_f", F.col("amount").alias("vhc_type_am"), F.col("amount").alias("contr_f_am"))
    hours = crashes.select("year", "month", F.col("amount").alias("all_amount"), F.col("injured").alias("injured_am"))
    of = lambda feed: F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col("amount"))), F.lit(0))
    yearly = counts.groupBy("year").agg(
        of("collisions").alias("total_crashes_am"), of("vehicles").alias("total_vhc_am"), of("persons").alias("total_person_am"),
        F.count_if(F.col("feed") == "crashes").alias("_known"),
    )
    cards = {
        "overall_totals": summaries.overall_totals(yearly.where("_known > 0")).withColumn("label", F.lit("")),
        "vehicle_type_mix": summaries.vehicle_type_mix(profile).withColumnRenamed("vehicle_category", "label"),
        "top_contributing_factors": summaries.top_contributing_factors(profile).withColumnRenamed("contributing_factor", "label"),
        "monthly_trend": summaries.monthly_trend(hours).withColumnRenamed("year_month", "label"),
    }
    found = None
    for card, numbers in cards.items():
        rows = numbers.unpivot(["label"], [c for c in numbers.columns if c != "label"], "measure", "value")
        rows = rows.select(F.lit(card).alias("card"), "label", "measure", "value")
        found = rows if found is None else found.unionByName(rows)
    return found


def dashboard_stream(feeds: Mapping[str, DataFrame], table: str, checkpoint: str, years=DEFAULT_YEARS) -> None:
    """Update all cards after each batch of the ``crashes``, ``vehicles`` and ``persons`` streams.

    Crashes on the totals card count once for each year, so the numbers seen are kept,
    and a batch adds only new ones.  Read the cards with ``read_dashboard``.
    """

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        version = lambda of, n: f"{table}/{of}/version-{n:015d}"
        batch.persist()
        try:
            ids = batch.where("feed = 'crashes' and collision_id is not null").select("year", "collision_id").distinct()
            if number:
                seen = spark.read.schema("year int, collision_id bigint, batch bigint").parquet(f"{table}/ids").where(F.col("batch") < number)
                ids = ids.join(seen, ["year", "collision_id"], "left_anti")
            _write_batch(ids, f"{table}/ids", number)
            new = spark.read.schema("year int, collision_id bigint").parquet(f"{table}/ids/batch={number}")
            # Only crashes count without a collision number.
            counted = batch.where("feed = 'crashes' or collision_id is not null").select(*_KEYS, F.lit(1).cast("bigint").alias("amount"), F.col("injured").cast("bigint"))
            empty = [F.lit(None).cast(kind).alias(name) for name, kind in _KEYS.items() if name not in ("feed", "year")]
            unique = new.select(F.lit("collisions").alias("feed"), "year", *empty, F.lit(1).cast("bigint").alias("amount"), F.lit(0).cast("bigint").alias("injured"))
            rows = counted.unionByName(unique)
            if number:
                rows = rows.unionByName(spark.read.schema(_COUNTS).parquet(version("counts", number - 1)))
            counts = rows.groupBy(*_KEYS).agg(F.sum("amount").alias("amount"), F.coalesce(F.sum("injured"), F.lit(0)).alias("injured"))
            counts.write.mode("overwrite").parquet(version("counts", number))
        finally:
            batch.unpersist()
        _cards(spark.read.schema(_COUNTS).parquet(version("counts", number))).write.mode("overwrite").parquet(version("cards", number))

    _run(_arriving(feeds, years).writeStream.foreachBatch(update), checkpoint)


def read_dashboard(spark: SparkSession, table: str) -> DataFrame:
    """The cards as of the last batch: card, label, measure and value."""
    return storage.read_snapshot(spark, f"{table}/cards")
