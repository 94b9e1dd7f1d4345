"""The building blocks of the jobs, each runnable on its own over the feeds.

Every function here takes ``(spark, data folder)`` and applies one operator
of the loading and summary jobs to the real tables: a scan, a filter, an
aggregate, a join or a scalar function.  They reuse the same helpers as the
jobs, so running one checks or times exactly the code the jobs run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.numeric import percent_2dp, percent_2dp_or_zero
from crashlens.functions import parse as P
from crashlens.plans import ingest, summaries
from crashlens.sources import storage
from crashlens.sources.feeds import CRASHES, DEFAULT_YEARS, FEEDS, check_required_columns, typed_expression
from crashlens.sources.raw import CrashData


def _crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrashData(spark, data_dir).crashes()


# Scans, sources and sinks ------------------------------------------------------


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and required raw column: rows and rows with a value.

    Selecting the spec's columns fails, before anything is computed, when a
    feed lacks one; otherwise each feed is read once and every required
    column is counted in the same aggregation.
    """
    data = CrashData(spark, data_dir)
    frames = []
    for spec in FEEDS.values():
        raw = data.raw_feed(spec)
        check_required_columns(raw, spec)
        counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in spec.raw_columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("with_value")) for c in spec.raw_columns])
        frames.append(counts.select(F.lit(spec.raw_table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(pairs)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", "rows", "with_value")


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crash text with missing-value tokens read as NULL; ids and arrival times unchanged."""
    raw = CrashData(spark, data_dir).raw_crashes
    text = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    return raw.select(*[P.na_to_null(c).alias(c) if c in text else F.col(c) for c in raw.columns])


def replace_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2016 and 2017 twice into a typed crash table; rows per year after the second load."""
    data = CrashData(spark, data_dir)
    path = f"{storage.warehouse(spark, data_dir)}/blocks/replace_years"
    ingest.ingest_feed(data.raw_crashes, CRASHES, path, [2016, 2017])
    counts = ingest.ingest_feed(data.raw_crashes, CRASHES, path, [2016, 2017])
    return spark.createDataFrame(sorted(counts.items()), "year int, rows bigint")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per year by one crash load, counted while loading."""
    data = CrashData(spark, data_dir)
    path = f"{storage.warehouse(spark, data_dir)}/blocks/load_metrics"
    counts = ingest.ingest_feed(data.raw_crashes, CRASHES, path, DEFAULT_YEARS)
    return spark.createDataFrame(sorted(counts.items()), "year int, rows bigint")


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crash rows written partitioned by year and read back."""
    data = CrashData(spark, data_dir)
    path = f"{storage.warehouse(spark, data_dir)}/blocks/partitioned_write"
    ingest.ingest_feed(data.raw_crashes, CRASHES, path, DEFAULT_YEARS)
    return ingest.read_typed(spark, path, CRASHES)


def year_scan(spark: SparkSession, data_dir: str, years=(2016, 2017)) -> DataFrame:
    """One stored typed table read for a few years; the year filter prunes partitions."""
    data = CrashData(spark, data_dir)
    path = f"{storage.warehouse(spark, data_dir)}/blocks/year_scan"
    ingest.load_changed_years(data.raw_crashes, CRASHES, path, years)
    return ingest.read_typed(spark, path, CRASHES, years)


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash profile written as a new committed snapshot and read back."""
    result = summaries.crash_profile(_crashes(spark, data_dir))
    return storage.publish_snapshot(result, f"{storage.warehouse(spark, data_dir)}/blocks/materialize")


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crash rows of each year, read from that year's partition and concatenated, repeats kept."""
    path = f"{storage.warehouse(spark, data_dir)}/blocks/year_scan"
    ingest.load_changed_years(CrashData(spark, data_dir).raw_crashes, CRASHES, path, DEFAULT_YEARS)
    crashes = ingest.read_typed(spark, path, CRASHES).select(*_crashes(spark, data_dir).columns)
    out = crashes.where(F.col("year") == DEFAULT_YEARS[0])
    for y in DEFAULT_YEARS[1:]:
        out = out.unionByName(crashes.where(F.col("year") == y))
    return out


# Projections, filters and predicates -------------------------------------------------


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw crash columns the crash spec names, in spec order."""
    return CrashData(spark, data_dir).raw_crashes.select(*CRASHES.raw_columns)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crash columns under their typed names, still as text."""
    raw = CrashData(spark, data_dir).raw_crashes
    return raw.withColumnsRenamed({r: n for n, r, _ in CRASHES.columns if r != n}).select(*[n for n, _, _ in CRASHES.columns])


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw crash row with its fields parsed to the typed schema; nothing is filtered."""
    raw = CrashData(spark, data_dir).raw_crashes
    return raw.select(*[typed_expression(r, k, n).alias(n) for n, r, k in CRASHES.columns])


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crash rows whose date parses."""
    return CrashData(spark, data_dir).raw_crashes.where(P.parse_date("crash_date").isNotNull())


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crash rows dated in 2012-2023."""
    return CrashData(spark, data_dir).raw_crashes.where(F.year(P.parse_date("crash_date")).isin(list(DEFAULT_YEARS)))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crashes with both coordinates and both street names present."""
    names = ["latitude", "longitude", "on_street_name", "cross_street_name"]
    cond = F.col(names[0]).isNotNull()
    for c in names[1:]:
        cond = cond & F.col(c).isNotNull()
    return _crashes(spark, data_dir).where(cond)


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crashes of 2016 to 2022 inclusive."""
    return _crashes(spark, data_dir).where(F.col("year").between(2016, 2022))


def missing_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person year: rows with no age and rows with sex missing or 'U'."""
    persons = CrashData(spark, data_dir).persons()
    return persons.groupBy("year").agg(
        F.count_if(F.col("age").isNull()).alias("no_age"),
        F.count_if(F.coalesce(F.col("sex") == "U", F.lit(True))).alias("no_sex"),
    )


def match_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crashes whose first vehicle type is 'passenger vehicle' in any case."""
    return _crashes(spark, data_dir).where(F.lower("vhc_1_code") == "passenger vehicle")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crash years with typed NULL columns added."""
    return _crashes(spark, data_dir).select(
        "year", F.lit(None).cast("int").alias("killed"), F.lit(None).cast("bigint").alias("killed_am")
    )


# Joins ----------------------------------------------------------------------------


def left_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year crash counts left-joined with per-year vehicle and person counts."""
    data = CrashData(spark, data_dir)
    c = data.crashes().groupBy("year").agg(F.count(F.lit(1)).alias("crashes"))
    v = data.vehicles().groupBy("year").agg(F.count(F.lit(1)).alias("vehicles"))
    p = data.persons().groupBy("year").agg(F.count(F.lit(1)).alias("persons"))
    return c.join(F.broadcast(v), "year", "left").join(F.broadcast(p), "year", "left")


# Aggregations -----------------------------------------------------------------------


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw feed."""
    data = CrashData(spark, data_dir)
    frames = [data.raw(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for t in ("crash_reports", "vehicle_reports", "person_reports")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crash rows per (year, borough)."""
    return _crashes(spark, data_dir).groupBy("year", "borough").count()


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, typed crash rows with a collision id and with a borough."""
    return _crashes(spark, data_dir).groupBy("year").agg(F.count("collision_id").alias("ids"), F.count("borough").alias("boroughs"))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct collision ids per crash year."""
    return _crashes(spark, data_dir).groupBy("year").agg(F.count_distinct("collision_id").alias("collisions"))


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, crash rows with no borough and with no first factor."""
    return _crashes(spark, data_dir).groupBy("year").agg(
        F.count_if(F.col("borough").isNull()).alias("no_borough"), F.count_if(F.col("contr_f_vhc_1").isNull()).alias("no_factor")
    )


def null_safe_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, injured and killed summed with NULL as 0."""
    return _crashes(spark, data_dir).groupBy("year").agg(
        F.sum(F.coalesce("injured", F.lit(0))).cast("bigint").alias("injured"),
        F.sum(F.coalesce("killed", F.lit(0))).cast("bigint").alias("killed"),
    )


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured and killed over all typed crashes (NULL only when there are none)."""
    return _crashes(spark, data_dir).agg(F.sum("injured").cast("bigint").alias("injured"), F.sum("killed").cast("bigint").alias("killed"))


def regroup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash profile re-aggregated per first vehicle type."""
    profile = summaries.crash_profile(_crashes(spark, data_dir))
    return profile.groupBy("vhc_type").agg(F.sum("vhc_type_am").cast("bigint").alias("amount"))


def count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by feed row counts, zero-filled, without the total row."""
    data = CrashData(spark, data_dir)
    return summaries.load_report(data.crashes(), data.vehicles(), data.persons()).where(F.col("year").isNotNull())


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rows per year with a rolled-up total row (year NULL)."""
    return _crashes(spark, data_dir).rollup("year").agg(F.count(F.lit(1)).alias("crashes"))


# Sorts and top-k ---------------------------------------------------------------------


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary ordered by year, month and hour, NULL hour last."""
    return summaries.crashes_per_hour(_crashes(spark, data_dir))


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rows per borough, largest first."""
    return _crashes(spark, data_dir).groupBy("borough").count().orderBy(F.desc("count"), F.asc_nulls_last("borough"))


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent first vehicle types, ties by name."""
    counts = _crashes(spark, data_dir).where(F.col("vhc_1_code").isNotNull()).groupBy("vhc_1_code").count()
    return counts.orderBy(F.desc("count"), "vhc_1_code").limit(k)


# Scalar functions ---------------------------------------------------------------------


def _raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrashData(spark, data_dir).raw_crashes.select("collision_id", "crash_date", "crash_time")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw crash date text with its parsed date (NULL when it names no real day)."""
    return _raw_dates(spark, data_dir).select("collision_id", "crash_date", P.parse_date("crash_date").alias("parsed"))


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw crash time text with its parsed HH:mm:ss (NULL when invalid)."""
    return _raw_dates(spark, data_dir).select("collision_id", "crash_time", P.parse_time("crash_time").alias("parsed"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of each typed crash date."""
    return _crashes(spark, data_dir).select("collision_id", F.year("crash_date").alias("year"), F.month("crash_date").alias("month"))


def hour_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of each typed crash time (NULL time gives NULL)."""
    return _crashes(spark, data_dir).select("collision_id", P.hour_of_time("crash_time").alias("hour"))


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash month as two digits."""
    return _crashes(spark, data_dir).select("collision_id", F.lpad(F.month("crash_date").cast("string"), 2, "0").alias("month"))


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour label of each crash, skipping a NULL hour."""
    padded = F.lpad(P.hour_of_time("crash_time").cast("string"), 2, "0")
    return _crashes(spark, data_dir).select(
        "collision_id", F.concat_ws("", padded, F.lit(":00 - "), padded, F.lit(":59")).alias("time_interval")
    )


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """First vehicle type in lower case."""
    return _crashes(spark, data_dir).select("collision_id", F.lower("vhc_1_code").alias("vehicle_type"))


def case_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each crash's first vehicle type."""
    return summaries.vehicle_type_mix(summaries.crash_profile(_crashes(spark, data_dir)))


def coalesce_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured count per crash row with NULL read as 0."""
    return _crashes(spark, data_dir).select("collision_id", F.coalesce("injured", F.lit(0)).alias("injured"))


def coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, distinct crash ids minus distinct ids seen in the vehicle feed (may be negative)."""
    return summaries.dataset_overview(*_three(spark, data_dir)).select("year", "no_vhc_data_am", "no_person_data_am")


def percent_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of crash rows without a borough, exact to two decimals."""
    counts = _crashes(spark, data_dir).groupBy("year").agg(
        F.count_if(F.col("borough").isNull()).alias("n"), F.count("collision_id").alias("d")
    )
    return counts.select("year", percent_2dp("n", "d").alias("no_borough_pct"))


def guarded_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of person rows without an age; 0 when a year has none."""
    counts = CrashData(spark, data_dir).persons().groupBy("year").agg(
        F.count_if(F.col("age").isNull()).alias("n"), F.count("collision_id").alias("d")
    )
    return counts.select("year", percent_2dp_or_zero("n", "d").alias("no_age_pct"))


def _three(spark: SparkSession, data_dir: str):
    data = CrashData(spark, data_dir)
    return data.crashes(), data.vehicles(), data.persons()



def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly summary written to a database table over JDBC and read back."""
    from crashlens.sources.jdbc import roundtrip

    return roundtrip(summaries.crashes_per_hour(_crashes(spark, data_dir)), "crashes_per_hour_blocks")
