"""The four stored summaries and the dashboard cards computed from them.

Each function maps typed DataFrames (the output of the ingest jobs) to a
summary DataFrame.  Years, ranges and top-k sizes are parameters.

* crashes_per_hour   crash, injured and killed counts per year, month, hour
* dataset_overview   yearly volumes and seven missing-data measures
* crash_profile      crash counts per year, injured count, borough, first
                     vehicle type and first contributing factor
* top_intersections  the street pairs with the most geolocated crashes
* overall_totals, vehicle_type_mix, top_contributing_factors,
  monthly_trend      the dashboard cards, read from the summaries
* load_report        loaded rows per year and feed, zero-filled, with a total
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.numeric import percent_2dp, percent_2dp_or_zero
from crashlens.functions.parse import hour_of_time
from crashlens.sources.feeds import DEFAULT_YEARS


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def crashes_per_hour(crashes: DataFrame) -> DataFrame:
    """Crash rows, injured and killed per (year, month, hour of day).

    A NULL time is its own hour group, labelled ``:00 - :59``.  Counts are
    rows, so repeated rows and revisions count each time.
    """
    hour = hour_of_time("crash_time")
    grouped = crashes.groupBy(
        F.col("year"),
        F.month("crash_date").alias("month"),
        hour.alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("all_amount"),
        F.sum(_zero_if_null("injured")).cast("bigint").alias("injured_am"),
        F.sum(_zero_if_null("killed")).cast("bigint").alias("killed_am"),
    )
    padded = F.lpad(F.col("hour").cast("string"), 2, "0")
    label = F.concat_ws("", padded, F.lit(":00 - "), padded, F.lit(":59"))
    return grouped.select(
        "year", "month", "hour", label.alias("time_interval"), "all_amount", "injured_am", "killed_am"
    ).orderBy("year", "month", F.asc_nulls_last("hour"))


def dataset_overview(crashes: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash year: volumes and missing-data measures, each with a percent.

    The three feeds are tagged and unioned into one narrow frame (feed,
    year, collision id and 0/1 missing flags), so a single aggregation
    computes every feed's distinct and non-NULL id counts and flag sums in
    one pass: one scan stage and two shuffles of partial aggregates, instead
    of an aggregation chain per feed plus joins.  A last aggregation over the
    at most three rows per year lays the feeds side by side.
    """

    def flag(cond):
        return cond.cast("int")

    zero = F.lit(0)
    tagged = (
        crashes.select(
            F.lit("c").alias("feed"), "year", "collision_id",
            flag(F.col("borough").isNull()).alias("f1"), flag(F.col("contr_f_vhc_1").isNull()).alias("f2"),
        )
        .unionByName(vehicles.select(
            F.lit("v").alias("feed"), "year", "collision_id", flag(F.col("vhc_type").isNull()).alias("f1"), zero.alias("f2"),
        ))
        .unionByName(persons.select(
            F.lit("p").alias("feed"), "year", "collision_id",
            flag(F.col("age").isNull()).alias("f1"), flag(F.col("sex").isNull() | (F.col("sex") == "U")).alias("f2"),
        ))
    )
    per_feed = tagged.groupBy("feed", "year").agg(
        F.count_distinct("collision_id").alias("d"),
        F.count("collision_id").alias("n"),
        F.sum("f1").alias("f1"),
        F.sum("f2").alias("f2"),
    )

    def pick(feed: str, column: str):
        return F.max(F.when(F.col("feed") == feed, F.col(column)))

    yearly = per_feed.groupBy("year").agg(
        pick("c", "d").alias("dc"), pick("c", "n").alias("nc"), pick("c", "f1").alias("no_borough_data"),
        pick("c", "f2").alias("no_contr_f_data"), pick("v", "d").alias("dv"), pick("v", "n").alias("nv"),
        pick("v", "f1").alias("no_vhc_type_data"), pick("p", "d").alias("dp"), pick("p", "n").alias("np"),
        pick("p", "f1").alias("no_age_data"), pick("p", "f2").alias("no_sex_data"),
    ).where(F.col("dc").isNotNull())
    dc, nc = F.col("dc"), F.col("nc")
    nv, np_ = F.coalesce(F.col("nv"), F.lit(0)), F.coalesce(F.col("np"), F.lit(0))
    no_vhc = dc - F.coalesce(F.col("dv"), F.lit(0))
    no_person = dc - F.coalesce(F.col("dp"), F.lit(0))
    no_vhc_type = F.coalesce(F.col("no_vhc_type_data"), F.lit(0))
    no_age = F.coalesce(F.col("no_age_data"), F.lit(0))
    no_sex = F.coalesce(F.col("no_sex_data"), F.lit(0))
    return yearly.select(
        F.col("year"),
        dc.alias("total_crashes_am"),
        nv.cast("bigint").alias("total_vhc_am"),
        np_.cast("bigint").alias("total_person_am"),
        no_vhc.cast("bigint").alias("no_vhc_data_am"),
        percent_2dp(no_vhc, dc).alias("no_vhc_data_pct"),
        no_person.cast("bigint").alias("no_person_data_am"),
        percent_2dp(no_person, dc).alias("no_person_data_pct"),
        F.col("no_borough_data").cast("bigint").alias("no_borough_data"),
        percent_2dp("no_borough_data", nc).alias("no_borough_data_pct"),
        F.col("no_contr_f_data").cast("bigint").alias("no_contr_f_data"),
        percent_2dp("no_contr_f_data", nc).alias("no_contr_f_data_pct"),
        no_vhc_type.cast("bigint").alias("no_vhc_type_data"),
        percent_2dp_or_zero(no_vhc_type, nv).alias("no_vhc_type_data_pct"),
        no_age.cast("bigint").alias("no_age_data"),
        percent_2dp_or_zero(no_age, np_).alias("no_age_data_pct"),
        no_sex.cast("bigint").alias("no_sex_data"),
        percent_2dp_or_zero(no_sex, np_).alias("no_sex_data_pct"),
    ).orderBy("year")


def crash_profile(crashes: DataFrame) -> DataFrame:
    """Crash rows per (year, injured, borough, first vehicle type, first factor).

    NULL keys form their own groups.  The four ``_am`` columns all carry
    the group's row count and ``killed``/``killed_am`` are always NULL, the
    shape dashboard cards read.
    """
    grouped = crashes.groupBy("year", "injured", "borough", "vhc_1_code", "contr_f_vhc_1").agg(
        F.count(F.lit(1)).alias("n")
    )
    return grouped.select(
        "year",
        "injured",
        F.col("n").alias("inj_am"),
        F.lit(None).cast("int").alias("killed"),
        F.lit(None).cast("bigint").alias("killed_am"),
        "borough",
        F.col("n").alias("borough_am"),
        F.col("vhc_1_code").alias("vhc_type"),
        F.col("n").alias("vhc_type_am"),
        F.col("contr_f_vhc_1").alias("contr_f"),
        F.col("n").alias("contr_f_am"),
    )


def top_intersections(crashes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (on street, cross street) pairs with the most geolocated crashes.

    Names are compared exactly and the pair is ordered.  Ties are broken by
    the street names so the result is deterministic; the limit after the
    sort plans as a per-partition top-k, not a global sort.
    """
    located = crashes.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("on_street_name").isNotNull()
        & F.col("cross_street_name").isNotNull()
    )
    counted = located.groupBy(
        F.col("on_street_name").alias("primary_street"), F.col("cross_street_name").alias("secondary_street")
    ).agg(F.count(F.lit(1)).alias("number_of_crashes"))
    return counted.orderBy(F.desc("number_of_crashes"), "primary_street", "secondary_street").limit(k)


def overall_totals(overview: DataFrame) -> DataFrame:
    """Dashboard card: the sums of the overview's three yearly totals."""
    return overview.agg(
        F.sum("total_crashes_am").cast("bigint").alias("total_crashes"),
        F.sum("total_vhc_am").cast("bigint").alias("total_vehicles"),
        F.sum("total_person_am").cast("bigint").alias("total_persons"),
    )


def vehicle_type_mix(profile: DataFrame) -> DataFrame:
    """Dashboard card: crashes by category of the first vehicle's type."""
    kind = F.lower(F.col("vhc_type"))
    category = (
        F.when(kind == "passenger vehicle", "Passenger Vehicle")
        .when(kind == "station wagon/sport utility vehicle", "SUV/Station Wagon")
        .otherwise("Other")
    )
    return (
        profile.where(F.col("vhc_type").isNotNull())
        .groupBy(category.alias("vehicle_category"))
        .agg(F.sum("vhc_type_am").cast("bigint").alias("amount"))
        .orderBy(F.desc("amount"), "vehicle_category")
    )


def top_contributing_factors(profile: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard card: the ``k`` most frequent first contributing factors."""
    return (
        profile.where(F.col("contr_f").isNotNull())
        .groupBy(F.col("contr_f").alias("contributing_factor"))
        .agg(F.sum("contr_f_am").cast("bigint").alias("amount"))
        .orderBy(F.desc("amount"), "contributing_factor")
        .limit(k)
    )


def monthly_trend(per_hour: DataFrame, first_year: int = 2016, last_year: int = 2022) -> DataFrame:
    """Dashboard card: crashes and injured persons per month in a year range.

    ``crashes_with_injuries`` sums injured persons, not crashes.
    """
    label = F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0"))
    return (
        per_hour.where(F.col("year").between(first_year, last_year))
        .groupBy(label.alias("year_month"))
        .agg(
            F.sum("all_amount").cast("bigint").alias("total_crashes"),
            F.sum("injured_am").cast("bigint").alias("crashes_with_injuries"),
        )
        .orderBy("year_month")
    )


def load_report(
    crashes: DataFrame, vehicles: DataFrame, persons: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Loaded rows per year and feed (rows, not ids), zero-filled, plus a total row.

    The three feeds are tagged and unioned so one aggregation pass counts all
    of them; the pivot names its values, so no extra job discovers them.
    """
    spark = crashes.sparkSession
    tagged = (
        crashes.select("year", F.lit("Crashes").alias("feed"))
        .unionByName(vehicles.select("year", F.lit("Vehicles").alias("feed")))
        .unionByName(persons.select("year", F.lit("Person").alias("feed")))
        .where(F.col("year").isin(list(years)))
    )
    counts = tagged.groupBy("year").pivot("feed", ["Crashes", "Vehicles", "Person"]).count()
    all_years = spark.createDataFrame([(int(y),) for y in years], "year int")
    per_year = all_years.join(F.broadcast(counts), "year", "left").select(
        "year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("Crashes", "Vehicles", "Person")],
    )
    total = per_year.agg(
        F.lit(None).cast("int").alias("year"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("Crashes", "Vehicles", "Person")],
    )
    return per_year.unionByName(total).orderBy(F.asc_nulls_last("year"))
