"""Crash, vehicle and person analytics over the typed tables.

Every function takes typed DataFrames (as loaded by the ingest jobs) and
returns a small aggregate.  Aggregations are partial on the map side, so
what crosses the network is one row per group and task; joins between
feeds join *aggregates* or distinct keys, never raw rows on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.numeric import percent_2dp, ratio
from crashlens.functions.parse import hour_of_time
from crashlens.functions.text import normalized_or_null

# Plausible area of the city's coordinates (inclusive bounds).
LAT_MIN, LAT_MAX = 40.45, 41.0
LON_MIN, LON_MAX = -74.3, -73.65


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _count():
    return F.count(F.lit(1))


def _outcomes(injury_col: str = "person_inj"):
    return [
        F.count_if(F.col(injury_col) == "Injured").alias("injured"),
        F.count_if(F.col(injury_col) == "Killed").alias("killed"),
    ]


def borough_year_casualties(crashes: DataFrame) -> DataFrame:
    """Crashes, casualties, injury crashes and fatal crashes per year and borough."""
    return crashes.groupBy("year", "borough").agg(
        _count().alias("crashes"),
        F.sum(_zero("injured")).cast("bigint").alias("injured"),
        F.sum(_zero("killed")).cast("bigint").alias("killed"),
        F.count_if(F.col("injured") > 0).alias("injury_crashes"),
        F.count_if(F.col("killed") > 0).alias("fatal_crashes"),
    )


def factor_rank_by_year(crashes: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent first factors per year; ties share a rank.

    The window runs over (year, factor) counts, one row per factor and
    year, so no raw rows are sorted.
    """
    counts = (
        crashes.where(F.col("contr_f_vhc_1").isNotNull())
        .groupBy("year", F.col("contr_f_vhc_1").alias("factor"))
        .agg(_count().alias("crashes"))
    )
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("crashes"))))
    return ranked.where(F.col("rank") <= top).select("year", "factor", "crashes", F.col("rank").cast("int"))


def vehicles_per_crash_distribution(crashes: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """How many crashes have 0, 1, 2, ... distinct vehicle records (any date)."""
    ids = crashes.select("collision_id").distinct()
    per_crash = raw_vehicles.groupBy("collision_id").agg(F.count_distinct("unique_id").alias("n"))
    joined = ids.join(per_crash, "collision_id", "left").select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("vehicles"))
    return joined.groupBy("vehicles").agg(_count().alias("crashes"))


def pedestrian_casualties_by_hour(persons: DataFrame) -> DataFrame:
    """Pedestrians, injured and killed per hour of day (NULL time its own group)."""
    return (
        persons.where(F.col("person_type") == "Pedestrian")
        .groupBy(hour_of_time("crash_time").alias("hour"))
        .agg(_count().alias("pedestrians"), *_outcomes())
    )


def safety_equipment_outcomes(persons: DataFrame) -> DataFrame:
    """Injury and death rates of occupants per safety equipment value."""
    grouped = persons.where(F.col("person_type") == "Occupant").groupBy("safety_equip").agg(
        _count().alias("persons"), *_outcomes()
    )
    return grouped.withColumn("harm_rate", ratio(F.col("injured") + F.col("killed"), F.col("persons")))


def age_group_injuries(persons: DataFrame) -> DataFrame:
    """Persons, injured and killed per age group and person type."""
    age = F.col("age")
    group = (
        F.when(age.isNull() | (age < 0) | (age > 110), "unknown")
        .when(age <= 17, "0-17")
        .when(age <= 24, "18-24")
        .when(age <= 44, "25-44")
        .when(age <= 64, "45-64")
        .otherwise("65+")
    )
    return persons.groupBy(group.alias("age_group"), "person_type").agg(_count().alias("persons"), *_outcomes())


def driver_license_risk(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Vehicles and vehicles in injury crashes per license status and driver sex.

    Vehicles are first counted per (collision, license status, sex), which
    collapses a collision number holding many rows to a few rows map-side;
    only those counts meet the distinct injury-crash ids in the join.
    """
    injury_ids = crashes.where(F.col("injured") > 0).select("collision_id").distinct().withColumn("hit", F.lit(True))
    per_crash = vehicles.groupBy("collision_id", "dr_lic_status", "dr_sex").agg(_count().alias("n"))
    tagged = per_crash.join(injury_ids, "collision_id", "left")
    grouped = tagged.groupBy("dr_lic_status", "dr_sex").agg(
        F.sum("n").cast("bigint").alias("vehicles"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("injury_vehicles"),
    )
    return grouped.withColumn("injury_share", ratio("injury_vehicles", "vehicles"))


def vehicle_age_at_crash(vehicles: DataFrame) -> DataFrame:
    """Distribution of vehicle age (crash year minus model year)."""
    kept = vehicles.where(
        F.col("vhc_year").isNotNull() & (F.col("vhc_year") >= 1950) & (F.col("vhc_year") <= F.col("year") + 1)
    )
    return kept.groupBy((F.col("year") - F.col("vhc_year")).cast("int").alias("age")).agg(_count().alias("vehicles"))


def crashes_without_vehicles(crashes: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Per year, distinct crash ids with no vehicle record at all (any date)."""
    ids = crashes.select("year", "collision_id").distinct()
    with_vehicle = raw_vehicles.select("collision_id").distinct().withColumn("has", F.lit(1))
    grouped = ids.join(with_vehicle, "collision_id", "left").groupBy("year").agg(
        _count().alias("crashes"), F.count_if(F.col("has").isNull()).alias("without_vehicles")
    )
    return grouped.withColumn("share", ratio("without_vehicles", "crashes"))


def coordinate_quality(crashes: DataFrame) -> DataFrame:
    """Per year: crashes with missing, zero, out-of-area and valid coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = ~missing & ((lat == 0) | (lon == 0))
    outside = ~missing & ~zero & (~lat.between(LAT_MIN, LAT_MAX) | ~lon.between(LON_MIN, LON_MAX))
    return crashes.groupBy("year").agg(
        _count().alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(zero).alias("zero"),
        F.count_if(outside).alias("outside"),
        F.count_if(~missing & ~zero & ~outside).alias("valid"),
    )


def daily_crashes_rolling(crashes: DataFrame, window_days: int = 28) -> DataFrame:
    """Daily crash counts over the whole span, gap days as 0, with a trailing total.

    The day series comes from ``sequence`` over the observed span.  The
    trailing sum is a range window partitioned by blocks of ``window_days``
    days: each day is also copied into the next block, so every day finds
    all of its window inside its own block's partition and no single task
    sees the whole series.
    """
    per_day = crashes.groupBy(F.col("crash_date").alias("day")).agg(_count().alias("crashes"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(per_day, "day", "left").select(
        "day", F.unix_date("day").alias("n"), F.coalesce(F.col("crashes"), F.lit(0)).cast("bigint").alias("crashes")
    )
    block = F.floor(F.col("n") / window_days)
    copies = filled.select("*", F.explode(F.array(F.struct(block.alias("b"), F.lit(True).alias("home")),
                                                   F.struct((block + 1).alias("b"), F.lit(False).alias("home")))).alias("_c"))
    w = Window.partitionBy("_c.b").orderBy("n").rangeBetween(-(window_days - 1), 0)
    summed = copies.withColumn("trailing_28", F.sum("crashes").over(w).cast("bigint"))
    return summed.where(F.col("_c.home")).select("day", "crashes", "trailing_28")


def year_over_year_monthly(crashes: DataFrame) -> DataFrame:
    """Monthly crash counts with the same month of the previous year and the change."""
    monthly = crashes.groupBy("year", F.month("crash_date").alias("month")).agg(_count().alias("crashes"))
    previous = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("crashes").alias("prev_year_crashes"))
    joined = monthly.join(previous, ["year", "month"], "left")
    change = F.col("crashes") - F.col("prev_year_crashes")
    return joined.select(
        "year", "month", "crashes", "prev_year_crashes", percent_2dp(change, F.col("prev_year_crashes")).alias("change_pct")
    )


def weekday_hour_heatmap(crashes: DataFrame) -> DataFrame:
    """Crashes and injured per weekday (1 = Monday) and hour of day."""
    weekday = (F.dayofweek("crash_date") + 5) % 7 + 1
    return crashes.groupBy(weekday.cast("int").alias("weekday"), hour_of_time("crash_time").alias("hour")).agg(
        _count().alias("crashes"), F.sum(_zero("injured")).cast("bigint").alias("injured")
    )


def borough_month_share(crashes: DataFrame) -> DataFrame:
    """Each borough's share of the month's crashes with a known borough."""
    counts = (
        crashes.where(F.col("borough").isNotNull())
        .groupBy("year", F.month("crash_date").alias("month"), "borough")
        .agg(_count().alias("crashes"))
    )
    month_total = F.sum("crashes").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("crashes") / month_total)


def top_streets_by_borough(crashes: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` streets (normalized on-street names) per borough, no ties.

    Rows are counted per (borough, raw spelling) first, so only distinct
    spellings are normalized; the ranking window then runs over one row per
    borough and street.
    """
    per_spelling = (
        crashes.where(F.col("borough").isNotNull())
        .groupBy("borough", "on_street_name")
        .agg(_count().alias("n"))
    )
    counts = (
        per_spelling.select("borough", normalized_or_null("on_street_name").alias("street"), "n")
        .where(F.col("street").isNotNull())
        .groupBy("borough", "street")
        .agg(F.sum("n").cast("bigint").alias("crashes"))
    )
    w = Window.partitionBy("borough").orderBy(F.desc("crashes"), "street")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("borough", F.col("rank").cast("int"), "street", "crashes")
    )


def crash_severity_cube(crashes: DataFrame) -> DataFrame:
    """Crash counts over all eight groupings of (year, borough, severity).

    Rows are first counted per (year, borough, severity); the cube then
    expands those few aggregate rows eight ways instead of every crash row.
    """
    severity = F.when(_zero("killed") > 0, "fatal").when(_zero("injured") > 0, "injury").otherwise("none")
    base = crashes.groupBy("year", "borough", severity.alias("severity")).agg(_count().alias("n"))
    return (
        base.cube("year", "borough", "severity")
        .agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("n").cast("bigint").alias("crashes"))
        .select("year", "borough", "severity", "grouping_id", "crashes")
    )


def factor_pairs(crashes: DataFrame) -> DataFrame:
    """Crash counts and injured per ordered pair of first and second factors."""
    return (
        crashes.where(F.col("contr_f_vhc_1").isNotNull() & F.col("contr_f_vhc_2").isNotNull())
        .groupBy(F.col("contr_f_vhc_1").alias("factor_1"), F.col("contr_f_vhc_2").alias("factor_2"))
        .agg(_count().alias("crashes"), F.sum(_zero("injured")).cast("bigint").alias("injured"))
    )


def _below(text: str):
    """A coordinate's text as a decimal of ten places, rounded down: further digits never lift it into the next cell."""
    number = F.trim(text)
    longer = F.regexp_extract(number, r"^([+-]?\d*\.\d{10})\d*[1-9]\d*\z", 1)
    step = F.when(number.startswith("-"), F.lit("0.0000000001")).otherwise(F.lit("0")).cast("decimal(11,10)")
    return F.when(longer != "", longer.try_cast("decimal(20,10)") - step).otherwise(number.try_cast("decimal(20,10)"))


def hotspot_grid_cells(crashes_years: DataFrame, top: int = 25) -> DataFrame:
    """The ``top`` 0.005-degree cells with the most crashes.

    Cells come from the coordinate *text* cast to decimal, so the floor is
    exact; ``crashes_years`` is the typed crash table with the raw
    coordinate text carried along in ``lat_text``/``lon_text``.
    """
    lat_d, lon_d = _below("lat_text"), _below("lon_text")
    kept = crashes_years.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0)
        & (F.col("longitude") != 0)
        & F.col("latitude").between(LAT_MIN, LAT_MAX)
        & F.col("longitude").between(LON_MIN, LON_MAX)
    )
    cells = kept.groupBy(
        F.floor(lat_d * 200).cast("bigint").alias("cell_y"), F.floor(lon_d * 200).cast("bigint").alias("cell_x")
    ).agg(_count().alias("crashes"), F.sum(_zero("injured")).cast("bigint").alias("injured"))
    return cells.orderBy(F.desc("crashes"), "cell_y", "cell_x").limit(top)


def factor_injury_lift(crashes: DataFrame) -> DataFrame:
    """Injury rate of crashes per first contributing factor, relative to all crashes.

    Rows with a first factor and a known injured count are used.  ``lift`` is
    the factor's injury-crash rate divided by the rate over all those rows,
    so factors can be ranked by risk rather than by frequency.  The overall
    rate is one aggregated row, joined to the per-factor rows by broadcast.
    """
    used = crashes.where(F.col("contr_f_vhc_1").isNotNull() & F.col("injured").isNotNull())
    per_factor = used.groupBy(F.col("contr_f_vhc_1").alias("factor")).agg(
        _count().alias("crashes"), F.count_if(F.col("injured") > 0).alias("injury_crashes")
    )
    overall = per_factor.agg(
        (F.sum("injury_crashes") / F.sum("crashes")).alias("_overall"), F.lit(1).alias("_k")
    )
    rated = per_factor.withColumn("_k", F.lit(1)).join(F.broadcast(overall), "_k")
    rate = F.col("injury_crashes") / F.col("crashes")
    return rated.select(
        "factor", "crashes", "injury_crashes", rate.alias("injury_rate"), ratio(rate, F.col("_overall")).alias("lift")
    )


def _unordered_normalized_pair(a: str, b: str):
    """(lo, hi) of two normalized names in code point order, NULL when either is missing."""
    na, nb = normalized_or_null(a), normalized_or_null(b)
    both = na.isNotNull() & nb.isNotNull()  # least and greatest alone would skip a missing name
    return F.when(both, F.least(na, nb)), F.when(both, F.greatest(na, nb))


def vehicle_type_pair_injuries(crashes: DataFrame) -> DataFrame:
    """Injury rate of crashes per unordered pair of the first two normalized vehicle types.

    Rows with both type codes are counted per raw spelling pair first, so only
    distinct spellings are normalized; the pair is unordered, so (A, B) and
    (B, A) are one pair.
    """
    per_spelling = (
        crashes.where(F.col("vhc_1_code").isNotNull() & F.col("vhc_2_code").isNotNull())
        .groupBy("vhc_1_code", "vhc_2_code")
        .agg(_count().alias("n"), F.count_if(F.col("injured") > 0).alias("hurt"))
    )
    lo, hi = _unordered_normalized_pair("vhc_1_code", "vhc_2_code")
    pairs = (
        per_spelling.select(lo.alias("type_a"), hi.alias("type_b"), "n", "hurt")
        .where(F.col("type_a").isNotNull() & F.col("type_b").isNotNull())
        .groupBy("type_a", "type_b")
        .agg(F.sum("n").cast("bigint").alias("crashes"), F.sum("hurt").cast("bigint").alias("injury_crashes"))
    )
    return pairs.withColumn("injury_rate", ratio("injury_crashes", "crashes"))


def intersection_trend(crashes: DataFrame, top: int = 10) -> DataFrame:
    """Yearly crash rows of the ``top`` busiest intersections (normalized, unordered street pairs).

    The ranking runs over one row per pair; the chosen pairs (``top`` rows,
    a bounded side) are broadcast to pick their yearly counts.
    """
    per_spelling = crashes.groupBy("year", "on_street_name", "cross_street_name").agg(_count().alias("n"))
    lo, hi = _unordered_normalized_pair("on_street_name", "cross_street_name")
    yearly = (
        per_spelling.select("year", lo.alias("street_a"), hi.alias("street_b"), "n")
        .where(F.col("street_a").isNotNull() & F.col("street_b").isNotNull() & (F.col("street_a") != F.col("street_b")))
        .groupBy("street_a", "street_b", "year")
        .agg(F.sum("n").cast("bigint").alias("crashes"))
    )
    totals = yearly.groupBy("street_a", "street_b").agg(F.sum("crashes").alias("total"))
    chosen = totals.orderBy(F.desc("total"), "street_a", "street_b").limit(top).drop("total")
    return yearly.join(F.broadcast(chosen), ["street_a", "street_b"]).select("street_a", "street_b", "year", "crashes")
