"""Current state, past state and cross-feed views built from record versions.

The raw feeds keep every arrival of a record.  These jobs pick the current
(latest landed) version per id, reconstruct past states, upsert batches of
arrivals, and join the current persons, vehicles and crashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import na_to_null, parse_date, try_parse_int
from crashlens.functions.text import normalize_text
from crashlens.operators.joins import left_join_splitting_keys, left_join_spreading_nulls
from crashlens.operators.versions import latest_by_key

DEFAULT_YEARS = tuple(range(2012, 2024))


def injury_by_vehicle_type(raw_persons: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Persons, injured and killed per normalized type of the vehicle they were in.

    Current persons are joined to current vehicles, counted per *raw* type,
    and only those few raw spellings are normalized and re-aggregated.
    """
    persons = latest_by_key(raw_persons.select("unique_id", "vehicle_id", "person_injury", "landed_at"), "unique_id")
    vehicles = latest_by_key(raw_vehicles.select("unique_id", "vehicle_type", "landed_at"), "unique_id").select(
        F.col("unique_id").alias("vid"), "vehicle_type"
    )
    joined = persons.where(F.col("vehicle_id").isNotNull()).join(vehicles, F.col("vehicle_id") == F.col("vid"))
    per_raw = joined.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("person_injury") == "Injured").alias("injured"),
        F.count_if(F.col("person_injury") == "Killed").alias("killed"),
    )
    return per_raw.groupBy(normalize_text("vehicle_type").alias("vehicle_type_norm")).agg(
        F.sum("persons").cast("bigint").alias("persons"),
        F.sum("injured").cast("bigint").alias("injured"),
        F.sum("killed").cast("bigint").alias("killed"),
    )


def occupancy_mismatch(raw_vehicles: DataFrame, raw_persons: DataFrame) -> DataFrame:
    """Current vehicles whose stated occupant count differs from their linked persons."""
    vehicles = latest_by_key(
        raw_vehicles.select("unique_id", "collision_id", "vehicle_occupants", "landed_at"), "unique_id"
    ).select("unique_id", "collision_id", try_parse_int("vehicle_occupants").alias("stated_occupants"))
    linked = (
        raw_persons.where(F.col("vehicle_id").isNotNull())
        .groupBy(F.col("vehicle_id").alias("unique_id"))
        .agg(F.count_distinct("unique_id").alias("linked_persons"))
    )
    joined = vehicles.where(F.col("stated_occupants").isNotNull()).join(linked, "unique_id", "left")
    out = joined.select(
        "unique_id", "collision_id", "stated_occupants", F.coalesce(F.col("linked_persons"), F.lit(0)).cast("bigint").alias("linked_persons")
    )
    return out.where(F.col("stated_occupants") != F.col("linked_persons"))


def casualty_reconciliation(raw_crashes: DataFrame, raw_persons: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Per crash year: current crashes whose reported injured count matches,
    exceeds or falls short of the injured persons listed for them."""
    crashes = latest_by_key(
        raw_crashes.select("collision_id", "crash_date", "number_of_persons_injured", "landed_at"), "collision_id"
    ).select(
        "collision_id",
        F.year(parse_date("crash_date")).alias("year"),
        try_parse_int("number_of_persons_injured").alias("reported"),
    ).where(F.col("year").isin(list(years)) & F.col("reported").isNotNull())
    persons = latest_by_key(raw_persons.select("unique_id", "collision_id", "person_injury", "landed_at"), "unique_id")
    listed = persons.groupBy("collision_id").agg(F.count_if(F.col("person_injury") == "Injured").alias("listed"))
    joined = crashes.join(listed, "collision_id", "left").withColumn("listed", F.coalesce(F.col("listed"), F.lit(0)))
    return joined.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("collisions"),
        F.count_if(F.col("reported") == F.col("listed")).alias("matching"),
        F.count_if(F.col("reported") > F.col("listed")).alias("crash_higher"),
        F.count_if(F.col("reported") < F.col("listed")).alias("persons_higher"),
    )


def fatal_crash_details(raw_crashes: DataFrame, raw_vehicles: DataFrame, raw_persons: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """One row per current fatal crash with its vehicle count and persons killed.

    Vehicles and killed persons are counted per collision before they meet the
    fatal crashes, so no join sees the many rows of one collision number.  A
    person counts where the latest row says, even if an earlier row named
    another crash.
    """
    crashes = latest_by_key(
        raw_crashes.select("collision_id", "crash_date", "borough", "number_of_persons_killed", "landed_at"), "collision_id"
    ).select(
        "collision_id",
        parse_date("crash_date").alias("crash_date"),
        na_to_null("borough").alias("borough"),
        try_parse_int("number_of_persons_killed").alias("killed"),
    )
    fatal = crashes.where(F.year("crash_date").isin(list(years)) & (F.col("killed") > 0))
    vehicles = raw_vehicles.groupBy("collision_id").agg(F.count_distinct("unique_id").alias("vehicles"))
    persons = latest_by_key(raw_persons.select("unique_id", "collision_id", "person_injury", "landed_at"), "unique_id")
    killed = (
        persons.where(F.col("person_injury") == "Killed")
        .groupBy("collision_id")
        .agg(F.count_distinct("unique_id").alias("persons_killed"))
    )
    return (
        fatal.join(vehicles, "collision_id", "left")
        .join(killed, "collision_id", "left")
        .select(
            "collision_id",
            "crash_date",
            "borough",
            "killed",
            F.coalesce(F.col("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
            F.coalesce(F.col("persons_killed"), F.lit(0)).cast("bigint").alias("persons_killed"),
        )
    )


def crash_person_vehicle_wide(raw_persons: DataFrame, raw_vehicles: DataFrame, raw_crashes: DataFrame) -> DataFrame:
    """One reporting row per current person with its current vehicle and crash.

    Persons without a vehicle (NULL vehicle_id: pedestrians, cyclists) are
    spread over many partitions in the vehicle join instead of all meeting in
    one.  In the crash join, persons are dealt into parts by their id and crash
    rows repeated for each part, which splits the catch-all collision number.
    """
    persons = latest_by_key(
        raw_persons.select("unique_id", "collision_id", "person_type", "person_injury", "vehicle_id", "landed_at"), "unique_id"
    ).drop("landed_at")
    vehicles = latest_by_key(raw_vehicles.select("unique_id", "vehicle_type", "landed_at"), "unique_id").select(
        F.col("unique_id").alias("v_id"), "vehicle_type"
    )
    crashes = latest_by_key(raw_crashes.select("collision_id", "borough", "crash_date", "landed_at"), "collision_id").select(
        F.col("collision_id").alias("c_id"), "borough", "crash_date"
    )
    with_vehicle = left_join_spreading_nulls(persons, vehicles.hint("merge"), "vehicle_id", "v_id", "unique_id")
    with_crash = left_join_splitting_keys(with_vehicle, crashes, "collision_id", "c_id", "unique_id")
    return with_crash.select(
        "unique_id", "collision_id", "person_type", "person_injury", "vehicle_id", "vehicle_type", "borough", "crash_date"
    )
