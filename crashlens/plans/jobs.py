"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables, runs one job end to end and returns its result as a DataFrame.

Jobs that store results write them under :func:`crashlens.sources.storage.warehouse`
for that folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.current import read_current
from crashlens.operators.versions import as_of, conflicting_versions, earliest_by_key, latest_by_key, version_history
from crashlens.plans import analytics, approximate, areas, context, expected, history, ingest, learning, network, patterns, quality, refresh, summaries
from crashlens.sources import storage
from crashlens.sources.feeds import DEFAULT_YEARS, FEEDS, check_required_columns
from crashlens.sources.jdbc import publish_by_year
from crashlens.sources.raw import CrashData, read_feed_csv
from crashlens.streaming import dashboard, follow_up
from crashlens.streaming import jobs as streams

# Output order of stored results, restored after reading them back.
ORDERS = {
    "crashes_per_hour": lambda: ["year", "month", F.asc_nulls_last("hour")],
    "dataset_overview": lambda: ["year"],
    "top_intersections": lambda: [F.desc("number_of_crashes"), "primary_street", "secondary_street"],
    "vehicle_type_mix": lambda: [F.desc("amount"), "vehicle_category"],
    "top_contributing_factors": lambda: [F.desc("amount"), "contributing_factor"],
    "monthly_trend": lambda: ["year_month"],
}


def _summary_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{storage.warehouse(spark, data_dir)}/summaries/{name}"


def _typed_path(spark: SparkSession, data_dir: str, feed: str) -> str:
    return f"{storage.warehouse(spark, data_dir)}/typed/{feed}"


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    stored = storage.publish_snapshot(df, _summary_path(spark, data_dir, name))
    order = ORDERS.get(name)
    return stored.orderBy(*order()) if order else stored


# Summaries -------------------------------------------------------------------


def crashes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return crash, injured and killed counts per year, month and hour."""
    data = CrashData(spark, data_dir)
    return _publish(spark, data_dir, "crashes_per_hour", summaries.crashes_per_hour(data.crashes()))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return yearly volumes with missing-data counts and percents."""
    data = CrashData(spark, data_dir)
    result = summaries.dataset_overview(data.crashes(), data.vehicles(), data.persons())
    return _publish(spark, data_dir, "dataset_overview", result)


def crash_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return crash counts per year, injured, borough, vehicle type, factor."""
    data = CrashData(spark, data_dir)
    return _publish(spark, data_dir, "crash_profile", summaries.crash_profile(data.crashes()))


def top_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ten street pairs with the most geolocated crashes."""
    data = CrashData(spark, data_dir)
    return _publish(spark, data_dir, "top_intersections", summaries.top_intersections(data.crashes()))


# Dashboard cards ------------------------------------------------------------


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return summaries.overall_totals(summaries.dataset_overview(data.crashes(), data.vehicles(), data.persons()))


def vehicle_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.vehicle_type_mix(summaries.crash_profile(CrashData(spark, data_dir).crashes()))


def top_contributing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_contributing_factors(summaries.crash_profile(CrashData(spark, data_dir).crashes()))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_trend(summaries.crashes_per_hour(CrashData(spark, data_dir).crashes()))


# Loading --------------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str, feed: str, years=DEFAULT_YEARS, csv: str | None = None) -> DataFrame:
    spec = FEEDS[feed]
    raw = read_feed_csv(spark, csv) if csv else CrashData(spark, data_dir).raw_feed(spec)
    path = _typed_path(spark, data_dir, feed)
    ingest.ingest_feed(raw, spec, path, years)
    return ingest.read_typed(spark, path, spec, years)


def ingest_crashes(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, csv: str | None = None) -> DataFrame:
    """Load the crash feed, or a published CSV of it, into the typed year-partitioned crash table."""
    return _ingest(spark, data_dir, "crashes", years, csv)


def ingest_vehicles(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, csv: str | None = None) -> DataFrame:
    """Load the vehicle feed, or a published CSV of it, into the typed year-partitioned vehicle table."""
    return _ingest(spark, data_dir, "vehicles", years, csv)


def ingest_persons(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, csv: str | None = None) -> DataFrame:
    """Load the person feed, or a published CSV of it, into the typed year-partitioned person table."""
    return _ingest(spark, data_dir, "persons", years, csv)


def apply_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loader request log and report rows per requested feed and year."""
    data = CrashData(spark, data_dir)
    raw = {name: data.raw_feed(spec) for name, spec in FEEDS.items()}
    root = f"{storage.warehouse(spark, data_dir)}/requested"
    return ingest.apply_load_requests(spark, raw, data.load_requests(), root)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that loading drops or alters to a quarantine table; count them per feed and reason."""
    data = CrashData(spark, data_dir)
    raw = {name: data.raw_feed(spec) for name, spec in FEEDS.items()}
    quarantine = f"{storage.warehouse(spark, data_dir)}/quarantine"
    return ingest.count_rejects(storage.publish_snapshot(ingest.rejected_rows(raw), quarantine))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year of the three loaded feeds, zero-filled, with a total row."""
    data = CrashData(spark, data_dir)
    return summaries.load_report(data.crashes(), data.vehicles(), data.persons())


def _stored_typed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    spec = FEEDS[feed]
    path = _typed_path(spark, data_dir, feed)
    ingest.load_changed_years(CrashData(spark, data_dir).raw_feed(spec), spec, path, DEFAULT_YEARS)
    return ingest.read_typed(spark, path, spec, DEFAULT_YEARS)


def _build_summaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    crashes = _stored_typed(spark, data_dir, "crashes")
    vehicles = _stored_typed(spark, data_dir, "vehicles")
    persons = _stored_typed(spark, data_dir, "persons")
    built = {
        "crashes_per_hour": summaries.crashes_per_hour(crashes),
        "dataset_overview": summaries.dataset_overview(crashes, vehicles, persons),
        "crash_profile": summaries.crash_profile(crashes),
        "top_intersections": summaries.top_intersections(crashes),
    }
    return {name: storage.publish_snapshot(df, _summary_path(spark, data_dir, name)) for name, df in built.items()}


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four stored summaries from the typed tables; rows per summary."""
    return _row_counts(spark, _build_summaries(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds, rebuild the summaries, write the dashboard results.

    Every table is replaced only when its new version is complete, so a
    failed run leaves the previous tables readable.
    """
    data = CrashData(spark, data_dir)
    loaded = {}
    for feed in ("crashes", "vehicles", "persons"):
        spec = FEEDS[feed]
        path = _typed_path(spark, data_dir, feed)
        ingest.ingest_feed(data.raw_feed(spec), spec, path, DEFAULT_YEARS)
        loaded[feed] = ingest.read_typed(spark, path, spec, DEFAULT_YEARS)
    stored = _build_summaries(spark, data_dir)
    cards = {
        "overall_totals": summaries.overall_totals(stored["dataset_overview"]),
        "vehicle_type_mix": summaries.vehicle_type_mix(stored["crash_profile"]),
        "top_contributing_factors": summaries.top_contributing_factors(stored["crash_profile"]),
        "monthly_trend": summaries.monthly_trend(stored["crashes_per_hour"]),
    }
    written = {name: storage.publish_snapshot(df, _summary_path(spark, data_dir, name)) for name, df in cards.items()}
    return _row_counts(spark, {**loaded, **stored, **written})


def export_summaries_jdbc(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "crashes_per_hour", properties: dict | None = None
) -> DataFrame:
    """Write the hourly crash summary to a database table and read it back.

    ``properties`` go to the database: driver class, user, password and so on.
    """
    from crashlens.sources.jdbc import roundtrip

    result = summaries.crashes_per_hour(CrashData(spark, data_dir).crashes())
    return roundtrip(result, table, url, properties).orderBy(*ORDERS["crashes_per_hour"]())


def publish_feeds_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None, driver: str | None = None, user: str | None = None, password: str | None = None
) -> DataFrame:
    """Load the feeds, replace a database table for each feed and year with them, and report what the tables hold."""
    properties = {name: value for name, value in (("driver", driver), ("user", user), ("password", password)) if value is not None}
    typed = {feed: _ingest(spark, data_dir, feed) for feed in FEEDS}
    return publish_by_year(typed, DEFAULT_YEARS, url, properties)


def load_published_csvs(spark: SparkSession, files: dict[str, str], root: str, years=DEFAULT_YEARS) -> DataFrame:
    """Load published CSV files, named by feed, into typed year tables under ``root``; return the crash table.

    All files are checked for their required columns before anything is written.
    """
    raw = {feed: read_feed_csv(spark, path) for feed, path in files.items()}
    for feed, rows in raw.items():
        check_required_columns(rows, FEEDS[feed])
    for feed, rows in raw.items():
        ingest.ingest_feed(rows, FEEDS[feed], f"{root}/{feed}", years)
    return ingest.read_typed(spark, f"{root}/crashes", FEEDS["crashes"], years)


# Analytics over the typed tables ---------------------------------------------


def borough_year_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.borough_year_casualties(CrashData(spark, data_dir).crashes())


def factor_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.factor_rank_by_year(CrashData(spark, data_dir).crashes())


def vehicles_per_crash_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return analytics.vehicles_per_crash_distribution(data.crashes(), data.raw_vehicles)


def pedestrian_casualties_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pedestrian_casualties_by_hour(CrashData(spark, data_dir).persons())


def safety_equipment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.safety_equipment_outcomes(CrashData(spark, data_dir).persons())


def age_group_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.age_group_injuries(CrashData(spark, data_dir).persons())


def driver_license_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return analytics.driver_license_risk(data.vehicles(), data.crashes())


def vehicle_age_at_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.vehicle_age_at_crash(CrashData(spark, data_dir).vehicles())


def crashes_without_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return analytics.crashes_without_vehicles(data.crashes(), data.raw_vehicles)


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.coordinate_quality(CrashData(spark, data_dir).crashes())


def daily_crashes_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_crashes_rolling(CrashData(spark, data_dir).crashes())


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_over_year_monthly(CrashData(spark, data_dir).crashes())


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_hour_heatmap(CrashData(spark, data_dir).crashes())


def borough_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.borough_month_share(CrashData(spark, data_dir).crashes())


def top_streets_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_streets_by_borough(CrashData(spark, data_dir).crashes())


def crash_severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crash_severity_cube(CrashData(spark, data_dir).crashes())


def factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.factor_pairs(CrashData(spark, data_dir).crashes())


def hotspot_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hotspot_grid_cells(CrashData(spark, data_dir).crashes_with_coordinate_text())


# Versions and cross-feed views -------------------------------------------------


def latest_crash_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the current (latest landed) raw record of every crash."""
    current = latest_by_key(CrashData(spark, data_dir).raw_crashes, "collision_id")
    return storage.publish_snapshot(current, f"{storage.warehouse(spark, data_dir)}/current/crashes")


def latest_person_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the current (latest landed) raw record of every person."""
    current = latest_by_key(CrashData(spark, data_dir).raw_persons, "unique_id")
    return storage.publish_snapshot(current, f"{storage.warehouse(spark, data_dir)}/current/persons")


def crash_state_as_of(spark: SparkSession, data_dir: str, moment: str = "2020-01-01 00:00:00") -> DataFrame:
    """Every crash record as it stood at ``moment``, from arrival times."""
    return as_of(CrashData(spark, data_dir).raw_crashes, "collision_id", moment)


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of every crash record with the time span in which it was current."""
    versions = version_history(CrashData(spark, data_dir).raw_crashes, "collision_id")
    return storage.publish_snapshot(versions, f"{storage.warehouse(spark, data_dir)}/history/crashes")


def upsert_crashes_incremental(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Build the current-state crash table from rows landed before ``cutoff``,
    then merge the later rows into it as upserts keyed by collision_id."""
    raw = CrashData(spark, data_dir).raw_crashes
    root = f"{storage.warehouse(spark, data_dir)}/upsert"
    refresh.load_then_merge({"crashes": raw}, root, cutoff)
    return read_current(spark, f"{root}/crashes", raw.schema, "collision_id")


def incremental_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Store the records landed before ``cutoff``, merge the later ones and return the updated yearly summary."""
    data = CrashData(spark, data_dir)
    raw = {name: data.raw_feed(spec) for name, spec in FEEDS.items()}
    return refresh.refresh_incrementally(spark, raw, f"{storage.warehouse(spark, data_dir)}/daily", cutoff)


def conflicting_crash_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_versions(CrashData(spark, data_dir).raw_crashes, "collision_id")


def injury_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return history.injury_by_vehicle_type(data.raw_persons, data.raw_vehicles)


def occupancy_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return history.occupancy_mismatch(data.raw_vehicles, data.raw_persons)


def casualty_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return history.casualty_reconciliation(data.raw_crashes, data.raw_persons)


def fatal_crash_details(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return history.fatal_crash_details(data.raw_crashes, data.raw_vehicles, data.raw_persons)


def crash_person_vehicle_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return history.crash_person_vehicle_wide(data.raw_persons, data.raw_vehicles, data.raw_crashes)


def street_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return context.street_crash_rates(data.raw_crashes, data.raw("street_volumes"))


def crash_condition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return context.crash_condition_rates(data.raw_crashes, data.raw("road_conditions"))


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.secondary_crashes(CrashData(spark, data_dir).raw_crashes)


def fill_missing_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.fill_missing_boroughs(CrashData(spark, data_dir).raw_crashes)


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.significant_hotspots(CrashData(spark, data_dir).raw_crashes)


def safety_equipment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.safety_equipment_effect(CrashData(spark, data_dir).raw_persons)


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.feed_value_drift(_raw_tables(spark, data_dir))


def crash_cause_combinations(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return patterns.crash_cause_combinations(CrashData(spark, data_dir).raw_crashes, min_share)


def crash_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.crash_level_changes(CrashData(spark, data_dir).raw_crashes)


def match_misspelled_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return patterns.match_misspelled_streets(data.raw_crashes, data.raw("street_volumes"))


# Data quality ----------------------------------------------------------------


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    data = CrashData(spark, data_dir)
    return {"crash_reports": data.raw_crashes, "vehicle_reports": data.raw_vehicles, "person_reports": data.raw_persons}


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_row_report(_raw_tables(spark, data_dir))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return quality.orphan_records(data.raw_crashes, data.raw_vehicles, data.raw_persons)


def normalize_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_vehicle_types(CrashData(spark, data_dir).raw_vehicles)


def intersection_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.intersection_counts_normalized(CrashData(spark, data_dir).raw_crashes)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.field_completeness(_raw_tables(spark, data_dir))


def na_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.na_token_census(_raw_tables(spark, data_dir))


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CrashData(spark, data_dir)
    return quality.value_range_violations(data.crashes(), data.vehicles(), data.persons())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_freshness(_raw_tables(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(_raw_tables(spark, data_dir))


def feed_arrival_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_arrival_daily(_raw_tables(spark, data_dir))


# Approximate answers, samples and the street network ---------------------------


def approx_distinct_collisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_collisions_by_month(CrashData(spark, data_dir).crashes())


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_age_quantiles(CrashData(spark, data_dir).persons())


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_streets(CrashData(spark, data_dir).crashes())


def sample_crashes_by_borough(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return approximate.sample_crashes_by_borough(CrashData(spark, data_dir).crashes(), fraction, seed)


def street_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.street_graph_components(CrashData(spark, data_dir).raw_crashes)


def intersection_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.intersection_pagerank(CrashData(spark, data_dir).raw_crashes)


# Learned models -----------------------------------------------------------------


def injury_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.injury_risk_classifier(CrashData(spark, data_dir).crashes())


def person_injury_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.person_injury_classifier(CrashData(spark, data_dir).persons())


def crash_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.crash_count_forecast(CrashData(spark, data_dir).crashes())


def crash_hotspot_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.crash_hotspot_kmeans(CrashData(spark, data_dir).crashes())


# Streaming ------------------------------------------------------------------------


#: Files of a table that one streaming batch reads, so that a first run isn't one huge batch.
FILES_PER_BATCH = 1000


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = f"{storage.warehouse(spark, data_dir)}/streams/{name}"
    return f"{root}/output", f"{root}/checkpoint"


def _raw_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table as a stream: a single file, or a folder in which more files may arrive."""
    schema = CrashData(spark, data_dir).raw(table).schema
    path = f"{data_dir}/{table}.parquet"
    if storage.is_folder(spark, path):
        return streams.feed_stream(spark, path, "*", schema, FILES_PER_BATCH)
    return streams.feed_stream(spark, data_dir, f"{table}.parquet", schema)


def stream_ingest_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crash feed into the typed year-partitioned crash table."""
    out, checkpoint = _stream_dirs(spark, data_dir, "ingest_crashes")
    streams.ingest_crash_stream(_raw_stream(spark, data_dir, "crash_reports"), out, checkpoint)
    return spark.read.parquet(out)


def stream_latest_crash_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current record of every crash up to date as feed rows arrive."""
    out, checkpoint = _stream_dirs(spark, data_dir, "latest_crash_state")
    raw = _raw_stream(spark, data_dir, "crash_reports")
    streams.latest_state_stream(raw, out, checkpoint)
    return read_current(spark, out, raw.schema, "collision_id")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running crash and injured counts per one-hour event-time window."""
    out, checkpoint = _stream_dirs(spark, data_dir, "hourly_counts")
    streams.hourly_counts_stream(_raw_stream(spark, data_dir, "crash_reports"), out, checkpoint)
    return storage.read_snapshot(spark, out).orderBy("window_start")


def stream_fatal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per fatal crash, at the first fatal record to arrive."""
    out, checkpoint = _stream_dirs(spark, data_dir, "fatal_alerts")
    streams.fatal_alert_stream(_raw_stream(spark, data_dir, "crash_reports"), out, checkpoint)
    return streams.read_fatal_alerts(spark, out)


def stream_late_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route arriving person rows to an on-time table or a quarantine table; return the quarantine."""
    out, checkpoint = _stream_dirs(spark, data_dir, "late_row_quarantine")
    streams.late_row_quarantine_stream(_raw_stream(spark, data_dir, "person_reports"), f"{out}/on_time", f"{out}/quarantine", checkpoint)
    return spark.read.schema(f"{streams.QUARANTINE_DDL}, batch bigint").parquet(f"{out}/quarantine").drop("batch")


def stream_dedupe_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass on each person record once, at its first arrival."""
    out, checkpoint = _stream_dirs(spark, data_dir, "dedupe_persons")
    raw = _raw_stream(spark, data_dir, "person_reports")
    streams.first_arrival_stream(raw, out, checkpoint, "unique_id")
    return read_current(spark, out, raw.schema, "unique_id", pick=earliest_by_key)


def stream_person_crash_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of arriving person and crash rows of one collision within 30 days of arrival."""
    out, checkpoint = _stream_dirs(spark, data_dir, "person_crash_join")
    persons = _raw_stream(spark, data_dir, "person_reports")
    crashes = _raw_stream(spark, data_dir, "crash_reports")
    streams.person_crash_join_stream(persons, crashes, out, checkpoint)
    return spark.read.parquet(out)


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the four dashboard cards up to date while rows of all feeds arrive."""
    out, checkpoint = _stream_dirs(spark, data_dir, "live_dashboard")
    dashboard.dashboard_stream({name: _raw_stream(spark, data_dir, spec.raw_table) for name, spec in FEEDS.items()}, out, checkpoint)
    return dashboard.read_dashboard(spark, out)


def stream_missing_person_alerts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Crashes that no person record followed within ``days`` days."""
    out, checkpoint = _stream_dirs(spark, data_dir, f"missing_person_alerts_{days}")
    crashes, persons = (_raw_stream(spark, data_dir, table) for table in ("crash_reports", "person_reports"))
    follow_up.missing_person_stream(crashes, persons, out, checkpoint, days)
    return follow_up.read_missing_person_alerts(spark, out)


def factor_injury_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury rate per first contributing factor relative to the overall rate."""
    return analytics.factor_injury_lift(CrashData(spark, data_dir).crashes())


def vehicle_type_pair_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury rate per unordered pair of the first two normalized vehicle types."""
    return analytics.vehicle_type_pair_injuries(CrashData(spark, data_dir).crashes())


def intersection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly crash rows of the ten busiest normalized intersections."""
    return analytics.intersection_trend(CrashData(spark, data_dir).crashes())


def street_risk_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rate of each street, corrected for chance where traffic is low."""
    data = CrashData(spark, data_dir)
    return expected.street_risk_adjusted(data.raw_crashes, data.raw("street_volumes"))


def unreported_crash_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes known of each month, and how many to expect once late reports have arrived."""
    return expected.unreported_crash_estimate(CrashData(spark, data_dir).raw_crashes)


def dense_crash_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of any shape in which crashes lie densely together."""
    return areas.dense_crash_areas(CrashData(spark, data_dir).raw_crashes)
