"""Folder tables, changed settings, moved records and skewed keys.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from crashlens.functions.parse import parse_date, parse_time
from crashlens.operators.joins import left_join_splitting_keys, left_join_spreading_nulls
from crashlens.plans import analytics, approximate, history, jobs


@pytest.fixture
def folder_tables(spark, small_dir, tmp_path):
    """The raw tables as folders of several files, with one crash file held back."""
    for table in ("crash_reports", "person_reports", "vehicle_reports"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / "in" / f"{table}.parquet"))
    return tmp_path


@pytest.mark.parametrize("name", ["stream_latest_crash_state", "stream_hourly_counts", "stream_person_crash_join"])
def test_streams_read_folders_and_later_files(spark, small_dir, folder_tables, name):
    folder = folder_tables / "in"
    late = sorted((folder / "crash_reports.parquet").glob("part-*"))[0]
    shutil.copy(late, folder_tables / "late.parquet")
    late.rename(folder_tables / late.name)
    job = getattr(jobs, name)
    first = job(spark, str(folder)).count()
    shutil.copy(folder_tables / "late.parquet", folder / "crash_reports.parquet" / "part-late.parquet")
    after = job(spark, str(folder))
    whole = getattr(jobs, name)(spark, small_dir)
    assert first < after.count() == whole.count()
    assert after.exceptAll(whole).isEmpty()


def test_upsert_after_a_changed_shuffle_setting(spark, small_dir):
    before = jobs.upsert_crashes_incremental(spark, small_dir)
    rows, partitions = before.count(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = jobs.upsert_crashes_incremental(spark, small_dir)
        assert after.count() == rows == after.select("collision_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_summaries_after_a_partial_load(spark, odd_dir, tmp_path):
    spark.conf.set("spark.crashlens.warehouse", str(tmp_path))
    jobs.ingest_crashes(spark, odd_dir, years=(2016,))
    partial = {r.table_name: r.rows for r in jobs.refresh_summaries(spark, odd_dir).collect()}
    assert partial["crashes_per_hour"] == jobs.crashes_per_hour(spark, odd_dir).count()


def test_line_breaks_are_not_part_of_dates_and_times(spark):
    row = spark.createDataFrame([("2016-01-02\n", "12:30\n")], "d string, t string").select(parse_date("d"), parse_time("t")).first()
    assert tuple(row) == (None, None)


def test_cells_use_every_digit(spark):
    rows = [("40.704999999999999", "-73.985000000000001", 40.705, -73.985, 1), ("40.705", "-73.985", 40.705, -73.985, 0)]
    found = analytics.hotspot_grid_cells(spark.createDataFrame(rows, "lat_text string, lon_text string, latitude double, longitude double, injured int"))
    assert {(r.cell_y, r.cell_x) for r in found.collect()} == {(8140, -14798), (8141, -14797)}


def test_vehicle_pairs_need_both_names(spark):
    rows = [("Sedan", " ", 1), ("Taxi", "sedan", 0)]
    found = analytics.vehicle_type_pair_injuries(spark.createDataFrame(rows, "vhc_1_code string, vhc_2_code string, injured int")).collect()
    assert [(r.type_a.lower(), r.type_b.lower(), r.crashes) for r in found] == [("sedan", "taxi", 1)]


def test_sample_ignores_how_rows_are_split(spark, medium_dir):
    crashes = jobs.CrashData(spark, medium_dir).crashes()
    one, other = (approximate.sample_crashes_by_borough(crashes.repartition(n), 0.1).collect() for n in (2, 7))
    assert one and sorted(map(str, one)) == sorted(map(str, other))


def test_person_moved_to_another_crash(spark):
    day = dt.datetime(2020, 1, 1)
    crashes = spark.createDataFrame([(1, "01/02/2020", "QUEENS", "1", day)], "collision_id long, crash_date string, borough string, number_of_persons_killed string, landed_at timestamp")
    persons = spark.createDataFrame([(7, 1, "Killed", day), (7, 2, "Injured", day + dt.timedelta(1))], "unique_id long, collision_id long, person_injury string, landed_at timestamp")
    vehicles = spark.createDataFrame([(5, 1), (5, 1), (6, 1)], "unique_id long, collision_id long")
    found = history.fatal_crash_details(crashes, vehicles, persons).first()
    assert (found.vehicles, found.persons_killed) == (2, 0)


def test_skewed_joins_shuffle_by_more_than_the_key(spark):
    left = spark.createDataFrame([(1, 5), (2, None), (3, 5), (4, 9), (5, None)], "id long, k long")
    right = spark.createDataFrame([(5, "x"), (2, "y")], "r long, v string")
    nulls = left_join_spreading_nulls(left, right.hint("merge"), "k", "r", "id")
    split = left_join_splitting_keys(left, right.hint("merge"), "k", "r", "id")
    for found in (nulls, split):
        assert sorted((r.id, r.v) for r in found.collect()) == [(1, "x"), (2, None), (3, "x"), (4, None), (5, None)]
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(k#") and "_left_part#" in plan.split("hashpartitioning(k#")[1][:60]
    assert "hashpartitioning(_join_key#" in nulls._jdf.queryExecution().executedPlan().toString()
