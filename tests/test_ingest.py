"""Loading raw feeds into year-partitioned typed tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans import ingest, jobs, summaries
from crashlens.sources.feeds import CRASHES, PERSONS, VEHICLES, typed_feed
from crashlens.sources.raw import read_feed_csv

CRASH_COLUMNS = [raw for _, raw, _ in CRASHES.columns]


def raw_crashes(spark, rows):
    """Raw crash rows from (collision_id, crash_date, crash_time, injured) tuples; other fields NULL."""
    schema = ", ".join(["collision_id bigint"] + [f"{c} string" for c in CRASH_COLUMNS[1:]] + ["landed_at timestamp"])
    full = []
    for cid, day, time, injured in rows:
        values = {c: None for c in CRASH_COLUMNS}
        values.update(collision_id=cid, crash_date=day, crash_time=time, number_of_persons_injured=injured)
        full.append(tuple(values[c] for c in CRASH_COLUMNS) + (dt.datetime(2024, 1, 1),))
    return spark.createDataFrame(full, schema)


def year_counts(spark, path):
    return {r["year"]: r["n"] for r in ingest.read_typed(spark, path, CRASHES).groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_replaces_only_requested_years_and_empties_requested_years_without_rows(spark):
    path = tempfile.mkdtemp(prefix="typed-") + "/crashes"
    first = raw_crashes(spark, [(1, "01/15/2016", "9:05", "1"), (2, "06/01/2018", "10:00", "0"), (3, "2019-03-04T00:00:00", "x", "2")])
    counts = ingest.ingest_feed(first, CRASHES, path, [2016, 2018, 2019])
    assert counts == {2016: 1, 2018: 1, 2019: 1}
    # Reload 2016 with two rows and 2018 with none; 2019 is not requested and stays.
    second = raw_crashes(spark, [(4, "2/1/2016", None, "0"), (5, "3/1/2016", None, "0"), (6, "3/1/2019", None, "5")])
    counts = ingest.ingest_feed(second, CRASHES, path, [2016, 2016, 2018])
    assert counts == {2016: 2, 2018: 0}
    assert year_counts(spark, path) == {2016: 2, 2019: 1}
    # Loading the same input again changes nothing.
    ingest.ingest_feed(second, CRASHES, path, [2016, 2018])
    assert year_counts(spark, path) == {2016: 2, 2019: 1}


def test_missing_required_column_fails_before_writing(spark):
    path = tempfile.mkdtemp(prefix="typed-") + "/crashes"
    raw = raw_crashes(spark, [(1, "01/15/2016", "9:05", "1")]).drop("borough")
    with pytest.raises(ValueError, match="borough"):
        ingest.ingest_feed(raw, CRASHES, path, [2016])
    assert not os.path.exists(path)


def test_typed_rows_keep_repeats_and_drop_undated(spark):
    raw = raw_crashes(spark, [(1, "01/15/2016", "9:05", "2.0"), (1, "01/15/2016", "9:05", "2.0"), (2, None, None, None),
                              (3, "02/30/2016", None, None), (4, "01/01/2024", None, None), (5, "1/21/2016", "24:00", "N/A")])
    rows = typed_feed(raw, CRASHES).orderBy("collision_id").select("collision_id", "crash_time", "injured", "year").collect()
    assert [tuple(r) for r in rows] == [(1, "09:05:00", 2, 2016), (1, "09:05:00", 2, 2016), (5, None, None, 2016)]


def test_load_requests_replay_and_restart(spark):
    root = tempfile.mkdtemp(prefix="requests-")
    raw = raw_crashes(spark, [(1, "01/15/2016", None, "0"), (2, "01/15/2017", None, "0"), (3, "01/15/2011", None, "0")])
    empty_v = spark.createDataFrame([], ", ".join(f"{r} string" if k not in ("id",) else f"{r} bigint" for _, r, k in VEHICLES.columns))
    empty_p = spark.createDataFrame([], ", ".join(f"{r} string" if k not in ("id",) else f"{r} bigint" for _, r, k in PERSONS.columns))
    feeds = {"crashes": raw, "vehicles": empty_v, "persons": empty_p}
    requests = spark.createDataFrame(
        [(1, "C", [2016, 2016]), (2, "check", None), (3, "X", [2017]), (4, "C reload", [2011, 2018]), (5, "V", []),
         (6, "P", None), (7, "V reload", [2017])],
        "request_id bigint, feed string, years array<int>",
    )
    out = ingest.apply_load_requests(spark, feeds, requests, root)
    assert sorted(tuple(r) for r in out.collect()) == [("C", 2011, 1), ("C", 2016, 1), ("C", 2018, 0), ("V", 2017, 0)]
    markers = sorted(n for n in os.listdir(os.path.join(root, "_requests")) if not n.startswith("."))
    assert markers == ["request-1", "request-4", "request-7"]
    # A restart skips finished requests: even with a changed feed, nothing is reloaded.
    feeds["crashes"] = raw_crashes(spark, [(9, "01/15/2016", None, "0"), (8, "01/15/2016", None, "0")])
    again = ingest.apply_load_requests(spark, feeds, requests, root)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_csv_feed_reads_by_header_with_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up crash rows: a doubled quote, a quoted line break, a duplicate id, reordered columns.
    text = (
        "COLLISION_ID,CRASH TIME,CRASH DATE,BOROUGH,NUMBER OF PERSONS INJURED,NUMBER OF PERSONS KILLED,"
        "CONTRIBUTING FACTOR VEHICLE 1,CONTRIBUTING FACTOR VEHICLE 2,CONTRIBUTING FACTOR VEHICLE 3,CONTRIBUTING FACTOR VEHICLE 4,"
        "VEHICLE TYPE CODE 1,VEHICLE TYPE CODE 2,VEHICLE TYPE CODE 3,VEHICLE TYPE CODE 4,LATITUDE,LONGITUDE,ON STREET NAME,CROSS STREET NAME,EXTRA\n"
        '4,23:59,12/31/2022,BRONX,1.0,0,"Glare, ""low"" sun",,,,Sedan,,,,,,OAK ST,1 AVE,x\n'
        '4,23:59,12/31/2022,BRONX,1.0,0,"Glare, ""low"" sun",,,,Sedan,,,,,,OAK ST,1 AVE,x\n'
        '5,0:00,01/01/2023,BRONX,0,0,"two\nlines",,,,,,,,0,0,ELM ST,2 AVE,y\n'
    )
    with open(os.path.join(folder, "crashes.csv"), "w") as f:
        f.write(text)
    raw = read_feed_csv(spark, folder)
    typed = typed_feed(raw, CRASHES).orderBy("collision_id").collect()
    assert [r["contr_f_vhc_1"] for r in typed] == ['Glare, "low" sun', 'Glare, "low" sun', "two\nlines"]
    assert [r["injured"] for r in typed] == [1, 1, 0]
    assert typed[2]["latitude"] == 0.0


def test_load_report_zero_fills_and_totals(spark):
    raw = raw_crashes(spark, [(1, "01/15/2016", None, "0"), (2, "01/16/2016", None, "0"), (3, "01/01/2022", None, "0")])
    crashes = typed_feed(raw, CRASHES)
    empty = crashes.limit(0)
    report = summaries.load_report(crashes, empty, empty).collect()
    assert len(report) == 13
    assert report[-1]["year"] is None and report[-1]["Crashes"] == 3
    assert {r["year"]: r["Crashes"] for r in report[:-1]}[2016] == 2


def test_header_only_csv_loads_nothing_and_empties_requested_years(spark):
    folder = tempfile.mkdtemp(prefix="csv-empty-")
    header = ",".join(h.upper().replace("_", " ") if h != "collision_id" else "COLLISION_ID" for h in CRASH_COLUMNS)
    with open(os.path.join(folder, "crashes.csv"), "w") as f:
        f.write(header + "\n")
    path = tempfile.mkdtemp(prefix="typed-") + "/crashes"
    ingest.ingest_feed(raw_crashes(spark, [(1, "01/15/2016", None, "0")]), CRASHES, path, [2016])
    counts = ingest.ingest_feed(read_feed_csv(spark, folder), CRASHES, path, [2016, 2017])
    assert counts == {2016: 0, 2017: 0}
    assert year_counts(spark, path) == {}


def test_year_with_only_null_ids_gives_null_percents(spark):
    crashes = typed_feed(raw_crashes(spark, [(None, "01/15/2016", None, "1"), (None, "01/16/2016", None, "0")]), CRASHES)
    empty_v = crashes.limit(0).select(
        F.lit(None).cast("bigint").alias("collision_id"), F.lit(None).cast("string").alias("vhc_type"), "year"
    )
    empty_p = crashes.limit(0).select(
        F.lit(None).cast("bigint").alias("collision_id"), F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("sex"), "year"
    )
    row = summaries.dataset_overview(crashes, empty_v, empty_p).collect()[0]
    assert row["total_crashes_am"] == 0
    assert row["no_vhc_data_pct"] is None and row["no_borough_data_pct"] is None
    assert row["no_age_data_pct"] == 0.0


def test_rejected_rows_are_kept_with_their_reason(spark):
    # Made-up rows: a date with a line break after it, a year that is not loaded, an impossible time, a good row.
    rows = [(1, "01/15/2016\n", None, "0"), (2, "01/15/1999", None, "0"), (3, "01/15/2016", "25:00", "0"), (4, "01/15/2016", "9:05", "0")]
    raw = raw_crashes(spark, rows)
    rejected = ingest.rejected_rows({"crashes": raw, "vehicles": raw.limit(0), "persons": raw.limit(0)})
    found = {(r["feed"], r["reason"], json.loads(r["row"])["collision_id"]) for r in rejected.collect()}
    assert found == {("crashes", "undated", 1), ("crashes", "out_of_range", 2), ("crashes", "bad_time", 3)}
    assert {tuple(r) for r in ingest.count_rejects(rejected).collect()} == {("crashes", x, 1) for x in ("undated", "out_of_range", "bad_time")}


def test_crash_job_loads_a_published_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-job-")
    raw = raw_crashes(spark, [(7, "01/15/2016", "9:05", "2")]).drop("landed_at").na.fill("")
    raw.toDF(*[c.upper().replace("_", " ") for c in raw.columns]).write.option("header", True).csv(f"{folder}/feed")
    loaded = jobs.ingest_crashes(spark, folder, csv=f"{folder}/feed").collect()
    assert [(r["collision_id"], r["year"], r["injured"]) for r in loaded] == [(7, 2016, 2)]


def test_stored_years_follow_the_feed(spark, odd_dir, tmp_path):
    """New rows, and a load that stopped half-way, make the stored years stale."""
    raw = spark.read.parquet(f"{odd_dir}/crash_reports.parquet")
    folder, table = str(tmp_path / "feed"), str(tmp_path / "table")
    raw.limit(300).write.parquet(folder)
    feed = lambda: spark.read.parquet(folder)
    count = lambda: ingest.read_typed(spark, table, CRASHES, [2016, 2017]).count()
    assert ingest.load_changed_years(feed(), CRASHES, table, [2016, 2017]) == [2016, 2017]
    first = count()
    assert ingest.load_changed_years(feed(), CRASHES, table, [2016, 2017]) == []
    raw.limit(300).write.mode("append").parquet(folder)
    assert ingest.load_changed_years(feed(), CRASHES, table, [2016, 2017]) == [2016, 2017] and count() == 2 * first

    broken = feed().withColumn("number_of_persons_injured", F.lit("junk"))
    with pytest.raises(Exception, match="junk"):
        ingest.ingest_feed(broken, CRASHES, table, [2017])
    assert ingest.load_changed_years(feed(), CRASHES, table, [2016, 2017]) == [2017]


def test_rows_are_counted_while_loading(spark, odd_dir, tmp_path, monkeypatch):
    """The counts equal the table's, although nothing reads it."""
    raw = spark.read.parquet(f"{odd_dir}/crash_reports.parquet")
    monkeypatch.setattr(ingest.storage, "read_year_table", None)
    loaded = ingest.ingest_feed(raw, CRASHES, str(tmp_path), [2015, 2016, 1990])
    monkeypatch.undo()
    assert loaded == {1990: 0} | year_counts(spark, str(tmp_path)) and loaded[2016] > 0
