"""Streams over several feeds: results after many batches and a restart equal those of the whole tables."""

from __future__ import annotations

import shutil
import tempfile
import time
from datetime import timedelta

import pytest

from crashlens.plans import jobs
from crashlens.sources.raw import CrashData
from crashlens.streaming import dashboard, follow_up
from crashlens.streaming.jobs import feed_stream
from tests.compare import assert_same_rows
from tests.test_streaming import PARTS, split_by_arrival

TABLES = {"crashes": "crash_reports", "vehicles": "vehicle_reports", "persons": "person_reports"}


@pytest.fixture(scope="module")
def arrivals(small_dir):
    staging = tempfile.mkdtemp(prefix="arrivals-")
    return {feed: split_by_arrival(f"{small_dir}/{table}.parquet", f"{staging}/{table}") for feed, table in TABLES.items()}


def _in_two_runs(spark, arrivals, feeds, run):
    """Deliver half of each feed's files and run, then the rest and run again; a batch reads one file of a feed."""
    folders = {feed: tempfile.mkdtemp(prefix=f"{feed}-") for feed in feeds}
    for half in (slice(0, PARTS // 2), slice(PARTS // 2, PARTS)):
        for feed, folder in folders.items():
            for file in arrivals[feed][half]:
                shutil.copy(file, folder)
                time.sleep(0.02)
        run({feed: feed_stream(spark, folder, "*.parquet", spark.read.parquet(folder).schema, 1) for feed, folder in folders.items()})


def _expected_cards(spark, folder):
    rows = []
    for card, label in (("overall_totals", None), ("vehicle_type_mix", "vehicle_category"), ("top_contributing_factors", "contributing_factor"), ("monthly_trend", "year_month")):
        for r in getattr(jobs, card)(spark, folder).collect():
            rows += [(card, r[label] if label else "", name, value) for name, value in r.asDict().items() if name != label]
    return rows


def test_cards_after_several_batches(spark, small_dir, arrivals):
    root = tempfile.mkdtemp(prefix="cards-")
    _in_two_runs(spark, arrivals, TABLES, lambda feeds: dashboard.dashboard_stream(feeds, f"{root}/table", f"{root}/checkpoint"))
    assert_same_rows(dashboard.read_dashboard(spark, f"{root}/table").collect(), _expected_cards(spark, small_dir))


def test_cards_of_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.stream_live_dashboard(spark, odd_dir).collect(), _expected_cards(spark, odd_dir))


def _expected_alerts(spark, folder, days):
    data = CrashData(spark, folder)
    crashes, persons = ([(r[0], r[1]) for r in rows.select("collision_id", "landed_at").collect()] for rows in (data.raw_crashes, data.raw_persons))
    passed = min(max(at for _, at in rows) for rows in (crashes, persons))
    first, first_person = {}, {}
    for found, rows in ((first, crashes), (first_person, persons)):
        for key, at in rows:
            found[key] = min(at, found.get(key, at))
    due = {key: at + timedelta(days=days) for key, at in first.items()}
    return [(key, first[key], end) for key, end in due.items() if end < passed and not (key in first_person and first_person[key] <= end)]


def test_alerts_after_several_batches(spark, small_dir, arrivals):
    root = tempfile.mkdtemp(prefix="alerts-")
    delivered = []

    def run(feeds):
        follow_up.missing_person_stream(feeds["crashes"], feeds["persons"], f"{root}/table", f"{root}/checkpoint")
        delivered.append({tuple(r) for r in follow_up.read_missing_person_alerts(spark, f"{root}/table").collect()})

    _in_two_runs(spark, arrivals, ("crashes", "persons"), run)
    want = _expected_alerts(spark, small_dir, 7)
    assert want and delivered[0] and delivered[0] < delivered[1]
    assert_same_rows(delivered[1], want)
    # Each alert is in one delivery only.
    sets = spark.read.parquet(f"{root}/table/alerts/*")
    assert sets.count() == len(want)


@pytest.mark.parametrize("days", [7, 1])
def test_alerts_of_odd_rows(spark, odd_dir, days):
    assert_same_rows(jobs.stream_missing_person_alerts(spark, odd_dir, days).collect(), _expected_alerts(spark, odd_dir, days))
