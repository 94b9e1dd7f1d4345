"""Version operators: latest, as-of, upsert merge and conflict detection on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from crashlens.operators.current import merge_current, read_current, replace_current
from crashlens.operators.versions import as_of, conflicting_versions, earliest_by_key, latest_by_key, merge_latest, version_history
from crashlens.plans import jobs
from crashlens.sources import storage
from tests.compare import assert_same_rows

SCHEMA = "id bigint, borough string, injured string, landed_at timestamp"


def t(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, day)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_latest_earliest_and_as_of(spark):
    df = rows(spark, [(1, "A", "0", t(1)), (1, "A", "1", t(5)), (1, "A", "1", t(5)), (2, None, "0", t(2)), (3, "C", None, t(9))])
    assert sorted(map(tuple, latest_by_key(df, "id").collect())) == [(1, "A", "1", t(5)), (2, None, "0", t(2)), (3, "C", None, t(9))]
    assert sorted(map(tuple, earliest_by_key(df, "id").collect())) == [(1, "A", "0", t(1)), (2, None, "0", t(2)), (3, "C", None, t(9))]
    assert sorted(map(tuple, as_of(df, "id", "2020-01-04 00:00:00").collect())) == [(1, "A", "0", t(1)), (2, None, "0", t(2))]


def test_merge_is_idempotent_and_ignores_older_rows(spark):
    current = rows(spark, [(1, "A", "0", t(5)), (2, "B", "0", t(5))])
    incoming = rows(spark, [(1, "A", "2", t(7)), (2, "X", "9", t(3)), (3, "C", "0", t(4))])
    once = merge_latest(current, incoming, "id")
    twice = merge_latest(once, incoming, "id")
    expected = [(1, "A", "2", t(7)), (2, "B", "0", t(5)), (3, "C", "0", t(4))]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_conflicts_list_changed_columns_with_null_as_a_value(spark):
    df = rows(
        spark,
        [(1, "A", "0", t(1)), (1, "A", "0", t(2)), (2, "B", "0", t(1)), (2, None, "1", t(3)), (3, None, "0", t(1)), (3, None, "0", t(1))],
    )
    got = conflicting_versions(df, "id").collect()
    assert [(r["id"], r["versions"], r["changed_columns"], r["first_landed"], r["last_landed"]) for r in got] == [
        (2, 2, ["borough", "injured"], t(1), t(3))
    ]


def test_upsert_job_equals_latest_version_for_any_cutoff(spark, small_dir):
    latest = jobs.latest_crash_version(spark, small_dir).collect()
    for cutoff in ("2010-01-01 00:00:00", "2018-06-01 00:00:00", "2030-01-01 00:00:00"):
        assert_same_rows(jobs.upsert_crashes_incremental(spark, small_dir, cutoff).collect(), latest)


def test_snapshots_keep_the_last_committed_version(spark, small_dir):
    first = jobs.crashes_per_hour(spark, small_dir).collect()
    second = jobs.crashes_per_hour(spark, small_dir).collect()
    assert first == second
    path = f"{storage.warehouse(spark, small_dir)}/summaries/crashes_per_hour"
    assert_same_rows(storage.read_snapshot(spark, path).collect(), first)


def test_jdbc_roundtrip_returns_the_summary(spark, small_dir):
    back = jobs.export_summaries_jdbc(spark, small_dir)
    summary = jobs.crashes_per_hour(spark, small_dir)
    assert back.schema.simpleString() == summary.schema.simpleString()
    assert back.collect() == summary.collect()


def test_full_refresh_reports_what_each_job_writes(spark, small_dir):
    reported = {r["table_name"]: r["rows"] for r in jobs.full_refresh(spark, small_dir).collect()}
    assert list(reported) == [
        "crashes", "vehicles", "persons", "crashes_per_hour", "dataset_overview", "crash_profile", "top_intersections",
        "overall_totals", "vehicle_type_mix", "top_contributing_factors", "monthly_trend",
    ]
    assert reported["crashes"] == jobs.ingest_crashes(spark, small_dir).count()
    assert reported["persons"] == jobs.ingest_persons(spark, small_dir).count()
    for name in ("crashes_per_hour", "dataset_overview", "crash_profile", "top_intersections",
                 "overall_totals", "vehicle_type_mix", "top_contributing_factors", "monthly_trend"):
        assert reported[name] == getattr(jobs, name)(spark, small_dir).count(), name
    refreshed = {r["table_name"]: r["rows"] for r in jobs.refresh_summaries(spark, small_dir).collect()}
    assert refreshed == {k: reported[k] for k in ("crashes_per_hour", "dataset_overview", "crash_profile", "top_intersections")}


def test_current_state_table_merges_compacts_and_ignores_unfinished_sets(spark, tmp_path):
    table = f"{tmp_path}/state"
    read = lambda: sorted(map(tuple, read_current(spark, table, rows(spark, []).schema, "id").collect()))
    assert read() == []
    replace_current(rows(spark, [(i, "A", "0", t(1)) for i in range(5)]), table, "id")
    arrived = rows(spark, [(3, "B", "1", t(2)), (9, "C", "0", t(2)), (9, None, "0", t(1))])
    expected = [(i, "A", "0", t(1)) for i in range(5) if i != 3] + [(3, "B", "1", t(2)), (9, "C", "0", t(2))]
    for _ in range(4):
        merge_current(arrived, table, "id", changes_kept=2)
        assert read() == sorted(expected)
    assert any(name.endswith("-full") for name in storage.list_dirs(spark, table)[1:])
    # A merge that stopped before its set was complete leaves no trace.
    rows(spark, [(1, "Z", "7", t(9))]).write.parquet(f"{table}/set-000000099-changes")
    (tmp_path / "state/set-000000099-changes/_SUCCESS").unlink()
    assert read() == sorted(expected)
    merge_current(rows(spark, [(2, "D", "0", t(8))]), table, "id")
    assert (2, "D", "0", t(8)) in read()


def test_second_run_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    from crashlens.plans import refresh

    raw = {"crashes": rows(spark, [(1, "A", "0", t(1)), (1, "B", "0", t(5)), (2, "A", "0", t(6))]).withColumnRenamed("id", "collision_id")}
    first_runs = []

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "merge_current", stop)
        with pytest.raises(InterruptedError):
            refresh.load_then_merge(raw, str(tmp_path), "2020-01-03 00:00:00", lambda: first_runs.append(1))
    refresh.load_then_merge(raw, str(tmp_path), "2020-01-03 00:00:00", lambda: first_runs.append(1))
    assert first_runs == [1]
    got = read_current(spark, f"{tmp_path}/crashes", raw["crashes"].schema, "collision_id").collect()
    assert sorted(map(tuple, got)) == [(1, "B", "0", t(5)), (2, "A", "0", t(6))]


def test_history_starts_a_version_when_a_value_returns(spark):
    df = rows(spark, [(1, "A", None, t(1)), (1, "A", None, t(2)), (1, None, None, t(3)), (1, None, None, t(3)), (1, "A", None, t(4)), (2, "B", "1", t(9))])
    assert sorted(map(tuple, version_history(df, "id").collect())) == [
        (1, 1, t(1), t(3), "A", None), (1, 2, t(3), t(4), None, None), (1, 3, t(4), None, "A", None), (2, 1, t(9), None, "B", "1"),
    ]
