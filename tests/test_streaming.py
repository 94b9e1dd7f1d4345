"""Streaming jobs: results after several micro-batches and a restart equal the batch answers."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from crashlens.operators.current import read_current
from crashlens.operators.versions import earliest_by_key, latest_by_key
from crashlens.sources.feeds import CRASHES, typed_feed
from crashlens.streaming import jobs as streams
from tests.compare import assert_same_rows

PARTS = 4


def split_by_arrival(table_path: str, folder: str) -> list[str]:
    """Write the table as PARTS files in landed_at order, each newer than the last."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n = con.execute(f"SELECT count(*) FROM read_parquet('{table_path}')").fetchone()[0]
    size = n // PARTS + 1
    files = []
    for i in range(PARTS):
        target = os.path.join(folder, f"part-{i}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{table_path}') ORDER BY landed_at, 1 LIMIT {size} OFFSET {i * size}) "
            f"TO '{target}' (FORMAT parquet)"
        )
        files.append(target)
        time.sleep(0.05)
    return files


@pytest.fixture(scope="module")
def arrivals(small_dir):
    staging = tempfile.mkdtemp(prefix="arrivals-")
    return {
        "crash_reports": split_by_arrival(f"{small_dir}/crash_reports.parquet", f"{staging}/crash_reports"),
        "person_reports": split_by_arrival(f"{small_dir}/person_reports.parquet", f"{staging}/person_reports"),
    }


def run_in_two_sessions(spark, files, run):
    """Deliver the first half of the files, run; deliver the rest, run again from the checkpoint."""
    source = tempfile.mkdtemp(prefix="source-")
    schema = spark.read.parquet(files[0]).schema
    for f in files[: PARTS // 2]:
        shutil.copy(f, source)
        time.sleep(0.05)
    run(streams.feed_stream(spark, source, "*.parquet", schema, files_per_batch=1))
    for f in files[PARTS // 2 :]:
        shutil.copy(f, source)
        time.sleep(0.05)
    run(streams.feed_stream(spark, source, "*.parquet", schema, files_per_batch=1))


def outputs():
    root = tempfile.mkdtemp(prefix="stream-out-")
    return f"{root}/table", f"{root}/checkpoint"


def test_ingest_stream_equals_batch_load(spark, small_dir, arrivals):
    table, checkpoint = outputs()
    run_in_two_sessions(spark, arrivals["crash_reports"], lambda s: streams.ingest_crash_stream(s, table, checkpoint))
    expected = typed_feed(spark.read.parquet(f"{small_dir}/crash_reports.parquet"), CRASHES).collect()
    got = spark.read.parquet(table).select(*CRASHES.typed_columns).collect()
    assert_same_rows(got, expected)


def test_latest_state_stream_equals_latest_version(spark, small_dir, arrivals):
    table, checkpoint = outputs()
    run_in_two_sessions(spark, arrivals["crash_reports"], lambda s: streams.latest_state_stream(s, table, checkpoint))
    raw = spark.read.parquet(f"{small_dir}/crash_reports.parquet")
    got = read_current(spark, table, raw.schema, "collision_id").collect()
    assert_same_rows(got, latest_by_key(raw, "collision_id").collect())


def test_hourly_counts_stream_equals_batch_counts(spark, small_dir, arrivals):
    table, checkpoint = outputs()
    run_in_two_sessions(spark, arrivals["crash_reports"], lambda s: streams.hourly_counts_stream(s, table, checkpoint))
    from crashlens.sources import storage

    got = storage.read_snapshot(spark, table).collect()
    typed = typed_feed(spark.read.parquet(f"{small_dir}/crash_reports.parquet"), CRASHES).where(F.col("crash_time").isNotNull())
    start = F.to_timestamp(F.concat(F.col("crash_date").cast("string"), F.lit(" "), F.substring("crash_time", 1, 2), F.lit(":00:00")))
    expected = typed.groupBy(start.alias("s")).agg(F.count(F.lit(1)).alias("c"), F.sum(F.coalesce("injured", F.lit(0))).alias("i"))
    expected = expected.select("s", (F.col("s") + F.expr("INTERVAL 1 HOUR")).alias("e"), "c", F.col("i").cast("bigint")).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("step", [1, -1])
def test_fatal_alerts_once_per_collision(spark, small_dir, arrivals, step):
    """The first fatal row counts, also when the files come in reverse order."""
    table, checkpoint = outputs()
    run_in_two_sessions(spark, arrivals["crash_reports"][::step], lambda s: streams.fatal_alert_stream(s, table, checkpoint))
    got = streams.read_fatal_alerts(spark, table).collect()
    raw = spark.read.parquet(f"{small_dir}/crash_reports.parquet")
    killed = F.regexp_extract("number_of_persons_killed", r"^([+-]?\d+)(\.0*)?$", 1).try_cast("int")
    fatal = raw.where(killed > 0).select("collision_id", F.col("landed_at").alias("alerted_at"), killed.alias("killed"))
    assert_same_rows(got, earliest_by_key(fatal, "collision_id", "alerted_at").collect())
    assert len({r["collision_id"] for r in got}) == len(got)


def test_quarantine_routes_every_row_once(spark, small_dir, arrivals):
    root = tempfile.mkdtemp(prefix="quarantine-")
    run_in_two_sessions(
        spark,
        arrivals["person_reports"],
        lambda s: streams.late_row_quarantine_stream(s, f"{root}/main", f"{root}/held", f"{root}/checkpoint"),
    )
    raw = spark.read.parquet(f"{small_dir}/person_reports.parquet")
    main = spark.read.parquet(f"{root}/main").drop("batch")
    held = spark.read.parquet(f"{root}/held").drop("batch")
    assert main.count() + held.count() == raw.count()
    assert_same_rows(main.select(*raw.columns).unionByName(raw.join(held.select("unique_id", "landed_at").distinct(), ["unique_id", "landed_at"], "left_semi")).collect(),
                     raw.collect())


@pytest.mark.parametrize("step", [1, -1])
def test_first_arrivals_for_any_order_of_files(spark, small_dir, arrivals, step):
    table, checkpoint = outputs()
    raw = spark.read.parquet(f"{small_dir}/person_reports.parquet")
    run_in_two_sessions(spark, arrivals["person_reports"][::step], lambda s: streams.first_arrival_stream(s, table, checkpoint))
    got = read_current(spark, table, raw.schema, "unique_id", pick=earliest_by_key).collect()
    assert_same_rows(got, earliest_by_key(raw, "unique_id").collect())


def test_person_crash_join_stream(spark, small_dir, arrivals):
    table, checkpoint = outputs()
    p_source, c_source = tempfile.mkdtemp(prefix="p-"), tempfile.mkdtemp(prefix="c-")
    p_schema = spark.read.parquet(arrivals["person_reports"][0]).schema
    c_schema = spark.read.parquet(arrivals["crash_reports"][0]).schema
    for half in (slice(0, PARTS // 2), slice(PARTS // 2, PARTS)):
        for f in arrivals["person_reports"][half]:
            shutil.copy(f, p_source)
        for f in arrivals["crash_reports"][half]:
            shutil.copy(f, c_source)
        persons = streams.feed_stream(spark, p_source, "*.parquet", p_schema, 1)
        crashes = streams.feed_stream(spark, c_source, "*.parquet", c_schema, 1)
        streams.person_crash_join_stream(persons, crashes, table, checkpoint)
    got = spark.read.parquet(table).collect()
    p = spark.read.parquet(f"{small_dir}/person_reports.parquet").alias("p")
    c = spark.read.parquet(f"{small_dir}/crash_reports.parquet").alias("c")
    expected = p.join(
        c,
        (F.col("p.collision_id") == F.col("c.collision_id"))
        & (F.abs(F.unix_seconds(F.col("p.landed_at")) - F.unix_seconds(F.col("c.landed_at"))) <= 30 * 86400),
    ).select("p.unique_id", "p.collision_id", "p.person_injury", F.col("p.landed_at"), "c.borough", F.col("c.landed_at"))
    assert_same_rows(got, expected.collect())


def test_joined_streams_keep_each_row_once(spark, small_dir, arrivals):
    """What is stored doesn't multiply, and a run without new files adds no pair."""
    table, checkpoint = outputs()
    for _ in range(2):
        persons, crashes = (
            streams.feed_stream(spark, os.path.dirname(arrivals[name][0]), "*.parquet", spark.read.parquet(arrivals[name][0]).schema, 2)
            for name in ("person_reports", "crash_reports")
        )
        streams.person_crash_join_stream(persons, crashes, table, checkpoint)
    raw = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("person_reports", "crash_reports")}
    assert spark.read.parquet(f"{checkpoint}/arrivals").count() == sum(rows.count() for rows in raw.values())
    p, c = raw["person_reports"].alias("p"), raw["crash_reports"].alias("c")
    near = F.abs(F.unix_micros("p.landed_at") - F.unix_micros("c.landed_at")) <= 30 * 86_400_000_000
    assert spark.read.parquet(table).count() == p.join(c, (F.col("p.collision_id") == F.col("c.collision_id")) & near).count()
