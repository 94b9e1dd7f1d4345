"""Plan checks: pruning and pushdown reach the scan, top-k avoids a global sort,
summaries stay free of Python UDFs, and the yearly overview needs no join."""

from __future__ import annotations

import tempfile

from crashlens.operators.joins import left_join_splitting_keys
from crashlens.plans import ingest, summaries
from crashlens.sources.feeds import CRASHES
from crashlens.sources.raw import CrashData


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_prunes_partitions_of_a_stored_table(spark, small_dir):
    path = tempfile.mkdtemp(prefix="plan-") + "/crashes"
    ingest.ingest_feed(CrashData(spark, small_dir).raw_crashes, CRASHES, path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(ingest.read_typed(spark, path, CRASHES, [2016, 2017]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "year" in filters and "2016" in filters and "2017" in filters


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(summaries.crashes_per_hour(CrashData(spark, small_dir).crashes()))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "borough" not in read_schema and "latitude" not in read_schema
    assert "crash_date" in read_schema and "number_of_persons_injured" in read_schema


def test_top_k_plans_without_global_sort(spark, small_dir):
    plan = plan_of(summaries.top_intersections(CrashData(spark, small_dir).crashes()))
    assert "TakeOrderedAndProject" in plan


def test_summaries_run_without_python(spark, small_dir):
    data = CrashData(spark, small_dir)
    for df in (
        summaries.crashes_per_hour(data.crashes()),
        summaries.dataset_overview(data.crashes(), data.vehicles(), data.persons()),
        summaries.crash_profile(data.crashes()),
    ):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_overview_needs_no_join_between_feeds(spark, small_dir):
    data = CrashData(spark, small_dir)
    plan = plan_of(summaries.dataset_overview(data.crashes(), data.vehicles(), data.persons()))
    assert "Join" not in plan
    assert "Union" in plan


def test_repeated_rows_are_not_broadcast(spark):
    left = spark.createDataFrame([(i, i % 3) for i in range(30)], "id bigint, k bigint")
    right = spark.createDataFrame([(0, "a"), (1, "b")], "key bigint, name string")
    joined = left_join_splitting_keys(left, right, "k", "key", "id")
    assert joined.where("name is null").count() == 10 and joined.count() == 30
    assert "Broadcast" not in plan_of(joined)
