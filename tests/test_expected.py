"""Expected counts against plain Python over the same tables, odd rows included."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.functions.parse import parse_date
from crashlens.operators.versions import latest_by_key
from crashlens.plans import expected, jobs


def _likelihood(counts, shape, mean) -> float:
    return sum(
        math.lgamma(shape + c) - math.lgamma(shape) + c * math.log(mean * m) - shape * math.log1p(mean * m / shape) - c * math.log(shape + mean * m)
        for c, m in counts
    )


def test_street_risk_adjusted(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        rows = jobs.street_risk_adjusted(spark, folder).collect()
        yearly = defaultdict(lambda: [0, 0])
        for r in jobs.street_crash_rates(spark, folder).collect():
            yearly[r.street] = [yearly[r.street][0] + r.crashes, yearly[r.street][1] + r.thousand_vehicle_km]
        assert {r.street: [r.crashes, r.thousand_vehicle_km] for r in rows} == yearly
        low, high = min(r.raw_rate for r in rows), max(r.raw_rate for r in rows)
        assert all(r.raw_rate == pytest.approx(r.crashes / r.thousand_vehicle_km * 1000) and low <= r.adjusted_rate <= high for r in rows)


def test_the_most_probable_rates_are_found(spark):
    random = np.random.default_rng(5)
    m = random.uniform(0.1, 40, 3000)
    counts = [(int(c), float(x)) for c, x in zip(random.poisson(random.gamma(1.7, 0.9 / 1.7, 3000) * m), m)]
    shape, mean = expected.fit_rates(spark.createDataFrame(counts, "c bigint, m double"), "c", "m")
    assert shape == pytest.approx(1.7, rel=0.15) and mean == pytest.approx(0.9, rel=0.1)
    best = _likelihood(counts, shape, mean)
    for factor in (0.99, 1.01):
        assert _likelihood(counts, shape * factor, mean) < best and _likelihood(counts, shape, mean * factor) < best


@pytest.mark.parametrize("counts", [[(3, 3.0), (5, 5.0)], [(0, 1.0), (0, 2.0)], []])
def test_rates_that_differ_by_chance_alone(spark, counts):
    shape, mean = expected.fit_rates(spark.createDataFrame(counts, "c bigint, m double"), "c", "m")
    assert shape is None and mean == (1.0 if counts and counts[0][0] else 0.0)


def test_unreported_crashes_are_expected(spark, data_root):
    """Over the last year, at most half of the crashes that were not yet known are still missing."""
    folder = f"{data_root}/sf0.1"
    found = {(r.year, r.month): r for r in jobs.unreported_crash_estimate(spark, folder).collect()}
    day = parse_date("crash_date")
    raw = spark.read.parquet(f"{folder}/crash_reports.parquet")

    def months(rows):
        dated = latest_by_key(rows, "collision_id").where(day < "2023-01-01")
        return {(r.y, r.m): r["count"] for r in dated.groupBy(F.year(day).alias("y"), F.month(day).alias("m")).count().collect()}

    known, true = months(raw.where("landed_at < timestamp'2023-01-01 00:00:00+00:00'")), months(raw)
    assert {key: r.known for key, r in found.items()} == known and all(r.estimated >= r.known for r in found.values())
    last = [(2022, m) for m in range(1, 13)]
    missing = sum(abs(known[key] - true[key]) for key in last)
    assert missing >= 150 and sum(abs(found[key].estimated - true[key]) for key in last) <= missing / 2


def test_no_report_before_the_moment(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/crash_reports.parquet")
    assert expected.unreported_crash_estimate(raw, "2001-01-01 00:00:00+00:00").count() == 0
