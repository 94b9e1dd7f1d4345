"""Secondary crashes and road conditions on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from crashlens.plans import context

LANDED = dt.datetime(2021, 1, 1)


def test_secondary_crashes_equal_a_comparison_of_all_pairs(spark):
    """Made-up crashes on a dense lattice, so that many lie exactly at the reach in time or place."""
    chance = random.Random(3)
    start = dt.datetime(2019, 12, 31, 22, 0)
    made = []
    for i in range(400):
        at = start + dt.timedelta(minutes=10 * chance.randrange(30))
        lat, lon = Decimal("40.70") + chance.randrange(12) * Decimal("0.005"), Decimal("-74.00") + chance.randrange(12) * Decimal("0.006")
        made.append((i, at, lat, lon))
    rows = [(i, at.strftime("%m/%d/%Y"), at.strftime("%H:%M"), str(lat), str(lon), LANDED) for i, at, lat, lon in made]
    rows += [(900, "12/31/2019", "23:00", "41.0000000001", "-74.0", LANDED), (901, "12/31/2019", None, "40.7", "-74.0", LANDED)]
    expected = []
    for i, at, lat, lon in made:
        before = [
            ((at - b) // dt.timedelta(minutes=1), j) for j, b, y, x in made
            if dt.timedelta(0) < at - b <= dt.timedelta(hours=2) and abs(lat - y) <= Decimal("0.01") and abs(lon - x) <= Decimal("0.012")
        ]
        if before:
            minutes, first = min(before)
            expected.append((i, first, minutes, len(before)))
    raw = spark.createDataFrame(rows, "collision_id bigint, crash_date string, crash_time string, latitude string, longitude string, landed_at timestamp")
    assert sorted(map(tuple, context.secondary_crashes(raw).collect())) == expected


def test_secondary_crashes_can_be_counted_without_reading_them(spark):
    rows = [(1, "01/01/2020", "12:00", "40.7", "-74.0", LANDED), (2, "01/01/2020", "12:30", "40.7", "-74.0", LANDED)]
    raw = spark.createDataFrame(rows, "collision_id bigint, crash_date string, crash_time string, latitude string, longitude string, landed_at timestamp")
    assert context.secondary_crashes(raw).count() == 1


def test_condition_holds_until_the_next_row_over_days(spark):
    log = [
        (1, dt.datetime(2020, 1, 1, 12), "Rain", "Dark"), (2, dt.datetime(2020, 1, 1, 12), None, "Dark"),
        (3, dt.datetime(2020, 1, 4, 0), "Clear", "Dark"), (4, dt.datetime(2020, 1, 4, 6), "Fog", "Dark"),
    ]
    conditions = spark.createDataFrame(log, "condition_id bigint, observed_at timestamp, weather string, light string")
    times = [("01/01/2020", "11:59"), ("01/01/2020", "12:00"), ("01/03/2020", "23:59"), ("01/04/2020", "0:00"), ("01/04/2020", "6:00"), ("x", "6:00")]
    rows = [(i, day, time, "2" if i % 2 else None, LANDED) for i, (day, time) in enumerate(times)]
    raw = spark.createDataFrame(rows, "collision_id bigint, crash_date string, crash_time string, number_of_persons_injured string, landed_at timestamp")
    got = {r["weather"]: tuple(r)[2:] for r in context.crash_condition_rates(raw, conditions).collect()}
    assert got == {None: (60.0, 2, 2, 2 / 60), "Clear": (6.0, 1, 2, 1 / 6)}


def test_few_crashes_are_copied_to_compare_them(spark):
    places = spark.range(4000).selectExpr("id * 37 as minute", "40.5 + id % 97 / 200 as lat", "-74.2 + id % 89 / 170 as lon", "1 as n", "id as first")
    assert 4000 < context._reached_cells(places).count() < 4 * 4000
