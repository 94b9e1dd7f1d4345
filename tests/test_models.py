"""Models score rows in sessions that have done other work before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Observation
from pyspark.sql import functions as F

from crashlens.plans import learning


def _observe(spark) -> None:
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}


def test_crashes_are_scored_after_an_observed_write(spark):
    _observe(spark)
    text = ", ".join(f"vhc_{i}_code string, contr_f_vhc_{i} string" for i in range(1, 5))
    rows = [(i, 2020 + 2 * (i % 2), i % 3 % 2, "QUEENS", "08:15", date(2020, 5, 1 + i), *["Sedan", "Unsafe Speed"] * 4) for i in range(12)]
    crashes = spark.createDataFrame(rows, f"collision_id bigint, year int, injured int, borough string, crash_time string, crash_date date, {text}")
    scores = {r["collision_id"]: r["probability"] for r in learning.injury_risk_classifier(crashes).collect()}
    assert set(scores) == {1, 3, 5, 7, 9, 11} and all(0 <= p <= 1 for p in scores.values())


def test_persons_are_scored_after_an_observed_write(spark):
    _observe(spark)
    rows = [(i, 2020 + 2 * (i % 2), "Injured" if i % 3 == 1 else None, 20 + i, "08:15", date(2020, 5, 1 + i), *["Occupant", "F", None, "Lap Belt", "Driver"]) for i in range(12)]
    text = "person_type string, sex string, ejection string, safety_equip string, pos_in_vhc string"
    persons = spark.createDataFrame(rows, f"unique_id bigint, year int, person_inj string, age int, crash_time string, crash_date date, {text}")
    scores = {r["unique_id"]: r["probability"] for r in learning.person_injury_classifier(persons).collect()}
    assert set(scores) == {1, 3, 5, 7, 9, 11} and all(0 <= p <= 1 for p in scores.values())
