"""End-to-end golden test: small published-style CSV feeds through loading, summaries and cards.

The rows are made up for the test; they cover an unpadded date, an invalid
time, NULL measures, a missing-value token, '1.0' as an integer, doubled
quotes, a duplicate row, a reversed street pair, zero coordinates, an
impossible date, an out-of-range year, an orphan vehicle, a year with
vehicles but no crashes, and the literal text 'None'.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans import summaries
from crashlens.sources.feeds import CRASHES, PERSONS, VEHICLES, typed_feed
from crashlens.sources.raw import read_feed_csv
from tests.compare import assert_same_rows

CRASHES_CSV = """CRASH DATE,CRASH TIME,BOROUGH,ZIP CODE,LATITUDE,LONGITUDE,ON STREET NAME,CROSS STREET NAME,NUMBER OF PERSONS INJURED,NUMBER OF PERSONS KILLED,CONTRIBUTING FACTOR VEHICLE 1,CONTRIBUTING FACTOR VEHICLE 2,CONTRIBUTING FACTOR VEHICLE 3,CONTRIBUTING FACTOR VEHICLE 4,COLLISION_ID,VEHICLE TYPE CODE 1,VEHICLE TYPE CODE 2,VEHICLE TYPE CODE 3,VEHICLE TYPE CODE 4
01/15/2016,9:05,QUEENS,11101,40.7,-73.9,OAK ST,1 AVE,2,0,Speeding,Glare,,,1,PASSENGER VEHICLE,Taxi,,
01/20/2016,09:59,QUEENS,11101,40.7,-73.9,OAK ST,1 AVE,2,1,Speeding,,,,2,PASSENGER VEHICLE,,,
1/21/2016,24:00,,,40.7,-73.9,1 AVE,OAK ST,,,N/A,,,,3,Station Wagon/Sport Utility Vehicle,,,
12/31/2022,23:59,BRONX,10451,,,OAK ST,1 AVE,1.0,0,"Glare, ""low"" sun",,,,4,Sedan,,,
12/31/2022,23:59,BRONX,10451,,,OAK ST,1 AVE,1.0,0,"Glare, ""low"" sun",,,,4,Sedan,,,
01/01/2023,0:00,BRONX,10451,0,0,ELM ST,2 AVE,0,0,Unspecified,,,,5,,,,
02/30/2016,8:00,QUEENS,11101,40.7,-73.9,OAK ST,1 AVE,9,9,Speeding,,,,6,Sedan,,,
01/01/2024,8:00,QUEENS,11101,40.7,-73.9,OAK ST,1 AVE,9,9,Speeding,,,,7,Sedan,,,
"""

VEHICLES_CSV = """UNIQUE_ID,COLLISION_ID,CRASH_DATE,CRASH_TIME,STATE_REGISTRATION,VEHICLE_TYPE,VEHICLE_YEAR,VEHICLE_OCCUPANTS,DRIVER_SEX,DRIVER_LICENSE_STATUS,VEHICLE_DAMAGE,CONTRIBUTING_FACTOR_1
10,1,01/15/2016,9:05,NY,Sedan,2010,1,M,Licensed,Front,Speeding
11,1,01/15/2016,9:05,NJ,,,,,,,
12,4,12/31/2022,23:59,NY,Sedan,2019,2,F,Permit,Rear,Glare
13,99,12/31/2022,12:00,NY,Bus,2015,9,M,Licensed,Side,
14,98,06/01/2018,12:00,PA,Van,2001,1,F,Licensed,Side,
"""

PERSONS_CSV = """UNIQUE_ID,COLLISION_ID,CRASH_DATE,CRASH_TIME,PERSON_TYPE,PERSON_INJURY,PERSON_AGE,EJECTION,EMOTIONAL_STATUS,BODILY_INJURY,POSITION_IN_VEHICLE,SAFETY_EQUIPMENT,CONTRIBUTING_FACTOR_1,PERSON_SEX
20,1,01/15/2016,9:05,Occupant,Injured,34,Not Ejected,Conscious,Neck,Driver,None,,M
21,1,01/15/2016,9:05,Occupant,Injured,,Not Ejected,Shock,Back,Rear,Lap Belt,,U
22,2,01/20/2016,09:59,Pedestrian,Killed,71,,,Head,,,,
"""


@pytest.fixture(scope="module")
def typed(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    frames = {}
    for name, text, spec in (("crashes", CRASHES_CSV, CRASHES), ("vehicles", VEHICLES_CSV, VEHICLES), ("persons", PERSONS_CSV, PERSONS)):
        os.makedirs(f"{folder}/{name}")
        with open(f"{folder}/{name}/part.csv", "w") as f:
            f.write(text)
        frames[name] = typed_feed(read_feed_csv(spark, f"{folder}/{name}"), spec)
    return frames


def test_load_report(typed):
    report = summaries.load_report(typed["crashes"], typed["vehicles"], typed["persons"]).collect()
    nonzero = [tuple(r) for r in report if r["year"] is not None and (r["Crashes"] or r["Vehicles"] or r["Person"])]
    assert nonzero == [(2016, 3, 2, 3), (2018, 0, 1, 0), (2022, 2, 2, 0), (2023, 1, 0, 0)]
    assert tuple(report[-1]) == (None, 6, 5, 3)


def test_crashes_per_hour(typed):
    rows = [tuple(r) for r in summaries.crashes_per_hour(typed["crashes"]).collect()]
    assert rows == [
        (2016, 1, 9, "09:00 - 09:59", 2, 4, 1),
        (2016, 1, None, ":00 - :59", 1, 0, 0),
        (2022, 12, 23, "23:00 - 23:59", 2, 2, 0),
        (2023, 1, 0, "00:00 - 00:59", 1, 0, 0),
    ]


def test_dataset_overview(typed):
    rows = [tuple(r) for r in summaries.dataset_overview(typed["crashes"], typed["vehicles"], typed["persons"]).collect()]
    assert rows == [
        (2016, 3, 2, 3, 2, 66.67, 1, 33.33, 1, 33.33, 1, 33.33, 1, 50.0, 1, 33.33, 2, 66.67),
        (2022, 1, 2, 0, -1, -100.0, 1, 100.0, 0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0),
        (2023, 1, 0, 0, 1, 100.0, 1, 100.0, 0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0),
    ]


def test_crash_profile(typed):
    rows = summaries.crash_profile(typed["crashes"]).collect()
    assert_same_rows(rows, [
        (2016, 2, 2, None, None, "QUEENS", 2, "PASSENGER VEHICLE", 2, "Speeding", 2),
        (2016, None, 1, None, None, None, 1, "Station Wagon/Sport Utility Vehicle", 1, None, 1),
        (2022, 1, 2, None, None, "BRONX", 2, "Sedan", 2, 'Glare, "low" sun', 2),
        (2023, 0, 1, None, None, "BRONX", 1, None, 1, "Unspecified", 1),
    ])


def test_top_intersections(typed):
    rows = [tuple(r) for r in summaries.top_intersections(typed["crashes"]).collect()]
    assert rows == [("OAK ST", "1 AVE", 2), ("1 AVE", "OAK ST", 1), ("ELM ST", "2 AVE", 1)]


def test_dashboard_cards(typed):
    overview = summaries.dataset_overview(typed["crashes"], typed["vehicles"], typed["persons"])
    profile = summaries.crash_profile(typed["crashes"])
    per_hour = summaries.crashes_per_hour(typed["crashes"])
    assert [tuple(r) for r in summaries.overall_totals(overview).collect()] == [(5, 4, 3)]
    assert [tuple(r) for r in summaries.vehicle_type_mix(profile).collect()] == [
        ("Other", 2), ("Passenger Vehicle", 2), ("SUV/Station Wagon", 1)]
    assert [tuple(r) for r in summaries.top_contributing_factors(profile).collect()] == [
        ('Glare, "low" sun', 2), ("Speeding", 2), ("Unspecified", 1)]
    assert [tuple(r) for r in summaries.monthly_trend(per_hour).collect()] == [("2016-01", 3, 4), ("2022-12", 2, 2)]


def test_none_survives_as_text(typed):
    assert [r[0] for r in typed["persons"].orderBy("unique_id").select("safety_equip").collect()] == ["None", "Lap Belt", None]


def test_summary_invariants_and_partitioning(spark, medium_dir):
    """Per year, the hourly counts and the profile both sum to the loaded crash rows,
    and the result does not depend on how the input is partitioned."""
    from crashlens.sources.raw import CrashData

    data = CrashData(spark, medium_dir)
    crashes = data.crashes()
    per_hour = summaries.crashes_per_hour(crashes).groupBy("year").agg(F.sum("all_amount").alias("n"))
    profile = summaries.crash_profile(crashes).groupBy("year").agg(F.sum("inj_am").alias("n"))
    report = summaries.load_report(crashes, data.vehicles(), data.persons()).where(F.col("year").isNotNull())
    loaded = {r["year"]: r["Crashes"] for r in report.collect() if r["Crashes"]}
    assert {r["year"]: r["n"] for r in per_hour.collect()} == loaded
    assert {r["year"]: r["n"] for r in profile.collect()} == loaded
    reshuffled = typed_feed(data.raw_crashes.repartition(7), CRASHES)
    assert_same_rows(summaries.crashes_per_hour(reshuffled).collect(), summaries.crashes_per_hour(crashes).collect())
