"""Pattern jobs against plain Python over the same tables, odd rows included."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crashlens.functions.parse import is_missing_text, parse_date
from crashlens.functions.text import normalized_or_null
from crashlens.operators.versions import latest_by_key
from crashlens.plans import jobs, patterns


@pytest.fixture(params=["odd", "small"])
def folder(request, odd_dir, small_dir) -> str:
    return odd_dir if request.param == "odd" else small_dir


def _latest(spark, folder, table="crash_reports", key="collision_id"):
    return latest_by_key(spark.read.parquet(f"{folder}/{table}.parquet"), key)


def test_significant_hotspots(spark, folder):
    found = {(r.cell_y, r.cell_x): r for r in jobs.significant_hotspots(spark, folder).collect()}
    n, mean = len(found), sum(r.crashes for r in found.values()) / len(found)
    spread = math.sqrt(sum((r.crashes - mean) ** 2 for r in found.values()) / n)
    chances = []
    for (y, x), r in found.items():
        around = [found[y + i, x + j].crashes for i in (-1, 0, 1) for j in (-1, 0, 1) if (y + i, x + j) in found]
        k = len(around)
        z = (sum(around) - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1)))
        assert r.nearby == sum(around) and r.z == pytest.approx(z)
        chances.append((math.erfc(r.z / math.sqrt(2)) / 2, r.significant))
    chances.sort()
    last = max((i for i, (p, _) in enumerate(chances, 1) if p <= 0.05 * i / n), default=0)
    assert [s for _, s in chances] == [i < last for i in range(n)]


def test_safety_equipment_effect(spark, folder):
    persons = _latest(spark, folder, "person_reports", "unique_id").where(~is_missing_text("safety_equipment"))
    vehicles = defaultdict(lambda: defaultdict(list))
    for r in persons.where("person_type = 'Occupant' and vehicle_id is not null").collect():
        vehicles[r.vehicle_id][r.safety_equipment].append(r.person_injury in ("Injured", "Killed"))
    want = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for kinds in vehicles.values():
        for kind, harmed in kinds.items():
            if kind != "None" and "None" in kinds:
                u, n, hu, hn = len(harmed), len(kinds["None"]), sum(harmed), sum(kinds["None"])
                want[kind] = [a + b for a, b in zip(want[kind], (1, u, n, hu * n / (u + n), hn * u / (u + n)))]
    found = {r.safety_equip: tuple(r)[1:] for r in jobs.safety_equipment_effect(spark, folder).collect()}
    assert found == {k: (v, u, n, pytest.approx(a / b) if b else None) for k, (v, u, n, a, b) in want.items()}


def test_feed_value_drift(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/crash_reports.parquet")
    found = {(r.column_name, r.month.year * 12 + r.month.month): tuple(r)[3:] for r in jobs.feed_value_drift(spark, odd_dir).where("table_name = 'crash_reports'").collect()}
    rows = raw.withColumn("m", F.year("landed_at") * 12 + F.month("landed_at")).collect()
    months = {r.m for r in rows}
    assert len(found) == len(months) * sum(t == "string" and c != "crash_date" for c, t in raw.dtypes)
    for column in ("borough", "latitude"):
        for month in months:
            now = Counter(r[column] for r in rows if r.m == month)
            past = Counter(r[column] for r in rows if month - 12 <= r.m < month)
            drift = sum(abs(now[v] / now.total() - past[v] / past.total()) for v in now | past) / 2 if past else None
            assert found[column, month] == (now.total(), len(now.keys() - past.keys()) if past else None, pytest.approx(drift))


@pytest.mark.parametrize("min_share", [0.01, 0.07])
def test_crash_cause_combinations(spark, folder, min_share):
    columns = [("factor", f"contributing_factor_vehicle_{i}") for i in range(1, 5)] + [("vehicle", f"vehicle_type_code_{i}") for i in range(1, 5)]
    crashes = [
        {f"{kind}: {v}" for (kind, _), v in zip(columns, r) if v is not None}
        for r in _latest(spark, folder).select(*[normalized_or_null(c).alias(c) for _, c in columns]).collect()
    ]
    sets = Counter(c for items in crashes for size in range(1, 9) for c in combinations(sorted(items), size))
    often = {c: n for c, n in sets.items() if n * 100 >= round(min_share * 100) * len(crashes)}
    want = {c: (n, n / len(crashes) / math.prod(sets[i,] / len(crashes) for i in c)) for c, n in often.items() if len(c) > 1}
    found = {tuple(r["items"]): (r.crashes, r.lift) for r in jobs.crash_cause_combinations(spark, folder, min_share).collect()}
    assert found.keys() == want.keys() and all(found[c] == (n, pytest.approx(lift)) for c, (n, lift) in want.items())


def test_crash_level_changes(spark, folder):
    spans = sorted(jobs.crash_level_changes(spark, folder).collect())
    day = parse_date("crash_date")
    rows = _latest(spark, folder).where(F.year(day).between(2012, 2023) & ~is_missing_text("borough")).select("borough", day.alias("day")).collect()
    first, last = min(r.day for r in rows), max(r.day for r in rows)
    for borough in {r.borough for r in rows}:
        own = [s for s in spans if s.borough == borough]
        assert own[0].first_day == first and own[-1].last_day == last
        assert all((b.first_day - a.last_day).days == 1 for a, b in zip(own, own[1:]))
        for s in own:
            crashes = sum(r.borough == borough and s.first_day <= r.day <= s.last_day for r in rows)
            assert (s.crashes, s.per_day) == (crashes, pytest.approx(crashes / ((s.last_day - s.first_day).days + 1)))


def test_a_changed_level_is_found(spark):
    """Two crashes a day, then nine: one change, on the day that it happened."""
    rows = spark.range(200).select(F.explode(F.sequence(F.lit(1), F.when(F.col("id") < 120, 2).otherwise(9))).alias("i"), F.date_format(F.date_add(F.lit("2016-01-01").cast("date"), F.col("id").cast("int")), "MM/dd/yyyy").alias("crash_date"))
    crashes = rows.select(F.monotonically_increasing_id().alias("collision_id"), "crash_date", F.lit("BRONX").alias("borough"), F.current_timestamp().alias("landed_at"))
    assert [(str(r.first_day), r.crashes) for r in patterns.crash_level_changes(crashes).orderBy("first_day").collect()] == [("2016-01-01", 240), ("2016-04-30", 720)]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_match_the_nearest_known_ones(spark):
    known = ["MAIN STREET", "MAINE STREET", "OAK AVENUE", "É", "ELM", "ELK", "BROADWAY"]
    names = ["MAIN STRET", "MAINE STREET", "OK AVENU", "", "EL", "BRODWAI", "BRADWYX", "NOWHERE", "XELM", "LEM"]
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    found = {r.name: (r.edits, r.candidates, r.street) for r in patterns.match_names(frame(names, "name"), frame(known, "street"), "name").collect()}
    want = {}
    for name in names:
        near = min(_distance(name, k) for k in known)
        at = [k for k in known if _distance(name, k) == near]
        if near <= 2:
            want[name] = (near, len(at), at[0] if len(at) == 1 else None)
    assert found == want


def test_misspelled_streets_keep_every_report(spark, odd_dir):
    found = jobs.match_misspelled_streets(spark, odd_dir).cache()
    streets = spark.read.parquet(f"{odd_dir}/crash_reports.parquet").where(normalized_or_null("on_street_name").isNotNull())
    assert found.agg(F.sum("reports")).first()[0] == streets.count() and found.count() == found.select("reported").distinct().count()
    assert found.where("edits <= 1").count() > 0.9 * found.count()
