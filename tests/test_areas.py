"""Dense areas against plain density clustering over all pairs."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from crashlens.operators.versions import latest_by_key
from crashlens.plans import areas


def _clusters(points, min_crashes, min_share):
    """Area rows of (id, latitude text, longitude text) points; distances are exact integers."""
    ids = [i for i, _, _ in points]
    y, x = (np.array([int(Decimal(p[axis]) * 10**7) for p in points]) for axis in (1, 2))
    apart = [(100 * (y - y[a])) ** 2 + (76 * (x - x[a])) ** 2 for a in range(len(points))]
    near = [np.flatnonzero(row <= (100 * 40_000) ** 2).tolist() for row in apart]
    central = {a for a, others in enumerate(near) if len(others) >= max(min_crashes, Fraction(min_share) * len(points))}
    area = {}
    for start in sorted(central, key=lambda a: ids[a]):
        open_ = [start] if start not in area else []
        while open_:
            a = open_.pop()
            if a not in area:
                area[a] = ids[start]
                open_ += [b for b in near[a] if b in central]
    for a in set(range(len(points))) - central:
        around = [(apart[a][b], ids[b], b) for b in near[a] if b in central]
        if around:
            area[a] = area[min(around)[2]]
    rows = set()
    for of in set(area.values()):
        own = [a for a in area if area[a] == of]
        ys, xs = [float(points[a][1]) for a in own], [float(points[a][2]) for a in own]
        rows.add((of, len(own), sum(a in central for a in own), min(ys), max(ys), min(xs), max(xs)))
    return rows


@pytest.mark.parametrize("share", ["0.0015"])
def test_dense_areas_equal_those_of_all_pairs(spark, odd_dir, share):
    raw = spark.read.parquet(f"{odd_dir}/crash_reports.parquet")
    latest = latest_by_key(raw, "collision_id").where(
        "try_cast(latitude as decimal(20,10)) between 40.45 and 41.0 and try_cast(longitude as decimal(20,10)) between -74.3 and -73.65"
    )
    points = [(r.collision_id, r.latitude, r.longitude) for r in latest.collect()]
    want = _clusters(points, 5, share)
    assert want and {tuple(r) for r in areas.dense_crash_areas(raw, 5, share).collect()} == want


def test_a_chain_and_its_edge(spark):
    """Exactly 0.004 apart is near; a lone crash and one outside the served area belong nowhere."""
    spots = [("40.700", "-74")] * 5 + [("40.704", "-74")] * 5 + [("40.708", "-74"), ("40.7120001", "-74"), ("39", "-74"), (None, "-74"), ("x", "-74")]
    rows = [(i, y, x, "2020-01-01") for i, (y, x) in enumerate(spots)]
    raw = spark.createDataFrame(rows, "collision_id bigint, latitude string, longitude string, landed_at string").selectExpr("* except(landed_at)", "timestamp(landed_at) landed_at")
    assert [tuple(r) for r in areas.dense_crash_areas(raw).collect()] == [(0, 11, 11, 40.7, 40.708, -74.0, -74.0)]
    assert areas.dense_crash_areas(raw.limit(0)).count() == 0


def test_cells_decide_for_most_places(spark):
    """Counts of whole cells bound the crashes near a place, so few places of a crowded spot are compared one by one."""
    made_up = np.random.default_rng(7).normal(0, areas.REACH, (4000, 2)).astype(np.int64) + 40 * areas.NORTH
    places = spark.createDataFrame([(*map(int, at), 1) for at in made_up], "y bigint, x bigint, n bigint")
    found = places.select("y", "x", areas._cell("y", 32).alias("row"), areas._cell("x", 32).alias("column")).join(areas._crashes_around(places, 32), ["row", "column"]).collect()
    near = {tuple(at): int(((made_up - at).astype(float) ** 2).sum(axis=1).__le__(float(areas.REACH) ** 2).sum()) for at in made_up}
    assert len(found) == 4000 and all(r.sure <= near[r.y, r.x] <= r.most for r in found)
    assert sum(r.sure < 1000 <= r.most for r in found) < 800
