"""Areas in which crashes lie densely together."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.graph import checkpointed, connected_components
from crashlens.plans.context import _current, _degrees, _in_area

#: Places after the decimal point with which distances are compared: under a thousandth of a millimetre.
PLACES = 12
#: Lengths are whole numbers: a degree of latitude has this many, one of longitude 76 % of them.
NORTH, EAST = 100 * 10**PLACES, 76 * 10**PLACES
#: How far apart near crashes may lie: 0.004 degrees of latitude.
REACH = NORTH // 250
#: Squares of lengths are rounded; closer to each other than this share, they are compared exactly.
ROUNDING = 1e-9


def _square(length: Column) -> Column:
    return length.cast("double") * length.cast("double")


def _exact_distance(other: str) -> Column:
    """The squared distance of a place and another one, as an exact decimal."""
    north, east = ((F.col(axis) - F.col(f"{other}.{axis}")).cast("decimal(18,0)") for axis in ("y", "x"))
    return north * north + east * east


def _is_near(other: str) -> Column:
    rounded = _square(F.col("y") - F.col(f"{other}.y")) + _square(F.col("x") - F.col(f"{other}.x"))
    exact = _exact_distance(other) <= F.lit(str(REACH**2)).cast("decimal(38,0)")
    return F.when(F.abs(rounded - float(REACH**2)) > ROUNDING * REACH**2, rounded < float(REACH**2)).otherwise(exact)


def _cell(axis: str, per_reach: int) -> Column:
    side = F.lit(REACH // per_reach)
    return ((F.col(axis) - F.pmod(F.col(axis), side)) / side).cast("bigint")


def _widths(per_reach: int) -> list[tuple[int, int, int]]:
    """For each row of cells around one: how many cells to either side are surely near, and how many may be; -1 for none."""
    found = []
    for row in range(-per_reach - 1, per_reach + 2):
        left = per_reach**2 - (abs(row) + 1) ** 2
        found.append((row, isqrt(left) - 1 if left > 0 else -1, isqrt(per_reach**2 - max(abs(row) - 1, 0) ** 2) + 1))
    return found


def _crashes_around(places: DataFrame, per_reach: int) -> DataFrame:
    """For each cell with places: crashes in cells that are near it as a whole (``sure``), and in all that are near in part (``most``).

    Tasks get counts of cells, never places, in tiles of the map with the cells around them.
    """
    edge, tile, widths = per_reach + 1, max(256, 4 * per_reach), _widths(per_reach)
    cells = places.groupBy(_cell("y", per_reach).alias("row"), _cell("x", per_reach).alias("column")).agg(F.sum("n").alias("n"))
    for axis, name in (("row", "tile_y"), ("column", "tile_x")):
        cells = cells.withColumn(name, F.explode(F.sequence(F.floor((F.col(axis) - edge) / tile), F.floor((F.col(axis) + edge) / tile))))

    def count(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        y, x = (found[axis].to_numpy() - at * tile + edge for axis, at in zip(("row", "column"), key))
        before = np.zeros((tile + 2 * edge, tile + 2 * edge + 1), np.int64)
        before[y, x + 1] = found["n"]
        before = before.cumsum(axis=1)
        own = (y >= edge) & (y < tile + edge) & (x >= edge) & (x < tile + edge)
        y, x = y[own], x[own]
        sure, most = np.zeros(len(y), np.int64), np.zeros(len(y), np.int64)
        for row, near, reached in widths:
            if near >= 0:
                sure += before[y + row, x + near + 1] - before[y + row, x - near]
            most += before[y + row, x + reached + 1] - before[y + row, x - reached]
        return found.loc[own, ["row", "column"]].assign(sure=sure, most=most)

    return checkpointed(cells.groupBy("tile_y", "tile_x").applyInPandas(count, "row bigint, column bigint, sure bigint, most bigint"))


def _with_central(places: DataFrame, need: int, fine: int, coarse: int) -> DataFrame:
    """Mark places with at least ``need`` crashes near them.

    Counts of whole small cells decide for most places.  The others are compared with the
    places of larger cells, but only of those that are near in part.
    """
    cell = [_cell("y", fine).alias("row"), _cell("x", fine).alias("column")]
    judged = checkpointed(places.select("*", *cell).join(_crashes_around(places, fine), ["row", "column"]).drop("row", "column"))
    is_open = (F.col("sure") < need) & (F.col("most") >= need)
    border = [
        F.struct(F.lit(row).alias("up"), F.lit(column).alias("right"))
        for row, near, reached in _widths(coarse) for column in range(-reached, reached + 1) if abs(column) > near
    ]
    doubtful = judged.where(is_open).select("y", "x", "block_y", "block_x")
    others = places.select(F.struct("y", "x", "n").alias("e"), F.col("block_y").alias("up"), F.col("block_x").alias("right"))
    at_border = doubtful.withColumn("to", F.explode(F.array(*border))).select(
        "y", "x", (F.col("block_y") + F.col("to.up")).alias("up"), (F.col("block_x") + F.col("to.right")).alias("right")
    )
    met = at_border.join(others, ["up", "right"]).where(_is_near("e")).groupBy("y", "x").agg(F.sum("e.n").alias("met"))
    whole = _crashes_around(places, coarse).select(F.col("row").alias("block_y"), F.col("column").alias("block_x"), F.col("sure").alias("whole"))
    counted = doubtful.join(whole, ["block_y", "block_x"]).join(met, ["y", "x"], "left").select(
        "y", "x", (F.col("whole") + F.coalesce("met", F.lit(0)) >= need).alias("counted")
    )
    return judged.join(counted, ["y", "x"], "left").withColumn("central", F.coalesce("counted", F.col("sure") >= need)).drop("sure", "most", "counted")


def _boxes(places: DataFrame, *more: str) -> DataFrame:
    """The bounds of the places in each block."""
    bounds = [of(axis).alias(f"{name}_{axis}") for axis in ("y", "x") for of, name in ((F.min, "low"), (F.max, "high"))]
    return places.groupBy("block_y", "block_x", *more).agg(*bounds)


def _near_boxes(boxes: DataFrame, others: DataFrame, coarse: int) -> DataFrame:
    """Boxes with those (as ``e``) that may have near places; ``least`` and ``most`` bound the squared distances."""
    group = lambda axis: F.floor(F.col(f"block_{axis}") / (coarse + 1))
    around = others.select(F.struct(*others.columns).alias("e"), *[F.explode(F.sequence(group("y") - 1, group("y") + 1)).alias("group_y")], group("x").alias("at"))
    around = around.select("e", "group_y", F.explode(F.sequence(F.col("at") - 1, F.col("at") + 1)).alias("group_x"))
    least, most = F.lit(0.0), F.lit(0.0)
    for axis in ("y", "x"):
        low, high = F.col(f"low_{axis}") - F.col(f"e.high_{axis}"), F.col(f"high_{axis}") - F.col(f"e.low_{axis}")
        least, most = least + _square(F.greatest(low, -high, F.lit(0))), most + _square(F.greatest(-low, high))
    met = boxes.withColumns({"group_y": group("y"), "group_x": group("x")}).join(around, ["group_y", "group_x"]).drop("group_y", "group_x")
    return met.withColumns({"least": least * (1 - ROUNDING), "most": most * (1 + ROUNDING)}).where(F.col("least") <= float(REACH**2))


def _chained(central: DataFrame, coarse: int) -> DataFrame:
    """The area of each part of the map with central places: (part, area)."""
    met = checkpointed(_near_boxes(*[_boxes(central, "part")] * 2, coarse).select("part", "block_y", "block_x", "e", (F.col("most") <= float(REACH**2)).alias("sure")))
    links = met.where("sure").select("part", F.col("e.part").alias("other")).distinct()
    areas = connected_components(links, "part", "other").select(F.col("node").alias("part"), F.col("component").alias("area"))
    # Boxes that are near in part matter only between areas that nothing else joins.
    other = areas.select(F.col("part").alias("other"), F.col("area").alias("other_area"))
    apart = met.where("not sure").withColumn("other", F.col("e.part")).join(areas, "part").join(other, "other").where("area < other_area")
    own = central.select("block_y", "block_x", "y", "x")
    others = central.select(F.struct("y", "x").alias("o"), F.col("block_y").alias("to_y"), F.col("block_x").alias("to_x"))
    pairs = apart.select("area", "other_area", "block_y", "block_x", F.col("e.block_y").alias("to_y"), F.col("e.block_x").alias("to_x"))
    joined = checkpointed(pairs.join(own, ["block_y", "block_x"]).join(others, ["to_y", "to_x"]).where(_is_near("o")).select("area", "other_area").distinct())
    if joined.isEmpty():
        return areas
    merged = connected_components(joined, "area", "other_area").withColumnRenamed("node", "area")
    return areas.join(merged, "area", "left").select("part", F.coalesce("component", "area").alias("area"))


def _joining(places: DataFrame, central: DataFrame, coarse: int) -> DataFrame:
    """The other places near a central one, each with the area of the nearest."""
    block = ["block_y", "block_x"]
    met = _near_boxes(_boxes(places), _boxes(central, "area"), coarse).select(*block, "e.area", F.col("e.block_y").alias("to_y"), F.col("e.block_x").alias("to_x"), "least", "most")
    # The nearest central place is in a box that begins before the first one ends.
    met = met.withColumn("first_end", F.min("most").over(Window.partitionBy(*block))).where("least <= first_end")
    all_in = Window.partitionBy(*block)
    sure = (F.min("area").over(all_in) == F.max("area").over(all_in)) & (F.col("first_end") <= float(REACH**2))
    met = checkpointed(met.select(*block, "area", "to_y", "to_x", sure.alias("sure")))
    whole = places.join(met.where("sure").select(*block, "area").distinct(), block)
    others = central.select(F.struct("y", "x", "first", "area").alias("o"), F.col("block_y").alias("to_y"), F.col("block_x").alias("to_x"))
    compared = places.join(met.where("not sure").drop("area", "sure"), block).join(others, ["to_y", "to_x"]).where(_is_near("o"))
    nearest = F.min(F.struct(_exact_distance("o").alias("apart"), F.col("o.first").alias("id"), F.col("o.area").alias("area"))).alias("nearest")
    single = compared.groupBy(*places.columns).agg(nearest).select(*places.columns, "nearest.area")
    return whole.select(*places.columns, "area").unionByName(single)


def dense_crash_areas(raw_crashes: DataFrame, min_crashes: int = 5, min_share: str = "0.0015") -> DataFrame:
    """Outline areas of any shape in which crashes lie densely together (density clustering).

    A crash is central if enough crashes are near it: ``min_crashes`` and ``min_share`` of
    all.  Chains of near central crashes form an area, and other crashes join that of the
    nearest central one.  Crashes at one place are handled as one.

    Places are compared one by one only where the cells of a grid leave a doubt, and cells
    get smaller with more places.  Central places within a small part of the map are all near
    each other, so chains are followed from part to part, of which there are under 100,000.
    """
    found = _current(raw_crashes, "latitude", "longitude").select("collision_id", _degrees("latitude").alias("lat"), _degrees("longitude").alias("lon"))
    exact = [F.col(c).cast(f"decimal({PLACES + 3},{PLACES})").alias(c) for c in ("lat", "lon")]
    places = found.where(_in_area("lat", "lon")).groupBy(*exact).agg(F.count(F.lit(1)).alias("n"), F.min("collision_id").alias("first"))
    length = lambda axis, degree: (F.col(axis) * F.lit(degree).cast("decimal(15,0)")).cast("bigint")
    places = checkpointed(places.withColumns({"y": length("lat", NORTH), "x": length("lon", EAST)}))

    total, number = places.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    need = max(min_crashes, int((Decimal(min_share) * total).to_integral_value(ROUND_CEILING)))
    coarse = max(4, round(number ** (1 / 3) / 12))
    places = places.withColumns({"block_y": _cell("y", coarse), "block_x": _cell("x", coarse)})
    places = checkpointed(_with_central(places, need, 4 * coarse, coarse))

    # The diagonal of a part is below the reach.
    part = [F.floor(F.col(c) / int(coarse * 0.7)) for c in ("block_y", "block_x")]
    central = places.where("central").withColumn("part", part[0] * 1_000_000 + part[1])
    central = checkpointed(central.join(_chained(central, coarse), "part").drop("part"))
    members = central.unionByName(_joining(places.where("not central"), central, coarse))
    bounds = [(F.min, "lat", "south"), (F.max, "lat", "north"), (F.min, "lon", "west"), (F.max, "lon", "east")]
    return members.groupBy("area").agg(
        F.min(F.when(F.col("central"), F.col("first"))).alias("area_id"), F.sum("n").alias("crashes"),
        F.sum(F.when(F.col("central"), F.col("n"))).alias("central_crashes"),
        *[of(axis).cast("double").alias(name) for of, axis, name in bounds],
    ).drop("area")
