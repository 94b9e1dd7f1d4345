"""Crashes seen together with traffic volumes, road conditions and each other.

All jobs here work on the latest row of each crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.parse import is_missing_text, na_to_null, parse_date, parse_time, try_parse_int, utc_wall_clock
from crashlens.functions.text import normalized_or_null
from crashlens.operators.joins import left_join_spreading_nulls
from crashlens.operators.versions import latest_by_key
from crashlens.sources.feeds import DEFAULT_YEARS

DAY_MICROS = 86_400_000_000
#: How long and how far, in degrees of latitude and longitude, a crash may cause others.
MINUTES, NORTH, EAST = 120, "0.01", "0.012"
#: How many times as wide as those reaches the cells are in which crashes are compared.
CELL_REACHES = 4
#: What each side of a cell measures, and how far a crash reaches back and ahead on it.
#: Distances are one percent wider than the reach, so that rounding never skips a cell.
CELLS = {
    "slot": ("minute", 0, MINUTES),
    "y": ("lat", float(NORTH) * 1.01, float(NORTH) * 1.01),
    "x": ("lon", float(EAST) * 1.01, float(EAST) * 1.01),
}
#: Corners of the served area.
SOUTH_WEST, NORTH_EAST = ("40.45", "-74.3"), ("41.0", "-73.65")


def _current(raw_crashes: DataFrame, *columns: str) -> DataFrame:
    return latest_by_key(raw_crashes.select("collision_id", *columns, "landed_at"), "collision_id")


def _degrees(text: str) -> Column:
    """A coordinate as the exact decimal that its text states, up to 32 places."""
    return na_to_null(text).try_cast("decimal(36,32)")


def _in_area(latitude: str, longitude: str) -> Column:
    low, high = ([F.lit(x).cast("decimal(4,2)") for x in corner] for corner in (SOUTH_WEST, NORTH_EAST))
    return F.col(latitude).between(low[0], high[0]) & F.col(longitude).between(low[1], high[1])


def street_crash_rates(raw_crashes: DataFrame, volumes: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Crashes per million vehicle-kilometres of each street and year with a known volume.

    Streets are compared by normalized name; each spelling is counted first, so
    that only distinct spellings are normalized.
    """
    year = F.year(parse_date("crash_date"))
    spelled = _current(raw_crashes, "crash_date", "on_street_name").where(year.isin(list(years)))
    spelled = spelled.groupBy("on_street_name", year.alias("year")).agg(F.count("*").alias("crashes"))
    crashes = spelled.groupBy(normalized_or_null("on_street_name").alias("street"), "year").agg(F.sum("crashes").alias("crashes"))
    known = volumes.where(F.col("year").isin(list(years)) & (F.col("thousand_vehicle_km") > 0))
    driven = known.groupBy("street_name", "year").agg(F.sum("thousand_vehicle_km").alias("km"))
    driven = driven.groupBy(normalized_or_null("street_name").alias("street"), "year").agg(F.sum("km").alias("thousand_vehicle_km"))
    counted = F.coalesce("crashes", F.lit(0).cast("bigint"))
    return (
        driven.where(F.col("street").isNotNull())
        .join(crashes, ["street", "year"], "left")
        .select(
            "street", "year", counted.alias("crashes"), "thousand_vehicle_km",
            (counted * 1000 / F.col("thousand_vehicle_km")).alias("crashes_per_million_km"),
        )
    )


def condition_spans(conditions: DataFrame) -> DataFrame:
    """From when to when each row of the condition log holds, in microseconds since 1970.

    Of rows for the same moment the last written one counts.  The next moment is
    looked up within the day, then among the first moments of all days.
    """
    at = conditions.groupBy(F.unix_micros("observed_at").alias("start")).agg(F.max_by(F.struct("weather", "light"), "condition_id").alias("_is"))
    at = at.select("start", "_is.weather", "_is.light", F.floor(F.col("start") / DAY_MICROS).alias("day"))
    days = at.groupBy("day").agg(F.min("start").alias("_first"))
    days = days.select("day", F.lead("_first").over(Window.orderBy("day")).alias("_next_day"))
    following = F.lead("start").over(Window.partitionBy("day").orderBy("start"))
    spans = at.withColumn("_next", following).join(days, "day").withColumn("end", F.coalesce("_next", "_next_day"))
    return spans.where(F.col("end").isNotNull()).select("weather", "light", "start", "end")


def crash_condition_rates(raw_crashes: DataFrame, conditions: DataFrame) -> DataFrame:
    """Hours, crashes and crashes per hour of each combination of weather and light.

    Spans are split by day and joined to the crashes of each minute of that day.
    """
    spans = condition_spans(conditions)
    current = _current(raw_crashes, "crash_date", "crash_time", "number_of_persons_injured")
    moment = F.unix_micros(utc_wall_clock(parse_date("crash_date"), parse_time("crash_time")))
    minutes = current.groupBy(moment.alias("moment")).agg(
        F.count("*").alias("crashes"), F.sum(try_parse_int("number_of_persons_injured")).alias("injured")
    )
    minutes = minutes.where(F.col("moment").isNotNull()).withColumn("day", F.floor(F.col("moment") / DAY_MICROS))
    first, last = (F.floor(F.col(c) / DAY_MICROS) for c in ("start", "end"))
    by_day = spans.withColumn("day", F.explode(F.sequence(first, last)))
    met = by_day.join(minutes, "day").where((F.col("moment") >= F.col("start")) & (F.col("moment") < F.col("end")))
    none = F.lit(0).cast("bigint")
    parts = met.select("weather", "light", none.alias("held"), "crashes", "injured").unionByName(
        spans.select("weather", "light", (F.col("end") - F.col("start")).alias("held"), none.alias("crashes"), none.alias("injured"))
    )
    total = parts.groupBy("weather", "light").agg(*[F.sum(c).alias(c) for c in ("held", "crashes", "injured")])
    hours = F.col("held") / 3_600_000_000
    return total.select("weather", "light", hours.alias("hours"), "crashes", "injured", (F.col("crashes") / hours).alias("crashes_per_hour"))


def _cell(axis: str, step: float, reach: float) -> Column:
    return F.floor((F.col(axis).cast("double") + step) / (CELL_REACHES * reach))


def _reached_cells(places: DataFrame) -> DataFrame:
    """Each place and minute in every cell that it reaches, its columns named ``e_...``.

    They are no struct: Spark loses fields of one when only the rows of the result are counted.
    """
    copies = places.select("*", *[F.col(c).alias(f"e_{c}") for c in places.columns])
    for name, (axis, back, reach) in CELLS.items():
        copies = copies.withColumn(name, F.explode(F.sequence(_cell(axis, -back, reach), _cell(axis, reach, reach))))
    return copies.select(*[f"e_{c}" for c in places.columns], *CELLS)


def secondary_crashes(raw_crashes: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Crashes that happened shortly after and close to earlier ones.

    Crashes at the same minute and place are joined as one.  Each meets the
    earlier ones of its own cell of a grid over time and place; earlier ones are
    copied into the cells that they reach.  Cells are several reaches wide, so most
    crashes stay in one.
    """
    minute = (F.unix_seconds(utc_wall_clock(parse_date("crash_date"), parse_time("crash_time"))) / 60).cast("bigint")
    crashes = _current(raw_crashes, "crash_date", "crash_time", "latitude", "longitude").where(F.year(parse_date("crash_date")).isin(list(years)))
    crashes = crashes.select("collision_id", minute.alias("minute"), _degrees("latitude").alias("lat"), _degrees("longitude").alias("lon"))
    crashes = crashes.where(F.col("minute").isNotNull() & _in_area("lat", "lon"))
    places = crashes.groupBy("minute", "lat", "lon").agg(F.count("*").alias("n"), F.min("collision_id").alias("first"))
    earlier = _reached_cells(places)
    places = places.withColumns({name: _cell(axis, 0, reach) for name, (axis, _, reach) in CELLS.items()})
    close = (
        (F.col("minute") - F.col("e_minute")).between(1, MINUTES)
        & (F.abs(F.col("lat") - F.col("e_lat")) <= F.lit(NORTH).cast("decimal(4,3)"))
        & (F.abs(F.col("lon") - F.col("e_lon")) <= F.lit(EAST).cast("decimal(4,3)"))
    )
    latest = F.min(F.struct((F.col("minute") - F.col("e_minute")).alias("after"), F.col("e_first").alias("id")))
    followed = (
        places.drop("n", "first").join(earlier, ["slot", "y", "x"]).where(close)
        .groupBy("minute", "lat", "lon").agg(latest.alias("primary"), F.sum("e_n").alias("earlier_crashes"))
    )
    return crashes.join(followed, ["minute", "lat", "lon"]).select(
        "collision_id", F.col("primary.id").alias("primary_id"), F.col("primary.after").cast("int").alias("minutes_after"), "earlier_crashes"
    )


def _most_frequent(voters: DataFrame, *place: str) -> DataFrame:
    """The most frequent borough of each place, with its votes and their share."""
    votes = voters.groupBy(*place, "borough").agg(F.count("*").alias("votes"))
    best = votes.groupBy(*place).agg(F.min(F.struct(-F.col("votes"), "borough")).alias("_best"), F.sum("votes").alias("_all"))
    count = -F.col("_best").getField("col1")
    chosen = F.struct(F.col("_best.borough").alias("borough"), count.alias("votes"), (count / F.col("_all")).alias("share"))
    return best.select(*[F.col(c).alias(f"_{c}") for c in place], chosen.alias("by_" + place[0]))


def fill_missing_boroughs(raw_crashes: DataFrame) -> DataFrame:
    """A borough for each crash without one: the most frequent in its ZIP code, else in its map cell.

    The table of cells is broadcast: the served area has fewer than 15,000.
    """

    def known(column: str) -> Column:
        return F.when(~is_missing_text(column) & ~F.col(column).rlike(r"^\s*\z"), F.col(column))

    crashes = _current(raw_crashes, "borough", "zip_code", "latitude", "longitude").select(
        "collision_id", known("borough").alias("borough"), known("zip_code").alias("zip"),
        _degrees("latitude").alias("lat"), _degrees("longitude").alias("lon"),
    )
    # Rounding down to ten places first leaves room for the product and never changes the cell.
    cell = F.when(_in_area("lat", "lon"), F.struct(*[F.floor(F.floor(c, F.lit(10)) * 200).alias(c) for c in ("lat", "lon")]))
    crashes = crashes.select("collision_id", "borough", "zip", cell.alias("cell"))
    voters = crashes.where(F.col("borough").isNotNull())
    by_zip = _most_frequent(voters.where(F.col("zip").isNotNull()), "zip")
    by_cell = _most_frequent(voters.where(F.col("cell").isNotNull()), "cell")
    missing = crashes.where(F.col("borough").isNull()).select("collision_id", F.col("collision_id").cast("string").alias("_spread"), "zip", "cell")
    judged = left_join_spreading_nulls(missing, by_zip, "zip", "_zip", "_spread")
    judged = judged.join(F.broadcast(by_cell), F.col("cell") == F.col("_cell"), "left")
    basis = F.when(F.col("by_zip").isNotNull(), "zip").when(F.col("by_cell").isNotNull(), "cell").otherwise("none")
    return judged.select("collision_id", F.coalesce("by_zip", "by_cell").alias("_found"), basis.alias("basis")).select(
        "collision_id", "_found.borough", "basis", "_found.votes", "_found.share"
    )
