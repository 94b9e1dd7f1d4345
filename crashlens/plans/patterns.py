"""Patterns in the feeds that single counts don't show: hot spots, changes over time, causes that go together."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import is_missing_text, parse_date, utc_date
from crashlens.functions.text import normalized_or_null
from crashlens.operators.versions import latest_by_key
from crashlens.plans.context import _current, _degrees, _in_area
from crashlens.sources.feeds import DEFAULT_YEARS

#: Share of false alarms among significant cells.
FALSE_ALARMS = 0.05
#: Edits within which a misspelled name is matched.
MOST_EDITS = 2


def significant_hotspots(raw_crashes: DataFrame) -> DataFrame:
    """Map cells around which crashes cluster more than chance explains.

    Each cell and its neighbours are compared with the whole area (Getis-Ord
    statistic), and the false discovery rate is held at FALSE_ALARMS.  The area's
    grid has under 15,000 cells, so their counts fit in one task.
    """
    placed = _current(raw_crashes, "latitude", "longitude").select(_degrees("latitude").alias("lat"), _degrees("longitude").alias("lon"))
    cell = [F.floor(F.floor(c, F.lit(10)) * 200).cast("bigint").alias(name) for c, name in (("lat", "cell_y"), ("lon", "cell_x"))]
    cells = placed.where(_in_area("lat", "lon")).groupBy(*cell).agg(F.count(F.lit(1)).alias("crashes"))

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(zip(found["cell_y"], found["cell_x"]), found["crashes"].tolist()))
        around = [[counts[y + i, x + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (y + i, x + j) in counts] for y, x in counts]
        n, mean, spread = len(found), found["crashes"].mean(), found["crashes"].std(ddof=0)
        k, nearby = np.array([len(a) for a in around]), np.array([sum(a) for a in around])
        scale = spread * np.sqrt((n * k - k * k) / max(n - 1, 1))
        z = np.where(scale > 0, (nearby - k * mean) / np.where(scale > 0, scale, 1), np.nan)
        p = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in z])
        ordered = np.sort(p[~np.isnan(p)])
        passed = ordered[ordered <= FALSE_ALARMS * np.arange(1, len(ordered) + 1) / n]
        return found.assign(nearby=nearby, z=pd.Series(z, found.index), significant=p <= passed[-1] if len(passed) else False)

    schema = "cell_y bigint, cell_x bigint, crashes bigint, nearby bigint, z double, significant boolean"
    compared = cells.groupBy().applyInPandas(lambda found: compare(found)[["cell_y", "cell_x", "crashes", "nearby", "z", "significant"]], schema)
    return compared.withColumn("z", F.when(~F.isnan("z"), F.col("z")))


def safety_equipment_effect(raw_persons: DataFrame) -> DataFrame:
    """Risk of harm with each safety equipment, relative to persons without any in the same vehicles.

    Comparing within vehicles (Mantel-Haenszel ratio) leaves out how severe the crash was.
    """
    persons = latest_by_key(
        raw_persons.select("unique_id", "vehicle_id", "person_type", "safety_equipment", "person_injury", "landed_at"), "unique_id"
    )
    occupants = persons.where((F.col("person_type") == "Occupant") & F.col("vehicle_id").isNotNull() & ~is_missing_text("safety_equipment"))
    counted = occupants.groupBy("vehicle_id", "safety_equipment").agg(
        F.count(F.lit(1)).alias("u"), F.count_if(F.col("person_injury").isin("Injured", "Killed")).alias("hu")
    )
    without = counted.where("safety_equipment = 'None'").select("vehicle_id", F.col("u").alias("n"), F.col("hu").alias("hn"))
    together = counted.where("safety_equipment != 'None'").join(without, "vehicle_id")
    weighed = lambda harmed, others: F.sum(F.col(harmed) * F.col(others) / (F.col("u") + F.col("n")))
    harmed_without = weighed("hn", "u")
    return together.groupBy(F.col("safety_equipment").alias("safety_equip")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("u").alias("users"), F.sum("n").alias("non_users"),
        F.when(harmed_without > 0, weighed("hu", "n") / F.nullif(harmed_without, F.lit(0.0))).alias("risk_ratio"),
    )


def feed_value_drift(tables: dict[str, DataFrame], months: int = 12) -> DataFrame:
    """How far each text column's values of a month differ from those of the ``months`` before.

    Values are first counted by month.  Each count then goes to its own month and,
    as past, to the following ones.
    """
    found = None
    for name, raw in tables.items():
        columns = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string" and f.name != "crash_date"]
        month = F.trunc(utc_date("landed_at"), "month").alias("month")
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")
        counts = raw.select(month, values).groupBy("month", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
        spread = _over_following(counts, months, "column_name", "value")
        totals = _over_following(raw.groupBy(month).agg(F.count(F.lit(1)).alias("n")), months)
        totals = totals.where("now > 0").select("month", F.col("now").alias("rows"), F.col("past").alias("past_rows"))
        shares = F.abs(F.col("now") / F.col("rows") - F.col("past") / F.nullif("past_rows", F.lit(0)))
        drift = spread.join(totals, "month").groupBy("column_name", "month", "rows", "past_rows").agg(
            F.count_if((F.col("now") > 0) & (F.col("past") == 0)).alias("new_values"), (F.sum(shares) / 2).alias("drift")
        )
        known = F.col("past_rows") > 0
        rows = drift.select(
            F.lit(name).alias("table_name"), "column_name", "month", "rows", F.when(known, F.col("new_values")).alias("new_values"), F.when(known, F.col("drift")).alias("drift")
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def _over_following(counts: DataFrame, months: int, *keys: str) -> DataFrame:
    """For each key and month, ``n`` of that month as ``now`` and of the ``months`` before as ``past``."""
    later = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("later")
    spread = counts.select(*keys, "month", "n", later).withColumn("month", F.add_months("month", F.col("later")))
    of = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    return spread.groupBy(*keys, "month").agg(of(F.col("later") == 0).alias("now"), of(F.col("later") > 0).alias("past"))


def crash_cause_combinations(raw_crashes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of factors and vehicle types that at least ``min_share`` of all crashes contain, with their lift.

    Found by frequent-pattern growth.  At most ``8 / min_share`` single items can be
    that frequent, as a crash has eight; their counts go to the driver.
    """
    columns = [("factor", f"contributing_factor_vehicle_{i}") for i in range(1, 5)] + [("vehicle", f"vehicle_type_code_{i}") for i in range(1, 5)]
    items = F.array(*[F.concat(F.lit(f"{kind}: "), normalized_or_null(column)) for kind, column in columns])
    crashes = _current(raw_crashes, *[c for _, c in columns]).select(F.array_distinct(F.array_compact(items)).alias("items"))
    total = crashes.count()
    needed = max(1, math.ceil(Decimal(str(min_share)) * total))
    # Half a crash less than needed, so that rounding can't lose a set.
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, (needed - 0.5) / max(total, 1))).fit(crashes).freqItemsets
    single = {r["items"][0]: r["freq"] for r in found.where(F.size("items") == 1).collect()}
    share = F.create_map(*[F.lit(x) for item, n in single.items() for x in (item, n / total)]) if single else F.lit(None).cast("map<string,double>")
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.try_element_at(share, item))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("crashes"))
    return sets.select("items", "crashes", (F.col("crashes") / F.lit(max(total, 1)) / by_chance).alias("lift"))


def crash_level_changes(raw_crashes: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Spans of days over which a borough's number of crashes per day stayed the same.

    The spans are those of least cost: each adds three times the logarithm of the
    number of days, less the likelihood of its counts under one daily rate.  A
    borough has one count for each day, so each is searched in one task.
    """
    day = parse_date("crash_date")
    dated = _current(raw_crashes, "crash_date", "borough").where(F.year(day).isin(list(years)) & ~is_missing_text("borough"))
    daily = dated.groupBy("borough", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0

    def split(found: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days + 1)
        counts[[(d - first).days + 1 for d in found["day"]]] = found["n"]
        upto = np.cumsum(counts)
        cost, start = np.zeros(days + 1), np.zeros(days + 1, np.int64)
        for end in range(1, days + 1):
            c, n = upto[end] - upto[:end], np.arange(end, 0, -1)
            whole = cost[:end] + 3 * math.log(days) - c * np.log(np.maximum(c, 1) / n)
            start[end] = whole.argmin()
            cost[end] = whole[start[end]]
        spans, end = [], days
        while end:
            spans.append((start[end], end))
            end = start[end]
        at = lambda place: first + pd.to_timedelta(int(place), "D").to_pytimedelta()
        rows = [(found["borough"].iloc[0], at(a), at(b - 1), int(upto[b] - upto[a]), (upto[b] - upto[a]) / (b - a)) for a, b in spans]
        return pd.DataFrame(rows, columns=["borough", "first_day", "last_day", "crashes", "per_day"])

    return daily.groupBy("borough").applyInPandas(split, "borough string, first_day date, last_day date, crashes bigint, per_day double")


def _shortened(name: Column) -> Column:
    """A name, and the name without each one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def match_names(names: DataFrame, known: DataFrame, name: str, most_edits: int = MOST_EDITS) -> DataFrame:
    """The nearest known names of distinct ``names``, if within ``most_edits`` edits.

    Two names within n edits share a form that lacks at most n characters of each.
    Such forms serve as an index.  Names matched with fewer edits leave the search
    before the many forms for more edits are made.  Returns name, ``edits``,
    ``candidates`` and ``street`` (if there is one candidate) for matched names.
    """
    found, left = None, names.select(name)
    for edits in range(1, most_edits + 1):
        def forms(of: str) -> Column:
            whole = _shortened(F.col(of))
            for _ in range(edits - 1):
                whole = F.array_distinct(F.flatten(F.transform(whole, _shortened)))
            return F.explode(whole).alias("form")

        pairs = left.select(name, forms(name)).join(known.select("street", forms("street")), "form").select(name, "street").distinct()
        near = pairs.withColumn("edits", F.levenshtein(name, "street")).where(F.col("edits") <= edits)
        best = near.groupBy(name, "edits").agg(F.count(F.lit(1)).alias("candidates"), F.min("street").alias("street"))
        best = best.groupBy(name).agg(F.min(F.struct("edits", "candidates", "street")).alias("best")).select(name, "best.*")
        found = best if found is None else found.unionByName(best)
        left = left.join(best, name, "left_anti")
    return found.withColumn("street", F.when(F.col("candidates") == 1, F.col("street")))


def match_misspelled_streets(raw_crashes: DataFrame, volumes: DataFrame) -> DataFrame:
    """Street names that lack one character, matched to the streets with known traffic.

    The feed has hardly a misspelled street, so each report's name loses one
    character, at a place that its collision number gives.
    """
    known = volumes.select("street_name").distinct().select(normalized_or_null("street_name").alias("street")).where("street is not null").distinct()
    spelled = raw_crashes.groupBy("on_street_name", "collision_id").agg(F.count(F.lit(1)).alias("n"))
    streets = spelled.select(normalized_or_null("on_street_name").alias("street"), "collision_id", "n").where("street is not null")
    place = F.pmod("collision_id", F.length("street")).cast("int")
    reported = F.concat(F.substring("street", F.lit(1), place), F.substring("street", place + 2, F.length("street")))
    names = streets.groupBy(reported.alias("reported")).agg(F.sum("n").alias("reports"))
    matched = match_names(names, known, "reported")
    return names.join(matched, "reported", "left").select(
        "reported", "reports", "street", F.col("edits").cast("int").alias("edits"), F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates")
    )
