"""Counts to expect: street risks freed from chance, and crashes whose reports are still to come."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import parse_date, utc_date
from crashlens.operators.graph import checkpointed
from crashlens.plans.context import street_crash_rates


def _digamma(x: Column) -> Column:
    """Derivative of the log-gamma function: its series, after ten steps up to where that is exact."""
    y = x + 10
    series = F.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return series - sum(1 / (x + i) for i in range(10))


def _trigamma(x: Column) -> Column:
    """Derivative of the digamma function."""
    y = x + 10
    series = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    return series + sum(1 / (x + i) ** 2 for i in range(10))


def fit_rates(counts: DataFrame, count: str, exposure: str) -> tuple[float | None, float]:
    """The gamma distribution of rates under which Poisson counts are most probable, as shape and mean.

    The shape is None if counts vary no more than by chance.  Each Newton step is one
    aggregation; only sums come to the driver.
    """
    c, m = F.col(count).cast("double"), F.col(exposure)
    total = counts.agg(F.sum(c), F.sum(m)).first()
    mean = (total[0] or 0.0) / (total[1] or 1.0)
    expected = m * F.lit(mean)
    excess, square = counts.agg(F.sum((c - expected) ** 2 - c), F.sum(expected**2)).first()
    if not mean or excess <= 0:
        return None, mean
    shape = square / excess
    for _ in range(200):
        a, mu = F.lit(shape), F.lit(mean)
        spread = a + mu * m
        off = (mu * m - c) / spread
        sums = counts.agg(
            F.sum(_digamma(a + c) - _digamma(a) - F.log1p(mu * m / a) + off),
            F.sum(a * -off),
            F.sum(_trigamma(a + c) - _trigamma(a) + mu * m / (a * spread) - off / spread),
            F.sum(-a * mu * m * (a + c) / spread**2),
            F.sum(-mu * m * off / spread),
        ).first()
        # Slopes and curvatures by the logarithms of shape and mean, which keep both positive.
        by_shape, by_mean = shape * sums[0], sums[1]
        bend_shape, bend_mean, bend_both = shape**2 * sums[2] + by_shape, sums[3], shape * sums[4]
        det = bend_shape * bend_mean - bend_both**2
        if bend_shape < 0 < det:
            steps = (bend_both * by_mean - bend_mean * by_shape) / det, (bend_both * by_shape - bend_shape * by_mean) / det
        else:
            steps = math.copysign(0.5, by_shape), -by_mean / bend_mean
        shape, mean = (value * math.exp(max(-1.0, min(1.0, step))) for value, step in zip((shape, mean), steps))
        if max(map(abs, steps)) < 1e-9:
            return shape, mean
    raise RuntimeError("the distribution of rates was not found in 200 steps")


def street_risk_adjusted(raw_crashes: DataFrame, volumes: DataFrame) -> DataFrame:
    """Crashes per million vehicle-kilometres of each street, drawn towards the usual rate where traffic is low.

    With little traffic a single crash makes a high rate.  The adjusted rate is the one
    to expect given the street's crashes and how much rates differ between streets.
    """
    yearly = street_crash_rates(raw_crashes, volumes)
    streets = yearly.groupBy("street").agg(F.sum("crashes").alias("crashes"), F.sum("thousand_vehicle_km").alias("thousand_vehicle_km"))
    streets = checkpointed(streets.withColumn("_m", F.col("thousand_vehicle_km") / 1000))
    shape, mean = fit_rates(streets, "crashes", "_m")
    adjusted = F.lit(mean) if shape is None else (F.lit(shape) + F.col("crashes")) / (F.lit(shape / mean) + F.col("_m"))
    return streets.select("street", "crashes", "thousand_vehicle_km", (F.col("crashes") / F.col("_m")).alias("raw_rate"), adjusted.alias("adjusted_rate"))


def unreported_crash_estimate(raw_crashes: DataFrame, as_of: str = "2023-01-01 00:00:00+00:00") -> DataFrame:
    """Crashes of each month known at ``as_of``, and how many to expect once late reports are in.

    How many days reports take is learned from the reports so far.  Long delays of
    recent crashes can't have been seen yet, so each delay is compared only with crashes
    old enough to show it.  A month's known crashes are divided by the share of its
    reports that should have arrived.  Beside the crashes, tables have one row for each day.
    """
    moment = F.lit(as_of).cast("timestamp")
    seen = raw_crashes.where(F.col("landed_at") < moment).groupBy("collision_id").agg(
        F.max_by("crash_date", "landed_at").alias("crash_date"), F.min("landed_at").alias("first_landed")
    )
    last_day = utc_date(moment - F.expr("INTERVAL 1 MICROSECOND"))
    day = parse_date("crash_date")
    crashes = seen.select(day.alias("day"), F.greatest(F.datediff(utc_date("first_landed"), day), F.lit(0)).alias("delay"))
    crashes = crashes.where(F.col("day") < utc_date(moment)).withColumn("age", F.datediff(last_day, "day"))
    counts = checkpointed(crashes.groupBy("day", "age", "delay").agg(F.count(F.lit(1)).alias("n")))

    oldest = counts.agg(F.max("age")).first()[0] or 0
    none = F.lit(0).cast("bigint")
    days = raw_crashes.sparkSession.range(oldest + 1).select(F.col("id").cast("int").alias("at"), none.alias("took"), none.alias("aged"))
    took = counts.select(F.col("delay").alias("at"), F.col("n").alias("took"), none.alias("aged"))
    aged = counts.select(F.col("age").alias("at"), none.alias("took"), F.col("n").alias("aged"))
    by_day = days.unionByName(took).unionByName(aged).groupBy("at").agg(F.sum("took").alias("took"), F.sum("aged").alias("aged"))
    upto = "OVER (ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    # Of the crashes at least this old whose report took at most this long, the share that took just as long.
    # One more crash in the count keeps a single old one from deciding everything.
    comparable = F.expr(f"sum(took) {upto} - sum(aged) {upto} + aged")
    shares = by_day.select("at", F.log1p(-F.col("took") / (comparable + 1)).alias("_log"))
    arrived = F.exp(F.coalesce(F.expr("sum(_log) OVER (ORDER BY at DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"), F.lit(0.0)))
    month = F.trunc("day", "month").alias("month")
    shares = shares.select(F.date_sub(last_day, F.col("at")).alias("day"), arrived.alias("arrived")).where(F.col("day") < utc_date(moment))
    expected = shares.groupBy(month).agg(F.avg("arrived").alias("arrived"))
    known = counts.groupBy(month).agg(F.sum("n").alias("known"))
    return known.join(expected, "month").select(
        F.year("month").alias("year"), F.month("month").alias("month"), "known", (F.col("known") / F.col("arrived")).alias("estimated")
    )
