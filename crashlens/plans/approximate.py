"""Approximate and sampled answers with stated error bounds.

* distinct collisions per month with a HyperLogLog++ estimate
* age quantiles per person type with Greenwald-Khanna summaries
* frequent streets found from per-spelling counts
* a stratified Bernoulli sample of crashes per borough
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import normalized_or_null


def approx_distinct_collisions_by_month(crashes: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct collision ids per (year, month).

    ``relative_sd`` is the HyperLogLog++ standard error; the default 1 % puts
    a 5 % error five standard deviations away.  The sketch merges map-side,
    so each task ships one fixed-size register set per month.
    """
    return crashes.groupBy("year", F.month("crash_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("collision_id", rsd=relative_sd).cast("double").alias("collisions_est"),
    )


def approx_age_quantiles(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles and 95th percentile per person type.

    ``percentile_approx`` returns ages taken from the group whose rank error
    is at most ``1 / accuracy`` of the group size (0.01 % by default).
    """
    kept = persons.where(F.col("age").between(0, 110))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = kept.groupBy("person_type").agg(F.count(F.lit(1)).alias("persons"), q.alias("_q"))
    return grouped.select(
        "person_type",
        "persons",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
    )


def approx_top_streets(crashes: DataFrame, share: float = 0.01) -> DataFrame:
    """Streets (normalized on-street names) holding at least ``share`` of crashes.

    Rows are first counted per raw spelling, which combines map-side and
    leaves one row per spelling; only those spellings are normalized and
    summed per street.  The counts are therefore exact, well inside the
    stated bound (within 0.2 % of the rows), and the work is one pass plus a
    shuffle of one row per spelling and task.
    """
    per_spelling = crashes.groupBy("on_street_name").agg(F.count(F.lit(1)).alias("n"))
    per_street = (
        per_spelling.select(normalized_or_null("on_street_name").alias("street"), "n")
        .where(F.col("street").isNotNull())
        .groupBy("street")
        .agg(F.sum("n").cast("bigint").alias("est_crashes"))
    )
    total = per_street.agg(F.sum("est_crashes").alias("_total"), F.lit(1).alias("_k"))
    with_total = per_street.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return with_total.where(F.col("est_crashes") >= F.col("_total") * share).select("street", "est_crashes")


def sample_crashes_by_borough(crashes: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of crash rows with a known borough, one fraction for every borough.

    Each row is kept independently with probability ``fraction``, so every
    borough is sampled at the same rate (a stratified sample with equal
    fractions) without listing the boroughs first.  A row's values, its number
    among equal rows and the seed decide, so the same seed gives the same sample
    however the files are split.
    """
    equal = crashes.where(F.col("borough").isNotNull()).groupBy(*crashes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = equal.select(*crashes.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    chance = F.pmod(F.xxhash64(F.lit(seed), *crashes.columns, "_copy"), F.lit(1 << 30)) / float(1 << 30)
    return numbered.where(chance < F.lit(fraction)).select("collision_id", "crash_date", "borough", "injured", "killed")
