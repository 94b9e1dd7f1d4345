"""Operators over record versions: a raw feed holds every arrival of a
record (repeats and revisions), each stamped with ``landed_at``.

The pick of one version per key is an aggregation (``max_by``/``min_by`` over
a struct of the row), not a window: each map task reduces its own rows to
one candidate per key before the shuffle, so a key with millions of
arrivals sends one row per task, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order_col: str = "landed_at") -> DataFrame:
    """One row per key: the one with the greatest ``order_col``, columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def earliest_by_key(df: DataFrame, key: str | Sequence[str], order_col: str = "landed_at") -> DataFrame:
    """One row per key: the one with the least ``order_col``, columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def as_of(df: DataFrame, key: str, moment, order_col: str = "landed_at") -> DataFrame:
    """Each key's latest row among those with ``order_col`` at or before ``moment``."""
    return latest_by_key(df.where(F.col(order_col) <= F.lit(moment).cast("timestamp")), key, order_col)


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, order_col: str = "landed_at") -> DataFrame:
    """Upsert ``incoming`` into ``current``: a row replaces the stored one of its
    key only when it is later; unknown keys are inserted.  Applying the same
    rows twice changes nothing."""
    return latest_by_key(current.unionByName(incoming), key, order_col)


def conflicting_versions(df: DataFrame, key: str, order_col: str = "landed_at") -> DataFrame:
    """Keys whose rows disagree, ignoring ``order_col``.

    A version is a distinct row without ``order_col`` (NULL equal to NULL).
    ``changed_columns`` lists, in ascending order, the columns not equal
    across the key's rows, where NULL differs from any value.

    Two hash aggregations: the first collapses rows to versions (exact
    repeats meet map-side), the second compares each column's min and max
    and NULL count across a key's versions.  No distinct aggregate, so no
    row expansion per column.
    """
    value_cols = sorted(c for c in df.columns if c not in (key, order_col))
    versions = df.groupBy(key, *value_cols).agg(
        F.min(order_col).alias("_first"), F.max(order_col).alias("_last")
    )
    per_key = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"),
        *[
            (
                (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_changed_{i}")
            for i, c in enumerate(value_cols)
        ],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"_changed_{i}"), F.lit(c)) for i, c in enumerate(value_cols)]),
        lambda x: x.isNotNull(),
    )
    return per_key.where(F.col("versions") >= 2).select(
        key, "versions", changed.alias("changed_columns"), "first_landed", "last_landed"
    )


def version_history(df: DataFrame, key: str, order_col: str = "landed_at") -> DataFrame:
    """Every version of each key, numbered from 1, with the time span in which it was current.

    Consecutive rows that differ in ``order_col`` alone are one version; a value
    that changes and later returns starts a new one.
    """
    values = [c for c in df.columns if c not in (key, order_col)]
    in_order = Window.partitionBy(key).orderBy(order_col)
    row = F.struct(*values)
    starts = df.withColumn("_new", ~F.lag(row).over(in_order).eqNullSafe(row)).where("_new")
    return starts.select(
        key,
        F.row_number().over(in_order).alias("version"),
        F.col(order_col).alias("valid_from"),
        F.lead(order_col).over(in_order).alias("valid_to"),
        *values,
    )
