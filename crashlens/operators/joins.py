"""Join helpers for keys that are often NULL or concentrated on a few values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread_by: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``, with NULL keys spread out.

    Rows whose key is NULL can never match, but a plain outer join still
    hashes them all to one shuffle partition.  Here such rows are shuffled by
    ``spread_by``, which has the key's type, and the join condition also asks
    for a key that isn't NULL, so they still match nothing.
    """
    keyed = left.withColumn("_join_key", F.coalesce(left_key, spread_by))
    return keyed.join(right, (F.col("_join_key") == F.col(right_key)) & F.col(left_key).isNotNull(), "left").drop("_join_key")


def left_join_splitting_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, split_by: str, parts: int = 16
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` with each key's left rows split into ``parts``.

    A hash of ``split_by`` picks a left row's part, and each right row is
    repeated once for each part.  This suits a small right side with few rows
    for each key, and a left side in which one key may have a large share.

    Repeated rows compress so well that they look small enough to broadcast, but
    fill the driver's memory once unpacked, so the join asks for a merge.
    """
    dealt = left.withColumn("_left_part", F.pmod(F.xxhash64(split_by), F.lit(parts)).cast("int"))
    repeated = right.withColumn("_right_part", F.explode(F.array(*[F.lit(i) for i in range(parts)])))
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_left_part") == F.col("_right_part"))
    return dealt.join(repeated.hint("merge"), same, "left").drop("_left_part", "_right_part")
