"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  A document may be taken up to twice;
its expected copies are ``2 p`` with ``p = 1 / (1 + exp(-tilt * size / mean))``,
the rates closest in entropy to taking every document once that meet the
source's target.  One tilt for each source solves the convex dual, and Newton
steps find it: each step is an aggregation over the counts of documents by
source and size.

Rates become copies in two steps.  Sizes of a source, largest first, get whole
numbers of copies that keep the running sum of words next to the expected one.
Documents of one size then share their copies out by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import rank_parts, ranked, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2

#: A tilt beyond this takes all or nothing.
_STEEPEST = 1e4
_MOST_STEPS = 100


def word_count(text: str) -> Column:
    """Number of words in a text column, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _in_order(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, the null source last, without one task sorting all."""
    rows = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("part", F.shiftright("row", 33)), "mix-order")
    parts = rows.groupBy("part").count().withColumn(
        "before", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    place = F.col("before") + F.col("row") - F.shiftleft("part", 33)
    return rows.join(parts, "part").withColumn("place", place).drop("part", "row", "count", "before")


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add each source's ``target``: its part by weight of ``share`` times all words.

    ``sources`` has ``source`` and ``source_size``.  Weights repeat over the
    sources by code point.  No target exceeds twice the source's size; what is
    cut off there is shared by weight among the others.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int") + 1)
    rows = stored(_in_order(sources).withColumn("weight", weight), "mix-sources")
    most = MOST_COPIES * F.col("source_size")
    words = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Sources that the present level fills keep their limit; the level then rises for the others.
        filled = most <= level * F.col("weight") if full >= 0 else F.lit(False)
        number, used, open_weight = rows.agg(
            F.count_if(filled), F.sum(F.when(filled, most).otherwise(0)), F.sum(F.when(filled, 0.0).otherwise(F.col("weight")))
        ).first()
        if number == full or not open_weight:
            break
        level, full = (words - used) / open_weight, number
    target = F.least(most.cast("double"), F.lit(level) * F.col("weight")) if open_weight else most.cast("double")
    return rows.withColumn("target", target).drop("place", "weight")


def _tilts(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's tilt by Newton steps on the dual, kept between known bounds."""
    whole = F.col("target") >= MOST_COPIES * F.col("source_size")
    state = sources.select(
        F.col("source_key").alias("key"), "target", (F.col("source_size") / F.col("n_docs")).alias("mean"),
        F.when(whole, _STEEPEST).otherwise(0.0).alias("tilt"), F.lit(-_STEEPEST).alias("low"), F.lit(_STEEPEST).alias("high"), whole.alias("done"),
    )
    state = stored(state, "mix-tilts")
    for _ in range(_MOST_STEPS):
        joined = counts.join(state.where(~F.col("done")), F.col("source_key") == F.col("key"))
        chance = 1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
        taken = F.col("n") * F.col("size") * MOST_COPIES * chance
        # Exact decimal sums: the order in which rows arrive can't change a digit.
        sums = joined.groupBy(F.col("key").alias("of")).agg(
            F.sum(taken.cast("decimal(38,8)")).cast("double").alias("words"),
            F.sum((taken * (1 - chance) * F.col("size") / F.col("mean")).cast("decimal(38,8)")).cast("double").alias("slope"),
        )
        over = F.col("words") > F.col("target")
        stepped = state.join(sums, F.col("key") == F.col("of"), "left").withColumns({
            "high": F.when(over, F.col("tilt")).otherwise(F.col("high")),
            "low": F.when(~over, F.col("tilt")).otherwise(F.col("low")),
        })
        # Far from the solution the slope promises too much, so a step may at most double the tilt, or move it by one.
        full = (F.col("target") - F.col("words")) / F.when(F.col("slope") > 0, F.col("slope"))
        most = F.greatest(F.lit(1.0), F.abs("tilt"))
        step = F.col("tilt") + F.greatest(-most, F.least(most, full))
        inside = (step > F.col("low")) & (step < F.col("high"))
        near = F.abs(F.col("words") - F.col("target")) <= 0.5
        state = stored(stepped.select(
            "key", "target", "mean",
            F.when(F.col("done") | near, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
            "low", "high", (F.col("done") | near | F.col("words").isNull()).alias("done"),
        ), "mix-tilts")
        if state.where(~F.col("done")).isEmpty():
            return state.select("key", "mean", "tilt")
    raise RuntimeError(f"{state.where(~F.col('done')).count()} sources are not at their targets after {_MOST_STEPS} steps")


def _whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Round the expected copies of one source's sizes, largest first, carrying on what is over or missing."""
    sizes = sizes.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, n, chance in zip(sizes["size"], sizes["n"], sizes["chance"], strict=True):
        if size:
            owed += MOST_COPIES * n * chance * size
            taken = int(min(MOST_COPIES * n, max(0, np.floor(owed / size + 0.5))))
            owed -= taken * size
        else:
            taken = n
        copies.append(taken)
    return sizes.assign(copies=copies)[["source_key", "size", "n", "copies"]]


def mix(
    docs: DataFrame, size: str, doc_id: str = "doc_id", source: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE
) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    ``size`` names a column with each document's number of words.  Returns every
    row of ``docs`` in a struct ``doc`` with ``source_size``, ``target`` and
    ``copies``, which is 0, 1 or 2.  A null source is a source of its own and
    comes last.  Documents without words are taken once.  Rows that repeat an id
    count as separate documents.  The result doesn't depend on the order of rows.
    """
    source_key = F.coalesce(F.concat(F.lit("="), F.col(f"doc.{source}").cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumns({
        "source_key": source_key, "size": F.col(f"doc.{size}").cast("bigint"), "_id": F.col(f"doc.{doc_id}"),
    })
    counts = stored(rows.groupBy("source_key", "size").agg(F.count("*").alias("n")), "mix-counts")
    sources = counts.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("n_docs"))
    name = F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)).alias("source")
    sources = stored(targets(sources.select(name, "*"), weights, share), "mix-targets")

    tilted = counts.join(_tilts(counts, sources), F.col("source_key") == F.col("key"))
    chance = F.when(F.col("tilt") >= _STEEPEST, 1.0).otherwise(1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
    rounded = tilted.select("source_key", "size", "n", chance.alias("chance")).groupBy("source_key").applyInPandas(
        _whole_copies, "source_key string, size bigint, n bigint, copies bigint"
    )
    groups = stored(rounded.join(sources.drop("source", "n_docs"), "source_key"), "mix-copies")
    largest = groups.agg(F.sum("n")).first()[0] or 0
    parts = rank_parts(largest)
    # Parts are equal ranges of the hash, so their number doesn't change which documents are taken.
    part = F.shiftright((F.shiftright("_hash", 33) + (1 << 30)) * parts, 31)
    shared = ranked(rows.withColumn("_hash", F.xxhash64("_id")), ["source_key", "size"], ["_hash", "_id"], parts, groups, part=part)
    more = F.when(F.col("rank") < F.col("copies") % F.col("n"), 1).otherwise(0)
    copies = (F.floor(F.col("copies") / F.col("n")) + more).cast("int")
    return shared.select("doc", F.col("source_size"), F.col("target"), copies.alias("copies"))
