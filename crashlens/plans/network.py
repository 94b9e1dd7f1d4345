"""The street network implied by crash intersections.

Each crash row naming two different streets (normalized) links them.
Components group streets reachable from each other; PageRank scores
streets by how much crash traffic flows through their intersections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import normalized_or_null
from crashlens.operators.graph import connected_components, pagerank


def street_edges(raw_crashes: DataFrame) -> DataFrame:
    """(street_a, street_b, weight): crash rows per unordered pair of normalized streets.

    Rows are counted per raw spelling pair first, so normalization runs once
    per distinct pair of spellings rather than once per row.
    """
    per_spelling = raw_crashes.groupBy("on_street_name", "cross_street_name").agg(F.count(F.lit(1)).alias("n"))
    named = per_spelling.select(
        normalized_or_null("on_street_name").alias("a"), normalized_or_null("cross_street_name").alias("b"), "n"
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    return named.groupBy(
        F.least("a", "b").alias("street_a"), F.greatest("a", "b").alias("street_b")
    ).agg(F.sum("n").cast("bigint").alias("weight"))


def street_graph_components(raw_crashes: DataFrame) -> DataFrame:
    """Every linked street with its component (smallest street name) and component size."""
    labels = connected_components(street_edges(raw_crashes), "street_a", "street_b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("street"), "component", "size")


def intersection_pagerank(raw_crashes: DataFrame) -> DataFrame:
    """Weighted PageRank of every linked street."""
    ranks = pagerank(street_edges(raw_crashes), "street_a", "street_b", "weight")
    return ranks.select(F.col("node").alias("street"), "rank")
