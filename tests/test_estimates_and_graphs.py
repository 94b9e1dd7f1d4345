"""Approximate answers, samples, graph jobs and learned models against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.functions.text import normalized_or_null
from crashlens.operators import graph
from crashlens.plans import approximate, jobs, network
from crashlens.sources.raw import CrashData


def test_distinct_estimates_within_five_percent(spark, medium_dir):
    crashes = CrashData(spark, medium_dir).crashes()
    exact = {
        (r["year"], r["month"]): r["d"]
        for r in crashes.groupBy("year", F.month("crash_date").alias("month")).agg(F.count_distinct("collision_id").alias("d")).collect()
    }
    for r in jobs.approx_distinct_collisions_by_month(spark, medium_dir).collect():
        assert abs(r["collisions_est"] - exact[(r["year"], r["month"])]) <= 0.05 * exact[(r["year"], r["month"])]


def test_age_quantiles_within_rank_bounds(spark, medium_dir):
    persons = CrashData(spark, medium_dir).persons().where(F.col("age").between(0, 110))
    ages = defaultdict(list)
    for r in persons.select("person_type", "age").collect():
        ages[r["person_type"]].append(r["age"])
    for r in jobs.approx_age_quantiles(spark, medium_dir).collect():
        values = np.array(ages[r["person_type"]])
        assert r["persons"] == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = r[col]
            assert (values < v).sum() <= (q + 0.01) * len(values)
            assert (values <= v).sum() >= (q - 0.01) * len(values)


def test_top_streets_bounds(spark, medium_dir):
    crashes = CrashData(spark, medium_dir).crashes()
    streets = Counter(r[0] for r in crashes.select(normalized_or_null("on_street_name")).collect() if r[0] is not None)
    n = sum(streets.values())
    got = {r["street"]: r["est_crashes"] for r in jobs.approx_top_streets(spark, medium_dir).collect()}
    for street, true in streets.items():
        if true >= 0.012 * n:
            assert street in got
        if true < 0.008 * n:
            assert street not in got
    for street, est in got.items():
        assert abs(est - streets[street]) <= 0.002 * n


def test_sample_is_bounded_and_repeatable(spark, medium_dir):
    first = jobs.sample_crashes_by_borough(spark, medium_dir, fraction=0.05, seed=3)
    again = jobs.sample_crashes_by_borough(spark, medium_dir, fraction=0.05, seed=3)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    sizes = dict(first.groupBy("borough").count().collect())
    totals = dict(CrashData(spark, medium_dir).crashes().where(F.col("borough").isNotNull()).groupBy("borough").count().collect())
    for borough, n in totals.items():
        bound = max(5, 4 * math.sqrt(n * 0.05 * 0.95))
        assert abs(sizes.get(borough, 0) - n * 0.05) <= bound


def brute_force_edges(spark, data_dir):
    return {(r["street_a"], r["street_b"]): r["weight"] for r in network.street_edges(CrashData(spark, data_dir).raw_crashes).collect()}


def test_components_match_union_find(spark, small_dir):
    edges = brute_force_edges(spark, small_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {node: (min(group), len(group)) for group in members.values() for node in group}
    got = {r["street"]: (r["component"], r["size"]) for r in jobs.street_graph_components(spark, small_dir).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = brute_force_edges(spark, small_dir)
    nodes = sorted({x for pair in edges for x in pair})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in edges.items():
        w[index[a], index[b]] += weight
        w[index[b], index[a]] += weight
    transition = w / w.sum(axis=1, keepdims=True)
    rank = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        rank = 0.15 / len(nodes) + 0.85 * rank @ transition
    got = {r["street"]: r["rank"] for r in jobs.intersection_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert got[n] == pytest.approx(rank[index[n]], rel=1e-6, abs=1e-12)


def auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = np.asarray(scores)[order]
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    labels = np.asarray(labels)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def area_under_roc(rows) -> tuple[float, int, int]:
    scores = [r["probability"] for r in rows]
    labels = [int(r["label"]) for r in rows]
    positives = sum(labels)
    return auc(scores, labels), positives, len(labels) - positives


def test_crash_injury_model_quality(spark, medium_dir):
    from crashlens.plans import learning

    crashes = CrashData(spark, medium_dir).crashes()
    output = jobs.injury_risk_classifier(spark, medium_dir)
    assert output.columns == ["collision_id", "year", "probability"]
    assert output.count() == crashes.where(F.col("injured").isNotNull() & F.col("year").between(2022, 2023)).count()
    rows = learning.scored_crashes(crashes).select("probability", "label").collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    area, pos, neg = area_under_roc(rows)
    if pos >= 200 and neg >= 200:
        assert area >= 0.64


def test_person_injury_model_quality(spark, medium_dir):
    from crashlens.plans import learning

    persons = CrashData(spark, medium_dir).persons()
    output = jobs.person_injury_classifier(spark, medium_dir)
    assert output.columns == ["unique_id", "year", "probability"]
    assert output.count() == persons.where(F.col("year").between(2022, 2023)).count()
    rows = learning.scored_persons(persons).select("probability", "label").collect()
    area, pos, neg = area_under_roc(rows)
    if pos >= 200 and neg >= 200:
        assert area >= 0.66


def test_forecast_beats_seasonal_naive(spark, medium_dir):
    data = CrashData(spark, medium_dir)
    forecast = {(r["borough"], r["month"]): r["forecast"] for r in jobs.crash_count_forecast(spark, medium_dir).collect()}
    assert all(v >= 0 for v in forecast.values())
    counts = {
        (r["borough"], r["year"], r["month"]): r["n"]
        for r in data.crashes().where(F.col("borough").isNotNull())
        .groupBy("borough", "year", F.month("crash_date").alias("month")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    boroughs_2021 = {b for (b, y, _) in counts if y == 2021}
    assert set(forecast) == {(b, m) for b in boroughs_2021 for m in range(1, 13)}
    model_err, naive_err = [], []
    for (borough, month), value in forecast.items():
        actual = counts.get((borough, 2022, month), 0)
        if actual:
            model_err.append(abs(value - actual) / actual)
            naive_err.append(abs(counts.get((borough, 2021, month), 0) - actual) / actual)
    assert np.mean(model_err) <= 1.1 * np.mean(naive_err)


def test_kmeans_clusters_cover_all_located_crashes(spark, medium_dir):
    result = jobs.crash_hotspot_kmeans(spark, medium_dir).collect()
    located = CrashData(spark, medium_dir).crashes().where(
        F.col("latitude").between(40.45, 41.0) & F.col("longitude").between(-74.3, -73.65)
    ).count()
    assert sum(r["crashes"] for r in result) == located
    assert all(40.45 <= r["centre_latitude"] <= 41.0 for r in result)


def test_equal_rows_are_sampled_one_by_one(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("collision_id"), F.lit("2016").alias("crash_date"), F.lit("BRONX").alias("borough"), F.lit(0).alias("injured"), F.lit(0).alias("killed"))
    first = approximate.sample_crashes_by_borough(rows, 0.1, seed=3).count()
    assert 1800 < first < 2200 and first == approximate.sample_crashes_by_borough(rows.repartition(5), 0.1, seed=3).count()


def test_ranks_agree_whether_broadcast_or_not(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 3), ("b", "c", 1), ("c", "d", 2), ("a", "c", 5)], "src string, dst string, weight bigint")
    ranks = []
    for most in (graph.BROADCAST_NODES, 0):
        monkeypatch.setattr(graph, "BROADCAST_NODES", most)
        ranks.append({r["node"]: r["rank"] for r in graph.pagerank(edges).collect()})
    assert ranks[0] == pytest.approx(ranks[1], rel=1e-9) and sum(ranks[0].values()) == pytest.approx(1)
