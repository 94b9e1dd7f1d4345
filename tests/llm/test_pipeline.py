"""Stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_users_columns(spark):
    """Columns named like those that a stage computes come through unchanged."""
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))
    texts = [say(60 + i) for i in range(30)]
    rows = [(i, t, "en", rng.choice("ab"), len(t or ""), f"mine {i}", -i, f"group {i}") for i, t in enumerate([*texts, *texts[:10], "too short", None])]
    schema = "doc_id long, text string, lang string, source string, n_chars int, kept string, score int, group_size string"
    docs = spark.createDataFrame(rows, schema)
    own = {r[0]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        found = [tuple(r) for r in docs.collect()]
        assert docs.columns == list(spark.createDataFrame([], schema).columns), name
        assert found and all(own[r[0]] == r for r in found), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
