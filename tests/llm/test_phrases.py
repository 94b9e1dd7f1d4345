"""Phrases against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crashlens.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, least: int, longest: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in often.items():
            if not any(len(q) > len(p) and c >= a and inside(p, q) for q, c in often.items()):
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def _rows() -> list[tuple]:
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice(["a", "b", "C", "é", "x y z", "New York City", "à"]) + rng.choice([" ", "  ", "\t", " ", ", ", ".\n", "\x0b"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und"]), say(rng.randint(0, 60))) for _ in range(150)]
    return [*rows, *rows[:20], ("en", None), (None, ""), ("en", " \n"), ("en", "word"), ("en", "again " * 3000), ("fr", "a b c d e f")]


@pytest.mark.parametrize(("least", "longest", "top"), [(4, 5, 2000), (1, 3, 7), (30, 2, 50)])
def test_collocations(spark, least, longest, top):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.collocations(docs, least=least, longest=longest, top=top)
    assert sorted(map(tuple, found.collect())) == _expected(rows, least, longest, top)


def test_small_bit_table_changes_nothing(spark):
    docs = spark.createDataFrame(_rows(), "lang string, text string")
    large, small = (sorted(map(tuple, phrases.frequent_phrases(docs, least=3, table_bits=bits)[0].collect())) for bits in (26, 7))
    assert large == small


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_index_counts_every_phrase():
    rng = np.random.default_rng(2)
    for _ in range(60):
        ids, depth = rng.integers(0, 4, rng.integers(0, 40)), int(rng.integers(1, 6))
        index = phrases.PhraseIndex(ids, depth)
        found = {tuple(index.ids[a : a + k].tolist()): int(n) for k, at, sizes in index.phrases(1, depth) for a, n in zip(at, sizes, strict=True)}
        every = Counter(tuple(ids[i : i + k].tolist()) for k in range(1, depth + 1) for i in range(len(ids) - k + 1))
        assert found == {p: n for p, n in every.items() if 0 not in p}
