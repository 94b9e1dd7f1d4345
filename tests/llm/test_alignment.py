"""Linked tokens of two tokenizers against plain interval comparison, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from crashlens.llm import alignment

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    parts = [" ", "  ", "a", "é", "\n", "\t", "5", ".", "'s", "日本", " ", " ", "B", "à", "ß", "😀", "\x85", "word", "▁", "tokenization"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(250)]
    plain = ["The quick brown foxes jumped, unbelievably, over 1234 lazy dogs.", "x" * 3000, "many words " * 2000, "<|endoftext|> and <0x41> <s>"]
    return [None, "", " ", "  ", "a ", *plain, *plain[:2], *mixed]


def _expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a_tool, b_tool = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_tool.encode_special_tokens = True
    letters = alignment._bytes_of_characters()

    def spans(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return [(start, end, i) for start, end, (i, _) in zip([0, *ends], ends, tokens)]

    rows = []
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(letters[c] for c in a_tool.id_to_token(i))) for i in a_tool.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(i, b_tool.id_to_piece(i)) for i in b_tool.encode(text)]
            b = [(i, bytes([int(p[1:-1], 16)]) if b_tool.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
            if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
                a = b = []
        a, b = spans(a), spans(b)
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        ids = lambda side, low, high: ",".join(str(i) for _, e, i in side if low < e <= high)
        groups = ";".join(f"{ids(a, low, high)}|{ids(b, low, high)}" for low, high in zip([0, *cuts], cuts)) if len(a) < 500 else None
        by_end = sorted(b)
        links, at = [], 0
        for start, end, i in a:
            while at < len(by_end) and by_end[at][1] <= start:
                at += 1
            k = at
            while k < len(by_end) and by_end[k][0] < end:
                links.append((i, by_end[k][2]))
                k += 1
        rows.append((len(a), len(b), len(cuts), links, groups))
    docs = Counter(pair for row in rows for pair in set(row[3]))
    best = {}
    for (i, _), n in docs.items():
        best[i] = max(best.get(i, 0), n)
    return [(na, nb, ng, len(k), sum(docs[p] == best[p[0]] for p in k), sum(docs[p] for p in k), groups) for na, nb, ng, k, groups in rows]


@pytest.mark.parametrize("pairs_at_once", [3_000_000, 200])
def test_links_and_groups(spark, texts, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    docs = spark.createDataFrame([(n, t, "own", 7) for n, t in enumerate(texts)], "doc_id int, text string, groups string, n_a int").repartition(3)
    aligned = alignment.stored(alignment.align_tokens(docs, BYTES, PIECES), "aligned-test")
    found = {r.doc.doc_id: r for r in alignment.count_links(aligned).collect()}
    assert len(found) == len(texts) and found[0].doc.groups == "own"
    for n, want in enumerate(_expected(texts)):
        r = found[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == want[:6], texts[n]
        assert want[6] is None or r.groups == want[6]


def test_no_documents(spark):
    aligned = alignment.stored(alignment.align_tokens(spark.createDataFrame([], "text string"), BYTES, PIECES), "aligned-test")
    assert alignment.count_links(aligned).count() == 0


def test_words_are_tokenized_as_in_whole_texts(texts):
    from tokenizers import Tokenizer

    tools = alignment.TwoTokenizers(Path(BYTES).read_text(encoding="utf-8"), Path(PIECES).read_bytes())
    whole = Tokenizer.from_file(BYTES)
    whole.encode_special_tokens = True
    for text in filter(None, texts):
        ids = tools.ids(list(dict.fromkeys(alignment.spaced_words(pa.array([text]))[0].to_pylist())))
        known = [tools.known[w] for w in alignment.spaced_words(pa.array([text]))[0].to_pylist()]
        if all(a for a, _ in ids):
            assert np.frombuffer(b"".join(a for a, _ in known), np.uint32).tolist() == whole.encode(" " + text, add_special_tokens=False).ids
            assert np.frombuffer(b"".join(b for _, b in known), np.uint32).tolist() == tools.b.encode(text)
