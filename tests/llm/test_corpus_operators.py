"""Corpus operators against brute-force versions, round trips and held-out accuracy, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import classifier, exact, language, licences, mixing, packing, passages, private, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, rank int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(n))
    base = [say(rng.randint(1, 120)) for _ in range(40)]
    shared = say(40)
    return [
        *base, *base[:9], *(t.replace(" ", "\n\t", 1) + " " for t in base[:5]), *(say(9) + shared + say(3) for _ in range(6)),
        *(t + " end" for t in base[10:20]), None, None, "", " \n ", "é" * 60, "x" * 5000, "word " * 3000, "Mail me@site.example.org or +1 (212) 555-0100",
    ]


@pytest.fixture(scope="module")
def rows():
    return [(i * 7 % 1009, t, [None, "a", "b", "c"][min(i % 7, 3)], "own", i) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "rank")


def _bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("block_bytes", [16, 1 << 15])
def test_exact_duplicates(docs, rows, block_bytes):
    groups: dict[str, list] = {}
    for i, t, *_ in rows:
        groups.setdefault(_bare(t), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact.exact_duplicates(docs, block_bytes=block_bytes)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()} == want
    assert found.columns == ["doc_id", "text", "source", "rank", "keep_id", "group_size", "kept", "text_sha256"]


def test_repeated_rows_and_null_ids_keep_one(spark):
    found = exact.exact_duplicates(spark.createDataFrame([(None, "a b"), (1, "ab"), (1, "ab"), (1, "ab")], "doc_id long, text string")).collect()
    assert len(found) == 4 and [r.text for r in found if r.kept] == ["a b"]
    found = simhash.near_duplicates(spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b")], "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [2, 2, 2] and sum(r.first_of_component for r in found) == 1


def test_near_duplicates_link_all_close_fingerprints(docs, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    ids, label = sorted(found), {i: i for i in found}
    prints = {i: int(found[i].fingerprint, 16) for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[b] > label[a]:
                    label[b], changed = label[a], True
    assert {i: r.component_id for i, r in found.items()} == label
    assert prints[next(i for i, t, *_ in rows if t is None)] == 0


def test_anchors_find_every_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    close = prints.copy()
    for _ in range(3):
        close ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.r_[prints, close].view(np.int64))], names=["print"])
    at = {}
    for out in simhash._to_anchors(iter([batch])):
        for anchor, value in zip(*(c.to_pylist() for c in out.columns), strict=True):
            at.setdefault(value, set()).add(anchor)
    assert all(at[a] & at[b] for a, b in zip(prints.view(np.int64).tolist(), close.view(np.int64).tolist(), strict=True))
    left, right = simhash._connect(np.unique(np.r_[prints[:5], close[:5]]), 3)
    assert {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())} == {tuple(sorted(p)) for p in zip(prints[:5].tolist(), close[:5].tolist()) if p[0] != p[1]}


def test_quality_measures(docs, rows):
    found = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for i, t, *_ in rows:
        words, seen, repeated = WORD.findall(t or ""), {}, set()
        for at in range(len(words) - 7):
            seen.setdefault(tuple(words[at : at + 8]), []).append(at)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(p + k for p in places for k in range(8))
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), len("".join(words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_mixing_meets_targets(docs, rows):
    sized = docs.withColumn("size", mixing.word_count("text"))
    found = mixing.mix(sized, "size").select("doc.*", "source_size", "target", "copies").collect()
    again = mixing.mix(sized.repartition(5), "size").select("doc.doc_id", "copies").collect()
    assert sorted((r.doc_id, r.copies) for r in found) == sorted((r.doc_id, r.copies) for r in again)
    total = {}
    for r in found:
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.copies <= 2
        total.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.copies * r.size
    largest = max(len(WORD.findall(t or "")) for _, t, *_ in rows)
    assert sum(t for _, t, _ in total.values()) == pytest.approx(1.5 * sum(s for s, _, _ in total.values()))
    assert all(t <= 2 * s + 1e-6 and abs(t - k) <= largest for s, t, k in total.values())


def test_mixing_leaves_out_documents_of_all_ids(spark, monkeypatch):
    docs = spark.range(300).selectExpr("id doc_id", "'a' source", "10L size")
    taken = []
    for parts in (1, 4):
        monkeypatch.setattr(mixing, "rank_parts", lambda rows, parts=parts: parts)
        taken.append({r.doc_id for r in mixing.mix(docs, "size", share=0.5).where("copies = 1").select("doc.doc_id").collect()})
    assert taken[0] == taken[1] and len(taken[0]) == 150
    assert 50 < len([i for i in taken[0] if i >= 150]) < 100


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    found = packing.pack_documents(docs, TOKENIZER).orderBy("doc_id", "start").collect()
    places, ends = {}, Counter()
    for r in found:
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()} and sorted(places) == list(range(len(places)))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


@pytest.mark.parametrize("total", [1 << 30, 1 << 34, 1 << 38, 1 << 42])
def test_passages_are_compared_a_bounded_amount_at_a_time(total):
    bits, lower = passages._mark_bits(total)
    of_part = total >> (bits - lower)
    assert of_part <= 1 << 26 and of_part >> passages._slice_bits(total, bits, lower) <= 1 << 20


@pytest.mark.parametrize(("least_bytes", "compared_bytes"), [(0, 1 << 20), (1 << 34, 1 << 20), (1 << 42, 1 << 20), (0, 100)])
def test_repeated_passages(docs, rows, monkeypatch, least_bytes, compared_bytes):
    monkeypatch.setattr(passages, "_COMPARED_BYTES", compared_bytes)
    # Marks are laid out as for a corpus of at least so many bytes.
    layout = passages._mark_bits
    monkeypatch.setattr(passages, "_mark_bits", lambda total: layout(max(total, least_bytes)))
    first: dict[bytes, int] = {}
    for i, t, *_ in rows:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            first[b[p : p + 50]] = min(i, first.get(b[p : p + 50], i))
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, t, *_ in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        r = found[i]
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))


def test_personal_data_patterns():
    texts = ["a@b.cd_e@f.g x", "1.2.3.4.5 300.1.1.1", "4111 1111 1111 1111.", "+1 (212) 555-0100, +12", "@@a@b a@b.c@d.e", "9" * 50_000]
    found = [[(private.KINDS[k], t[a:b]) for k, a, b in private.pattern_spans(t)] for t in texts]
    assert found == [
        [("email", "a@b.cd"), ("email", "_e@f.g")], [("ip", "1.2.3.4")], [("card", "4111 1111 1111 1111")], [("phone", "+1 (212) 555-0100")], [("email", "a@b.c")], [],
    ]


def test_malformed_spans_of_the_tagger_are_dropped():
    shown = [(1, "1..2.3"), (1, "1.2.3"), (1, "10.0.0.1"), (3, "212 555-0100"), (3, "(212) 555-0100"), (2, ""), (0, "a@b"), (0, "ä@b.example")]
    assert [private._looks_right(*x) for x in shown] == [False, False, True, True, True, False, False, True]


def test_tagger_finds_most_of_what_it_learned(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    tagger = private.train_tagger(docs)
    texts = [r.text for r in docs.where("text rlike '[0-9@]' and crc32(string(doc_id)) % 5 = 0").collect()]
    known, tagged = (set((i, s) for i, own in enumerate(x) for s in own) for x in (map(private.pattern_spans, texts), private.tagged_spans(texts, tagger)))
    assert len(known & tagged) >= 0.6 * len(known)
    found = private.personal_data(docs, tagger).collect()
    assert all(set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(",")) for r in found)


def test_tagger_finds_held_out_phone_numbers_without_plus_sign(spark, medium_dir):
    # The phone numbers are made up for the test.
    rng, texts = random.Random(1), []
    for r in spark.read.parquet(f"{medium_dir}/documents.parquet").where("length(text) between 100 and 2000").orderBy("doc_id").limit(400).collect():
        at = r.text.index(" ", 20) + 1 if " " in r.text[20:] else 0
        texts.append((r.text[:at], f"1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}", " " + r.text[at:]))
    known = [(i, f"{a}+{phone}{b}") for i, (a, phone, b) in enumerate(texts[100:])]
    tagger = private.train_tagger(spark.createDataFrame(known, "doc_id long, text string"))
    found = private.tagged_spans(["".join(t) for t in texts[:100]], tagger)
    assert sum((3, len(a), len(a + phone)) in own for (a, phone, _), own in zip(texts, found)) >= 60


def test_licences(spark):
    known = licences.SENTENCES
    texts = [None, "", f"{known['apache-file']}; {known['apache-use']}. {known['apache-copy']}\nx", f"Hi\nRELEASED under the mit license.\n{known['cc-by-nc']}.", "no licence"]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "licences int, text string"))
    assert [r.licences for r in found.collect()] == [[], [], ["Apache-2.0"], ["MIT", "CC-BY-NC-4.0"], []]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


GNU_NOTICE = """    This {0} is free software{3} you can redistribute it and/or modify
    it under the terms of the GNU {1} Public License as published by
    the Free Software Foundation{4} either version {2} of the License, or
    (at your option) any later version.

    This {0} is distributed in the hope that it will be useful,
"""
BSD = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
#: Licence texts and notices with their published line breaks.
PUBLISHED = [
    ("MIT", """MIT License

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""),
    ("ISC", """Copyright (c) 2020 The Authors
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    ("BSD-3-Clause", BSD + """
    * Neither the name of Example Works Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""),
    ("Apache-2.0", """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""),
    ("GPL-3.0-or-later", GNU_NOTICE.format("program", "General", "3", ":", ",")),
    ("GPL-2.0-or-later", GNU_NOTICE.format("program", "General", "2", ";", ";")),
    ("LGPL-3.0-or-later", GNU_NOTICE.format("library", "Lesser General", "3", ":", ",")),
    ("LGPL-2.1-or-later", GNU_NOTICE.format("library", "Lesser General", "2.1", ";", ";")),
    ("LGPL-2.0-or-later", GNU_NOTICE.format("library", "Library General", "2", ";", ";")),
    ("AGPL-3.0-or-later", GNU_NOTICE.format("program", "Affero General", "3", ":", ",")),
    ("GPL-2.0-only", """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
"""),
    ("LGPL-3.0-only", "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.
"""),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
]


def test_published_licence_texts(spark):
    texts = [t for _, t in PUBLISHED] + [t.replace("\n", "\r\n") for _, t in PUBLISHED]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [r.licences for r in found] == [[name] for name, _ in PUBLISHED] * 2


def test_each_licence_rule_on_wrapped_sentences(spark):
    rules = [(name, needed) for name, needed in licences.RULES if needed[0] in licences.SENTENCES]
    texts = ["\n\n".join(textwrap.fill(licences.SENTENCES[x] + ".", 40) for x in needed) for _, needed in rules]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [(r.licences, tuple(r.licence_sentences)) for r in found] == [([name], needed) for name, needed in rules]
    inside = licences.scan_licences(spark.createDataFrame([("It is not released under the MIT License.",)], "text string"))
    assert inside.first().licences == []


def test_language_and_quality_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language.learn_languages(docs, pieces)
    found = language.identify_language(docs, model).where(language.held_out("doc_id"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify_language(spark.createDataFrame([(None,), ("12 34!",)], "text string"), model)
    assert [tuple(r)[1:] for r in odd.collect()] == [("und", 0.0)] * 2
    scored = classifier.score_quality(docs, classifier.train_classifier(docs, labels)).join(labels, "doc_id").where(language.held_out("doc_id"))
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_segmentations_are_summed():
    lattice = language.Lattice(["aab"], language.PieceTree(["a", "b", "aa", "aab"]))
    chance = np.array([[0.1], [0.2], [0.3], [0.05], [0.01]])
    assert lattice.forward(chance)[0, 3, 0] == pytest.approx(0.2 * 0.2 * 0.3 + 0.05 * 0.3 + 0.01)


@pytest.mark.parametrize("name", ["exact", "near", "quality", "mix", "pack", "passages", "licences"])
def test_empty_table(spark, name):
    none = spark.createDataFrame([], SCHEMA)
    run = {
        "exact": exact.exact_duplicates, "near": simhash.near_duplicates, "quality": quality.quality_rules, "passages": passages.remove_repeated_passages,
        "mix": lambda d: mixing.mix(d.withColumn("size", mixing.word_count("text")), "size"), "pack": lambda d: packing.pack_documents(d, TOKENIZER), "licences": licences.scan_licences,
    }
    assert run[name](none).count() == 0


def test_names_and_identifier_lines_of_licences(spark):
    """Titles, notices and identifier lines count; sentences about a licence don't."""
    stated = [(spdx, text) for spdx, names in licences.NAMES.items() for text in (
        f"x\n{names[0]}\n\nmore", f"Licensed under the {names[-1]}.", f"This project is released under the terms of the {names[0]}", f"// SPDX-License-Identifier: {spdx}",
    )]
    holder = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n{0}" + licences.SENTENCES["bsd-name"]
    long_name = "the " + "very " * 3000 + "long\nnamed company"
    stated += [("BSD-3-Clause", holder.format("").replace("the copyright holder", long_name)), ("BSL-1.0", licences.SENTENCES["boost-grant"] + ":"), ("Zlib", licences.SENTENCES["zlib-grant"] + ":")]
    mentions = [f"We compared the {n[0]} with others." for n in licences.NAMES.values()] + ["neither the name of " * 20_000]
    rows = stated + [(None, text) for text in mentions]
    found = licences.scan_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "id int, text string")).orderBy("id").collect()
    assert len(licences.NAMES) >= 60
    assert [(r.licences, r.text[:80]) for r in found] == [([name] if name else [], t[:80]) for name, t in rows]


def test_words_of_any_length_sum_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "ba", "aba", "▁a", "c"]
    model = language.learn(["ab aba c", "ba bab b"], ["x", "y"], pieces)
    chance = {p: model.chance[i + 1] for i, p in enumerate(pieces)}
    rng = random.Random(1)
    for size in (3, 39, 40, 41, 90):
        word = "".join(rng.choice("abcd") for _ in range(size))
        spelled = "▁" + word
        reached = [np.ones(2)] + [np.zeros(2) for _ in spelled]
        for end in range(1, len(spelled) + 1):
            for start in range(max(0, end - 3), end):
                piece = spelled[start:end]
                if piece in chance or end - start == 1:
                    reached[end] = reached[end] + reached[start] * chance.get(piece, model.chance[0])
        assert np.allclose(model.word_scores([word.encode()])[0], np.log(reached[-1]), rtol=1e-9)
    assert np.isfinite(model.word_scores([b"abc" * 20_000])).all()


def test_tagged_spans_beside_many_matches():
    rng = random.Random(6)
    span = lambda: (rng.randrange(4), a := rng.randrange(300), a + rng.randint(1, 9))
    for _ in range(200):
        own, found = [span() for _ in range(rng.randint(0, 12))], [span() for _ in range(12)]
        assert private._apart(found, own) == [s for s in found if all(s[2] <= a or b <= s[1] for _, a, b in own)]


def test_targets_that_are_missed_raise(docs, monkeypatch):
    monkeypatch.setattr(mixing, "_MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="not at their targets"):
        mixing.mix(docs.withColumn("size", mixing.word_count("text")), "size")


def test_no_documents_to_scan_or_score(spark):
    none = spark.createDataFrame([], SCHEMA + ", n_email int, lang string, score int, predicted string")
    assert private.personal_data(none, private.train_tagger(none)).count() == 0
    assert language.identify_language(none, language.learn_languages(none, ["a"])).count() == 0
    own = spark.createDataFrame([(1, "write to me@site.example.org", "mine", "x")], "doc_id long, text string, n_email string, spans string")
    assert private.personal_data(own, private.Tagger()).first().n_email == 1
