"""Which tokens of two tokenizers cover the same bytes of a text.

One tokenizer (A) works on bytes, the other (B) on sentence pieces.  The tokens
of all texts in a batch are merged in lockstep: a state vector holds one A and one
B pointer for each text, every step links the tokens that the pointers name, moves
the one that ends first (both where they end together, which is a cut), and drops
finished texts from the vector.  Long texts enter it in stretches of whole words.

How many documents hold a pair of linked tokens is counted over the whole corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.common import by_document, stored, text_bytes

#: Pairs of token ids whose counts go to the tasks at once; further ones follow in further passes.
PAIRS_AT_ONCE = 3_000_000
#: Pairs that a task counts before it hands them on.
COUNTED_AT_ONCE = 4_000_000

_LANE_WORDS = 256
_REMEMBERED = 400_000
_ID_BITS = 20  # a pair of linked ids is the A id in the bits above, the B id below
_workers: dict[tuple, TwoTokenizers] = {}

#: How byte-level vocabularies cut a text before they merge bytes.
_BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PLAIN = np.isin(np.arange(256), np.arange(0x21, 0x7F))


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


class TwoTokenizers:
    """Token ids of words under both tokenizers.

    Neither joins text across a space that follows a letter or a mark, so texts are
    cut there, and each distinct word is tokenized once.
    """

    def __init__(self, byte_definition: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.b = SentencePieceProcessor(model_proto=piece_model)
        model, letters = json.loads(byte_definition)["model"], _bytes_of_characters()
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte vocabulary's ids don't follow its merges")
        # Ids in the order of merges serve as ranks.  Tokens of other characters are special ones, which texts don't have.
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token) and "<|" not in token}
        self.a = tiktoken.Encoding("bytes", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        a_tokens = {i: token for token, i in ranks.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece model joins words across spaces")
        b_tokens = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = ([a_tokens.get(i, b"") for i in range(max(a_tokens) + 1)], b_tokens)
        self.sizes = tuple(np.array([len(t) for t in tokens]) for tokens in self.tokens)
        self.space = self.b.piece_to_id("▁")
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        # Each id in decimal, followed by each of the marks between ids.
        marks = [f"{i}{mark}" for i in range(max(map(len, self.tokens))) for mark in (",", "|", ";", "")]
        self.marked = pa.array(marks, pa.large_string())

    def _encode(self, texts: list[str]) -> tuple[list, list]:
        a = [self.a.encode_ordinary(t) for t in texts]
        b = [ids or [self.space] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        return a, b

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize words, many at a time in one text, and cut the ids where words end."""
        closed = [w for w in words if _PLAIN[w[-1]] or w[-2:-1] == b"\xc3"]
        others = [[w] for w in words if not (_PLAIN[w[-1]] or w[-2:-1] == b"\xc3")]
        groups = others + [closed[i : i + 500] for i in range(0, len(closed), 500)]
        coded = self._encode([b"".join(group).decode() for group in groups])
        for group, *both in zip(groups, *coded, strict=True):
            ends, whole = np.cumsum([len(w) for w in group]), b"".join(group)
            cut = []
            for ids, sizes, tokens in zip(both, self.sizes, self.tokens, strict=True):
                if b"".join([tokens[i] for i in ids]) == whole:
                    ids = np.array(ids, np.uint32)
                    bounds = [0, *(4 * np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")).tolist()]
                    data = ids.tobytes()
                    cut.append([data[x:y] for x, y in zip(bounds, bounds[1:])])
            if len(cut) == 2:
                self.known.update(zip(group, zip(*cut), strict=True))
            elif len(group) == 1:
                self.known[group[0]] = (b"", b"")
            else:
                for word in group:
                    self._learn([word])

    def ids(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids of each word, as 32-bit integers; none where their bytes aren't the word's."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        self._learn([w for w in words if w not in self.known])
        return [self.known[w] for w in words]


def _tokenizers(byte_definition: str, piece_model: bytes) -> TwoTokenizers:
    """The worker's tokenizers, kept from task to task."""
    key = (hash(byte_definition), hash(piece_model))
    if key not in _workers:
        _workers[key] = TwoTokenizers(byte_definition, piece_model)
    return _workers[key]


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text after a space, cut before every space that follows a letter or mark; and where each text's words start.

    An empty text has no words.  After some letters beyond Latin there is no cut, which only makes words longer.
    """
    data, starts = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, "")))
    begins = data == 0x20
    if len(data):
        closed = _PLAIN[data]
        closed[1:] |= (data[1:] >= 0x80) & (data[:-1] == 0xC3)
        begins[1:] &= closed[:-1]
        begins[starts[:-1][np.diff(starts) > 0]] = True
    at = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)])
    return words, np.searchsorted(at, starts)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of many stretches in lockstep.

    ``a_ends`` and ``b_ends`` say at which byte each token ends; stretch i has the
    tokens from bound i to bound i + 1 of each side.  Returns the A and B token of
    every link, and whether both end there.
    """
    a, b, last = a_bounds[:-1].copy(), b_bounds[:-1].copy(), a_bounds[1:]
    alive = a < last
    a, b, last = a[alive], b[alive], last[alive]
    links = [(a[:0], b[:0], a[:0] == 0)]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        alive = a < last
        if not alive.all():
            a, b, last = a[alive], b[alive], last[alive]
    return tuple(np.concatenate(x) for x in zip(*links))


def _flat(words: np.ndarray, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and where each word's ids start (and the last one's end)."""
    sizes = np.array([len(x) // 4 for x in ids], np.int64)
    begins, size = np.cumsum(sizes) - sizes, sizes[words]
    starts = np.append(0, np.cumsum(size))
    data = np.frombuffer(b"".join(ids), np.uint32).astype(np.int64)
    return data[np.repeat(begins[words] - starts[:-1], size) + np.arange(starts[-1])], starts


def _groups(tools: TwoTokenizers, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's groups, written ``a1,a2|b1;a3|b2,b3``; ``ends`` has the tokens of both sides up to each text's end."""
    a_last, b_last = np.flatnonzero(a_cut), np.flatnonzero(b_cut)
    before = np.append(0, b_last + 1)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before[np.cumsum(a_cut) - a_cut]] = 4 * a + a_cut
    order[np.arange(len(b)) + a_last[np.cumsum(b_cut) - b_cut] + 1] = 4 * b + 2 * b_cut
    order[ends[ends > 0] - 1] |= 3  # nothing follows a text's last id
    written = tools.marked.take(pa.array(order))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[: len(order) + 1]
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets[np.append(0, ends)]), written.buffers()[2]]).cast(pa.string())


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers find in whole texts.

    Both tokenize the text after a space.  Returns the rows of ``docs`` in a struct
    ``doc``, with the numbers of tokens (``n_a``, ``n_b``), of groups between cuts
    and of links, the ``groups`` with their ids as ``a1,a2|b1;a3|b2,b3``, and the
    distinct ``pairs`` of linked ids (64-bit integers, the A id above the lowest 20
    bits) with how many ``times`` each occurs (32-bit integers).  Null and empty texts
    have no tokens, nor has a text that a tokenizer doesn't give back byte for byte.
    Repeated rows get equal values, and an empty table gives an empty one.
    """
    definition, model = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()

    def align(texts: pa.Array) -> tuple:
        tools = _tokenizers(definition, model)
        found, first = spaced_words(texts)
        coded = found.dictionary_encode()
        ids = tools.ids(coded.dictionary.to_pylist())
        word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # Texts with a word that isn't given back lose all their words.
        bad = np.append(0, np.cumsum(np.array([not x for x, _ in ids], bool)[word]))[first]
        whole = np.repeat(np.diff(bad) == 0, np.diff(first))
        word, first = word[whole], np.append(0, np.cumsum(whole))[first]

        a, a_starts = _flat(word, [x for x, _ in ids])
        b, b_starts = _flat(word, [x for _, x in ids])
        a_ends, b_ends = np.cumsum(tools.sizes[0][a]), np.cumsum(tools.sizes[1][b])
        lanes = np.unique(np.concatenate([first, np.arange(0, len(word), _LANE_WORDS)]))
        left, right, cut = merge(a_ends, b_ends, a_starts[lanes], b_starts[lanes])
        a_cut, b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_cut[left[cut]] = b_cut[right[cut]] = True

        a_first, b_first = a_starts[first], b_starts[first]
        owner = np.repeat(np.arange(len(texts)), np.diff(a_first))[left]
        pairs, times = np.unique(owner << 2 * _ID_BITS | a[left] << _ID_BITS | b[right], return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * _ID_BITS).tolist()
        pairs, times = (pairs & ((1 << 2 * _ID_BITS) - 1)).tobytes(), times.astype(np.uint32).tobytes()
        groups = _groups(tools, a, b, a_cut, b_cut, a_first[1:] + b_first[1:])
        return (
            np.diff(a_first), np.diff(b_first), np.diff(np.append(0, np.cumsum(a_cut))[a_first]), np.bincount(owner, minlength=len(texts)),
            groups, [pairs[8 * x : 8 * y] for x, y in zip(bounds, bounds[1:])], [times[4 * x : 4 * y] for x, y in zip(bounds, bounds[1:])],
        )

    fields = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary"
    return by_document(docs, text, align, fields, slice_bytes=1 << 22)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def counted() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
        both, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        return both, np.bincount(place, np.concatenate([docs, n]), len(both)).astype(np.int64)

    for batch in batches:
        waiting.append(np.frombuffer(text_bytes(batch.column(0))[0], np.int64))
        if sum(map(len, waiting)) > COUNTED_AT_ONCE:
            pairs, docs = counted()
            waiting = []
            if len(pairs) > COUNTED_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])
                pairs, docs = pairs[:0], docs[:0]
    pairs, docs = counted()
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to each document how common its links are in all of ``aligned``, a stored table with ``pairs`` and ``times``.

    A pair's count is the number of documents that hold it linked.  ``n_best`` has
    the links whose pair is the most common of its A id, ties included, and
    ``count_sum`` the sum of counts over all links.  Counts go to the tasks by ranges
    of A ids, in as many passes as their number needs.
    """
    counts = aligned.select("pairs").mapInArrow(_count_pairs, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = stored(counts, "pair-counts")
    # One row for each A id: the vocabulary bounds their number.
    sizes = sorted((r[0], r[1]) for r in counts.groupBy(F.shiftright("pair", _ID_BITS)).count().collect())
    bounds, held = [0], 0
    for a_id, number in sizes:
        if held + number > PAIRS_AT_ONCE:
            bounds.append(a_id)
            held = 0
        held += number
    bounds.append(sizes[-1][0] + 1 if sizes else 1)

    own = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = aligned.withColumn("n_best", F.lit(0).cast("bigint")).withColumn("count_sum", F.lit(0).cast("bigint"))
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = counts.where(F.col("pair").between(low << _ID_BITS, (high << _ID_BITS) - 1)).toArrow().sort_by("pair")
        rows = _add_counts(rows, part.column("pair").to_numpy(), part.column("docs").to_numpy())
        if number < len(bounds) - 2:
            rows = stored(rows, "counted-links")
    return rows.select(*own, "n_best", "count_sum")


def _add_counts(rows: DataFrame, pairs: np.ndarray, docs: np.ndarray) -> DataFrame:
    a_ids = pairs >> _ID_BITS
    heads = np.flatnonzero(np.diff(a_ids, prepend=-1))
    highest = np.maximum.reduceat(docs, heads) if len(docs) else docs
    best = docs == np.repeat(highest, np.diff(np.append(heads, len(docs))))
    # The last entry stands for pairs of other parts.
    pairs, docs, best = np.append(pairs, np.iinfo(np.int64).max), np.append(docs, 0), np.append(best, False)
    places = [rows.columns.index(c) for c in ("pairs", "times", "n_best", "count_sum")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times, n_best, count_sum = (batch.column(i) for i in places)
            data, starts = text_bytes(held)
            keys, number = np.frombuffer(data, np.int64), np.frombuffer(text_bytes(times)[0], np.uint32).astype(np.int64)
            at = np.searchsorted(pairs, keys)
            at[pairs[at] != keys] = len(pairs) - 1
            columns = batch.columns
            for place, old, values in ((places[2], n_best, best[at] * number), (places[3], count_sum, docs[at] * number)):
                sums = np.append(0, np.cumsum(values))[starts // 8]
                columns[place] = pc.add(old, pa.array(np.diff(sums)))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return rows.mapInArrow(add, T.StructType(rows.schema.fields))
