"""Near duplicates by SimHash fingerprints, found through covering-code anchors.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their halves.  The anchors of a half are the code words of the
perfect Hamming code on 31 of its bits: every value is at most one bit from one
of them (the covering radius).  A fingerprint is copied to all anchors within
covering radius plus one bit, which are 16 at most.  Close fingerprints
therefore meet at an anchor, where all 64 bits are compared.

Only distinct fingerprints are copied, so exact copies cost nothing here, and
the comparison reports links that connect a cluster, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import by_document, shared_folder, stored, unpacked
from crashlens.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Shingles whose bits are counted at a time.
_VOTES = 1 << 14
#: Fingerprints at one anchor that are compared directly; more are first split by equal 16-bit quarters.
_DIRECT = 1 << 12


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit b is set if over half of the shingles' XXH64 (seed 42) have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(0, len(words) - shingle_words)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, last + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTES):
        part = hashes[at : at + _VOTES]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _flips() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the flips of up to two of bits 1..31 that lead to a code word; unused places repeat the first."""
    flips = np.zeros((32, 16), np.uint64)
    for syndrome in range(1, 32):
        pairs = [(1 << i) | (1 << (i ^ syndrome)) for i in range(1, 32) if i < i ^ syndrome]
        flips[syndrome] = [1 << syndrome, *pairs]
    return flips, np.array([1] + [16] * 31)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each fingerprint to the anchors near each of its halves."""
    flips, counts = _flips()
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for half in (0, 1):
            value = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFE)
            syndrome = np.zeros(len(value), np.int64)
            for bit in range(1, 32):
                syndrome ^= bit * ((value >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
            anchors = (value[:, None] ^ flips[syndrome]) | np.uint64(half)
            used = np.arange(16) < counts[syndrome][:, None]
            copies = np.broadcast_to(prints[:, None], anchors.shape)
            yield pa.RecordBatch.from_arrays([_signed(anchors[used]), _signed(copies[used])], names=["anchor", "fingerprint"])


def _connect(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links (two arrays) that connect all fingerprints of one anchor that chains of close pairs connect."""
    left, right = [], []
    if len(prints) > _DIRECT:
        groups = []
        for shift in (0, 16, 32, 48):
            quarter = (prints >> np.uint64(shift)) & np.uint64(0xFFFF)
            order = np.argsort(quarter, kind="stable")
            cuts = np.flatnonzero(np.diff(quarter[order])) + 1
            groups += [prints[g] for g in np.split(order, cuts) if len(g) > 1]
    else:
        groups = [prints]
    for rest in groups:
        while len(rest) > 1:
            frontier, rest = rest[:1], rest[1:]
            while len(frontier) and len(rest):
                seed, frontier = frontier[0], frontier[1:]
                near = np.bitwise_count(rest ^ seed) <= max_bits
                if near.any():
                    left.append(np.full(near.sum(), seed))
                    right.append(rest[near])
                    frontier, rest = np.concatenate([frontier, rest[near]]), rest[~near]
    return [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (left, right)]


def _links(max_bits: int):
    """A function over rows sorted by anchor that compares the fingerprints of each anchor."""

    def compare(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1, len(anchors)]
        sizes = np.diff(starts)
        left, right = [], []
        small = np.repeat(sizes <= 8, sizes)
        for gap in range(1, 8):
            close = (anchors[gap:] == anchors[:-gap]) & small[gap:]
            close &= np.bitwise_count(prints[gap:] ^ prints[:-gap]) <= max_bits
            left.append(prints[:-gap][close])
            right.append(prints[gap:][close])
        for g in np.flatnonzero(sizes > 8):
            a, b = _connect(prints[starts[g] : starts[g + 1]], max_bits)
            left.append(a)
            right.append(b)
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([_signed(pairs[:, 0].copy()), _signed(pairs[:, 1].copy())], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_anchors, open_prints = [], []  # of the anchor that the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut or (open_anchors and open_anchors[-1][-1] != anchors[0]):
                yield compare(np.concatenate([*open_anchors, anchors[:cut]]), np.concatenate([*open_prints, prints[:cut]]).view(np.uint64))
                open_anchors, open_prints = [], []
            open_anchors.append(anchors[cut:])
            open_prints.append(prints[cut:])
        if open_anchors:
            yield compare(np.concatenate(open_anchors), np.concatenate(open_prints).view(np.uint64))

    return run


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``max_bits`` (3 or fewer).

    Returns every row of ``docs`` with ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id in the group) and ``first_of_component``,
    true for exactly one row of each group: the first by id.  A text with fewer
    words than a shingle counts as one shingle.  Texts without words, null ones
    included, have fingerprint zero and are linked like any other.  A null id
    sorts last.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover differences of at most 3 bits")

    def prints(texts: pa.Array) -> tuple:
        found = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return (_signed(np.array(found, np.uint64)),)

    rows = by_document(docs, text, prints, "print bigint").withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "simhash-rows")
    own = F.col("doc").getField(doc_id)
    first = F.min(F.struct(own.isNull().alias("no_id"), own.alias("id"), "row")).alias("first")
    distinct = stored(rows.groupBy("print").agg(first), "simhash-prints")

    near = distinct.select("print").mapInArrow(_to_anchors, "anchor bigint, fingerprint bigint")
    near = near.repartition("anchor").sortWithinPartitions("anchor")
    links = stored(near.mapInArrow(_links(max_bits), "src bigint, dst bigint").distinct(), "simhash-links")
    if links.isEmpty():
        clusters = distinct.select("print", "first")
    else:
        shared_folder(docs.sparkSession)
        labels = connected_components(links)
        joined = distinct.join(labels, F.col("print") == F.col("node"), "left").withColumn("cluster", F.coalesce("component", "print"))
        firsts = joined.groupBy(F.col("cluster").alias("of")).agg(F.min("first").alias("first_of_all"))
        clusters = joined.join(firsts, F.col("cluster") == F.col("of")).select("print", F.col("first_of_all").alias("first"))
    found = rows.join(clusters.withColumnRenamed("print", "of_print"), F.col("print") == F.col("of_print"))
    return unpacked(
        found,
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("first_of_component"),
    )
