"""Removing passages that an earlier document already has, to the byte.

A string of 50 bytes is a repeat if it also starts in a document with a smaller
id.  Sorting all suffixes of a corpus would move many times its size, so the
work is split by a mark that equal strings share:

1. Texts are stored in chunks.  The mark of a string is the smallest hash of the
   20-byte strings in it; neighbouring strings mostly have the same mark, and
   such a run is handled as one stretch of text.
2. Chunks exchange only their marks, to learn which ones other texts have too.
   A string whose mark occurs in one document has no repeat.
3. Stretches with common marks meet by mark.  There, strings are sorted by bucket
   refinement: positions start in buckets of equal 8 bytes, and each round sorts
   them by the bucket of the position further on, reusing the last round's
   buckets, until 50 bytes are told apart.  This takes many times the memory of
   the text, so each task sorts a slice of its marks at a time.
4. Each chunk learns the smallest document that has each of its strings, and cuts
   what smaller documents have.

A chunk sends each distinct stretch once, so a passage that a third of all
documents share still arrives only once from each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored, stored_by, text_bytes
from crashlens.llm.quality import grouped

#: Bytes in the shortest passage that is removed.
PASSAGE_BYTES = 50

CHUNK_BYTES = 1 << 22
_HASHED = 20
#: The fewest parts into which marks are dealt.
_LEAST_PARTS = 256
#: Text bytes for each part; more text is dealt into more parts.
_PART_BYTES = 1 << 26
#: Text bytes whose strings are compared at a time; sorting them takes many times their size.
_COMPARED_BYTES = 1 << 20
#: Text bytes for each bucket of chunks, and the most buckets that a table may have.
_BUCKET_BYTES = 1 << 25
_MOST_BUCKETS = 100_000
_LAST = np.iinfo(np.int64).max


def _squeezed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One compressed value for each run of ``values``; texts are most of what is shuffled."""
    return pa.array([zstandard.compress(values[a:b].tobytes(), 6) for a, b in zip(bounds, bounds[1:])], pa.binary())


def _loose(squeezed: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(squeezed.as_buffer()), kind)


def _eights(data: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` positions as one number; zeros follow the data."""
    padded = np.zeros(n + 7, np.uint8)
    padded[: min(len(data), n + 7)] = data[: n + 7]
    return np.ndarray((n,), "<u8", padded, 0, (1,)).copy()


def _mark_bits(total: int) -> tuple[int, int]:
    """Bits of a mark for so many text bytes, and how many lower ones tell the marks of a part apart."""
    parts = max(_LEAST_PARTS, 1 << (total // _PART_BYTES).bit_length())
    # So many marks exist that few texts share one by chance.
    bits = max(32, total.bit_length() + 6)
    # Chunks exchange the lower bits as 32-bit numbers; what is over makes more parts.
    return bits, min(32, bits - parts.bit_length() + 1)


def _slice_bits(total: int, bits: int, lower: int) -> int:
    """Bits that tell apart the slices in which a part's strings are compared; equal strings share a slice."""
    return min(lower, ((total >> (bits - lower)) // _COMPARED_BYTES).bit_length())


def _marks(data: np.ndarray, bits: int) -> np.ndarray:
    """The mark of the string at each position, whether or not it is inside one text."""
    n, shifts = len(data), PASSAGE_BYTES - _HASHED
    q = _eights(data, n + PASSAGE_BYTES)
    h = q[: n + shifts] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(31)
    h += q[8 : n + shifts + 8]
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h += q[12 : n + shifts + 12]
    h *= np.uint64(0x165667B19E3779F9)
    h >>= np.uint64(64 - bits)
    width = 1
    while 2 * width <= shifts + 1:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    rest = shifts + 1 - width
    least = (np.minimum(h[:-rest], h[rest:]) if rest else h)[:n]
    # Smallest hashes are small; an odd factor spreads them evenly again and keeps them apart.
    return (least * np.uint64(0x9E3779B97F4A7C15)) & np.uint64((1 << bits) - 1)


def _stretches(data: np.ndarray, starts: np.ndarray, bits: int, at_once: int = 1 << 18) -> tuple[np.ndarray, ...]:
    """Runs of strings with one mark: mark, document, first position and number of strings."""
    found = []
    whole = np.repeat(np.maximum(starts[1:] - PASSAGE_BYTES, -1), np.diff(starts))  # the last string of the position's text
    for at in range(0, len(data), at_once):
        end = min(len(data), at + at_once)
        marks = _marks(data[at : end + PASSAGE_BYTES], bits)[: end - at]
        inside = np.arange(at, end) <= whole[at:end]
        new = inside.copy()
        new[1:] &= (marks[1:] != marks[:-1]) | ~inside[:-1]
        over = ~inside
        over[1:] = (over[1:] | new[1:]) & inside[:-1]
        over[0] = False
        first = np.flatnonzero(new)
        ends = np.flatnonzero(over)
        if len(ends) < len(first):
            ends = np.append(ends, end - at)
        found.append((marks[first], first + at, ends - first))
    marks, first, number = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    return marks, np.searchsorted(starts, first, side="right") - 1, first, number


def _substrings(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> pa.Array:
    ends = np.cumsum(length)
    places = np.repeat(first - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.r_[0, ends]), pa.py_buffer(data[places])])


def _to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).fill_null("")
        ends, at = text_bytes(texts)[1][1:], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, side="right")))
            data, starts = text_bytes(texts.slice(at, end - at))
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids.slice(at, end - at).to_pylist()], pa.list_(pa.int64())), "starts": pa.array([starts]), "data": _squeezed(data, np.array([0, len(data)])),
            })
            at = end


def _chunk(row: pa.RecordBatch | pa.Table, at: int = 0) -> tuple[np.ndarray, np.ndarray]:
    return _loose(row["data"][at], np.uint8), np.array(row["starts"][at].values)


def _split(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal parts starts in a sorted array, its end last; and the parts."""
    bounds = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)] if len(part) else np.zeros(1, np.int64)
    return bounds, part[bounds[:-1]]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _buckets(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for the 50 bytes at each position, equal for equal strings; -1 if no other is equal or the text ends."""
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    where = np.flatnonzero(left >= 8)
    bucket = np.full(len(data) + PASSAGE_BYTES, -1, np.int64)
    bucket[where] = grouped(_eights(data, len(data))[where])
    length = 8
    while length < PASSAGE_BYTES:
        further = min(length, PASSAGE_BYTES - length)
        where = where[(left[where] >= length + further) & (bucket[where] >= 0) & (bucket[where + further] >= 0)]
        refined = grouped(bucket[where] * len(bucket) + bucket[where + further])
        bucket[:] = -1
        bucket[where] = refined
        length += further
    return bucket[: len(data)]


def _smallest(strings: pa.Array, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For distinct stretches and the smallest document of each: runs of strings with the same smallest document.

    Returns the stretch, first and last string of each run, and the document.
    """
    data, starts = text_bytes(strings)
    stretch = np.repeat(np.arange(len(strings)), np.diff(starts))
    bucket = _buckets(data, starts)
    least = firsts[stretch]
    shared = np.flatnonzero(bucket >= 0)
    best = np.full(int(bucket.max(initial=-1)) + 1, _LAST)
    np.minimum.at(best, bucket[shared], least[shared])
    least[shared] = best[bucket[shared]]
    place = np.arange(len(data)) - starts[stretch]
    string = np.flatnonzero(place <= np.diff(starts)[stretch] - PASSAGE_BYTES)
    new = np.r_[True, (np.diff(least[string]) != 0) | (np.diff(stretch[string]) != 0)] if len(string) else np.zeros(0, bool)
    head = np.flatnonzero(new)
    tail = np.r_[head[1:], len(string)] - 1 if len(head) else head
    return stretch[string[head]], place[string[head]], place[string[tail]], least[string[head]]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a 50-byte string which a document with a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    runs) and ``kept`` (the other bytes, which may cut a character in two) for
    each row.  Ids are integers; a null id comes last, and rows with the same
    id, or without one, don't remove each other's text.  A null text is empty.
    Strings are compared as they are in the input, and never across documents.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    chunks = rows.mapInArrow(_to_chunks, "ids array<bigint>, starts array<bigint>, data binary")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(_MOST_BUCKETS, 8 + total // _BUCKET_BYTES)
    # Texts are shuffled here only: both later steps over chunks find them in their buckets.
    chunks = stored_by(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunk", buckets, "passages_chunks")
    bits, lower = _mark_bits(total)
    shift, low = np.uint64(lower), np.uint64((1 << lower) - 1)
    slice_bits = _slice_bits(total, bits, lower)
    slices = np.arange((1 << slice_bits) + 1, dtype=np.uint64) << np.uint64(lower - slice_bits)

    def marks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                marks = np.unique(_stretches(*_chunk(batch, at), bits)[0])
                bounds, part = _split((marks >> shift).astype(np.int64))
                steps = np.diff(marks, prepend=np.uint64(0))
                steps[bounds[:-1]] = (marks & low)[bounds[:-1]] if len(marks) else 0
                yield pa.RecordBatch.from_pydict({
                    "part": part, "chunk": pa.repeat(batch["chunk"][at], len(part)), "marks": _squeezed(steps.astype(np.uint32), bounds),
                })

    def common(key: tuple, table: pa.Table) -> pa.Table:
        lists = [np.cumsum(_loose(x, np.uint32), dtype=np.int64) for x in table["marks"]]
        counts, marks = [len(x) for x in lists], np.concatenate(lists)
        several = grouped(marks) >= 0
        chunk = np.repeat(np.array(table["chunk"]), counts)[several]
        bounds, of = _split(chunk)
        return pa.table({"chunk": of, "part": pa.repeat(key[0], len(of)).cast(pa.int64()), "marks": _lists(marks[several].astype(np.uint32).view(np.int32), bounds)})

    def stretches_of(key: tuple, chunk: pa.Table, known: pa.Table) -> pa.Table:
        data, starts = _chunk(chunk)
        ids = np.array(chunk["ids"][0].values.fill_null(_LAST))
        mark, doc, first, number = _stretches(data, starts, bits)
        lists = known["marks"].combine_chunks() if known.num_rows else pa.array([], pa.list_(pa.int32()))
        base = np.repeat(np.array(known["part"], np.uint64) << shift, np.array(lists.value_lengths(), np.int64))
        elsewhere = np.sort(base + np.array(lists.flatten(), np.int32).view(np.uint32))
        # A mark also counts if two documents of this chunk have it.
        order = np.argsort(mark, kind="stable")
        bounds, _ = _split(mark[order])
        several = np.repeat(doc[order[bounds[:-1]]] != doc[order[bounds[1:] - 1]], np.diff(bounds)) if len(mark) else np.zeros(0, bool)
        order = order[several | np.isin(mark[order], elsewhere)]
        mark, doc, first, number = mark[order], doc[order], first[order], number[order]
        coded = _substrings(data, first, number + PASSAGE_BYTES - 1).dictionary_encode()
        code = np.array(coded.indices, np.int64)
        # Codes rise with marks, as each stretch has one mark, so parts are runs of codes.
        heads = np.unique(code, return_index=True)[1]
        least, most = np.full(len(heads), _LAST), np.full(len(heads), np.iinfo(np.int64).min)
        np.minimum.at(least, code, ids[doc])
        np.maximum.at(most, code, ids[doc])
        bounds, part = _split((mark[heads] >> shift).astype(np.int64))
        inside, _ = _split((mark >> shift).astype(np.int64))
        cuts = np.searchsorted(mark[heads], (part.astype(np.uint64) << shift)[:, None] + slices) - bounds[:-1, None]
        local = code - np.repeat(bounds[:-1], np.diff(inside))
        strings, edges = text_bytes(coded.dictionary)
        return pa.table({
            "chunk": pa.repeat(key[0], len(part)).cast(pa.int64()), "part": part,
            "strings": _squeezed(strings, edges[bounds]), "lengths": _squeezed(np.diff(edges).astype(np.int32), bounds),
            "least": _lists(least, bounds), "most": _lists(most, bounds),
            "cuts": _lists(cuts.astype(np.int32).ravel(), np.arange(len(part) + 1) * len(slices)),
            "code": _squeezed(local.astype(np.int32), inside), "first": _squeezed(first.astype(np.int32), inside), "doc": _squeezed(doc.astype(np.int32), inside),
        })

    def smallest(key: tuple, table: pa.Table) -> pa.Table:
        lengths = [_loose(x, np.int32) for x in table["lengths"]]
        before = np.cumsum([0, *map(len, lengths)])
        length = np.concatenate(lengths).astype(np.int64)
        at = np.cumsum(length) - length
        strings = np.concatenate([_loose(x, np.uint8) for x in table["strings"]])
        lowest, highest = (np.array(table[c].combine_chunks().flatten()) for c in ("least", "most"))
        cuts = np.array(table["cuts"].combine_chunks().flatten()).reshape(-1, len(slices)) + before[:-1, None]
        found = []
        for begins, ends in zip(cuts.T, cuts.T[1:]):
            here = np.concatenate([np.arange(a, b) for a, b in zip(begins, ends)])
            coded = _substrings(strings, at[here], length[here]).dictionary_encode()
            code = np.array(coded.indices, np.int64)
            firsts = np.full(len(coded.dictionary), _LAST)
            np.minimum.at(firsts, code, lowest[here])
            stretch, begin, end, least = _smallest(coded.dictionary, firsts)
            # Give the runs back to every chunk that has the stretch, if one of its documents is larger.
            edges = np.searchsorted(stretch, np.arange(len(firsts) + 1))
            number = np.diff(edges)[code]
            asked = np.repeat(here, number)
            run = np.repeat(edges[code] - (np.cumsum(number) - number), number) + np.arange(len(asked))
            useful = least[run] < highest[asked]
            asked, run = asked[useful], run[useful]
            found.append((asked, begin[run].astype(np.int32), end[run].astype(np.int32), least[run]))
        asked, begin, end, least = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(asked, kind="stable")
        row = np.searchsorted(before, asked[order], side="right") - 1
        bounds, of = _split(row)
        local = asked[order] - before[row]
        return pa.table({
            "of_chunk": np.array(table["chunk"])[of], "of_part": pa.repeat(key[0], len(of)).cast(pa.int64()), "run_code": _lists(local.astype(np.int32), bounds),
            "begin": _lists(begin[order], bounds), "end": _lists(end[order], bounds), "smallest": _lists(least[order], bounds),
        })

    def cut(key: tuple, chunk: pa.Table, found: pa.Table) -> pa.Table:
        data, starts = _chunk(chunk)
        ids = np.array(chunk["ids"][0].values.fill_null(_LAST))
        edges = np.zeros(len(data) + 1, np.int64)
        for row in range(found.num_rows):
            code, first, doc = (_loose(found[c][row], np.int32) for c in ("code", "first", "doc"))
            run_code, begin, end, least = (np.array(found[c][row].values) for c in ("run_code", "begin", "end", "smallest"))
            # Each run applies to every place of its stretch; places are sorted by code here.
            order = np.argsort(code, kind="stable")
            at = np.searchsorted(code[order], run_code)
            number = np.searchsorted(code[order], run_code, side="right") - at
            run = np.repeat(np.arange(len(run_code)), number)
            place = order[np.repeat(at - (np.cumsum(number) - number), number) + np.arange(len(run))]
            gone = least[run] < ids[doc[place]]
            run, place = run[gone], place[gone]
            np.add.at(edges, first[place] + begin[run], 1)
            np.add.at(edges, first[place] + end[run] + PASSAGE_BYTES, -1)
        removed = np.cumsum(edges[:-1]) > 0
        heads = removed.copy()
        heads[1:] &= ~removed[:-1]
        heads[starts[:-1][np.diff(starts) > 0]] = removed[starts[:-1][np.diff(starts) > 0]]
        sums = [np.r_[0, np.cumsum(x)] for x in (removed, heads)]
        n_removed, n_spans = (x[starts[1:]] - x[starts[:-1]] for x in sums)
        kept_ends = starts - sums[0][starts]
        kept = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(kept_ends), pa.py_buffer(data[~removed])])
        return pa.table({"doc_id": chunk["ids"][0].values, "n_bytes": np.diff(starts), "n_removed": n_removed, "n_spans": n_spans, "kept": kept.cast(pa.binary())})

    marks = chunks.select("chunk", "starts", "data").mapInArrow(marks_of, "part bigint, chunk bigint, marks binary")
    known = marks.groupBy("part").applyInArrow(common, "chunk bigint, part bigint, marks array<int>")
    fields = "chunk bigint, part bigint, strings binary, lengths binary, least array<bigint>, most array<bigint>, cuts array<int>, code binary, first binary, doc binary"
    meeting = stored(chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(stretches_of, fields), "passages-stretches")
    fields = "of_chunk bigint, of_part bigint, run_code array<int>, begin array<int>, end array<int>, smallest array<bigint>"
    runs = meeting.select("part", "chunk", "strings", "lengths", "least", "most", "cuts").groupBy("part").applyInArrow(smallest, fields)
    same = (F.col("chunk") == F.col("of_chunk")) & (F.col("part") == F.col("of_part"))
    found = meeting.select("chunk", "part", "code", "first", "doc").join(runs, same).drop("of_chunk", "of_part", "part")
    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
