"""Packing token sequences by shortest-pack-first over the length histogram.

Only the counts of each length go to the driver, at most one for each length up
to the capacity.  There, lengths are placed longest first, each into the packs
that are shortest so far, and a pattern of lengths is kept with the number of
packs that follow it.  Pieces then find their pack by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import by_document, rank_parts, ranked, stored, words

CAPACITY = 2048
END_ID = 1

#: Words whose ids a Python worker remembers.
_REMEMBERED = 400_000
_workers: dict[int, tuple] = {}


class WordTokens:
    """Ids of words under a tokenizer that never joins text across white space.

    Each distinct word is tokenized once; many at a time go through the
    tokenizer in one text, between marks.
    """

    _MARK = "\x01"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.encode(self._MARK, add_special_tokens=False).ids[0]
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterable[np.ndarray]:
        return (np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def ids(self, found: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = [w for w in found if w not in self.known]
        plain = [w for w in new if b"\x01" not in w]
        odd = [w for w in new if b"\x01" in w]
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        between = f" {self._MARK} "
        for group, ids in zip(groups, self._encode([between.join(w.decode() for w in g) for g in groups]), strict=True):
            marks = np.flatnonzero(ids == self.mark)
            data = ids.tobytes()
            starts, ends = [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), len(data)]
            self.known.update(zip(group, (data[a:b] for a, b in zip(starts, ends, strict=True)), strict=True))
        self.known.update(zip(odd, (x.tobytes() for x in self._encode([w.decode() for w in odd])), strict=True))
        return [self.known[w] for w in found]


def _tokens(definition: str) -> WordTokens:
    """The worker's tokenizer, kept from task to task."""
    key = hash(definition)
    if key not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _workers[key] = WordTokens(definition)
    return _workers[key]


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole documents and cut them into pieces of at most ``capacity`` ids.

    ``tokenizer`` is a tokenizer file that lower-cases and whose tokens never
    span white space, or a letter and the full stop or comma after it.
    ``end_id`` follows each document, so a null or empty text is one id.
    Returns the rows of ``docs`` once for each piece, in a struct ``doc``, with
    ``start`` (ids before the piece), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def pieces(texts: pa.Array) -> tuple:
        # The tokenizer lower-cases and always splits before these stops; doing so first leaves fewer distinct words.
        plain = not pc.any(pc.match_substring(texts, "<|")).as_py()
        found, first = words(pc.ascii_lower(texts) if plain else texts, split_stops=True)
        coded = found.dictionary_encode()
        ids = [*_tokens(definition).ids(coded.dictionary.to_pylist()), np.uint32(end_id).tobytes()]
        data = np.frombuffer(b"".join(ids), np.uint32)
        lengths = np.array([len(x) // 4 for x in ids])
        begins = np.cumsum(lengths) - lengths
        # The end id is one more word of each text.
        word = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), first[1:], len(ids) - 1)
        last = first[1:] + np.arange(1, len(first))
        size = lengths[word]
        ends = np.cumsum(size)
        flat = data[np.repeat(begins[word] - (ends - size), size) + np.arange(ends[-1])].tobytes()
        bounds = [0, *(4 * ends[last - 1]).tolist()]
        cut = [[flat[i : min(i + 4 * capacity, b)] for i in range(a, b, 4 * capacity)] for a, b in zip(bounds, bounds[1:])]
        return np.diff(bounds) // 4, cut

    rows = by_document(docs, text, pieces, "doc_tokens bigint, pieces array<binary>", slice_bytes=1 << 22)
    place, ids = F.posexplode("pieces").alias("place", "ids"), F.col("ids")
    return rows.select("doc", "doc_tokens", place).select(
        "doc", (F.col("place").cast("bigint") * capacity).alias("start"), (F.length(ids) / 4).cast("bigint").alias("length"), "doc_tokens", "ids"
    )


def patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """Packs as (number, lengths in each), for so many pieces of each length."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by the room that is left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(open_packs, default=0)
            if room < length:
                open_packs.setdefault(capacity - length, []).append((left, (length,)))
                break
            number, held = open_packs[room].pop()
            used = min(left, number)
            if used < number:
                open_packs[room].append((number - used, held))
            if not open_packs[room]:
                del open_packs[room]
            open_packs.setdefault(room - length, []).append((used, (*held, length)))
            left -= used
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def packed(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Assign pieces of 1 to ``capacity`` tokens to sequences of at most ``capacity``.

    Returns every row of ``pieces`` with ``sequence_id``, numbered from 0, and
    ``offset``, its place there.  The result depends on the values of the
    ``order`` columns, not on the order of rows.  ``pieces`` is read several
    times, so it should be a stored table.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    slots, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for number, held in patterns(histogram, capacity):
        offset = 0
        for size in held:
            slots.append((size, used[size], used[size] + number, sequence - used[size], offset))
            used[size] += number
            offset += size
        sequence += number
    spark = pieces.sparkSession
    # One row for each length in each pattern: the capacity bounds their number.
    places = spark.createDataFrame(slots, "_length bigint, _from bigint, _to bigint, _shift bigint, offset bigint")
    numbered = ranked(pieces, [length], order, rank_parts(sum(histogram.values())), name="_rank")
    fits = (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (
        numbered.join(F.broadcast(places), fits)
        .withColumn("sequence_id", F.col("_rank") + F.col("_shift"))
        .drop("_length", "_from", "_to", "_shift", "_rank")
    )


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents; returns id, place, length and checksum of each piece with its sequence and offset.

    Rows may repeat an id or lack one; each row is packed.
    """
    pieces = token_pieces(docs.select(doc_id, text), tokenizer, text)
    pieces = pieces.select(F.col("doc").getField(doc_id).alias(doc_id), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(stored(pieces, "pieces"), [doc_id, "start"])
