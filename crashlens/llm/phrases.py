"""Phrases whose words occur together far more often than by chance.

Tasks index the word ids of their own texts: suffixes and prefixes are sorted as
far as phrases are long, and the words before and after them form a transform that
can be searched in both directions.  A phrase is an interval in each order; reading
the words in one interval gives all phrases that are a word longer, with their
counts and intervals.  Counts are summed over all tasks.

A phrase is frequent only if all its parts are.  So words are counted first, then
pairs of frequent words, then phrases of frequent pairs.  Tasks know what is
frequent from a bit table of fixed size.  It may take a rare phrase for a frequent
one, which costs time but changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import stored, text_bytes

#: Bits of the table of frequent words or pairs; the driver handles at most one row for each 64.
TABLE_BITS = 26
#: Text bytes that are indexed together.
INDEX_BYTES = 4_000_000

_BLANK = np.isin(np.arange(256), list(b" \t"))
_STOP = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))


class PhraseIndex:
    """Occurrences of all phrases of up to ``depth`` words; id 0 lies between pieces of text.

    ``sides`` holds, for suffixes and for prefixes, their order, the word next to
    each on the open side, and where the phrase that takes in that word begins in the order.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = np.concatenate([[0], ids, [0]])
        self.sides = [self._side(self.ids, depth), self._side(self.ids[::-1], depth)]

    @staticmethod
    def _side(ids: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rank, known = np.unique(ids, return_inverse=True)[1], 1
        while known < depth:
            # Ranks by so many words, with those of the place just behind them, order by twice as many.
            step = min(known, depth - known)
            rank = np.unique(rank * (len(ids) + 1) + np.roll(rank, -step), return_inverse=True)[1]
            known += step
        order = np.argsort(rank, kind="stable")
        beside = ids[order - 1]
        begins = np.empty(len(ids), np.int64)
        begins[np.argsort(beside, kind="stable")] = np.arange(len(ids))
        return order, beside, begins

    def words(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Where each distinct word's interval begins in both orders, and its size."""
        first = self.ids[self.sides[0][0]]
        heads = np.flatnonzero(np.diff(first, prepend=-1))
        sizes = np.diff(np.append(heads, len(first)))
        own = first[heads] > 0
        return [heads[own], heads[own]], sizes[own]

    def extend(self, begins: list[np.ndarray], sizes: np.ndarray, side: int) -> tuple[list[np.ndarray], np.ndarray]:
        """All phrases that are one word longer, on the left (side 0) or on the right (side 1)."""
        _, beside, next_begins = self.sides[side]
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - starts[owner] + begins[side][owner]
        key = owner * (int(self.ids.max()) + 1) + beside[place]
        order = np.argsort(key, kind="stable")
        heads = np.flatnonzero(np.diff(key[order], prepend=-1))
        longer = np.diff(np.append(heads, len(order)))
        first = order[heads]
        own = beside[place[first]] > 0
        heads, longer, first = heads[own], longer[own], first[own]
        found = [next_begins[place[first]], begins[1 - side][owner[first]] + heads - starts[owner[first]]]
        return found if side == 0 else found[::-1], longer

    def phrases(self, shortest: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, one place and the count of each distinct phrase."""
        begins, sizes = self.words()
        for length in range(1, longest + 1):
            if length > 1:
                begins, sizes = self.extend(begins, sizes, length % 2)
            if length >= shortest:
                yield length, self.sides[0][0][begins[0]], sizes


def _positions(bits: int, *words: np.ndarray) -> np.ndarray:
    """A phrase's place in a table of so many bits (as a power of two), from its words' hashes."""
    mixed = np.zeros(len(words[0]), np.uint64)
    for word in words:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _hashes(langs: list[str], words: list[bytes]) -> np.ndarray:
    seeds = {lang: zlib.crc32(lang.encode()) for lang in set(langs)}
    return np.array([xxhash.xxh64_intdigest(w, seeds[lang]) for lang, w in zip(langs, words, strict=True)], np.uint64)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, their text, and whether each follows the one before within a piece."""
    data, starts = text_bytes(pc.ascii_lower(texts))
    stop = _STOP[data]
    apart = stop | _BLANK[data]
    begins = ~apart
    begins[1:] &= apart[:-1]
    heads = starts[:-1][np.diff(starts) > 0]
    begins[heads] = ~apart[heads]
    at = np.flatnonzero(begins)
    letters = np.cumsum(~apart, dtype=np.int64)
    ends = np.append(letters[at] - 1, letters[-1] if len(letters) else 0)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[~apart])])
    text = np.searchsorted(starts, at, side="right") - 1
    piece = np.cumsum(stop)[at]
    return words, text, (np.diff(text, prepend=-1) == 0) & (np.diff(piece, prepend=-1) == 0)


def _counts(langs: pa.Array, texts: pa.Array, shortest: int, longest: int, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count the phrases of some texts whose words (or pairs, for phrases of three words on) are in the table."""
    found, text, follows = _split(texts)
    coded, langs = found.dictionary_encode(), langs.dictionary_encode()
    lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text]
    # A word has an id for each language that it occurs in.
    both, ids = np.unique(lang * max(1, len(coded.dictionary)) + coded.indices.to_numpy(zero_copy_only=False), return_inverse=True)
    vocabulary = coded.dictionary.take(pa.array(both % max(1, len(coded.dictionary))))
    language = langs.dictionary.take(pa.array(both // max(1, len(coded.dictionary))))
    if table is not None and len(ids):
        bits = 5 + len(table).bit_length()
        known = lambda at: (table[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        hashes = _hashes(language.to_pylist(), vocabulary.to_pylist())
        if shortest == 2:
            common = known(_positions(bits, hashes))[ids]
            follows = follows & common & np.append(False, common[:-1])
        else:
            follows[1:] &= known(_positions(bits, hashes[ids[:-1]], hashes[ids[1:]]))
        # Stretches that are too short for a phrase are left out.
        heads = np.flatnonzero(~follows)
        whole = np.repeat(np.diff(np.append(heads, len(ids))) >= shortest, np.diff(np.append(heads, len(ids))))
        ids, follows = ids[whole], follows[whole]
    gaps = np.flatnonzero(~follows)
    index = PhraseIndex(np.insert(ids + 1, gaps, 0), longest)
    for length, at, sizes in index.phrases(shortest, longest):
        words = [index.ids[at + n] - 1 for n in range(length)]
        written = [vocabulary.take(pa.array(w)).cast(pa.large_string()) for w in words]
        phrase = pc.binary_join_element_wise(*written, pa.scalar(" ", pa.large_string()))
        columns = [language.take(pa.array(words[0])), phrase.cast(pa.string()), pa.array(np.full(len(at), length, np.int32)), pa.array(sizes)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "length", "n"])


def _counted(docs: DataFrame, shortest: int, longest: int, table: np.ndarray | None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            at = 0
            ends = text_bytes(batch.column(1))[1][1:]
            while at < len(ends):
                done = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, done + INDEX_BYTES - size, side="right")))
                held.append(batch.slice(at, end - at))
                size += ends[end - 1] - done
                at = end
                if size >= INDEX_BYTES or at < len(ends):
                    yield from counts(held)
                    held, size = [], 0
        if held:
            yield from counts(held)

    def counts(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(held).combine_chunks()
        return _counts(whole.column(0).combine_chunks(), whole.column(1).combine_chunks(), shortest, longest, table)

    counts_of_tasks = docs.mapInArrow(run, "lang string, phrase string, length int, n bigint")
    return counts_of_tasks.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def _table(frequent: DataFrame, bits: int) -> np.ndarray:
    """The bit table of some phrases of equal length."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = (c.to_pylist() for c in batch.columns)
            words = zip(*(p.encode().split(b" ") for p in phrases), strict=True)
            found = _positions(bits, *(_hashes(langs, list(w)) for w in words)) if phrases else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["place"])

    placed = frequent.select("lang", "phrase").mapInArrow(places, "place bigint")
    rows = placed.groupBy(F.shiftright("place", 6).alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[rows.column("row").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def frequent_phrases(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = 5, table_bits: int = TABLE_BITS
) -> tuple[DataFrame, DataFrame]:
    """Phrases of one word to ``longest`` that occur ``least`` times or more in a language, and each language's number of words.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line breaks, then at
    spaces and tabs; phrases don't cross such cuts, and overlapping occurrences
    count.  A null language is ``und``, a null text is empty.  ``table_bits`` is the
    size of the table of frequent words, as a power of two over 6.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    often: Callable[[DataFrame], DataFrame] = lambda counted: stored(counted.where(F.col("n") >= least), "phrases")
    words = stored(_counted(texts, 1, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    found = [words.where(F.col("n") >= least)]
    if longest > 1:
        found.append(often(_counted(texts, 2, 2, _table(found[0], table_bits))))
    if longest > 2:
        found.append(often(_counted(texts, 3, longest, _table(found[1], table_bits))))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole, totals


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The phrases of each language that are most unlikely to occur by chance.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r``
    times among ``n`` words, scores ``1000 * a * n / (l * r)``, rounded down; its
    lowest score over all cuts counts, the first such cut if several tie.  A phrase
    that never occurs outside a longer frequent one is left out.  Ranks start at 1
    and go by score, count (both descending) and phrase.  Empty tables and texts
    without a frequent phrase give no rows; repeated rows count as often as they
    occur, and other columns don't matter.
    """
    frequent, totals = frequent_phrases(docs, lang, text, least, longest)
    phrases = frequent.where("length > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")

    longer = phrases.where("length > 2").select(
        "lang", "a", F.explode(F.array(part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase")
    )
    own = phrases.join(longer.distinct(), ["lang", "phrase", "a"], "left_anti")

    cuts = own.select("lang", "phrase", "a", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"))
    counts = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    cuts = cuts.join(totals.withColumnRenamed("words", "n"), "lang")
    score = F.expr("cast(1000 * cast(a as decimal(18, 0)) * n as decimal(38, 0)) div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
