"""Quality rules for documents, with repetition found through suffix intervals.

The suffixes of a text, starting at its words, are grouped by their first 1, 2,
4, 8, ... words.  Each round pairs a group with the group that holds the suffix
further on, as when a suffix array is sorted by prefix doubling.  Suffixes that
share a prefix form an interval of the suffix array; the longest common prefix
of an interval is a repeated passage.  The words that such passages of at least
eight words cover, and the longest passage, are limited.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import by_document, text_bytes, unpacked, words

#: Words in the shortest passage that counts as a repeat.
REPEAT_WORDS = 8

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class Limits:
    """What a document may have at most, or must have at least, to be kept."""

    least_words: int = 20
    repeated_percent: int = 30
    covered_chars: float = 0.30
    longest_repeat: int = 50


def grouped(keys: np.ndarray) -> np.ndarray:
    """Group numbers of equal keys, in key order; -1 for a key that occurs once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    alone = new & np.r_[new[1:], True]
    numbers = np.cumsum(new) - 1
    numbers[alone] = -1
    groups = np.empty(len(keys), np.int64)
    groups[order] = numbers
    return groups


def repeats(word: np.ndarray, starts: np.ndarray, least: int = REPEAT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a passage of ``least`` (a power of two) or more words that its text has twice, and each text's longest such passage.

    ``word`` holds the word numbers of all texts, ``starts`` where each text begins.
    """
    n = len(word)
    covered, longest = np.zeros(n, bool), np.zeros(len(starts) - 1, np.int64)
    if not n:
        return covered, longest
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # A text's words differ from another text's, so that no passage is shared between texts.
    rounds = {1: (where := np.arange(n), grouped(text * (int(word.max()) + 1) + word))}
    length = 1
    while True:
        where, group = rounds[length]
        where, group = where[group >= 0], group[group >= 0]
        if not len(where):
            del rounds[length]
            break
        rounds[length] = where, group
        further = np.full(n + length, -1, np.int64)
        further[where] = group
        further = further[where + length]
        both = further >= 0
        rounds[2 * length] = where[both], grouped(group[both] * (n + 1) + further[both]) if both.any() else further[both]
        length *= 2
    if least not in rounds:
        return covered, longest
    begins = rounds[least][0]
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + least, -1)
    covered = np.cumsum(edges)[:-1] > 0

    # Narrow the intervals down: a suffix moves on while another of its interval has the same next words.
    interval, reached = np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64)
    for length in sorted(rounds, reverse=True):
        where, group = rounds[length]
        groups = np.full(n + 1, -1, np.int64)
        groups[where] = group
        following = groups[np.minimum(begins + reached, n)]
        shared = grouped(interval * (n + 2) + following + 1)
        moves = (shared >= 0) & (following >= 0)
        reached[moves] += length
        interval = np.unique(interval * (n + 2) + np.where(moves, following + 1, 0), return_inverse=True)[1]
    np.maximum.at(longest, text[begins], reached)
    return covered, longest


def _sums(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(marks, dtype=np.int64)]
    return total[starts[1:]] - total[starts[:-1]]


def measure(texts: pa.Array) -> tuple:
    """The measures that ``quality_rules`` adds, for some texts."""
    data, starts = text_bytes(texts)
    found, first = words(texts)
    coded = found.dictionary_encode()
    covered, longest = repeats(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), first)
    bare, edges = text_bytes(found)
    letters = _sums((bare & 0xC0) != 0x80, edges)  # code points of each word
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts.cast(pa.binary()).to_pylist()]
    return (
        np.diff(first), _sums(letters, first), _sums(_IS_SYMBOL[data], starts), [len(x) - len(set(x)) for x in lines],
        _sums(covered, first), _sums(letters * covered, first), longest,
    )


def quality_rules(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Measure every document and decide whether it is good enough to keep.

    Returns every row of ``docs`` with ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one), ``n_repeat_words`` (words in passages of eight or more words
    that the text has at least twice), ``longest_repeat`` (in words),
``base_failed`` (too few words, or too many repeated) and ``kept``, which
    also needs repeated passages to cover few enough characters and none to be
    too long.  A null or empty text has no words and fails.  Each row is judged
    on its own.
    """
    fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, repeat_chars bigint, longest_repeat bigint"
    measured = by_document(docs, text, measure, fields, slice_bytes=1 << 21)
    failed = (F.col("n_words") < limits.least_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    good = (F.col("repeat_chars") <= limits.covered_chars * F.col("word_chars")) & (F.col("longest_repeat") <= limits.longest_repeat)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    return unpacked(measured, *names, failed.alias("base_failed"), (~failed & good).alias("kept"))
