"""Language identification with unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary.  Each language has a probability
for every piece, learned from a bounded sample by expectation maximisation.  The
probability of a word in a language is the sum over all ways to cut it into
pieces, which a forward pass computes; a text is the product of its words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import by_document, unpacked, words

#: Documents of each language that are learned from, on average; never over twice as many in all.
TRAINING_DOCUMENTS = 250

#: Words up to this many characters are scored together.  Learning cuts longer ones into such parts.
_LONGEST_WORD = 40
_ROUNDS = 3
_REMEMBERED = 500_000
_START = "▁"


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from all learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def read_pieces(model: str) -> list[str]:
    """The pieces of a sentencepiece model file that stand for text, in order."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model)
    return [m.id_to_piece(i) for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]


class PieceTree:
    """Pieces, numbered from 1, as a tree of their characters."""

    def __init__(self, pieces: list[str]):
        nodes = {"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        # The root gets a key that no step has.
        keys = np.array([nodes[x[:-1]] << 21 | ord(x[-1]) if x else -1 for x in nodes], np.int64)
        self.nodes = np.argsort(keys)
        self.keys = keys[self.nodes]
        self.piece = np.zeros(len(nodes), np.int64)
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(1, len(pieces) + 1)

    def follow(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The node that each letter leads to, or 0."""
        key = node << 21 | letter
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.nodes[at], 0)


class Lattice:
    """All pieces in some words: word, start, end and piece, by end and then length.

    A character that is no piece gets number 0.
    """

    def __init__(self, found: list[str], tree: PieceTree):
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        letters = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(found)), self.lengths)
        place = np.arange(len(letters)) - (np.cumsum(self.lengths) - self.lengths)[word]
        start = np.arange(len(letters))
        node = np.zeros(len(letters), np.int64)
        edges = []
        for length in range(1, _LONGEST_WORD + 2):
            node = tree.follow(node, letters[start + length - 1])
            piece = tree.piece[node]
            is_piece = piece > 0 if length > 1 else slice(None)
            at = start[is_piece]
            edges.append((word[at], place[at], place[at] + length, piece[is_piece]))
            longer = (node > 0) & (place[start] + length < self.lengths[word[start]])
            start, node = start[longer], node[longer]
            if not len(start):
                break
        self.word, self.start, self.end, self.piece = (np.concatenate(part) for part in zip(*edges, strict=True))
        step = (self.end * (_LONGEST_WORD + 3) + self.end - self.start).astype(np.uint16)
        order = np.argsort(step, kind="stable")
        self.word, self.start, self.end, self.piece = (part[order] for part in (self.word, self.start, self.end, self.piece))
        # Edges of one step have different words, so that a step is one plain addition.
        self.steps = np.r_[0, np.flatnonzero(np.diff(step[order])) + 1, len(order)] if len(order) else np.zeros(1, np.int64)

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each word's first characters, by (word, length, language)."""
        reached = np.zeros((self.lengths.max(initial=0) + 1, len(self.lengths), chance.shape[1])).transpose(1, 0, 2)
        reached[:, 0] = 1
        for a, b in zip(self.steps, self.steps[1:]):
            w = self.word[a:b]
            reached[w, self.end[a]] += reached[w, self.start[a]] * chance[self.piece[a:b]]
        return reached

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, over words with ``counts`` by language."""
        ahead = self.forward(chance)
        whole = ahead[np.arange(len(self.lengths)), self.lengths]
        back = np.zeros_like(ahead)
        back[np.arange(len(self.lengths)), self.lengths] = counts / np.maximum(whole, 1e-300)
        uses = np.zeros_like(chance)
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            w, piece = self.word[a:b], self.piece[a:b]
            onward = chance[piece] * back[w, self.end[a]]
            np.add.at(uses, piece, onward * ahead[w, self.start[a]])
            back[w, self.start[a]] += onward
        return uses


def _spelled(word: str) -> list[str]:
    word = _START + word.lower()
    return [word[i : i + _LONGEST_WORD] for i in range(0, len(word), _LONGEST_WORD)]


@dataclass
class LanguageModel:
    """Languages, pieces, and probabilities by piece and language."""

    languages: list[str]
    tree: PieceTree
    chance: np.ndarray
    known: dict[bytes, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def word_scores(self, found: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = [w for w in found if w not in self.known]
        long = {w for w in new if len(w) > _LONGEST_WORD and len(w.decode()) >= _LONGEST_WORD}
        self.known.update((w, self._long_score(_START + w.decode().lower())) for w in long)
        new = [w for w in new if w not in long]
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            pieces = [_spelled(w.decode()) for w in part]
            lattice = Lattice([p for ps in pieces for p in ps], self.tree)
            reached = lattice.forward(self.chance)[np.arange(len(lattice.lengths)), lattice.lengths]
            first = np.cumsum([0, *(len(p) for p in pieces[:-1])])
            self.known.update(zip(part, np.add.reduceat(np.log(np.maximum(reached, 1e-300)), first), strict=True))
        return np.array([self.known[w] for w in found]).reshape(-1, len(self.languages))


    def _long_score(self, word: str) -> np.ndarray:
        """Log probability of a word of any length: the forward pass keeps only as many places as pieces are long, and rescales them."""
        letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
        start, node, edges = np.arange(len(letters)), np.zeros(len(letters), np.int64), []
        length = 0
        while len(start):
            node = self.tree.follow(node, letters[start + length])
            length += 1
            is_piece = (self.tree.piece[node] > 0) | (length == 1)
            edges.append((start[is_piece] + length, np.full(is_piece.sum(), length), self.tree.piece[node[is_piece]]))
            longer = (node > 0) & (start + length < len(letters))
            start, node = start[longer], node[longer]
        end, size, piece = (np.concatenate(part) for part in zip(*edges, strict=True))
        order = np.argsort(end, kind="stable")
        size, chance = size[order], self.chance[piece[order]]
        bounds = np.searchsorted(end[order], np.arange(1, len(letters) + 2)).tolist()
        # Row 0 holds the place just reached, row n the one n letters before.
        reached, scale = np.zeros((length + 1, len(self.languages))), np.zeros(len(self.languages))
        reached[0] = 1
        for a, b in zip(bounds, bounds[1:]):
            new = (reached[size[a:b] - 1] * chance[a:b]).sum(axis=0)
            reached = np.concatenate([new[None] / new, reached[:-1] / new])
            scale += np.log(new)
        return scale


def learn(texts: list[str], languages: list[str], pieces: list[str]) -> LanguageModel:
    """Learn piece probabilities from texts and their languages."""
    names = sorted(set(languages))
    tree = PieceTree(pieces)
    coded = pa.array([w for t in texts for w in t.encode().split()], pa.binary()).dictionary_encode()
    language = np.repeat([names.index(x) for x in languages], [len(t.encode().split()) for t in texts])
    uses = np.zeros((len(coded.dictionary), len(names)))
    np.add.at(uses, (np.array(coded.indices, np.int64), language.astype(np.int64)), 1)
    spelled = [_spelled(w.decode()) for w in coded.dictionary.to_pylist()]
    lattice = Lattice([p for ps in spelled for p in ps], tree)
    counts = np.repeat(uses, [len(p) for p in spelled], axis=0)
    chance = np.full((len(pieces) + 1, len(names)), 1 / (len(pieces) + 1))
    for _ in range(_ROUNDS):
        seen = lattice.expected(chance, counts) + 0.01
        chance = seen / seen.sum(axis=0)
    return LanguageModel(names, tree, chance)


def learn_languages(docs: DataFrame, pieces: list[str], doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Learn from a sample of the documents that are not held out; None if none has a language.

    The number of languages is taken to be small: one count for each goes to the driver.
    """
    known = docs.where(~held_out(doc_id) & F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return None
    shares = pd.DataFrame({"_of": list(counts), "_share": [min(1.0, TRAINING_DOCUMENTS / n) for n in counts.values()]})
    chosen = known.join(F.broadcast(docs.sparkSession.createDataFrame(shares)), F.col(language) == F.col("_of"))
    chosen = chosen.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) <= F.col("_share") * (1 << 20)).select(text, language)
    rows = chosen.limit(2 * TRAINING_DOCUMENTS * len(counts)).collect()
    return learn([r[0] for r in rows], [r[1] for r in rows], pieces) if rows else None


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Predict the language of whole texts.

    Returns every row of ``docs`` with ``lang_pred`` and ``score``, the
    probability of that language among the learned ones; the first by name wins a
    tie.  A text that is null or has no letter gets ``und`` and score 0, as does every
    text without a model.  Repeated rows get equal values, an empty table gives an empty one.
    """

    def predict(texts: pa.Array) -> tuple:
        found, first = words(texts)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
        if model is None or not lettered.any():
            return ["und"] * len(texts), np.zeros(len(texts))
        coded = found.dictionary_encode()
        scores = model.word_scores(coded.dictionary.to_pylist())[np.array(coded.indices, np.int64)]
        total = np.zeros((len(texts), len(model.languages)))
        filled = np.diff(first) > 0
        total[filled] = np.add.reduceat(scores, first[:-1][filled])
        best = total.argmax(axis=1)
        chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [model.languages[b] if x else "und" for b, x in zip(best, lettered, strict=True)], np.where(lettered, chance, 0.0)

    return unpacked(by_document(docs, text, predict, "lang_pred string, score double", slice_bytes=1 << 22), "lang_pred", "score")
