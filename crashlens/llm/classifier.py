"""A quality classifier on raw bytes: a small convolutional network in numpy.

Learned filters slide over overlapping chunks that cover the whole document.
Each filter's largest response in a chunk is kept, responses are averaged over
the chunks, and a logistic layer turns them into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import by_document, sampled, text_bytes, unpacked
from crashlens.llm.language import held_out

#: Labelled documents that are learned from, on average; never over twice as many.
TRAINING_DOCUMENTS = 2000

FILTERS = 16
WIDTH = 5
CHUNK = 512
STEP = CHUNK - WIDTH + 1
#: Chunks of a document that one training round sees, drawn anew each time.
_TRAINING_CHUNKS = 4


def _chunks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of every text, filled up with zeros, and where each text's chunks start."""
    sizes = np.diff(starts)
    number = np.maximum(1, -(-(sizes - WIDTH + 1) // STEP))
    ends = np.cumsum(number)
    text = np.repeat(np.arange(len(sizes)), number)
    first = starts[text] + (np.arange(ends[-1] if len(ends) else 0) - (ends - number)[text]) * STEP
    places = first[:, None] + np.arange(CHUNK)
    inside = places < starts[text + 1][:, None]
    padded = np.r_[data, np.zeros(1, np.uint8)]
    return np.where(inside, padded[np.minimum(places, len(data))], 0).astype(np.uint8), np.r_[0, ends]


class ByteNetwork:
    """Filters as one weight for each place, byte and filter, and the logistic layer on top."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = (rng.standard_normal((WIDTH, 256, FILTERS)) * 0.1).astype(np.float32)
        self.top = (rng.standard_normal(FILTERS) * 0.1).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def pooled(self, chunks: np.ndarray, at_once: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, and where it is."""
        most, where = np.empty((len(chunks), FILTERS), np.float32), np.empty((len(chunks), FILTERS), np.int64)
        for at in range(0, len(chunks), at_once):
            part = chunks[at : at + at_once]
            sums = self.filters[0][part[:, :STEP]]
            for place in range(1, WIDTH):
                sums += self.filters[place][part[:, place : place + STEP]]
            where[at : at + at_once] = sums.argmax(axis=1)
            most[at : at + at_once] = np.take_along_axis(sums, where[at : at + at_once, None], axis=1)[:, 0]
        return most, where

    def probabilities(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        if len(starts) < 2:
            return np.zeros(0)
        chunks, first = _chunks(data, starts)
        mean = np.add.reduceat(np.tanh(self.pooled(chunks)[0]), first[:-1]) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-(mean @ self.top + self.bias[0]).astype(np.float64)))

    def train(self, data: np.ndarray, starts: np.ndarray, labels: np.ndarray, rounds: int = 12, rows: int = 32, rate: float = 0.02) -> None:
        """Fit by Adam steps on the log loss."""
        rng = np.random.default_rng(0)
        chunks, first = _chunks(data, starts)
        weights = [self.filters, self.top, self.bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), rows):
                docs = order[at : at + rows]
                pick = (first[docs][:, None] + rng.integers(0, np.diff(first)[docs][:, None], (len(docs), _TRAINING_CHUNKS))).ravel()
                most, where = self.pooled(chunks[pick])
                active = np.tanh(most)
                features = active.reshape(len(docs), _TRAINING_CHUNKS, FILTERS).mean(axis=1)
                wrong = 1 / (1 + np.exp(-(features @ self.top + self.bias[0]))) - labels[docs]
                back = np.repeat(wrong / len(docs) / _TRAINING_CHUNKS, _TRAINING_CHUNKS)[:, None] * self.top * (1 - active**2)
                slope = np.zeros_like(self.filters)
                for place in range(WIDTH):
                    np.add.at(slope[place], (np.take_along_axis(chunks[pick], where + place, axis=1), np.arange(FILTERS)), back)
                step += 1
                for i, s in enumerate((slope, wrong @ features / len(docs), wrong.mean(keepdims=True))):
                    mean[i] = 0.9 * mean[i] + 0.1 * s
                    square[i] = 0.99 * square[i] + 0.01 * s * s
                    weights[i] -= (rate * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def train_classifier(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> ByteNetwork:
    """Train on a sample of the labelled documents that are not held out.  Without any, scores stay near one half."""
    known = labels.where(~held_out(doc_id) & F.col(label).isNotNull()).select(F.col(doc_id).alias("_of"), F.col(label).cast("int").alias("_label"))
    # The sample is bounded, so it can go to every executor.
    chosen = docs.select(doc_id, text).join(F.broadcast(sampled(known, "_of", TRAINING_DOCUMENTS)), F.col(doc_id) == F.col("_of"))
    rows = sorted(chosen.select("_of", text, "_label").limit(2 * TRAINING_DOCUMENTS).collect(), key=lambda r: r[0])
    network = ByteNetwork()
    if rows:
        network.train(*text_bytes(pa.array([r[1] or "" for r in rows])), np.array([r[2] for r in rows], np.float32))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score whole texts: every row of ``docs`` with ``score`` (0 to 1) and ``predicted``, 1 from ``threshold`` on.

    A null text is empty; an empty text is scored as one blank chunk.
    """
    scored = by_document(docs, text, lambda texts: (network.probabilities(*text_bytes(texts)),), "score double", slice_bytes=1 << 20)
    return unpacked(scored, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
