"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Patterns find the plain forms.  A character-level bidirectional LSTM with CRF
transitions adds forms that the patterns miss, such as phone numbers without a
plus sign.  It is trained in numpy on spans that the patterns label in a sample
of the documents, and on the same spans rewritten in such forms.  It reads overlapping windows; where windows disagree, the one in
which a character is farther from the edge decides.  What it finds must still
look like its kind: a card number has a valid check digit, for example.

All four kinds contain a digit or an at sign, so windows without either are not
read: they hold nothing to find.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import by_document, sampled, text_bytes, unpacked

KINDS = ("email", "ip", "card", "phone")

#: Documents with a digit or an at sign from which training windows are taken, and the most windows.
TRAINING_DOCUMENTS = 1500
TRAINING_WINDOWS = 2500

WINDOW = 96
_STEP = 48
_BATCH = 512

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A failing match can't succeed from inside the same run of digits, so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(text: str) -> bool:
    """13 to 19 digits whose check digit is right."""
    digits = [int(d) for d in _DIGITS.findall(text)] if len(text) < 64 else []
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _address(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _callable(text: str) -> bool:
    return 9 <= len(_DIGITS.findall(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the plain forms, by kind and then by start."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((0, start, end))
        at = text.find("@", end if match else at + 1)
    for kind, pattern, valid in ((1, _IP, _address), (2, _CARD, _luhn), (3, _PHONE, _callable)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


#: Tags: outside, then the first and further characters of each kind.
_TAGS = 1 + 2 * len(KINDS)


def _codes(text: str) -> np.ndarray:
    """Character classes: ASCII characters as they are, others as a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, ord("x")).astype(np.int64)


def _window_starts(codes: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    hot = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
    last = hot // _STEP
    return np.unique(np.concatenate([last, np.maximum(last - 1, 0)])) * _STEP


def _windows(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    padded = np.r_[codes, np.full(WINDOW, 32)]
    return padded[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """A bidirectional LSTM over character classes whose tag scores go into a linear-chain CRF."""

    def __init__(self, hidden: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "in_f": draw(128, 4 * hidden), "in_b": draw(128, 4 * hidden), "own_f": draw(hidden, 4 * hidden), "own_b": draw(hidden, 4 * hidden),
            "out": draw(2 * hidden, _TAGS), "bias": draw(_TAGS), "moves": draw(_TAGS, _TAGS),
        }

    def _run(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, unit) for class codes (time, row), and what the gradient needs."""
        h = c = np.zeros((codes.shape[1], self.hidden), np.float32)
        n, states, steps = self.hidden, [], []
        for given in self.weights[f"in_{way}"][codes]:
            gates = given + h @ self.weights[f"own_{way}"]
            keep = _sigmoid(gates[:, : 3 * n])
            new, before, old = np.tanh(gates[:, 3 * n :]), c, h
            c = keep[:, :n] * c + keep[:, n : 2 * n] * new
            squashed = np.tanh(c)
            h = keep[:, 2 * n :] * squashed
            states.append(h)
            steps.append((keep, new, before, squashed, old))
        return np.stack(states), steps

    def _back(self, codes: np.ndarray, way: str, steps: list, wanted: np.ndarray, slopes: dict) -> None:
        n, own = self.hidden, self.weights[f"own_{way}"]
        dh = dc = np.zeros_like(wanted[0])
        inputs = np.empty((*codes.shape, 4 * n), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            keep, new, before, squashed, old = steps[t]
            dh = dh + wanted[t]
            dc = dc + dh * keep[:, 2 * n :] * (1 - squashed**2)
            gates = np.concatenate([dc * before, dc * new, dh * squashed], axis=1) * keep * (1 - keep)
            inputs[t] = np.concatenate([gates, dc * keep[:, n : 2 * n] * (1 - new**2)], axis=1)
            slopes[f"own_{way}"] += old.T @ inputs[t]
            dh, dc = inputs[t] @ own.T, dc * keep[:, :n]
        np.add.at(slopes[f"in_{way}"], codes, inputs)

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, ahead_steps = self._run(codes, "f")
        back, back_steps = self._run(codes[::-1], "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, ahead_steps, back_steps

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of tag rows given code rows."""
        codes, tags = codes.T, tags.T
        scores, states, ahead_steps, back_steps = self._scores(codes)
        moves, (time, rows) = self.weights["moves"], codes.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, time):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
            back[-t - 1] = _log_sum(moves + (scores[-t] + back[-t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        wrong = np.exp(ahead + back - total[:, None])
        wrong[np.arange(time)[:, None], np.arange(rows), tags] -= 1
        slopes = {k: np.zeros_like(w) for k, w in self.weights.items()}
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]
        slopes["moves"] += np.exp(pairs).sum(axis=(0, 1))
        np.add.at(slopes["moves"], (tags[:-1], tags[1:]), -1)
        slopes["out"] += np.tensordot(states, wrong, ((0, 1), (0, 1)))
        slopes["bias"] += wrong.sum(axis=(0, 1))
        wanted = wrong @ self.weights["out"].T
        self._back(codes, "f", ahead_steps, wanted[:, :, : self.hidden], slopes)
        self._back(codes[::-1], "b", back_steps, wanted[::-1, :, self.hidden :], slopes)
        return {k: s / rows for k, s in slopes.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 320, rows: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Fit by so many Adam steps over shuffled batches, whatever the number of examples."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        while step < steps:
            order = rng.permutation(len(codes))
            for at in range(0, len(order), rows)[: steps - step]:
                step += 1
                pick = order[at : at + rows]
                for k, s in self.slopes(codes[pick], tags[pick]).items():
                    s = np.clip(s, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * s
                    square[k] = 0.99 * square[k] + 0.01 * s * s
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tag row for each code row."""
        scores = self._scores(codes.T)[0]
        best, came = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + self.weights["moves"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(tags[-1])), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def _labels(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _looks_right(kind: int, text: str) -> bool:
    """Whether what the tagger found has the form of its kind, which may be freer than the pattern's."""
    form, valid = _FORMS[kind]
    return bool(form.fullmatch(text)) and valid(text)


_FORMS = (
    (re.compile(r"[^\s@]+@[^\s@.]+(\.[^\s@.]+)+"), bool),
    (re.compile(r"(?<![0-9])[0-9]++([\x20(\[]?\.[\x20)\]]?[0-9]++){3}"), lambda text: _address(re.sub("[^0-9.]", "", text))),
    (re.compile(r"[0-9]([\x20./-]{0,2}[0-9])++"), _luhn),
    (re.compile(r"[+(]?[0-9][\x20()./0-9-]+[0-9]"), _callable),
)
_DATE = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")

#: The tag of characters that may be personal data in a form that no pattern knows.
_UNSURE = 255


def _unsure(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Where numbers outside the given spans have a freer form of some kind, so that no label is right for certain."""
    found = [m for form, valid in _FORMS[1:] for m in form.finditer(text) if valid(m[0]) and not _DATE.match(m[0])]
    return [m.span() for m in found if all(m.end() <= a or b <= m.start() for _, a, b in spans)]


def _other_form(kind: int, text: str, rng: random.Random) -> str:
    """What a pattern found, written in a form that the pattern misses; e-mail addresses stay."""
    if kind == 1:
        return text.replace(".", rng.choice(["[.]", "(.)", " . "]))
    if kind == 2:
        digits = "".join(_DIGITS.findall(text))
        return rng.choice([".", "/", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        rest = text.partition(" ")[2]
        bare = rest if _callable(rest) and rng.random() < 0.5 else text[1:]
        return rng.choice([bare, bare, *(s.join(re.findall("[0-9]+", bare)) for s in " -./")])
    return text


def _rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its spans in other forms, and where they are now."""
    rng = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    done, found, at = "", [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            done += text[at:start]
            other = _other_form(kind, text[start:end], rng)
            found.append((kind, len(done), len(done) + len(other)))
            done, at = done + other, end
    return done + text[at:], found


def _examples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Training windows of a text and of its rewritten spans: character classes and tags."""
    spans, found = pattern_spans(text), []
    for shown, own, least in ((text, spans, 0), (*_rewritten(text, spans), 1))[: 1 + bool(spans)]:
        codes, tags = _codes(shown), _labels(len(shown), own)
        for start, end in _unsure(shown, own):
            tags[start:end] = _UNSURE
        begin = _window_starts(codes)[:TRAINING_WINDOWS]
        rows = _windows(tags, begin)
        rows[rows == 32] = 0  # blanks that fill the last window
        keep = (rows.max(axis=1) < _UNSURE) & (rows.max(axis=1) >= least)
        found.append((_windows(codes, begin)[keep], rows[keep]))
    codes, tags = zip(*found, strict=True)
    return np.concatenate(codes), np.concatenate(tags)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text, with windows reconciled over the whole text."""
    codes = [_codes(t) for t in texts]
    starts = [_window_starts(c) for c in codes]
    rows = np.concatenate([np.zeros((0, WINDOW), np.int64), *(_windows(c, s) for c, s in zip(codes, starts, strict=True))])
    tags = np.concatenate([np.zeros((0, WINDOW), np.int64), *(tagger.tags(rows[i : i + _BATCH]) for i in range(0, len(rows), _BATCH))])
    # A character's tag comes from the window that shows most on both sides of it.
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    found, at = [], 0
    for text, begin in zip(texts, starts, strict=True):
        own, at = tags[at : at + len(begin)], at + len(begin)
        tag, best = np.zeros(len(text) + WINDOW, np.int64), np.full(len(text) + WINDOW, -1)
        for start, row in zip(begin.tolist(), own, strict=True):
            better = depth > best[start : start + WINDOW]
            tag[start : start + WINDOW][better] = row[better]
            best[start : start + WINDOW][better] = depth[better]
        kind = np.r_[-1, (tag[: len(text)] + 1) // 2 - 1, -1]
        change = np.flatnonzero((np.diff(kind) != 0) | np.r_[tag[: len(text)] % 2 == 1, False])
        spans = [(int(kind[a + 1]), a, b) for a, b in zip(change.tolist(), change[1:].tolist()) if kind[a + 1] >= 0]
        spans = [(k, b - len(text[a:b].lstrip()), a + len(text[a:b].rstrip())) for k, a, b in spans]
        found.append([s for s in spans if _looks_right(s[0], text[s[1] : s[2]])])
    return found


def _apart(found: list[Span], own: list[Span]) -> list[Span]:
    """The spans of ``found`` that touch none of ``own``."""
    starts = sorted((a, b) for _, a, b in own)
    # The furthest end of all spans that start no later than each one.
    reach = list(accumulate((b for _, b in starts), max, initial=0))
    return [s for s in found if reach[bisect_left(starts, (s[2],))] <= s[1]]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def _may_hold(texts: pa.Array) -> np.ndarray:
    """Whether each text has a digit or an at sign."""
    data, starts = text_bytes(texts)
    hot = np.flatnonzero((data - np.uint8(48) < 10) | (data == 64))
    return np.diff(np.searchsorted(hot, starts)) > 0


def train_tagger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Tagger:
    """Train on windows of at most twice TRAINING_DOCUMENTS documents, labelled by the patterns, and on their spans in other forms."""

    def examples(texts: pa.Array) -> tuple:
        found = [_examples(t) for t in texts.to_pylist()]
        return tuple([own[i].astype(np.uint8).tobytes() for own in found] for i in range(2))

    chosen = sampled(docs.where(F.col(text).rlike("[0-9@]")).select(doc_id, text), doc_id, TRAINING_DOCUMENTS)
    windows = by_document(chosen, text, examples, "codes binary, tags binary").select("codes", "tags")
    # Sorted, so that the order of rows doesn't change what is learned.
    found = windows.limit(2 * TRAINING_DOCUMENTS).toPandas().map(bytes).sort_values(["codes", "tags"])
    codes, tags = (np.frombuffer(b"".join(map(bytes, found[c])), np.uint8).reshape(-1, WINDOW).astype(np.int64) for c in ("codes", "tags"))
    pick = np.random.default_rng(0).permutation(len(codes))[:TRAINING_WINDOWS]
    tagger = Tagger()
    if len(pick):
        tagger.train(codes[pick], tags[pick])
    return tagger


def personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Returns every row of ``docs`` with ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (matches of the patterns), ``base_spans`` (those matches) and
    ``spans`` (with what the tagger adds where no pattern matched).  A span is
    written kind:start:end in code points, the end exclusive; spans are sorted
    by kind in that order, then by start.  A null text is empty.  Each row is scanned on
    its own, so repeated rows get equal spans and an empty table gives an empty one.
    """

    def find(texts: pa.Array) -> tuple:
        hot = _may_hold(texts)
        held = texts.filter(pa.array(hot)).to_pylist()
        base = [pattern_spans(t) for t in held]
        more = [_apart(found, own) for found, own in zip(tagged_spans(held, tagger), base, strict=True)]
        counts = np.zeros((len(texts), len(KINDS)), np.int64)
        counts[hot] = [[sum(s[0] == k for s in own) for k in range(len(KINDS))] for own in base] or np.zeros((0, len(KINDS)))
        written = [[""] * len(texts), [""] * len(texts)]
        for at, own, added in zip(np.flatnonzero(hot).tolist(), base, more, strict=True):
            written[0][at], written[1][at] = _written(own), _written(own + added)
        return *counts.T, *written

    names = [f"n_{k}" for k in KINDS]
    found = by_document(docs, text, find, ", ".join(f"{n} bigint" for n in names) + ", base_spans string, spans string")
    return unpacked(found, *names, "base_spans", "spans")
