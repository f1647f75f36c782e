"""Find credentials in texts: fixed patterns, and a small network for the rest.

The patterns settle what they match.  All other long strings are candidates: a convolutional network over their characters and
context, trained on findings of the patterns, judges each of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.labelled import per_batch

KINDS = ("assign", "access", "hex", "learned")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: Documents whose findings train the network, at most.
LEARNING_DOCS = 20_000
BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH, FILTERS, CLASSES = 4, 16, 44
_CLASS = np.full(256, 1, np.int64)
_CLASS[[ord(c) for c in "0123456789"]] = 2
_CLASS[[ord(c) for c in "abcdef"]] = 3
_CLASS[[ord(c) for c in "ABCDEF"]] = 4
_CLASS[range(ord("g"), ord("z") + 1)] = range(5, 25)
_CLASS[range(ord("G"), ord("Z") + 1)] = 25
_CLASS[[ord(c) for c in " \n+/_=-.:;\"'@(),"]] = range(26, 42)
_CLASS[0] = 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all pattern matches, ordered, in code points."""
    found = []
    low = text.lower()
    if any(n in low for n in _NAMES):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Strings of 12 or more characters that a credential may have, long words included."""
    return [m.span() for m in _LONG.finditer(text)]


def windows(text: str, start: int, end: int) -> list[bytes]:
    """The candidate with its context, in as many pieces as its length needs."""
    out = []
    for at in range(start, end, INSIDE):
        left, inside = text[max(0, at - BEFORE):at], text[at:min(end, at + INSIDE)]
        ends = min(end, at + INSIDE)
        right = text[ends:ends + AFTER]
        out.append(b"".join(part.encode("latin-1", "replace").rjust(n, b"\0") if n == BEFORE
                            else part.encode("latin-1", "replace").ljust(n, b"\0")
                            for part, n in ((left, BEFORE), (inside, INSIDE), (right, AFTER))))
    return out


@dataclass
class Network:
    """One convolution, the maximum of each filter, and a logistic unit."""

    kernel: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def features(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = chars.shape[1] - WIDTH + 1
        z = sum(self.kernel[k][chars[:, k:k + steps]] for k in range(WIDTH)) + self.shift
        where = z.argmax(1)
        return np.maximum(np.take_along_axis(z, where[:, None], 1)[:, 0], 0), where

    def margin(self, chars: np.ndarray) -> np.ndarray:
        return np.concatenate([self.features(chars[i:i + 512])[0] @ self.weights + self.bias
                               for i in range(0, len(chars), 512)] or [np.zeros(0)])

    def probability(self, rows: list[bytes]) -> np.ndarray:
        return _sigmoid(self.slope * self.margin(_chars(rows)) + self.offset)


def _chars(rows: list[bytes]) -> np.ndarray:
    return _CLASS[np.frombuffer(b"".join(rows), np.uint8)].reshape(len(rows), BEFORE + INSIDE + AFTER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Taken:
    """Tells in logarithmic time whether a string overlaps any of the given spans."""

    def __init__(self, spans: list[tuple[int, int, int]]) -> None:
        ordered = sorted(spans)
        self.starts, self.ends = [s[0] for s in ordered], list(accumulate((s[1] for s in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def fit(rows: list[bytes], labels: np.ndarray, recall: float = 0.95, epochs: int = 12) -> Network | None:
    """Train on labelled windows; every fifth of either label calibrates and sets the threshold.

    The context of half the findings is blanked, so that the network learns
    what secrets look like, not only the names before them.  The threshold is
    the highest that finds ``recall`` of the findings left out, however low:
    where findings are rare, even good scores are.  With under ten findings or
    other strings there is no network.
    """
    labels = np.asarray(labels, float)
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return None
    rng = np.random.default_rng(11)
    chars, spare = _chars(rows), np.zeros(len(rows), bool)
    for label in (0, 1):
        spare[np.flatnonzero(labels == label)[::5]] = True
    chars[rng.random(len(rows)) < 0.5, :BEFORE] = 0
    net = Network(rng.normal(0, 0.2, (WIDTH, CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0)
    cost = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    rate, speed = 0.05, [np.zeros_like(net.kernel), np.zeros(FILTERS), np.zeros(FILTERS), 0.0]
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(np.flatnonzero(~spare)), max(1, (~spare).sum() // 64)):
            seen, where = net.features(chars[batch])
            error = cost[batch] * (_sigmoid(seen @ net.weights + net.bias) - labels[batch]) / len(batch)
            back = error[:, None] * net.weights * (seen > 0)
            kernel = np.zeros_like(net.kernel)
            for k in range(WIDTH):
                np.add.at(kernel[k], (np.take_along_axis(chars[batch], where + k, 1), np.arange(FILTERS)), back)
            for i, step in enumerate((kernel, back.sum(0), seen.T @ error, error.sum())):
                speed[i] = 0.9 * speed[i] + step
            net.kernel -= rate * speed[0]
            net.shift -= rate * speed[1]
            net.weights -= rate * speed[2]
            net.bias -= rate * speed[3]
    margin, known = net.margin(chars[spare]), labels[spare]
    for _ in range(200):
        error = _sigmoid(net.slope * margin + net.offset) - known
        net.slope = max(net.slope - 0.1 * float((error * margin).mean()), 0.05)
        net.offset -= 0.1 * float(error.mean())
    hits = np.sort(_sigmoid(net.slope * margin[known == 1] + net.offset))
    net.threshold = float(hits[int((1 - recall) * len(hits))])
    return net


def train(docs: DataFrame, documents: int = LEARNING_DOCS) -> Network | None:
    """Train on the strings of at most ``documents`` documents, chosen by a hash of their id."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def labelled(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for text in batch["text"]:
            text = text or ""
            taken = Taken(pattern_spans(text))
            for start, end in candidates(text):
                out += [(w, int(taken.overlaps(start, end))) for w in windows(text, start, end)[:1]]
        return pd.DataFrame(out, columns=["chars", "label"]).drop_duplicates()

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(per_batch(labelled), "chars binary, label int").distinct().toPandas())
    found = found.sort_values(["chars", "label"], ignore_index=True).sample(frac=1, random_state=3)
    return fit(list(map(bytes, found["chars"])), found["label"].to_numpy())


def scan(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind) of every row, by start and kind.

    Kinds are numbered as in ``KINDS``.  Strings that the network finds never
    overlap a pattern's match.  NULL and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def find(batch: pd.DataFrame) -> pd.DataFrame:
        net, every, owner, place, rows = shared.value, [], [], [], []
        for i, text in enumerate(batch["text"]):
            text = text or ""
            spans = pattern_spans(text)
            every.append(spans)
            taken = Taken(spans)
            for start, end in candidates(text) if net else []:
                if not taken.overlaps(start, end):
                    pieces = windows(text, start, end)
                    rows += pieces
                    owner += [i] * len(pieces)
                    place += [(start, end, 3)] * len(pieces)
        if rows:
            for i, span in {(owner[k], place[k]) for k in np.flatnonzero(net.probability(rows) >= net.threshold)}:
                every[i].append(span)
        return pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
            [{"start": a, "end": b, "kind": k} for a, b, k in sorted(s, key=lambda s: (s[0], s[2]))] for s in every]})

    return docs.select("doc_id", "text").mapInPandas(
        per_batch(find), "doc_id long, spans array<struct<start: int, end: int, kind: int>>")
