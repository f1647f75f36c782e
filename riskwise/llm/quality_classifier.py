"""Text quality from n-grams: a linear SVM on naive-Bayes scaled indicators.

Features are the n-grams that occur in a text: single words and pairs of
words, and runs of up to three word shapes (how a word is cased, which marks
it carries, whether it repeats the word before).  Each indicator is scaled by
its log-count ratio between the classes; dual coordinate descent then fits the
hinge loss, and a logistic curve over rows left out of the fit turns margins
into scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.labelled import learning_rows, per_batch

#: Labelled documents that the model learns from, at most.
LEARNING_ROWS = 8_000
BITS = 18
#: Words whose hash and shape a worker remembers.
REMEMBERED = 500_000
MARKS = b"#*$%&|<>!?@=_~^"


class _Words(dict):
    """Hash (upper bits) and shape (lower 6 bits) of a word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word.strip(b".,;:!?\"'()")
        if letters.isdigit():
            case = 0
        elif letters.isupper() and len(letters) > 1:
            case = 1
        elif letters[:1].isupper():
            case = 2
        else:
            case = 3
        marks = len(word) - len(word.translate(None, MARKS))
        shape = case * 12 + min(marks, 3) * 3 + min(len(word) // 8, 2)
        value = self[word] = zlib.crc32(word.lower()) << 6 | shape
        return value


_words = _Words()


def forget_words() -> None:
    """Free the memory of remembered words, which an idle worker would keep."""
    _words.clear()


def ngrams(text: str | None) -> np.ndarray:
    """Sorted feature numbers of the n-grams of a whole text; none for NULL."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint32)
    codes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    lexical, shape = codes >> np.uint64(6), codes & np.uint64(63)
    echo = np.zeros(len(words), np.uint64)
    echo[1:] = lexical[1:] == lexical[:-1]
    shape = shape * np.uint64(2) + echo
    one = np.uint64(1)
    grams = [shape + one, (shape[:-1] * np.uint64(128) + shape[1:]) * np.uint64(4) + np.uint64(2),
             ((shape[:-2] * np.uint64(128) + shape[1:-1]) * np.uint64(128) + shape[2:]) * np.uint64(4) + np.uint64(3),
             lexical * np.uint64(8) + np.uint64(4), (lexical[:-1] * np.uint64(31) + lexical[1:]) * np.uint64(8) + np.uint64(5)]
    mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
    found = np.sort((mixed >> np.uint64(64 - BITS)).astype(np.uint32))
    return found[np.append(True, found[1:] != found[:-1])]


@dataclass
class Model:
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(len(features), 1)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12) -> Model:
    """Fit on feature lists and 0/1 labels; every fifth row only calibrates.

    With one class alone, or no rows, every text gets that class's share.
    """
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        return Model(np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    spare = np.arange(len(rows)) % 5 == 0
    if len(rows) < 50 or len(set(labels[~spare].tolist())) < 2 or len(set(labels[spare].tolist())) < 2:
        spare = np.zeros(len(rows), bool)
    counts = np.ones((2, 1 << BITS))
    for x, y, out in zip(rows, labels, spare):
        if not out:
            counts[int(y), x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    w, dual, order = np.zeros(1 << BITS), np.zeros(len(rows)), np.random.default_rng(5)
    scaled = [ratio[x] / np.sqrt(max(len(x), 1)) for x in rows]
    square = np.array([x @ x for x in scaled])
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = np.where(labels == 1, 1 / (labels == 1).mean(), 1 / (labels != 1).mean()) * cost / 2
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~spare & (square > 0))):
            slack = sign[i] * (w[rows[i]] @ scaled[i]) - 1
            now = min(max(dual[i] - slack / square[i], 0.0), limit[i])
            if now != dual[i]:
                w[rows[i]] += (now - dual[i]) * sign[i] * scaled[i]
                dual[i] = now
    model = Model(w * ratio, 1.0, 0.0)
    check = np.flatnonzero(spare) if spare.any() else np.arange(len(rows))
    model.slope, model.offset = _logistic(np.array([model.margin(rows[i]) for i in check]), labels[check])
    return model


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve from margins to probabilities, by Newton steps."""
    good, bad = (labels == 1).sum(), (labels != 1).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-4 * (theta - [1.0, 0.0]))
        theta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(theta[0], 1e-3)), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Model:
    """Learn ``labels.quality`` from at most ``rows`` texts that are not held out."""
    found = (learning_rows(docs, labels, "quality", rows)
             .mapInPandas(per_batch(lambda b: pd.DataFrame(
                 {"doc_id": b["doc_id"], "features": [ngrams(t).tobytes() for t in b["text"]],
                  "label": b["label"]})), "doc_id long, features binary, label int")
             .toPandas().sort_values(["doc_id", "features"], ignore_index=True))
    return fit([np.frombuffer(f, np.uint32) for f in found["features"]], found["label"].to_numpy())


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1) to every document; columns of that name are replaced.

    Empty and NULL texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")
        forget_words()

    return docs.withColumn("score", score("text"))
