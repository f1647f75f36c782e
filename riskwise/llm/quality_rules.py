"""Keep or drop documents by their statistics, with boosted trees.

Fixed rules reject texts that are very short or mostly repeat themselves.  The
others go to gradient-boosted trees over the same statistics, learned from
labelled documents; features that can only speak against a text are held to
that direction.  Trees are flattened into arrays that score a batch at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskwise.llm.labelled import learning_rows, per_batch

LEARNING_ROWS = 20_000
WINDOW = 8
#: Statistics and the direction of their effect on quality: -1 never helps.
FEATURES = {"n_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
            "echoes": -1, "distinct_words": 0, "upper_case": -1, "bare_marks": -1}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = b"#*$%&|<>"
_BARE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")


def repeated(codes: np.ndarray, window: int = WINDOW) -> int:
    """Words that stand in a run of ``window`` words found twice or more."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    runs, width = codes, 1
    while width < window:
        step = min(width, window - width)
        pairs = runs[:len(runs) - step] * (int(runs.max()) + 1) + runs[step:]
        runs, width = np.unique(pairs, return_inverse=True)[1], width + step
    often = np.bincount(runs)[runs] > 1
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[:n] += often
    edge[window:window + n] -= often
    return int((np.cumsum(edge)[:-1] > 0).sum())


def statistics(text: str | None) -> list[float]:
    """The exact counts, then the features, of a whole text; NULL is empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    chars = len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    copies, again = len(lines) - len(set(lines)), repeated(codes)
    echoes = int((codes[1:] == codes[:-1]).sum())
    upper = sum(map(bytes.isupper, words)) if n else 0
    some = max(n, 1)
    return [n, chars, symbols, copies, again,
            n, chars / some, symbols / some, copies / max(len(lines), 1), again / some, echoes / some,
            len(number) / some, upper / some, len(_BARE.findall(text)) / some]


@dataclass
class Trees:
    """All trees in one set of node arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        at = np.repeat(self.roots[None, :], len(x), 0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.cut[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-np.clip(self.base + self.value[at].sum(1), -30, 30)))


def boost(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
          rate: float = 0.2, least: float = 5.0, bins: int = 64) -> Trees:
    """Fit the logistic loss with second-order trees on binned features.

    A split on a directed feature must order its leaves that way, and bounds
    passed down keep every later leaf on its side, so the whole model is
    monotonic in that feature.  Rows may be few or of one class.
    """
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    nodes: list[list[float]] = []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)]) if len(x) else x
    base = float(np.log(share / (1 - share)))
    margin, roots = np.full(len(x), base), []

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[rows].sum(), curve[rows].sum()
        here = len(nodes)
        leaf = float(np.clip(-g / (h + 1), low, high))
        nodes.append([0, np.inf, here, here, rate * leaf])
        best = (1e-3, 0, 0, 0.0, 0.0)
        for f, c in enumerate(cuts if level < depth else []):
            if not len(c):
                continue
            gl = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(c) + 1))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, f], curve[rows], len(c) + 1))[:-1]
            a, b = np.clip(-gl / (hl + 1), low, high), np.clip(-(g - gl) / (h - hl + 1), low, high)
            gain = gl**2 / (hl + 1) + (g - gl)**2 / (h - hl + 1) - g**2 / (h + 1)
            gain[(directions[f] * (b - a) < 0) | (hl < least / 4) | (h - hl < least / 4)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (float(gain[k]), f, k, float(a[k]), float(b[k]))
        gain, f, k, a, b = best
        if gain <= 1e-3:
            margin[rows] += rate * leaf
            return here
        middle, side = (a + b) / 2, binned[rows, f] <= k
        bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}
        one, two = bounds[directions[f]]
        left = grow(rows[side], level + 1, *one)
        right = grow(rows[~side], level + 1, *two)
        nodes[here] = [f, cuts[f][k], left, right, 0.0]
        return here

    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, np.maximum(p * (1 - p), 1e-6)
        roots.append(grow(np.arange(len(x)), 0, -4.0, 4.0))
    table = np.array(nodes or [[0, np.inf, 0, 0, 0.0]])
    index = lambda c: table[:, c].astype(np.int64)
    return Trees(np.array(roots or [0]), index(0), table[:, 1], index(2), index(3), table[:, 4], depth, base)


def _table(batch: pd.DataFrame) -> pd.DataFrame:
    found = np.array([statistics(t) for t in batch["text"]], float).reshape(len(batch), len(COUNTS) + len(FEATURES))
    return pd.DataFrame(found, columns=[*COUNTS, *[f"f_{f}" for f in FEATURES]])


def train(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> Trees:
    """Learn ``labels.quality`` from the statistics of at most ``rows`` documents."""
    names = [f"f_{f}" for f in FEATURES]

    def features(batch: pd.DataFrame) -> pd.DataFrame:
        return _table(batch)[names].assign(doc_id=batch["doc_id"].to_numpy(), label=batch["label"].to_numpy())

    found = (learning_rows(docs, labels, "quality", rows)
             .mapInPandas(per_batch(features), ", ".join(f"{n} double" for n in names) + ", doc_id long, label double")
             .toPandas().sort_values(["doc_id", *names], ignore_index=True))
    return boost(found[names].to_numpy(), found["label"].to_numpy(), list(FEATURES.values()))


def judge(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the exact counts, ``base_failed``, ``quality`` and ``kept`` of every row.

    ``base_failed``: fewer than 20 words, or over 30 % of the words stand in
    repeated runs of eight.  A NULL or empty text has no words and so fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def verdicts(batch: pd.DataFrame) -> pd.DataFrame:
        found = _table(batch)
        out = found[COUNTS].astype("int64")
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        out["base_failed"] = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
        out["quality"] = shared.value.score(found[[f"f_{f}" for f in FEATURES]].to_numpy())
        out["kept"] = ~out["base_failed"] & (out["quality"] >= threshold)
        return out

    return docs.select("doc_id", "text").mapInPandas(
        per_batch(verdicts), "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, quality double, kept boolean")
