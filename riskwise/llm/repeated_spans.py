"""Passages that occur more than once in a corpus, found by distributed prefix doubling.

Every start of a string of ``length`` bytes has to be told unique or repeated.
Rounds name ever longer strings; Spark sorts the name pairs by range, with the
place as the last key, and a pair is repeated if the row before or after it is
equal.  A hot passage therefore spreads over many ranges.  What is unique at
one length is unique at every greater one and leaves; what is left goes on.

1. ``length / 2``, only at starts that content picks.  Each window of
   ``length`` bytes is stood for by its smallest half-length string, so
   consecutive windows share a row.  If all bytes that these windows cover
   occur elsewhere as well, all of them are repeated.
2. ``length``, where rows share the half but not all bytes: each single start,
   by the names of its window's two halves, the second at an offset of half
   the length.

Matches never cross rows.  A NULL text is empty.  Rows that share a ``doc_id``
are texts of their own; equal rows repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions.key_filter import mark_known_keys, with_known_keys
from riskwise.llm.byte_names import SLICE, Names, mix
from riskwise.llm.common import small_batches, text_id, written

LENGTH = 200
_PLACE = ["doc_id", "text_id", "start"]
_NAMED = "doc_id long, text_id long, start long, n int, short long, long long"
_MIXED = np.uint64(0xC2B2AE3D27D4EB4F)


def _slices(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut ``texts`` into slices of bounded size.

    A slice is ``data, row, first, offset``: its bytes, and for each piece of a
    text in it the text's number, where it starts in the slice and in the text.
    Pieces of one text overlap, so every window lies whole in exactly one.
    """
    pieces, size = [], 0

    def closed() -> tuple:
        rows, offsets, parts = zip(*pieces)
        first = np.cumsum([0, *map(len, parts[:-1])])
        return np.frombuffer(b"".join(parts), np.uint8), np.array(rows), first, np.array(offsets)

    for row, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), SLICE - length + 1):
            part = text[offset:offset + SLICE]
            if size + len(part) > SLICE:
                yield closed()
                pieces, size = [], 0
            pieces.append((row, offset, part))
            size += len(part)
    if pieces:
        yield closed()


def _picked(names: Names, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the start of its smallest half-length string."""
    half = names.of_all(length // 2)
    low = np.uint64(SLICE - 1)
    least, span, width = half & ~low | np.arange(len(half), dtype=np.uint64), 1, length - length // 2 + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    return (np.minimum(least[:len(least) - rest], least[rest:]) & low).astype(np.int64)


def named_runs(texts: list[bytes], length: int) -> pd.DataFrame:
    """Runs of ``n`` windows that one half-length string stands for.

    ``short`` names that string, ``long`` all bytes that the run's windows cover.
    """
    found = [pd.DataFrame({"row": [], "start": [], "n": [], "short": [], "long": []}, dtype=np.int64)]
    for data, row, first, offset in _slices(texts, length):
        names = Names(data)
        picked = _picked(names, length)
        ends = np.append(first[1:], len(data))
        whole = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(first, ends)])
        picked = picked[whole]
        cut = np.flatnonzero(np.append(True, (picked[1:] != picked[:-1]) | (whole[1:] != whole[:-1] + 1)))
        start, picked, n = whole[cut], picked[cut], np.diff(np.append(cut, len(whole)))
        piece = np.searchsorted(first, start, "right") - 1
        covered = mix(names.of(start, n + length - 1) + (picked - start).astype(np.uint64) * _MIXED)
        found.append(pd.DataFrame({"row": row[piece], "start": start - first[piece] + offset[piece], "n": n,
                                   "short": names.of(picked, length // 2).view(np.int64), "long": covered.view(np.int64)}))
    return pd.concat(found, ignore_index=True)


def named_windows(texts: list[bytes], runs: list[list], length: int) -> pd.DataFrame:
    """Single windows of the given runs ``(start, n)`` of each text, named by their two halves."""
    found = [pd.DataFrame({"row": [], "start": [], "n": [], "short": [], "long": []}, dtype=np.int64)]
    starts = [np.unique(np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in of_text])) for of_text in runs]
    half = length // 2
    for data, row, first, offset in _slices(texts, length):
        names, ends = Names(data), np.append(first[1:], len(data))
        for r, a, b, o in zip(row, first, ends, offset):
            start = starts[r]
            start = start[np.searchsorted(start, o):np.searchsorted(start, o + b - a - length, "right")]
            at = start - o + a
            found.append(pd.DataFrame({"row": r, "start": start, "n": 1, "short": names.of(at, half).view(np.int64),
                                       "long": names.of(at + half, length - half).view(np.int64)}))
    return pd.concat(found, ignore_index=True)


def _placed(batch: pd.DataFrame, named: pd.DataFrame) -> pd.DataFrame:
    rows = named.pop("row").to_numpy(np.int64)
    named.insert(0, "doc_id", batch["doc_id"].array[rows])
    named.insert(1, "text_id", batch["text_id"].to_numpy()[rows])
    return named


def _compared(named: DataFrame, borders: bool) -> DataFrame:
    """Rows whose ``short`` and ``long`` names a neighbour in the sorted order shares (``whole``).

    With ``borders``, also those with a neighbour that shares only ``short``
    (``border``); each ``long`` name not alone under its ``short`` has such a row.
    """
    keys = ["short", "long", *_PLACE]

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.assign(whole=False, border=False, edge=False)
            if last is None:
                rows.loc[0, "edge"] = True
            else:
                rows = pd.concat([last, rows], ignore_index=True)
            short, long = rows["short"].to_numpy(), rows["long"].to_numpy()
            short, long = short[1:] == short[:-1], long[1:] == long[:-1]
            for name, same in (("whole", short & long), ("border", short & ~long)):
                rows[name] |= np.append(same, False) | np.append(False, same)
            last = rows.iloc[-1:]
            rows = rows.iloc[:-1]
            yield rows[rows["whole"] | rows["edge"] | (rows["border"] & borders)]
        if last is not None:
            yield last.assign(edge=True)

    found = written(named.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .mapInPandas(neighbours, f"{_NAMED}, whole boolean, border boolean, edge boolean"))
    # the first and last row of each range, at most two per partition, also meet those of the next ranges
    order = Window.orderBy(*keys)
    near = [F.struct(step("short").over(order).alias("short"), step("long").over(order).alias("long")) for step in (F.lag, F.lead)]
    edges = found.filter("edge").select("*", F.array(*near).alias("near")).select(
        *_PLACE, "n", F.expr("whole OR exists(near, x -> x.short <=> short AND x.long <=> long)").alias("whole"),
        F.expr("border OR exists(near, x -> x.short <=> short AND NOT x.long <=> long)").alias("border"))
    return found.filter("NOT edge").select(*_PLACE, "n", "whole", "border").union(edges)


def _run_lists(runs: DataFrame) -> DataFrame:
    """The ``(start, n)`` of each text as one list ``runs``."""
    return written(runs.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")))


def _with_runs(texts: DataFrame, lists: DataFrame, how: str = "inner") -> DataFrame:
    """Texts with their list of runs."""
    lists = lists.withColumnsRenamed({"doc_id": "_doc", "text_id": "_text"})
    return texts.join(lists, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text")), how).drop("_doc", "_text")


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_id, start, n``: runs of ``n`` starts whose next ``length`` bytes also start elsewhere."""
    texts = docs.select("doc_id", text_id(F.col("text")).alias("text_id"), F.col("text").cast("binary").alias("data")).filter(
        F.length("data") >= length)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_batches(batches):
            yield _placed(part, named_runs(list(part["data"]), length))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in small_batches(batches):
            yield _placed(part, named_windows(list(part["data"]), list(part["runs"]), length))

    first = _compared(texts.mapInPandas(runs, _NAMED), borders=True)
    lists = _run_lists(first.filter("border"))
    second = _compared(_with_runs(with_known_keys(texts, lists, ["doc_id", "text_id"]), lists).mapInPandas(windows, _NAMED), borders=False)
    return first.union(second).filter("whole").select(*_PLACE, "n")


def _without(data: bytes, runs: list, length: int) -> tuple[bytes, int, int]:
    """What is left of ``data``, and how many bytes went in how many pieces."""
    change = np.zeros(len(data) + 1, np.int64)
    start, n = np.array([(r["start"], r["n"]) for r in runs]).T
    np.add.at(change, start, 1)
    np.add.at(change, start + n + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()),
            int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row.

    Each byte is removed that a string of ``length`` bytes covers which also
    starts anywhere else, be it in the same text or overlapping itself.
    ``kept`` holds the other bytes; it is binary, as a character may be cut.
    """
    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            left, removed, spans = zip(*((d, 0, 0) if r is None else _without(d, r, length) for d, r in zip(batch["data"], batch["runs"])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(d) for d in batch["data"]],
                                "n_removed": removed, "n_spans": spans, "kept": left})

    texts = docs.select("doc_id", text_id(F.col("text")).alias("text_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    lists = _run_lists(repeated_windows(docs, length))
    # only texts that may lose something have to move to their list
    texts = mark_known_keys(texts, lists, ["doc_id", "text_id"], "known")
    cut = _with_runs(texts.filter("known"), lists, "left").select("doc_id", "data", "runs").mapInPandas(
        kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    return cut.union(texts.filter("NOT known").select("doc_id", F.length("data").cast("long"), none, none, "data"))
