"""Range coder for token ids with adaptive predictions of order 0 to 2.

A block of ids is cut into equal lanes that are coded side by side, one id of
every lane per step.  The last two ids of a lane predict the next one twice:
from both of them and from the last alone.  How often each prediction was
right lately sets the odds of three cases (first right, second right, neither),
and only in the third is the id itself coded, by its adaptive frequency.  All
lanes share one model, which learns from a step once the step is coded, so the
decoder can follow.  Every block starts from an empty model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"idr2"
_IDS = 1 << 16
#: Frequencies of cases add up to 2 ** 12, those of ids to 2 ** 20.
_CASE_UNIT, _ID_UNIT = 12, 20
_CASE_BITS, _ID_BITS = np.uint64(_CASE_UNIT), np.uint64(_ID_UNIT)
#: Lanes put out 32 bits whenever their range gets narrower than that.
_WORD, _LEAST = np.uint64(32), np.uint64(1 << 32)


class _Model:
    """Predictions are kept as ``4 * id + sure``, with how sure they are from 0 to 3."""

    def __init__(self) -> None:
        self.pair, self.single = np.zeros(1 << 18, np.int32), np.zeros(_IDS, np.int32)
        self.cases, self.counts = np.ones(48, np.int64), np.zeros(_IDS, np.int64)
        self.new_cases: list[np.ndarray] = []
        self.new_ids: list[np.ndarray] = []
        self.step = 0
        self.refresh_cases()
        self.refresh_ids()

    def refresh_cases(self) -> None:
        if self.new_cases:
            self.cases += np.bincount(np.concatenate(self.new_cases), minlength=48)
            self.new_cases = []
        size = _frequencies(self.cases.reshape(16, 3), 1 << _CASE_UNIT)
        self.case_size = size.ravel().astype(np.uint64)
        self.case_start = (size.cumsum(1) - size).ravel().astype(np.uint64)

    def refresh_ids(self) -> None:
        """One more entry, the whole unit, stands for ids that a prediction gave."""
        if self.new_ids:
            self.counts += np.bincount(np.concatenate(self.new_ids), minlength=_IDS)
            self.new_ids = []
        self.sizes = _frequencies(self.counts[None, :], 1 << _ID_UNIT)[0]
        self.id_size = np.append(self.sizes, 1 << _ID_UNIT).astype(np.uint32)
        self.id_start = np.append(self.sizes.cumsum() - self.sizes, 0).astype(np.uint32)

    def guess(self, last: np.ndarray, before: np.ndarray) -> None:
        self.last, self.slot = last, (last * 40503 + before * 9973) & 0x3FFFF
        self.by_pair, self.by_last = _at(self.pair, self.slot), _at(self.single, last)
        self.first, self.second = self.by_pair >> 2, self.by_last >> 2
        self.sure = ((self.by_pair & 3) * 4 + (self.by_last & 3)) * 3

    def learn(self, ids: np.ndarray, case: np.ndarray) -> None:
        """``case``: the place of each lane's case in the table of cases."""
        ids, known = ids.astype(np.int32), ids.astype(np.int32) << 2
        self.pair[self.slot] = np.where(self.first == ids, np.minimum(self.by_pair + 1, known + 3), known)
        self.single[self.last] = np.where(self.second == ids, np.minimum(self.by_last + 1, known + 3), known)
        self.new_cases.append(case)
        self.new_ids.append(ids)
        self.step += 1
        doubled = self.step & self.step - 1 == 0
        if doubled or self.step % 8 == 0:
            self.refresh_cases()
        if doubled or self.step % 128 == 0:
            self.refresh_ids()


def _at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Entries of a table; clipping is numpy's fastest way to look them up."""
    return table.take(places, mode="clip")


def _frequencies(counts: np.ndarray, unit: int) -> np.ndarray:
    """Rows of counts as frequencies of at least 1 that add up to the unit."""
    share = (unit - counts.shape[1]) / np.maximum(counts.sum(1, keepdims=True), 1)
    out = 1 + (counts * share).astype(np.int64)
    out[np.arange(len(out)), counts.argmax(1)] += unit - out.sum(1)
    return out


def encode(ids: np.ndarray) -> bytes:
    """One checksummed block of ids from 0 to 65535."""
    if len(ids) and (int(ids.max()) >= _IDS or int(ids.min()) < 0):
        raise ValueError("ids must lie between 0 and 65535")
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model()
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, at = np.zeros((steps + 2, lanes), np.uint64), np.ones(lanes, np.int64)

    def moved(by: np.ndarray | np.uint64) -> np.ndarray:
        """The lower ends after a step up, with what runs over added to the words before."""
        ends = low + by
        over = np.flatnonzero(ends < low)
        words[at[over] - 1, over] += np.uint64(1)
        return ends

    last = before = np.zeros(lanes, np.int64)
    for now in table:
        model.guess(last, before)
        missed = model.first != now
        case = model.sure + missed + (missed & (model.second != now))
        coded = np.where(case - model.sure == 2, now, _IDS)
        part = width >> _CASE_BITS
        up = part * _at(model.case_start, case)
        part = part * _at(model.case_size, case) >> _ID_BITS
        low = moved(up + part * _at(model.id_start, coded))
        width = part * _at(model.id_size, coded)
        out = np.flatnonzero(width < _LEAST)
        words[at[out], out] = low[out] >> _WORD
        at[out] += 1
        low[out] <<= _WORD
        width[out] <<= _WORD
        model.learn(now, case)
        last, before = now, last
    words[at, np.arange(lanes)] = moved(_LEAST - np.uint64(1)) >> _WORD
    for k in range(int(at.max()), 0, -1):
        words[k - 1] += words[k] >> _WORD
    body = at.astype("<u4").tobytes() + words[1:].astype("<u4").T[np.arange(steps + 1) < at[:, None]].tobytes()
    return _HEAD.pack(_MAGIC, len(ids), lanes, len(body), zlib.crc32(body)) + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    if len(block) < _HEAD.size:
        raise ValueError("not a block of ids")
    magic, n, lanes, size, check = _HEAD.unpack_from(block)
    body = block[_HEAD.size:]
    if magic != _MAGIC or len(body) != size or zlib.crc32(body) != check:
        raise ValueError("damaged block of ids")
    lengths = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.append(np.frombuffer(body, "<u4", offset=4 * lanes), 0).astype(np.uint64)
    ends = lengths.cumsum()
    at = ends - lengths

    def following(rows: np.ndarray | slice) -> np.ndarray:
        """The next word of each lane, 0 after its last."""
        found = words[np.where(at[rows] < ends[rows], at[rows], -1)]
        at[rows] += 1
        return found

    code = following(slice(None)) << _WORD
    code |= following(slice(None))
    width, model, sizes = np.full(lanes, ~np.uint64(0)), _Model(), None
    steps = -(-n // lanes)
    table = np.zeros((steps, lanes), np.int64)
    last = before = np.zeros(lanes, np.int64)
    for step in range(steps):
        model.guess(last, before)
        if sizes is not model.sizes:
            sizes = model.sizes
            points = np.repeat(np.arange(_IDS, dtype=np.uint16), sizes)
        part = width >> _CASE_BITS
        case = (model.sure + (code >= part * _at(model.case_start, model.sure + 1))
                + (code >= part * _at(model.case_start, model.sure + 2)))
        code = code - part * _at(model.case_start, case)
        part = part * _at(model.case_size, case) >> _ID_BITS
        which = case - model.sure
        now, coded = np.where(which == 0, model.first, model.second), np.full(lanes, _IDS)
        rest = np.flatnonzero(which == 2)
        now[rest] = coded[rest] = _at(points, (code[rest] // part[rest]).astype(np.int64))
        code -= part * _at(model.id_start, coded)
        width = part * _at(model.id_size, coded)
        out = np.flatnonzero(width < _LEAST)
        width[out] <<= _WORD
        code[out] = code[out] << _WORD | following(out)
        table[step] = now
        model.learn(now, case)
        last, before = now, last
    return table.T.ravel()[:n].astype(np.uint32)
