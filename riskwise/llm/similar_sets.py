"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches 3/4.  The join returns classes, not pairs:

1. Shingles are counted in a table of slots.  A shingle that no other text has
   comes first in the global order, a very frequent one last, so only texts
   made mostly of shared shingles enter the index; equal sets enter once.
2. Each index list is met first by its most typical set alone.  Sets that
   link to it form classes, whose members need no further comparison.
3. What is left of a list is compared across classes, skipping by position
   (too little of either set remains) and by the distances to the typical set
   that step 2 has computed: if those differ by more than 1/4, the two sets
   cannot link.

No link between different classes is lost, so classes are exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.llm.common import small_batches, written
from riskwise.llm.components import connected

SHINGLE = 5
#: Slots per shingle of the corpus, at least, and the most slots there may be (2 ** 31: 256 MB as bits).
#: With one, half of a text's own shingles stay alone in their slots, twice what keeps it out of the index.
SLOTS_PER_SHINGLE, MAX_BITS = 1, 31
#: The slots are counted in 2 ** 9 parts, each in at most 36 MB.
PART_BITS = 9
#: Texts that make a shingle very frequent.
FREQUENT = 64
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a whole text's distinct shingles.

    Words are cut at ASCII blanks with A-Z lower-cased.  A text of fewer than
    five words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), SHINGLE)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += _mix(codes[k:len(codes) - width + k + 1] * _ODD[k])
    found = np.sort(_mix(total))
    return found[np.append(True, found[1:] != found[:-1])]


def _signature(found: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit sums that equal sets share."""
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (found, _mix(found * _ODD[1])))


def _slot_rows(docs: DataFrame, bits: int) -> DataFrame:
    """``part, filled, owners``: per thousand texts and part of the slots, the slots they fill and the filling sets.

    There are as many parts at any size, so the rows grow with the texts alone.  A slot passes on as many of the
    texts as make it very frequent: more would not change its bits.
    """
    shift = np.uint64(64 - bits)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, 1000):
            texts = {}
            for text in batch["text"]:
                found = shingles(text)
                texts.setdefault(_signature(found)[0], found)
            signs = np.fromiter(texts, np.int64, len(texts))
            keys = np.unique(np.concatenate([(found >> shift) << np.uint64(32) | np.uint64(i)
                                             for i, found in enumerate(texts.values())] or [np.zeros(0, np.uint64)]))
            slot = keys >> np.uint64(32)
            keys = keys[np.arange(len(keys)) - np.searchsorted(slot, slot) < FREQUENT]
            slot, owner = (keys >> np.uint64(32)).astype(np.uint32), signs[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)]
            part = slot >> np.uint32(bits - PART_BITS)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(keys) else np.zeros(0, np.int64)
            ends = np.append(starts[1:], len(keys))
            yield pd.DataFrame({"part": part[starts].astype(np.int64),
                                "filled": [slot[i:j].tobytes() for i, j in zip(starts, ends)],
                                "owners": [owner[i:j].tobytes() for i, j in zip(starts, ends)]})

    return docs.select("text").mapInPandas(fill, "part long, filled binary, owners binary")


def _slot_counts(docs: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the slots that two or more different sets fill, and of groups of 16 slots with a very frequent one.

    Sets are told apart by 64 bits of their signature.  A slot remembers its first set; copies of others may count
    again, which can only make it very frequent sooner.
    """
    size = 1 << bits - PART_BITS

    def total(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, texts = np.zeros(size, np.int64), np.zeros(size, np.uint8)
        for batch in batches:
            for filled, owners in zip(batch["filled"], batch["owners"]):
                slot, owner = np.frombuffer(filled, np.uint32) & np.uint32(size - 1), np.frombuffer(owners, np.int64)
                starts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
                others = np.add.reduceat(((texts[slot] == 0) | (owner != first[slot])).astype(np.int64), starts)
                slot, owner = slot[starts], owner[starts]
                first[slot] = np.where(texts[slot] == 0, owner, first[slot])
                texts[slot] = np.minimum(texts[slot] + others, FREQUENT)
        yield pd.DataFrame({"part": [key[0]], "shared": [np.packbits(texts > 1).tobytes()],
                            "frequent": [np.packbits(texts.reshape(-1, 16).max(1) >= FREQUENT).tobytes()]})

    rows = written(_slot_rows(docs, bits).groupBy("part").applyInPandas(total, "part long, shared binary, frequent binary"))
    shared, frequent = np.zeros((1 << bits) // 8, np.uint8), np.zeros((1 << bits) // 128, np.uint8)
    for row in rows.toLocalIterator():
        shared[row.part * size // 8:][:size // 8] = np.frombuffer(row.shared, np.uint8)
        frequent[row.part * size // 128:][:size // 128] = np.frombuffer(row.frequent, np.uint8)
    return shared, frequent


def shingle_sets(docs: DataFrame) -> DataFrame:
    """One row per document: its set's size and signature, and its index entries.

    ``entries`` are the shared shingles of the set's prefix in the global
    order; a set without any links with no different set and also has no
    ``hashes``.  ``rank`` is the position of the first entry.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BITS, max(20, int(size * SLOTS_PER_SHINGLE / 6).bit_length()))
    slots = docs.sparkSession.sparkContext.broadcast(_slot_counts(docs, bits))

    def of_text(text: str | None) -> tuple:
        found = shingles(text)
        n, (a, b) = len(found), _signature(found)
        shared, frequent = slots.value
        slot = (found >> np.uint64(64 - bits)).astype(np.int64)
        common = shared[slot >> 3] >> (7 - (slot & 7)) & 1
        prefix, alone = n - (3 * n + 3) // 4 + 1, n - int(common.sum())
        if not n or alone >= prefix:
            return n, a, b, alone, None, None
        group, common = slot >> 4, common.astype(bool)
        often = frequent[group >> 3] >> (7 - (group & 7)) & 1
        order = np.concatenate([found[common & (often == 0)], found[common & (often == 1)]])
        return n, a, b, alone, order[:prefix - alone].view(np.int64), found.view(np.int64)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, 1000):
            out = pd.DataFrame([of_text(t) for t in batch["text"]],
                               columns=["n_shingles", "sign_a", "sign_b", "rank", "entries", "hashes"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        sets, "doc_id long, n_shingles long, sign_a long, sign_b long, rank long, "
              "entries array<long>, hashes array<long>")


def _can_link(a: str, b: str) -> Column:
    """Whether enough of both sets is left from a common entry on."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.rank"), F.col(f"{b}.n") - F.col(f"{b}.rank"))
    return 7 * left >= 3 * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, overlap, united`` of distinct pairs of nodes."""
    one = sets.select(F.col("node").alias("a"), F.col("hashes").alias("_one"))
    two = sets.select(F.col("node").alias("b"), F.col("hashes").alias("_two"))
    both = pairs.join(one, "a").join(two, "b")
    overlap = F.size(F.array_intersect("_one", "_two"))
    return both.select("a", "b", overlap.alias("overlap"), (F.size("_one") + F.size("_two")).alias("sizes")).select(
        "a", "b", "overlap", (F.col("sizes") - F.col("overlap")).alias("united"))


LINKED = "100 * overlap >= 75 * united"


def link_classes(sets: DataFrame) -> DataFrame:
    """``node, component`` of the sets that link with a different one.

    ``sets``: ``node, n, rank, entries, hashes``, one row per different set.
    """
    lists = written(sets.select("node", "n", "rank", F.posexplode("entries").alias("i", "entry"))
                    .select("entry", "node", "n", (F.col("rank") + F.col("i")).alias("rank"),
                            (1 - F.col("rank") / F.col("n")).alias("typical")))
    heads = (lists.groupBy("entry").agg(F.max(F.struct("typical", -F.col("node"), "n", "rank")).alias("h"),
                                        F.count("*").alias("size"))
             .filter("size > 1").select("entry", (-F.col("h.col2")).alias("node"), "h.n", "h.rank"))
    met = (lists.alias("x").join(heads.alias("y"), "entry")
           .filter((F.col("x.node") != F.col("y.node")) & _can_link("x", "y"))
           .select(F.col("y.node").alias("a"), F.col("x.node").alias("b")).distinct())
    star = written(_compared(met, sets))
    links = star.filter(LINKED).select("a", "b")
    classes = connected(links)

    far = star.select(F.col("a").alias("head"), F.col("b").alias("node"), (1 - F.col("overlap") / F.col("united")).alias("gap"))
    headed = lists.join(heads.select("entry", F.col("node").alias("head")), "entry")
    known = (headed.join(far, ["head", "node"], "left").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node"))
             .withColumn("gap", F.when(F.col("node") == F.col("head"), 0.0).otherwise(F.col("gap")))
             .select("entry", "node", "n", "rank", "component", "gap"))
    known = written(known)
    main = (known.groupBy("entry", "component").agg(F.count("*").alias("k")).groupBy("entry")
            .agg(F.max(F.struct("k", "component")).alias("m"), F.count("*").alias("classes"))
            .filter("classes > 1").select("entry", F.col("m.component").alias("main")))
    open_lists = known.join(main, "entry")
    apart = F.coalesce(F.abs(F.col("x.gap") - F.col("y.gap")) <= 0.25 + 1e-9, F.lit(True))
    rest = (open_lists.filter("component != main").alias("x").join(open_lists.alias("y"), "entry")
            .filter((F.col("x.component") != F.col("y.component")) & _can_link("x", "y") & apart)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    more = written(_compared(rest, sets).filter(LINKED).select("a", "b"))
    return classes if more.isEmpty() else connected(links.union(more))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links reach, its own
    included.  Texts without words link with nothing.  Rows that share an id
    are one document for the links; a row without an id takes the class of its
    text, NULL if no other row has it.
    """
    every = written(shingle_sets(docs))
    nodes = written(every.filter("n_shingles > 0").groupBy("n_shingles", "sign_a", "sign_b")
                    .agg(F.min("doc_id").alias("node")))
    key = ["n_shingles", "sign_a", "sign_b"]
    sets = written(every.filter("entries IS NOT NULL").join(nodes, key)
                   .filter(F.col("doc_id") == F.col("node")).dropDuplicates([*key, "node"])
                   .select("node", F.col("n_shingles").alias("n"), "rank", "entries", "hashes"))
    named = nodes.join(link_classes(sets), "node", "left").select(
        *key, F.coalesce("component", "node").alias("component_id"))
    return every.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every class, columns unchanged.

    Documents without an id are kept; of rows that share an id, all are.
    """
    copies = (similar_documents(docs).filter(F.col("doc_id") != F.col("component_id"))
              .select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
