"""Tokenize documents into compressed blocks of ids, and read them back.

Documents are put in ascending ``doc_id`` order over many partitions.  Each
partition cuts its token ids into blocks at document ends; a block is coded on
its own and carries a checksum, so it can be read, checked or lost alone.
Blocks are rows of a table that Spark writes, which keeps commits and retries
with the storage layer.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from riskwise.llm.common import text_id
from riskwise.llm.id_coder import decode, encode

END = 2
#: Ids after which a block ends with its current document.
BLOCK_IDS = 1 << 20
#: Word pieces whose ids a worker remembers.
REMEMBERED = 800_000
BLOCKS = "part int, block int, doc_ids array<long>, counts array<long>, n_ids long, ids binary"
#: Texts are encoded in slices of about so many characters; the larger, the fewer times a word is looked up.
SLICE_CHARS = 4_000_000
#: White space on both sides of a space.
_SPLIT_RUN = re.compile(r" \s(?<=\s \s)")
_MARKS = ".,;:!?"


def _joined(ids: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the runs of ``ids`` that end at ``ends``, those at ``places`` one after the other, and where each then ends."""
    starts = np.where(places > 0, ends[places - 1], 0)
    sizes = ends[places] - starts
    after = sizes.cumsum()
    at = np.repeat(starts - after + sizes, sizes)
    at += np.arange(len(at))
    return ids[at], after


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Ids of texts, looked up by the pieces between single spaces.

    The tokenizer never joins a space to what stands before it, so a text may
    be cut there, except inside a longer run of white space; texts with such
    runs are encoded whole.  It never joins a letter to a mark either, so the
    marks that end a word are looked up on their own.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keep(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember the ids of new pieces, which follow one another."""
        n = len(self.known)
        used = int(self.ends[n - 1]) if n else 0
        while used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while n + len(pieces) > len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.ids[used:used + len(ids)] = ids
        self.ends[n:n + len(pieces)] = used + counts.cumsum()
        self.known.update(zip(pieces, range(n, n + len(pieces))))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words after a space many at once, told apart by the ids that begin with a space."""
        words = [p for p in pieces if p.split() == [p[1:]]]
        for start in range(0, len(words), 1000):
            part = words[start:start + 1000]
            ids = self._whole(["".join(part)])[0]
            begins = np.flatnonzero(self.spaced[ids])
            if len(begins) == len(part):
                self._keep(part, ids, np.diff(np.append(begins, len(ids))))
        others = [p for p in pieces if p not in self.known]
        if others:
            found = self._whole(others)
            self._keep(others, np.concatenate(found), np.array([len(x) for x in found]))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of pieces are kept."""
        new = dict.fromkeys(p for p in pieces if p not in self.known)
        if new:
            self._learn([*new])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _by_word(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        offsets, coded = split.offsets.to_numpy(), split.values.dictionary_encode()
        words, order = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        stems = pc.ascii_rtrim(words, _MARKS)
        stems = pc.if_else(pc.match_substring_regex(stems, "[A-Za-z0-9]$"), stems, words)
        marks = pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy()
        marked = np.flatnonzero(marks)
        stems = stems.dictionary_encode()

        # each word is a stem and its marks; the first of a text has no space before it and is taken as it is
        parts = np.full((len(words) + len(texts), 2), self._places([""])[0])
        parts[:len(words), 0] = self._places([" " + x for x in _strings(stems.dictionary)])[stems.indices.to_numpy()]
        parts[marked, 1] = self._places([x[-n:] for x, n in zip(_strings(words.take(pa.array(marked))), marks[marked])])
        parts[len(words):, 0] = self._places(_strings(split.values.take(pa.array(offsets[:-1]))))
        order[offsets[:-1]] = np.arange(len(words), len(parts))

        ids, ends = _joined(self.ids, self.ends, parts.ravel())
        ids, ends = _joined(ids, ends[1::2], order)
        return np.split(ids, ends[offsets[1:-1] - 1])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        runs = [bool(_SPLIT_RUN.search(t)) for t in texts]
        whole, cut = ([t for t, run in zip(texts, runs) if run is kind] for kind in (True, False))
        found = {True: iter(self._whole(whole)), False: iter(self._by_word(cut) if cut else ())}
        return [next(found[run]) for run in runs]


@lru_cache(maxsize=2)
def _cache(tokenizer: str) -> WordCache:
    return WordCache(tokenizer)


def token_blocks(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Blocks of coded ids of all documents, each document ended by id 2.

    ``part`` and ``block`` number the blocks in ascending ``doc_id`` order;
    rows without an id come first, rows that share one are ordered by text.
    NULL texts are empty.  A document never spans two blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = _cache(shared.value), TaskContext.get().partitionId()
        docs_in, ids, size, block = [], [], 0, 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [docs_in],
                                 "counts": [[len(x) for x in ids]], "n_ids": [size],
                                 "ids": [encode(np.concatenate(ids))]})

        for batch in batches:
            texts = batch["text"].fillna("")
            for _, rows in batch.assign(text=texts).groupby(texts.str.len().cumsum() // SLICE_CHARS):
                for doc, found in zip(rows["doc_id"], words.encode(rows["text"].tolist())):
                    docs_in.append(None if pd.isna(doc) else int(doc))
                    ids.append(np.append(found, np.uint32(END)))
                    size += len(ids[-1])
                    if size >= BLOCK_IDS:
                        yield closed()
                        docs_in, ids, size, block = [], [], 0, block + 1
        if ids:
            yield closed()

    return (docs.select("doc_id", "text").withColumn("tie", text_id(F.col("text")))
            .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
            .select("doc_id", "text").mapInPandas(blocks, BLOCKS))


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the blocks of all documents as a table under ``path``."""
    token_blocks(docs, tokenizer_file).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``part, block, place, doc_id, ids`` of every document of a written table."""
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.split(decode(row.ids).astype(np.int32), np.cumsum(row.counts)[:-1])
                yield pd.DataFrame({"part": row.part, "block": row.block, "place": np.arange(len(ids)),
                                    "doc_id": pd.array(row.doc_ids, "Int64"), "ids": ids})

    return _stored(spark, path).mapInPandas(texts, "part int, block int, place int, doc_id long, ids array<int>")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from its block.

    ``start`` counts the ids of all documents before it.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = decode(row.ids).astype("<u4"), np.cumsum(row.counts)
                starts = ends - row.counts
                yield pd.DataFrame({"part": row.part, "block": row.block, "doc_id": pd.array(row.doc_ids, "Int64"),
                                    "inside": starts, "n_tokens": row.counts,
                                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    sizes = _stored(spark, path).select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block")
    starts = sizes.withColumn("before", F.sum("n_ids").over(inside) - F.col("n_ids")).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("before")).alias("base"))
    found = _stored(spark, path).mapInPandas(
        sums, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
