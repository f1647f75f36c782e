"""Phrases whose words stand together more often than their parts suggest.

Counting uses prefix-free parsing.  Words that their own hash selects cut every
text into chunks, so copies of a passage give equal chunks wherever they stand.
Chunks overlap by one word less than the longest phrase; a phrase belongs to
the chunk that its first word belongs to, so none is missed or counted twice.
Only the dictionary of different chunks is searched for phrases, each counted
as often as the parse uses its chunk.

A phrase can be frequent only if both phrases of one word less in it are.  A
bitmap of fixed size carries those to the next pass; where it fills up, more
phrases are counted than need be, but no result changes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwise.llm.byte_names import mix
from riskwise.llm.common import written

#: What ends a piece of text; phrases never reach across.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
LEAST, LONGEST, TOP = 10, 3, 2000
#: One word in so many ends a chunk; without any, a chunk ends after LONG_CHUNK words.
CHUNK_WORDS, LONG_CHUNK = 16, 1024
#: Bits of the filter between passes (2 ** 27: 16 MB), and bytes of text handled at once.
FILTER_BITS, SLICE = 27, 1 << 20
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + SEPARATORS + b"\t",
                         string.ascii_lowercase.encode() + b"\n" * len(SEPARATORS) + b" ")
_PLACES = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)
_LETTERS = mix(np.arange(1001, 1257, dtype=np.uint64))


class Words:
    """The words of several texts, as numpy arrays over one clean copy of them.

    ``data`` holds every word and one byte after it: a space, or a line feed
    where its piece ends.
    """

    def __init__(self, texts: list[bytes]) -> None:
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        inside = (raw != 32) & (raw != 10)
        start = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        end = np.flatnonzero(~inside & np.append(False, inside[:-1]))
        pieces, ends = np.cumsum(raw == 10), np.cumsum([len(t) + 1 for t in texts])
        self.text, self.piece = np.searchsorted(ends, start, "right"), pieces[start]
        self.length = end - start
        last = np.append(self.piece[1:] != self.piece[:-1], True)[:len(start)]
        raw = raw.copy()
        raw[end] = np.where(last, 10, 32)
        inside[end] = True
        self.data = raw[inside]
        self.start = np.cumsum(self.length + 1) - self.length - 1
        place = np.arange(len(self.data)) - np.repeat(self.start, self.length + 1)
        letters = _LETTERS[self.data] * _PLACES[place & 1023]
        letters[self.start + self.length] = 0
        self.code = mix(np.add.reduceat(letters, self.start)) if len(start) else np.zeros(0, np.uint64)

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``n`` words, and the phrases' hashes."""
        count = max(len(self.start) - n + 1, 0)
        code = np.zeros(count, np.uint64)
        for k in range(n):
            code = mix(code + self.code[k:k + count]) if n > 1 else self.code
        first = np.flatnonzero(self.piece[:count] == self.piece[n - 1:n - 1 + count])
        return first, code[first]


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a very long text where pieces end."""
    while len(text) > SLICE:
        cut = text.rfind(b"\n", 0, SLICE) + 1 or text.find(b"\n", SLICE) + 1 or len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def chunks(texts: list[bytes], overlap: int) -> Iterator[tuple[bytes, int]]:
    """Chunks of the texts, each with the number of words that are its own; more follow it, if its piece goes on."""
    words = Words(texts)
    total = len(words.start)
    if not total:
        return
    new = np.append(True, words.text[1:] != words.text[:-1])
    number = np.arange(total) - np.maximum.accumulate(np.where(new, np.arange(total), 0))
    ends = (words.code % np.uint64(CHUNK_WORDS) == 0) | (number % LONG_CHUNK == LONG_CHUNK - 1) | np.append(new[1:], True)
    last = np.flatnonzero(ends)
    first, to = np.append(0, last[:-1] + 1), last.copy()
    for k in range(1, overlap + 1):
        after = np.minimum(last + k, total - 1)
        to += (last + k < total) & (words.piece[after] == words.piece[last])
    data = words.data.tobytes()
    for a, b, own in zip(words.start[first].tolist(), (words.start[to] + words.length[to]).tolist(), (last - first + 1).tolist()):
        yield data[a:b], own


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """``lang, chunk, own, uses``: different chunks of all texts and how often the parse uses them."""
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                waiting, size = [], 0
                for part in [*(p for t in rows["data"] for p in _parts(t.translate(_PLAIN))), None]:
                    if waiting and (part is None or size + len(part) > SLICE):
                        found = pd.DataFrame(chunks(waiting, overlap), columns=["chunk", "own"])
                        yield found.assign(lang=lang)
                        waiting, size = [], 0
                    if part is not None:
                        waiting.append(part)
                        size += len(part)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("data"))
    return (texts.filter("data IS NOT NULL").mapInPandas(parsed, "chunk binary, own int, lang string")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("uses")))


def _filter_bits(frequent: DataFrame) -> np.ndarray:
    """Bitmap of the phrases' hashes; its size doesn't depend on their number."""
    slot = F.shiftrightunsigned("code", 64 - FILTER_BITS) + 1
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in (frequent.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator()):
        bits[(row.bucket - 1) * 4096:][:4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def counted(dictionary: DataFrame, n: int, shorter: DataFrame | None) -> DataFrame:
    """``lang, phrase, code, f`` of the phrases of ``n`` words; with ``shorter``, only where both parts may be in it."""
    bits = None if shorter is None else dictionary.sparkSession.sparkContext.broadcast(_filter_bits(shorter))

    def known(code: np.ndarray) -> np.ndarray:
        slot = (code >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return bits.value[slot >> 3] >> (slot & 7) & 1 == 1

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                words = Words(list(rows["chunk"]))
                first, code = words.phrases(n)
                own, uses = rows["own"].to_numpy(), rows["uses"].to_numpy()
                number = first - np.searchsorted(words.text, words.text[first])
                keep = number < own[words.text[first]]
                if bits is not None:
                    part, parts = words.phrases(n - 1)
                    may = np.zeros(len(words.start) + 1, bool)
                    may[part] = known(parts)
                    keep &= may[first] & may[first + 1]
                first, code = first[keep], code[keep]
                code, where, group = np.unique(code, return_index=True, return_inverse=True)
                f = np.zeros(len(code), np.int64)
                np.add.at(f, group, uses[words.text[first]])
                start, last = words.start[first[where]], first[where] + n - 1
                data = words.data.tobytes()
                phrases = [data[a:b] for a, b in zip(start.tolist(), (words.start[last] + words.length[last]).tolist())]
                yield pd.DataFrame({"lang": lang, "phrase": phrases, "code": code.view(np.int64), "f": f})

    return (dictionary.mapInPandas(found, "lang string, phrase binary, code long, f long")
            .groupBy("lang", "phrase", "code").agg(F.sum("f").alias("f"))
            .withColumn("phrase", F.col("phrase").cast("string")))


def _inner(words: Column, longest: int) -> Column:
    """Phrases of two words or more within a longer one."""
    return F.flatten(F.array(*[
        F.transform(F.filter(F.sequence(F.lit(1), F.lit(longest)), lambda i: (i + n - 1 <= F.size(words)) & (n < F.size(words))),
                    lambda i: F.array_join(F.slice(words, i, F.lit(n)), " ")) for n in range(2, longest)]))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts the phrase, ``n`` all words of the language.  The phrase is cut
    in two where that gives the lowest score ``1000000 * a * a / (l * r)``,
    rounded down; ``l`` and ``r`` count the two parts.  Phrases found fewer than
    ``least`` times are left out, as are those that stand within one longer
    phrase at least half of the time.  Texts without a language count as
    ``und``; NULL texts and texts without words add nothing.
    """
    dictionary = written(chunk_dictionary(docs, longest - 1))
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("uses")).alias("n"))
    tables = []
    for n in range(1, longest + 1):
        tables.append(written(counted(dictionary, n, tables[-1] if tables else None).filter(F.col("f") >= least)
                              .withColumn("size", F.lit(n))))
    frequent = tables[0]
    for table in tables[1:]:
        frequent = frequent.union(table)
    frequent = frequent.drop("code")
    words = F.split("phrase", " ")
    candidates = frequent.filter("size > 1").withColumnRenamed("f", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * a * a, l * r)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    within = (candidates.filter("size > 2").select("lang", F.explode(_inner(words, longest)).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    alone = scored.join(within, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 50 * a").drop("longer")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    # first within 64 shares of each language, so that no task ranks all phrases of a large one
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    few = alone.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    return (few.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
