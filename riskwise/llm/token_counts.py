"""Count the tokens of texts under a unigram vocabulary, without making them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming carries the best score and its piece count.
Ties are settled as unigram tokenizers do: the piece that starts first stays.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN = 10.0
REMEMBERED = 800_000
_RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary(dict):
    """Piece counts of words, computed once while they are remembered.

    Without pieces that have a space after another character, the best path
    passes every start of a space run, so words are counted apart.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.worst = min((s for _, s in pieces), default=0.0) - UNKNOWN
        self.bytes = byte_fallback
        self.apart = not any(SPACE in p.lstrip(SPACE) for p, _ in pieces)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        if len(self.automaton):
            for end, piece in self.automaton.iter(word):
                found[end].append(piece)
        best, unknown = [(0.0, 0)], [False]
        for end, pieces in enumerate(found, 1):
            top, count, strange = None, 0, False
            for size, score in pieces:
                before, n = best[end - size]
                if top is None or before + score > top:
                    top, count = before + score, n + 1
            if not any(size == 1 for size, _ in pieces):
                before, n = best[end - 1]
                if top is None or before + self.worst > top:
                    joined = unknown[end - 1] and not self.bytes
                    more = len(word[end - 1].encode()) if self.bytes else int(not joined)
                    top, count, strange = before + self.worst, n + more, True
            best.append((top, count))
            unknown.append(strange)
        if self.apart:
            self[word] = best[-1][1]
        return best[-1][1]

    def count(self, text: str | None) -> int:
        """Tokens of a text with a space put before it; none for NULL or empty."""
        if not text:
            return 0
        if not self.apart or not self.bytes:
            return self.__missing__(SPACE + text.replace(" ", SPACE))
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.__getitem__, _RUNS.findall(SPACE + text.replace(" ", SPACE))))
        return sum(map(self.__getitem__, (SPACE + text.replace(" ", " " + SPACE)).split(" ")))


def pieces_of(model_file: str) -> tuple[tuple[tuple[str, float], ...], bool]:
    """Pieces and scores of a vocabulary file, and whether it has byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in plain), any(map(model.is_byte, ids))


@lru_cache(maxsize=2)
def vocabulary(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> Vocabulary:
    return Vocabulary(pieces, byte_fallback)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens`` to every document; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces_of(model_file))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        words = vocabulary(*shared.value)
        return pd.Series([words.count(t) for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))
