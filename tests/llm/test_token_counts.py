"""Counts against a unigram tokenizer with the same vocabulary."""

import os
import random

from tokenizers import Tokenizer, models

from riskwise.llm.token_counts import SPACE, Vocabulary, count_tokens, pieces_of

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = ["", " ", "a", "two words", " led by  many   spaces ", "line\nbreak\t", "naïve 東京 🙂🙂 x", "x" * 3000, "▁odd", "123,456.78"]


def tokenizer(pieces, byte_fallback):
    vocabulary = [("<unk>", 0.0)] + ([(f"<0x{i:02X}>", 0.0) for i in range(256)] if byte_fallback else []) + list(pieces)
    return Tokenizer(models.Unigram(vocabulary, 0, byte_fallback))


def test_counts_equal_the_tokenizer(spark, documents, sf001):
    whole = tokenizer(*pieces_of(FILE))
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect()]
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(list(enumerate(texts + [None]))), FILE).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (len(whole.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0), text[:50]
    assert got[len(texts)] == 0
    assert count_tokens(documents([]), FILE).count() == 0


def test_ties_and_unknown_characters():
    rng = random.Random(1)
    pieces = tuple({"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))): float(-rng.randint(1, 3)) for _ in range(40)}.items())
    for fallback in (False, True):
        mine, whole = Vocabulary(pieces, fallback), tokenizer(pieces, fallback)
        for _ in range(500):
            word = "".join(rng.choice("abcabcé") for _ in range(rng.randint(1, 12)))
            assert mine[word] == len(whole.encode(word).ids), word
