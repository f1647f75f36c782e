"""Token files against the tokenizer itself; blocks against round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskwise.llm.id_coder import decode, encode
from riskwise.llm.token_files import WordCache, read_tokens, token_index, write_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = ["", " ", "  ", "a", " a  b   c ", "tab\t space \n new\n\n line \n", "x \t y\xa0 z  w", "don't stop, 123!",
         "naïve café 東京 🙂 \x1c \x1f", "<|endoftext|> and <|endoftext|>x", "a\0b \0 c", "trailing \n ", "\r\n \r\n a",
         "End.\nThe next, é.\n\nx.\n y!.\n,", "a,\t\nb.", "it's\n's.", "1.\n2,"]


@pytest.mark.parametrize("n", [0, 1, 63, 129, 5000, 300000])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 65536, n), np.zeros(n, int), np.minimum(rng.zipf(1.3, n), 50000)):
        assert (decode(encode(ids)) == ids).all()


def test_predictable_ids_take_little_room():
    assert len(encode(np.tile(np.arange(1000), 300))) < 300000 / 4


def test_damage_is_noticed():
    block = encode(np.arange(5000))
    with pytest.raises(ValueError):
        decode(block[:-7] + b"x" + block[-6:])
    with pytest.raises(ValueError):
        decode(block[:9])
    with pytest.raises(ValueError):
        encode(np.array([70000]))


def test_pieces_give_the_ids_of_whole_texts():
    whole = Tokenizer.from_file(FILE)
    cache = WordCache(open(FILE, encoding="utf-8").read())
    assert [x.tolist() for x in cache.encode(TEXTS)] == [whole.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_a_word_is_encoded_once_whatever_mark_ends_it():
    cache = WordCache(open(FILE, encoding="utf-8").read())
    cache.encode(["A word, a word. A word! Which word?", "No word; one word..."])
    assert [piece for piece in cache.known if "word" in piece] == [" word"]


def by_hand(rows):
    whole, out, start = Tokenizer.from_file(FILE), [], 0
    for i, text in sorted(rows):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_index_matches_tokenizer(spark, documents, scratch):
    rows = [(100 - i, t) for i, t in enumerate([*TEXTS, None, "long text " * 30000])]
    write_tokens(documents(rows).repartition(3), f"{scratch}/tokens-odd", FILE)
    assert sorted(map(tuple, token_index(spark, f"{scratch}/tokens-odd").collect())) == by_hand(rows)
    ids = {r.doc_id: r.ids for r in read_tokens(spark, f"{scratch}/tokens-odd").collect()}
    assert ids[97] == Tokenizer.from_file(FILE).encode(TEXTS[3]).ids + [2]


def test_missing_ids_repeated_rows_and_empty_table(spark, documents, scratch):
    write_tokens(documents([(None, "a"), (1, "b"), (1, "b"), (1, "c")]).selectExpr("*", "1 AS part"), f"{scratch}/tokens-rep", FILE)
    rows = token_index(spark, f"{scratch}/tokens-rep").collect()
    assert sorted(r.start for r in rows) == [0, 2, 4, 6] and [r.start for r in rows if r.doc_id is None] == [0]
    write_tokens(documents([]), f"{scratch}/tokens-none", FILE)
    assert token_index(spark, f"{scratch}/tokens-none").count() == 0


def test_index_matches_tokenizer_on_corpus(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    write_tokens(docs, f"{scratch}/tokens-all", FILE)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, token_index(spark, f"{scratch}/tokens-all").collect())) == by_hand(rows)
