"""Collocations against plain counts of all phrases."""

import random
import re
import string
from collections import Counter, defaultdict

from riskwise.llm import phrases
from riskwise.llm.phrases import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(rows, least=10, top=2000, longest=3):
    f = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, count in f.items():
        total = sum(c for p, c in count.items() if len(p) == 1)
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q for p, longer in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if 100 * longer >= 50 * count[q := p[i:i + n]]}
        ranked = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def result(df, **limits):
    return sorted(tuple(r) for r in collocations(df, **limits).collect())


def made_up(n, seed=1):
    """Texts of few different words, with a phrase that always stands together."""
    rng = random.Random(seed)
    vocabulary = ["été", "a", "b", "New", "york", "X\x00y", "the", "of", "long-word", " "]
    return [(rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\t", ", ", "\r\n", " "])
             for _ in range(rng.randrange(90))) + " New York City" * (i % 3)) for i in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")


def test_matches_plain_counts(spark):
    rows = made_up(150) + [("en", None), ("en", ""), ("de", ",.;"), ("de", "a"), ("fr", "la " * 5000)] + made_up(40)
    assert result(table(spark, rows)) == by_hand(rows)
    assert result(table(spark, rows), top=5) == by_hand(rows, top=5)
    assert result(table(spark, rows), longest=4, least=4) == by_hand(rows, longest=4, least=4)


def test_long_texts_and_a_full_filter_change_nothing(spark, monkeypatch):
    rows = made_up(60)
    monkeypatch.setattr(phrases, "SLICE", 100)
    monkeypatch.setattr(phrases, "FILTER_BITS", 15)
    assert result(table(spark, rows), least=2) == by_hand(rows, least=2)
    text = b"a b\nc" * 100 + b"d" * 300 + b"\n" + b"e" * 50
    parts = list(phrases._parts(text))
    assert b"".join(parts) == text and sorted(map(len, parts))[-2] <= 100


def test_matches_plain_counts_on_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(docs) == by_hand([(r.lang, r.text) for r in docs.select("lang", "text").collect()])


def test_empty_table_and_clashing_columns(spark):
    assert result(table(spark, [])) == []
    rows = made_up(60)
    assert result(table(spark, rows).selectExpr("*", "1 AS n", "'x' AS phrase", "2 AS chunk", "3 AS rank")) == by_hand(rows)
