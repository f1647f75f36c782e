"""Similarity classes against comparing all pairs."""

import random
import string

from riskwise.llm.similar_sets import _slot_rows, one_of_each, similar_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = (text or "").translate(LOWER).encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    holders, seen, lead = {}, {}, {i: i for i, _ in rows}

    def find(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i, s in sets:
        for j in {j for x in s for j in holders.get(x, ())}:
            other = seen[j]
            both = len(s & other)
            if 100 * both >= 75 * (len(s) + len(other) - both):
                a, b = sorted((find(i), find(j)))
                lead[b] = a
        for x in s:
            holders.setdefault(x, []).append(i)
        seen[i] = s
    return {(i, len(s), find(i)) for i, s in sets}


def result(df):
    return {tuple(r) for r in similar_documents(df).select("doc_id", "n_shingles", "component_id").collect()}


def copies(rng, n, words=60, edits=3):
    """Copies of one made-up text with a few words changed, some of them copies of copies."""
    texts = [[f"w{rng.randrange(5000)}" for _ in range(words)]]
    while len(texts) < n:
        new = list(rng.choice(texts))
        for _ in range(rng.randrange(edits)):
            new[rng.randrange(words)] = f"w{rng.randrange(5000)}"
        texts.append(new)
    return [" ".join(t) for t in texts]


def test_matches_all_pairs(documents):
    rng = random.Random(3)
    texts = [t for k in range(12) for t in copies(rng, 2 + 6 * k, words=8 + 9 * k)]
    texts += [None, "", " \n", "one", "One ", "two words", "a b c d", "a b c d e", "a b c d e f", "É b c d e", "é b c d e"]
    texts += ["long " * 30000, " ".join(f"v{i}" for i in range(20000)), " ".join(f"v{i}" for i in range(19000))]
    passage = " ".join(f"p{i}" for i in range(40))
    texts += [f"{passage} x{i}" if i % 2 else f"x{i} y{i} z{i} {passage} a{i} b{i} c{i} d{i}" for i in range(80)]
    rng.shuffle(texts)
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    assert result(documents(rows)) == by_hand(rows)


def test_odd_ids(documents):
    text = "some words that are long enough to be shingled twice"
    got = sorted(map(tuple, similar_documents(documents([(None, text), (5, text), (5, text), (None, "alone"), (7, "")])).collect()), key=str)
    assert got == sorted([(None, 6, 5), (5, 6, 5), (5, 6, 5), (None, 1, None), (7, 0, 7)], key=str)
    assert similar_documents(documents([])).count() == 0


def test_one_document_of_each_class_stays(documents):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents([(3, text), (2, text + " end"), (9, "other"), (None, None), (4, None), (5, "")]).selectExpr("*", "1 AS component_id", "2 AS n")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns or set(kept.columns) == set(docs.columns)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 9]


def test_matches_all_pairs_on_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(docs) == by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_near_copies_with_partly_equal_signatures(documents):
    # The signatures of these two sets have the same low 16 bits.
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{text} e57"), (2, f"{text} e112")]
    assert result(documents(rows)) == by_hand(rows) == {(1, 57, 1), (2, 57, 1)}


def test_more_slots_do_not_mean_more_rows(documents):
    docs = documents([(i, " ".join(f"w{i}x{k}" for k in range(5000))) for i in range(20)]).coalesce(1)
    assert _slot_rows(docs, 20).count() == _slot_rows(docs, 28).count() == 512
