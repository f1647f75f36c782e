"""Benchmark passages against a plain-Python window search."""

import re
import string

from riskwise.llm.decontaminate import clean_documents, contamination

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_hand(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    sizes = {len(x) for x in windows}
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if got := windows.get(tuple(w[k:k + n])):
                    found |= got
                    hit.update(range(k, k + n))
        out[i] = (len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def result(docs, items):
    return {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated)
            for r in contamination(docs, items).collect()}


TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen Fifteen"
ITEMS = [(1, TEXT), (2, "short item"), (3, None), (4, "... !"), (5, "été a1 " * 10), (6, TEXT), (2, "short item")]
DOCS = [
    (1, TEXT.upper().replace(" ", ", ")), (2, "zero " + TEXT[4:]), (3, "a short item, a Short-Item"),
    (4, None), (5, ""), (6, "?!"), (7, "filler " * 300 + TEXT), (8, "ÉTÉ A1 " * 9), (9, "été A1 " * 9),
    (10, " ".join(TEXT.split()[:13]) + " gap " + " ".join(TEXT.split()[2:])), (11, "item short"),
    (12, " ".join(f"w{i}" for i in range(20000)) + " short item"),
]


def test_matches_plain_search(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert result(documents(DOCS), items) == by_hand(DOCS, ITEMS)


def test_shuffled_words_are_near_matches(spark, documents):
    items = spark.createDataFrame([(1, TEXT)], "item_id long, text string")
    turned = " ".join(sorted(TEXT.split()))
    row = contamination(documents([(1, turned)]), items).first()
    assert row.n_hit == 0 and row.n_near_items == 1 and not row.contaminated


def test_empty_tables(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert result(documents([]), items) == {}
    assert result(documents(DOCS), items.limit(0)) == by_hand(DOCS, [])


def test_cleaning_keeps_columns_and_clean_rows(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(DOCS + [(None, "no id")]).selectExpr("*", "1 AS item_id", "2 AS start", "3 AS words")
    kept = clean_documents(docs, items)
    assert kept.columns == docs.columns
    bad = {i for i, r in by_hand(DOCS, ITEMS).items() if r[3]}
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in DOCS} - bad | {None}


def test_matches_plain_search_on_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    rows = [[tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    assert result(docs, items) == by_hand(*rows)
