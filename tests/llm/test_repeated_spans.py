"""Removal of repeated passages against a plain count of all strings."""

import random
from collections import Counter

from riskwise.llm import repeated_spans
from riskwise.llm.repeated_spans import named_runs, remove_repeats


def by_hand(rows, length=200):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def result(df, length=200):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                   for r in remove_repeats(df, length).collect()), key=repr)


def prose(seed, n):
    return "".join(random.Random(seed).choices("abcdeé ", k=n))


PASSAGE = prose(0, 260)
ROWS = [
    (1, prose(1, 300) + PASSAGE + prose(2, 300)),
    (2, PASSAGE[20:] + prose(3, 900)),
    (3, prose(4, 50) + PASSAGE[:210]),
    (4, PASSAGE[:150]),                                     # too short to repeat
    (5, "x" * 201), (6, "y" * 200), (7, "ab" * 150),        # these repeat themselves, but for the second
    (8, prose(5, 700)), (9, prose(5, 700)), (9, prose(5, 700)),
    (10, None), (11, ""), (12, "short"), (None, PASSAGE + "tail"), (None, PASSAGE + "end"),
]


def test_matches_plain_version(documents):
    assert result(documents(ROWS)) == by_hand(ROWS)
    assert result(documents(ROWS), 40) == by_hand(ROWS, 40)


def test_many_ranges_and_a_passage_that_most_texts_hold(documents, spark):
    rows = [(i, prose(100 + i, i % 90) + (PASSAGE if i % 4 else PASSAGE[i % 50:]) + prose(900 + i, 120)) for i in range(120)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert result(documents(rows)) == by_hand(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_long_texts_are_cut_without_loss(monkeypatch):
    monkeypatch.setattr(repeated_spans, "SLICE", 512)
    text = prose(7, 3000).encode()
    runs = named_runs([b"", text, text[:199]], 200)
    covered = sorted(i for r in runs.itertuples() for i in range(r.start, r.start + r.n))
    assert set(runs["row"]) == {1} and covered == list(range(len(text) - 199))


def test_empty_table_and_clashing_columns(documents):
    assert result(documents([])) == []
    extra = documents(ROWS).selectExpr("*", "1 AS start", "'x' AS runs", "2 AS n", "3 AS data", "4 AS text_id")
    assert result(extra) == by_hand(ROWS)
