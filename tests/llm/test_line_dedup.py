"""Line deduplication against a plain-Python version."""

import string
from collections import defaultdict

from riskwise.llm import line_dedup
from riskwise.llm.line_dedup import drop_shared_lines, keep_bitmaps

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def by_hand(rows, min_length=20, min_documents=3):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(LOWER)].add(i)
    out = set()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(BLANKS).translate(LOWER)) < min_length
                or len(holders[k]) < min_documents or i == max(holders[k])]
        out.add((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def result(df):
    return {(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in drop_shared_lines(df).collect()}


SHARED = "Licensed under the example terms, version 2"
ROWS = [
    (1, f"{SHARED}\nown line of the first document\n{SHARED.upper()}"),
    (2, f"  {SHARED}\t\n\nshort"),
    (3, f"{SHARED}\n{SHARED}\ntail\n"),
    (4, "ÉTÉ à la plage avec des amis\nétÉ à la plage avec des amis"),
    (5, "été à la plage avec des amis"),
    (6, "Été à la plage avec des amis\n" + "long " * 20000),
    (7, None), (8, ""), (9, "\n"), (10, "exactly twenty chars\nx"), (11, "exactly twenty chars"),
    (12, "exactly twenty chars\r\n\x1fexactly twenty chars"),
]


def test_matches_plain_version(documents):
    assert result(documents(ROWS)) == by_hand(ROWS)


def test_frequent_and_other_lines_are_treated_alike(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", 1)
    rows = ROWS + [(20 + i, f"{SHARED}\nheld by {i % 5} and by a few others") for i in range(25)]
    assert result(documents(rows)) == by_hand(rows)


def test_repeated_rows_count_as_one_document(documents):
    rows = [(1, SHARED), (1, SHARED), (2, SHARED)]
    assert result(documents(rows)) == by_hand(rows)
    assert all(n == 0 for _, _, n, _ in result(documents(rows)))


def test_empty_table_and_clashing_columns(documents):
    assert result(documents([])) == set()
    extra = documents(ROWS).selectExpr("*", "1 AS n_lines", "'x' AS kept_text", "2 AS position", "3 AS line")
    assert result(extra) == by_hand(ROWS)


def test_bitmaps_list_only_documents_that_lose_lines(documents):
    maps = {r.doc_id: [tuple(x) for x in r.kept_runs] for r in keep_bitmaps(documents(ROWS)).collect()}
    assert maps[1] == [(1, 1), (3, None)]
    assert 3 not in maps and 7 not in maps


def test_matches_plain_version_on_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(docs) == by_hand([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
