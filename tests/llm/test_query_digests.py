"""Digest columns of the corpus queries, worked out by hand over the smallest tables."""

import string
from hashlib import sha256
from zlib import crc32

from riskwise.llm import queries
from tests.llm.test_line_dedup import by_hand as lines_by_hand
from tests.llm.test_manifest import by_hand as manifest_by_hand
from tests.llm.test_manifest import leaf
from tests.llm.test_repeated_spans import by_hand as passages_by_hand

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents_of(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", "lang", "n_chars", "text").collect()]


def test_repeated_passages(spark, sf0001):
    rows = [(r[0], r[4]) for r in documents_of(spark, sf0001)]
    want = {(i, n, gone, spans, sha256(kept).hexdigest()) for i, n, gone, spans, kept in passages_by_hand(rows)}
    assert {tuple(r) for r in queries.repeated_passages(spark, sf0001).collect()} == want


def test_dropped_lines(spark, sf0001):
    rows = [(r[0], r[4]) for r in documents_of(spark, sf0001)]
    want = {(i, n, gone, sha256(kept.encode()).hexdigest()) for i, n, gone, kept in lines_by_hand(rows)}
    assert {tuple(r) for r in queries.line_deduplication(spark, sf0001).collect()} == want


def test_manifest_proves_all_but_changed_documents(spark, sf0001):
    rows = documents_of(spark, sf0001)
    found = queries.dataset_manifest(spark, sf0001).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == manifest_by_hand(rows)
    same = {r[0]: crc32(str(r[0]).encode()) % 3 > 0 or (r[4] or "").translate(LOWER) == (r[4] or "") for r in rows}
    assert {r.doc_id: r.verified for r in found} == same and {r.doc_id: r.leaf for r in found} == {r[0]: leaf(r) for r in rows}
    assert all((r.folded_root == r.root) == r.verified for r in found) and not all(same.values())
