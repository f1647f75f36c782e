"""Merkle manifest against a plain tree."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from riskwise.llm import manifest
from riskwise.llm.manifest import folded_root, leaf_hash, siblings, with_proofs

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for each node its siblings from the bottom up."""
    others, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for owner in owners[i]:
                    others[owner] += [nodes[j] for j in run if j != i]
        nodes, owners = [digest(*[nodes[i] for i in r]) for r in runs], [[o for i in r for o in owners[i]] for r in runs]
    return nodes[0], others


def by_hand(rows):
    def group(row):
        return (row[2] is not None, (row[2] or "").encode())

    rows = sorted(rows, key=lambda r: (group(r), r[0] is not None, r[0], leaf(r)))
    trees = [list(g) for _, g in groupby(rows, group)]
    below = [tree([leaf(r) for r in g]) for g in trees]
    root, above = tree([b[0] for b in below])
    return sorted((leaf(r), sub, root, digest(*own, *top)) for g, (sub, others), top in zip(trees, below, above)
                  for r, own in zip(g, others))


def result(df):
    found = with_proofs(df.withColumn("leaf", leaf_hash(FIELDS)), "lang", ["doc_id"])
    return found.select("leaf", "subroot", "root", F.sha2(F.array_join(siblings(F.col("proof")), ""), 256).alias("p"),
                        folded_root(F.col("leaf"), F.col("proof")).alias("folded"))


def rows(n, lang):
    return [(i * 7 % n, "web", lang, i, f"text {i} é") for i in range(n)]


@pytest.mark.parametrize("table", [
    rows(1, "en"), rows(8, "en") + rows(9, None) + rows(1, "é"), rows(75, "en") + rows(66, "fr"),
    [r for i in range(11) for r in rows(i % 3 + 1, f"l{i}")] + [(None, None, None, None, None), (5, "", "", 0, "")],
    rows(3, "en") + rows(3, "en")])
def test_matches_plain_tree(spark, monkeypatch, table):
    monkeypatch.setattr(manifest, "LOCAL_LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    found = result(spark.createDataFrame(table, "doc_id long, source string, lang string, n_chars long, text string")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.p) for r in found) == by_hand(table)
    assert all(r.folded == r.root for r in found)


def test_matches_plain_tree_on_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(FIELDS)
    found = result(docs).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.p) for r in found) == by_hand([tuple(r) for r in docs.collect()])


def test_a_changed_row_no_longer_gives_the_root(documents):
    docs = documents([(i, f"Text {i}") for i in range(20)])
    changed = F.when(F.col("doc_id") == 3, F.lit("text 3")).otherwise(F.col("text"))
    found = with_proofs(docs.select("*", leaf_hash(FIELDS).alias("leaf"), leaf_hash([*FIELDS[:4], changed]).alias("now")), "lang", ["doc_id"])
    broken = found.filter(folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in broken.collect()] == [3]


def test_empty_table_and_clashing_columns(documents):
    assert result(documents([])).count() == 0
    table = [(i, f"Text {i}") for i in range(20)]
    extra = documents(table).selectExpr("*", "1 AS root", "'x' AS position", "2 AS size", "3 AS tree", "4 AS row", "5 AS block", "6 AS node")
    assert {r.root for r in result(extra).collect()} == {r.root for r in result(documents(table)).collect()}
