"""Mixing: marginals are met, no probability exceeds 1, draws repeat."""

from pyspark.sql import functions as F

from riskwise.llm.mixing import mix, rake, topic_of


def test_raked_cells_meet_marginals(spark):
    cells = spark.createDataFrame(
        [("a", "en", "x", 900), ("a", "de", "y", 300), ("b", "en", "y", 200), ("b", "de", "x", 100), (None, "en", "x", 50)],
        "source string, lang string, topic string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 0.6), ("b", 0.36), (None, 0.04)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.6), ("de", 0.4)], "lang string, share double"),
    }
    got = rake(cells, targets, share_kept=0.4, rounds=20, tolerance=3e-4)
    total = 1550 * 0.4
    assert got.filter("probability > 1 OR probability < 0").count() == 0
    for d, shares in targets.items():
        sums = {r[0]: r[1] for r in got.groupBy(d).agg(F.sum(F.expr("tokens * probability"))).collect()}
        for value, share in shares.collect():
            assert abs(sums[value] / total - share) < 1e-3


def test_targets_beyond_what_a_cell_holds(spark):
    cells = spark.createDataFrame([("a", 10), ("b", 990)], "source string, tokens long")
    half = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double")
    got = {r.source: r.probability for r in rake(cells, {"source": half}, share_kept=0.8).collect()}
    assert got["a"] == 1 and abs(got["b"] - 400 / 990) < 1e-9


def test_many_cells_with_missing_values(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = mix(docs)
    assert got.count() == docs.count()
    assert got.filter("probability IS NULL OR probability < 0 OR probability > 1").isEmpty()


def test_draw_repeats_and_follows_probabilities(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first, second = ({r.doc_id: (r.probability, r.sampled) for r in mix(d).collect()}
                     for d in (docs, docs.repartition(7)))
    assert all(abs(first[i][0] - second[i][0]) < 1e-9 for i in first)
    assert sum(first[i][1] != second[i][1] for i in first) == 0
    expected = sum(p for p, _ in first.values())
    assert abs(sum(s for _, s in first.values()) - expected) < 5 * len(first) ** 0.5


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (None, "text"), (3, "cheap price"), (3, "cheap price"), (4, "x" * 400000)]
    docs = documents(rows, lang=None).selectExpr("*", "7 AS tokens", "'t' AS topic", "0.5 AS probability")
    got = mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.probability <= 1 for r in got)
    assert mix(documents([])).count() == 0


def test_topic_ties_go_to_the_first_named(spark):
    texts = spark.createDataFrame([("license price",), ("price offer token",), (None,)], "text string")
    assert [r[0] for r in texts.select(topic_of(F.col("text"))).collect()] == ["software", "commerce", "general"]
