"""The bitmap filter never loses a key and stops most others."""

from riskwise.functions.key_filter import mark_known_keys, with_known_keys


def test_every_known_key_passes_and_most_others_stop(spark):
    table = spark.range(20000).selectExpr("id", "CAST(id AS string) AS name").union(
        spark.createDataFrame([(None, None), (None, "x")], "id long, name string"))
    keys = table.filter("id % 100 = 7 OR name IS NULL")
    kept = {r.name for r in with_known_keys(table, keys, ["name"]).collect()}
    wanted = {None, *(str(i) for i in range(7, 20000, 100))}
    assert wanted <= kept and len(kept) < len(wanted) + 5
    assert {r.name for r in with_known_keys(table, keys, ["id", "name"]).collect()} >= wanted


def test_a_full_bitmap_lets_everything_through(spark):
    table = spark.range(100)
    assert with_known_keys(table, spark.range(1000, 500000), ["id"], bits=15).count() == 100


def test_no_keys_and_repeated_rows(spark):
    table = spark.range(10).union(spark.range(10))
    assert with_known_keys(table, table.filter("id < 0"), ["id"]).count() == 0
    marked = mark_known_keys(table, table.filter("id = 3"), ["id"], "seen")
    assert marked.columns == ["id", "seen"] and marked.filter("seen").count() == 2 and marked.count() == 20
