"""Impact of table changes against a plain search over a log of statements."""

import re
from collections import defaultdict

from riskwise.operators.lineage import lineage_impact
from riskwise.sources.tables import read_table

NAME = r"(?!(?:select|from|where)(?![A-Za-z0-9_.]))([A-Za-z_][A-Za-z0-9_.]*)"


def by_hand(statements):
    links = defaultdict(set)
    for text in statements:
        text = text or ""
        read = re.findall(r"\b(?:from|join)\s+" + NAME, text, re.I | re.A)
        written = re.findall(r"\b(?:insert\s+into|create\s+(?:or\s+replace\s+)?table)\s+(?:if\s+not\s+exists\s+)?+" + NAME, text, re.I | re.A)
        for a in read:
            links[a.lower()].update(b.lower() for b in written)
    found = set()
    for source in list(links):
        seen, ring, steps = set(), set(links[source]), 1
        while ring:
            found |= {(source, t, steps) for t in ring}
            seen |= ring
            ring, steps = {n for t in ring for n in links.get(t, ())} - seen, steps + 1
    return found


def result(df):
    return sorted(tuple(r) for r in lineage_impact(df).collect())


# made-up statements: a circle, a table that feeds itself, a shortcut, keywords in odd places
LOG = [
    "INSERT INTO b SELECT * FROM a", "create table if not exists C as select 1 from\n\tb join a_b.x on 1", "INSERT INTO a SELECT * FROM c",
    "Create Or Replace Table d AS SELECT * FROM (SELECT * FROM d) q", "INSERT INTO e SELECT * FROM a", "INSERT INTO f SELECT 1 FROM e",
    "INSERT INTO f SELECT 1 FROM a", "DROP TABLE a", "SELECT count(*) FROM f", "INSERT INTO g VALUES (1)", None, "", "CREATE TABLE IF NOT EXISTS 1 FROM a",
    "INSERT INTO selected SELECT * FROM from_a, b", "INSERT INTO h SELECT x FROM select FROM Été JOIN where",
]


def test_circles_end_and_the_shortest_way_counts(spark):
    found = result(spark.createDataFrame([(t,) for t in LOG], "sql_text string"))
    assert found == sorted(by_hand(LOG))
    assert ("a", "f", 1) in found and ("a", "a", 3) in found and ("d", "d", 1) in found


def test_equals_plain_search_over_the_log(spark, sf001):
    log = read_table(spark, sf001, "sql_statements")
    found = result(log)
    assert found and found == sorted(by_hand(r.sql_text for r in log.collect()))


def test_empty_log(spark):
    assert result(spark.createDataFrame([], "sql_text string")) == []


def test_pairs_are_not_gathered_for_a_broadcast(spark):
    log = spark.createDataFrame([(t,) for t in LOG], "sql_text string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "100")
    try:
        assert result(log) == sorted(by_hand(LOG))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
