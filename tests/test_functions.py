import math

import pytest
from pyspark.sql import functions as F

from riskwise.functions import normal_cdf, round_half_up, shannon_entropy, sunday_week


def test_normal_cdf_matches_erfc(spark):
    xs = [-6.0, -3.2, -1.96, -0.5, 0.0, 0.3, 1.0, 1.64, 2.5, 8.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(normal_cdf(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert abs(g - 0.5 * math.erfc(-x / math.sqrt(2))) < 1e-7


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, 2.5, -2.5, 0.13]


@pytest.mark.parametrize("text", ["", "aaaa", "abcd", "aab", "über.ñ9", "x😀x"])
def test_entropy_matches_python(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(shannon_entropy(F.col("s"))).first()[0]
    if not text:
        assert got == 0.0
        return
    counts = {c: text.count(c) for c in set(text)}
    want = -sum(n / len(text) * math.log2(n / len(text)) for n in counts.values())
    assert abs(got - want) < 1e-12


def test_sunday_week(spark):
    import datetime as dt
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week("d")).collect()]
    want = [int(d.strftime("%U")) for d in days]
    assert got == want
