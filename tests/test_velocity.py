"""Trailing time-frame counts against a brute-force count over small rows."""

import datetime as dt
import decimal

import pytest

from riskwise.operators import fraud
from riskwise.operators.velocity import trailing_frames
from riskwise.sources.schemas import FRAUD_TRANSACTIONS

T0 = dt.datetime(2024, 3, 10, 0, 0, 0)


def _rows():
    us = dt.timedelta(microseconds=1)
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    times = [
        (1, T0), (1, T0), (1, T0 + h), (1, T0 + h + us), (1, T0 + d), (1, T0 + d + us),
        (1, T0 - us), (1, T0 + d - us), (1, T0 + 2 * d - us), (1, T0 + 2 * d),
        (1, T0 + 23 * h), (1, T0 + 25 * h), (2, T0 + 5 * h), (None, T0), (None, T0 + h),
    ]
    # a hot user with a burst of rows minutes apart across midnight
    times += [(3, T0 + d - dt.timedelta(minutes=30) + i * dt.timedelta(minutes=2)) for i in range(40)]
    rows = []
    for i, (user, ts) in enumerate(times):
        amount = None if i % 7 == 3 else decimal.Decimal(f"{(i % 5) * 100 + 0.25:.2f}")
        rows.append((1000 + i, user, 10 + i % 3, amount, "USD", "purchase", "card", "completed", True,
                     "1.2.3.4", "US", "X", ts, ts, ts))
    return rows


def _brute(rows):
    out = {}
    for r in rows:
        user, t = r[1], r[12]
        peers = [p for p in rows if p[1] == user]
        c1 = sum(1 for p in peers if t - dt.timedelta(hours=1) <= p[12] <= t)
        c24 = [p for p in peers if t - dt.timedelta(hours=24) <= p[12] <= t]
        amounts = [p[3] for p in c24 if p[3] is not None]
        out.setdefault((r[0], user, t), []).append((c1, len(c24), sum(amounts) if amounts else None))
    return out


@pytest.mark.parametrize("slice_minutes", [1, 7, 10, 1440])
def test_trailing_frames_match_brute_force(spark, slice_minutes):
    rows = _rows()
    df = spark.createDataFrame(rows, FRAUD_TRANSACTIONS).repartition(5)
    got = trailing_frames(df, "user_id", "created_at", "amount", {"1h": 3600, "24h": 86400}, "24h",
                          ["transaction_id", "user_id", "created_at"], slice_minutes).collect()
    expected = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        key = (r["transaction_id"], r["user_id"], r["created_at"])
        assert (r["txn_count_1h"], r["txn_count_24h"], r["amount_sum_24h"]) in expected[key]


def test_txn_features_flags_and_time_parts(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, FRAUD_TRANSACTIONS)
    feats = {r["transaction_id"]: r for r in fraud.txn_features(df).collect()}
    hot = [r for r in feats.values() if r["user_id"] == 3]
    assert any(r["high_velocity_1h"] for r in hot) and any(r["high_velocity_24h"] for r in hot)
    first = feats[1000]
    assert first["day_of_week"] == 1 and first["is_weekend"]  # 2024-03-10 is a Sunday
    assert first["hour_of_day"] == 0 and first["is_night_transaction"]
    nulls = [r for r in feats.values() if r["amount"] is None]
    assert nulls and all(r["amount_deviation_ratio"] is None and r["is_round_amount"] is None
                         and r["unusual_amount"] is False for r in nulls)


@pytest.mark.parametrize("bad", [0, 90000])
def test_frames_must_fit_in_a_day(spark, bad):
    df = spark.createDataFrame(_rows()[:2], FRAUD_TRANSACTIONS)
    with pytest.raises(ValueError):
        trailing_frames(df, "user_id", "created_at", "amount", {"x": bad}, "x", ["transaction_id"])


def test_rows_without_time_get_null_counts(spark):
    rows = _rows()[:3]
    rows.append((5000, 1, 1, None, "USD", "purchase", "card", "completed", True, "1.2.3.4", "US", "X",
                 None, None, T0))
    df = spark.createDataFrame(rows, FRAUD_TRANSACTIONS)
    got = {r["transaction_id"]: r for r in trailing_frames(
        df, "user_id", "created_at", "amount", {"1h": 3600, "24h": 86400}, "24h",
        ["transaction_id", "user_id", "created_at"]).collect()}
    assert len(got) == 4
    assert got[5000]["txn_count_1h"] is None and got[5000]["amount_sum_24h"] is None
    assert got[1000]["txn_count_1h"] == 2


def _within(estimate: int, exact: int) -> bool:
    if estimate < 0:
        return False
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_counts_match_exact_counts(spark, request, which):
    from pyspark.sql import functions as F
    from riskwise.sources.tables import Tables

    txns = fraud.stg_transactions(Tables(spark, request.getfixturevalue(which)).fraud_transactions)
    exact = {r["user_id"]: r for r in txns.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("country_code").alias("countries"),
        F.count_distinct("device_id").alias("devices")).collect()}
    got = fraud.approx_user_txn_distinct_counts(txns).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["user_id"]]
        assert r["total_transactions"] == e["n"]
        assert _within(r["approx_countries"], e["countries"]), (r, e)
        assert _within(r["approx_devices"], e["devices"]), (r, e)


def test_approx_distinct_counts_on_a_large_group(spark):
    # made-up rows: one user with 5,000 distinct devices and 30 countries,
    # every device seen twice, plus NULL devices and countries
    from pyspark.sql import functions as F

    base = spark.range(10_000).select(
        F.lit(7).cast("bigint").alias("user_id"),
        (F.col("id") % 5_000).alias("device_id"),
        F.format_string("C%02d", F.col("id") % 30).alias("country_code"))
    nulls = spark.range(50).select(F.lit(7).cast("bigint").alias("user_id"),
                                   F.lit(None).cast("bigint").alias("device_id"),
                                   F.lit(None).cast("string").alias("country_code"))
    r = fraud.approx_user_txn_distinct_counts(base.unionByName(nulls).repartition(8)).collect()
    assert len(r) == 1
    assert r[0]["total_transactions"] == 10_050
    assert _within(r[0]["approx_devices"], 5_000)
    assert _within(r[0]["approx_countries"], 30)
