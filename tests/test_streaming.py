"""Streams equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskwise.operators import activity
from riskwise.operators import signups as S
from riskwise.operators.velocity import trailing_frames
from riskwise.sources.tables import read_table
from riskwise.streaming import event_counts, log_copy, signup_scoring, velocity_alerts


def _ws(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _land(df, path, parts, order):
    """Write ``df`` as ``parts`` files, one write after another, in ``order``."""
    ranked = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(*order)))
    for b in range(1, parts + 1):
        ranked.filter(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.mode("append").parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_counts_stream_restart_equals_batch(spark, scratch, sf0001):
    logs = read_table(spark, sf0001, "activity_logs")
    ws = _ws(scratch, "counts")
    first, rest = logs.filter(F.col("id") <= 200), logs.filter(F.col("id") > 200)
    _land(first, f"{ws}/landing", 2, ["id"])
    event_counts.run_event_counts(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    _land(rest, f"{ws}/landing", 3, ["id"])
    event_counts.run_event_counts(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    event_counts.run_event_counts(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    batch = (activity.latest_versions(logs).groupBy(F.to_date("created_at").alias("day"), "event_name")
             .agg(F.count(F.lit(1)).alias("events")))
    assert _same(event_counts.current_counts(spark, f"{ws}/state"), batch)


def test_log_copy_restart_writes_each_row_once(spark, scratch, sf0001):
    logs = read_table(spark, sf0001, "activity_logs")
    ws = _ws(scratch, "copy")
    _land(logs.filter(F.col("id") <= 300), f"{ws}/landing", 2, ["id"])
    log_copy.run_log_copy(spark, f"{ws}/landing", f"{ws}/target", f"{ws}/ck", files_per_trigger=1)
    _land(logs.filter(F.col("id") > 300), f"{ws}/landing", 2, ["id"])
    log_copy.run_log_copy(spark, f"{ws}/landing", f"{ws}/target", f"{ws}/ck", files_per_trigger=1)
    log_copy.run_log_copy(spark, f"{ws}/landing", f"{ws}/target", f"{ws}/ck", files_per_trigger=1)
    assert _same(log_copy.copied_rows(spark, f"{ws}/target"), logs)


def test_velocity_alerts_equal_batch_flags(spark, scratch, sf0001):
    txns = read_table(spark, sf0001, "fraud_transactions")
    # a made-up burst: one user with 30 rows a minute apart, so both limits trip
    t0 = dt.datetime(2024, 5, 1, 23, 50)
    burst = spark.createDataFrame(
        [(9_000_000 + i, 424242, 1, None, "USD", "purchase", "card", "completed", True, "1.1.1.1", "US", "X",
          t0 + dt.timedelta(minutes=i), None, t0 + dt.timedelta(minutes=i)) for i in range(30)], txns.schema)
    allrows = txns.unionByName(burst)
    ws = _ws(scratch, "alerts")
    _land(allrows, f"{ws}/landing", 4, ["_loaded_at"])
    velocity_alerts.run_velocity_alerts(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    got = velocity_alerts.current_alerts(spark, f"{ws}/state")
    keep = allrows.filter(F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull())
    counted = trailing_frames(keep, "user_id", "created_at", "amount", {"1h": 3600, "24h": 86400}, "24h",
                              ["transaction_id", "user_id", "created_at"])
    want = counted.filter((F.col("txn_count_1h") > 5) | (F.col("txn_count_24h") > 20)).select(
        "transaction_id", "user_id", "created_at", "txn_count_1h", "txn_count_24h",
        (F.col("txn_count_1h") > 5).alias("alert_1h"), (F.col("txn_count_24h") > 20).alias("alert_24h"))
    assert want.filter(F.col("user_id") == 424242).count() > 0
    assert _same(got, want)


def test_velocity_alerts_gather_no_users_for_a_broadcast(spark, scratch, sf0001):
    txns = read_table(spark, sf0001, "fraud_transactions")
    ws = _ws(scratch, "alerts")
    _land(txns, f"{ws}/landing", 2, ["_loaded_at"])
    spark.conf.set("spark.sql.maxBroadcastTableSize", "100")
    try:
        velocity_alerts.run_velocity_alerts(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert velocity_alerts.current_alerts(spark, f"{ws}/state").count() > 0


def test_signup_stream_equals_batch(spark, scratch, sf0001):
    raw = read_table(spark, sf0001, "signups")
    ws = _ws(scratch, "score")
    _land(raw, f"{ws}/landing", 3, ["signup_timestamp"])
    signup_scoring.run_signup_scoring(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    signup_scoring.run_signup_scoring(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/ck", files_per_trigger=1)
    got = signup_scoring.scored_rows(spark, f"{ws}/state")
    assert _same(got, S.score_signups_with_rules(S.prepare_signups(raw)))
    assert got.count() == got.select("user_id").distinct().count()


def test_replayed_count_batch_is_not_applied_twice(spark, scratch):
    ws = _ws(scratch, "replay")
    fold = event_counts._fold(ws)
    d = dt.date(2024, 1, 1)
    first = spark.createDataFrame([(d, "login", 1), (d, "login", 1)], event_counts.DELTA_SCHEMA)
    second = spark.createDataFrame([(d, "login", -1), (d, "search", 1)], event_counts.DELTA_SCHEMA)
    fold(first, 0)
    fold(second, 1)
    fold(second, 1)
    got = {(r["event_name"], r["events"]) for r in event_counts.current_counts(spark, ws).collect()}
    assert got == {("login", 1), ("search", 1)}


def test_count_moves_of_later_versions_need_no_python_per_id(spark, scratch, capsys):
    ws, d = _ws(scratch, "moves"), dt.date(2024, 1, 1)
    schema = "id long, updated_at timestamp_ntz, day date, event_name string"

    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    first = event_counts._moves(spark.createDataFrame(
        [(1, at(1), d, "login"), (1, at(3), d, "search"), (2, at(1), d, "login"), (3, at(1), d, "login")], schema), ws, 0)
    assert sorted(tuple(r) for r in first.collect()) == [(d, "login", 1), (d, "login", 1), (d, "search", 1)]
    moves = event_counts._moves(spark.createDataFrame(
        [(1, at(2), d, "late"), (2, at(1), d, "login"), (3, at(5), d, "logout"), (4, at(1), d, "login")], schema), ws, 1)
    assert sorted(tuple(r) for r in moves.collect()) == [(d, "login", -1), (d, "login", 1), (d, "logout", 1)]
    moves.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
