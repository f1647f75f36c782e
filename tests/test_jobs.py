"""Laws of the table-writing jobs: reruns, batching, restarts and validation."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from riskwise.operators import maintenance as MT
from riskwise.operators import sync as SY
from riskwise.plans import activity_jobs, warehouse_builds
from riskwise.sources.sinks import current_version, publish_table, read_published
from riskwise.sources.tables import Tables


def _root(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_switches_versions(spark, scratch):
    root = _root(scratch, "pub")
    publish_table(spark.range(3), root, "t")
    publish_table(spark.range(5), root, "t")
    assert current_version(spark, root, "t") == "v00000002"
    assert read_published(spark, root, "t").count() == 5


def test_fraud_marts_rebuild_identically(spark, scratch, sf0001):
    root = _root(scratch, "marts")
    first = {r["mart"]: r["row_count"] for r in warehouse_builds.build_fraud_marts(spark, sf0001, root).collect()}
    snap = {m: read_published(spark, root, m).cache() for m in first}
    for df in snap.values():
        df.count()
    second = {r["mart"]: r["row_count"] for r in warehouse_builds.build_fraud_marts(spark, sf0001, root).collect()}
    assert first == second
    for m in first:
        assert _same(snap[m], read_published(spark, root, m))
    tests = read_published(spark, root, "fraud_mart_test_results")
    assert tests.count() == 27


def test_upsert_laws(spark, sf0001):
    logs = Tables(spark, sf0001).activity_logs
    empty = spark.createDataFrame([], logs.schema)
    once = MT.upsert(empty, logs)
    halves = logs.randomSplit([0.5, 0.5], seed=3)
    twice = MT.upsert(MT.upsert(empty, halves[0]), halves[1])
    assert _same(once, twice)
    assert _same(MT.upsert(once, logs), once)
    assert once.count() == logs.select("id").distinct().count()
    kept = MT.upsert(once, logs.limit(0))
    assert _same(kept, once)


def test_upsert_rejects_conflicting_rows(spark, sf0001):
    logs = Tables(spark, sf0001).activity_logs
    one = logs.limit(1)
    clash = one.unionByName(one.withColumn("properties", F.lit('{"changed": true}')))
    with pytest.raises(MT.ConflictingKeysError):
        MT.upsert(spark.createDataFrame([], logs.schema), clash)


def test_insert_missing_is_idempotent(spark, sf0001):
    t = Tables(spark, sf0001)
    target = MT.earliest_synced_versions(t.activity_logs, t.sync_control)
    once = MT.insert_missing(target, t.activity_logs)
    assert _same(MT.insert_missing(once, t.activity_logs), once)
    assert once.count() == once.select("id").distinct().count()


def test_backfill_validates_before_change(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    root = _root(scratch, "bf")
    for start, end in [("2024-11-10", "2024-11-01"), ("2024-01-01", "2024-03-01"),
                       ("2024-12-30", "2025-01-02")]:
        with pytest.raises(ValueError):
            activity_jobs.managed_backfill(t.activity_logs, t.sync_control, root, start=start, end=end)
    assert current_version(spark, root, "activity_copy") is None
    assert [c[0] for c in MT.backfill_chunks("2024-11-01", "2024-11-30", 7)] == [1, 2, 3, 4, 5]


def test_managed_backfill_rerun_changes_nothing(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    root = _root(scratch, "bf2")
    activity_jobs.managed_backfill(t.activity_logs, t.sync_control, root)
    after_one = read_published(spark, root, "activity_copy").cache()
    after_one.count()
    activity_jobs.managed_backfill(t.activity_logs, t.sync_control, root)
    assert _same(after_one, read_published(spark, root, "activity_copy"))
    expected = MT.backfill_range(MT.synced_copy(t.activity_logs, t.sync_control), t.activity_logs)
    assert _same(after_one, expected)
    log = activity_jobs.read_backfill_log(spark, root)
    assert {r[0] for r in log.select("status").distinct().collect()} == {"in_progress", "completed"}


def test_sync_second_run_appends_nothing(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    root = _root(scratch, "sync")
    first = activity_jobs.sync_activity_logs(t.activity_logs, t.sync_control, root)
    assert first.count() == SY.incremental_extract(t.activity_logs, t.sync_control).count()
    assert activity_jobs.sync_activity_logs(t.activity_logs, t.sync_control, root).count() == 0
    ledger = activity_jobs._ledger(t.sync_control, root)
    assert SY.pending_sync_dates(ledger, "2024-01-01", "2024-12-31").count() == 0


def test_sync_restart_after_load_skips_rows(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    root = _root(scratch, "sync_restart")
    run = activity_jobs._run_id(SY.DEFAULT_START, SY.DEFAULT_AS_OF)
    rows = SY.incremental_extract(t.activity_logs, t.sync_control)
    # the load committed but the run died before writing its ledger rows
    rows.write.parquet(f"{root}/copy/run={run}")
    again = activity_jobs.sync_activity_logs(t.activity_logs, t.sync_control, root)
    assert again.count() == 0
    copied = spark.read.parquet(f"{root}/copy")
    assert copied.count() == rows.count()


def test_event_store_rerun_appends_nothing(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    root = _root(scratch, "store")
    first = activity_jobs.sync_to_event_store(t.activity_logs, t.sync_control, root)
    assert first.count() > 0
    assert activity_jobs.sync_to_event_store(t.activity_logs, t.sync_control, root).count() == 0
    months = {r[0] for r in spark.read.parquet(f"{root}/store").select("month").distinct().collect()}
    assert months and all(len(m) == 7 for m in months)


def test_csv_reader_keeps_reason_codes_as_text(spark, scratch, sf0001):
    from riskwise.sources.schemas import CHARGEBACKS
    from riskwise.sources.tables import read_csv

    raw = Tables(spark, sf0001).chargebacks
    path = _root(scratch, "csv")
    raw.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    back = read_csv(spark, path, CHARGEBACKS)
    assert dict(back.dtypes)["reason_code"] == "string"
    assert _same(back, raw)


def test_rebuild_can_keep_the_old_table_when_empty(spark, scratch):
    from riskwise.sources.sinks import rebuild_table

    root = _root(scratch, "rebuild")
    rebuild_table(spark.range(4), root, "t")
    assert rebuild_table(spark.range(0), root, "t", skip_if_empty=True) is None
    assert read_published(spark, root, "t").count() == 4


def test_sending_statistics_survive_an_empty_load(spark, scratch):
    from riskwise.plans.rollup_jobs import rebuild_sending_stats

    root, as_of = _root(scratch, "sending"), "2025-01-01 00:00:00"
    emails = spark.sql("""SELECT 1L AS id, 7L AS account_id, 'promo' AS type, 'sent' AS status,
        TIMESTAMP_NTZ'2024-12-20 00:00:00' AS created_at""")
    assert rebuild_sending_stats(emails.limit(0), root, as_of).count() == 0
    assert rebuild_sending_stats(emails, root, as_of).count() == 1
    assert rebuild_sending_stats(emails.limit(0), root, as_of).first()["emails_30d"] == 1


def test_uncommitted_version_is_invisible(spark, scratch):
    root = _root(scratch, "uncommitted")
    publish_table(spark.range(3), root, "t")
    # a version folder left by a write that never committed
    os.makedirs(os.path.join(root, "t", "v00000007", "_temporary"))
    assert current_version(spark, root, "t") == "v00000001"
    publish_table(spark.range(6), root, "t")
    assert current_version(spark, root, "t") == "v00000008"
    assert read_published(spark, root, "t").count() == 6
