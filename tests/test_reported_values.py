"""Values at the edges: small tails, late rows, drifted files, moved columns."""

import math

import pytest
from pyspark.sql import functions as F

from riskwise import entrypoints
from riskwise.functions import normal_tail
from riskwise.operators import maintenance, model, privacy, rollups
from riskwise.operators import sync as SY
from riskwise.plans import activity_jobs, privacy_jobs
from riskwise.sources.sinks import read_published
from riskwise.sources.tables import Tables


def test_tail_matches_erfc_to_nine_digits(spark):
    points = [i / 8 for i in range(81)]
    got = spark.createDataFrame([(p,) for p in points], "z double").select("z", normal_tail(F.col("z")).alias("t")).collect()
    for z, tail in got:
        assert math.isclose(2 * tail, math.erfc(z / math.sqrt(2)), rel_tol=1e-9), z


def test_a_value_moved_between_columns_is_a_conflict(spark):
    rows = spark.createDataFrame([(1, 5, "x", None), (1, 5, None, "x")], "id long, updated_at long, a string, b string")
    with pytest.raises(maintenance.ConflictingKeysError):
        maintenance.upsert(rows.limit(0), rows)


def test_emails_after_the_date_are_not_counted(spark):
    emails = spark.sql("""SELECT 1L AS id, 7L AS account_id, 'promo' AS type, 'sent' AS status, t AS created_at
        FROM VALUES (TIMESTAMP_NTZ'2024-11-30 00:00:00'), (TIMESTAMP_NTZ'2024-12-20 00:00:00'),
                    (TIMESTAMP_NTZ'2025-01-01 00:00:01') AS v(t)""")
    assert rollups.sending_stats_30d(emails, "2025-01-01 00:00:00").first()["emails_30d"] == 1


def test_erased_accounts_keep_no_personal_field(spark):
    # Invented account.
    accounts = spark.sql("""SELECT 1L AS account_id, 'Ann Example' AS name, 'ann@example.com' AS email,
        '555-1' AS phone, '1 Road' AS address, CAST(NULL AS TIMESTAMP_NTZ) AS anonymized_at""")
    row = privacy.mark_anonymized(accounts, accounts.select("account_id"), "2025-01-01 00:00:00").first()
    assert (row.name, row.phone, row.address) == ("DELETED USER", "000-000-0000", "REDACTED")


def test_a_missing_column_and_a_changed_type_fail(spark, sf0001, scratch):
    drifted = Tables(spark, sf0001).fraud_transactions.drop("city").withColumn("amount", F.col("amount").cast("double"))
    drifted.write.parquet(f"{scratch}/drifted/fraud_transactions.parquet")
    rows = {r.column_name: r for r in entrypoints.check_schema(spark, f"{scratch}/drifted").collect()}
    assert rows["city"].status == "failed" and rows["city"].actual_type is None
    assert {n for n, r in rows.items() if r.status == "failed"} == {"city", "amount"}


def test_a_leaf_of_half_the_rows_is_refused():
    with pytest.raises(ValueError):
        model.boosted_tree_params(min_leaf_weight=6, total_weight=10)


def test_ledger_states_what_was_copied_before_a_restart(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    root, run = f"{scratch}/late-rows", activity_jobs._run_id(SY.DEFAULT_START, SY.DEFAULT_AS_OF)
    early = SY.incremental_extract(t.activity_logs, t.sync_control, revisit=True).filter("id % 2 = 0")
    activity_jobs.write_event_log(early, f"{root}/store/run={run}")
    assert activity_jobs.sync_to_event_store(t.activity_logs, t.sync_control, root).count() == 0
    saved = spark.read.parquet(f"{root}/ledger").agg(F.max("last_max_id")).first()[0]
    assert saved == max(early.agg(F.max("id")).first()[0], t.sync_control.agg(F.max("last_max_id")).first()[0])


def test_a_sync_without_new_rows_and_the_order_in_its_files(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    root = f"{scratch}/ordered"
    activity_jobs.sync_to_event_store(t.activity_logs.repartition(6), t.sync_control, root)
    rows = (spark.read.parquet(f"{root}/store").select(F.input_file_name().alias("file"), "created_at", "id").collect())
    files = {}
    for r in rows:
        files.setdefault(r.file, []).append((r.created_at, r.id))
    assert files and all(f == sorted(f) for f in files.values())
    assert activity_jobs.sync_to_event_store(t.activity_logs.limit(0), t.sync_control, f"{scratch}/none").count() == 0


def test_no_table_keeps_data_of_a_forgotten_account(spark, sf001, scratch):
    t, root = Tables(spark, sf001), f"{scratch}/erasure"
    fields = ["name", "email", "phone", "address"]
    privacy_jobs.gdpr_erasure(t.accounts, {"records": (t.personal_records, "account_id", fields)}, root,
                              "key made up for the test", "2025-01-01 00:00:00", again=True).collect()
    forgotten = t.accounts.filter("lower(trim(status)) = 'forgotten'").select("account_id")
    for name in ("records", "accounts"):
        rows = read_published(spark, root, name).join(forgotten, "account_id").collect()
        assert rows
        for r in rows:
            assert r["name"].startswith(("ANON_", "DELETED USER")) and r["email"].endswith("@anonymized.local")
            assert (r["phone"], r["address"]) == ("000-000-0000", "REDACTED")
    others = read_published(spark, root, "records").join(forgotten, "account_id", "left_anti").select(t.personal_records.columns)
    assert others.exceptAll(t.personal_records).isEmpty()
    stamped = read_published(spark, root, "accounts").join(forgotten, "account_id")
    assert stamped.filter("anonymized_at IS NULL").isEmpty()
