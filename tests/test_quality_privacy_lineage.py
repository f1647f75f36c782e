import pytest
from pyspark.sql import functions as F

from riskwise.operators import lineage, privacy, quality
from riskwise.sources.tables import Tables


def test_freshness_without_timestamp_fails(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    row = quality.check_freshness([("plain", df, 24)]).first()
    assert row["status"] == "failed" and row["column_used"] is None


def test_suite_runs_every_rule_and_gives_one_verdict(spark, sf0001):
    t = Tables(spark, sf0001)
    tables = {"fraud_transactions": t.fraud_transactions, "fraud_users": t.fraud_users,
              "activity_logs": t.activity_logs.drop("updated_at", "created_at")}
    res = quality.quality_suite(tables)
    assert res.count() == 9
    fresh = res.filter((F.col("table_name") == "activity_logs") & (F.col("check") == "freshness")).first()
    assert fresh["status"] == "failed"
    summary = quality.quality_summary(res).first()
    assert summary["verdict"] == "failed" and len(summary["failed_checks"]) <= 5


def test_check_duplicates_counts_null_keys_once(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,), (1,), (2,)], "transaction_id bigint")
    r = quality.check_duplicates(df).first()
    assert (r["duplicated_keys"], r["extra_rows"], r["status"]) == (2, 3, "failed")
    assert {x["value"]: x["rows"] for x in quality.check_unique(df).collect()} == {1: 3}


def test_erasure_is_consistent_and_idempotent(spark):
    accounts = spark.createDataFrame(
        [(1, "Ann", "ann@example.com", "forgotten", None), (2, "Bob", "bob@example.com", "active", None),
         (3, "Cy", "cy@example.com", "forgotten", None)],
        "account_id bigint, name string, email string, status string, anonymized_at timestamp_ntz")
    m = privacy.erasure_mapping(accounts, "k")
    rows = {r["account_id"]: r for r in m.collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["fake_name"].startswith("ANON_") and len(rows[1]["fake_name"]) == 13
    assert rows[1]["fake_email"].endswith("@anonymized.local")
    assert rows == {r["account_id"]: r for r in privacy.erasure_mapping(accounts, "k").collect()}
    contacts = spark.createDataFrame([(1, "Ann", "ann@example.com", "555"), (2, "Bob", "b@x", "556")],
                                     "account_id bigint, customer_name string, email string, phone string")
    once = privacy.anonymize_table(contacts, m, "account_id", ["customer_name", "email", "phone"])
    twice = privacy.anonymize_table(once, m, "account_id", ["customer_name", "email", "phone"])
    assert once.exceptAll(twice).count() == 0
    masked = {r["account_id"]: r for r in once.collect()}
    assert masked[1]["phone"] == "000-000-0000" and masked[2]["email"] == "b@x"
    with pytest.raises(privacy.UnknownPiiField):
        privacy.anonymize_table(contacts, m, "account_id", ["phone", "birthday"])
    marked = {r["account_id"]: r for r in privacy.mark_anonymized(accounts, m, "2025-01-01 00:00:00").collect()}
    assert marked[1]["name"] == "DELETED USER" and marked[2]["anonymized_at"] is None


def test_table_lineage_edges(spark):
    logs = spark.createDataFrame([
        ("INSERT INTO Warehouse.Facts SELECT * FROM staging.orders o JOIN dim_users u ON o.u = u.id",),
        ("CREATE TABLE IF NOT EXISTS daily AS SELECT day FROM facts",),
        ("insert into facts select * from facts",), (None,),
        ("SELECT 1",)], "statement string")
    edges = {(r["input_table"], r["output_table"]) for r in lineage.table_lineage(logs).collect()}
    assert edges == {("staging.orders", "warehouse.facts"), ("dim_users", "warehouse.facts"),
                     ("facts", "daily"), ("facts", "facts")}
