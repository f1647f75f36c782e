"""Nightly warehouse builds: fraud marts, chargeback marts, the email funnel
study and the lineage-recording transaction ETL.

Intermediate results that feed several marts are written once and read back,
which both cuts the lineage (a lost executor recomputes from the written
table, not from the raw scan) and avoids recomputing them per mart.  Each
mart is published as a new immutable version; readers switch to it once
its write has committed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from riskwise.operators import chargebacks as CB
from riskwise.operators import fraud as FR
from riskwise.operators import funnel as FN
from riskwise.operators import lineage as LN
from riskwise.operators import mart_tests as MTS
from riskwise.sources.sinks import publish_table, read_published
from riskwise.sources.tables import Tables


def _counts(spark: SparkSession, root: str, names: list[str], label: str) -> DataFrame:
    rows = [(n, read_published(spark, root, n).count()) for n in names]
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def build_fraud_marts(spark: SparkSession, data_dir: str, root: str, as_of=FR.DEFAULT_AS_OF) -> DataFrame:
    """Staging -> features and signals -> four marts, then the declared tests."""
    t = Tables(spark, data_dir)
    txns = FR.stg_transactions(t.fraud_transactions)
    users = FR.stg_users(t.fraud_users, as_of)
    devs = FR.stg_devices(t.devices)
    labels = FR.stg_fraud_labels(t.fraud_labels)
    publish_table(FR.txn_features(txns), root, "txn_features")
    publish_table(FR.user_risk_signals(users, txns, devs, labels, as_of), root, "user_risk_signals")
    features = read_published(spark, root, "txn_features")
    signals = read_published(spark, root, "user_risk_signals")
    marts = {
        "dim_users": FR.dim_users(signals),
        "dim_devices": FR.dim_devices(devs, txns, labels),
        "fct_transactions": FR.fct_transactions(features, signals, labels),
        "fct_fraud_events": FR.fct_fraud_events(labels, txns, users),
    }
    for name, df in marts.items():
        publish_table(df, root, name)
    written = {n: read_published(spark, root, n) for n in marts}
    models = {"stg_transactions": txns, "stg_users": users, "stg_devices": devs,
              "stg_fraud_labels": labels, **written}
    # test failures are reported, not fatal
    publish_table(MTS.run_declared_tests(models), root, "fraud_mart_test_results")
    return _counts(spark, root, list(marts), "mart")


def build_chargeback_marts(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Staging -> enriched fact -> daily summary (with rolling frames) and dimensions."""
    t = Tables(spark, data_dir)
    pay = CB.stg_payments(t.payments)
    cb = CB.stg_chargebacks(t.chargebacks)
    publish_table(CB.fct_chargebacks(cb, pay), root, "fct_chargebacks")
    fct = read_published(spark, root, "fct_chargebacks")
    daily = CB.chargeback_daily_summary(fct, pay)
    publish_table(daily.join(CB.chargeback_rolling(daily), "date"), root, "chargeback_daily_summary")
    publish_table(CB.chargeback_by_dimension(fct), root, "chargeback_by_dimension")
    return _counts(spark, root, ["fct_chargebacks", "chargeback_daily_summary",
                                 "chargeback_by_dimension"], "mart")


FUNNEL_REPORTS = ["funnel_conversion", "funnel_dropoff", "cohort_conversion", "cohort_matrix",
                  "ab_results", "ab_significance", "segment_conversion", "revenue_by_plan",
                  "revenue_by_source", "funnel_summary"]


def email_funnel_study(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """All funnel, cohort, experiment, segment and revenue reports as tables."""
    t = Tables(spark, data_dir)
    users, events, conversions = t.funnel_users, t.email_events, t.conversions
    publish_table(FN.user_max_stage(users, events, conversions), root, "user_max_stage")
    staged = read_published(spark, root, "user_max_stage")
    conversion = FN.funnel_conversion(FN.funnel_counts(users, events, conversions))
    cohorts = FN.cohort_conversion(staged)
    ab = FN.ab_results(staged)
    segments = FN.segment_conversion(staged)
    reports = {
        "funnel_conversion": conversion,
        "funnel_dropoff": FN.funnel_dropoff(conversion),
        "cohort_conversion": cohorts,
        "cohort_matrix": FN.cohort_matrix(cohorts),
        "ab_results": ab,
        "ab_significance": FN.ab_significance(ab),
        "segment_conversion": segments,
        "revenue_by_plan": FN.revenue_by_plan(conversions),
        "revenue_by_source": FN.revenue_by_source(conversions, users),
        "funnel_summary": FN.funnel_summary(segments, ab, conversions),
    }
    for name in FUNNEL_REPORTS:
        publish_table(reports[name], root, name)
    return _counts(spark, root, FUNNEL_REPORTS, "report")


def lineage_enabled_etl(spark: SparkSession, data_dir: str, root: str, as_of=LN.DEFAULT_AS_OF) -> DataFrame:
    """Stage, fact and summary tables, replaced in order, each step's lineage logged.

    Every step is a Spark SQL statement; each output is published and read
    back before the next step runs, and one lineage entry (inputs, output and
    the statement text) is appended per step.
    """
    t = Tables(spark, data_dir)
    tables = {"fraud_transactions": t.fraud_transactions, "fraud_users": t.fraud_users}
    entries = []
    for step, output, inputs, sql in LN.etl_steps(as_of):
        publish_table(LN.run_step(spark, sql, tables), root, output)
        tables[output] = read_published(spark, root, output)
        entries.append((step, output, ",".join(inputs), LN.statement_text(output, sql),
                        _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)))
    spark.createDataFrame(entries, LN.LINEAGE_LOG_SCHEMA).write.mode("append").parquet(f"{root}/lineage_log")
    return tables["daily_transaction_summary"]


def read_lineage_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LN.LINEAGE_LOG_SCHEMA).parquet(f"{root}/lineage_log")
