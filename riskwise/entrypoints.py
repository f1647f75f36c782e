"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  These functions
only wire readers to operators with the default parameters; the operators
themselves live in ``riskwise.operators`` and take DataFrames.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.operators import (activity, audit, chargebacks, fraud, funnel, lineage, maintenance,
                                mart_tests, model, monitoring, privacy, quality, signups, sync, versions)
from riskwise.plans import activity_jobs, privacy_jobs, quality_jobs, signup_model, warehouse_builds
from riskwise.session import checkpoint_root, warehouse_root
from riskwise.sources.tables import Tables, table_path

ERASURE_AS_OF = "2025-01-01 00:00:00"


# --------------------------------------------------------------------------- fraud marts

def _fraud_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return (fraud.stg_transactions(t.fraud_transactions), fraud.stg_users(t.fraud_users),
            fraud.stg_devices(t.devices), fraud.stg_fraud_labels(t.fraud_labels))


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.stg_transactions(Tables(spark, data_dir).fraud_transactions)


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.stg_users(Tables(spark, data_dir).fraud_users)


def stg_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.stg_devices(Tables(spark, data_dir).devices)


def stg_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.stg_fraud_labels(Tables(spark, data_dir).fraud_labels)


def txn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.txn_features(stg_transactions(spark, data_dir))


def user_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users, devs, labels = _fraud_inputs(spark, data_dir)
    return fraud.user_risk_signals(users, txns, devs, labels)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.dim_users(user_risk_signals(spark, data_dir))


def dim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, _, devs, labels = _fraud_inputs(spark, data_dir)
    return fraud.dim_devices(devs, txns, labels)


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users, devs, labels = _fraud_inputs(spark, data_dir)
    signals = fraud.user_risk_signals(users, txns, devs, labels)
    return fraud.fct_transactions(fraud.txn_features(txns), signals, labels)


def fct_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users, _, labels = _fraud_inputs(spark, data_dir)
    return fraud.fct_fraud_events(labels, txns, users)


def fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.fraud_kpis(fct_transactions(spark, data_dir))


def approx_user_txn_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.approx_user_txn_distinct_counts(stg_transactions(spark, data_dir))


# --------------------------------------------------------------------------- chargebacks

def _cb_staged(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return chargebacks.stg_chargebacks(t.chargebacks), chargebacks.stg_payments(t.payments)


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.stg_payments(Tables(spark, data_dir).payments)


def stg_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.stg_chargebacks(Tables(spark, data_dir).chargebacks)


def fct_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    cb, pay = _cb_staged(spark, data_dir)
    return chargebacks.fct_chargebacks(cb, pay)


def chargeback_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cb, pay = _cb_staged(spark, data_dir)
    return chargebacks.chargeback_daily_summary(chargebacks.with_losses(cb), pay)


def chargeback_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.chargeback_rolling(chargeback_daily_summary(spark, data_dir))


def chargeback_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.chargeback_by_dimension(fct_chargebacks(spark, data_dir))


def chargeback_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return chargebacks.chargeback_kpis(t.payments, t.chargebacks)


def chargeback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return chargebacks.chargeback_targets(t.payments, t.chargebacks)


def chargeback_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return chargebacks.chargeback_trend(t.payments, t.chargebacks)


def chargeback_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return chargebacks.chargeback_daily_metrics(t.payments, t.chargebacks)


def chargeback_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.chargeback_by_category(Tables(spark, data_dir).chargebacks)


def chargeback_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return chargebacks.chargeback_rate_by_country(t.payments, t.chargebacks)


def chargeback_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.chargeback_by_payment_method(Tables(spark, data_dir).chargebacks)


def recent_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.recent_chargebacks(Tables(spark, data_dir).chargebacks)


def classify_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.classify_reason_codes(Tables(spark, data_dir).chargebacks)


# --------------------------------------------------------------------------- email funnel

def _funnel_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.funnel_users, t.email_events, t.conversions


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_counts(*_funnel_inputs(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_conversion(funnel_counts(spark, data_dir))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_dropoff(funnel_conversion(spark, data_dir))


def user_max_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.user_max_stage(*_funnel_inputs(spark, data_dir))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.cohort_conversion(user_max_stage(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.cohort_matrix(cohort_conversion(spark, data_dir))


def ab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.ab_results(user_max_stage(spark, data_dir))


def ab_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.ab_significance(ab_results(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.segment_conversion(user_max_stage(spark, data_dir))


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.revenue_by_plan(Tables(spark, data_dir).conversions)


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return funnel.revenue_by_source(t.conversions, t.funnel_users)


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = user_max_stage(spark, data_dir)
    return funnel.funnel_summary(funnel.segment_conversion(staged), funnel.ab_results(staged),
                                 Tables(spark, data_dir).conversions)


# --------------------------------------------------------------------------- signup fraud

def _jobs_root(spark: SparkSession) -> str:
    return warehouse_root(spark) + "/riskwise"


def _model_registry(spark: SparkSession) -> str:
    return _jobs_root(spark) + "/signup_models"


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.prepare_signups(Tables(spark, data_dir).signups)


def prepare_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid signups; rejected rows and their reasons go to a quarantine table."""
    return signup_model.prepare_with_quarantine(Tables(spark, data_dir).signups,
                                                _fresh_root(spark, "prepare_signups"))


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.email_features(_prepared(spark, data_dir))


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.behavior_features(_prepared(spark, data_dir))


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.device_features(_prepared(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.temporal_features(_prepared(spark, data_dir))


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.geo_features(_prepared(spark, data_dir))


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.velocity_features(_prepared(spark, data_dir))


def composite_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.composite_risk_scores(_prepared(spark, data_dir))


def signup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.signup_features(_prepared(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_correlations(signup_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.stratified_split(_prepared(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    return model.class_weights(model.stratified_split(prepared), prepared)


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.rule_score(_prepared(spark, data_dir))


def risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.risk_decision(rule_score(spark, data_dir))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.risk_flags(_prepared(spark, data_dir))


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.risk_breakdown(_prepared(spark, data_dir))


def _rule_scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir).filter(F.col("is_fraud").isNotNull())
    return prepared.select(
        "user_id", (signups.rule_points(prepared) / F.lit(100.0)).alias("score"),
        F.col("is_fraud").cast("int").alias("label"))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.confusion_metrics(_rule_scored_labelled(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.roc_auc(_rule_scored_labelled(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.average_precision(_rule_scored_labelled(spark, data_dir))


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.optimal_threshold(average_precision(spark, data_dir))


def train_signup_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_model.train_signup_fraud_model(
        Tables(spark, data_dir).signups, _jobs_root(spark), _model_registry(spark))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = _model_registry(spark)
    if model.newest_model(spark, registry) is None:
        train_signup_fraud_model(spark, data_dir)
    version = model.newest_model(spark, registry)[0]
    from pyspark.ml import PipelineModel

    parts = [model.feature_importances(PipelineModel.load(f"{registry}/{version}/{name}"), name, spark)
             for name in signup_model.MODEL_SETTINGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_model.score_with_model(_prepared(spark, data_dir), _model_registry(spark))


def score_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_model.run_scoring_job(Tables(spark, data_dir).signups, _jobs_root(spark),
                                        _model_registry(spark))


# --------------------------------------------------------------------------- activity log

def _fresh_root(spark: SparkSession, job: str) -> str:
    """A new target root for one run of a stateful job."""
    return f"{_jobs_root(spark)}/runs/{job}-{uuid.uuid4().hex}"


def event_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_counts_daily(Tables(spark, data_dir).activity_logs)


def user_activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_funnel(Tables(spark, data_dir).activity_logs)


def events_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.events_by_property(Tables(spark, data_dir).activity_logs)


def fill_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fill_date_gaps(Tables(spark, data_dir).activity_logs)


def next_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.next_start_date(Tables(spark, data_dir).activity_logs)


def sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.sync_state(Tables(spark, data_dir).sync_control)


def pending_sync_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.pending_sync_dates(Tables(spark, data_dir).sync_control)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sync.incremental_extract(t.activity_logs, t.sync_control)


def sync_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sync.sync_progress(t.activity_logs, t.sync_control)


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.sync_health(Tables(spark, data_dir).sync_control)


def sync_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity_jobs.sync_activity_logs(t.activity_logs, t.sync_control,
                                            _fresh_root(spark, "sync_activity_logs"))


def sync_activity_logs_to_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity_jobs.sync_to_event_store(t.activity_logs, t.sync_control,
                                             _fresh_root(spark, "event_store"))


def upsert_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_jobs.upsert_activity_logs(Tables(spark, data_dir).activity_logs,
                                              _fresh_root(spark, "upsert_activity_logs"))


def insert_missing_activity_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    target = maintenance.earliest_synced_versions(t.activity_logs, t.sync_control)
    return maintenance.insert_missing(target, t.activity_logs)


def _backfill_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return maintenance.synced_copy(t.activity_logs, t.sync_control), t.activity_logs


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.backfill_plan(*_backfill_inputs(spark, data_dir))


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.backfill_range(*_backfill_inputs(spark, data_dir))


def managed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity_jobs.managed_backfill(t.activity_logs, t.sync_control,
                                          _fresh_root(spark, "managed_backfill"))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = _fresh_root(spark, "backfill_history")
    activity_jobs.managed_backfill(t.activity_logs, t.sync_control, root)
    activity_jobs.managed_backfill(t.activity_logs, t.sync_control, root, start="2024-12-01",
                                   end="2024-12-14", chunk_days=5)
    return activity_jobs.backfill_history(activity_jobs.read_backfill_log(spark, root))


# --------------------------------------------------------------------------- quality

def _quality_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {"fraud_transactions": t.fraud_transactions, "fraud_users": t.fraud_users,
            "activity_logs": t.activity_logs}


def _as_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The checked tables with the schema that their files have."""
    return {n: spark.read.parquet(table_path(data_dir, n)) for n in ("fraud_transactions", "fraud_users", "activity_logs")}


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files' own schema against the expected one."""
    return quality.check_schema(spark.read.parquet(table_path(data_dir, "fraud_transactions")))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.check_freshness([("fraud_transactions", t.fraud_transactions, 24),
                                    ("activity_logs", t.activity_logs, 6)])


def check_null_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_null_pct(Tables(spark, data_dir).fraud_transactions)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_range(Tables(spark, data_dir).fraud_transactions)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(Tables(spark, data_dir).fraud_transactions)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicates(Tables(spark, data_dir).fraud_transactions)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Tables(spark, data_dir).fraud_transactions)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(Tables(spark, data_dir).fraud_users)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.check_references(t.fraud_transactions, t.fraud_users)


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_jobs.run_quality_suite(_quality_tables(spark, data_dir),
                                          _fresh_root(spark, "data_quality_checks"),
                                          stored=_as_stored(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(quality.quality_suite(
        _quality_tables(spark, data_dir), stored=_as_stored(spark, data_dir)))


def fraud_mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users, devs, labels = _fraud_inputs(spark, data_dir)
    signals = fraud.user_risk_signals(users, txns, devs, labels)
    dims = fraud.dim_users(signals)
    models = {"stg_transactions": txns, "stg_users": users, "stg_devices": devs,
              "stg_fraud_labels": labels, "dim_users": dims,
              "dim_devices": fraud.dim_devices(devs, txns, labels),
              "fct_transactions": fraud.fct_transactions(fraud.txn_features(txns), signals, labels),
              "fct_fraud_events": fraud.fct_fraud_events(labels, txns, users)}
    return mart_tests.run_declared_tests(models)


# --------------------------------------------------------------------------- warehouse builds

def build_fraud_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_builds.build_fraud_marts(spark, data_dir, _fresh_root(spark, "fraud_marts"))


def build_chargeback_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_builds.build_chargeback_marts(spark, data_dir, _fresh_root(spark, "chargeback_marts"))


def email_funnel_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_builds.email_funnel_study(spark, data_dir, _fresh_root(spark, "email_funnel_study"))


def _recent(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return lineage.recent_transaction_tables(t.fraud_transactions, t.fraud_users)


def stage_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir)["stage_recent_transactions"]


def value_tier_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir)["value_tier_facts"]


def daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir)["daily_transaction_summary"]


def lineage_enabled_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_builds.lineage_enabled_etl(spark, data_dir, _fresh_root(spark, "lineage_etl"))


def gdpr_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask forgotten accounts in every system that holds their data; rows masked per table.

    Without the setting ``riskwise.erasure.secret``, a random key serves this run.
    """
    t = Tables(spark, data_dir)
    held = {"personal_records": (t.personal_records, "account_id", ["name", "email", "phone", "address"])}
    return privacy_jobs.gdpr_erasure(t.accounts, held, _fresh_root(spark, "gdpr_erasure"),
                                     privacy_jobs.erasure_secret(spark, secrets.token_hex(32)), ERASURE_AS_OF, again=True)


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between tables in the warehouse's statement log."""
    return lineage.table_lineage(Tables(spark, data_dir).sql_statements, "sql_text")


# --------------------------------------------------------------------------- further reports

def user_txn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.user_txn_stats(stg_transactions(spark, data_dir))


def chargeback_count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return chargebacks.chargeback_rate_by_country(t.payments, t.chargebacks, k=5, by="count")


def recent_sync_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.recent_sync_activity(Tables(spark, data_dir).sync_control)


def latest_sync_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.latest_sync_entries(Tables(spark, data_dir).sync_control)


def chargeback_by_reason_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.chargeback_by_reason_code(Tables(spark, data_dir).chargebacks)


def device_sharing_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users, devs, labels = _fraud_inputs(spark, data_dir)
    return fraud.device_sharing_graph(txns, fraud.user_risk_signals(users, txns, devs, labels))


def chargeback_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return chargebacks.chargeback_reason_trend(Tables(spark, data_dir).chargebacks)


def fraud_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.fraud_rate_by_country(fct_transactions(spark, data_dir))


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sync.sync_backlog(t.activity_logs, t.sync_control)


# --------------------------------------------------------------------------- user records

def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.field_change_audit(Tables(spark, data_dir).user_versions)


def audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the changes of the busiest day."""
    changes = field_change_audit(spark, data_dir)
    day = audit.busiest_day(changes) or "2024-01-01"
    return audit.audit_export(changes, day, f"{checkpoint_root(spark)}/exports/user_changes_{day}-{uuid.uuid4().hex}")


def user_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.user_record_history(Tables(spark, data_dir).user_versions)


# --------------------------------------------------------------------------- monitoring

def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that a change to each table of the statement log reaches."""
    return lineage.lineage_impact(Tables(spark, data_dir).sql_statements)


def signup_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.signup_feature_drift(_prepared(spark, data_dir))


def signup_score_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.signup_score_monitoring(_prepared(spark, data_dir))


def signup_ip_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.signup_ip_velocity(Tables(spark, data_dir).signups)


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return privacy.erasure_audit(t.accounts, t.personal_records)
