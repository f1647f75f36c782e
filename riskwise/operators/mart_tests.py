"""Declared data tests of the fraud warehouse models (unique, not-null,
accepted values, relationships), each reported with its failing row count.

A test's failures are the rows its test query returns: duplicated values
for ``unique``, NULL rows for ``not_null``, distinct bad values for
``accepted_values`` and orphan child rows for ``relationships``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.functions import count_where

TXN_STATUSES = ["pending", "completed", "failed", "cancelled"]
ACCOUNT_STATUSES = ["active", "suspended", "banned", "deleted"]
FRAUD_TYPES = ["chargeback", "account_takeover", "synthetic_identity", "friendly_fraud", "card_testing"]
TIERS = ["low", "medium", "high"]
SEGMENTS = ["fraudster", "high_risk", "suspicious_new", "trusted", "standard"]
TRUST_TIERS = ["trusted", "suspicious", "untrusted", "unknown"]

# model -> list of (test, column, argument)
DECLARED_TESTS = {
    "stg_transactions": [("unique", "transaction_id", None), ("not_null", "transaction_id", None),
                         ("not_null", "user_id", None), ("not_null", "amount", None),
                         ("accepted_values", "status", TXN_STATUSES)],
    "stg_users": [("unique", "user_id", None), ("not_null", "user_id", None),
                  ("accepted_values", "account_status", ACCOUNT_STATUSES)],
    "stg_devices": [("unique", "device_id", None), ("not_null", "device_id", None)],
    "stg_fraud_labels": [("unique", "fraud_event_id", None), ("not_null", "fraud_event_id", None),
                         ("accepted_values", "fraud_type", FRAUD_TYPES)],
    "fct_transactions": [("unique", "transaction_id", None), ("not_null", "transaction_id", None),
                         ("not_null", "user_id", None),
                         ("relationships", "user_id", ("dim_users", "user_id")),
                         ("accepted_values", "risk_tier", TIERS)],
    "fct_fraud_events": [("unique", "fraud_event_id", None), ("not_null", "fraud_event_id", None)],
    "dim_users": [("unique", "user_id", None), ("not_null", "user_id", None),
                  ("accepted_values", "risk_tier", TIERS), ("accepted_values", "user_segment", SEGMENTS)],
    "dim_devices": [("unique", "device_id", None), ("not_null", "device_id", None),
                    ("accepted_values", "trust_tier", TRUST_TIERS)],
}


def _result(model: str, test: str, column: str, failures) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), F.lit(test).alias("test"),
                           F.lit(column).alias("column_name"),
                           F.col("failures").cast("bigint").alias("failures"),
                           F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def run_declared_tests(models: dict[str, DataFrame], tests: dict = DECLARED_TESTS) -> DataFrame:
    """One row per declared test: model, test, column_name, failures, status.

    Per model, the not-null and accepted-values tests share one aggregate;
    unique and relationship tests aggregate before they join.
    """
    parts = []
    for model, declared in tests.items():
        df = models[model]
        fused = [(t, c, a) for t, c, a in declared if t in ("not_null", "accepted_values")]
        if fused:
            aggs = []
            for i, (t, c, a) in enumerate(fused):
                if t == "not_null":
                    aggs.append(count_where(F.col(c).isNull()).alias(f"f{i}"))
                else:
                    aggs.append(F.count_distinct(F.when(~F.col(c).isin(*a), F.col(c))).alias(f"f{i}"))
            one = df.agg(*aggs)
            rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(t).alias("test"),
                                      F.lit(c).alias("column_name"),
                                      F.col(f"f{i}").cast("bigint").alias("failures"))
                             for i, (t, c, _) in enumerate(fused)])
            parts.append(one.select(F.inline(rows)).select(
                "*", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))
        for t, c, a in declared:
            if t == "unique":
                dup = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                       .filter(F.col("n") > 1).agg(F.count(F.lit(1)).alias("failures")))
                parts.append(_result(model, t, c, dup))
            elif t == "relationships":
                parent_model, parent_col = a
                child = (df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("_k"))
                         .agg(F.count(F.lit(1)).alias("_n")))
                parent = models[parent_model].select(F.col(parent_col).alias("_k")).distinct()
                orphans = child.join(parent, "_k", "left_anti").agg(
                    F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))
                parts.append(_result(model, t, c, orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
