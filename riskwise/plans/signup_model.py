"""Train, evaluate, save and apply the signup fraud classifiers."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators import model as M
from riskwise.operators import signups as S
from riskwise.sources.sinks import publish_table, read_published, write_text

MODEL_SETTINGS = {
    "model_a": {"min_leaf_weight": 3},
    "model_b": {"min_leaf_rows": 20},
}
METRIC_COLUMNS = ["model", "auc", "average_precision", "precision", "recall", "f1", "tp", "fp", "tn",
                  "fn", "optimal_threshold", "test_rows", "fraud_rows", "is_best"]


def prepare_with_quarantine(raw_signups: DataFrame, out_root: str) -> DataFrame:
    """Publish rejected rows with their reasons, then return the valid rows."""
    publish_table(S.rejected_signups(raw_signups), out_root, "signup_quarantine")
    return S.prepare_signups(raw_signups)


def evaluate(scored: DataFrame) -> dict:
    """Hold-out metrics of ``(score, label)`` rows as plain Python values."""
    auc = M.roc_auc(scored).first()
    curve = M.average_precision(scored)
    ap = curve.select("average_precision").first()
    best = M.optimal_threshold(curve).first()
    cm = M.confusion_metrics(scored).first()
    return {
        "auc": auc["auc"], "average_precision": ap["average_precision"] if ap else None,
        "precision": cm["precision"], "recall": cm["recall"], "f1": cm["f1"],
        "tp": cm["tp"], "fp": cm["fp"], "tn": cm["tn"], "fn": cm["fn"],
        "optimal_threshold": best["threshold"] if best else None,
        "test_rows": cm["total_rows"], "fraud_rows": cm["fraud_rows"],
    }


def train_signup_fraud_model(raw_signups: DataFrame, out_root: str, registry: str,
                             settings: dict = MODEL_SETTINGS) -> DataFrame:
    """Full training run; returns one metrics row per model.

    Writes the quarantine table, the feature matrix (read back so training
    does not recompute the features), the split, versioned models under
    ``registry`` and the metric, importance and correlation reports.
    """
    spark = raw_signups.sparkSession
    publish_table(S.rejected_signups(raw_signups), out_root, "signup_quarantine")
    prepared = S.prepare_signups(raw_signups)
    publish_table(S.signup_features(prepared), out_root, "signup_features")
    features = read_published(spark, out_root, "signup_features")
    labelled = features.filter(F.col("is_fraud").isNotNull())
    split = M.stratified_split(labelled)
    publish_table(labelled.join(split, "user_id"), out_root, "signup_training_set")
    data = read_published(spark, out_root, "signup_training_set")

    weights = M.class_weights(data.select("user_id", "split"), data).first()
    pos_w = float(weights["positive_weight"] or 1.0)
    total_weight = weights["negatives"] + weights["positives"] * pos_w
    train = data.filter(F.col("split") == "train").withColumn(
        "weight", F.when(F.col("is_fraud") == 1, F.lit(pos_w)).otherwise(F.lit(1.0)))
    test = data.filter(F.col("split") == "test")

    version = M.version_stamp()

    def fit_one(item):
        name, opts = item
        params = M.boosted_tree_params(total_weight=total_weight, **opts)
        fitted = M.fit_boosted_trees(train, params)
        fitted.write().save(os.path.join(registry, version, name))
        scored = M.model_scores(fitted, test, ["user_id", F.col("is_fraud").alias("label")])
        return {"model": name, **evaluate(scored)}, M.feature_importances(fitted, name, spark)

    # the ensembles are independent: fit them side by side so their many
    # small jobs share the cluster instead of queueing one model after another
    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        fitted_all = list(pool.map(fit_one, settings.items()))
    results = [r for r, _ in fitted_all]
    importances = [i for _, i in fitted_all]
    raw_metrics = spark.createDataFrame(
        [tuple(r[c] for c in METRIC_COLUMNS[:-1]) for r in results],
        "model string, auc double, average_precision double, precision double, recall double, "
        "f1 double, tp bigint, fp bigint, tn bigint, fn bigint, optimal_threshold double, "
        "test_rows bigint, fraud_rows bigint")
    compared = M.compare_models(raw_metrics, list(settings)).select(*METRIC_COLUMNS).collect()
    metrics = spark.createDataFrame([tuple(r) for r in compared], raw_metrics.schema.add("is_best", "boolean"))
    best = next(r for r in results if any(c["model"] == r["model"] and c["is_best"] for c in compared))
    reports = os.path.join(registry, version, "reports")
    metrics.coalesce(1).write.mode("errorifexists").json(os.path.join(reports, "metrics"))
    imp = importances[0]
    for other in importances[1:]:
        imp = imp.unionByName(other)
    imp.coalesce(1).write.mode("errorifexists").option("header", True).csv(os.path.join(reports, "importances"))
    (M.feature_correlations(features).coalesce(1).write.mode("errorifexists").option("header", True)
     .csv(os.path.join(reports, "correlations")))
    write_text(spark, os.path.join(registry, version, "metrics.json"), json.dumps(results, default=str))
    # the BEST marker completes the version: only then is it loadable
    write_text(spark, os.path.join(registry, version, "BEST"), best["model"])
    return metrics


def score_with_model(prepared: DataFrame, registry: str) -> DataFrame:
    """Newest saved model's fraud probability per signup, or the rule score."""
    found = M.newest_model(prepared.sparkSession, registry)
    if found is None:
        rs = S.rule_score(prepared)
        return rs.select("user_id", "fraud_probability", F.lit("mock").alias("model_version"))
    version, _, fitted = found
    return M.with_model_scores(fitted, prepared).select(
        "user_id", F.col("score").alias("fraud_probability"), F.lit(version).alias("model_version"))


def score_signups(raw_signups: DataFrame, registry: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Scored record of every valid signup, from the newest model or the rules."""
    prepared = S.prepare_signups(raw_signups)
    found = M.newest_model(prepared.sparkSession, registry)
    if found is None:
        return S.score_signups_with_rules(prepared, as_of)
    version, _, fitted = found
    return S.scored_records(M.with_model_scores(fitted, prepared), F.col("score"), F.lit(version), as_of)


def run_scoring_job(raw_signups: DataFrame, out_root: str, registry: str,
                    as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Batch scoring job: quarantine rejects, score, publish the scored table."""
    spark = raw_signups.sparkSession
    publish_table(S.rejected_signups(raw_signups), out_root, "signup_quarantine")
    publish_table(score_signups(raw_signups, registry, as_of), out_root, "scored_signups")
    return read_published(spark, out_root, "scored_signups")
