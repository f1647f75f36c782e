"""Ranking metrics and the stratified split against brute-force versions."""

import random

import pytest

from riskwise.operators import model as M


def _scored(spark, n=400, ties=True, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rnd.random() < 0.2 else 0
        s = rnd.random() * 0.5 + 0.4 * label
        if ties:
            s = round(s, 1)
        rows.append((f"u{i}", min(1.0, s), label))
    return rows, spark.createDataFrame(rows, "user_id string, score double, label int").repartition(4)


def _auc(rows):
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def _ap(rows):
    P = sum(y for _, _, y in rows)
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for _, s, _ in rows}, reverse=True):
        tp = sum(1 for _, s, y in rows if s >= t and y == 1)
        fp = sum(1 for _, s, y in rows if s >= t and y == 0)
        recall = tp / P
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return ap


@pytest.mark.parametrize("ties", [True, False])
def test_auc_and_ap(spark, ties):
    rows, df = _scored(spark, ties=ties)
    assert M.roc_auc(df).first()["auc"] == pytest.approx(_auc(rows), abs=1e-12)
    curve = M.average_precision(df)
    assert curve.count() == len({s for _, s, _ in rows})
    assert curve.first()["average_precision"] == pytest.approx(_ap(rows), abs=1e-12)


def test_optimal_threshold_and_confusion(spark):
    rows, df = _scored(spark)
    curve = M.average_precision(df).collect()
    best = max(curve, key=lambda r: (2 * r["precision"] * r["recall"] / (r["precision"] + r["recall"] + 1e-8),
                                     -r["threshold"]))
    got = M.optimal_threshold(M.average_precision(df)).first()
    assert got["threshold"] == best["threshold"]
    cm = M.confusion_metrics(df).first()
    assert cm["tp"] == sum(1 for _, s, y in rows if s > 0.5 and y == 1)
    assert cm["tp"] + cm["fp"] + cm["tn"] + cm["fn"] == len(rows)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([("a", 0.3, 1), ("b", 0.9, 1)], "user_id string, score double, label int")
    assert M.roc_auc(df).first()["auc"] is None


def test_stratified_split_shares_and_stability(spark):
    rows = [(f"user_{i}", i % 9 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id string, is_fraud boolean")
    a = {r["user_id"]: r["split"] for r in M.stratified_split(df).collect()}
    b = {r["user_id"]: r["split"] for r in M.stratified_split(df.repartition(7).orderBy("user_id")).collect()}
    assert a == b
    for cls in (True, False):
        members = [u for u, y in rows if y is cls]
        n = len(members)
        test = sum(1 for u in members if a[u] == "test")
        val = sum(1 for u in members if a[u] == "validation")
        assert abs(test - 0.2 * n) <= 1 and abs(val - 0.2 * (n - test)) <= 1
    other = {r["user_id"]: r["split"] for r in M.stratified_split(df, seed=7).collect()}
    assert other != a


def test_compare_models_prefers_later_model_on_tie(spark):
    m = spark.createDataFrame([("model_a", 0.9), ("model_b", 0.9), ("model_c", 0.8)], "model string, auc double")
    best = {r["model"]: r["is_best"] for r in M.compare_models(m, ["model_a", "model_b", "model_c"]).collect()}
    assert best == {"model_a": False, "model_b": True, "model_c": False}
