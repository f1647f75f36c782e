"""Boosted-tree training mechanics: weighting, save / load round trip, scoring."""

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskwise.operators import model as M
from riskwise.operators import signups as S
from riskwise.sources.tables import read_table


def test_fit_save_load_and_score(spark, scratch, sf001):
    feats = S.signup_features(S.prepare_signups(read_table(spark, sf001, "signups")))
    labelled = feats.filter(F.col("is_fraud").isNotNull())
    split = M.stratified_split(labelled)
    data = labelled.join(split, "user_id")
    weights = M.class_weights(split, labelled).first()
    assert weights["positive_weight"] == weights["negatives"] / weights["positives"]
    train = data.filter(F.col("split") == "train").withColumn(
        "weight", F.when(F.col("is_fraud") == 1, F.lit(weights["positive_weight"])).otherwise(F.lit(1.0)))
    # a short ensemble is enough to check the mechanics
    params = {**M.boosted_tree_params(min_leaf_rows=20), "maxIter": 10}
    fitted = M.fit_boosted_trees(train, params)
    path = os.path.join(scratch, f"model-{uuid.uuid4().hex}")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    test = data.filter(F.col("split") == "test")
    a = M.model_scores(fitted, test, ["user_id", F.col("is_fraud").alias("label")])
    b = M.model_scores(loaded, test, ["user_id", F.col("is_fraud").alias("label")])
    assert a.exceptAll(b).count() == 0
    assert a.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = M.roc_auc(a).first()["auc"]
    assert auc is not None and auc > 0.5
    imp = M.feature_importances(fitted, "m", spark).collect()
    assert len(imp) == 41 and abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, 42))
