"""Scoring with a saved model, in batch and as a stream."""

import uuid

import pytest
from pyspark.sql import functions as F

from riskwise.operators import model as M
from riskwise.operators import signups as S
from riskwise.plans.signup_model import score_signups, score_with_model
from riskwise.sources.sinks import write_text
from riskwise.sources.tables import read_table
from riskwise.streaming import signup_scoring


@pytest.fixture(scope="module")
def registry(spark, scratch, sf0001):
    """One saved version of a small model."""
    features = S.signup_features(S.prepare_signups(read_table(spark, sf0001, "signups"))).filter("is_fraud IS NOT NULL")
    fitted = M.fit_boosted_trees(features.withColumn("weight", F.lit(1.0)), {**M.boosted_tree_params(), "maxIter": 2})
    path = f"{scratch}/models-{uuid.uuid4().hex}"
    fitted.write().save(f"{path}/20240101T000000/small")
    write_text(spark, f"{path}/20240101T000000/BEST", "small")
    return path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scores_come_from_the_saved_model(spark, registry, sf0001):
    raw = read_table(spark, sf0001, "signups")
    prepared = S.prepare_signups(raw)
    _, _, fitted = M.newest_model(spark, registry)
    direct = {r.user_id: r.score for r in M.model_scores(fitted, S.signup_features(prepared), ["user_id"]).collect()}
    found = score_with_model(prepared, registry).collect()
    assert {r.user_id: r.fraud_probability for r in found} == direct and len(set(direct.values())) > 2
    assert {r.model_version for r in found} == {"20240101T000000"}
    full = {r.user_id: r for r in score_signups(raw, registry).collect()}
    assert full.keys() == direct.keys() and all(abs(full[u].fraud_probability - p) < 1e-4 for u, p in direct.items())
    assert {r.model_version for r in full.values()} == {"20240101T000000"}


def test_stream_equals_batch_and_reports_each_batch(spark, scratch, registry, sf0001):
    raw, ws = read_table(spark, sf0001, "signups"), f"{scratch}/scoring-{uuid.uuid4().hex}"
    raw.repartition(3).write.parquet(f"{ws}/landing")
    for _ in range(2):
        signup_scoring.run_signup_scoring(spark, f"{ws}/landing", f"{ws}/state", f"{ws}/checkpoint", registry, files_per_trigger=1)
    assert _same(signup_scoring.scored_rows(spark, f"{ws}/state"), score_signups(raw, registry))
    batches = signup_scoring.scoring_latency(spark, f"{ws}/state").collect()
    assert sorted(b.batch_id for b in batches) == [0, 1, 2] and sum(b.rows_arrived for b in batches) == raw.count()
    assert all(b.rows_scored + b.rows_rejected == b.rows_arrived and 0 <= b.mean_delay_seconds <= b.max_delay_seconds < 600
               for b in batches)
