"""Signup fraud model: stratified split, class weights, ranking metrics,
boosted-tree training, feature importances and scoring with a saved model.

Ranking metrics need cumulative counts over scores in order.  Instead of a
window over the whole table (one task), scores are grouped, the distinct
scores are cut into fixed score ranges, per-range totals (a table of at
most ``SCORE_BUCKETS`` rows) give each range its offset, and cumulative sums
are taken inside each range.  The same idea gives the exact stratified split:
a seeded hash orders rows, rows are bucketed by hash, and bucket offsets turn
per-bucket row numbers into global ranks.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions import count_where, ratio
from riskwise.operators.signups import FEATURES, signup_features

SCORE_BUCKETS = 65536
SPLIT_BUCKETS = 4096
DEFAULT_SEED = 42
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2


# --------------------------------------------------------------------------- split

def stratified_split(labelled: DataFrame, label: str = "is_fraud", key: str = "user_id",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded, stratified 64/16/20 train / validation / test assignment.

    Within each class rows are ordered by ``xxhash64(seed, key)`` (then key);
    the first 20% are test, the next 20% of the rest validation.  The result
    depends only on keys and seed, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = labelled.filter(F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).alias("_cls"), h.alias("_h"),
        F.pmod(h, F.lit(SPLIT_BUCKETS)).alias("_b"))
    counts = rows.groupBy("_cls", "_b").agg(F.count(F.lit(1)).alias("_n"))
    # bounded by classes x SPLIT_BUCKETS rows
    cls_w = Window.partitionBy("_cls")
    offsets = counts.select(
        "_cls", "_b",
        (F.sum("_n").over(cls_w.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(cls_w).alias("_class_n"))
    ranked = rows.join(F.broadcast(offsets), ["_cls", "_b"])
    pos = (F.coalesce(F.col("_off"), F.lit(0))
           + F.row_number().over(Window.partitionBy("_cls", "_b").orderBy("_h", "_key")) - 1)
    n = F.col("_class_n")
    n_test = F.round(n * TEST_SHARE)
    n_val = F.round((n - n_test) * VALIDATION_SHARE)
    split = (F.when(pos < n_test, "test").when(pos < n_test + n_val, "validation")
             .otherwise("train"))
    return ranked.select(F.col("_key").alias(key), split.alias("split"))


def class_weights(split: DataFrame, labelled: DataFrame, label: str = "is_fraud",
                  key: str = "user_id") -> DataFrame:
    """Negatives, positives and negatives / positives over the training split."""
    train = split.filter(F.col("split") == "train").join(labelled.select(key, label), key)
    agg = train.agg(count_where(~F.col(label).cast("boolean")).alias("negatives"),
                    count_where(F.col(label).cast("boolean")).alias("positives"))
    return agg.select("negatives", "positives", ratio("negatives", "positives").alias("positive_weight"))


# --------------------------------------------------------------------------- metrics

def confusion_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 at ``score > threshold``."""
    pred = F.col("score") > threshold
    pos = F.col("label") == 1
    agg = scored.agg(count_where(pred & pos).alias("tp"), count_where(pred & ~pos).alias("fp"),
                     count_where(~pred & ~pos).alias("tn"), count_where(~pred & pos).alias("fn"),
                     F.count(F.lit(1)).alias("total_rows"), count_where(pos).alias("fraud_rows"))

    def zero_div(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select("tp", "fp", "tn", "fn",
                      zero_div(tp, tp + fp).alias("precision"), zero_div(tp, tp + fn).alias("recall"),
                      zero_div(2 * tp, 2 * tp + fp + fn).alias("f1"), "total_rows", "fraud_rows")


def score_bucket(score: Column) -> Column:
    """Order-preserving bucket of a probability score in ``[0, SCORE_BUCKETS)``.

    Scores are stretched on the logit scale (``0.5 + atan(logit(s) / 4) / pi``)
    before the equal-width cut, so probabilities crowded near 0 or 1 still
    spread over many buckets; 0 and 1 land in the first and last bucket.
    """
    s = F.least(F.greatest(score.cast("double"), F.lit(0.0)), F.lit(1.0))
    logit = F.log(s / (F.lit(1.0) - s))
    stretched = (F.when(s <= 0, F.lit(0.0)).when(s >= 1, F.lit(1.0))
                 .otherwise(F.lit(0.5) + F.atan(logit / 4.0) / F.lit(3.141592653589793)))
    return F.least(F.floor(stretched * SCORE_BUCKETS), F.lit(SCORE_BUCKETS - 1)).cast("int")


def _score_table(scored: DataFrame) -> DataFrame:
    """Per distinct score: positives, negatives, and cumulative counts of rows
    with a strictly higher score (``pos_above``, ``neg_above``)."""
    by_score = scored.groupBy("score").agg(count_where(F.col("label") == 1).alias("pos"),
                                           count_where(F.col("label") == 0).alias("neg"))
    by_score = by_score.withColumn("_b", score_bucket(F.col("score")))
    totals = by_score.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    # at most SCORE_BUCKETS rows: a global window and a broadcast are safe
    down = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = totals.select("_b", F.coalesce(F.sum("_bp").over(down), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(down), F.lit(0)).alias("_on"),
                            F.sum("_bp").over(everything).alias("total_pos"),
                            F.sum("_bn").over(everything).alias("total_neg"))
    j = by_score.join(F.broadcast(offsets), "_b")
    inside = Window.partitionBy("_b").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    return j.select(
        "score", "pos", "neg",
        (F.col("_op") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_above"),
        (F.col("_on") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_above"),
        "total_pos", "total_neg")


def roc_auc(scored: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counted half."""
    t = _score_table(scored)
    # negatives below a score = all negatives - negatives at or above it
    agg = t.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                F.sum(F.col("pos").cast("double") * (F.col("neg_above") * -1.0 - F.col("neg") * 0.5))
                .alias("_s"))
    p, n = F.col("positives"), F.col("negatives")
    auc = (F.col("_s") + p.cast("double") * n.cast("double")) / (p.cast("double") * n.cast("double"))
    return agg.select(F.when((p > 0) & (n > 0), auc).alias("auc"),
                      F.coalesce(p, F.lit(0)).cast("bigint").alias("positives"),
                      F.coalesce(n, F.lit(0)).cast("bigint").alias("negatives"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Precision and recall per distinct score threshold, and step-wise AP."""
    return _ap_from_table(_score_table(scored))


def _ap_from_table(t: DataFrame) -> DataFrame:
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    precision = tp.cast("double") / (tp + fp).cast("double")
    recall = F.try_divide(tp.cast("double"), F.col("total_pos").cast("double"))
    step = F.try_divide(F.col("pos").cast("double"), F.col("total_pos").cast("double")) * precision
    curve = t.select(F.col("score").cast("double").alias("threshold"), precision.alias("precision"),
                     recall.alias("recall"), step.alias("_step"), F.lit(1).alias("_k"))
    # the one-row total is broadcast back; both branches share the curve's shuffles
    ap = curve.groupBy("_k").agg(F.sum("_step").alias("average_precision"))
    return curve.join(F.broadcast(ap), "_k").select("threshold", "precision", "recall", "average_precision")


def optimal_threshold(curve: DataFrame) -> DataFrame:
    """Threshold with the largest F1 (lowest threshold on a tie)."""
    f1 = (2 * F.col("precision") * F.col("recall")
          / (F.col("precision") + F.col("recall") + F.lit(1e-8)))
    rows = curve.select("threshold", "precision", "recall", f1.alias("f1"))
    best = rows.agg(F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                             F.struct(F.col("f1"), -F.col("threshold"))).alias("b"))
    return best.select("b.threshold", "b.precision", "b.recall", "b.f1").filter(F.col("threshold").isNotNull())


def compare_models(metrics: DataFrame, order: list[str]) -> DataFrame:
    """Mark the model with the highest AUC as best; on a tie the later model
    in ``order`` wins (e.g. ``["model_a", "model_b"]`` prefers model_b)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    # one row per model: a window over the whole table is small
    best = F.max_by("model", F.struct(F.coalesce("auc", F.lit(-1.0)), pos)).over(Window.partitionBy(F.lit(1)))
    return metrics.withColumn("is_best", F.col("model") == best)


def feature_correlations(features: DataFrame, k: int = 15, label: str = "is_fraud",
                         names: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of each feature with the label; top k by magnitude.

    Rows are unpivoted to (feature, value, label) and aggregated per feature,
    so every partition reduces to one small row per feature before the
    shuffle.  A constant feature (zero deviation) gets NULL, not an error.
    """
    rows = features.filter(F.col(label).isNotNull())
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("x")) for n in names])
    long = rows.select(F.col(label).cast("double").alias("y"), F.inline(pairs))
    stats = long.groupBy("feature").agg(F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sx"),
                                        F.stddev_samp("y").alias("sy"))
    r = F.try_divide(F.col("c"), F.col("sx") * F.col("sy"))
    scored = stats.select("feature", F.when(r.isNotNull() & ~F.isnan(r), r).alias("correlation"))
    order = [F.abs("correlation").desc_nulls_last(), F.asc("feature")]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "feature", "correlation")


# --------------------------------------------------------------------------- training

def boosted_tree_params(min_leaf_weight: float | None = None, min_leaf_rows: int | None = None,
                        total_weight: float | None = None) -> dict:
    """GBT settings: 200 trees, depth 6, step 0.1, 0.8 row and feature sampling."""
    params = dict(maxIter=200, maxDepth=6, stepSize=0.1, subsamplingRate=0.8,
                  featureSubsetStrategy="0.8", seed=DEFAULT_SEED, checkpointInterval=10)
    if min_leaf_rows is not None:
        params["minInstancesPerNode"] = int(min_leaf_rows)
    if min_leaf_weight is not None and total_weight:
        # MLlib states the leaf-weight floor as a fraction of the total weight
        share = float(min_leaf_weight) / float(total_weight)
        if share >= 0.5:
            raise ValueError(f"a leaf of weight {min_leaf_weight} is half of all rows ({total_weight}) or more")
        params["minWeightFractionPerNode"] = share
    return params


def fit_boosted_trees(train: DataFrame, params: dict, label: str = "is_fraud",
                      weight: str = "weight", names: list[str] = FEATURES):
    """Fit VectorAssembler + GBTClassifier on the training rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, weightCol=weight, **params)
    data = train.select(*names, F.col(label).cast("double").alias(label), weight)
    return Pipeline(stages=[assembler, gbt]).fit(data)


def model_scores(model, features: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted pipeline; ``score`` is the probability of the fraud class."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(features)
    return out.select(*keep, vector_to_array("probability")[1].alias("score"))


def with_model_scores(model, prepared: DataFrame) -> DataFrame:
    """Prepared signups with their ``score``; each row travels through the model with its features."""
    features = signup_features(prepared.select(F.struct("*").alias("row"), "*"), key="row")
    return model_scores(model, features, ["row"]).select("row.*", "score")


def feature_importances(model, model_name: str, spark, names: list[str] = FEATURES) -> DataFrame:
    """Importances of the 41 inputs ranked 1..41 (ties by name); top 15 flagged."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(model_name, n, float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature")))
    return df.select("model", "feature", "importance", rank.cast("int").alias("rank"),
                     (rank <= 15).alias("top15"))


def version_stamp(now: _dt.datetime | None = None) -> str:
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S_%f")


def newest_model_if_any(registry: str | None):
    """Like :func:`newest_model` on the active session; None without a registry."""
    if registry is None:
        return None
    from pyspark.sql import SparkSession

    return newest_model(SparkSession.getActiveSession(), registry)


def newest_model(spark, registry: str):
    """(version, model name, fitted pipeline) of the newest complete version, or None."""
    from pyspark.ml import PipelineModel

    from riskwise.sources.sinks import list_names, read_text

    for version in reversed(list_names(spark, registry)):
        best = read_text(spark, os.path.join(registry, version, "BEST"))
        if best:
            name = best.strip()
            return version, name, PipelineModel.load(os.path.join(registry, version, name))
    return None
