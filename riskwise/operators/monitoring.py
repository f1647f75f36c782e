"""Monthly watch over the signup scorer: features and scores whose distribution moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions import ratio
from riskwise.operators import signups as S


def distribution_shift(values: DataFrame) -> DataFrame:
    """How far each month's distribution of a measure lies from the first month's.

    ``values``: ``month, measure, value``.  Returns ``month, measure, rows,
    mean_value, shift``; ``shift`` is the largest difference, over all x,
    between the shares of rows with a value up to x, rounded to six decimals.
    Rows are first counted per value; the work after that depends on the number
    of different values.  The first month's counts go to every month.
    """
    counts = (values.groupBy("month", "measure", F.round("value", 6).alias("value"))
              .agg(F.count("*").alias("n"), F.sum("value").alias("total")))
    months = sorted(r["month"] for r in values.select("month").distinct().collect())
    if not months:
        return counts.select("month", "measure", F.col("n").alias("rows"), F.col("total").alias("mean_value"), F.col("total").alias("shift"))
    first = counts.filter(F.col("month") == months[0]).select(
        F.explode(F.array(*map(F.lit, months))).alias("month"), "measure", "value",
        F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("total"), F.col("n").alias("n_first"))
    both = counts.withColumn("n_first", F.lit(0).cast("long")).unionByName(first)
    group = Window.partitionBy("month", "measure")
    upto = group.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def share(count: str):
        return F.sum(F.when(F.col("value").isNotNull(), F.col(count))).over(upto) / F.sum(count).over(group)

    return (both.withColumn("gap", F.abs(share("n") - share("n_first"))).groupBy("month", "measure").agg(
        F.sum("n").alias("rows"),
        (F.sum("total") / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean_value"),
        F.coalesce(F.max("gap"), F.lit(0.0)).alias("shift")))


def _by_month(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("month", F.date_format("signup_timestamp", "yyyy-MM"))


def signup_feature_drift(prepared: DataFrame) -> DataFrame:
    """Each month's mean and drift of all model features."""
    features = S.signup_features(_by_month(prepared), key="month")
    values = features.select("month", F.inline(F.array(*[
        F.struct(F.lit(f).alias("measure"), F.col(f).cast("double").alias("value")) for f in S.FEATURES])))
    return distribution_shift(values).select("month", F.col("measure").alias("feature"), F.col("rows").alias("signups"),
                                             "mean_value", F.col("shift").alias("drift"))


def signup_score_monitoring(prepared: DataFrame) -> DataFrame:
    """Per month: rule scores, decisions, false positives and the shift of the scores.

    A reviewed signup that was no fraud but is blocked is a false positive.
    """
    probability = F.round(S.rule_points(prepared) / F.lit(100.0), 4)
    scored = _by_month(prepared).select("month", "is_fraud", probability.alias("p"), S.decision(S.risk_level(probability)).alias("decision"))
    honest = F.count_if(~F.col("is_fraud"))
    months = scored.groupBy("month").agg(
        F.count("*").alias("signups"), F.avg("p").alias("mean_probability"),
        F.count_if(F.col("decision") == "approve").alias("approved"), F.count_if(F.col("decision") == "review").alias("reviewed"),
        F.count_if(F.col("decision") == "block").alias("blocked"),
        ratio(F.count_if(~F.col("is_fraud") & (F.col("decision") == "block")), honest).alias("false_positive_rate"))
    shift = distribution_shift(scored.select("month", F.lit("p").alias("measure"), F.col("p").alias("value")))
    return months.join(shift.select("month", F.col("shift").alias("score_shift")), "month")
