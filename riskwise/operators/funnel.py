"""Email funnel study: stage counts, drop-offs, cohorts, A/B test, segments, revenue.

Membership in a stage is derived once per user by aggregating the event and
conversion tables (``max`` of a stage rank), so every report reads a
per-user table and never joins raw events to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions import count_where, normal_tail, ratio, round_half_up

# Funnel stages in order: order, label, short name.
STAGES = [
    (1, "1. Signup", "Signup"),
    (2, "2. Email Sent", "Email Sent"),
    (3, "3. Email Opened", "Opened"),
    (4, "4. Link Clicked", "Clicked"),
    (5, "5. Trial Started", "Trial"),
    (6, "6. Paid Conversion", "Paid"),
]
# Furthest stage names by stage rank, highest first.
MAX_STAGE_NAMES = [(5, "Paid"), (4, "Trial"), (3, "Clicked"), (2, "Opened"), (1, "Email Sent"),
                   (0, "Signup Only")]
# Plan prices, used only when the conversions carry no revenue column.
PLAN_PRICES = {"basic": 29, "pro": 79, "enterprise": 199}
COHORT_YEAR = 2024
MONEY_SUM = "decimal(28,2)"


def _stage_events(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """(user_id, stage_order) for each event that marks stages 2-6."""
    et, kind = F.col("event_type"), F.col("email_type")
    ev = events.select("user_id", F.when(et == "welcome_email_sent", 2)
                       .when((et == "email_opened") & (kind == "welcome"), 3)
                       .when((et == "email_clicked") & (kind == "welcome"), 4)
                       .alias("stage_order"))
    cv = conversions.select("user_id", F.when(et == "trial_started", 5)
                            .when(et == "paid_conversion", 6).alias("stage_order"))
    return ev.unionByName(cv).filter(F.col("stage_order").isNotNull())


def _stage_spine(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    arr = F.array(*[F.struct(F.lit(o).alias("stage_order"), F.lit(s).alias("stage"),
                             F.lit(n).alias("short_name")) for o, s, n in STAGES])
    return spark.range(1).select(F.inline(arr))


def funnel_counts(users: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Users reaching each of the six stages, each stage counted on its own."""
    per_stage = (_stage_events(events, conversions).groupBy("stage_order")
                 .agg(F.count_distinct("user_id").alias("users")))
    signups = users.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("stage_order"), "users")
    counts = per_stage.unionByName(signups)
    return (_stage_spine(users).join(counts, "stage_order", "left")
            .select(F.col("stage_order").cast("int").alias("stage_order"), "stage",
                    F.coalesce("users", F.lit(0).cast("bigint")).alias("users")))


def funnel_conversion(counts: DataFrame) -> DataFrame:
    """Share of signups, step conversion and drop-off per stage (six rows)."""
    w = Window.orderBy("stage_order")
    prev = F.lag("users").over(w)
    first = F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    b = counts.select("stage_order", "stage", "users", prev.alias("_prev"), first.alias("_s"))
    drop = F.coalesce(F.col("_prev") - F.col("users"), F.lit(0).cast("bigint"))
    return b.select(
        "stage_order", "stage", "users",
        round_half_up(F.lit(100.0) * ratio("users", "_s"), 2).alias("pct_of_signup"),
        round_half_up(F.lit(100.0) * ratio("users", "_prev"), 2).alias("stage_rate"),
        drop.alias("dropoff"),
        round_half_up(F.lit(100.0) * ratio(F.col("_prev") - F.col("users"), "_prev"), 2).alias("dropoff_rate"),
    )


def funnel_dropoff(conversion: DataFrame) -> DataFrame:
    """Transitions that lose users; ``is_largest`` marks the biggest loss."""
    names = F.create_map(*[x for o, _, n in STAGES for x in (F.lit(o), F.lit(n))])
    lost = conversion.filter((F.col("stage_order") >= 2) & (F.col("dropoff") > 0))
    transition = F.concat(F.try_element_at(names, F.col("stage_order") - 1), F.lit(" → "),
                          F.try_element_at(names, F.col("stage_order")))
    best = F.row_number().over(Window.orderBy(F.desc("dropoff"), F.asc("stage_order")))
    return lost.select("stage_order", transition.alias("transition"), "dropoff", "dropoff_rate",
                       (best == 1).alias("is_largest"))


def user_max_stage(users: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Furthest stage of each signed-up user (membership only, no ordering)."""
    reached = (_stage_events(events, conversions).groupBy("user_id")
               .agg((F.max("stage_order") - 1).alias("_rank")))
    rank = F.coalesce(F.col("_rank"), F.lit(0)).cast("int")
    name = F.lit(None).cast("string")
    for r, n in reversed(MAX_STAGE_NAMES):
        name = F.when(rank == r, n).otherwise(name)
    return (users.join(reached, "user_id", "left")
            .select("user_id", "signup_month", "source", "device", "country", "ab_variant",
                    name.alias("max_stage"), rank.alias("stage_rank")))


def _stage_totals(staged: DataFrame, keys: list) -> DataFrame:
    r = F.col("stage_rank")
    return staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_users"),
        count_where(r >= 2).alias("opened"),
        count_where(r >= 3).alias("clicked"),
        count_where(r >= 4).alias("trial"),
        count_where(r == 5).alias("paid"),
    )


def _rate(col: str) -> Column:
    return round_half_up(F.lit(100.0) * ratio(col, "total_users"), 2)


def cohort_conversion(staged: DataFrame) -> DataFrame:
    """Per signup month: users at or beyond each stage and four rates."""
    t = _stage_totals(staged.filter(F.col("signup_month").isNotNull()), ["signup_month"])
    return t.select("signup_month", "total_users", "opened", "clicked", "trial", "paid",
                    _rate("opened").alias("open_rate"), _rate("clicked").alias("click_rate"),
                    _rate("trial").alias("trial_rate"), _rate("paid").alias("conversion_rate"))


COHORT_METRICS = ["open_rate", "click_rate", "trial_rate", "conversion_rate"]


def cohort_matrix(cohorts: DataFrame, year: int = COHORT_YEAR) -> DataFrame:
    """Metric x month matrix of the cohort rates for one year."""
    long = cohorts.select("signup_month", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in COHORT_METRICS])))
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    wide = long.groupBy("metric").agg(*[
        F.max(F.when(F.col("signup_month") == mo, F.col("value"))).alias(f"m_{mo.replace('-', '_')}")
        for mo in months])
    spine = cohorts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in COHORT_METRICS])).alias("metric"))
    return spine.join(wide, "metric", "left")


def ab_results(staged: DataFrame) -> DataFrame:
    """Open, click and paid counts and rates per A/B email variant."""
    t = _stage_totals(staged.filter(F.col("ab_variant").isNotNull()), ["ab_variant"])
    return t.select("ab_variant", "total_users", "opened", "clicked", F.col("paid").alias("converted"),
                    _rate("opened").alias("open_rate"), _rate("clicked").alias("click_rate"),
                    _rate("paid").alias("conversion_rate"))


def ab_significance(results: DataFrame, control: str = "control", metric: str = "clicked") -> DataFrame:
    """Pooled two-proportion z-test of each variant against the control.

    The control row is carried to every variant by a window over the
    per-variant table (a handful of rows), not by a join.
    """
    everything = Window.partitionBy(F.lit(1))
    is_ctl = F.col("ab_variant") == control
    c1 = F.max(F.when(is_ctl, F.col(metric))).over(everything)
    n1 = F.max(F.when(is_ctl, F.col("total_users"))).over(everything)
    b = results.select("ab_variant", F.col(metric).cast("double").alias("c2"),
                       F.col("total_users").cast("double").alias("n2"),
                       c1.cast("double").alias("c1"), n1.cast("double").alias("n1"))
    b = b.filter(F.col("ab_variant") != control)
    p1 = F.col("c1") / F.col("n1")
    p2 = F.col("c2") / F.col("n2")
    pooled = (F.col("c1") + F.col("c2")) / (F.col("n1") + F.col("n2"))
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    z = F.when(se == 0, F.lit(0.0)).otherwise((p2 - p1) / se)
    p_value = F.lit(2.0) * normal_tail(F.abs(z))
    lift = F.when(p1 == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (p2 - p1) / p1)
    margin = F.lit(1.96) * F.sqrt(p1 * (1 - p1) / F.col("n1") + p2 * (1 - p2) / F.col("n2"))
    return b.select(
        "ab_variant", p1.alias("control_rate"), p2.alias("variant_rate"), lift.alias("lift"),
        z.alias("z_score"), p_value.alias("p_value"), (p_value < 0.05).alias("significant"),
        (F.lit(100.0) * ((p2 - p1) - margin)).alias("ci_lower"),
        (F.lit(100.0) * ((p2 - p1) + margin)).alias("ci_upper"),
    )


SEGMENT_DIMENSIONS = ["source", "device", "country"]


def segment_conversion(staged: DataFrame, dimensions: list[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Funnel counts and rates per value of each segment column, best first."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    rows = staged.select(F.inline(pairs), "stage_rank").filter(F.col("value").isNotNull())
    t = _stage_totals(rows, ["dimension", "value"])
    b = t.select("dimension", "value", "total_users", "opened", "clicked",
                 F.col("paid").alias("converted"), _rate("opened").alias("open_rate"),
                 _rate("clicked").alias("click_rate"), _rate("paid").alias("conversion_rate"))
    rank = F.row_number().over(Window.partitionBy("dimension")
                               .orderBy(F.desc("conversion_rate"), F.asc("value")))
    return b.select("*", rank.cast("int").alias("rank"))


def _paid(conversions: DataFrame) -> DataFrame:
    paid = conversions.filter(F.col("event_type") == "paid_conversion")
    if "revenue" not in paid.columns:
        prices = F.create_map(*[x for k, v in PLAN_PRICES.items() for x in (F.lit(k), F.lit(v))])
        paid = paid.withColumn("revenue", F.try_element_at(prices, F.col("plan")).cast("decimal(18,2)"))
    return paid


def revenue_by_plan(conversions: DataFrame) -> DataFrame:
    """Paying rows, total and mean revenue and revenue share per plan."""
    agg = _paid(conversions).groupBy("plan").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"))
    total = F.sum("total_revenue").over(Window.partitionBy(F.lit(1)))
    return agg.select("plan", "customers", "total_revenue", "avg_revenue",
                      round_half_up(F.lit(100.0) * ratio("total_revenue", total), 1).alias("revenue_share"))


def revenue_by_source(conversions: DataFrame, users: DataFrame) -> DataFrame:
    """Payers, revenue and revenue per signup by traffic source."""
    u = users.filter(F.col("source").isNotNull()).select("user_id", "source")
    payers = (_paid(conversions).join(u, "user_id", "inner").groupBy("source").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue")))
    signups = u.groupBy("source").agg(F.count(F.lit(1)).alias("total_signups"))
    j = payers.join(signups, "source", "inner")
    return j.select("source", "customers", "total_revenue", "total_signups",
                    round_half_up(ratio("total_revenue", "total_signups"), 2).alias("revenue_per_signup"))


def funnel_summary(segments: DataFrame, variants: DataFrame, conversions: DataFrame) -> DataFrame:
    """One-row summary: best segments and variant, revenue, payers and ARPU.

    The pieces are one-row aggregates; they are stacked into one table and
    folded with a single aggregate instead of being cross-joined.
    """
    best_seg = segments.filter(F.col("rank") == 1).select(
        F.col("dimension").alias("k"), F.col("value").alias("s"),
        F.col("conversion_rate").alias("d"), F.lit(None).cast(MONEY_SUM).alias("m"),
        F.lit(None).cast("bigint").alias("n"))
    best_var = variants.agg(F.min_by(F.struct(F.col("ab_variant"), F.col("click_rate")),
                                     F.struct(-F.col("click_rate"), F.col("ab_variant"))).alias("b")) \
        .select(F.lit("variant").alias("k"), F.col("b.ab_variant").alias("s"),
                F.col("b.click_rate").alias("d"), F.lit(None).cast(MONEY_SUM).alias("m"),
                F.lit(None).cast("bigint").alias("n"))
    rev = _paid(conversions).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("m"),
        F.count(F.lit(1)).alias("n")).select(
        F.lit("revenue").alias("k"), F.lit(None).cast("string").alias("s"),
        F.lit(None).cast("double").alias("d"), "m", "n")
    stacked = best_seg.unionByName(best_var).unionByName(rev)

    def pick(key, col):
        return F.max(F.when(F.col("k") == key, F.col(col)))

    one = stacked.agg(
        pick("source", "s").alias("best_source"), pick("source", "d").alias("best_source_rate"),
        pick("device", "s").alias("best_device"), pick("device", "d").alias("best_device_rate"),
        pick("country", "s").alias("best_country"), pick("country", "d").alias("best_country_rate"),
        pick("variant", "s").alias("best_variant"),
        pick("variant", "d").alias("best_variant_click_rate"),
        pick("revenue", "m").alias("total_revenue"), pick("revenue", "n").alias("paying_rows"))
    return one.select("*", round_half_up(ratio("total_revenue", "paying_rows"), 2).alias("arpu"))
