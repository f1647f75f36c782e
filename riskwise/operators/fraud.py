"""Card-payment fraud warehouse: staging views, features, dimensions, facts.

Layering follows a classic mart build: raw -> staging (column selection,
NULL-key filtering) -> intermediate features and per-user signals -> user
and device dimensions and transaction / fraud-event facts.  All functions
are lazy; only the jobs in ``riskwise.plans.fraud_warehouse`` write tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.functions import (count_where, days_between, flag, hours_between, is_true,
                                ratio, ts)
from riskwise.operators.velocity import trailing_frames

DEFAULT_AS_OF = "2025-01-01 00:00:00"

TXN_COLUMNS = ["transaction_id", "user_id", "device_id", "amount", "currency",
               "transaction_type", "payment_method", "status", "is_successful",
               "ip_address", "country_code", "city", "created_at", "processed_at",
               "_loaded_at"]
USER_COLUMNS = ["user_id", "email", "phone_hash", "account_status", "is_verified",
                "verification_level", "signup_source", "signup_country",
                "signup_device_type"]
DEVICE_COLUMNS = ["device_id", "user_id", "device_type", "os_name", "os_version",
                  "browser_name", "browser_version", "device_fingerprint", "is_emulator",
                  "is_rooted", "timezone", "language", "first_seen_at", "last_seen_at"]
LABEL_COLUMNS = ["fraud_event_id", "transaction_id", "user_id", "fraud_type", "fraud_source",
                 "confidence_score", "is_confirmed", "reviewed_by", "detected_at",
                 "confirmed_at", "notes"]

# Rule weights of the 0-100 user risk score.
USER_RISK_WEIGHTS = {
    "has_fraud_history": 30,
    "uses_emulator": 20,
    "has_rooted_device": 15,
    "multi_country_user": 10,
    "multi_device_user": 10,
    "is_new_account": 15,
}


# --------------------------------------------------------------------------- staging

def stg_transactions(raw: DataFrame) -> DataFrame:
    """The fifteen source columns; rows without a transaction id removed, no dedup."""
    return raw.select(*TXN_COLUMNS).filter(F.col("transaction_id").isNotNull())


def stg_users(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts with ``created_at`` renamed ``registered_at`` and a refresh stamp."""
    return (raw.filter(F.col("user_id").isNotNull())
            .select(*USER_COLUMNS, F.col("created_at").alias("registered_at"),
                    "last_login_at", ts(as_of).alias("_refreshed_at")))


def stg_devices(raw: DataFrame) -> DataFrame:
    """The fourteen device columns; rows without a device id removed."""
    return raw.select(*DEVICE_COLUMNS).filter(F.col("device_id").isNotNull())


def stg_fraud_labels(raw: DataFrame) -> DataFrame:
    """All eleven label columns; every row kept (NULL keys included)."""
    return raw.select(*LABEL_COLUMNS)


# --------------------------------------------------------------------------- features

def txn_features(stg_txns: DataFrame) -> DataFrame:
    """Velocity, time-of-day and amount-anomaly features per transaction row.

    Velocity counts come from :func:`trailing_frames` (split by user and
    minutes, so one very active user does not serialise the job).  The user's average
    amount is an aggregate joined back on ``user_id``; AQE broadcasts it while
    it is small and splits the hot user's partition when it is not.
    """
    payload = ["transaction_id", "user_id", "device_id", "amount", "currency",
               "payment_method", "country_code", "created_at"]
    velocity = trailing_frames(stg_txns, key="user_id", time_col="created_at",
                               value_col="amount", frames={"1h": 3600, "24h": 86400},
                               sum_frame="24h", payload=payload)
    user_avg = (stg_txns.groupBy("user_id")
                .agg(F.avg(F.col("amount").cast("double")).alias("user_avg_amount")))
    # NULL user ids form one group of their own: join them null-safely
    joined = velocity.join(user_avg, velocity["user_id"].eqNullSafe(user_avg["user_id"]), "left")
    amount = F.col("amount")
    avg = F.col("user_avg_amount")
    deviation = (F.when(amount.isNull(), F.lit(None).cast("double"))
                 .when(avg > 0, (amount.cast("double") - avg) / avg)
                 .otherwise(F.lit(0.0)))
    hour = F.hour("created_at")
    dow = F.dayofweek("created_at")
    return joined.select(
        *[velocity[c] for c in payload],
        "txn_count_1h", "txn_count_24h", "amount_sum_24h",
        hour.alias("hour_of_day"),
        dow.alias("day_of_week"),
        hour.between(0, 5).alias("is_night_transaction"),
        dow.isin(1, 7).alias("is_weekend"),
        avg.alias("user_avg_amount"),
        (amount % 100 == 0).alias("is_round_amount"),
        deviation.alias("amount_deviation_ratio"),
        flag(F.col("txn_count_1h") > 5).alias("high_velocity_1h"),
        flag(F.col("txn_count_24h") > 20).alias("high_velocity_24h"),
        flag(deviation > 3).alias("unusual_amount"),
    )


def user_txn_stats(stg_txns: DataFrame) -> DataFrame:
    """Per user: counts, amount sum / mean / max, first and last time, and
    distinct raw countries and devices."""
    return (stg_txns.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_where(F.col("is_successful")).alias("successful_transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
        F.count_distinct("country_code").alias("unique_countries"),
        F.count_distinct("device_id").alias("unique_devices"),
    ))


def user_fraud_stats(stg_labels: DataFrame) -> DataFrame:
    """Per user: label count, confirmed count, latest detection."""
    return (stg_labels.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fraud_count"),
        count_where(F.col("is_confirmed")).alias("confirmed_fraud_count"),
        F.max("detected_at").alias("last_fraud_at"),
    ))


def user_device_risk(stg_devs: DataFrame) -> DataFrame:
    """Per owner: device, emulator and rooted device counts."""
    return (stg_devs.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("device_count"),
        count_where(F.col("is_emulator")).alias("emulator_count"),
        count_where(F.col("is_rooted")).alias("rooted_count"),
    ))


def risk_score(flags: dict[str, Column], weights: dict[str, int] = USER_RISK_WEIGHTS) -> Column:
    """Weighted sum of boolean rule flags as an int."""
    total = F.lit(0)
    for name, weight in weights.items():
        total = total + F.when(flags[name], F.lit(weight)).otherwise(F.lit(0))
    return total.cast("int")


def risk_tier(score: Column, high: int = 50, medium: int = 25) -> Column:
    return (F.when(score >= high, "high").when(score >= medium, "medium").otherwise("low"))


def user_risk_signals(stg_usrs: DataFrame, stg_txns: DataFrame, stg_devs: DataFrame,
                      stg_labels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per user: transaction, fraud-history and device aggregates, flags and a score.

    Each side is aggregated before it is joined, so the joins are one row per
    user on both sides.
    """
    txn = user_txn_stats(stg_txns)
    fraud = user_fraud_stats(stg_labels)
    dev = user_device_risk(stg_devs)
    u = stg_usrs.join(txn, "user_id", "left").join(fraud, "user_id", "left").join(dev, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    c = {name: F.coalesce(F.col(name), zero) for name in
         ["total_transactions", "successful_transactions", "unique_countries", "unique_devices",
          "fraud_count", "confirmed_fraud_count", "device_count", "emulator_count",
          "rooted_count"]}
    age = F.datediff(F.to_date(ts(as_of)), F.to_date("registered_at"))
    flags = {
        "has_fraud_history": c["confirmed_fraud_count"] > 0,
        "uses_emulator": c["emulator_count"] > 0,
        "has_rooted_device": c["rooted_count"] > 0,
        "multi_country_user": c["unique_countries"] > 5,
        "multi_device_user": c["unique_devices"] > 10,
        "is_new_account": flag(age < 7),
    }
    return u.select(
        "user_id", "account_status", "is_verified", "verification_level", "signup_source",
        "signup_country", "registered_at", "last_login_at",
        age.alias("account_age_days"),
        c["total_transactions"].alias("total_transactions"),
        c["successful_transactions"].alias("successful_transactions"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(18,2)").alias("total_amount"),
        F.coalesce(F.col("avg_amount"), F.lit(0.0)).alias("avg_amount"),
        c["unique_countries"].alias("unique_countries"),
        c["unique_devices"].alias("unique_devices"),
        c["fraud_count"].alias("fraud_count"),
        c["confirmed_fraud_count"].alias("confirmed_fraud_count"),
        "last_fraud_at",
        c["device_count"].alias("device_count"),
        c["emulator_count"].alias("emulator_count"),
        c["rooted_count"].alias("rooted_count"),
        flags["has_fraud_history"].alias("has_fraud_history"),
        flags["uses_emulator"].alias("uses_emulator"),
        flags["multi_country_user"].alias("multi_country_user"),
        flags["multi_device_user"].alias("multi_device_user"),
        flags["is_new_account"].alias("is_new_account"),
        risk_score(flags).alias("risk_score"),
    )


# --------------------------------------------------------------------------- marts

def dim_users(signals: DataFrame) -> DataFrame:
    """User dimension: signals plus risk tier and a first-match segment."""
    score = F.col("risk_score")
    segment = (F.when(F.col("confirmed_fraud_count") > 0, "fraudster")
               .when(score >= 50, "high_risk")
               .when(is_true(F.col("is_new_account")) & (score >= 25), "suspicious_new")
               .when((F.col("total_transactions") > 100) & (F.col("fraud_count") == 0), "trusted")
               .otherwise("standard"))
    return signals.select("*", risk_tier(score).alias("risk_tier"), segment.alias("user_segment"))


def device_stats(stg_txns: DataFrame, stg_labels: DataFrame) -> DataFrame:
    """Per device: transaction usage and confirmed-fraud pairs.

    Confirmed labels are first counted per transaction id, so the join with
    transactions is one-to-one and the fraud count is a plain sum.
    """
    confirmed = (stg_labels.filter(is_true(F.col("is_confirmed")) & F.col("transaction_id").isNotNull())
                 .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("confirmed_labels")))
    txns = stg_txns.filter(F.col("device_id").isNotNull()).join(confirmed, "transaction_id", "left")
    return txns.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("amount").alias("total_amount"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
        F.coalesce(F.sum("confirmed_labels"), F.lit(0)).alias("fraud_count"),
    )


def dim_devices(stg_devs: DataFrame, stg_txns: DataFrame, stg_labels: DataFrame) -> DataFrame:
    """Device dimension: usage, sharing, confirmed fraud, trust score and tier."""
    d = stg_devs.join(device_stats(stg_txns, stg_labels), "device_id", "left")
    zero = F.lit(0).cast("bigint")
    n_txn = F.coalesce(F.col("transaction_count"), zero)
    users = F.coalesce(F.col("unique_users"), zero)
    frauds = F.coalesce(F.col("fraud_count"), zero).cast("bigint")
    shared = users > 3
    emulator = is_true(F.col("is_emulator"))
    rooted = is_true(F.col("is_rooted"))
    score = (F.lit(100) - F.when(emulator, 40).otherwise(0) - F.when(rooted, 30).otherwise(0)
             - F.when(shared, 20).otherwise(0) - frauds * 10)
    trust = F.greatest(F.lit(0), F.least(F.lit(100), score)).cast("int")
    tier = (F.when(emulator | (frauds > 0), "untrusted")
            .when(rooted | shared, "suspicious")
            .when((n_txn > 10) & (frauds == 0), "trusted")
            .otherwise("unknown"))
    return d.select(
        "device_id", "device_fingerprint", "device_type", "os_name", "os_version",
        "browser_name", "browser_version", "is_emulator", "is_rooted", "timezone", "language",
        "first_seen_at", "last_seen_at",
        n_txn.alias("transaction_count"),
        users.alias("unique_users"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(18,2)").alias("total_amount"),
        "first_transaction_at", "last_transaction_at",
        frauds.alias("fraud_count"),
        shared.alias("shared_device"),
        (frauds > 0).alias("has_fraud_history"),
        trust.alias("trust_score"),
        tier.alias("trust_tier"),
    )


def fct_transactions(features: DataFrame, signals: DataFrame, stg_labels: DataFrame) -> DataFrame:
    """Transaction fact: features, user context, known fraud outcome, combined score.

    A transaction with two labels yields two rows (each label's outcome).
    """
    user = signals.select(
        "user_id", "account_age_days",
        F.col("total_transactions").alias("user_total_transactions"),
        F.col("fraud_count").alias("user_fraud_count"),
        F.col("risk_score").alias("user_risk_score"),
        "has_fraud_history", "is_new_account")
    labels = (stg_labels.filter(F.col("transaction_id").isNotNull())
              .select("transaction_id", F.lit(True).alias("_labelled"), "fraud_type",
                      "fraud_source", F.col("confidence_score").alias("fraud_confidence")))
    f = features.join(user, "user_id", "left").join(labels, "transaction_id", "left")

    def pts(c, w):
        return F.when(F.col(c), F.lit(w)).otherwise(F.lit(0))

    base = F.col("user_risk_score")
    score = base + pts("high_velocity_1h", 15) + pts("high_velocity_24h", 10) \
        + pts("unusual_amount", 20) + pts("is_night_transaction", 5)
    tier_points = base + pts("high_velocity_1h", 15) + pts("unusual_amount", 20)
    return f.select(
        "transaction_id", "user_id", "device_id", "amount", "currency", "payment_method",
        "country_code", "created_at", "txn_count_1h", "txn_count_24h", "amount_sum_24h",
        "hour_of_day", "is_night_transaction", "is_weekend", "is_round_amount",
        "amount_deviation_ratio", "high_velocity_1h", "high_velocity_24h", "unusual_amount",
        "account_age_days", "user_total_transactions", "user_fraud_count", "user_risk_score",
        "has_fraud_history", "is_new_account",
        F.coalesce(F.col("_labelled"), F.lit(False)).alias("is_fraud"),
        "fraud_type", "fraud_source", "fraud_confidence",
        score.cast("int").alias("transaction_risk_score"),
        risk_tier(tier_points).alias("risk_tier"),
    )


def fct_fraud_events(stg_labels: DataFrame, stg_txns: DataFrame, stg_usrs: DataFrame) -> DataFrame:
    """Fraud-event fact: each label with transaction and user context.

    Labels are few; the transaction side is reduced to the columns needed and
    joined on ``transaction_id`` (a transaction loaded twice gives two rows).
    """
    # only transactions that carry a label can match; the semi-join on the
    # label ids (broadcast while they are few) keeps the rest off the shuffle
    label_ids = stg_labels.select("transaction_id").filter(F.col("transaction_id").isNotNull()).distinct()
    txn = stg_txns.join(label_ids, "transaction_id", "left_semi").select(
        F.col("transaction_id").alias("_tid"), F.col("amount").alias("transaction_amount"),
        "currency", "payment_method", "country_code", F.col("created_at").alias("transaction_at"))
    usr = stg_usrs.select(F.col("user_id").alias("_uid"), "account_status", "is_verified",
                          "signup_source", F.col("registered_at").alias("user_registered_at"))
    j = (stg_labels.join(txn, stg_labels["transaction_id"] == txn["_tid"], "left")
         .join(usr, stg_labels["user_id"] == usr["_uid"], "left"))
    return j.select(
        "fraud_event_id", "transaction_id", "user_id", "fraud_type", "fraud_source",
        "confidence_score", "is_confirmed", "reviewed_by", "notes", "detected_at", "confirmed_at",
        hours_between("transaction_at", "detected_at").alias("detection_latency_hours"),
        "transaction_amount", "currency", "payment_method", "country_code", "transaction_at",
        "account_status", "is_verified", "signup_source", "user_registered_at",
        days_between("user_registered_at", "transaction_at").alias("account_age_at_fraud"),
        F.to_date("detected_at").alias("detected_date"),
        F.month("detected_at").alias("detected_month"),
        F.year("detected_at").alias("detected_year"),
    )


def fraud_kpis(fct: DataFrame) -> DataFrame:
    """Headline fraud, chargeback, false-positive and detection rates (fractions)."""
    fraud = F.col("is_fraud")
    agg = fct.agg(
        F.count(F.lit(1)).alias("n"),
        count_where(fraud).alias("fraud"),
        count_where(F.col("fraud_type") == "chargeback").alias("chargebacks"),
        count_where((F.col("risk_tier") == "high") & ~fraud).alias("false_pos"),
        count_where(~fraud).alias("legit"),
        count_where(fraud & F.col("fraud_source").isin("rule", "ml_model")).alias("detected"),
    )
    return agg.select(
        F.col("n").alias("transactions"),
        F.col("fraud").alias("fraud_transactions"),
        ratio("fraud", "n").alias("fraud_rate"),
        ratio("chargebacks", "n").alias("chargeback_rate"),
        ratio("false_pos", "legit").alias("false_positive_rate"),
        ratio("detected", "fraud").alias("detection_rate"),
    )


def approx_user_txn_distinct_counts(stg_txns: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per user: exact row count, HyperLogLog distinct countries and devices.

    Sketches merge map-side, so a user holding a large share of the rows costs
    no more shuffle than any other user.  The DataSketches HLL sketch starts
    as a short list of hashed values and grows into a register array only
    past a few hundred distinct values, so the many users with few rows ship
    a few bytes per map task instead of a fixed register block.  With
    ``lg_config_k`` 14 (16,384 registers) the relative standard error of a
    large count is about 0.8%; small counts are exact up to hash collisions.
    """
    def approx(col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    return (stg_txns.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        approx("country_code").alias("approx_countries"),
        approx("device_id").alias("approx_devices"),
    ))


def fraud_rate_by_country(fct: DataFrame) -> DataFrame:
    """Per raw country code of the transaction fact: rows, fraud rows, fraud
    rate and mean combined risk score (label-duplicated rows count each time)."""
    return fct.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(F.col("is_fraud")).alias("fraud_transactions"),
        F.avg(F.col("transaction_risk_score").cast("double")).alias("avg_risk_score"),
    ).select("country_code", "transactions", "fraud_transactions",
             ratio("fraud_transactions", "transactions").alias("fraud_rate"), "avg_risk_score")


def device_sharing_graph(stg_txns: DataFrame, signals: DataFrame, min_users: int = 2) -> DataFrame:
    """Devices used by at least ``min_users`` users, with the users' risk tiers.

    The device-user graph is kept as its distinct edges (one row per device
    and user, with the pair's transaction count); each edge takes the user's
    risk score, and the edges are counted per device.  No user pairs are
    formed, so a device shared by many users costs one row per user.  When
    one user id has several account rows, its highest score counts; users
    missing from the account table count under ``unrated_users``.
    """
    edges = (stg_txns.filter(F.col("device_id").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("device_id", "user_id").agg(F.count(F.lit(1)).alias("_txns")))
    users = signals.groupBy("user_id").agg(
        F.max("risk_score").alias("_score"),
        F.max(is_true(F.col("has_fraud_history"))).alias("_fraud"))
    tier = risk_tier(F.col("_score"))
    per_device = edges.join(users, "user_id", "left").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_txns").alias("transactions"),
        count_where(F.col("_score").isNotNull() & (tier == "high")).alias("high_risk_users"),
        count_where(F.col("_score").isNotNull() & (tier == "medium")).alias("medium_risk_users"),
        count_where(F.col("_score").isNotNull() & (tier == "low")).alias("low_risk_users"),
        count_where(F.col("_score").isNull()).alias("unrated_users"),
        count_where(F.col("_fraud")).alias("fraud_history_users"),
        F.max("_score").alias("max_user_risk_score"),
    )
    return per_device.filter(F.col("users") >= min_users).select(
        "*", ratio(F.col("high_risk_users") + F.col("medium_risk_users"), F.col("users"))
        .alias("risky_user_share"))
