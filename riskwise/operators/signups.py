"""Signup fraud: request validation, the 41-feature matrix and rule scoring.

Every feature is a column expression over one prepared signup row, so the
whole feature matrix is a single narrow projection: no shuffle, no join and
no Python UDF.  Feature groups are returned as ordered ``{name: Column}``
mappings that the queries compose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.functions import int_flag, round_half_up, shannon_entropy, ts
from riskwise.operators.velocity import trailing_frames

DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Domain lists, compared exactly.
DISPOSABLE_DOMAINS = ["tempmail.com", "guerrillamail.com", "10minutemail.com", "mailinator.com",
                      "yopmail.com", "throwaway.email", "fakeinbox.com", "trashmail.com",
                      "temp-mail.org"]
COMMON_PROVIDERS = ["gmail.com", "yahoo.com", "outlook.com", "hotmail.com", "icloud.com"]
RULE_DISPOSABLE_DOMAINS = ["tempmail.com", "guerrillamail.com", "10minutemail.com", "mailinator.com"]
FLAG_DISPOSABLE_DOMAINS = ["tempmail.com", "guerrillamail.com", "10minutemail.com", "mailinator.com",
                           "yopmail.com"]
# Agent substrings (matched case-blind).
BOT_AGENT_MARKERS = ["bot", "crawler", "spider", "scraper", "python-requests", "curl", "wget",
                     "selenium", "headless", "phantom"]
MOBILE_AGENT_MARKERS = ["iphone", "android", "mobile"]
COMMON_RESOLUTIONS = ["1920x1080", "1366x768", "1440x900", "2560x1440", "1536x864"]
HIGH_RISK_IP_COUNTRIES = ["NG", "PK", "BD", "VN", "ID", "GH", "KE"]

# Defaults filled in for missing request fields.
DEFAULTS = {
    "user_agent": "",
    "session_duration_seconds": 60,
    "pages_viewed": 2,
    "form_fill_time_seconds": 60,
    "mouse_movements": 100,
    "typing_speed_cpm": 200,
    "screen_resolution": "1920x1080",
    "timezone_offset": 0,
    "is_vpn": False,
    "referral_source": "direct",
    "profile_completeness": 0.5,
    "has_profile_photo": False,
    "bio_length": 0,
    "claimed_country": "US",
    "ip_country": "US",
    "ip_signup_count_24h": 0,
    "device_signup_count_24h": 0,
}
NON_NEGATIVE = ["session_duration_seconds", "pages_viewed", "form_fill_time_seconds",
                "mouse_movements", "typing_speed_cpm", "ip_signup_count_24h",
                "device_signup_count_24h", "bio_length"]
REQUIRED_TEXT = ["user_id", "email", "ip_address"]

SIGNUP_COLUMNS = ["user_id", "signup_timestamp", "email", "ip_address", "user_agent",
                  "session_duration_seconds", "pages_viewed", "form_fill_time_seconds",
                  "mouse_movements", "typing_speed_cpm", "screen_resolution", "timezone_offset",
                  "is_vpn", "referral_source", "profile_completeness", "has_profile_photo",
                  "bio_length", "email_has_numbers", "email_length", "ip_signup_count_24h",
                  "device_signup_count_24h", "claimed_country", "ip_country", "country_mismatch",
                  "is_fraud"]

# Model inputs in their fixed order.
FEATURES = [
    "email_length", "is_disposable_email", "email_entropy", "email_digit_ratio",
    "email_special_char_count", "has_numeric_suffix", "is_common_email_provider",
    "session_duration_seconds", "pages_viewed", "form_fill_time_seconds", "mouse_movements",
    "typing_speed_cpm", "pages_per_minute", "form_fill_speed", "mouse_density",
    "typing_speed_category", "inhuman_typing_speed", "low_engagement", "is_vpn",
    "is_bot_user_agent", "is_mobile", "has_empty_user_agent", "profile_completeness",
    "has_profile_photo", "bio_length", "signup_hour", "signup_day_of_week", "is_weekend",
    "is_night_signup", "country_mismatch", "is_high_risk_country", "ip_signup_count_24h",
    "device_signup_count_24h", "high_ip_velocity", "high_device_velocity", "velocity_score",
    "email_risk_score", "behavior_risk_score", "device_risk_score", "geo_risk_score",
    "total_risk_score",
]


def local_part(email) -> Column:
    """Text before the first '@' (the whole email when it has none)."""
    return F.substring_index(email, "@", 1)


def email_domain(email) -> Column:
    """Text between the first and any second '@'; '' without '@'."""
    return F.split_part(email, F.lit("@"), F.lit(2))


def _has_digit(col) -> Column:
    return col.rlike(r"\p{Nd}")


# --------------------------------------------------------------------------- preparation

def validation_errors(raw: DataFrame) -> Column:
    """Array of reasons a raw signup is rejected (empty when it is valid)."""
    checks = []
    for c in REQUIRED_TEXT:
        checks.append(F.when(F.col(c).isNull() | F.col(c).rlike(r"^\s*$"), F.lit(f"{c}_missing")))
    for c in NON_NEGATIVE:
        checks.append(F.when(F.col(c) < 0, F.lit(f"{c}_negative")))
    pc = F.col("profile_completeness")
    checks.append(F.when((pc < 0) | (pc > 1), F.lit("profile_completeness_out_of_range")))
    return F.array_compact(F.array(*checks))


def _with_errors(raw: DataFrame) -> DataFrame:
    return raw.select(*SIGNUP_COLUMNS, validation_errors(raw).alias("_errors"))


def prepare_signups(raw: DataFrame) -> DataFrame:
    """Valid signups with request defaults filled and derived email/country columns."""
    v = _with_errors(raw).filter(F.size("_errors") == 0)
    filled = {c: F.coalesce(F.col(c), F.lit(d)) for c, d in DEFAULTS.items()}
    lp = local_part(F.col("email"))
    derived = {
        "email_has_numbers": _has_digit(lp),
        "email_length": F.length(lp).cast("int"),
        "country_mismatch": filled["claimed_country"] != filled["ip_country"],
    }
    cols = []
    for c in SIGNUP_COLUMNS:
        expr = derived.get(c, filled.get(c, F.col(c)))
        cols.append(expr.cast(raw.schema[c].dataType).alias(c))
    return v.select(*cols)


def rejected_signups(raw: DataFrame) -> DataFrame:
    """Rejected raw signups with their reasons, for the quarantine table."""
    return (_with_errors(raw).filter(F.size("_errors") > 0)
            .withColumnRenamed("_errors", "rejection_reasons"))


# --------------------------------------------------------------------------- features

def email_feature_columns(df: DataFrame) -> dict[str, Column]:
    lp = local_part(F.col("email"))
    dom = email_domain(F.col("email"))
    n = F.length(lp)
    digits = F.regexp_count(lp, F.lit(r"\p{Nd}"))
    return {
        "email_length": n.cast("int"),
        "is_disposable_email": int_flag(dom.isin(*DISPOSABLE_DOMAINS)),
        "email_entropy": shannon_entropy(lp),
        "email_digit_ratio": F.when(n > 0, digits / n).otherwise(F.lit(0.0)),
        "email_special_char_count": F.regexp_count(lp, F.lit(r"[^\p{L}\p{Nd}]")).cast("int"),
        "has_numeric_suffix": int_flag(lp.rlike(r"\p{Nd}\z")),
        "is_common_email_provider": int_flag(dom.isin(*COMMON_PROVIDERS)),
    }


def behavior_feature_columns(df: DataFrame) -> dict[str, Column]:
    secs = F.col("session_duration_seconds")
    pages = F.col("pages_viewed")
    mouse = F.col("mouse_movements")
    typing = F.col("typing_speed_cpm")
    return {
        "pages_per_minute": pages / (secs / 60.0 + 0.01),
        "form_fill_speed": int_flag(F.col("form_fill_time_seconds") < 10),
        "mouse_density": mouse / (secs + 0.01),
        "typing_speed_category": (F.when(typing <= 200, 0).when(typing <= 400, 1)
                                  .when(typing <= 600, 2).otherwise(3)),
        "inhuman_typing_speed": int_flag(typing > 600),
        "low_engagement": int_flag((secs < 30) | (pages < 2) | (mouse < 50)),
    }


def _contains_any(col: Column, markers: list[str]) -> Column:
    out = F.lit(False)
    for m in markers:
        out = out | F.contains(col, F.lit(m))
    return out


def device_feature_columns(df: DataFrame) -> dict[str, Column]:
    agent = F.lower(F.col("user_agent"))
    return {
        "is_vpn": int_flag(F.col("is_vpn")),
        "is_bot_user_agent": int_flag(_contains_any(agent, BOT_AGENT_MARKERS)),
        "is_mobile": int_flag(_contains_any(agent, MOBILE_AGENT_MARKERS)),
        "has_empty_user_agent": int_flag(F.col("user_agent") == ""),
        "uncommon_resolution": int_flag(~F.col("screen_resolution").isin(*COMMON_RESOLUTIONS)),
    }


def temporal_feature_columns(df: DataFrame) -> dict[str, Column]:
    hour = F.hour("signup_timestamp")
    dow = F.weekday("signup_timestamp")
    return {
        "signup_hour": hour,
        "signup_day_of_week": dow,
        "is_weekend": int_flag(dow >= 5),
        "is_night_signup": int_flag(hour.between(1, 5)),
    }


def geo_feature_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "country_mismatch": int_flag(F.col("country_mismatch")),
        "is_high_risk_country": int_flag(F.col("ip_country").isin(*HIGH_RISK_IP_COUNTRIES)),
    }


def velocity_feature_columns(df: DataFrame) -> dict[str, Column]:
    ip = F.col("ip_signup_count_24h")
    dev = F.col("device_signup_count_24h")
    return {
        "high_ip_velocity": int_flag(ip > 3),
        "high_device_velocity": int_flag(dev > 2),
        "velocity_score": (ip + 2 * dev).cast("int"),
    }


def composite_scores(f: dict[str, Column]) -> dict[str, Column]:
    """Weighted area scores from feature columns ``f`` (name -> Column)."""
    email = (3 * f["is_disposable_email"] + 0.5 * f["email_entropy"] + 2 * f["email_digit_ratio"]
             + (1 - f["is_common_email_provider"]))
    behavior = 2 * f["form_fill_speed"] + 3 * f["inhuman_typing_speed"] + 2 * f["low_engagement"]
    device = 2 * f["is_vpn"] + 3 * f["is_bot_user_agent"] + 2 * f["has_empty_user_agent"]
    geo = (2 * f["country_mismatch"] + f["is_high_risk_country"]).cast("double")
    return {
        "email_risk_score": email.cast("double"),
        "behavior_risk_score": behavior.cast("int"),
        "device_risk_score": device.cast("int"),
        "geo_risk_score": geo,
        "total_risk_score": (email + behavior + device + geo + f["velocity_score"]).cast("double"),
    }


_GROUPS = (email_feature_columns, behavior_feature_columns, device_feature_columns,
           temporal_feature_columns, geo_feature_columns, velocity_feature_columns)


def _feature_stage(prepared: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Prepared rows plus every per-area feature, each computed once.

    The composite scores read these columns instead of repeating the
    (interpreted, higher-order) entropy expression.
    """
    base: dict[str, Column] = {}
    for group in _GROUPS:
        base.update(group(prepared))
    staged = prepared.select("*", *[c.alias(f"f__{n}") for n, c in base.items()])
    return staged, {n: F.col(f"f__{n}") for n in base}


def _select(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return df.select("user_id", *[c.alias(n) for n, c in cols.items()])


def email_features(prepared: DataFrame) -> DataFrame:
    return _select(prepared, email_feature_columns(prepared))


def behavior_features(prepared: DataFrame) -> DataFrame:
    return _select(prepared, behavior_feature_columns(prepared))


def device_features(prepared: DataFrame) -> DataFrame:
    return _select(prepared, device_feature_columns(prepared))


def temporal_features(prepared: DataFrame) -> DataFrame:
    return _select(prepared, temporal_feature_columns(prepared))


def geo_features(prepared: DataFrame) -> DataFrame:
    return _select(prepared, geo_feature_columns(prepared))


def velocity_features(prepared: DataFrame) -> DataFrame:
    return _select(prepared, velocity_feature_columns(prepared))


def composite_risk_scores(prepared: DataFrame) -> DataFrame:
    staged, f = _feature_stage(prepared)
    return _select(staged, composite_scores(f))


def signup_features(prepared: DataFrame, key: str = "user_id") -> DataFrame:
    """``key``, the 41 features in model order, and is_fraud as 1/0/NULL."""
    staged, f = _feature_stage(prepared)
    pool = {**f, **composite_scores(f)}
    for c in ["session_duration_seconds", "pages_viewed", "form_fill_time_seconds", "mouse_movements",
              "typing_speed_cpm", "profile_completeness", "bio_length", "ip_signup_count_24h",
              "device_signup_count_24h"]:
        pool[c] = F.col(c)
    pool["has_profile_photo"] = int_flag(F.col("has_profile_photo"))
    label = F.when(F.col("is_fraud"), 1).when(~F.col("is_fraud"), 0).cast("int")
    return staged.select(key, *[pool[n].alias(n) for n in FEATURES], label.alias("is_fraud"))


# --------------------------------------------------------------------------- rule scoring

# Rule points (in hundredths of probability) and their tests.
def _rule_points(df: DataFrame) -> list[tuple[int, Column]]:
    return [
        (30, email_domain(F.col("email")).isin(*RULE_DISPOSABLE_DOMAINS)),
        (20, F.col("form_fill_time_seconds") < 10),
        (20, F.col("typing_speed_cpm") > 600),
        (10, F.col("session_duration_seconds") < 30),
        (15, F.col("is_vpn")),
        (10, F.col("user_agent") == ""),
        (20, F.col("ip_signup_count_24h") > 3),
        (15, F.col("device_signup_count_24h") > 2),
        (15, F.col("claimed_country") != F.col("ip_country")),
    ]


def rule_points(df: DataFrame) -> Column:
    total = F.lit(0)
    for pts, test in _rule_points(df):
        total = total + F.when(test, F.lit(pts)).otherwise(F.lit(0))
    return F.least(F.lit(100), total).cast("int")


def rule_score(prepared: DataFrame) -> DataFrame:
    """Fallback rule score: weighted signals in integer points, capped at 100."""
    pts = rule_points(prepared)
    return prepared.select("user_id", pts.alias("points"), (pts / F.lit(100.0)).alias("fraud_probability"))


def risk_level(p: Column) -> Column:
    return (F.when(p < 0.2, "low").when(p < 0.5, "medium").when(p < 0.8, "high")
            .when(p.isNotNull(), "critical"))


def decision(level: Column) -> Column:
    return (F.when(level.isin("low", "medium"), "approve").when(level == "high", "review")
            .when(level == "critical", "block"))


def risk_decision(scored: DataFrame) -> DataFrame:
    """Risk level and action for each fraud probability."""
    lvl = risk_level(F.col("fraud_probability"))
    return scored.select("user_id", "fraud_probability", lvl.alias("risk_level"),
                         decision(lvl).alias("decision"))


def risk_flag_column(df: DataFrame) -> Column:
    agent = F.col("user_agent")
    named = [
        ("disposable_email", email_domain(F.col("email")).isin(*FLAG_DISPOSABLE_DOMAINS)),
        ("suspicious_form_speed", F.col("form_fill_time_seconds") < 10),
        ("inhuman_typing_speed", F.col("typing_speed_cpm") > 600),
        ("very_short_session", F.col("session_duration_seconds") < 30),
        ("vpn_detected", F.col("is_vpn")),
        ("suspicious_user_agent", (agent == "") | F.contains(F.lower(agent), F.lit("bot"))),
        ("country_mismatch", F.col("claimed_country") != F.col("ip_country")),
        ("high_ip_velocity", F.col("ip_signup_count_24h") > 3),
        ("high_device_velocity", F.col("device_signup_count_24h") > 2),
    ]
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in named]))


def risk_flags(prepared: DataFrame) -> DataFrame:
    """Ordered list of named reasons that make a signup risky."""
    return prepared.select("user_id", risk_flag_column(prepared).alias("risk_flags"))


def risk_breakdown_columns(df: DataFrame) -> dict[str, Column]:
    """Per-area risk components, computed in integer hundredths."""
    email = F.col("email")

    def hundredths(points: Column) -> Column:
        return round_half_up(points / F.lit(100.0), 2)

    def pts(cond, n):
        return F.when(cond, F.lit(n)).otherwise(F.lit(0))

    ip = F.col("ip_signup_count_24h")
    dev = F.col("device_signup_count_24h")
    return {
        "email_risk": hundredths(pts(F.contains(email, F.lit("tempmail"))
                                     | F.contains(email, F.lit("mailinator")), 80)),
        "behavior_risk": hundredths(pts(F.col("form_fill_time_seconds") < 10, 30)
                                    + pts(F.col("typing_speed_cpm") > 600, 40)),
        "device_risk": hundredths(pts(F.col("is_vpn"), 30)),
        "geo_risk": hundredths(pts(F.col("claimed_country") != F.col("ip_country"), 40)),
        "velocity_risk": hundredths(F.least(F.lit(100), 20 * ip + 30 * dev)),
    }


def risk_breakdown(prepared: DataFrame) -> DataFrame:
    return _select(prepared, risk_breakdown_columns(prepared))


SCORED_COLUMNS = ["user_id", "fraud_probability", "risk_score", "risk_level", "decision",
                  "email_risk", "behavior_risk", "device_risk", "geo_risk", "velocity_risk",
                  "risk_flags", "model_version", "scored_at"]


def scored_records(prepared: DataFrame, probability: Column, model_version: Column,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full scored record for each prepared signup given a probability column."""
    p = F.round(probability.cast("double"), 4)
    lvl = risk_level(p)
    parts = risk_breakdown_columns(prepared)
    return prepared.select(
        "user_id", p.alias("fraud_probability"), F.round(p * 100, 2).alias("risk_score"),
        lvl.alias("risk_level"), decision(lvl).alias("decision"),
        *[c.alias(n) for n, c in parts.items()],
        risk_flag_column(prepared).alias("risk_flags"),
        model_version.alias("model_version"), ts(as_of).alias("scored_at"))


def score_signups_with_rules(prepared: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scored records from the rule score (model version ``mock``)."""
    return scored_records(prepared, rule_points(prepared) / F.lit(100.0), F.lit("mock"), as_of)


def signup_ip_velocity(raw: DataFrame) -> DataFrame:
    """Other signups from the same address in the 24 hours up to each one, counted from the signups themselves.

    Signups at one instant count each other.  A missing address gives 0.
    """
    known = F.col("ip_address") != ""
    counted = trailing_frames(raw.withColumn("_address", F.when(known, F.col("ip_address"))), key="_address", time_col="signup_timestamp",
                              value_col="ip_signup_count_24h", frames={"24h": 86400}, sum_frame="24h",
                              payload=["user_id", "signup_timestamp", "ip_address"])
    others = F.when(known, F.col("txn_count_24h") - 1).otherwise(0).cast("int")
    return counted.select("user_id", "signup_timestamp", "ip_address", others.alias("ip_signup_count_24h"),
                          (others > 3).cast("int").alias("high_ip_velocity"))
