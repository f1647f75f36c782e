"""Signup validation, features and rule scores on hand-made rows.

All emails, agents and addresses below are made up for the tests.
"""

import datetime as dt

import pytest

from riskwise.operators import signups as S
from riskwise.sources.schemas import SIGNUPS

TS = dt.datetime(2024, 6, 2, 3, 0, 0)  # a Sunday, 03:00


def row(uid, email="ab1@gmail.com", ip="10.0.0.1", agent="Mozilla/5.0", session=120, pages=5, fill=40,
        mouse=300, typing=250, vpn=False, completeness=0.7, bio=10, ipc=0, devc=0,
        claimed="US", ipcountry="US", label=False):
    return (uid, TS, email, ip, agent, session, pages, fill, mouse, typing, "1920x1080", 0, vpn, "direct",
            completeness, True, bio, None, None, ipc, devc, claimed, ipcountry, None, label)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        row("ok"), row("blank_email", email="  "), row(None), row("neg_pages", pages=-1),
        row("bad_completeness", completeness=1.5), row("no_at", email="plainaddress9"),
        row("tmp", email="x@tempmail.com", fill=5, typing=601, session=10, vpn=True, agent="",
            ipc=4, devc=3, claimed="US", ipcountry="NG"),
        row("t0", typing=0), row("t200", typing=200), row("t201", typing=201), row("t600", typing=600),
        row("bot", agent="Python-Requests/2.0"), row("gbot", agent="Googlebot/2.1"), row("unicode", email="ü١٢@yahoo.com"),
        row("defaults", agent=None, session=None, pages=None, fill=None, mouse=None, typing=None,
            completeness=None, ipc=None, devc=None, claimed=None, ipcountry=None, label=None),
        row("p20", fill=5), row("p50", fill=5, email="x@mailinator.com"),
        row("p80", fill=5, email="x@mailinator.com", ipc=5, session=10),
    ]
    return spark.createDataFrame(rows, SIGNUPS)


def test_validation_splits_rows(raw):
    good = {r["user_id"] for r in S.prepare_signups(raw).collect()}
    bad = {r["user_id"]: r["rejection_reasons"] for r in S.rejected_signups(raw).collect()}
    assert {"blank_email", None, "neg_pages", "bad_completeness"} == set(bad)
    assert "email_missing" in bad["blank_email"] and "pages_viewed_negative" in bad["neg_pages"]
    assert "ok" in good and "no_at" in good and len(good) + len(bad) == raw.count()


def test_defaults_and_derived_columns(raw):
    p = {r["user_id"]: r for r in S.prepare_signups(raw).collect()}
    d = p["defaults"]
    assert (d["user_agent"], d["session_duration_seconds"], d["typing_speed_cpm"], d["claimed_country"],
            d["profile_completeness"], d["ip_signup_count_24h"]) == ("", 60, 200, "US", 0.5, 0)
    assert d["country_mismatch"] is False and d["is_fraud"] is None
    assert p["unicode"]["email_has_numbers"] is True and p["unicode"]["email_length"] == 3
    assert p["no_at"]["email_length"] == len("plainaddress9")


def test_feature_values(raw):
    prepared = S.prepare_signups(raw)
    f = {r["user_id"]: r for r in S.signup_features(prepared).collect()}
    assert [f[u]["typing_speed_category"] for u in ["t0", "t200", "t201", "t600", "tmp"]] == [0, 0, 1, 2, 3]
    assert f["tmp"]["is_disposable_email"] == 1 and f["no_at"]["is_disposable_email"] == 0
    assert f["bot"]["is_bot_user_agent"] == 1 and f["tmp"]["has_empty_user_agent"] == 1
    assert f["unicode"]["email_digit_ratio"] == pytest.approx(2 / 3)
    assert f["ok"]["has_numeric_suffix"] == 1 and f["ok"]["is_common_email_provider"] == 1
    assert f["ok"]["signup_day_of_week"] == 6 and f["ok"]["is_weekend"] == 1 and f["ok"]["is_night_signup"] == 1
    assert list(f["ok"].asDict())[1:-1] == S.FEATURES


def test_rule_scores_are_exact(raw):
    prepared = S.prepare_signups(raw)
    r = {x["user_id"]: x for x in S.rule_score(prepared).collect()}
    assert r["p20"]["fraud_probability"] == 0.2
    assert r["p50"]["fraud_probability"] == 0.5
    assert r["p80"]["fraud_probability"] == 0.8
    assert r["tmp"]["points"] == 100
    d = {x["user_id"]: x for x in S.risk_decision(S.rule_score(prepared)).collect()}
    assert (d["p20"]["risk_level"], d["p50"]["risk_level"], d["p80"]["risk_level"]) == ("medium", "high", "critical")
    assert (d["p50"]["decision"], d["p80"]["decision"], d["ok"]["decision"]) == ("review", "block", "approve")


def test_flags_and_breakdown(raw):
    prepared = S.prepare_signups(raw)
    flags = {x["user_id"]: x["risk_flags"] for x in S.risk_flags(prepared).collect()}
    assert flags["ok"] == []
    assert flags["tmp"] == ["disposable_email", "suspicious_form_speed", "inhuman_typing_speed",
                            "very_short_session", "vpn_detected", "suspicious_user_agent",
                            "country_mismatch", "high_ip_velocity", "high_device_velocity"]
    # the flag looks for 'bot' only, the model feature for every marker
    assert flags["bot"] == [] and flags["gbot"] == ["suspicious_user_agent"]
    b = {x["user_id"]: x for x in S.risk_breakdown(prepared).collect()}
    assert (b["tmp"]["email_risk"], b["tmp"]["behavior_risk"], b["tmp"]["velocity_risk"]) == (0.8, 0.7, 1.0)
    scored = {x["user_id"]: x for x in S.score_signups_with_rules(prepared).collect()}
    assert scored["p50"]["risk_score"] == 50.0 and scored["p50"]["model_version"] == "mock"


def test_features_need_no_shuffle(raw):
    plan = S.signup_features(S.prepare_signups(raw))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
