"""Device sharing counts against a count taken by hand over small rows."""

from riskwise.operators import fraud


def test_device_sharing_counts_users_once(spark):
    # made-up rows: device 1 is shared by a hot user (many rows), a user with
    # two account rows, a user missing from the accounts and a low-risk user;
    # device 2 has one user; NULL devices and users are left out
    txns = [(1, 10)] * 50 + [(1, 11), (1, 11), (1, 12), (1, 13), (2, 10), (None, 11), (1, None)]
    signals = [(10, 60, True), (11, 10, False), (11, 30, None), (13, 0, False)]
    t = spark.createDataFrame(txns, "device_id bigint, user_id bigint")
    s = spark.createDataFrame(signals, "user_id bigint, risk_score int, has_fraud_history boolean")
    rows = fraud.device_sharing_graph(t, s).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r == {
        "device_id": 1, "users": 4, "transactions": 54,
        "high_risk_users": 1, "medium_risk_users": 1, "low_risk_users": 1, "unrated_users": 1,
        "fraud_history_users": 1, "max_user_risk_score": 60, "risky_user_share": 0.5,
    }
    assert fraud.device_sharing_graph(t, s, min_users=1).count() == 2
