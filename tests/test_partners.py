"""Partner sync over made-up API pages and detail documents, a cut-off one included."""

import datetime as dt
import json

from riskwise.operators.partners import dedupe_pages, partner_snapshot, read_api_pages, unreadable_details

PAGES = [
    {"data": [{"id": "b", "name": "Bo", "created_at": "2024-01-02T03:04:05Z", "custom_fields": {"country": "DE"}},
              {"id": "a", "name": " Al ", "surname": "Ek", "email": "a@x.test", "status": "active"}], "meta": {"page": 2}},
    {"data": [{"id": "a", "name": "First"}, {"id": "c"}, {"id": "d"}], "meta": {"page": 1}},
]
DETAILS = [
    ("a", '{"referrals": {"signups": "1,200", "customers": 30, "revenue": {"EUR": 10.0}}, "commissions": {"paid": 5.005, "pending": []}}'),
    ("b", '{"referrals": {"signups": 4, "customers": 1, "revenue": null}, "commissions": {"paid": {"XYZ": 2}, "pending": {"usd": 1}}}'),
    ("c", '{"referrals": {"signups": 9, "custo'), ("d", None), ("gone", "{}"),
]


def test_snapshot_rows(spark, tmp_path):
    (tmp_path / "pages.json").write_text("\n".join(map(json.dumps, PAGES)))
    details = spark.createDataFrame(DETAILS, "partner_id string, payload string")
    records = dedupe_pages(read_api_pages(spark, str(tmp_path)))
    rows = {r.partner_id: r for r in partner_snapshot(records, details, "2024-05-01").collect()}
    assert rows.keys() == {"a", "b", "c", "d"}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a.name, a.signups, a.customers, a.revenue_usd, a.commissions_pending_usd, a.conversion_rate, a.rate_missing) == (
        "First", 1200, 30, 11.0, 0.0, 2.5, False)
    assert (b.name, b.country, b.revenue_usd, b.commissions_paid_usd, b.commissions_pending_usd, b.conversion_rate, b.rate_missing) == (
        "Bo", "DE", 0.0, 2.0, 1.0, 25.0, True)
    assert b.joining_date == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert (c.signups, c.customers, c.revenue_usd, c.conversion_rate) == (None, None, 0.0, 0.0)
    assert [r.partner_id for r in unreadable_details(details).collect()] == ["c"]
