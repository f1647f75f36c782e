"""Monthly reason-code trend against counts taken by hand over small rows."""

import datetime as dt
import decimal

from riskwise.operators import chargebacks as CB
from riskwise.sources.schemas import CHARGEBACKS


def _row(cid, when, code, amount, won):
    return (cid, "t1", "c1", when, when, None if amount is None else decimal.Decimal(amount), "USD", code,
            None, None, "card", "US", "basic", False, False, True, won, None, "closed")


def test_reason_trend_counts_every_row(spark):
    # made-up chargebacks: a repeated id, a NULL date, a NULL code, a padded
    # code, an unknown code and a NULL amount
    jan, feb = dt.datetime(2024, 1, 15, 8), dt.datetime(2024, 2, 3, 23, 59)
    rows = [
        _row("a", jan, "10.4", "10.00", True),
        _row("a", jan, "10.4", "5.50", False),
        _row("b", jan, " 10.4 ", "1.00", None),
        _row("c", jan, "4853", None, False),
        _row("d", feb, "4853", "2.00", True),
        _row("e", feb, None, "3.00", False),
        _row("f", None, "zz", "4.00", True),
    ]
    df = spark.createDataFrame(rows, CHARGEBACKS)
    got = {(r["month"], r["reason_code"]): r for r in CB.chargeback_reason_trend(df).collect()}
    j, f = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert set(got) == {(j, "10.4"), (j, "4853"), (f, "4853"), (f, None), (None, "zz")}
    v = got[(j, "10.4")]
    assert (v["network"], v["chargebacks"], v["amount"], v["disputes_won"]) == ("Visa", 3, decimal.Decimal("16.50"), 1)
    assert v["month_share"] == 0.75
    assert got[(j, "4853")]["amount"] is None
    assert got[(f, None)]["network"] is None and got[(f, None)]["month_share"] == 0.5
    assert got[(None, "zz")]["network"] is None and got[(None, "zz")]["month_share"] == 1.0
    assert sum(r["chargebacks"] for r in got.values()) == len(rows)
