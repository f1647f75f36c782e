"""Subscription chargebacks: staging, enriched fact, daily and dimensional marts,
dashboard KPIs and reason-code classification.

Payments and chargebacks are joined only after each side is reduced to
per-key or per-day aggregates, so the large payment table is scanned once
per report and never shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions import count_where, day, is_true, ratio
from riskwise.functions.key_filter import with_known_keys

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-12-31"
MONEY_SUM = "decimal(28,2)"

# Country risk levels, tested on the raw country value.
HIGH_RISK_COUNTRIES = ["NG", "PK", "RU"]
MEDIUM_RISK_COUNTRIES = ["BR", "IN"]

# Card-network reason codes: code, network, category, description.
REASON_CODES = [
    ("10.4", "Visa", "fraud", "Card Absent Environment"),
    ("10.5", "Visa", "fraud", "Fraud - Card Present"),
    ("13.1", "Visa", "service", "Merchandise/Services Not Received"),
    ("13.3", "Visa", "service", "Not as Described"),
    ("11.1", "Visa", "authorization", "Card Recovery Bulletin"),
    ("11.2", "Visa", "authorization", "Declined Authorization"),
    ("12.1", "Visa", "processing", "Late Presentment"),
    ("12.5", "Visa", "processing", "Incorrect Amount"),
    ("4837", "Mastercard", "fraud", "No Cardholder Authorization"),
    ("4863", "Mastercard", "fraud", "Cardholder Does Not Recognize"),
    ("4853", "Mastercard", "service", "Cardholder Dispute"),
    ("4834", "Mastercard", "processing", "Duplicate Processing"),
]

# Published targets: metric, threshold, direction of the strict comparison.
TARGETS = [
    ("chargeback_rate", 1.0, "<"),
    ("chargeback_amount_rate", 0.5, "<"),
    ("dispute_win_rate", 50.0, ">"),
    ("coverage_3ds", 70.0, ">"),
]


def _money_sum(col) -> Column:
    """Sum of money, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def _plain_sum(col) -> Column:
    """Sum of the non-NULL amounts (NULL when all are NULL)."""
    return F.sum(col).cast(MONEY_SUM)


def _in_days(col: str, start, end) -> Column:
    """Half-open filter on a timestamp covering whole days start..end."""
    c = F.col(col)
    return (c >= day(start).cast("timestamp_ntz")) & (c < F.date_add(day(end), 1).cast("timestamp_ntz"))


# --------------------------------------------------------------------------- staging

def stg_payments(raw: DataFrame) -> DataFrame:
    """Cleaned payments: casing, NULL flags to false, date parts, country risk."""
    country = F.col("country")
    return raw.select(
        "transaction_id", "customer_id", "transaction_date",
        F.to_date("transaction_date").alias("transaction_date_day"),
        "amount",
        F.upper("currency").alias("currency"),
        F.lower("plan").alias("plan_name"),
        F.lower("payment_method").alias("payment_method"),
        F.upper(country).alias("country_code"),
        is_true("is_3ds").alias("is_3ds_enabled"),
        is_true("is_recurring").alias("is_recurring"),
        F.lower("device_type").alias("device_type"),
        is_true("is_chargeback").alias("has_chargeback"),
        F.hour("transaction_date").alias("transaction_hour"),
        F.dayofweek("transaction_date").alias("transaction_day_of_week"),
        F.month("transaction_date").alias("transaction_month"),
        F.when(country.isin(*HIGH_RISK_COUNTRIES), "high")
        .when(country.isin(*MEDIUM_RISK_COUNTRIES), "medium")
        .otherwise("low").alias("country_risk_level"),
    )


def stg_chargebacks(raw: DataFrame) -> DataFrame:
    """Cleaned chargebacks: casing, NULL flags, day counts, fraud flag, outcome."""
    won = F.col("dispute_won")
    outcome = (F.when(won, "won").when(~won, "lost")
               .when(is_true("dispute_filed"), "pending").otherwise("not_disputed"))
    return raw.select(
        "chargeback_id", "transaction_id", "customer_id", "transaction_date", "chargeback_date",
        F.to_date("chargeback_date").alias("chargeback_date_day"),
        "resolution_date",
        F.col("amount").alias("chargeback_amount"),
        F.upper("currency").alias("currency"),
        "reason_code",
        F.lower("reason_category").alias("reason_category"),
        "reason_description",
        F.lower("payment_method").alias("payment_method"),
        F.upper("country").alias("country_code"),
        F.lower("plan").alias("plan_name"),
        is_true("is_3ds").alias("was_3ds_enabled"),
        is_true("is_recurring").alias("was_recurring"),
        is_true("dispute_filed").alias("dispute_filed"),
        "dispute_won",
        F.lower("status").alias("chargeback_status"),
        F.datediff(F.to_date("chargeback_date"), F.to_date("transaction_date")).alias("days_to_chargeback"),
        F.datediff(F.to_date("resolution_date"), F.to_date("chargeback_date")).alias("days_to_resolution"),
        F.when(F.col("reason_category") == "fraud", 1).otherwise(0).alias("is_fraud_chargeback"),
        outcome.alias("dispute_outcome"),
    )


# --------------------------------------------------------------------------- marts

def with_losses(stg_cb: DataFrame) -> DataFrame:
    """Staged chargebacks with the amount lost for good and the amount recovered."""
    won = is_true("dispute_won")
    amount = F.col("chargeback_amount")
    zero = F.lit(0).cast("decimal(18,2)")
    return stg_cb.select("*", F.when(won, zero).otherwise(amount).alias("net_chargeback_loss"),
                         F.when(won, amount).otherwise(zero).alias("recovered_amount"))


def fct_chargebacks(stg_cb: DataFrame, stg_pay: DataFrame) -> DataFrame:
    """Chargeback fact with payment risk level and device, calendar parts and losses.

    Few payments are charged back; a bitmap of their ids keeps nearly all
    others off the shuffle, however many there are.
    """
    pay = with_known_keys(stg_pay, stg_cb, ["transaction_id"]).select(
        F.col("transaction_id").alias("_tid"), "country_risk_level", "device_type")
    j = with_losses(stg_cb).join(pay, F.col("transaction_id") == F.col("_tid"), "left")
    cbd = F.col("chargeback_date")
    return j.select(
        "chargeback_id", "transaction_id", "customer_id", "transaction_date", "chargeback_date",
        "chargeback_date_day", "resolution_date",
        F.year(cbd).alias("chargeback_year"),
        F.month(cbd).alias("chargeback_month"),
        F.floor((F.dayofyear(cbd) + 7 - F.dayofweek(cbd)) / 7).cast("int").alias("chargeback_week"),
        F.date_format(cbd, "yyyy-MM").alias("chargeback_year_month"),
        "chargeback_amount", "currency", "reason_code", "reason_category", "reason_description",
        "is_fraud_chargeback", "payment_method", "country_code", "plan_name", "was_3ds_enabled",
        "was_recurring", "country_risk_level", "device_type", "dispute_filed", "dispute_won",
        "dispute_outcome", "chargeback_status", "days_to_chargeback", "days_to_resolution",
        "net_chargeback_loss", "recovered_amount",
    )


def chargeback_daily_summary(losses: DataFrame, stg_pay: DataFrame) -> DataFrame:
    """Per payment day: volume and revenue, plus chargebacks filed that day.

    ``losses`` is the chargeback fact or, as no column of the payment is
    needed, the staged chargebacks ``with_losses``.
    """
    pay = stg_pay.groupBy(F.col("transaction_date_day").alias("date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _plain_sum("amount").alias("total_revenue"),
        F.avg(F.when(F.col("is_3ds_enabled"), 1.0).otherwise(0.0)).alias("pct_3ds"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    cat = F.lower("reason_category")
    cb = losses.groupBy(F.col("chargeback_date_day").alias("date")).agg(
        F.count(F.lit(1)).alias("total_chargebacks"),
        _money_sum("chargeback_amount").alias("chargeback_amount"),
        _money_sum("net_chargeback_loss").alias("net_loss"),
        _money_sum("recovered_amount").alias("recovered"),
        count_where(cat == "fraud").alias("fraud_chargebacks"),
        count_where(cat == "service").alias("service_chargebacks"),
        count_where(cat == "authorization").alias("auth_chargebacks"),
        count_where(cat == "processing").alias("processing_chargebacks"),
        count_where(F.col("dispute_filed")).alias("disputes_filed"),
        count_where(F.col("dispute_won")).alias("disputes_won"),
        count_where(~F.col("dispute_won")).alias("disputes_lost"),
        F.avg(F.col("days_to_chargeback").cast("double")).alias("avg_days_to_chargeback"),
        F.avg(F.col("chargeback_amount").cast("double")).alias("avg_chargeback_amount"),
    )
    j = pay.join(cb, "date", "left")
    z = F.lit(0).cast("bigint")
    m = F.lit(0).cast(MONEY_SUM)
    counts = ["total_chargebacks", "fraud_chargebacks", "service_chargebacks", "auth_chargebacks",
              "processing_chargebacks", "disputes_filed", "disputes_won", "disputes_lost"]
    money = ["chargeback_amount", "net_loss", "recovered"]
    filled = j.select("date", "total_transactions", "total_revenue", "pct_3ds", "unique_customers",
                      *[F.coalesce(F.col(c), z).alias(c) for c in counts[:1]],
                      *[F.coalesce(F.col(c), m).alias(c) for c in money],
                      *[F.coalesce(F.col(c), z).alias(c) for c in counts[1:]],
                      "avg_days_to_chargeback", "avg_chargeback_amount")
    return filled.select(
        "*",
        ratio("total_chargebacks", "total_transactions").alias("chargeback_rate"),
        ratio("chargeback_amount", "total_revenue").alias("chargeback_amount_rate"),
        ratio("disputes_won", "disputes_filed").alias("dispute_win_rate"),
        ratio("fraud_chargebacks", "total_chargebacks").alias("fraud_chargeback_pct"),
    )


def chargeback_rolling(daily: DataFrame) -> DataFrame:
    """Trailing 7- and 30-row means and sums over the daily summary.

    The window has no partition key, which is fine here: the input holds one
    row per calendar day, not per payment.
    """
    w7 = Window.orderBy("date").rowsBetween(-6, 0)
    w30 = Window.orderBy("date").rowsBetween(-29, 0)
    return daily.select(
        "date",
        F.avg("chargeback_rate").over(w7).alias("chargeback_rate_7d_avg"),
        F.avg("chargeback_rate").over(w30).alias("chargeback_rate_30d_avg"),
        F.sum("total_chargebacks").over(w7).cast("bigint").alias("chargebacks_7d"),
        F.sum("net_loss").over(w30).cast(MONEY_SUM).alias("net_loss_30d"),
    )


def chargeback_by_dimension(fct: DataFrame) -> DataFrame:
    """Count, amount, net loss, fraud and win shares for six dimensions.

    One scan: each row is expanded to its six (dimension, value) pairs and
    aggregated once, with partial aggregation before the shuffle.
    """
    dims = [("country", F.col("country_code")), ("payment_method", F.col("payment_method")),
            ("plan", F.col("plan_name")), ("reason_category", F.col("reason_category")),
            ("3ds_enabled", F.col("was_3ds_enabled").cast("string")),
            ("risk_level", F.col("country_risk_level"))]
    pairs = F.array(*[F.struct(F.lit(n).alias("dimension"), v.cast("string").alias("dimension_value"))
                      for n, v in dims])
    rows = fct.select(F.inline(pairs), "chargeback_amount", "net_chargeback_loss",
                      "is_fraud_chargeback", "dispute_won")
    agg = rows.groupBy("dimension", "dimension_value").agg(
        F.count(F.lit(1)).alias("total_chargebacks"),
        _plain_sum("chargeback_amount").alias("total_amount"),
        _plain_sum("net_chargeback_loss").alias("net_loss"),
        count_where(F.col("is_fraud_chargeback") == 1).alias("_fraud"),
        count_where(F.col("dispute_won")).alias("_won"),
    )
    return agg.select(
        "dimension", "dimension_value", "total_chargebacks", "total_amount", "net_loss",
        F.round(F.lit(100.0) * ratio("_fraud", "total_chargebacks"), 1).alias("fraud_pct"),
        F.round(F.lit(100.0) * ratio("_won", "total_chargebacks"), 1).alias("dispute_win_rate_pct"),
    )


# --------------------------------------------------------------------------- dashboard

def _range_totals(payments: DataFrame, chargebacks: DataFrame, start, end) -> DataFrame:
    """One row of payment and chargeback totals for whole days start..end.

    Both inputs are filtered (pushed to the scan), projected to a common
    shape and aggregated in a single pass, so no join is needed.
    """
    p = payments.filter(_in_days("transaction_date", start, end)).select(
        F.lit(True).alias("is_payment"), F.col("amount"), F.col("is_3ds"),
        F.lit(None).cast("boolean").alias("dispute_filed"),
        F.lit(None).cast("boolean").alias("dispute_won"))
    c = chargebacks.filter(_in_days("chargeback_date", start, end)).select(
        F.lit(False).alias("is_payment"), F.col("amount"),
        F.lit(None).cast("boolean").alias("is_3ds"), "dispute_filed", "dispute_won")
    pay = F.col("is_payment")
    return p.unionByName(c).agg(
        count_where(pay).alias("total_transactions"),
        _money_sum(F.when(pay, F.col("amount"))).alias("total_revenue"),
        count_where(pay & F.col("is_3ds")).alias("payments_3ds"),
        count_where(~pay).alias("total_chargebacks"),
        _money_sum(F.when(~pay, F.col("amount"))).alias("chargeback_amount"),
        count_where(~pay & F.col("dispute_filed")).alias("disputes_filed"),
        count_where(~pay & F.col("dispute_won")).alias("disputes_won"),
        _money_sum(F.when(~pay & F.col("dispute_won"), F.col("amount"))).alias("recovered"),
    )


def _pct_or_zero(num, den) -> Column:
    return F.coalesce(F.lit(100.0) * ratio(num, den), F.lit(0.0))


def chargeback_kpis(payments: DataFrame, chargebacks: DataFrame,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Eleven KPIs for whole days start..end and an alert above a 1% rate."""
    t = _range_totals(payments, chargebacks, start, end)
    rate = _pct_or_zero("total_chargebacks", "total_transactions")
    return t.select(
        "total_transactions", "total_revenue", "total_chargebacks", "chargeback_amount",
        rate.alias("chargeback_rate"),
        _pct_or_zero("chargeback_amount", "total_revenue").alias("chargeback_amount_rate"),
        "disputes_filed", "disputes_won",
        _pct_or_zero("disputes_won", "disputes_filed").alias("dispute_win_rate"),
        "recovered",
        (F.col("chargeback_amount") - F.col("recovered")).cast(MONEY_SUM).alias("net_loss"),
        (rate > 1).alias("rate_alert"),
    )


def chargeback_targets(payments: DataFrame, chargebacks: DataFrame,
                       start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Pass or fail of the four published targets (values in percent)."""
    t = _range_totals(payments, chargebacks, start, end)
    values = {
        "chargeback_rate": _pct_or_zero("total_chargebacks", "total_transactions"),
        "chargeback_amount_rate": _pct_or_zero("chargeback_amount", "total_revenue"),
        "dispute_win_rate": _pct_or_zero("disputes_won", "disputes_filed"),
        "coverage_3ds": _pct_or_zero("payments_3ds", "total_transactions"),
    }
    rows = []
    for metric, threshold, op in TARGETS:
        v = values[metric]
        passed = v < threshold if op == "<" else v > threshold
        rows.append(F.struct(F.lit(metric).alias("metric"), v.alias("value"),
                             F.lit(float(threshold)).alias("threshold"), passed.alias("passed")))
    return t.select(F.inline(F.array(*rows)))


def _daily_base(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per payment day: payment counts and revenue, chargebacks filed that day."""
    pay = payments.groupBy(F.to_date("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _plain_sum("amount").alias("total_revenue"),
        F.avg(F.when(F.col("is_3ds"), 1.0).when(~F.col("is_3ds"), 0.0)).alias("pct_3ds"),
    )
    cb = chargebacks.groupBy(F.to_date("chargeback_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_chargebacks"),
        _money_sum("amount").alias("chargeback_amount"),
    )
    j = pay.join(cb, "date", "left")
    return j.select("date", "total_transactions", "total_revenue", "pct_3ds",
                    F.coalesce("total_chargebacks", F.lit(0).cast("bigint")).alias("total_chargebacks"),
                    F.coalesce("chargeback_amount", F.lit(0).cast(MONEY_SUM)).alias("chargeback_amount"))


def chargeback_trend(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Daily chargeback rate in percent with its trailing 7-row mean."""
    w7 = Window.orderBy("date").rowsBetween(-6, 0)
    b = _daily_base(payments, chargebacks).select(
        "date", F.col("total_transactions").alias("transactions"),
        F.col("total_chargebacks").alias("chargebacks"), F.col("chargeback_amount").alias("amount"),
        (F.lit(100.0) * ratio("total_chargebacks", "total_transactions")).alias("chargeback_rate"))
    r7 = F.avg("chargeback_rate").over(w7)
    return b.select("*", r7.alias("chargeback_rate_7d"), (r7 > 1).alias("above_target"))


def chargeback_daily_metrics(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Daily count and amount rates, 3DS share, 7-row mean rate and revenue."""
    w7 = Window.orderBy("date").rowsBetween(-6, 0)
    b = _daily_base(payments, chargebacks).select(
        "*", ratio("total_chargebacks", "total_transactions").alias("chargeback_rate"),
        ratio("chargeback_amount", "total_revenue").alias("chargeback_amount_rate"))
    return b.select("*", F.avg("chargeback_rate").over(w7).alias("chargeback_rate_7d"),
                    F.sum("total_revenue").over(w7).cast(MONEY_SUM).alias("revenue_7d"))


def chargeback_by_category(chargebacks: DataFrame) -> DataFrame:
    """Count, amount and share of all chargebacks per stored reason category."""
    agg = chargebacks.groupBy("reason_category").agg(
        F.count(F.lit(1)).alias("chargebacks"), _plain_sum("amount").alias("amount"))
    # one row per category: a global window over it is small
    total = F.sum("chargebacks").over(Window.partitionBy(F.lit(1)))
    return (agg.select("*", (F.col("chargebacks") / total).alias("share"))
            .filter(F.col("reason_category").isNotNull()))


def chargeback_rate_by_country(payments: DataFrame, chargebacks: DataFrame, k: int = 10,
                               by: str = "rate") -> DataFrame:
    """Top k countries by chargebacks per hundred payments, or by chargeback
    count with ``by="count"`` (ties by country)."""
    if by not in ("rate", "count"):
        raise ValueError("by must be 'rate' or 'count'")
    pay = (payments.filter(F.col("country").isNotNull())
           .groupBy("country").agg(F.count(F.lit(1)).alias("transactions")))
    cb = (chargebacks.filter(F.col("country").isNotNull())
          .groupBy("country").agg(F.count(F.lit(1)).alias("chargebacks")))
    j = pay.join(cb, "country", "left").select(
        "country", "transactions",
        F.coalesce("chargebacks", F.lit(0).cast("bigint")).alias("chargebacks"))
    j = j.select("*", (F.lit(100.0) * F.col("chargebacks") / F.col("transactions")).alias("rate"))
    order = [F.desc("rate" if by == "rate" else "chargebacks"), F.asc("country")]
    top = j.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "country", "transactions", "chargebacks", "rate")


def chargeback_by_payment_method(chargebacks: DataFrame) -> DataFrame:
    """Total chargeback amount per stored payment method."""
    return (chargebacks.filter(F.col("payment_method").isNotNull())
            .groupBy("payment_method").agg(_money_sum("amount").alias("amount")))


def recent_chargebacks(chargebacks: DataFrame, n: int = 20) -> DataFrame:
    """The newest n chargebacks (ties by id) with eight display columns."""
    return (chargebacks.orderBy(F.desc("chargeback_date"), F.asc("chargeback_id")).limit(n)
            .select("chargeback_id", "chargeback_date", "amount", "reason_category",
                    "reason_description", "country", "payment_method", "status"))


def reason_code_columns() -> dict[str, Column]:
    """Trimmed reason code with its network, category and description.

    The code table is a literal map of twelve entries, so the lookup is a
    per-row expression rather than a join.
    """
    table = F.create_map(*[x for code, net, cat, desc in REASON_CODES
                           for x in (F.lit(code), F.struct(F.lit(net).alias("network"),
                                                           F.lit(cat).alias("category"),
                                                           F.lit(desc).alias("description")))])
    code = F.trim("reason_code")
    hit = F.try_element_at(table, code)
    return {"reason_code": code, "network": hit["network"], "category": hit["category"],
            "description": hit["description"]}


def classify_reason_codes(chargebacks: DataFrame) -> DataFrame:
    """Network, category and description of each chargeback's reason code."""
    cols = reason_code_columns()
    return chargebacks.select("chargeback_id", *[c.alias(n) for n, c in cols.items()])


def chargeback_by_reason_code(chargebacks: DataFrame) -> DataFrame:
    """Chargebacks, amount and disputes won per card-network reason code.

    Codes are classified per row (unknown codes keep NULL network and
    category) and counted in one aggregate.
    """
    cols = reason_code_columns()
    rows = chargebacks.select(cols["reason_code"].alias("reason_code"), cols["network"].alias("network"),
                              cols["category"].alias("category"), "amount", "dispute_won")
    agg = rows.groupBy("reason_code", "network", "category").agg(
        F.count(F.lit(1)).alias("chargebacks"), _plain_sum("amount").alias("amount"),
        count_where(F.col("dispute_won")).alias("disputes_won"))
    return agg.select("*", ratio("disputes_won", "chargebacks").alias("won_share"))


def chargeback_reason_trend(chargebacks: DataFrame) -> DataFrame:
    """Monthly chargebacks and amount per card-network reason code.

    Months start on the first day of the chargeback date's month (NULL dates
    form their own group).  ``month_share`` is the code's share of the
    month's chargebacks; the window runs over the aggregated rows (one per
    month and code), never over raw chargebacks.
    """
    cols = reason_code_columns()
    rows = chargebacks.select(F.to_date(F.date_trunc("month", "chargeback_date")).alias("month"),
                              cols["reason_code"].alias("reason_code"), cols["network"].alias("network"),
                              cols["category"].alias("category"), "amount", "dispute_won")
    agg = rows.groupBy("month", "reason_code", "network", "category").agg(
        F.count(F.lit(1)).alias("chargebacks"), _plain_sum("amount").alias("amount"),
        count_where(F.col("dispute_won")).alias("disputes_won"))
    per_month = F.sum("chargebacks").over(Window.partitionBy("month"))
    return agg.select("*", ratio(F.col("chargebacks"), per_month).alias("month_share"))
