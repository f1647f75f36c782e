"""Usage rollups: daily orders per e-commerce integration, sending statistics
and monthly campaign snapshots.

The per-shop and per-day client loops of a row-store pipeline become one
aggregate per shop, filled up from a generated date spine (``sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions import count_where, day, round_half_up, ts

EMAIL_TYPES = ["automation", "campaign", "transactional"]
CAMPAIGN_STATUSES = ["sent", "draft", "scheduled"]
USAGE_COLUMNS = ["day", "shop_id", "account_id", "platform", "integration_created_at", "orders_count"]


# --------------------------------------------------------------------------- integrations

def active_shops(shops: DataFrame) -> DataFrame:
    """Enabled, undeleted shops with a platform."""
    return shops.filter(F.coalesce(F.col("enabled"), F.lit(False)) & F.col("deleted_at").isNull()
                        & F.col("platform").isNotNull())


def integration_usage_daily(shops: DataFrame, orders: DataFrame, start, as_of) -> DataFrame:
    """Orders per active shop per complete day from ``start`` to yesterday.

    Orders match a shop on both shop and account.  Every shop gets a row for
    each day from max(start, its creation day) to yesterday, zero-filled,
    plus any earlier day on which it has orders.
    """
    key = ["shop_id", "account_id"]
    s = active_shops(shops).select(*key, "platform", F.col("created_at").alias("integration_created_at"))
    lo = day(start)
    today = F.to_date(ts(as_of))
    counts = (orders.filter((F.col("created_at") >= lo.cast("timestamp_ntz"))
                            & (F.col("created_at") < today.cast("timestamp_ntz")))
              .groupBy(*key, F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("orders_count")))
    # a shop's days stay together in one row and are spread out last, so nothing is joined or sorted per day
    counted = counts.groupBy(*key).agg(F.collect_list(F.struct("day", "orders_count")).alias("counted"))
    first, last = F.col("first"), F.date_sub(today, 1)
    spine = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    found = F.coalesce("counted", F.array().cast("array<struct<day:date,orders_count:bigint>>"))
    idle = F.transform(F.array_except(spine, found["day"]),
                       lambda d: F.struct(d.alias("day"), F.lit(0).cast("bigint").alias("orders_count")))
    days = (s.groupBy(*key).agg(F.min(F.greatest(lo, F.to_date("integration_created_at"))).alias("first"))
            .join(counted, key, "left").select(*key, F.concat(found, idle).alias("days")))
    # these few bytes become very many rows, hence as many tasks as for any shuffle
    tasks = int(shops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return s.join(days, key).repartition(tasks).select("*", F.inline("days")).select(USAGE_COLUMNS)


def top_shops(usage: DataFrame, as_of, k: int = 10, days: int = 30) -> DataFrame:
    """Top k shops and platforms by orders over the last ``days`` days of usage.

    Days are told apart only for the shops at the top, so no task holds every shop's days.
    """
    recent = usage.filter(F.col("day") >= F.date_sub(F.to_date(ts(as_of)), days))
    order = [F.desc("total_orders"), F.asc("shop_id"), F.asc("platform")]
    top = (recent.groupBy("shop_id", "platform").agg(F.sum("orders_count").alias("total_orders"))
           .orderBy(*order).limit(k))
    same = F.col("u.shop_id").eqNullSafe(F.col("t.shop_id")) & F.col("u.platform").eqNullSafe(F.col("t.platform"))
    found = (recent.alias("u").join(F.broadcast(top.alias("t")), same)
             .groupBy("t.shop_id", "t.platform", "t.total_orders").agg(F.count_distinct("u.day").alias("active_days")))
    return found.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "shop_id", "platform", "total_orders", "active_days")


# --------------------------------------------------------------------------- sending

def sending_stats_30d(emails: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per account: sent emails of the ``days`` days up to ``as_of``, total and by type."""
    end = ts(as_of)
    recent = emails.filter((F.col("created_at") >= F.timestamp_add("DAY", F.lit(-days), end))
                           & (F.col("created_at") <= end)
                           & (F.col("status") == "sent"))
    agg = recent.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("emails_30d"),
        *[count_where(F.col("type") == t).alias(f"{t}_emails_30d") for t in EMAIL_TYPES])
    return agg.filter(F.col("emails_30d") > 0).withColumn("updated_at", end)


def sending_totals(stats: DataFrame) -> DataFrame:
    """Grand totals per email type over the sending statistics."""
    return stats.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("emails_30d"), F.lit(0)).cast("bigint").alias("emails"),
        *[F.coalesce(F.sum(f"{t}_emails_30d"), F.lit(0)).cast("bigint").alias(t) for t in EMAIL_TYPES])


# --------------------------------------------------------------------------- campaigns

def campaigns_monthly(campaigns: DataFrame, first_month, last_month) -> DataFrame:
    """Distinct campaigns per account and month (first..last month), by status."""
    lo = F.trunc(day(first_month), "month")
    hi = F.add_months(F.trunc(day(last_month), "month"), 1)
    return _campaign_counts(campaigns, lo, hi)


def campaigns_monthly_for(campaigns: DataFrame, month) -> DataFrame:
    """Counts of one month (a date column or literal)."""
    lo = F.trunc(day(month), "month")
    return _campaign_counts(campaigns, lo, F.add_months(lo, 1))


def _campaign_counts(campaigns: DataFrame, lo, hi) -> DataFrame:
    rows = campaigns.filter((F.col("created_at") >= lo.cast("timestamp_ntz"))
                            & (F.col("created_at") < hi.cast("timestamp_ntz")))
    st = F.col("status")
    return rows.groupBy(F.trunc(F.to_date("created_at"), "month").alias("year_month"), "account_id").agg(
        F.count_distinct("id").alias("campaigns_total"),
        *[F.count_distinct(F.when(st == s, F.col("id"))).alias(f"campaigns_{s}") for s in CAMPAIGN_STATUSES])


def previous_month(as_of):
    return F.add_months(F.trunc(F.to_date(ts(as_of)), "month"), -1)


def merge_snapshot(snapshot: DataFrame, counts: DataFrame, as_of) -> DataFrame:
    """Upsert monthly counts on (year_month, account_id); other rows stay."""
    new = counts.withColumn("updated_at", ts(as_of))
    kept = snapshot.join(new.select("year_month", "account_id"), ["year_month", "account_id"], "left_anti")
    return kept.unionByName(new.select(*snapshot.columns))


def month_over_month(snapshot: DataFrame) -> DataFrame:
    """Sent campaigns per month, the previous month and growth in percent.

    The window runs over one row per month.
    """
    m = snapshot.groupBy("year_month").agg(F.sum("campaigns_sent").alias("total_sent"))
    prev = F.lag("total_sent").over(Window.orderBy("year_month"))
    return m.select("year_month", "total_sent", prev.alias("prev_month"),
                    round_half_up(F.lit(100.0) * F.try_divide((F.col("total_sent") - prev).cast("double"),
                                                              prev.cast("double")), 2).alias("growth_pct"))


def completion_rate(snapshot: DataFrame) -> DataFrame:
    """Share of campaigns sent among all campaigns per month."""
    m = snapshot.groupBy("year_month").agg(F.sum("campaigns_sent").alias("sent"),
                                           F.sum("campaigns_total").alias("total"))
    return m.select("year_month", "sent", "total",
                    round_half_up(F.lit(100.0) * F.try_divide(F.col("sent").cast("double"),
                                                              F.col("total").cast("double")), 2)
                    .alias("completion_rate"))
