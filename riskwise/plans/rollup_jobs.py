"""Daily and monthly rollup jobs with incremental or idempotent loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators import activity
from riskwise.operators import rollups as R
from riskwise.sources.sinks import current_version, publish_table, read_published, rebuild_table

SNAPSHOT_SCHEMA = ("year_month date, account_id bigint, campaigns_total bigint, campaigns_sent bigint, "
                   "campaigns_draft bigint, campaigns_scheduled bigint, updated_at timestamp_ntz")


def load_integration_usage(shops: DataFrame, orders: DataFrame, root: str, as_of,
                           default_start="2023-01-01", name: str = "integration_usage_daily") -> DataFrame:
    """Append usage from the next start date (day after the latest loaded day)."""
    spark = shops.sparkSession
    if current_version(spark, root, name) is None:
        start = default_start
        existing = None
    else:
        existing = read_published(spark, root, name)
        nxt = activity.next_start_date(existing.withColumn("created_at", F.col("day").cast("timestamp_ntz")),
                                       as_of, default_start).first()["next_start"]
        start = nxt
    fresh = R.integration_usage_daily(shops, orders, start, as_of)
    if existing is not None:
        fresh = existing.unionByName(fresh.filter(F.col("day") >= F.lit(start).cast("date")))
    publish_table(fresh, root, name)
    return read_published(spark, root, name)


def rebuild_sending_stats(emails: DataFrame, root: str, as_of) -> DataFrame:
    """Rebuild the 30-day sending table (replaced whole, atomically).

    A run without any statistics, as after a failed load of ``emails``, keeps
    the table of the run before.
    """
    spark, name = emails.sparkSession, "sending_stats_30d"
    rebuild_table(R.sending_stats_30d(emails, as_of), root, name,
                  skip_if_empty=current_version(spark, root, name) is not None)
    return read_published(spark, root, name)


def campaigns_monthly_snapshot(campaigns: DataFrame, root: str, as_of, first_month=None) -> DataFrame:
    """Merge the previous month's counts (or first_month..previous month) into the snapshot.

    Rerunning for the same month replaces that month's rows with identical
    counts, so the snapshot does not change.
    """
    spark = campaigns.sparkSession
    name = "campaigns_monthly"
    prev = R.previous_month(as_of)
    if first_month is None:
        counts = R.campaigns_monthly_for(campaigns, prev)
    else:
        counts = R.campaigns_monthly(campaigns, first_month, prev)
    if current_version(spark, root, name) is None:
        snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    else:
        snapshot = read_published(spark, root, name)
    publish_table(R.merge_snapshot(snapshot, counts, as_of), root, name)
    return read_published(spark, root, name)
