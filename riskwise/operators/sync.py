"""Incremental copy of the activity log driven by an append-only progress ledger.

The ledger has several rows per (table, day); the newest by ``synced_at``
is the state.  Days in a range are generated as a date spine (bounded by
the range length), so the per-day state table is small and is broadcast to
the log scan, which is filtered by day and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwise.functions import day, hours_between, ts

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-12-31"
DEFAULT_AS_OF = "2025-01-01 00:00:00"
SYNCED_TABLE = "activity_logs"


def sync_state(ledger: DataFrame) -> DataFrame:
    """Newest ledger row per (table_name, sync_date)."""
    newest = ledger.groupBy("table_name", "sync_date").agg(
        F.max_by(F.struct("last_max_id", "is_finished", "synced_at"), F.col("synced_at")).alias("s"))
    return newest.select("table_name", "sync_date", "s.last_max_id", "s.is_finished", "s.synced_at")


def day_spine(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per day start..end (none when start > end)."""
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return df.sparkSession.range(1).select(F.explode(days).alias("sync_date"))


def day_states(ledger: DataFrame, start: Column, end: Column, table: str = SYNCED_TABLE) -> DataFrame:
    """Every day start..end with its state: last_max_id (0) and is_finished (false)
    when the ledger has no row; ``has_row`` tells the two apart."""
    st = sync_state(ledger.filter(F.col("table_name") == table))
    spine = day_spine(ledger, start, end)
    j = spine.join(st, "sync_date", "left")
    return j.select("sync_date", F.col("last_max_id").isNotNull().alias("has_row"),
                    F.coalesce("last_max_id", F.lit(0).cast("bigint")).alias("last_max_id"),
                    F.coalesce("is_finished", F.lit(False)).alias("is_finished"))


def _yesterday(as_of) -> Column:
    return F.date_sub(F.to_date(ts(as_of)), 1)


def pending_sync_dates(ledger: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Days start..end not finished, with reason, and the earliest as resume point."""
    d = day_states(ledger, day(start), day(end)).filter(~F.col("is_finished"))
    first = F.min("sync_date").over(Window.partitionBy(F.lit(1)))
    return d.select("sync_date",
                    F.when(F.col("has_row"), "unfinished").otherwise("missing").alias("reason"),
                    (F.col("sync_date") == first).alias("is_resume_point"))


def incremental_extract(logs: DataFrame, ledger: DataFrame, start=DEFAULT_START,
                        as_of=DEFAULT_AS_OF, revisit: bool = False) -> DataFrame:
    """Source rows above their day's saved id, for days start..yesterday.

    Unless ``revisit``, finished days are skipped.  The day-state table is
    bounded by the number of days in the range and is broadcast.
    """
    states = day_states(ledger, day(start), _yesterday(as_of))
    if not revisit:
        states = states.filter(~F.col("is_finished"))
    states = states.select(F.col("sync_date").alias("_day"), F.col("last_max_id").alias("_max"))
    lo = day(start).cast("timestamp_ntz")
    hi = F.to_date(ts(as_of)).cast("timestamp_ntz")
    scan = logs.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    j = scan.join(F.broadcast(states), F.to_date(scan["created_at"]) == states["_day"])
    return j.filter(F.col("id") > F.col("_max")).select(*logs.columns)


def sync_progress(logs: DataFrame, ledger: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF,
                  revisit: bool = False) -> DataFrame:
    """Ledger rows to append after copying: one per processed day.

    Processed days are the unfinished days start..yesterday (every day when
    ``revisit``); each gets the largest copied id, or keeps its previous id
    when nothing was copied, and is marked finished at ``as_of``.
    """
    states = day_states(ledger, day(start), _yesterday(as_of))
    if not revisit:
        states = states.filter(~F.col("is_finished"))
    copied = (incremental_extract(logs, ledger, start, as_of, revisit)
              .groupBy(F.to_date("created_at").alias("sync_date")).agg(F.max("id").alias("_copied")))
    j = states.join(copied, "sync_date", "left")
    return j.select(F.lit(SYNCED_TABLE).alias("table_name"), "sync_date",
                    F.coalesce("_copied", "last_max_id").alias("last_max_id"),
                    F.lit(True).alias("is_finished"), ts(as_of).alias("synced_at"))


def sync_health(ledger: DataFrame, as_of="2024-12-01 00:00:00", max_hours: int = 24) -> DataFrame:
    """Days whose newest state is unfinished and older than ``max_hours``."""
    st = sync_state(ledger)
    now = ts(as_of)
    stalled = st.filter(~F.col("is_finished")
                        & (F.col("synced_at") < F.timestamp_add("HOUR", F.lit(-max_hours), now)))
    return stalled.select("table_name", "sync_date", "last_max_id", "synced_at",
                          hours_between(F.col("synced_at"), now).alias("hours_stalled"))


def recent_sync_activity(ledger: DataFrame, as_of="2024-12-01 00:00:00", days: int = 7) -> DataFrame:
    """Ledger rows per table and day synced in the last ``days`` days."""
    now = ts(as_of)
    recent = ledger.filter((F.col("synced_at") >= F.timestamp_add("DAY", F.lit(-days), now))
                           & (F.col("synced_at") < now))
    return recent.groupBy("table_name", F.to_date("synced_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.count_if("is_finished").alias("finished_rows"),
        F.max("last_max_id").alias("max_id"))


def latest_sync_entries(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` ledger rows (ties by table and day)."""
    return ledger.orderBy(F.desc("synced_at"), F.asc("table_name"), F.desc("sync_date")).limit(n)


def sync_backlog(logs: DataFrame, ledger: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows still to copy per pending day, with the id range they span."""
    rows = incremental_extract(logs, ledger, start, as_of)
    return rows.groupBy(F.to_date("created_at").alias("sync_date")).agg(
        F.count(F.lit(1)).alias("rows_pending"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
