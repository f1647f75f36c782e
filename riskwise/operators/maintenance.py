"""Table maintenance as pure functions returning a table's next state:
upserts, insert-if-missing, and date-range backfills planned in chunks.

Writers in ``riskwise.plans`` publish the returned state atomically.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.functions import day
from riskwise.operators.activity import LOG_COLUMNS

DEFAULT_BACKFILL_START = "2024-11-01"
DEFAULT_BACKFILL_END = "2024-11-30"
DEFAULT_CHUNK_DAYS = 7
MAX_BACKFILL_DAYS = 30


class ConflictingKeysError(ValueError):
    """A batch holds two different rows for the same key and version."""


def conflicting_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one distinct row in ``batch``.

    Rows are compared by a 64-bit hash of all columns, so the check shuffles
    only the keys and one long per row.
    """
    # the hash skips NULLs, so each column's NULL flag goes in as well
    h = F.xxhash64(*[x for c in batch.columns for x in (F.col(c).isNull(), F.col(c))])
    return (batch.select(*keys, h.alias("_h")).groupBy(*keys)
            .agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi")))


def upsert(target: DataFrame, batch: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Merge ``batch`` into ``target``: per key, the row with the latest version wins.

    Keys absent from the batch keep their target row; nothing is deleted.
    Raises :class:`ConflictingKeysError` when the batch has two different
    rows for one (key, version).
    """
    bad = conflicting_keys(batch, [key, version])
    if not bad.isEmpty():
        sample = [tuple(r) for r in bad.limit(5).collect()]
        raise ConflictingKeysError(f"conflicting rows for ({key}, {version}): {sample}")
    cols = target.columns
    others = [c for c in cols if c != key]
    # only keys in the batch are merged; the rest of the target passes
    # through an anti-join (a broadcast one while the batch's keys are few)
    keys = batch.select(key).distinct()
    untouched = target.select(*cols).join(keys, key, "left_anti")
    touched = target.select(*cols).join(keys, key, "left_semi").unionByName(batch.select(*cols))
    merged = (touched.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in others]))
    return untouched.unionByName(merged)


def insert_missing(target: DataFrame, source: DataFrame, key: str = "id",
                   version: str = "updated_at") -> DataFrame:
    """Target rows unchanged plus, for keys the target lacks, the source's latest version."""
    cols = target.columns
    others = [c for c in cols if c != key]
    latest = (source.join(target.select(key).distinct(), key, "left_anti")
              .groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in others]))
    return target.select(*cols).unionByName(latest)


def synced_copy(logs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows an earlier sync copied: id at most the day's largest ledger id."""
    marks = ledger.groupBy(F.col("sync_date").alias("_day")).agg(F.max("last_max_id").alias("_max"))
    j = logs.join(F.broadcast(marks), F.to_date(logs["created_at"]) == marks["_day"])
    return j.filter(F.col("id") <= F.col("_max")).select(*logs.columns)


def earliest_synced_versions(logs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per id the earliest version among rows an earlier sync copied."""
    copied = synced_copy(logs, ledger)
    others = [c for c in LOG_COLUMNS if c != "id"]
    return (copied.groupBy("id").agg(F.min_by(F.struct(*others), F.col("updated_at")).alias("_v"))
            .select("id", *[F.col(f"_v.{c}").alias(c) for c in others]))


# --------------------------------------------------------------------------- backfill

def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def validate_backfill_range(start, end, as_of, max_days: int = MAX_BACKFILL_DAYS) -> tuple:
    """Check start <= end <= date(as_of) and at most ``max_days`` days."""
    s, e, today = _as_date(start), _as_date(end), _as_date(as_of)
    if s > e:
        raise ValueError(f"backfill start {s} is after end {e}")
    if e > today:
        raise ValueError(f"backfill end {e} is after {today}")
    if (e - s).days + 1 > max_days:
        raise ValueError(f"backfill range of {(e - s).days + 1} days exceeds {max_days}")
    return s, e


def backfill_chunks(start, end, chunk_days: int = DEFAULT_CHUNK_DAYS) -> list[tuple[int, _dt.date, _dt.date]]:
    """Consecutive runs of ``chunk_days`` days from start, numbered from 1."""
    if chunk_days < 1:
        raise ValueError("chunk_days must be positive")
    s, e = _as_date(start), _as_date(end)
    out, n, cur = [], 1, s
    while cur <= e:
        last = min(e, cur + _dt.timedelta(days=chunk_days - 1))
        out.append((n, cur, last))
        n, cur = n + 1, last + _dt.timedelta(days=1)
    return out


def _chunk_no(created_at, start, chunk_days: int):
    return (F.floor(F.datediff(F.to_date(created_at), day(start)) / chunk_days) + 1).cast("int")


def backfill_plan(target: DataFrame, source: DataFrame, start=DEFAULT_BACKFILL_START,
                  end=DEFAULT_BACKFILL_END, chunk_days: int = DEFAULT_CHUNK_DAYS,
                  as_of="2025-01-01 00:00:00") -> DataFrame:
    """Dry run: per chunk, target rows to delete and source rows to load."""
    s, e = validate_backfill_range(start, end, as_of)
    chunks = backfill_chunks(s, e, chunk_days)
    spark = target.sparkSession
    spine = spark.createDataFrame([(n, a, b) for n, a, b in chunks],
                                  "chunk_no int, chunk_start date, chunk_end date")
    lo, hi = day(s).cast("timestamp_ntz"), F.date_add(day(e), 1).cast("timestamp_ntz")

    def counts(df: DataFrame, name: str) -> DataFrame:
        rows = df.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
        return rows.groupBy(_chunk_no(F.col("created_at"), s, chunk_days).alias("chunk_no")) \
            .agg(F.count(F.lit(1)).alias(name))

    j = (spine.join(counts(target, "rows_to_delete"), "chunk_no", "left")
         .join(counts(source, "rows_to_load"), "chunk_no", "left"))
    return j.select("chunk_no", "chunk_start", "chunk_end",
                    F.coalesce("rows_to_delete", F.lit(0).cast("bigint")).alias("rows_to_delete"),
                    F.coalesce("rows_to_load", F.lit(0).cast("bigint")).alias("rows_to_load"))


def backfill_range(target: DataFrame, source: DataFrame, start=DEFAULT_BACKFILL_START,
                   end=DEFAULT_BACKFILL_END) -> DataFrame:
    """Target rows outside [start, end] plus source rows inside it."""
    lo, hi = day(start).cast("timestamp_ntz"), F.date_add(day(end), 1).cast("timestamp_ntz")
    inside = (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    cols = target.columns
    return target.filter(~inside).select(*cols).unionByName(source.filter(inside).select(*cols))
