"""Jobs over the activity log: ledger-driven daily copies, the month-partitioned
event store, upserts and managed backfills.

Each job writes under a target root on shared storage.  Loads are single
Spark writes that commit atomically; ledger rows are appended only after the
load, and a rerun first checks whether its batch already committed, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.operators import maintenance as MT
from riskwise.operators import sync as SY
from riskwise.operators.activity import LOG_COLUMNS
from riskwise.sources import schemas
from riskwise.sources.sinks import (current_version, exists, read_published, replace_partitions, write_event_log,
                                    write_once)

BACKFILL_LOG_SCHEMA = ("run_id string, table_name string, chunk_no int, chunk_start date, "
                       "chunk_end date, rows_deleted bigint, rows_loaded bigint, status string, "
                       "logged_at timestamp_ntz")


def _run_id(start, as_of) -> str:
    return "_".join("".join(ch for ch in str(t) if ch.isdigit()) for t in (start, as_of))


def _ledger(raw_ledger: DataFrame, root: str) -> DataFrame:
    """The given ledger plus every row this target's runs appended."""
    spark = raw_ledger.sparkSession
    path = f"{root}/ledger"
    if not exists(spark, path):
        return raw_ledger
    appended = spark.read.parquet(path).select(*[f.name for f in schemas.SYNC_CONTROL.fields])
    return raw_ledger.unionByName(appended.to(schemas.SYNC_CONTROL))


def sync_activity_logs(logs: DataFrame, raw_ledger: DataFrame, root: str, start=SY.DEFAULT_START,
                       as_of=SY.DEFAULT_AS_OF) -> DataFrame:
    """Copy the unfinished days' new rows into ``<root>/copy``; return this run's rows."""
    spark = logs.sparkSession
    ledger = _ledger(raw_ledger, root)
    run = _run_id(start, as_of)
    batch = f"{root}/copy/run={run}"
    rows = SY.incremental_extract(logs, ledger, start, as_of)
    loaded = write_once(rows, batch)
    copied = spark.read.schema(schemas.ACTIVITY_LOGS).parquet(batch)
    # the ledger states what was committed: rows may have arrived since
    write_once(SY.sync_progress(copied, ledger, start, as_of), f"{root}/ledger/run={run}")
    return copied if loaded else spark.createDataFrame([], schemas.ACTIVITY_LOGS)


def sync_to_event_store(logs: DataFrame, raw_ledger: DataFrame, root: str, start=SY.DEFAULT_START,
                        as_of=SY.DEFAULT_AS_OF) -> DataFrame:
    """Copy rows above each day's saved id, revisiting every day, into a store
    partitioned by month and ordered by (created_at, id) within partitions."""
    spark = logs.sparkSession
    ledger = _ledger(raw_ledger, root)
    run = _run_id(start, as_of)
    batch = f"{root}/store/run={run}"
    rows = SY.incremental_extract(logs, ledger, start, as_of, revisit=True)
    already = exists(spark, f"{batch}/_SUCCESS")
    if not already:
        write_event_log(rows, batch)
    copied = spark.read.schema(schemas.ACTIVITY_LOGS).parquet(batch).select(*LOG_COLUMNS)
    write_once(SY.sync_progress(copied, ledger, start, as_of, revisit=True), f"{root}/ledger/run={run}")
    return spark.createDataFrame([], schemas.ACTIVITY_LOGS) if already else copied


#: Ids per partition of the merged table.  Ids rise with time, so a batch touches few partitions.
IDS_PER_PART = 1_000_000


def upsert_activity_logs(batch: DataFrame, root: str, name: str = "activity_logs_merged",
                         ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Merge a batch into the keyed table at ``root``; only partitions with ids of the batch are rewritten."""
    spark = batch.sparkSession
    part = F.floor(F.col("id") / ids_per_part)
    batch = batch.select(*LOG_COLUMNS)
    if current_version(spark, root, name) is None:
        replaced, target = None, spark.createDataFrame([], schemas.ACTIVITY_LOGS)
    else:
        replaced = [r[0] for r in batch.select(part).distinct().collect()]
        target = read_published(spark, root, name, schemas.ACTIVITY_LOGS, replaced)
    replace_partitions(MT.upsert(target, batch), root, name, part, replaced, within=["id"])
    return read_published(spark, root, name)


def _log_rows(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BACKFILL_LOG_SCHEMA)


def managed_backfill(logs: DataFrame, raw_ledger: DataFrame, root: str,
                     start=MT.DEFAULT_BACKFILL_START, end=MT.DEFAULT_BACKFILL_END,
                     chunk_days: int = MT.DEFAULT_CHUNK_DAYS, as_of=SY.DEFAULT_AS_OF,
                     table: str = "activity_copy") -> DataFrame:
    """Validated, chunked replacement of a date range of the synced copy.

    The copy is built from the earlier sync's rows on first use.  The run is
    logged as ``in_progress`` per chunk, the range's days are replaced in one
    atomic swap while the files of all other days stay, and the chunks are then
    logged ``completed`` (or ``failed`` when the swap raises).
    """
    spark = logs.sparkSession
    s, e = MT.validate_backfill_range(start, end, as_of)
    day = F.to_date("created_at")
    if current_version(spark, root, table) is None:
        replace_partitions(MT.synced_copy(logs, raw_ledger), root, table, day, within=["created_at"])
    days = [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]
    target = read_published(spark, root, table, parts=days)
    plan = [tuple(r) for r in MT.backfill_plan(target, logs, s, e, chunk_days, as_of)
            .orderBy("chunk_no").collect()]
    run_id = f"{table}_{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    log_path = f"{root}/backfill_log"

    def log(status: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, table, n, a, b, d, ld, status, now) for n, a, b, d, ld in plan]
        _log_rows(spark, rows).write.mode("append").parquet(log_path)

    log("in_progress")
    try:
        # the target holds only the days of the range, which all give way to the source's rows
        replace_partitions(MT.backfill_range(target, logs, s, e), root, table, day, days, within=["created_at"])
    except Exception:
        log("failed")
        raise
    log("completed")
    return spark.createDataFrame(
        [(n, a, b, d, ld, "completed") for n, a, b, d, ld in plan],
        "chunk_no int, chunk_start date, chunk_end date, rows_deleted bigint, rows_loaded bigint, "
        "status string")


def backfill_history(log: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` runs per table: days, chunks, rows and final status."""
    runs = log.groupBy("table_name", "run_id").agg(
        F.min("chunk_start").alias("range_start"), F.max("chunk_end").alias("range_end"),
        F.count_distinct("chunk_no").alias("chunks"),
        F.max_by("status", "logged_at").alias("final_status"),
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("finished_at"))
    finals = (log.join(runs.select("run_id", "finished_at"), "run_id")
              .filter(F.col("logged_at") == F.col("finished_at"))
              .groupBy("run_id").agg(F.sum("rows_deleted").alias("rows_deleted"),
                                     F.sum("rows_loaded").alias("rows_loaded")))
    out = runs.join(finals, "run_id").select(
        "table_name", "run_id", "range_start", "range_end",
        (F.datediff("range_end", "range_start") + 1).alias("days"), "chunks", "rows_deleted",
        "rows_loaded", "final_status", "started_at", "finished_at")
    recent = F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("started_at"),
                                                                          F.desc("run_id")))
    return out.withColumn("_r", recent).filter(F.col("_r") <= n).drop("_r")


def read_backfill_log(spark, root: str) -> DataFrame:
    return spark.read.schema(BACKFILL_LOG_SCHEMA).parquet(f"{root}/backfill_log")
