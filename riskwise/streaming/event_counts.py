"""Running event counts per day and name, kept current as the log streams in.

Each id counts once, on the day and name of its latest version.  Every
micro-batch stores the versions that it brought and looks up what was stored
of the same ids before; where a later version moves an id to another (day,
name), that is a -1 / +1 pair.  These deltas are then folded into the small
counts table, written once per batch from the previous batch's table, so a
replayed batch is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.sources.schemas import ACTIVITY_LOGS
from riskwise.sources.sinks import exists, list_names, write_once
from riskwise.streaming.common import DEFAULT_FILES_PER_TRIGGER, batch_dir, read_landing, run_until_caught_up

DELTA_SCHEMA = "day date, event_name string, delta long"
VERSIONS_SCHEMA = "id long, updated_at timestamp_ntz, day date, event_name string, batch long"
COUNTS_SCHEMA = "day date, event_name string, events long"


def _moves(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store the versions of a micro-batch and return the count moves that they cause."""
    place = F.struct("day", "event_name")
    newest = batch.groupBy("id").agg(F.max_by(F.struct("updated_at", "day", "event_name"), F.struct("updated_at")).alias("v"))
    write_once(newest.select("id", "v.*"), batch_dir(root, "versions", batch_id))

    stored = batch.sparkSession.read.schema(VERSIONS_SCHEMA).parquet(f"{root}/versions")
    fresh = F.col("batch") == batch_id
    # ids mostly grow, so files of earlier batches are skipped by the range of ids in their footers
    ids = stored.filter(fresh).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.bool_or(F.col("id").isNull()).alias("none")).first()
    met = F.col("id").between(ids["first"], ids["last"])
    if ids["none"]:
        met = F.coalesce(met, F.lit(True))
    order = F.struct("updated_at", -F.col("batch"))
    both = (stored.filter((F.col("batch") <= batch_id) & met).groupBy("id").agg(
        F.bool_or(fresh).alias("met"), F.max_by(place, order).alias("now"),
        F.max_by(F.when(~fresh, place), F.when(~fresh, order)).alias("before"))
        .filter("met AND NOT now <=> before"))
    return both.select(F.inline(F.array(
        F.struct("before.day", "before.event_name", F.when(F.col("before").isNotNull(), -1).cast("long").alias("delta")),
        F.struct("now.day", "now.event_name", F.lit(1).cast("long").alias("delta"))))).filter("delta IS NOT NULL")


def _committed_counts(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed counts (optionally of a batch before ``before``)."""
    best = None
    for name in list_names(spark, f"{root}/counts"):
        if not name.startswith("batch="):
            continue
        n = int(name.split("=", 1)[1])
        if (before is None or n < before) and exists(spark, f"{root}/counts/{name}/_SUCCESS"):
            best = name if best is None or n > int(best.split("=", 1)[1]) else best
    return f"{root}/counts/{best}" if best else None


def _fold(root: str):
    def handle(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        target = batch_dir(root, "counts", batch_id)
        if exists(spark, f"{target}/_SUCCESS"):
            return
        # each batch's counts derive from the previous batch's, so a replayed
        # batch recomputes the same table instead of adding its deltas twice
        prev = _committed_counts(spark, root, before=batch_id)
        base = (spark.read.schema(COUNTS_SCHEMA).parquet(prev) if prev
                else spark.createDataFrame([], COUNTS_SCHEMA))
        step = deltas.groupBy("day", "event_name").agg(F.sum("delta").alias("delta"))
        merged = (base.select("day", "event_name", F.col("events").alias("delta"))
                  .unionByName(step).groupBy("day", "event_name")
                  .agg(F.sum("delta").alias("events")).filter(F.col("events") > 0))
        write_once(merged.coalesce(1), target)
    return handle


def run_event_counts(spark: SparkSession, landing: str, root: str, checkpoint: str,
                     files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Process every landed activity-log file and stop."""
    stream = read_landing(spark, landing, ACTIVITY_LOGS, files_per_trigger).select(
        "id", "updated_at", F.to_date("created_at").alias("day"), "event_name")
    fold = _fold(root)
    run_until_caught_up(stream.writeStream.foreachBatch(lambda batch, n: fold(_moves(batch, root, n), n))
                        .option("checkpointLocation", checkpoint).queryName("event_counts"))


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    latest = _committed_counts(spark, root)
    if latest is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(latest)
