"""Score signups as they arrive, in place of a per-request scoring service.

The newest saved model (or the rule score) is loaded once when the stream
starts; every micro-batch is validated, scored and written to its own batch
folder together with its rejected rows; a batch replayed after a failure
finds its committed folders and writes nothing twice.  Each batch also leaves
a row that tells how many signups it scored and how long they had waited.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.operators import model as M
from riskwise.operators import signups as S
from riskwise.sources.schemas import SIGNUPS
from riskwise.sources.sinks import exists, write_once
from riskwise.streaming.common import DEFAULT_FILES_PER_TRIGGER, batch_dir, read_landing, run_until_caught_up


def _score(root: str, registry: str | None, as_of):
    found = M.newest_model_if_any(registry)

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = batch.drop("_arrival", "_landed_at")
        write_once(S.rejected_signups(raw), batch_dir(root, "quarantine", batch_id))
        prepared = S.prepare_signups(raw)
        if found is None:
            scored = S.score_signups_with_rules(prepared, as_of)
        else:
            version, _, fitted = found
            scored = S.scored_records(M.with_model_scores(fitted, prepared), F.col("score"), F.lit(version), as_of)
        write_once(scored, batch_dir(root, "scored", batch_id))
        write_once(_latency(batch, root, batch_id), batch_dir(root, "latency", batch_id))
    return handle


def _latency(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """One row on a batch whose scores and rejects are committed."""
    spark = batch.sparkSession
    scored, rejected = (spark.read.parquet(batch_dir(root, part, batch_id)).count() for part in ("scored", "quarantine"))
    waited = F.unix_micros(F.lit(dt.datetime.now(dt.timezone.utc))) - F.unix_micros("_landed_at")
    return batch.agg(
        F.lit(batch_id).cast("long").alias("batch_id"), F.count("*").alias("rows_arrived"),
        F.lit(scored).cast("long").alias("rows_scored"), F.lit(rejected).cast("long").alias("rows_rejected"),
        (F.avg(waited) / 1e6).alias("mean_delay_seconds"), (F.max(waited) / 1e6).alias("max_delay_seconds"))


def run_signup_scoring(spark: SparkSession, landing: str, root: str, checkpoint: str,
                       registry: str | None = None, as_of=S.DEFAULT_AS_OF,
                       files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    stream = read_landing(spark, landing, SIGNUPS, files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(_score(root, registry, as_of))
                        .option("checkpointLocation", checkpoint).queryName("signup_scoring"))


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/scored"
    if not exists(spark, path):
        return spark.createDataFrame([], "user_id string")
    return spark.read.parquet(path).select(*S.SCORED_COLUMNS)


def scoring_latency(spark: SparkSession, root: str) -> DataFrame:
    """Rows and seconds from landing to committed score, per micro-batch."""
    return spark.read.schema("batch_id long, rows_arrived long, rows_scored long, rows_rejected long, mean_delay_seconds double, "
                             "max_delay_seconds double").option("recursiveFileLookup", True).parquet(f"{root}/latency")
