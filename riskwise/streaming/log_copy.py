"""Continuous, checkpointed copy of the activity log in bounded batches.

Spark's file sink records committed batches in its own log, so a stopped
and restarted copy writes every source row exactly once, and a run with
nothing new adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskwise.sources.schemas import ACTIVITY_LOGS
from riskwise.streaming.common import DEFAULT_FILES_PER_TRIGGER, run_until_caught_up


def run_log_copy(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    stream = (spark.readStream.schema(ACTIVITY_LOGS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    run_until_caught_up(stream.writeStream.format("parquet").option("path", target)
                        .option("checkpointLocation", checkpoint).queryName("activity_log_copy"))


def copied_rows(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ACTIVITY_LOGS).parquet(target)
