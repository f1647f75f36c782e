"""Shared stream plumbing: sources, checkpoints and run-to-completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_FILES_PER_TRIGGER = 4


def read_landing(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of ``landing`` in bounded micro-batches.

    Each row carries ``_arrival`` = (file name, row index), a stable identity
    of the arrived row even when the same values arrive twice, and
    ``_landed_at``, the time its file was written.
    """
    from pyspark.sql import functions as F

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    return stream.select("*", F.concat_ws("#", F.col("_metadata.file_name"),
                                          F.col("_metadata.row_index").cast("string")).alias("_arrival"),
                         F.col("_metadata.file_modification_time").alias("_landed_at"))


def run_until_caught_up(writer, timeout_s: int | None = None) -> None:
    """Start a stream writer with an ``availableNow`` trigger and wait for it.

    The query processes everything that has landed (in bounded batches) and
    stops; rerunning it later picks up only new files.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")


def batch_dir(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id:012d}"
