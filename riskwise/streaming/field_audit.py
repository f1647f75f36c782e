"""Field-change audit kept current while versions of records arrive in any order.

Each micro-batch stores the versions that it brought and puts them among the
stored versions of the same users.  A version that arrives late takes its
proper place: it is compared with the version before it, and the version after
it is compared anew.  Each comparison is appended with a revision number, and
the newest revision of a version counts, so rows already emitted are corrected
without being rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.operators.audit import changed_fields
from riskwise.operators.versions import FIELDS, with_neighbour
from riskwise.sources.schemas import USER_VERSIONS
from riskwise.sources.sinks import write_once
from riskwise.streaming.common import DEFAULT_FILES_PER_TRIGGER, batch_dir, read_landing, run_until_caught_up

COLUMNS = ["user_id", "updated_at", "version_id", "changed_by", *FIELDS]
COMPARED = ("user_id long, revision long, updated_at timestamp_ntz, version_id long, changed_by string, name string, email string, "
            "role string, previous struct<name string, email string, role string>")


def _compared(stored: DataFrame, batch_id: int) -> DataFrame:
    """Versions that arrived in a micro-batch or now follow one that did, each with the one before it."""
    users = stored.filter(F.col("batch") == batch_id).select("user_id").distinct().hint("merge")
    key, rest = COLUMNS[:3], [*COLUMNS[3:], "batch"]
    # a version that arrives again changes nothing
    versions = (stored.join(users, "user_id", "left_semi").groupBy(*key).agg(F.min_by(F.struct(*rest), "batch").alias("v"))
                .select(*key, "v.*"))
    before = F.col("previous")
    return (with_neighbour(versions, F.struct(*FIELDS, "batch"), "previous", before=True)
            .filter((F.col("batch") == batch_id) | (before["batch"] == batch_id))
            .select(*COLUMNS, F.lit(batch_id).cast("long").alias("revision"),
                    F.when(before.isNotNull(), F.struct(*[before[f].alias(f) for f in FIELDS])).alias("previous")))


def _process(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*COLUMNS)
        write_once(rows, batch_dir(target, "versions", batch_id))
        stored = (batch.sparkSession.read.schema(f"{rows.schema.toDDL()}, batch long").parquet(f"{target}/versions")
                  .filter(F.col("batch") <= batch_id))
        write_once(_compared(stored, batch_id), batch_dir(target, "compared", batch_id))
    return handle


def run_field_audit(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Compare all versions that landed since the last run, and stop."""
    stream = read_landing(spark, landing, USER_VERSIONS, files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(_process(target))
                        .option("checkpointLocation", checkpoint).queryName("field_audit"))


def audit_rows(spark: SparkSession, target: str) -> DataFrame:
    """Current audit rows: the newest comparison of each version."""
    log = spark.read.schema(COMPARED).parquet(f"{target}/compared")
    newest = log.groupBy("user_id", "version_id").agg(F.max_by(
        F.struct("updated_at", "changed_by", *FIELDS, "previous"), "revision").alias("v"))
    return changed_fields(newest.select("user_id", "version_id", "v.*"))
