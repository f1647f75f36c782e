"""Velocity alerts on transactions as they arrive.

State is the table of arrived rows (one folder per micro-batch, partitioned
by day).  A new row at time t can change the counts of its user's rows in
[t, t + 24h], i.e. in its own day and the next, so each micro-batch
recomputes only those (user, day) pairs, reading the day before them as
context, with the same skew-safe frame counter as the batch features.
Each micro-batch writes its folders once (a replay after a failure finds
the committed folder and skips it).  Alerts are appended with their batch id; the newest revision of each
arrived row is the current alert, so an alert can be revised upward (more
rows arrive) but is never withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.operators.velocity import trailing_frames
from riskwise.sources.schemas import FRAUD_TRANSACTIONS
from riskwise.sources.sinks import exists, write_once
from riskwise.streaming.common import DEFAULT_FILES_PER_TRIGGER, batch_dir, read_landing, run_until_caught_up

ALERT_COLUMNS = ["transaction_id", "user_id", "created_at", "txn_count_1h", "txn_count_24h",
                 "alert_1h", "alert_24h"]


def _affected(new: DataFrame) -> DataFrame:
    """``user_id, day, changed``: the days whose counts ``new`` rows may change, and those only read before them."""
    after = F.array(*[F.struct(F.date_add("day", n).alias("day"), F.lit(n >= 0).alias("changed")) for n in (-1, 0, 1)])
    return (new.select("user_id", "day").distinct().select("user_id", F.inline(after))
            .groupBy("user_id", "day").agg(F.max("changed").alias("changed")))


def _recount(arrived: DataFrame, new: DataFrame) -> DataFrame:
    """Arrived rows whose counts ``new`` rows may change, with their counts.

    A micro-batch may hold very many users, so their days are joined by a
    shuffle and never gathered in one place.
    """
    days = [row.day for row in _affected(new.select(F.lit(0).alias("user_id"), "day").distinct()).collect() if row.day]
    scope = arrived.filter(F.col("day").isin(days)).join(_affected(new).hint("merge"), ["user_id", "day"])
    return trailing_frames(scope, key="user_id", time_col="created_at", value_col="amount",
                           frames={"1h": 3600, "24h": 86400}, sum_frame="24h",
                           payload=["_arrival", "transaction_id", "user_id", "created_at", "changed"]).filter("changed")


def _process(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("_arrival", "transaction_id", "user_id", "amount", "created_at",
                            F.to_date("created_at").alias("day"))
        write_once(rows, batch_dir(root, "arrived", batch_id), ["day"])
        arrived = (batch.sparkSession.read.schema(f"{rows.drop('day').schema.toDDL()}, batch bigint, day date")
                   .parquet(f"{root}/arrived").filter(F.col("batch") <= batch_id))
        alerts = _recount(arrived, arrived.filter(F.col("batch") == batch_id)).filter(
            (F.col("txn_count_1h") > 5) | (F.col("txn_count_24h") > 20)).select(
            "_arrival", "transaction_id", "user_id", "created_at", "txn_count_1h", "txn_count_24h",
            (F.col("txn_count_1h") > 5).alias("alert_1h"), (F.col("txn_count_24h") > 20).alias("alert_24h"),
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_once(alerts, batch_dir(root, "alerts", batch_id))
    return handle


def run_velocity_alerts(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Process every landed transaction file (bounded batches) and stop."""
    stream = read_landing(spark, landing, FRAUD_TRANSACTIONS, files_per_trigger).filter(
        F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull())
    run_until_caught_up(stream.writeStream.foreachBatch(_process(root))
                        .option("checkpointLocation", checkpoint).queryName("velocity_alerts"))


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Newest revision of every alert raised so far."""
    path = f"{root}/alerts"
    if not exists(spark, path):
        return spark.createDataFrame([], "transaction_id bigint, user_id bigint, created_at timestamp_ntz, "
                                         "txn_count_1h bigint, txn_count_24h bigint, alert_1h boolean, "
                                         "alert_24h boolean")
    log = spark.read.parquet(path)
    latest = log.groupBy("_arrival").agg(F.max_by(F.struct(*ALERT_COLUMNS), F.col("batch_id")).alias("a"))
    return latest.select(*[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS])
