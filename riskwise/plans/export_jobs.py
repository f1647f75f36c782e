"""Load CSV exports into typed warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskwise.sources.csv_exports import read_export
from riskwise.sources.schemas import TABLES
from riskwise.sources.sinks import publish_table

#: Tables behind the chargeback dashboard and the email funnel study.
EXPORTED = ["payments", "chargebacks", "funnel_users", "email_events", "conversions"]


def load_csv_exports(spark: SparkSession, folder: str, root: str, tables: list[str] = EXPORTED) -> DataFrame:
    """Load ``<folder>/<table>`` into typed tables of the same name under ``root``.

    Records that don't fit go to ``<table>_rejected`` with their text and the
    reason.  A rerun replaces both.  Returns the rows read, loaded and rejected
    per table.
    """
    counts = []
    for name in tables:
        records = read_export(spark, f"{folder}/{name}", TABLES[name])
        seen, loaded = Observation(), Observation()
        fit = (records.observe(seen, F.count("*").alias("n")).filter("_reason IS NULL").drop("_reason", "_record")
               .observe(loaded, F.count("*").alias("n")))
        publish_table(fit, root, name)
        rejected = seen.get["n"] - loaded.get["n"]
        misfits = records.filter("_reason IS NOT NULL").select(F.col("_reason").alias("reason"), F.col("_record").alias("record"))
        # without misfits there is no need to read the files again
        publish_table(misfits if rejected else misfits.limit(0), root, f"{name}_rejected")
        counts.append((name, seen.get["n"], loaded.get["n"], rejected))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")
