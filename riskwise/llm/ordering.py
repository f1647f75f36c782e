"""Global row numbers without a task that sees all rows of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwise.llm.common import written


def numbered(df: DataFrame, within: str, by: list[str]) -> DataFrame:
    """Add ``position``, the row's place from 0 on in its ``within`` group, and the group's ``size``.

    Rows are range-partitioned on both, so a large group spreads over many
    tasks.  Only row counts per range are summed up across ranges.  NULLs come
    first; ``by`` should tell rows apart, as equal ones are numbered anyhow.
    """
    rows = written(df.repartitionByRange(within, *by).sortWithinPartitions(within, *by)
                   .withColumn("_row", F.monotonically_increasing_id()))
    task = F.shiftright("_row", 33)
    counts = rows.groupBy(F.col(within).alias("_group"), task.alias("_task")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy("_group")
    before = F.sum("_n").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("_group", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(group).alias("size"))
    return (rows.join(counts, F.col(within).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
            .withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_group", "_task", "_shift"))
