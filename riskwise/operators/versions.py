"""Saved versions of records: each with the one before it, and periods of validity.

A record's versions are ordered by ``updated_at``, then ``version_id``, however
late they arrive.  One record may have very many.  Its versions are therefore
split by day: within a day they meet in one task, and between days only each
day's first or last version is passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["name", "email", "role"]
ORDER = ["updated_at", "version_id"]


def with_neighbour(versions: DataFrame, value: Column, name: str, before: bool) -> DataFrame:
    """Add the struct ``value`` of the same user's version before (or after) each row; NULL at the end."""
    days = versions.withColumn("_day", F.to_date("updated_at"))
    step, edge = (F.lag, F.max_by) if before else (F.lead, F.min_by)
    within = Window.partitionBy("user_id", "_day").orderBy(*ORDER)
    between = Window.partitionBy("user_id").orderBy("_day")
    carried = (days.groupBy("user_id", "_day").agg(edge(value, F.struct(*ORDER)).alias("_edge"))
               .select("user_id", "_day", step("_edge").over(between).alias("_carried")))
    return (days.withColumn("_near", step(value).over(within)).join(carried, ["user_id", "_day"])
            .withColumn(name, F.coalesce("_near", "_carried")).drop("_day", "_near", "_carried"))


def with_previous(versions: DataFrame) -> DataFrame:
    """Each version with ``previous``, the fields of the user's version before it (NULL for the first)."""
    columns = ["version_id", "user_id", *FIELDS, "updated_at", "changed_by"]
    return with_neighbour(versions.select(columns), F.struct(*FIELDS), "previous", before=True)


def user_record_history(versions: DataFrame) -> DataFrame:
    """One row per period in which a user's name, email and role stayed the same.

    A version that changes none of them extends the running period.  The
    period ends where the next one starts; the last one is current.  Two
    versions at one instant leave a period of no length.
    """
    same = F.lit(True)
    for field in FIELDS:
        same = same & F.col(field).eqNullSafe(F.col("previous")[field])
    opening = with_previous(versions).filter(F.col("previous").isNull() | ~same).drop("previous")
    periods = with_neighbour(opening, F.struct("updated_at"), "next", before=False)
    return periods.select("version_id", "user_id", *FIELDS, "changed_by", F.col("updated_at").alias("valid_from"),
                          F.col("next.updated_at").alias("valid_to"), F.col("next").isNull().alias("is_current"))
