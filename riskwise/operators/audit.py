"""Field-level change audit between consecutive versions of a record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators.versions import FIELDS, with_previous

AUDIT_COLUMNS = ["version_id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]
EXPORT_COLUMNS = ["user_id", "field_changed", "old_value", "new_value", "changed_at"]


def changed_fields(versions: DataFrame) -> DataFrame:
    """One row per field in which a version differs from its ``previous`` one (NULL equals NULL).

    A record's first version is its creation and changes nothing.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("field_changed"), F.col("previous")[f].alias("old_value"),
                               F.col(f).alias("new_value")) for f in FIELDS])
    return (versions.filter("previous IS NOT NULL")
            .select("version_id", "user_id", F.col("updated_at").alias("changed_at"), "changed_by", F.inline(pairs))
            .filter("NOT old_value <=> new_value").select(AUDIT_COLUMNS))


def field_change_audit(versions: DataFrame) -> DataFrame:
    """Audit rows of all saved versions, each compared with the one before it."""
    return changed_fields(with_previous(versions))


def audit_export(audit: DataFrame, day, path: str | None = None) -> DataFrame:
    """One day's changes, five columns in change order; written as header CSV when a path is given.

    There may be several files; in order of their names they hold the changes in order.
    """
    place = F.array_position(F.array(*map(F.lit, FIELDS)), F.col("field_changed"))
    rows = (audit.filter(F.to_date("changed_at") == F.lit(str(day)).cast("date"))
            .orderBy("changed_at", "version_id", place))
    out = rows.select(*EXPORT_COLUMNS)
    if path is not None:
        out.write.mode("errorifexists").option("header", True).csv(path)
    return out


def busiest_day(audit: DataFrame):
    """The day with the most changes, the latest of several; None if nothing changed."""
    row = (audit.groupBy(F.to_date("changed_at").alias("day")).count()
           .orderBy(F.desc("count"), F.desc("day")).first())
    return row and row["day"]
