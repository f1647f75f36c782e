"""Data-quality checks and a rule suite with one verdict.

Each check is one aggregate (or one anti-join) over its table, so a suite
costs a handful of scans no matter how many rules it holds; violating rows
are available from the row-level checks (:func:`check_not_null`,
:func:`check_unique`, :func:`check_accepted_values`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwise.functions import count_where, hours_between, ts

DEFAULT_AS_OF = "2025-01-01 00:00:00"
FRESHNESS_COLUMNS = ["updated_at", "created_at", "_etl_loaded_at", "timestamp"]

# Expected raw transaction schema: column and Spark type name.
TRANSACTION_SCHEMA = [
    ("transaction_id", "bigint"), ("user_id", "bigint"), ("device_id", "bigint"),
    ("amount", "decimal(18,2)"), ("currency", "string"), ("transaction_type", "string"),
    ("payment_method", "string"), ("status", "string"), ("is_successful", "boolean"),
    ("ip_address", "string"), ("country_code", "string"), ("city", "string"),
    ("created_at", "timestamp_ntz"), ("processed_at", "timestamp_ntz"), ("_loaded_at", "timestamp_ntz"),
]
TRANSACTION_STATUSES = ["pending", "completed", "failed", "cancelled"]
ACCOUNT_STATUSES = ["active", "suspended", "banned", "deleted"]

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("observed", T.StringType()),
])


def check_schema(df: DataFrame, expected: list[tuple[str, str]] = TRANSACTION_SCHEMA) -> DataFrame:
    """Expected columns against actual types (no data is read)."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(name, typ, actual.get(name), "passed" if actual.get(name) == typ else "failed")
            for name, typ in expected]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string")


def freshness_column(df: DataFrame) -> str | None:
    for c in FRESHNESS_COLUMNS:
        if c in df.columns and isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType,
                                                                  T.DateType)):
            return c
    return None


def check_freshness(tables: list[tuple[str, DataFrame, int]], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per table: newest value of its first usable timestamp column against a limit."""
    parts = []
    for name, df, max_hours in tables:
        col = freshness_column(df)
        if col is None:
            parts.append(df.sparkSession.range(1).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("column_used"),
                F.lit(None).cast("timestamp_ntz").alias("latest"),
                F.lit(None).cast("bigint").alias("hours_old"),
                F.lit(max_hours).cast("bigint").alias("max_hours"), F.lit("failed").alias("status")))
            continue
        agg = df.agg(F.max(F.col(col).cast("timestamp_ntz")).alias("latest"))
        hours = hours_between(F.col("latest"), ts(as_of))
        parts.append(agg.select(
            F.lit(name).alias("table_name"),
            F.when(F.col("latest").isNotNull(), F.lit(col)).alias("column_used"), "latest",
            hours.alias("hours_old"), F.lit(max_hours).cast("bigint").alias("max_hours"),
            F.when(hours <= max_hours, "passed").otherwise("failed").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_null_pct(df: DataFrame, column: str = "user_id", max_pct: float = 1.0) -> DataFrame:
    """Share of NULLs in a column against a limit (fails strictly above it)."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), count_where(F.col(column).isNull()).alias("null_rows"))
    pct = F.coalesce(F.lit(100.0) * F.try_divide(F.col("null_rows").cast("double"),
                                                  F.col("total_rows").cast("double")), F.lit(0.0))
    return agg.select("total_rows", "null_rows", pct.alias("null_pct"),
                      F.when(pct > max_pct, "failed").otherwise("passed").alias("status"))


def check_range(df: DataFrame, column: str = "amount", lower=0, upper=1000000) -> DataFrame:
    """Column minimum and maximum against optional inclusive bounds."""
    agg = df.agg(F.min(column).alias("observed_min"), F.max(column).alias("observed_max"))
    ok = F.lit(True)
    if lower is not None:
        ok = ok & F.coalesce(F.col("observed_min") >= F.lit(lower), F.lit(True))
    if upper is not None:
        ok = ok & F.coalesce(F.col("observed_max") <= F.lit(upper), F.lit(True))
    return agg.select("observed_min", "observed_max", F.when(ok, "passed").otherwise("failed").alias("status"))


def check_accepted_values(df: DataFrame, column: str = "status",
                          accepted: list = TRANSACTION_STATUSES) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with row counts."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*accepted)).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def check_duplicates(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key values held by more than one row (NULLs grouped as one value)."""
    keys = keys or ["transaction_id"]
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    agg = dup.agg(F.count(F.lit(1)).alias("duplicated_keys"),
                  F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"))
    return agg.select("duplicated_keys", "extra_rows",
                      F.when(F.col("duplicated_keys") == 0, "passed").otherwise("failed").alias("status"))


def check_unique(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Non-NULL values held by two or more rows, with counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def check_not_null(df: DataFrame, column: str = "email") -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(column).isNull())


def check_references(child: DataFrame, parent: DataFrame, fk: str = "user_id",
                     pk: str = "user_id") -> DataFrame:
    """Distinct non-NULL child keys missing from the parent, with child row counts."""
    keys = (child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("value"))
            .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(pk).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return keys.join(parents, "value", "left_anti")


# --------------------------------------------------------------------------- suite

@dataclass
class TableRules:
    """Declared rules of one table; ``values`` rules only warn."""
    name: str
    schema: list[tuple[str, str]] | None = None
    freshness_hours: int | None = None
    unique_keys: list[str] | None = None
    null_pct: dict[str, float] = field(default_factory=dict)
    ranges: dict[str, tuple] = field(default_factory=dict)
    accepted: dict[str, list] = field(default_factory=dict)


DEFAULT_RULES = [
    TableRules("fraud_transactions", schema=TRANSACTION_SCHEMA, freshness_hours=24,
               unique_keys=["transaction_id"], null_pct={"user_id": 1.0},
               ranges={"amount": (0, 1000000)}, accepted={"status": TRANSACTION_STATUSES}),
    TableRules("fraud_users", null_pct={"email": 0.0}, accepted={"account_status": ACCOUNT_STATUSES}),
    TableRules("activity_logs", freshness_hours=6),
]


def _row(table: str, check: str, column, status: Column, observed: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"), status.alias("status"),
            observed.cast("string").alias("observed")]


def quality_suite(tables: dict[str, DataFrame], rules: list[TableRules] = DEFAULT_RULES,
                  as_of=DEFAULT_AS_OF, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run every declared rule; one result row per check.

    The 'values' rules of a table (NULL share, range, accepted values) are
    fused into one aggregate, and a failing one only warns.  A table with no
    usable timestamp fails its freshness check instead of stopping the run.
    ``stored`` has tables with the schema of their files, where ``tables`` were
    read with a declared one; schema rules look at those.
    """
    spark: SparkSession = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    for r in rules:
        df = tables[r.name]
        if r.schema is not None:
            sc = check_schema((stored or {}).get(r.name, df), r.schema)
            parts.append(sc.agg(count_where(F.col("status") == "failed").alias("bad"),
                                F.sort_array(F.collect_list(F.when(F.col("status") == "failed",
                                                                   F.col("column_name")))).alias("cols"))
                         .select(*_row(r.name, "schema", None,
                                       F.when(F.col("bad") == 0, "passed").otherwise("failed"),
                                       F.concat_ws(",", "cols"))))
        if r.freshness_hours is not None:
            fr = check_freshness([(r.name, df, r.freshness_hours)], as_of)
            col = freshness_column(df)
            parts.append(fr.select(*_row(r.name, "freshness", col, F.col("status"), F.col("hours_old"))))
        if r.unique_keys:
            du = check_duplicates(df, r.unique_keys)
            parts.append(du.select(*_row(r.name, "duplicates", ",".join(r.unique_keys),
                                         F.col("status"), F.col("duplicated_keys"))))
        values = []
        for c, limit in r.null_pct.items():
            pct = F.coalesce(F.lit(100.0) * F.try_divide(count_where(F.col(c).isNull()).cast("double"),
                                                          F.count(F.lit(1)).cast("double")), F.lit(0.0))
            values.append((c, pct > limit, pct))
        for c, (lo, hi) in r.ranges.items():
            bad = F.lit(False)
            if lo is not None:
                bad = bad | F.coalesce(F.min(c) < F.lit(lo), F.lit(False))
            if hi is not None:
                bad = bad | F.coalesce(F.max(c) > F.lit(hi), F.lit(False))
            values.append((c, bad, F.concat_ws("..", F.min(c).cast("string"), F.max(c).cast("string"))))
        for c, acc in r.accepted.items():
            n_bad = F.count_distinct(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*acc), F.col(c)))
            values.append((c, n_bad > 0, n_bad))
        if values:
            one = df.agg(*[x for i, (_, bad, obs) in enumerate(values)
                           for x in (bad.alias(f"b{i}"), obs.cast("string").alias(f"o{i}"))])
            rows = F.array(*[F.struct(*_row(r.name, "values", c,
                                            F.when(F.col(f"b{i}"), "warning").otherwise("passed"),
                                            F.col(f"o{i}")))
                             for i, (c, _, _) in enumerate(values)])
            parts.append(one.select(F.inline(rows)))
    out = parts[0] if parts else spark.createDataFrame([], RESULT_SCHEMA)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(results: DataFrame, top: int = 5) -> DataFrame:
    """Totals, success percentage, one verdict and the first issues of each kind.

    The results table has one row per rule, so collecting issue names into
    arrays is bounded by the number of rules.
    """
    name = F.concat_ws(".", "table_name", "check", "column_name")
    st = F.col("status")
    agg = results.agg(
        F.count(F.lit(1)).alias("total"), count_where(st == "passed").alias("passed"),
        count_where(st == "warning").alias("warnings"), count_where(st == "failed").alias("failed"),
        F.sort_array(F.collect_list(F.when(st == "failed", name))).alias("_f"),
        F.sort_array(F.collect_list(F.when(st == "warning", name))).alias("_w"))
    return agg.select(
        "total", "passed", "warnings", "failed",
        (F.lit(100.0) * F.col("passed") / (F.col("passed") + F.col("failed") + F.lit(0.001))).alias("success_pct"),
        F.when(F.col("failed") > 0, "failed").when(F.col("warnings") > 0, "warning")
        .otherwise("passed").alias("verdict"),
        F.slice("_f", 1, top).alias("failed_checks"), F.slice("_w", 1, top).alias("warning_checks"))
