"""Erasure job: pseudonymise every personal field of forgotten accounts in all
tables that hold their data, then stamp the accounts as anonymised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.operators import privacy as P
from riskwise.sources.sinks import publish_table, read_published

DEFAULT_SECRET_KEY = "riskwise.erasure.secret"


def erasure_secret(spark, default: str | None = None) -> str:
    """Keyed-hash secret from the session setting ``riskwise.erasure.secret``."""
    value = spark.conf.get(DEFAULT_SECRET_KEY, None) or default
    if not value:
        raise ValueError(f"set {DEFAULT_SECRET_KEY} to pseudonymise accounts")
    return value


def gdpr_erasure(accounts: DataFrame, pii_tables: dict[str, tuple[DataFrame, str, list[str]]],
                 root: str, secret: str, as_of, again: bool = False) -> DataFrame:
    """Publish masked versions of every PII table and of the accounts table.

    ``pii_tables`` maps a table name to (rows, account key column, personal
    fields); ``again`` also covers accounts that were anonymised earlier.
    Returns per table the number of rows that were masked.  The
    mapping is written once and reused by every table.
    """
    spark = accounts.sparkSession
    # rules are checked before any table is written
    for name, (df, key, fields) in pii_tables.items():
        for f in fields:
            P._rule(f)
    publish_table(P.erasure_mapping(accounts, secret, again=again), root, "erasure_mapping")
    mapping = read_published(spark, root, "erasure_mapping")
    ids = mapping.select(F.col("account_id").alias("_acct"))
    counts = []
    for name, (df, key, fields) in pii_tables.items():
        publish_table(P.anonymize_table(df, mapping, key, fields), root, name)
        counts.append(df.join(ids, df[key] == ids["_acct"], "left_semi")
                      .agg(F.count(F.lit(1)).alias("rows_anonymized"))
                      .select(F.lit(name).alias("table_name"), "rows_anonymized"))
    # accounts are stamped last, once every table has been masked
    publish_table(P.mark_anonymized(accounts, mapping, as_of), root, "accounts")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.unionByName(mapping.agg(F.count(F.lit(1)).alias("rows_anonymized"))
                           .select(F.lit("accounts").alias("table_name"), "rows_anonymized"))
