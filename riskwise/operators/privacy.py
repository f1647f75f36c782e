"""Erasure of personal data for accounts that asked to be forgotten.

Pseudonyms come from a keyed SHA-256 of the account id, so the same account
gets the same pseudonym in every table and on every rerun, and rows that
are already masked are simply masked again (idempotent).  The account id
itself is kept: this is pseudonymisation, not deletion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.functions import ts

# Personal-field rules, tried in this order against the column name.
PII_RULES = ["name", "email", "phone", "address"]
FIXED_PHONE = "000-000-0000"
FIXED_ADDRESS = "REDACTED"
ERASED_EMAIL = "deleted@anonymized.local"
ERASED_NAME = "DELETED USER"


class UnknownPiiField(ValueError):
    """A declared personal field matches no masking rule."""


def _digest(account_id: Column, secret: str) -> Column:
    return F.sha2(F.concat(F.lit(secret), F.lit(":"), account_id.cast("string")), 256)


def erasure_mapping(accounts: DataFrame, secret: str, key: str = "account_id", again: bool = False) -> DataFrame:
    """Pseudonyms for forgotten accounts that are not yet anonymised.

    With ``again``, accounts anonymised earlier are included, so that rows
    which an earlier run missed, or a later import brought back, are masked too.
    """
    todo = accounts.filter((F.lower(F.trim("status")) == "forgotten") & (F.lit(again) | F.col("anonymized_at").isNull()))
    h = _digest(F.col(key), secret)
    letters = F.upper(F.translate(F.substring(h, 1, 8), "0123456789abcdef", "ghijklmnopabcdef"))
    return todo.select(
        F.col(key).alias("account_id"),
        F.concat(F.lit("ANON_"), letters).alias("fake_name"),
        F.concat(F.lit("deleted_"), F.substring(h, 9, 8), F.lit("@anonymized.local")).alias("fake_email"),
        F.lit(FIXED_PHONE).alias("fake_phone"),
        F.lit(FIXED_ADDRESS).alias("fake_address"))


def _rule(column: str) -> str:
    low = column.lower()
    for rule in PII_RULES:
        if rule in low:
            return rule
    raise UnknownPiiField(f"no masking rule for personal field {column!r}")


def anonymize_table(df: DataFrame, mapping: DataFrame, key: str, pii_fields: list[str]) -> DataFrame:
    """Replace the personal fields of forgotten accounts' rows; other rows unchanged."""
    rules = {c: _rule(c) for c in pii_fields}
    m = mapping.withColumnRenamed("account_id", "_acct").withColumn("_hit", F.lit(True))
    j = df.join(m, df[key] == m["_acct"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in df.columns:
        if c in rules:
            fake = F.col(f"fake_{rules[c]}").cast(df.schema[c].dataType)
            cols.append(F.when(hit, fake).otherwise(df[c]).alias(c))
        else:
            cols.append(df[c].alias(c))
    return j.select(*cols)


def mark_anonymized(accounts: DataFrame, mapping: DataFrame, as_of, key: str = "account_id") -> DataFrame:
    """Blank every personal field of the mapped accounts and stamp ``anonymized_at`` where it is not set."""
    m = mapping.select(F.col("account_id").alias("_acct"), F.lit(True).alias("_hit"))
    j = accounts.join(m, accounts[key] == m["_acct"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    repl = {"anonymized_at": F.coalesce(accounts["anonymized_at"], ts(as_of).cast(accounts.schema["anonymized_at"].dataType)), "email": F.lit(ERASED_EMAIL), "name": F.lit(ERASED_NAME),
            "phone": F.lit(FIXED_PHONE), "address": F.lit(FIXED_ADDRESS)}
    return j.select(*[F.when(hit, repl[c].cast(accounts.schema[c].dataType)).otherwise(accounts[c]).alias(c)
                      if c in repl else accounts[c].alias(c) for c in accounts.columns])


def erasure_audit(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Personal fields still readable for accounts stamped as anonymised, per system; never the values themselves."""
    masked = {
        "name": (F.col("name") == "DELETED USER") | F.col("name").startswith("ANON_"),
        "email": F.col("email").endswith("@anonymized.local"),
        "phone": F.col("phone") == "000-000-0000",
        "address": F.col("address") == "REDACTED",
    }
    exposed = F.array_compact(F.array(*[F.when((F.col(f) != "") & ~is_masked, F.lit(f)) for f, is_masked in masked.items()]))
    erased = accounts.filter("anonymized_at IS NOT NULL").select("account_id", "anonymized_at")
    held = accounts.filter("anonymized_at IS NOT NULL").select("account_id", F.lit("accounts").alias("system"), F.explode(exposed).alias("field"))
    elsewhere = records.select("account_id", "system", F.explode(exposed).alias("field"))
    return (held.unionByName(elsewhere).groupBy("account_id", "system", "field").agg(F.count("*").alias("exposed_rows"))
            .join(erased, "account_id"))
