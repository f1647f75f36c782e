"""Affiliate partner sync: landed API pages -> first occurrence per partner ->
cleaned counts and USD amounts -> one flattened snapshot row per partner.

API payloads carry union-typed fields (a count may be a number or a
formatted string; money may be a number, ``[]``, NULL or a one-entry
``{currency: amount}`` object).  Each document is parsed once as a
``VARIANT`` to learn a field's JSON type; objects are re-read from their
JSON text so that the first currency entry keeps its original position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwise.functions import round_half_up, ts

# Static exchange rates to USD used when no live rate is available.
FALLBACK_RATES_TO_USD = {"EUR": 1.10, "GBP": 1.27, "CAD": 0.74, "AUD": 0.66, "JPY": 0.0067}

PARTNER_RECORD = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("created_at", T.StringType()),
    T.StructField("custom_fields", T.MapType(T.StringType(), T.StringType())),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(PARTNER_RECORD)),
    T.StructField("meta", T.StructType([T.StructField("page", T.LongType())])),
])
SNAPSHOT_COLUMNS = ["extraction_date", "partner_id", "name", "email", "status", "joining_date", "country",
                    "website", "signups", "customers", "revenue_usd", "commissions_paid_usd",
                    "commissions_pending_usd", "conversion_rate"]


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per partner record of landed ``{data, meta}`` pages, with page and position."""
    pages = spark.read.schema(PAGE_SCHEMA).json(path)
    return pages.select(F.col("meta.page").alias("page"), F.posexplode("data").alias("position", "r")) \
        .select("page", "position", "r.*")


def dedupe_pages(records: DataFrame, key: str = "id") -> DataFrame:
    """First occurrence of each key in page order (page, then position)."""
    others = [c for c in records.columns if c != key]
    first = records.groupBy(key).agg(
        F.min_by(F.struct(*others), F.struct("page", "position")).alias("_r"))
    return first.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def _json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def clean_number(doc: Column, path: str) -> Column:
    """A count field: strings keep digits and dots, then truncate; numbers truncate."""
    kind = _json_type(doc, path)
    as_text = F.try_variant_get(doc, path, "string")
    cleaned = F.regexp_replace(as_text, r"[^0-9.]", "")
    from_text = cleaned.try_cast("double")
    numeric = F.try_variant_get(doc, path, "double")
    value = (F.when(kind == "STRING", from_text)
             .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), numeric))
    return F.when(F.isnan(value) | F.isnull(value), F.lit(None).cast("bigint")).otherwise(value.cast("bigint"))


def convert_to_usd(raw_json: Column, doc: Column, path: str,
                   rates: dict[str, float] = FALLBACK_RATES_TO_USD) -> tuple[Column, Column]:
    """(amount in USD, rate_missing) of a money field.

    NULL, ``[]`` or any other shape -> 0.0; a number -> rounded to cents;
    ``{currency: amount}`` -> its first entry, rounded to cents before and
    after conversion, with an unknown currency converted at 1.0 and flagged.
    """
    kind = _json_type(doc, path)
    number = round_half_up(F.try_variant_get(doc, path, "double"), 2)
    obj_text = F.get_json_object(raw_json, path)
    entry = F.get(F.map_entries(F.from_json(obj_text, T.MapType(T.StringType(), T.DoubleType()))), 0)
    cur = F.upper(entry["key"])
    table = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(v))])
    rate = F.when(cur == "USD", F.lit(1.0)).otherwise(F.try_element_at(table, cur))
    amount = round_half_up(entry["value"], 2)
    converted = round_half_up(amount * F.coalesce(rate, F.lit(1.0)), 2)
    is_number = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    is_object = kind.startswith("OBJECT")
    usd = F.when(is_number, number).when(is_object & entry.isNotNull(), converted).otherwise(F.lit(0.0))
    missing = F.coalesce(is_object & entry.isNotNull() & rate.isNull(), F.lit(False))
    return F.coalesce(usd, F.lit(0.0)), missing


def unreadable_details(details_json: DataFrame) -> DataFrame:
    """Detail documents that are no valid JSON, such as cut-off responses."""
    return details_json.filter(F.col("payload").isNotNull() & F.try_parse_json("payload").isNull())


def partner_snapshot(records: DataFrame, details_json: DataFrame, as_of,
                     rates: dict[str, float] = FALLBACK_RATES_TO_USD) -> DataFrame:
    """Flattened partner rows: partner fields joined to their cleaned details.

    ``details_json`` has ``partner_id`` and ``payload`` (the detail document
    as JSON text).  A partner whose document can't be read is kept as one
    without figures; :func:`unreadable_details` lists these documents.
    """
    d = details_json.select("partner_id", "payload", F.try_parse_json("payload").alias("_doc"))
    doc, raw = F.col("_doc"), F.col("payload")
    signups = clean_number(doc, "$.referrals.signups")
    customers = clean_number(doc, "$.referrals.customers")
    revenue, rev_missing = convert_to_usd(raw, doc, "$.referrals.revenue", rates)
    paid, paid_missing = convert_to_usd(raw, doc, "$.commissions.paid", rates)
    pending, pend_missing = convert_to_usd(raw, doc, "$.commissions.pending", rates)
    det = d.select("partner_id", signups.alias("signups"), customers.alias("customers"),
                   revenue.alias("revenue_usd"), paid.alias("commissions_paid_usd"),
                   pending.alias("commissions_pending_usd"),
                   (rev_missing | paid_missing | pend_missing).alias("rate_missing"))
    j = records.join(det, records["id"] == det["partner_id"], "left")
    name = F.trim(F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("surname", F.lit(""))))
    rate = F.when(F.col("signups") > 0,
                  round_half_up(F.coalesce(F.col("customers"), F.lit(0)) / F.col("signups") * 100, 2)) \
        .otherwise(F.lit(0.0))
    return j.select(
        ts(as_of).alias("extraction_date"), F.col("id").cast("string").alias("partner_id"), name.alias("name"),
        F.coalesce("email", F.lit("")).alias("email"), F.coalesce("status", F.lit("")).alias("status"),
        F.to_timestamp_ntz("created_at").alias("joining_date"),
        F.coalesce(F.col("custom_fields")["country"], F.lit("")).alias("country"),
        F.coalesce(F.col("custom_fields")["website"], F.lit("")).alias("website"),
        "signups", "customers", F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        F.coalesce("commissions_paid_usd", F.lit(0.0)).alias("commissions_paid_usd"),
        F.coalesce("commissions_pending_usd", F.lit(0.0)).alias("commissions_pending_usd"),
        rate.alias("conversion_rate"), F.coalesce("rate_missing", F.lit(False)).alias("rate_missing"))
