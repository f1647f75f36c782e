"""Application activity log analytics: daily counts, funnels, JSON properties,
gap filling and the resume point of incremental loads.

The log holds exact copies and later versions of rows.  Reports count each
``id`` once, on its latest version, which is picked by a ``max_by``
aggregate (partially aggregated before the shuffle) rather than a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwise.functions import count_where, day, ts
from riskwise.functions.key_filter import with_known_keys

DEFAULT_AS_OF = "2025-01-01 00:00:00"
LOG_COLUMNS = ["id", "user_id", "event_name", "event_type", "entity_id", "entity_type",
               "properties", "session_id", "created_at", "updated_at"]
DEFAULT_FIRST_DAY = "2023-01-01"


def latest_versions(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per id: its version with the latest ``updated_at``.

    Rows that share ``id`` and ``updated_at`` are copies, so any of them is
    the latest version.  Only ``columns`` (default all) are carried.
    """
    cols = columns or LOG_COLUMNS
    keep = [c for c in cols if c != "id"]
    latest = (logs.groupBy("id")
              .agg(F.max_by(F.struct(*keep), F.col("updated_at")).alias("_v")))
    return latest.select("id", *[F.col(f"_v.{c}").alias(c) for c in keep])


def latest_in_range(logs: DataFrame, columns: list[str], start: Column, end: Column | None = None) -> DataFrame:
    """Latest versions whose ``created_at`` lies in [start, end).

    Such an id has a version in the range.  The range is pushed to the scan
    that finds these ids, and by a bitmap of them nearly all other rows leave
    before versions are moved and compared.  Those that slip through fall to
    the last filter.
    """
    inside = F.col("created_at") >= start
    if end is not None:
        inside &= F.col("created_at") < end
    some = with_known_keys(logs.select(*columns), logs.filter(inside), ["id"])
    return latest_versions(some, columns).filter(inside)


def event_counts_daily(logs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Events per day and name with created_at in [as_of - days, as_of)."""
    end = ts(as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    return (latest_in_range(logs, ["id", "event_name", "created_at", "updated_at"], start, end)
            .groupBy(F.to_date("created_at").alias("day"), "event_name")
            .agg(F.count(F.lit(1)).alias("events")))


def user_activity_funnel(logs: DataFrame, as_of=DEFAULT_AS_OF, k: int = 100, days: int = 7) -> DataFrame:
    """Views, carts and purchases per user over the last ``days``; top k by purchases."""
    end = ts(as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    ev = latest_in_range(logs, ["id", "user_id", "event_name", "created_at", "updated_at"], start, end)
    name = F.col("event_name")
    per_user = (ev.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(count_where(name == "page_view").alias("views"),
                                        count_where(name == "add_to_cart").alias("carts"),
                                        count_where(name == "purchase").alias("purchases"))
                .filter(F.col("views") >= 1))
    order = [F.desc("purchases"), F.asc("user_id")]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "views", "carts", "purchases")


def json_member_text(col, key: str):
    """Text of a top-level JSON object member, numbers as written.

    The whole document is parsed, so truncated or invalid JSON gives NULL
    even when the member appears before the damage.  The parser prints
    numbers in a normal form (``12.50`` becomes ``12.5``), so for a number
    the token is taken from the raw text when it denotes the same value.
    """
    import re

    schema = T.StructType([T.StructField(key, T.StringType(), True)])
    parsed = F.from_json(col, schema, {"mode": "PERMISSIVE"})[key]
    token = F.regexp_extract(col, r'"' + re.escape(key) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = token.try_cast("double") == parsed.try_cast("double")
    return F.when(parsed.rlike(r"^-?[0-9]") & F.coalesce(same, F.lit(False)), token).otherwise(parsed)


def events_by_property(logs: DataFrame, key: str = "source", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Event counts per value of one JSON property since yesterday's midnight."""
    since = F.date_sub(F.to_date(ts(as_of)), 1).cast("timestamp_ntz")
    value = F.coalesce(json_member_text(F.col("properties"), key), F.lit(""))
    return (latest_in_range(logs, ["id", "properties", "created_at", "updated_at"], since)
            .groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("events")))


def fill_date_gaps(logs: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Daily event counts per name for every day start..end, zero-filled.

    The spine is generated per event name with ``sequence`` (days x names,
    bounded by the calendar range) and the counts are left-joined to it.
    """
    names = logs.select("event_name").distinct()
    s, e = day(start), day(end)
    spine = names.select(F.explode(F.when(s <= e, F.sequence(s, e))
                                   .otherwise(F.array().cast("array<date>"))).alias("day"),
                         "event_name")
    counts = (latest_in_range(logs, ["id", "event_name", "created_at", "updated_at"],
                              s.cast("timestamp_ntz"), F.date_add(e, 1).cast("timestamp_ntz"))
              .groupBy(F.to_date("created_at").alias("day"), "event_name")
              .agg(F.count(F.lit(1)).alias("events")))
    return (spine.join(counts, ["day", "event_name"], "left")
            .select("day", "event_name", F.coalesce("events", F.lit(0).cast("bigint")).alias("events")))


def next_start_date(logs: DataFrame, as_of=DEFAULT_AS_OF, default=DEFAULT_FIRST_DAY) -> DataFrame:
    """The day after the latest loaded day before date(as_of); ``default`` if none."""
    today = F.to_date(ts(as_of))
    latest = (logs.filter(F.col("created_at") < today.cast("timestamp_ntz"))
              .agg(F.max(F.to_date("created_at")).alias("_d")))
    return latest.select(F.coalesce(F.date_add("_d", 1), day(default)).alias("next_start"))
