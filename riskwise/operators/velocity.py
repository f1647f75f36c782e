"""Trailing time-frame counts and sums per key, robust to very hot keys.

A windowed ``RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW``
partitioned by user puts all rows of one user into one task and re-scans the
frame for every row.  When one user holds a large share of all rows that task
dominates the job.  Here every row *enters* at its time and, for each frame of
length w, *leaves* at ``t + w + 1 microsecond``; entries minus exits up to t is
exactly the number of rows in ``[t - w, t]``.  These running totals are built
on two levels:

* time is cut into slices of some minutes, and each (key, slice) is summed up
  by a partial aggregate; a key's slices, whose number depends on the time
  covered and not on its rows, are then summed up in order;
* within a slice, the running total starts from what the slices before carry in.

No task holds more than one slice of one key, and no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Minutes of one key's rows that a task holds at once.
SLICE_MINUTES = 10


def _plus_us(col: Column, micros: int) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(micros), col)


def _slice_of(at: Column, minutes: int) -> Column:
    day = F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("long")
    return F.floor((day * 1440 + F.hour(at) * 60 + F.minute(at)) / minutes)


def trailing_frames(df: DataFrame, key: str, time_col: str, value_col: str,
                    frames: dict[str, int], sum_frame: str, payload: list[str],
                    slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """Per row of ``df``: counts of same-key rows in ``[t - w, t]`` per frame.

    ``frames`` maps an output suffix to a frame length in seconds, at most a day.
    ``sum_frame`` names the frame over which ``value_col`` is summed (NULL when
    no non-NULL value is in the frame).  Returns the ``payload`` columns plus
    ``txn_count_<suffix>`` for every frame and ``amount_sum_<sum_frame>``.  Rows
    with NULL ``time_col`` get NULL counts; rows with a NULL key are one group.
    """
    for name, seconds in frames.items():
        if not 0 < seconds <= 86_400:
            raise ValueError(f"frame {name} must be between 1 second and 1 day")
    t, value, kept = F.col(time_col), F.col(value_col), F.struct(*payload)
    kept_type = df.select(kept.alias("p")).schema["p"].dataType
    money = df.schema[value_col].dataType
    amount, filled = F.coalesce(value, F.lit(0).cast(money)), value.isNotNull().cast("int")
    totals = [*(f"n_{name}" for name in frames), "amount", "filled"]

    def event(at: Column, names: list[str], sign: int, own: bool) -> Column:
        counted = sum_frame in names
        return F.struct(
            at.alias("at"), (kept if own else F.lit(None).cast(kept_type)).alias("payload"), F.lit(own).alias("own"),
            *[F.lit(sign if name in names else 0).alias(f"n_{name}") for name in frames],
            (amount * sign if counted else F.lit(0)).cast(money).alias("amount"),
            (filled * sign if counted else F.lit(0)).alias("filled"))

    exits = [event(_plus_us(t, seconds * 1_000_000 + 1), [name], -1, False) for name, seconds in frames.items()]
    events = (df.select(F.col(key).alias("_key"), F.inline(F.array(event(t, list(frames), 1, True), *exits)))
              .filter("own OR at IS NOT NULL")
              # rows without a time count for nobody and may go anywhere
              .withColumn("slice", F.coalesce(_slice_of(F.col("at"), slice_minutes), -1 - F.pmod(F.xxhash64("payload"), F.lit(1000)))))

    before = Window.partitionBy("_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.filter("at IS NOT NULL").groupBy("_key", "slice")
               .agg(F.max("own").alias("needed"), *[F.sum(c).alias(c) for c in totals])
               .select("_key", "slice", "needed", *[F.sum(c).over(before).alias(c) for c in totals])
               .filter(F.col("needed") & F.col("filled").isNotNull())
               .select("_key", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast(kept_type).alias("payload"),
                       F.lit(False).alias("own"), *totals, "slice"))
    # what is carried in has no time and so comes first
    upto = (Window.partitionBy("_key", "slice").orderBy("at")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.unionByName(carried).select(
        "own", "payload", F.col("at").isNotNull().alias("timed"), *[F.sum(c).over(upto).alias(c) for c in totals]).filter("own")
    return running.select(
        "payload.*",
        *[F.when(F.col("timed"), F.col(f"n_{name}")).cast("bigint").alias(f"txn_count_{name}") for name in frames],
        F.when(F.col("timed") & (F.col("filled") > 0), F.col("amount")).cast(money).alias(f"amount_sum_{sum_frame}"))
