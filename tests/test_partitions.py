"""Loads that replace only the partitions they touch."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from riskwise.operators import maintenance as MT
from riskwise.plans.activity_jobs import managed_backfill, upsert_activity_logs
from riskwise.sources.sinks import publish_table, read_published, replace_partitions
from riskwise.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(df, condition):
    """Files that hold rows of ``condition``."""
    return {r[0] for r in df.filter(condition).select(F.col("_metadata.file_path")).distinct().collect()}


def test_a_backfill_of_one_day_leaves_all_other_files(spark, scratch, sf0001):
    t, root, day = Tables(spark, sf0001), f"{scratch}/{uuid.uuid4().hex}", dt.date(2024, 11, 20)
    managed_backfill(t.activity_logs, t.sync_control, root, start="2024-11-10", end="2024-11-12")
    before = read_published(spark, root, "activity_copy")
    for _ in range(2):
        managed_backfill(t.activity_logs, t.sync_control, root, start=day, end=day)
    after = read_published(spark, root, "activity_copy")
    other = F.to_date("created_at") != F.lit(day)
    assert _files(before, other) == _files(after, other) and not _files(before, ~other) & _files(after, ~other)
    first = MT.backfill_range(MT.synced_copy(t.activity_logs, t.sync_control), t.activity_logs, "2024-11-10", "2024-11-12")
    assert _same(after, MT.backfill_range(first, t.activity_logs, day, day))


def test_an_upsert_rewrites_only_partitions_with_its_ids(spark, scratch, sf0001):
    logs, root = Tables(spark, sf0001).activity_logs, f"{scratch}/{uuid.uuid4().hex}"
    before = upsert_activity_logs(logs.filter("id < 250"), root, ids_per_part=100)
    after = upsert_activity_logs(logs.filter("id >= 220"), root, ids_per_part=100)
    assert _files(before, "id < 200") == _files(after, "id < 200")
    assert _same(after, MT.upsert(spark.createDataFrame([], logs.schema), logs))


def test_partitions_may_become_empty_and_come_back(spark, scratch):
    root, table = f"{scratch}/{uuid.uuid4().hex}", spark.range(10)
    part = F.col("id") % 3

    def ids():
        return sorted(r.id for r in read_published(spark, root, "t").collect())

    replace_partitions(table, root, "t", part)
    replace_partitions(table.limit(0), root, "t", part, [0, 1])
    assert ids() == [2, 5, 8]
    replace_partitions(table.filter("id = 4"), root, "t", part, [1, 2])
    assert ids() == [4] and read_published(spark, root, "t", parts=[0]).count() == 0
    publish_table(table, root, "t")
    assert ids() == list(range(10))
    with pytest.raises(ValueError):
        replace_partitions(table, root, "t", part, [1])
