"""Change audit and record history, in batch and as a stream that sees versions out of order."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from riskwise.operators.audit import field_change_audit
from riskwise.operators.versions import user_record_history
from riskwise.sources.schemas import USER_VERSIONS
from riskwise.sources.tables import read_table
from riskwise.streaming import field_audit

T0 = dt.datetime(2024, 3, 1, 23, 0)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


# made-up versions: two at one instant, one that only arrives after its successor, one that changes nothing
VERSIONS = [
    (1, 1, "Ann", "a@x.test", "viewer", at(0), "app"),
    (2, 1, "Ann", None, "viewer", at(50), "app"),
    (3, 1, "Ann", "b@x.test", "viewer", at(2), "support"),
    (4, 1, "ann", None, "admin", at(50), "import"),
    (5, 2, None, None, None, at(1), None),
    (6, 2, None, None, None, at(1), "app"),
]


def test_changes_and_periods_of_made_up_versions(spark):
    table = spark.createDataFrame(VERSIONS, USER_VERSIONS)
    changes = {(r.version_id, r.field_changed, r.old_value, r.new_value) for r in field_change_audit(table).collect()}
    assert changes == {(3, "email", "a@x.test", "b@x.test"), (2, "email", "b@x.test", None),
                       (4, "name", "Ann", "ann"), (4, "role", "viewer", "admin")}
    periods = {(r.version_id, r.valid_from, r.valid_to, r.is_current) for r in user_record_history(table).collect()}
    assert periods == {(1, at(0), at(2), False), (3, at(2), at(50), False), (2, at(50), at(50), False),
                       (4, at(50), None, True), (5, at(1), None, True)}


def _stream_equals_batch(spark, scratch, table, parts):
    """Land ``parts`` one after another, with a restart after each."""
    ws = f"{scratch}/audit-{uuid.uuid4().hex}"
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{ws}/landing")
        field_audit.run_field_audit(spark, f"{ws}/landing", f"{ws}/compared", f"{ws}/checkpoint", files_per_trigger=1)
    got, want = field_audit.audit_rows(spark, f"{ws}/compared"), field_change_audit(table)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_corrects_rows_when_versions_arrive_late(spark, scratch):
    order = VERSIONS * 2
    random.Random(3).shuffle(order)
    parts = [spark.createDataFrame(order[i:i + 4], USER_VERSIONS) for i in range(0, 12, 4)]
    _stream_equals_batch(spark, scratch, spark.createDataFrame(VERSIONS, USER_VERSIONS), parts)


def test_stream_equals_batch_in_any_order(spark, scratch, sf0001):
    table = read_table(spark, sf0001, "user_versions")
    share = F.pmod(F.xxhash64("version_id"), F.lit(3))
    _stream_equals_batch(spark, scratch, table, [table.filter(share == i) for i in range(3)])


def test_arrived_versions_are_compared_without_python_per_user(spark, capsys):
    stored = spark.createDataFrame(VERSIONS, USER_VERSIONS).withColumn("batch", F.when(F.col("version_id") == 3, 1).otherwise(0).cast("long"))
    found = field_audit._compared(stored, 1)
    assert {(r.version_id, r.revision, r.previous.email) for r in found.collect()} == {(3, 1, "a@x.test"), (2, 1, "b@x.test")}
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Python" not in plan and "Pandas" not in plan
