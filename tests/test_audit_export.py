"""Files of the change export."""

from pathlib import Path

from riskwise.operators.audit import audit_export


def test_a_day_is_written_in_ordered_parts(spark, tmp_path):
    changes = spark.range(2000).selectExpr(
        "(id * 7) % 2000 AS user_id", "timestamp'2024-01-02 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, (id * 7) % 2000) AS changed_at",
        "'name' AS field_changed", "'a' AS old_value", "'b' AS new_value", "(id * 7) % 2000 AS version_id")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    audit_export(changes, "2024-01-02", str(tmp_path / "day"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    parts = [p.read_text().splitlines()[1:] for p in sorted(Path(tmp_path / "day").glob("part-*"))]
    assert len(parts) > 1
    assert [int(line.split(",")[0]) for part in parts for line in part] == list(range(2000))
