"""CSV exports come back as they were; what doesn't fit is set aside with a reason."""

import uuid

import pytest

from riskwise.plans.export_jobs import EXPORTED, load_csv_exports
from riskwise.sources.csv_exports import CSV_FORMAT
from riskwise.sources.sinks import read_published
from riskwise.sources.tables import read_table

FORMAT = {**CSV_FORMAT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("data", ["sf0001", "odd_dir"])
def test_loaded_tables_equal_their_source(spark, scratch, request, data):
    ws = f"{scratch}/csv-{uuid.uuid4().hex}"
    source = {name: read_table(spark, request.getfixturevalue(data), name) for name in EXPORTED}
    for name, table in source.items():
        table.repartition(3).write.options(**FORMAT).csv(f"{ws}/csv/{name}")
    for _ in range(2):
        counts = {r.table_name: r[1:] for r in load_csv_exports(spark, f"{ws}/csv", f"{ws}/tables").collect()}
    for name, table in source.items():
        n = table.count()
        assert counts[name] == (n, n, 0)
        assert _same(read_published(spark, f"{ws}/tables", name), table.replace("", None))


# made-up export with odd text and with records that don't fit
HEADER = "user_id,event_type,event_time,plan,revenue"
GOOD = ['1,paid_conversion,2024-01-02T03:04:05.000006,"a, ""b""\r\n c ",12.30', "2,trial_started,2024-01-02 03:04:05, É ,",
        "2,trial_started,2024-01-02 03:04:05, É ,", '3,"line\nbreak",2024-01-02 03:04:05,\\,0.5000']
BAD = ["x,a,2024-01-02 03:04:05,b,1", "4,a,2024-01-02,b,1.005", "5,a,2024-13-02 03:04:05,b,1", "6,a", "7,a,2024-01-02 03:04:05,b,1,more",
       "99999999999999999999,a,2024-01-02 03:04:05,b,1"]


def test_misfits_are_set_aside_with_their_reason(spark, tmp_path):
    (tmp_path / "csv" / "conversions").mkdir(parents=True)
    (tmp_path / "csv" / "conversions" / "a.csv").write_bytes("\n".join([HEADER, *GOOD, *BAD, ""]).encode())
    counts = load_csv_exports(spark, str(tmp_path / "csv"), str(tmp_path / "tables"), ["conversions"]).first()
    assert counts[1:] == (10, 4, 6)
    rows = sorted(read_published(spark, str(tmp_path / "tables"), "conversions").collect(), key=lambda r: r.user_id)
    assert rows[0].plan == 'a, "b"\r\n c ' and rows[0].event_time.microsecond == 6 and str(rows[0].revenue) == "12.30"
    assert rows[1] == rows[2] and rows[1].plan == " É " and rows[1].revenue is None
    assert rows[3].event_type == "line\nbreak" and rows[3].plan == "\\" and str(rows[3].revenue) == "0.50"
    reasons = sorted(r.reason for r in read_published(spark, str(tmp_path / "tables"), "conversions_rejected").collect())
    assert reasons == ["event_time is no timestamp_ntz", "event_time is no timestamp_ntz; revenue is no decimal(18,2)",
                       "user_id is no bigint", "user_id is no bigint", "wrong number of fields", "wrong number of fields"]


def test_a_wrong_header_stops_the_load(spark, tmp_path):
    (tmp_path / "csv" / "conversions").mkdir(parents=True)
    (tmp_path / "csv" / "conversions" / "a.csv").write_text(HEADER.replace("plan,revenue", "revenue,plan") + "\n" + GOOD[1])
    with pytest.raises(Exception, match="(?i)header"):
        load_csv_exports(spark, str(tmp_path / "csv"), str(tmp_path / "tables"), ["conversions"])
