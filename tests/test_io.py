import os

import pytest
from pyspark.sql import functions as F

from fleetlife.sources import read_csv_by_name, read_telemetry, read_upload_csv, write_csv
from fleetlife.sources.csv import TELEMETRY_TYPES

# Made-up free text for the test, with the characters that break naive CSV handling.
REMARKS = [
    None,
    "plain note",
    '  padded, with "quotes" and a comma  ',
    "line one\nline two\r\nline three",
    "tab\there\tand\tthere",
    "UPPER CASE and ünïcödé, кириллица, 日本語",
    '""',
    "ends with a quote\"",
]


def uploads(spark):
    rows = [(i + 1, 10, f"2025-01-0{1 + i % 5} 00:00:00.123456", 1.0 * i, float("nan") if i == 2 else 0.5, r)
            for i, r in enumerate(REMARKS)]
    df = spark.createDataFrame(rows, "reading_id bigint, upload_id bigint, ts string, sensor_2 double, "
                                     "op_setting_1 double, remarks string")
    return df.withColumn("uploaded_at", F.col("ts").cast("timestamp_ntz")).drop("ts")


def test_upload_csv_round_trip_keeps_text_byte_for_byte(spark, tmp_out):
    df = uploads(spark)
    path = os.path.join(tmp_out, "upload")
    write_csv(df, path)
    back = read_upload_csv(spark, path)
    assert back.columns == df.columns
    got = {r.reading_id: r for r in back.collect()}
    for r in df.collect():
        assert got[r.reading_id].remarks == r.remarks
        assert got[r.reading_id].uploaded_at == r.uploaded_at
    assert got[3].op_setting_1 is None


def test_header_order_differs_between_files(spark, tmp_out):
    base = spark.createDataFrame(
        [(1, 1, 0.5, 0.25), (1, 2, float("nan"), None), (2, 1, -1.0, 3.0)],
        "unit bigint, cycle bigint, sensor_2 double, sensor_3 double")
    path = os.path.join(tmp_out, "telemetry")
    write_csv(base.where("unit = 1").select("sensor_3", "cycle", "sensor_2", "unit"), f"{path}/a")
    write_csv(base.where("unit = 2").select("cycle", "unit", "sensor_3", "sensor_2"), f"{path}/b")
    back = read_telemetry(spark, path)
    assert back.columns == ["unit", "cycle", "sensor_2", "sensor_3"]
    assert dict(back.dtypes) == {"unit": "bigint", "cycle": "bigint", "sensor_2": "double", "sensor_3": "double"}
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [(1, 1, 0.5, 0.25), (1, 2, None, None), (2, 1, -1.0, 3.0)]
    assert list(TELEMETRY_TYPES)[:2] == ["unit", "cycle"]


def test_unknown_columns_keep_inferred_types(spark, tmp_out):
    df = spark.createDataFrame([(1, 2, 7, "x")], "unit bigint, cycle bigint, extra int, note string")
    path = os.path.join(tmp_out, "extra")
    write_csv(df, path)
    back = read_telemetry(spark, path)
    assert dict(back.dtypes)["extra"] == "int" and dict(back.dtypes)["note"] == "string"


def test_missing_path(spark, tmp_out):
    with pytest.raises(FileNotFoundError):
        read_telemetry(spark, os.path.join(tmp_out, "absent"))
    assert read_telemetry(spark, os.path.join(tmp_out, "absent"), missing_ok=True) is None


def test_unknown_columns_get_one_type_over_all_files(spark, tmp_out):
    for name, text in (("a", "unit,extra,size\n1,5,7\n"), ("b", "extra,size,unit\nnote,2.5,2\n")):
        with open(os.path.join(tmp_out, f"{name}.csv"), "w") as f:
            f.write(text)
    got = read_csv_by_name(spark, tmp_out, {"unit": "bigint"})
    assert sorted(tuple(r) for r in got.collect()) == [(1, "5", 7.0), (2, "note", 2.5)]


def test_written_empty_text_is_not_null(spark, tmp_out):
    rows = [(1, ""), (2, None), (3, ' "," \n'), (4, " ")]
    write_csv(spark.createDataFrame(rows, "id long, remarks string"), f"{tmp_out}/out")
    types = {"id": "bigint", "remarks": "string"}
    back = read_csv_by_name(spark, f"{tmp_out}/out", types, multiline=True, keep_empty=True)
    assert sorted(tuple(r) for r in back.collect()) == rows
    assert read_csv_by_name(spark, f"{tmp_out}/out", types, multiline=True).where("remarks is null").count() == 2
