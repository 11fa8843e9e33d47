"""Schema checks, strict CSV series reading and CSV output."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException

from spanwatch.functions.columns import parse_decimal_text, parse_event_time
from spanwatch.plans import monitoring
from spanwatch.sources.sinks import write_table
from spanwatch.sources.tables import MissingColumnsError, is_stored, read_if_stored, read_series_csv


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("a", 1, None)], "bridge_id string, fix_id long, x double")
    with pytest.raises(MissingColumnsError) as err:
        monitoring.gnss_fixes(df)
    assert "timestamp" in str(err.value) and "z" in str(err.value)
    insar = spark.createDataFrame([("a", 1)], "bridge_id string, obs_id long")
    with pytest.raises(MissingColumnsError):
        monitoring.insar_observations(insar)


def test_alignment_skips_absent_inputs(spark):
    fused = spark.createDataFrame(
        [("a", 1, None, 1.0, 2.0, 3.0)],
        "bridge_id string, fix_id long, timestamp timestamp_ntz, gnss_dz_mm double, los_disp_norm double, fused_disp double",
    )
    out = monitoring.align_features(fused, None, None, None)
    assert out.columns[:3] == ["bridge_id", "fix_id", "timestamp"]
    assert out.first().sensor_strain_ue is None


def test_csv_series_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/gnss.csv", "w") as fh:
        fh.write("timestamp,x,y,z,bridge_id,fix_id\n2024-01-01,1000.0,2000.0,50.0,a,1\n2024-01-02,1000.001,2000.0,49.99,a,2\n")
    df = read_series_csv(spark, f"{folder}/gnss.csv", "gnss", ["timestamp", "x", "y", "z"], numeric=["x", "y", "z", "fix_id"])
    df = df.withColumn("fix_id", df.fix_id.cast("long"))
    out = monitoring.gnss_magnitudes(monitoring.gnss_displacement(monitoring.gnss_fixes(df)))
    back = write_table(out, f"{folder}/out", fmt="csv")
    rows = {r.fix_id: r for r in back.collect()}
    assert rows[1].vertical_mm == 0.0 and rows[2].threshold_exceeded == 1


def test_csv_bad_time_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/s.csv", "w") as fh:
        fh.write("timestamp,x\nnot a time,1\n")
    df = read_series_csv(spark, f"{folder}/s.csv", "s", ["timestamp"])
    with pytest.raises(Exception):
        df.collect()


def test_frame_stamp(spark):
    import datetime as dt

    from spanwatch.functions.columns import frame_stamp

    df = spark.createDataFrame([(dt.datetime(2024, 1, 9, 6, 5, 4), 3), (None, 12)], "t timestamp_ntz, i int")
    assert [r.s for r in df.select(frame_stamp("t", "i").alias("s")).collect()] == ["20240109_060504", "idx_0012"]


def test_partitioned_tables_are_replaced_whole_and_keep_text_keys(spark):
    path = tempfile.mkdtemp() + "/table"
    write_table(spark.createDataFrame([("7", 1), ("old", 2)], "bridge_id string, n int"), path, ["bridge_id"])
    stored = write_table(spark.createDataFrame([("007", 1), ("7", 2), ("", 3)], "bridge_id string, n int"), path, ["bridge_id"])
    assert {tuple(r) for r in stored.collect()} == {("007", 1), ("7", 2), ("", 3)}


def test_missing_tables_are_told_from_broken_ones(spark):
    folder = tempfile.mkdtemp()
    assert read_if_stored(spark, folder + "/absent") is None
    assert not is_stored(spark, folder + "/absent") and is_stored(spark, folder)
    with pytest.raises(AnalysisException):
        read_if_stored(spark, folder)


def test_odd_times_and_numbers_are_null(spark):
    texts = ["2024-03-01 10:15:59", "2024-03-01T10:15:60", "2024-03-01 10:15:59\n", "1.5", "1.5\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t"), parse_decimal_text("t")).collect()
    assert [r[0] is not None for r in rows] == [True] + [False] * 5
    assert [r[1] for r in rows] == [None] * 3 + [1.5, None, None]
