"""Stamped CSV folders and JSON-lines round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException

from cardroom.schemas import EVENT
from cardroom.sinks import read_csv_report, stamped_path, write_csv, write_json_lines
from cardroom.sources import read_events

RUN = dt.datetime(2021, 9, 5, 7, 8, 59, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "path,expected",
    [
        ("out/x", "out/2021-09-05_07-08_x"),
        ("out/", "out/2021-09-05_07-08_report"),
        ("x", "2021-09-05_07-08_x"),
        ("s3a://bucket/reports/", "s3a://bucket/reports/2021-09-05_07-08_report"),
        ("s3a://bucket/reports/daily", "s3a://bucket/reports/2021-09-05_07-08_daily"),
        ("/abs/dir/name", "/abs/dir/2021-09-05_07-08_name"),
    ],
)
def test_stamped_path(path, expected):
    assert stamped_path(path, "report", RUN) == expected


def test_stamp_uses_utc():
    local = dt.datetime(2021, 9, 5, 9, 8, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert stamped_path("o/", "r", local) == "o/2021-09-05_07-08_r"


def test_csv_round_trip_keeps_null_empty_quotes_and_trims(spark, tmp_path):
    df = spark.createDataFrame(
        [(None, "a", 1), ("", "b", 2), ("  padded ", "c", 3), ('say "hi", twice', "d", 4)],
        "location string, type string, games long",
    )
    folder = write_csv(df, str(tmp_path) + "/", name="stats_for_region", run_time=RUN)
    assert folder.endswith("/2021-09-05_07-08_stats_for_region")
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 1
    back = {r["type"]: r for r in read_csv_report(spark, folder).collect()}
    assert back["a"]["location"] is None
    assert back["b"]["location"] == ""
    assert back["c"]["location"] == "padded"
    assert back["d"]["location"] == 'say "hi", twice'
    assert back["d"]["games"] == "4"


def test_existing_folder_is_an_error(spark, tmp_path):
    df = spark.range(3)
    write_csv(df, str(tmp_path) + "/", name="r", run_time=RUN)
    with pytest.raises(AnalysisException):
        write_csv(df, str(tmp_path) + "/", name="r", run_time=RUN)


def test_parallel_csv_has_header_in_every_part(spark, tmp_path):
    folder = write_csv(spark.range(0, 100, 1, 4), str(tmp_path / "many"), single_file=False, run_time=RUN)
    parts = glob.glob(os.path.join(folder, "part-*.csv"))
    assert len(parts) == 4
    for part in parts:
        with open(part) as f:
            assert f.readline().strip() == "id"
    assert read_csv_report(spark, folder).count() == 100


def test_empty_report_still_has_header(spark, tmp_path):
    folder = write_csv(spark.range(0), str(tmp_path) + "/", name="empty", run_time=RUN)
    back = read_csv_report(spark, folder)
    assert back.columns == ["id"] and back.count() == 0


def test_json_lines_round_trip(spark, tmp_path):
    rows = [
        (1, 2, 3, "CALL", dt.datetime(2021, 1, 2, 3, 4, 5)),
        (1, 2, 3, "CALL", dt.datetime(2021, 1, 2, 3, 4, 5)),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "event_id long, game_id long, player_id long, event_type string, event_time timestamp_ntz")
    path = str(tmp_path / "events")
    write_json_lines(df, path)
    text = "".join(open(p).read() for p in glob.glob(path + "/part-*"))
    assert '"event_time":"2021-01-02 03:04:05"' in text and "{}" in text
    back = read_events(spark, path, timeZone="UTC")
    assert back.schema == EVENT
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(AnalysisException):
        write_json_lines(df, path)
    write_json_lines(df.limit(1), path, mode="overwrite")
    assert read_events(spark, path).count() == 1


def test_csv_keeps_line_breaks_and_the_root_slash(spark, tmp_path):
    rows = [("a\nb",), ("c\r\nd",)]
    folder = write_csv(spark.createDataFrame(rows, "x string"), f"{tmp_path}/r")
    assert sorted(map(tuple, read_csv_report(spark, folder).collect())) == rows
    assert stamped_path("/x").startswith("/") and stamped_path("/x").endswith("_x")
