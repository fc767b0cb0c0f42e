"""Permissive parsing of delivered lines, quarantine, file health, re-deliveries and upserts.

Every line below is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from cardroom.plans import feed
from cardroom.schemas import LANDING_LINE
from cardroom.sources import landing

T1 = dt.datetime(2021, 3, 1, 12, 0, 0)
T2 = dt.datetime(2021, 3, 2, 12, 0, 0)
T3 = dt.datetime(2021, 3, 3, 12, 0, 0)

EVENT_A = "landing/2021-03-01/event_aaa.json"
EVENT_B = "landing/2021-03-02/event_bbb.json"
EVENT_C = "landing/2021-03-03/event_ccc.json"
GAME_A = "landing/2021-03-01/game_aaa.json"
PLAYER_A = "landing/2021-03-01/player_aaa.json"

LINES_A = [
    '{"event_id": 1, "game_id": 10, "player_id": 100, "event_type": "CALL", "event_time": "2021-03-01 11:00:00"}',
    '{"event_time": "2021-03-01T11:05:00", "event_type": "FOLD", "player_id": 101, "game_id": 10, "event_id": 2}',
    '  {"event_id": 3, "game_id": 11, "player_id": 100, "event_type": "CALL", "event_time": 1614596700} \t',
    '{"event_id": "4", "game_id": 12, "player_id": 102, "event_type": 7, "event_time": "2021-03-01 11:10:00"}',
    "",
    "   ",
    "<html><body>not json</body></html>",
    '{"event_id": 5, "game_id": 12, "player_id": 103, "event_type": "RA',
    '{"event_id": 6, "game_id": null, "extra": {"x": 1}}',
    '{"event_id": 9, "game_id": 1} trailing words',
    '{"event_id": 10}{"event_id": 11}',
]
LINES_C = [
    '{"event_id":1,"game_id":10,"player_id":100,"event_type":"RAISE","event_time":"2021-03-01 11:00:09"}',
    '{"event_id": 7, "game_id": 13, "player_id": 104, "event_type": "CALL", "event_time": "2021-03-03 09:00:00"}',
]
GAME_LINES = [
    '{"game_id": 10, "location": "Reno", "type": "POKER", "started_at": "2021-03-01 10:00:00", "tournament_id": 3}',
    '{"game_id": "x", "location": 5, "type": "poker", "started_at": "2021-03-01 10:00:00"}',
]
PLAYER_LINES = [
    '{"id": 100, "last_name": "Mu\\u00f1oz", "first_name": "Zo\\u00eb", "address": "1 Main St\\nReno", "phone": 5550100}',
    '{"id": 101, "last_name": "Muñoz", "first_name": "Zoë", "email": ""}',
]


def _rows(name, received, lines):
    return [(name, i + 1, received, line) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def delivered(spark):
    rows = (
        _rows(EVENT_A, T1, LINES_A)
        + _rows(EVENT_B, T2, LINES_A)
        + _rows(EVENT_C, T3, LINES_C)
        + _rows(GAME_A, T1, GAME_LINES)
        + _rows(PLAYER_A, T1, PLAYER_LINES)
    )
    return spark.createDataFrame(rows, LANDING_LINE)


def test_event_lines_parse_permissively(delivered):
    out = landing.parse_lines(delivered.where(F.col("file_name") == EVENT_A), "event")
    rows = [tuple(r) for r in out.collect()]
    # Blank lines give no row; everything else gives exactly one.
    assert len(rows) == 9
    by_id = {r[0]: r for r in rows if r[0] is not None}
    assert by_id[1][4] == dt.datetime(2021, 3, 1, 11, 0, 0)
    assert by_id[2][4] == dt.datetime(2021, 3, 1, 11, 5, 0)
    assert by_id[3][4] == dt.datetime(2021, 3, 1, 11, 5, 0)
    assert by_id[6][1:] == (None, None, None, None)
    mistyped = [r for r in rows if r[1] == 12 and r[2] == 102]
    assert mistyped == [(None, 12, 102, "7", dt.datetime(2021, 3, 1, 11, 10, 0))]
    assert rows.count((None, None, None, None, None)) == 4


def test_player_lines_decode_escapes_and_keep_line_breaks(delivered):
    out = landing.parse_lines(delivered, "player").collect()
    first = [r for r in out if r["id"] == 100][0]
    assert first["last_name"] == "Muñoz" and first["first_name"] == "Zoë"
    assert first["address"] == "1 Main St\nReno"
    assert first["phone"] == "5550100"
    second = [r for r in out if r["id"] == 101][0]
    assert second["email"] == "" and second["last_name"] == first["last_name"]


def test_game_lines_keep_number_text_and_null_mistyped_ids(delivered):
    out = {r["type"]: r for r in landing.parse_lines(delivered, "game").collect()}
    assert out["poker"]["game_id"] is None and out["poker"]["location"] == "5"
    assert out["POKER"]["tournament_id"] == 3


def test_bad_lines_are_those_that_lose_information(delivered):
    bad = landing.bad_lines(delivered.where(F.col("file_name").isin(EVENT_A, GAME_A, PLAYER_A)))
    got = sorted((r["file_name"], r["line_no"]) for r in bad.collect())
    assert got == [(EVENT_A, 4), (EVENT_A, 7), (EVENT_A, 8), (EVENT_A, 10), (EVENT_A, 11), (GAME_A, 2)]


def test_file_stats(delivered):
    stats = {r["file_name"]: r for r in landing.file_stats(delivered).collect()}
    a = stats[EVENT_A]
    assert (a["kind"], a["received_at"], a["lines"], a["blank"], a["malformed"]) == ("event", T1, 11, 2, 4)
    assert stats[GAME_A]["malformed"] == 0 and stats[PLAYER_A]["kind"] == "player"


def test_redelivered_files_point_to_the_earliest_copy(delivered, spark):
    # A third copy, later still, and a file that differs in one line only.
    more = spark.createDataFrame(
        _rows("landing/2021-03-04/event_ddd.json", dt.datetime(2021, 3, 4), LINES_A)
        + _rows("landing/2021-03-04/event_eee.json", dt.datetime(2021, 3, 4), LINES_A[:-1] + ["{}"]),
        LANDING_LINE,
    )
    out = landing.redelivered_files(delivered.unionByName(more))
    assert sorted(tuple(r) for r in out.collect()) == [
        (EVENT_B, EVENT_A),
        ("landing/2021-03-04/event_ddd.json", EVENT_A),
    ]


def test_upsert_replaces_by_latest_delivery_and_is_idempotent(spark, delivered):
    actions = spark.createDataFrame(
        [
            (1, 10, 100, "CALL", dt.datetime(2021, 3, 1, 11, 0, 0)),
            (1, 10, 100, "CALL", dt.datetime(2021, 3, 1, 11, 0, 0)),
            (None, 1, 1, "FOLD", None),
            (99, 1, 1, "FOLD", dt.datetime(2020, 1, 1)),
            (99, 1, 1, "FOLD", dt.datetime(2020, 1, 1)),
        ],
        "event_id long, game_id long, player_id long, event_type string, event_time timestamp_ntz",
    )
    merged = feed.upsert_events_from_feed(actions, delivered)
    rows = collections.Counter(tuple(r) for r in merged.collect())
    assert rows[(1, 10, 100, "RAISE", dt.datetime(2021, 3, 1, 11, 0, 9))] == 1
    assert sum(n for r, n in rows.items() if r[0] == 1) == 1
    assert rows[(None, 1, 1, "FOLD", None)] == 1 and rows[(99, 1, 1, "FOLD", dt.datetime(2020, 1, 1))] == 2
    assert rows[(3, 11, 100, "CALL", dt.datetime(2021, 3, 1, 11, 5, 0))] == 1
    again = feed.upsert_events_from_feed(merged, delivered)
    assert collections.Counter(tuple(r) for r in again.collect()) == rows


def test_unmergeable_lines(delivered):
    out = feed.unmergeable_lines(delivered.where(F.col("file_name") == EVENT_A))
    assert sorted(r["line_no"] for r in out.collect()) == [4, 7, 8, 10, 11]


def test_lines_that_are_not_one_object_never_fail_the_job(spark):
    # Made-up broken lines: stray brackets, JSON values that are not objects.
    odd = ["]", "[]", '[{"event_id": 1}]', "null", "123", '"text"', "{", "}{"]
    df = spark.createDataFrame([(EVENT_A, i + 1, T1, line) for i, line in enumerate(odd)], LANDING_LINE)
    rows = [tuple(r) for r in landing.parse_lines(df, "event").collect()]
    assert rows == [(None, None, None, None, None)] * len(odd)
    assert landing.bad_lines(df).count() == len(odd)
    assert landing.file_stats(df).first()["malformed"] == len(odd)


def test_upsert_into_bucketed_table_reads_it_without_a_shuffle(spark, delivered):
    import uuid

    from cardroom.sinks import write_bucketed_table

    name = f"actions_{uuid.uuid4().hex[:8]}"
    actions = spark.createDataFrame(
        [(1, 10, 100, "CALL", dt.datetime(2021, 3, 1, 11, 0, 0)), (None, 1, 1, "FOLD", None),
         (99, 1, 1, "FOLD", dt.datetime(2020, 1, 1)), (99, 1, 1, "FOLD", dt.datetime(2020, 1, 1))],
        "event_id long, game_id long, player_id long, event_type string, event_time timestamp_ntz",
    )
    write_bucketed_table(actions, name, "event_id", 16)
    # A feed too large to broadcast: the merge must then shuffle the feed, not the table.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = feed.upsert_events_from_feed(spark.table(name), delivered)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            merged.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    text = out.getvalue()
    assert "SelectedBucketsCount: 16 out of 16" in text
    tree = text.split("\n\n")[0].splitlines()
    at = [i for i, line in enumerate(tree) if f"Scan parquet spark_catalog.default.{name}" in line]
    assert at and all("Exchange" not in tree[i - 1] for i in at)
    out = feed.upsert_into_table(spark, name, delivered, name + "_v2", 16)
    assert collections.Counter(tuple(r) for r in spark.table(out).collect()) == collections.Counter(
        tuple(r) for r in feed.upsert_events_from_feed(actions, delivered).collect())


def test_integer_times_out_of_range_read_as_null(spark):
    # Made-up event lines with integer times far beyond year 9999.
    lines = ['{"event_id": 1, "event_time": 99999999999999}', '{"event_id": 2, "event_time": -99999999999999}',
             '{"event_id": 3, "event_time": 253402300799}', '{"event_id": 4, "event_time": 1.5e3}']
    df = spark.createDataFrame([(EVENT_A, i + 1, T1, line) for i, line in enumerate(lines)], LANDING_LINE)
    rows = landing.parse_lines(df, "event", keep_flag=True).select(
        "event_id", F.col("event_time").cast("string").alias("t"), "lossy").collect()
    assert [tuple(r) for r in rows] == [
        (1, None, True), (2, None, True), (3, "9999-12-31 23:59:59", False), (4, None, True)]


@pytest.mark.parametrize("line, expected, lossy", [  # made-up lines, each with one thing odd
    ('{"event_type": true}', (None, None, None), True),
    ('{"event_type": {"a": 1}}', (None, None, None), True),
    ('{"event_type": 1.50}', (None, "1.50", None), False),
    ('{"event_time": "10:00:00"}', (None, None, None), True),
    ('{"event_time": "2021"}', (None, None, None), True),
    ('{"event_time": "2021-02-30"}', (None, None, None), True),
    ('{"event_time": "2021-03-01"}', (None, None, "2021-03-01 00:00:00"), False),
    ('{"event_time": "2021-03-01T10:00:00+02:00"}', (None, None, "2021-03-01 08:00:00"), False),
    ('{"event_time": 1623283200000000}', (None, None, None), True),
    ("{'event_id': 3}", (None, None, None), True),
    ('{"event_id": NaN}', (None, None, None), True),
    ('{"event_id": 5}] junk', (None, None, None), True),
    ('{"event_id": 5}{"event_id": 6}', (None, None, None), True),
    (' {"event_id": 5, "event_type": null} ', (5, None, None), False),
])
def test_odd_event_lines(spark, line, expected, lossy):
    rows = spark.createDataFrame([("landing/2021-03-02/event_a.json", 1, line)], "file_name string, line_no long, line string")
    rows = rows.withColumn("received_at", F.lit("2021-03-02").cast("timestamp_ntz"))
    row = landing.parse_lines(rows, "event", keep_flag=True).select(
        "event_id", "event_type", F.col("event_time").cast("string"), "lossy").first()
    assert tuple(row) == (*expected, lossy)
    assert landing.bad_lines(rows).count() == lossy
    whole = line.startswith("{\"") and not line.endswith(("junk", "6}", "NaN}")) or line.startswith(" ")
    assert landing.file_stats(rows).first()["malformed"] == (not whole)


def test_values_keep_their_text_whatever_surrounds_them(spark):
    """Made-up lines whose keys, numbers and objects are easy to mistake."""
    def read(kind, *lines):
        return [list(r[0]) for r in spark.createDataFrame([(x,) for x in lines], "line string").select(landing.parsed("line", kind)).collect()]

    events = read("event", '{"x":{"event_type":5},"event_type":1.50}', '{"event_id":1,"__end":1}', '{"event_id":2,"__end":{"a":"]"}}',
                  '{"event_type":"true","game_id":"7","event_id":3}', '{"event_type":true,"event_id":1.0,"player_id":4}',
                  '{"event_type":{"a":1},"event_id":5}', '{"event_type":"{\\"a\\":1}","event_time":"5"}', '{"event_type":-0,"event_time":5}',
                  '{"event_id":1},{"__end":1}', '{"event_id":1}] x', '{"event_id":12345678901234567890,"event_type":"12"}',
                  '{"event_type":"' + "long \\\\u00e9 " * 9000 + '","event_time":"2021-03-01"}')
    none = [None] * 5
    assert [r[:4] for r in events[:8]] == [
        [None, None, None, "1.50"], [1, None, None, None], [2, None, None, None], [3, None, None, "true"], [None, None, 4, None],
        [5, None, None, None], [None, None, None, '{"a":1}'], [None, None, None, "-0"]]
    assert [r[4] for r in events[6:8]] == [None, dt.datetime(1970, 1, 1, 0, 0, 5)]
    assert events[8:11] == [none, none, [None, None, None, "12", None]]
    assert len(events[11][3]) > 9000 and events[11][4] == dt.datetime(2021, 3, 1)

    players = read("player", '{"id":1,"description":{"b":1,"a":2.50},"phone":06}', '{"id":1,"description":{"b":1,"a":[2.50,"1.50",true]},"phone":6e2}',
                   '{"phone":"06.12","address":-0,"email":false,"id":"1"}')
    assert players == [[None] * 7, [1, None, None, None, None, "6e2", '{"b":1,"a":[2.50,"1.50",true]}'],
                       [None, None, None, "-0", "false", "06.12", None]]
    games = read("game", '{"game_id":1,"started_at":"2021-03-01"}', '{"game_id":1,"started_at":"2021-03-01T10:00:00.5+02:00"}', '{"started_at":true,"type":7.10}')
    assert [g[3] for g in games] == [dt.datetime(2021, 3, 1), dt.datetime(2021, 3, 1, 8, 0, 0, 500000), None] and games[2][2] == "7.10"


def test_lossy_lines_are_those_with_a_value_that_cannot_be_kept(spark):
    lines = {'{"event_id":null,"event_type":"CALL"}': False, '{"event_type":"CALL"}': False, '{"event_id":"1"}': True, '{"event_type":{}}': True,
             '{"event_type":null}': False, '{"event_time":"soon"}': True, '{"event_time":""}': True, '{"event_type":2.50}': False, '{}': False, '{} {}': True}
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", landing.lossy("line", "event").alias("lossy"))
    assert {r["line"]: r["lossy"] for r in found.collect()} == lines
