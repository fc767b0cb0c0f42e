"""Loading delivered files, folding the change log, player history and players who meet often."""

import datetime as dt
import itertools
import json

import pytest

from cardroom.plans import deliveries, feed, players
from cardroom.schemas import BY_KIND, LANDING_LINE
from cardroom.storage import fresh_dir
from tests.conftest import assert_same

CASES = [
    (deliveries.player_history, deliveries.PLAYER_HISTORY_SQL),
    (deliveries.load_delivered_files, deliveries.LOAD_DELIVERED_FILES_SQL),
    (deliveries.compact_upserted_events, feed.UPSERT_EVENTS_FROM_FEED_SQL),
    (players.frequent_co_players, players.FREQUENT_CO_PLAYERS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_equal_their_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def _landing(spark, files):
    """Delivered lines from (file name, day of May 2021, records); the records are made up for the test."""
    rows = [(name, n, dt.datetime(2021, 5, day), r if isinstance(r, str) else json.dumps(r))
            for name, day, records in files for n, r in enumerate(records, 1)]
    return spark.createDataFrame(rows, LANDING_LINE)


def test_going_back_to_earlier_details_is_a_new_version(spark):
    ann, eve = {"id": 1, "first_name": "Ann"}, {"id": 1, "first_name": "Eve"}
    landing = _landing(spark, [
        ("l/player_a.json", 1, [ann]), ("l/player_b.json", 2, [eve, ann, {"first_name": "Nobody"}]),
        ("l/player_c.json", 3, [eve]), ("l/player_d.json", 4, [ann, " "]), ("l/player_e.json", 5, [eve])])
    found = {(r["first_name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
             for r in deliveries.player_versions(landing).collect()}
    assert found == {("Ann", 1, 3), ("Eve", 3, 4), ("Ann", 4, None)}  # the last file repeats the third
    assert deliveries.player_versions(landing.limit(0)).count() == 0


def test_loading_again_skips_what_was_loaded_and_changes_nothing(spark):
    landing = _landing(spark, [
        ("l/event_a.json", 1, [{"event_id": 1, "event_type": "FOLD"}, {"event_id": 2}, "<html>", ""]),
        ("l/event_b.json", 2, [{"event_id": 1, "event_type": "CALL"}])])
    empty = {kind: spark.createDataFrame([], schema) for kind, schema in BY_KIND.items()}
    tables = empty | {"event": spark.createDataFrame([(1, None, None, "RAISE", None)] * 2 + [(None,) * 5], BY_KIND["event"])}
    first, again = fresh_dir(spark, "load"), fresh_dir(spark, "load")
    report = {r[0]: tuple(r)[1:] for r in deliveries.load_files(spark, landing, tables, first).collect()}
    assert report == {"game_event": (2, 4, 1, 1, 1, 3), "game": (0,) * 6, "player": (0,) * 6}
    assert [r["line"] for r in spark.read.parquet(f"{first}/rejected_lines").collect()] == ["<html>"]

    tables["event"] = spark.read.parquet(f"{first}/game_event")
    assert {(r["event_id"], r["event_type"]) for r in tables["event"].collect()} == {(1, "CALL"), (2, None), (None, None)}
    loaded = spark.read.parquet(f"{first}/loaded_files")
    report = {r[0]: tuple(r)[1:] for r in deliveries.load_files(spark, landing, tables, again, loaded).collect()}
    assert report["game_event"] == (0, 0, 0, 0, 0, 3)


@pytest.mark.parametrize("min_games", [1, 2, 3])
def test_players_meeting_often_equal_all_pairs(spark, min_games):
    played = {p: {g for g in range(12) if g == 0 or (p * g) % 5 < 2 or p == 7} for p in range(1, 9)}  # all play game 0
    rows = [(p, g) for p, games in played.items() for g in games] * 2 + [(None, 1), (1, None)]
    found = players.players_meeting_often(spark.createDataFrame(rows, "player_id long, game_id long"), min_games)
    want = {(a, b, len(x & y), len(x), len(y)) for (a, x), (b, y) in itertools.combinations(played.items(), 2)
            if len(x & y) >= min_games}
    assert {tuple(r) for r in found.collect()} == want
