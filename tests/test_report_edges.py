"""Reports on small hand-made tables read from JSON lines: ties, repeats, nulls, orphans."""

from __future__ import annotations

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from cardroom.plans import reports
from cardroom.sources import read_events, read_games, read_players

# Made-up players: id 2 is recorded for two people, one without a last name.
PLAYERS = [
    {"id": 1, "first_name": "Ada", "last_name": "Stone", "phone": 5551234},
    {"id": 2, "first_name": "Bo", "last_name": "Reed"},
    {"id": 2, "first_name": "Cy", "last_name": None},
    {"id": 3, "first_name": "Di", "last_name": "Vale"},
]
EVENTS = [
    {"event_id": 1, "player_id": 1, "event_type": "CALL", "event_time": "2020-01-05 10:00:00"},
    {"event_id": 1, "player_id": 1, "event_type": "CALL", "event_time": "2020-01-05 10:00:00"},
    {"event_id": 2, "player_id": 1, "event_type": "CALL", "event_time": "2021-01-31 23:59:59"},
    {"event_id": 3, "player_id": 2, "event_type": "CALL", "event_time": "2021-02-01 00:00:00"},
    {"event_id": 4, "player_id": 2, "event_type": "CALL", "event_time": "2021-04-10 12:00:00"},
    {"event_id": 5, "player_id": 3, "event_type": "CALL", "event_time": "2021-04-11 12:00:00"},
    {"event_id": 6, "player_id": 9, "event_type": "FOLD", "event_time": "2020-02-29 08:00:00"},
    {"event_id": 7, "player_id": 9, "event_type": "FOLD", "event_time": "2020-04-01 08:00:00"},
    {"event_id": 8, "player_id": 3, "event_type": "FOLD", "event_time": None},
    {"event_id": None, "player_id": 3, "event_type": "RAISE", "event_time": "2021-01-01 00:00:00"},
]
GAMES = [
    {"game_id": 1, "location": "Reno", "type": "POKER", "started_at": "2021-01-01 00:00:00"},
    {"game_id": 1, "location": "Reno", "type": "OMAHA", "started_at": "2021-01-15 09:00:00"},
    {"game_id": 2, "location": "Reno", "type": "POKER", "started_at": "2021-02-01 00:00:00"},
    {"game_id": 3, "location": "Macau", "type": "POKER", "started_at": "2021-01-10 20:00:00"},
    {"game_id": 4, "location": "Macau", "type": "POKER", "started_at": "2021-01-31 23:59:59"},
    {"game_id": 4, "location": "Macau", "type": "POKER", "started_at": "2021-01-31 23:59:59"},
    {"game_id": 5, "location": None, "type": "BACCARAT", "started_at": None},
]


def _write(folder: str, name: str, rows: list[dict]) -> str:
    path = os.path.join(folder, f"{name}.json")
    with open(path, "w") as out:
        for row in rows:
            out.write(json.dumps(row) + "\n")
    return path


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    events = read_events(spark, _write(folder, "event", EVENTS), timeZone="UTC")
    games = read_games(spark, _write(folder, "game", GAMES), timeZone="UTC")
    players = read_players(spark, _write(folder, "player", PLAYERS))
    return events, games, players


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_top_players_repeats_per_action_and_player_row(tables):
    events, _, players = tables
    out = reports.top_players(events, players, "CALL")
    assert out.columns == ["Player", "CALL_events"]
    assert bag(out) == collections.Counter({("Ada Stone", 2): 3, ("Bo Reed", 2): 2, (None, 2): 2})


def test_top_players_once_per_player_row(tables):
    events, _, players = tables
    out = reports.top_players(events, players, "CALL", per_event=False)
    assert bag(out) == collections.Counter({("Ada Stone", 2): 1, ("Bo Reed", 2): 1, (None, 2): 1})


def test_leader_without_player_row_vanishes_without_runner_up(tables):
    events, _, players = tables
    assert reports.top_players(events, players, "FOLD").count() == 0
    nulled = events.withColumn("player_id", F.when(F.col("player_id") == 9, None).otherwise(F.col("player_id")))
    assert reports.top_players(nulled, players, "FOLD").count() == 0


def test_group_of_null_ids_counts_zero_and_can_lead(tables):
    events, _, players = tables
    assert bag(reports.top_players(events, players, "RAISE")) == collections.Counter({("Di Vale", 0): 1})


def test_no_match_gives_empty_table_with_bigint_count(tables):
    events, _, players = tables
    out = reports.top_players(events, players, "call")
    assert out.count() == 0
    assert out.schema["call_events"].dataType.typeName() == "long"


def test_totals(tables):
    events, _, _ = tables
    assert [tuple(r) for r in reports.player_event_totals(events, "CALL").collect()] == [(2, 5)]
    assert [tuple(r) for r in reports.player_event_totals(events, "none").collect()] == [(None, None)]


def test_month_pivot_discovers_columns_and_merges_years(tables):
    events, _, _ = tables
    out = reports.events_by_month(events)
    assert out.columns == ["event_type", "null", "April", "February", "January"]
    assert bag(out) == collections.Counter(
        {("CALL", None, 2, 1, 3): 1, ("FOLD", 1, 1, 1, None): 1, ("RAISE", None, None, None, 1): 1}
    )


def test_year_pivot(tables):
    events, _, _ = tables
    out = reports.events_by_year(events)
    assert out.columns == ["event_type", "null", "2020", "2021"]
    assert bag(out) == collections.Counter(
        {("CALL", None, 2, 4): 1, ("FOLD", 1, 2, None): 1, ("RAISE", None, None, 1): 1}
    )


def test_calendar_months_fixed(tables):
    events, _, _ = tables
    out = reports.events_by_month_calendar(events)
    assert out.columns[1:] == ["January", "February", "March", "April", "May", "June", "July", "August",
                               "September", "October", "November", "December"]
    rows = {r["event_type"]: r for r in out.collect()}
    assert rows["FOLD"]["February"] == 1 and rows["FOLD"]["April"] == 1 and rows["FOLD"]["January"] is None


def test_unknown_unit_is_rejected_before_work(tables):
    _, games, _ = tables
    with pytest.raises(ValueError):
        reports.game_types_by_calendar(games, "week")
    assert reports.game_types_by_calendar(games, "YEAR").columns == ["type", "null", "2021"]


def test_top_locations_ties_and_null_groups(tables):
    _, games, _ = tables
    assert bag(reports.top_locations(games)) == collections.Counter({("Macau", 2): 1, ("Reno", 2): 1})


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2021-01-01", "2021-02-01", {("Macau", 2): 1}),
        ("2021-01-01", "2021-01-02", {("Reno", 1): 1}),
        ("2021-02-01", "2021-01-01", {}),
        ("2021-01-31 23:59:59", "2021-02-01T00:00:00", {("Macau", 1): 1}),
    ],
)
def test_top_locations_in_half_open_range(tables, start, end, expected):
    _, games, _ = tables
    assert bag(reports.top_locations(games, start, end)) == collections.Counter(expected)


def test_bad_bound_is_rejected(tables):
    _, games, _ = tables
    with pytest.raises(ValueError):
        reports.top_locations(games, "2021-13-45", "2022-01-01")
    with pytest.raises(ValueError):
        reports.top_locations(games, "yesterday", "2022-01-01")


def test_location_stats_without_subtotals(tables):
    _, games, _ = tables
    assert bag(reports.location_stats(games)) == collections.Counter(
        {("Macau", "POKER", 2): 1, ("Reno", "OMAHA", 1): 1, ("Reno", "POKER", 2): 1, (None, "BACCARAT", 1): 1}
    )


def test_top_location_per_type_and_year(tables):
    _, games, _ = tables
    assert bag(reports.top_location_per_type(games)) == collections.Counter(
        {("POKER", "Macau", 2): 1, ("POKER", "Reno", 2): 1, ("OMAHA", "Reno", 1): 1, ("BACCARAT", None, 1): 1}
    )
    assert bag(reports.top_locations_by_year(games)) == collections.Counter({(2021, "Macau", 2): 1, (2021, "Reno", 2): 1})


def test_players_per_event_type(tables):
    events, _, _ = tables
    assert bag(reports.top_players_per_event_type(events)) == collections.Counter(
        {("CALL", 1, 2): 1, ("CALL", 2, 2): 1, ("FOLD", 9, 2): 1, ("RAISE", 3, 0): 1}
    )
