"""Sessions, retention, linked accounts and connected components."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from cardroom.operators.components import connected_components
from cardroom.operators.filters import within
from cardroom.plans import players
from tests.conftest import assert_same, most_joined_rows, shuffled_rows


def test_sessions_and_retention_equal_their_sql(spark, sf001, duck001):
    assert_same(players.player_sessions(spark, sf001), duck001, players.PLAYER_SESSIONS_SQL)
    assert_same(players.player_retention(spark, sf001), duck001, players.PLAYER_RETENTION_SQL)


def test_sessions_go_on_past_midnight(spark):
    """Over one midnight, over three whole days, up to exactly the idle time, and with ids that return the next day."""
    at = lambda day, clock: dt.datetime.fromisoformat(f"2021-03-0{day} {clock}")
    steps = [at(1, "00:00:00") + dt.timedelta(minutes=30 * i) for i in range(150)]
    rows = [(1, at(1, "23:10:00"), 5, 7), (1, at(1, "23:40:00"), 6, 7), (1, at(2, "00:10:00"), 5, 8), (1, at(2, "00:40:01"), 9, None),
            (2, at(3, "23:59:59"), None, 1), (2, at(4, "00:29:59.5"), 3, 1), *((3, t, i % 60, 4) for i, t in enumerate(steps))]
    actions = spark.createDataFrame(rows + rows[:3], "player_id long, event_time timestamp_ntz, event_id long, game_id long")
    want = [(1, at(1, "23:10:00"), at(2, "00:10:00"), 2, 2), (1, at(2, "00:40:01"), at(2, "00:40:01"), 1, 0),
            (2, at(3, "23:59:59"), at(3, "23:59:59"), 0, 1), (2, at(4, "00:29:59.5"), at(4, "00:29:59.5"), 1, 1),
            (3, steps[0], steps[-1], 60, 1)]
    found = players.sessions(actions)
    assert sorted(map(tuple, found.select("player_id", "started_at", "ended_at", "actions", "games").collect())) == want
    days = players.sessions(actions, 3 * 24 * 3600)
    assert {tuple(r)[:1] + tuple(r)[-2:] for r in days.select("player_id", "actions", "games").collect()} == {(1, 3, 2), (2, 1, 1), (3, 60, 1)}


def test_actions_are_dealt_out_once_for_their_sessions(spark, sf001):
    """Ids of sessions are counted where the days' actions lie; only those that pass midnight are moved again."""
    actions = spark.read.parquet(f"{sf001}/game_event.parquet")
    found = players.sessions(actions)
    assert shuffled_rows(found) < 1.5 * actions.count()


def test_a_chain_of_addresses_is_one_group(spark):
    rows = [(9, "A@x "), (7, "a@x"), (7, "b@x"), (3, " B@X"), (5, "c@x"), (None, "c@x"), (6, " "), (8, None)]
    groups = players.accounts_sharing_email(spark.createDataFrame(rows, "id long, email string"))
    assert {tuple(r) for r in groups.collect()} == {(9, 3, 3), (7, 3, 3), (3, 3, 3)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_range_bounds_keep_microseconds_and_zones(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ '2021-01-01 00:00:00.2' AS t")
    assert within(rows, "t", dt.datetime(2021, 1, 1, 0, 0, 0, 500000), "2022-01-01").count() == 0
    east = dt.timezone(dt.timedelta(hours=2))
    assert within(rows, "t", dt.datetime(2021, 1, 1, 2, 0, 0, tzinfo=east), "2022-01-01").count() == 1


def test_exported_players_are_read_back(spark, sf001):
    """Inner line breaks, quotes and commas survive; white space around a value does not."""
    bare = lambda value: value.strip(" \t\r\n") or None if isinstance(value, str) else value
    said = lambda rows: Counter(tuple(map(bare, r)) for r in rows.collect())
    table = spark.read.parquet(f"{sf001}/player.parquet")
    got = players.export_players_csv(spark, sf001)
    assert got.columns == table.columns and said(got) == said(table)


def test_pairs_that_meet_once_are_not_followed_through_all_their_games(spark):
    """Players who meet by chance, some who keep meeting, one who is nearly everywhere, and games that all play."""
    rng = random.Random(6)
    games = {p: {*range(12 if p % 2 else 6), *rng.sample(range(100, 4000), 40)} for p in range(150)}
    for p in range(0, 40, 4):
        games[p + 1] |= set(rng.sample(sorted(games[p]), 15))
    games[999] = set(range(100, 4000, 2))
    rows = [(p, g) for p, some in games.items() for g in some]
    taking = spark.createDataFrame(rows + rows[:500] + [(None, 1), (1, None)], "player_id long, game_id long")
    for least in (1, 2, 10, 13):
        found = players.players_meeting_often(taking, least)
        want = {(a, b, n, len(games[a]), len(games[b])) for a, b in combinations(games, 2) if (n := len(games[a] & games[b])) >= least}
        assert sorted(map(tuple, found.collect())) == sorted(want)
    assert most_joined_rows(players.players_meeting_often(taking, 13)) < 3 * len(rows)


def test_games_are_moved_few_times_to_find_who_keeps_meeting(spark, monkeypatch):
    """Half of the players take part in too few games to meet anybody often."""
    rows = [(p, (p * 7 + i * i) % 3000) for p in range(1000) for i in range(5 if p % 2 else 20)]
    taking = spark.createDataFrame(rows, "player_id long, game_id long")
    moved, write = [], players.materialize
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be copied to all tasks
    monkeypatch.setattr(players, "materialize", lambda df: moved.append(shuffled_rows(df)) or write(df))
    try:
        moved.append(shuffled_rows(players.players_meeting_often(taking)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(moved) < 4 * len(rows)


def test_games_left_out_are_counted_from_one_side(spark, monkeypatch):
    """Tables of players who always meet, so that most of the work is to count what they had left out."""
    rows = [(p, p // 8 * 100 + g) for p in range(400) for g in range(14)]
    taking = spark.createDataFrame(rows, "player_id long, game_id long")
    moved, write = [], players.materialize
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be copied to all tasks
    monkeypatch.setattr(players, "materialize", lambda df: moved.append(shuffled_rows(df)) or write(df))
    try:
        found = players.players_meeting_often(taking)
        moved.append(shuffled_rows(found))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {tuple(r) for r in found.collect()} == {(a, b, 14, 14, 14) for a, b in combinations(range(400), 2) if a // 8 == b // 8}
    assert sum(moved) < 10 * len(rows)
