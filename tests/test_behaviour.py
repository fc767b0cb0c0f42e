"""How players act: games at the time, rhythm, patterns before leaving and rolling activity."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from cardroom.plans import behaviour
from cardroom.schemas import EVENT, GAME
from tests.conftest import assert_same, duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["actions_with_their_game", "player_action_rhythm"])
def test_jobs_equal_their_sql(spark, sf001, duck001, name):
    assert_same(getattr(behaviour, name)(spark, sf001), duck001, getattr(behaviour, f"{name.upper()}_SQL"))


def test_patterns_equal_their_sql_however_actions_are_cut_into_blocks(spark, sf0001, monkeypatch):
    _, want = sql_rows(duck(sf0001), behaviour.ACTIONS_BEFORE_LEAVING_SQL.replace("SELECT pattern,", "SELECT pattern::VARCHAR,"))
    for block in (5, 100_000):
        monkeypatch.setattr(behaviour, "PATTERN_BLOCK", block)
        got = behaviour.actions_before_leaving(spark, sf0001).collect()
        assert {("[" + ", ".join(r["pattern"]) + "]", *r[1:]) for r in got} == {(k[0].replace("'", ""), *k[1:]) for k in want}


def test_an_action_takes_the_game_started_last(spark):
    day = lambda d, h=0: dt.datetime(2021, 3, d, h)
    games = [(1, "A", "X", day(1), 1), (1, "B", None, day(1), 1), (1, "B", "X", day(1), None), (1, "C", "X", day(5, 10), 2), (1, "Z", "X", dt.datetime(1970, 1, 1), 3),
             (1, "Y", "X", None, 4), (None, "N", "X", day(1), 5)]
    actions = [(i, g, 7, "CALL", t) for i, (g, t) in enumerate([
        (1, day(1)), (1, day(4)), (1, day(5, 9)), (1, day(5, 10)), (1, day(9)), (1, dt.datetime(2020, 1, 1)), (1, None), (None, day(9)), (2, day(9)),
        (1, dt.datetime(1970, 1, 1))])]
    schema = lambda s: ", ".join(f"{f.name} {'timestamp_ntz' if f.name.endswith(('_time', '_at')) else f.dataType.simpleString()}" for f in s.fields)
    found = behaviour.with_game_at_the_time(spark.createDataFrame(actions * 2, schema(EVENT)), spark.createDataFrame(games * 2, schema(GAME))).collect()
    assert len(found) == 2 * len(actions)
    assert {r["event_id"]: r["location"] for r in found} == dict(enumerate(["B", "B", "B", "C", "C", None, None, None, None, None]))
    assert {r["type"] for r in found if r["location"] == "B"} == {"X"}


@pytest.mark.parametrize("most", [0, 1, 2])
def test_ids_of_many_games_are_looked_up_alike(spark, sf0001, monkeypatch, most):
    monkeypatch.setattr(behaviour, "MANY_GAMES", most)
    assert_same(behaviour.actions_with_their_game(spark, sf0001), duck(sf0001), behaviour.ACTIONS_WITH_THEIR_GAME_SQL)


def test_actions_are_read_once_and_never_sorted_to_find_their_games(spark, sf0001, monkeypatch):
    actions, games = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("game_event", "game"))
    few = behaviour.with_game_at_the_time(actions, games)
    monkeypatch.setattr(behaviour, "may_broadcast", lambda rows: False)
    many = behaviour.with_game_at_the_time(actions, games)
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*event_time#", plan)) == 1
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert rows_of(many) == rows_of(few)


def test_rolling_activity_estimates_exact_counts(spark, sf0001):
    summaries = behaviour.daily_player_sketches(spark.read.parquet(f"{sf0001}/game_event.parquet")).cache()
    acted = defaultdict(set)
    for day, player in duck(sf0001).execute("""SELECT DISTINCT event_time::DATE, player_id FROM game_event WHERE player_id IS NOT NULL
                                               AND event_time <> TIMESTAMP '1970-01-01 00:00:00'""").fetchall():
        acted[day].add(player)
    span = lambda day, n: len(set().union(*(acted.get(day - dt.timedelta(d), ()) for d in range(n))))
    rows = behaviour.rolling_active_players(summaries).collect()
    assert {r["day"] for r in rows} == set(acted)
    assert all(r[f"players_{n}"] == pytest.approx(span(r["day"], n), rel=0.15) for r in rows for n in (1, 7, 30))
    last = random.Random(1).choice(sorted(acted))
    assert behaviour.active_players(summaries, last - dt.timedelta(400), last) == pytest.approx(span(last, 401), rel=0.15)
    assert behaviour.active_players(summaries, dt.date(1900, 1, 1), dt.date(1900, 2, 1)) == 0


def test_empty_actions_give_empty_results(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/game_event.parquet").limit(0)
    for job in (behaviour.action_rhythm, behaviour.patterns_before_leaving, behaviour.daily_player_sketches):
        assert not rows_of(job(none))
