"""Generated data: repeatable, independent of partitioning, within its ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardroom.schemas import EVENT_TYPES, GAME_TYPES
from cardroom.sources import synthetic


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = synthetic.events(spark, 2000, seed=7)
    b = synthetic.events(spark, 2000, seed=7).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = synthetic.events(spark, 2000, seed=8)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_event_ranges(spark):
    start, end = dt.datetime(2001, 1, 1), dt.datetime(2002, 1, 1)
    df = synthetic.events(spark, 5000, seed=1, start=start, end=end)
    r = df.agg(F.min("event_id"), F.max("event_id"), F.min("game_id"), F.max("game_id"),
               F.min("event_time"), F.max("event_time"), F.count_distinct("event_type")).first()
    assert 1 <= r[0] and r[1] <= synthetic.EVENT_IDS
    assert 1 <= r[2] and r[3] <= synthetic.GAME_IDS
    assert start <= r[4] and r[5] < end
    assert {x[0] for x in df.select("event_type").distinct().collect()} == set(EVENT_TYPES)


def test_games_and_players(spark):
    games = synthetic.games(spark, 3000, seed=3)
    assert {x[0] for x in games.select("type").distinct().collect()} == set(GAME_TYPES)
    t = games.agg(F.min("tournament_id"), F.max("tournament_id")).first()
    assert 1 <= t[0] and t[1] <= synthetic.TOURNAMENT_IDS
    players = synthetic.players(spark, 1000, seed=3)
    assert players.where(F.col("email").isNull() | ~F.col("email").contains("@")).count() == 0
    assert players.select("id").distinct().count() > 900


def test_write_then_read_back(spark, tmp_path):
    paths = synthetic.write_all(spark, str(tmp_path / "gen"), 50, 60, 70, seed=5)
    from cardroom.sources import read_events, read_games, read_players

    assert read_players(spark, paths["player"]).count() == 50
    assert read_games(spark, paths["game"]).count() == 60
    back = read_events(spark, paths["event"], timeZone="UTC")
    want = synthetic.events(spark, 70, seed=5).withColumn("event_time", F.col("event_time").cast("string"))
    got = back.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
