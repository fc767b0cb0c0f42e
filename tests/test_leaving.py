"""Erasing players who are long gone, and the forecast of who stays away."""

from __future__ import annotations

import datetime as dt

from cardroom.plans import leaving
from cardroom.schemas import EVENT
from cardroom.sources.tables import read_entity, read_table
from tests.conftest import assert_same, rows_of


def test_erasing_equals_its_sql(spark, sf001, duck001):
    assert_same(leaving.erase_expired_players(spark, sf001), duck001, leaving.ERASE_EXPIRED_PLAYERS_SQL)


def test_a_second_run_erases_nothing_and_other_rows_stay(spark, sf0001, tmp_path):
    actions = read_entity(spark, sf0001, "game_event", EVENT)
    tables = [read_table(spark, sf0001, name) for name in ("player", "landing_line")]
    first = leaving.erase_players(spark, tables[0], actions, tables[1], f"{tmp_path}/one").collect()
    written = [spark.read.parquet(f"{tmp_path}/one/{name}") for name in ("player", "landing_line")]
    assert all(r["erased"] > 0 for r in first)
    for table, rest, report in zip(tables, written, first):
        assert not rows_of(rest) - rows_of(table) and rest.count() == report["kept"] == table.count() - report["erased"]
    second = leaving.erase_players(spark, written[0], actions, written[1], f"{tmp_path}/two").collect()
    assert [(r["erased"], r["kept"]) for r in second] == [(0, r["kept"]) for r in first]


def test_forecast_ranks_players_who_stay_away_higher(spark, sf001):
    actions = read_entity(spark, sf001, "game_event", EVENT)
    scores = {r["player_id"]: r["churn_score"] for r in leaving.churn_scores(actions).collect()}
    day = dt.datetime(2024, 1, 1)
    came = {r[0] for r in actions.where(actions.event_time >= day).where(actions.event_time < day + dt.timedelta(90)).select("player_id").distinct().collect()}
    seen = actions.where(actions.event_time < day).where(actions.event_time >= day - dt.timedelta(365)).where("player_id IS NOT NULL")
    assert scores.keys() == {r[0] for r in seen.select("player_id").distinct().collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    away, back = ([s for p, s in scores.items() if (p in came) == known] for known in (False, True))
    better = sum((a > b) + 0.5 * (a == b) for a in away for b in back)
    assert better > 0.6 * len(away) * len(back)
    again = leaving.churn_scores(actions.where(actions.event_time < day).unionAll(actions)).collect()
    assert max(abs(scores[r["player_id"]] - r["churn_score"]) for r in again) < 1e-6


def test_without_history_all_scores_are_equal(spark):
    rows = [(1, dt.datetime(2023, 12, 30)), (2, dt.datetime(2023, 12, 31)), (None, dt.datetime(2023, 12, 31)), (3, None)]
    actions = spark.createDataFrame(rows, "player_id long, event_time timestamp_ntz")
    assert {tuple(r) for r in leaving.churn_scores(actions).collect()} == {(1, 0.5), (2, 0.5)}
    assert leaving.churn_scores(actions.limit(0)).count() == 0
