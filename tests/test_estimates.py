"""Estimated distinct counts stay within their error bounds of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardroom import jobs
from cardroom.plans import activity, reports
from cardroom.sources.tables import read_table


def _compare(exact, estimate, keys, exact_col, est_col):
    joined = exact.join(estimate, [exact[k].eqNullSafe(estimate[k]) for k in keys], "full_outer")
    rows = joined.select(exact[exact_col].alias("e"), estimate[est_col].alias("a")).collect()
    assert all(r["e"] is not None and r["a"] is not None for r in rows), "group sets differ"
    for r in rows:
        if r["e"] <= 1:
            assert r["a"] == r["e"]
        else:
            assert abs(r["a"] - r["e"]) <= 0.15 * r["e"]
    errors = [((r["a"] - r["e"]) / r["e"]) ** 2 for r in rows if r["e"] > 100]
    if errors:
        assert (sum(errors) / len(errors)) ** 0.5 <= 0.05


def test_games_per_location(spark, sf001):
    games = read_table(spark, sf001, "game")
    _compare(reports.games_per_location(games), activity.approx_games_per_location(games), ["location"],
             "games", "games_estimate")


def test_player_event_counts(spark, sf001):
    events = read_table(spark, sf001, "game_event")
    _compare(reports.player_event_counts(events), activity.approx_player_event_counts(events), ["player_id"],
             "num_events", "num_events_estimate")


def test_players_by_month(spark, sf001):
    events = read_table(spark, sf001, "game_event")
    dated = events.where(F.col("event_time").isNotNull())
    exact = dated.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        F.count_distinct("player_id").alias("players"))
    _compare(exact, activity.approx_players_by_month(events), ["year", "month"], "players", "players_estimate")


def test_repeated_rows_do_not_change_estimates(spark, sf001):
    games = read_table(spark, sf001, "game")
    once = {r[0]: r[1] for r in activity.approx_games_per_location(games).collect()}
    twice = {r[0]: r[1] for r in activity.approx_games_per_location(games.unionByName(games)).collect()}
    assert once == twice


def test_large_groups_are_estimated_within_bounds(spark):
    import os

    events = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "game_event")
    exact = reports.player_event_counts(events)
    estimate = activity.approx_player_event_counts(events)
    assert exact.agg(F.max("num_events")).first()[0] > 4096
    _compare(exact, estimate, ["player_id"], "num_events", "num_events_estimate")


def test_smaller_sketches_estimate_mid_sized_groups(spark, sf001):
    games = read_table(spark, sf001, "game")
    _compare(reports.games_per_location(games), activity.approx_games_per_location(games, lg_entries=10),
             ["location"], "games", "games_estimate")


def test_top_locations_are_those_with_the_largest_estimate(spark, sf001):
    estimates = {r["location"]: r["games_estimate"] for r in activity.approx_games_per_location(read_table(spark, sf001, "game")).collect()}
    top = max(estimates.values())
    got = jobs.approx_top_locations(spark, sf001).collect()
    assert {tuple(r) for r in got} == {(place, n) for place, n in estimates.items() if n == top} and got
