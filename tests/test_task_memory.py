"""Reports that count distinct ids hold only the ids of one partition in a task."""

from __future__ import annotations

import re

import pytest

from cardroom import jobs
from cardroom.operators import links, spread
from tests.conftest import rows_of


def _below(node):
    """The node and all that lie under it."""
    yield node
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        yield from _below(node.executedPlan())
    for i in range(node.children().size()):
        yield from _below(node.children().apply(i))


def _dealt_by(node) -> str:
    """What the nearest shuffle under a node deals its rows by."""
    while node.children().size():
        node = node.children().apply(0)
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            return node.simpleString(1000)
    return ""


@pytest.mark.parametrize("name, ids", [
    ("events_by_game_type", "event_id"),
    ("event_type_by_location", "event_id"),
    ("player_first_last_seen", "value"),
    ("players_per_location", "player_id"),
    ("top_players_per_event_type", "event_id"),
    ("player_activity_pivot", "event_id"),
    ("top_games_by_events", "event_id"),
    ("game_activity_span", "value"),
])
def test_ids_are_dealt_out_before_they_are_held(spark, sf0001, name, ids):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan()
    holding = [node for node in _below(plan) if re.search(rf"Aggregate\(keys?=\[[^\]]*\b{ids}#", node.simpleString(1000))]
    assert holding and all(f"{ids}#" in _dealt_by(node) for node in holding)


def test_partitions_grow_with_the_input(spark, scratch, monkeypatch):
    folder = f"{scratch}/a table of 50% numbers"
    spark.range(0, 100_000, numPartitions=2).write.parquet(folder)
    table = spark.read.parquet(folder)
    assert spread.spread(table, "id").rdd.getNumPartitions() == 8
    monkeypatch.setattr(spread, "PARTITION_BYTES", 10_000)
    assert spread.spread(table, "id").rdd.getNumPartitions() > 16
    assert spread.spread(spark.range(5), "id").rdd.getNumPartitions() == 8


def test_actions_are_not_sorted_to_find_their_games(spark, sf0001, monkeypatch):
    few = rows_of(jobs.players_per_location(spark, sf0001))
    monkeypatch.setattr(links, "BROADCAST_BYTES", 0)
    many = jobs.players_per_location(spark, sf0001)
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert rows_of(many) == few
