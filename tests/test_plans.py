"""Physical plans: filters and columns reach the scan, no Python runs, ties scan once."""

from __future__ import annotations

import contextlib
import io

import pytest

from cardroom import jobs
from cardroom.operators import repeat_rows
from cardroom.plans import reports
from cardroom.sources.tables import read_table
from tests.test_sql_statements import CASES


def executed(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [j for j, _ in CASES] + [jobs.approx_player_event_counts, jobs.approx_top_locations],
                         ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_event_type_filter_and_columns_reach_the_scan(spark, sf001):
    plan = executed(jobs.player_event_counts(spark, sf001))
    assert "EqualTo(event_type,CALL)" in plan
    assert "ReadSchema: struct<event_id:bigint,player_id:bigint,event_type:string>" in plan


def test_range_bounds_are_pushed_as_typed_literals(spark, sf001):
    plan = executed(reports.top_locations(read_table(spark, sf001, "game"), jobs.RANGE_START, jobs.RANGE_END))
    assert "GreaterThanOrEqual(started_at,2021-01-01T00:00)" in plan
    assert "LessThan(started_at,2023-01-01T00:00)" in plan
    assert "ReadSchema: struct<game_id:bigint,location:string,started_at:timestamp_ntz>" in plan
    assert "Batched: true" in plan


def test_ties_filter_on_a_subquery_that_reuses_the_shuffle(spark, sf001):
    df = reports.top_locations(read_table(spark, sf001, "game"))
    df.collect()
    plan = executed(df)
    assert "Window" not in plan
    assert "ReusedExchange" in plan


def test_top_players_scans_actions_once(spark, sf001):
    df = reports.top_players(read_table(spark, sf001, "game_event"), read_table(spark, sf001, "player"), "CALL")
    df.collect()
    plan = executed(df)
    # The maximum's subquery runs on the counting shuffle of the main plan.
    subqueries = plan.split("===== Subqueries =====")[1]
    final = subqueries.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and "Scan parquet" not in final


def test_repeat_rows_spreads_copies_over_tasks(spark):
    df = spark.createDataFrame([("a", 10_000), ("b", 3), ("c", 0)], "k string, n long")
    out = repeat_rows(df, "n", chunk=100, partitions=8)
    per_task = out.rdd.glom().map(len).collect()
    assert sum(per_task) == 10_003
    assert max(per_task) < 10_000
    assert sorted(r["k"] for r in out.groupBy("k").count().collect()) == ["a", "b"]


def test_building_reports_starts_no_job(spark, sf001):
    from cardroom.plans import activity, quality

    events = read_table(spark, sf001, "game_event")
    games = read_table(spark, sf001, "game")
    players = read_table(spark, sf001, "player")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "building plans")
    try:
        reports.top_players(events, players, "CALL")
        reports.top_players_per_event_type(events)
        reports.top_locations(games, "2021-01-01", "2022-01-01")
        reports.top_location_per_type(games)
        activity.event_type_by_location(events, games)
        activity.approx_top_locations(games)
        quality.event_reference_summary(events, players, games)
        quality.duplicate_event_ids(events)
        assert list(tracker.getJobIdsForGroup("build-only")) == []
    finally:
        spark.sparkContext.setJobGroup(None, None)
