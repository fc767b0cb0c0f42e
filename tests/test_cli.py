"""The named-report entry point: validation and a full run from JSON lines to CSV."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cardroom import jobs
from cardroom.sinks import read_csv_report


def test_names_are_validated():
    assert jobs.validate_job("event", "get_pivoted_events_type_stats_by_year") == (
        "EVENT", "get_pivoted_events_type_stats_by_year")
    with pytest.raises(ValueError):
        jobs.validate_job("TABLE", "get_region_with_most_games")
    with pytest.raises(ValueError):
        jobs.validate_job("GAME", "get_players_with_most_events")


def test_arguments_are_checked_before_work(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.build_report(spark, "EVENT", "get_players_with_most_events", ["e.json"], ["CALL"])
    with pytest.raises(ValueError):
        jobs.build_report(spark, "EVENT", "get_players_with_most_events", ["e.json", "p.json"], [])
    with pytest.raises(ValueError):
        jobs.build_report(spark, "GAME", "get_region_with_most_games_in_dates", ["g.json"], ["2021-01-01", "soon"])
    with pytest.raises(ValueError):
        jobs.build_report(spark, "GAME", "get_region_with_most_games", [])


def test_run_report_from_json_lines(spark, tmp_path):
    games = tmp_path / "games.json"
    games.write_text("\n".join(json.dumps(r) for r in [
        {"game_id": 1, "location": "Reno", "type": "POKER", "started_at": "2021-01-01 00:00:00"},
        {"game_id": 2, "location": "Reno", "type": "OMAHA", "started_at": "2021-01-02 00:00:00"},
        {"game_id": 3, "location": "Macau", "type": "POKER", "started_at": "2021-01-03 00:00:00"},
    ]) + "\n")
    run = dt.datetime(2022, 5, 6, 7, 8, tzinfo=dt.timezone.utc)
    folder = jobs.run_report(spark, "game", "get_region_with_most_games", [str(games)], str(tmp_path) + "/",
                             run_time=run)
    assert folder == f"{tmp_path}/2022-05-06_07-08_region_with_most_games"
    assert [tuple(r) for r in read_csv_report(spark, folder).collect()] == [("Reno", "2")]
    folder = jobs.run_report(spark, "game", "get_stats_for_each_region", [str(games)], str(tmp_path / "stats"),
                             run_time=run)
    assert folder.endswith("/2022-05-06_07-08_stats") and read_csv_report(spark, folder).count() == 3


def test_command_line_lists_jobs(capsys):
    from cardroom import cli

    assert cli.main(["--scope", "event", "--listjobs"]) == 0
    assert "get_pivoted_events_type_stats_by_month" in capsys.readouterr().out
    with pytest.raises(ValueError):
        cli.main(["--scope", "table", "--listjobs"])
