"""Generate data, write it as JSON lines, run all six reports and read their exports back."""

from __future__ import annotations

import collections
import datetime as dt
import os

from cardroom import jobs
from cardroom.plans import reports
from cardroom.sinks import read_csv_report
from cardroom.sources import synthetic

RUN = dt.datetime(2023, 4, 5, 6, 7, tzinfo=dt.timezone.utc)


def _text_rows(df):
    return collections.Counter(tuple(None if v is None else str(v) for v in r) for r in df.collect())


def test_generate_write_report_export(spark, tmp_path):
    base = str(tmp_path / "generated")
    paths = synthetic.write_all(spark, base, 300, 400, 5000, seed=11)
    events, games, players = jobs.json_inputs_as_tables(spark, paths["event"], paths["game"], paths["player"])
    folders = jobs.run_all(spark, events, games, players, str(tmp_path / "reports") + "/", start="2003-01-01",
                           end="2006-01-01", run_time=RUN)
    assert sorted(os.path.basename(f) for f in folders.values()) == sorted(
        f"2023-04-05_06-07_{name}" for name in ("players_with_most_events", "pivoted_month", "pivoted_year",
                                                 "region_with_most_games", "region_with_most_games_dates",
                                                 "stats_for_region"))
    direct_games = synthetic.games(spark, 400, seed=11)
    assert _text_rows(read_csv_report(spark, folders["stats_for_region"])) == _text_rows(
        reports.location_stats(direct_games))
    assert _text_rows(read_csv_report(spark, folders["region_with_most_games_dates"])) == _text_rows(
        reports.top_locations(direct_games, "2003-01-01", "2006-01-01"))
    assert read_csv_report(spark, folders["pivoted_year"]).columns[0] == "event_type"
