"""Every job with a SQL statement of its result equals it over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from cardroom import jobs
from cardroom.plans import activity, feed, quality, reports
from cardroom.sources import landing
from tests.conftest import assert_same, duck

CASES = [
    (jobs.top_players_by_event_type, reports.TOP_PLAYERS_BY_EVENT_TYPE_SQL),
    (jobs.top_players_once, reports.TOP_PLAYERS_ONCE_SQL),
    (jobs.top_players_in_range, reports.TOP_PLAYERS_IN_RANGE_SQL),
    (jobs.player_event_leaders, reports.PLAYER_EVENT_LEADERS_SQL),
    (jobs.player_event_counts, reports.PLAYER_EVENT_COUNTS_SQL),
    (jobs.player_event_totals, reports.PLAYER_EVENT_TOTALS_SQL),
    (jobs.top_players_per_event_type, reports.TOP_PLAYERS_PER_EVENT_TYPE_SQL),
    (jobs.player_activity_pivot, activity.PLAYER_ACTIVITY_PIVOT_SQL),
    (jobs.events_by_month, reports.EVENTS_BY_MONTH_SQL),
    (jobs.events_by_month_calendar, reports.EVENTS_BY_MONTH_CALENDAR_SQL),
    (jobs.events_by_year, reports.EVENTS_BY_YEAR_SQL),
    (jobs.monthly_event_counts, reports.MONTHLY_EVENT_COUNTS_SQL),
    (jobs.game_types_by_month, reports.GAME_TYPES_BY_MONTH_SQL),
    (jobs.game_types_by_year, reports.GAME_TYPES_BY_YEAR_SQL),
    (jobs.top_locations, reports.TOP_LOCATIONS_SQL),
    (jobs.top_locations_in_range, reports.TOP_LOCATIONS_IN_RANGE_SQL),
    (jobs.games_per_location, reports.GAMES_PER_LOCATION_SQL),
    (jobs.location_type_stats, reports.LOCATION_TYPE_STATS_SQL),
    (jobs.top_location_per_type, reports.TOP_LOCATION_PER_TYPE_SQL),
    (jobs.top_locations_by_year, reports.TOP_LOCATIONS_BY_YEAR_SQL),
    (jobs.location_type_stats_by_year, reports.LOCATION_TYPE_STATS_BY_YEAR_SQL),
    (jobs.top_tournaments, reports.TOP_TOURNAMENTS_SQL),
    (jobs.event_type_by_location, activity.EVENT_TYPE_BY_LOCATION_SQL),
    (jobs.players_per_location, activity.PLAYERS_PER_LOCATION_SQL),
    (jobs.events_by_game_type, activity.EVENTS_BY_GAME_TYPE_SQL),
    (jobs.top_games_by_events, activity.TOP_GAMES_BY_EVENTS_SQL),
    (jobs.hourly_event_counts, activity.HOURLY_EVENT_COUNTS_SQL),
    (jobs.late_event_arrivals, jobs.LATE_EVENT_ARRIVALS_SQL),
    (jobs.player_first_last_seen, activity.PLAYER_FIRST_LAST_SEEN_SQL),
    (jobs.game_activity_span, activity.GAME_ACTIVITY_SPAN_SQL),
    (jobs.event_reference_summary, quality.EVENT_REFERENCE_SUMMARY_SQL),
    (jobs.orphan_player_ids, quality.ORPHAN_PLAYER_IDS_SQL),
    (jobs.duplicate_event_ids, quality.DUPLICATE_EVENT_IDS_SQL),
    (jobs.conflicting_game_records, quality.CONFLICTING_GAME_RECORDS_SQL),
    (jobs.conflicting_player_records, quality.CONFLICTING_PLAYER_RECORDS_SQL),
    (jobs.dedup_events, quality.DEDUP_EVENTS_SQL),
    (jobs.ingest_event_lines, landing.EVENT_LINES_SQL),
    (jobs.ingest_game_lines, landing.GAME_LINES_SQL),
    (jobs.ingest_player_lines, landing.PLAYER_LINES_SQL),
    (jobs.quarantine_bad_lines, landing.BAD_LINES_SQL),
    (jobs.landing_file_stats, landing.FILE_STATS_SQL),
    (jobs.redelivered_files, landing.REDELIVERED_FILES_SQL),
    (jobs.upsert_events_from_feed, feed.UPSERT_EVENTS_FROM_FEED_SQL),
    (jobs.top_players_from_landing, jobs.TOP_PLAYERS_FROM_LANDING_SQL),
    (jobs.events_by_month_from_landing, jobs.EVENTS_BY_MONTH_FROM_LANDING_SQL),
    (jobs.top_locations_from_landing, jobs.TOP_LOCATIONS_FROM_LANDING_SQL),
    (jobs.export_report_csv, jobs.EXPORT_REPORT_CSV_SQL),
    (jobs.export_events_json, jobs.EXPORT_EVENTS_JSON_SQL),
    (jobs.export_games_json, jobs.EXPORT_GAMES_JSON_SQL),
    (jobs.export_players_json, jobs.EXPORT_PLAYERS_JSON_SQL),
    (jobs.run_named_report, jobs.RUN_NAMED_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_its_sql_statement(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
# Wide tables list the bucket columns of the sf0.01 tables, so they are left out here.
LONG = {"monthly_event_counts", "top_locations_by_year", "location_type_stats_by_year"}
ODD_CASES = [(job, sql) for job, sql in CASES
             if job.__name__ in LONG or ("month" not in job.__name__ and "year" not in job.__name__)]


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no folder of tables with odd rows")
@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_job_equals_its_sql_statement_on_odd_rows(spark, job, sql):
    assert_same(job(spark, ODD), duck(ODD), sql)
