"""Runnable jobs over a folder of Parquet tables, and the named-report entry point.

Each job function takes a SparkSession and the folder holding the tables (player, game,
game_event and landing_line, each as <name>.parquet) and returns the job's result as a
DataFrame. Jobs that write (exports, merged tables) write under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, in a new folder per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.functions.time import parse_bound
from cardroom.duckdb_sql import month_cells, parsed_lines_sql, top_with_ties_sql
from cardroom.plans import activity, feed, quality, reports
from cardroom.sinks.export import read_csv_report, write_csv, write_json_lines, write_table
from cardroom.sources import landing as landing_lines
from cardroom.sources.json_lines import read_events, read_games, read_players
from cardroom.schemas import EVENT, GAME, LANDING_LINE, PLAYER
from cardroom.sources.tables import conform, read_entity, read_table
from cardroom.storage import fresh_dir, materialize, require_checkpoint_root

# Example parameters of the range reports.
RANGE_START = "2021-01-01"
RANGE_END = "2023-01-01"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_entity(spark, tables_dir, "game_event", EVENT)


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_entity(spark, tables_dir, "game", GAME)


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_entity(spark, tables_dir, "player", PLAYER)


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_entity(spark, tables_dir, "landing_line", LANDING_LINE)


def export_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Export a report as one header CSV file into a new stamped folder and return its rows.

    The report is first written once to shared storage, so the export and the caller read
    the same computed rows and the input is scanned once. Each call writes under a new
    parent folder, so repeated runs within the same minute never collide.
    """
    require_checkpoint_root(spark)
    rows = materialize(report)
    write_csv(rows, fresh_dir(spark, "reports") + "/", name=name)
    return rows


def _write_new_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write rows as a new Parquet table under shared storage and return the table."""
    return spark.read.parquet(write_table(df, fresh_dir(spark, label)))


# ---------------------------------------------------------------- player reports

def top_players_by_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named players tied for the most distinct CALL actions, once per action row and player row.

    Exported as players_with_most_events.
    """
    report = reports.top_players(_events(spark, tables_dir), _players(spark, tables_dir), "CALL", per_event=True)
    return export_report(spark, report, "players_with_most_events")


def top_players_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named players tied for the most distinct CALL actions, once per player row; exported as players_with_most_events."""
    report = reports.top_players(_events(spark, tables_dir), _players(spark, tables_dir), "CALL", per_event=False)
    return export_report(spark, report, "players_with_most_events")


def top_players_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named CALL leaders over actions timed in [2021-01-01, 2023-01-01), once per player row."""
    return reports.top_players_in_range(
        _events(spark, tables_dir), _players(spark, tables_dir), RANGE_START, RANGE_END, "CALL"
    )


def player_event_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids tied for the most distinct CALL actions, before any name lookup."""
    return reports.player_event_leaders(_events(spark, tables_dir), "CALL")


def player_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CALL actions per player id (null a group of its own)."""
    return reports.player_event_counts(_events(spark, tables_dir), "CALL")


def player_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the largest and the summed per-player distinct CALL counts."""
    return reports.player_event_totals(_events(spark, tables_dir), "CALL")


def top_players_per_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every event type at once, the player ids tied for its most distinct actions."""
    return reports.top_players_per_event_type(_events(spark, tables_dir))


def player_activity_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player id, distinct CALL, FOLD and RAISE actions side by side (0 when none)."""
    return activity.player_activity_pivot(_events(spark, tables_dir))


# ---------------------------------------------------------------- calendar reports

def events_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows per event type and month name, years merged, as a wide table; exported as pivoted_month."""
    return export_report(spark, reports.events_by_month(_events(spark, tables_dir)), "pivoted_month")


def events_by_month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows per event type with the twelve months fixed, January to December."""
    return reports.events_by_month_calendar(_events(spark, tables_dir))


def events_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows per event type and calendar year, as a wide table; exported as pivoted_year."""
    return export_report(spark, reports.events_by_year(_events(spark, tables_dir)), "pivoted_year")


def monthly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows per event type, year and month, years kept apart, in long form."""
    return reports.monthly_event_counts(_events(spark, tables_dir))


def game_types_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows per game type and month name of the start, as a wide table."""
    return reports.game_types_by_calendar(_games(spark, tables_dir), "month")


def game_types_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows per game type and year of the start, as a wide table."""
    return reports.game_types_by_calendar(_games(spark, tables_dir), "year")


# ---------------------------------------------------------------- location reports

def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations tied for the most distinct games; exported as region_with_most_games."""
    return export_report(spark, reports.top_locations(_games(spark, tables_dir)), "region_with_most_games")


def top_locations_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations tied for the most distinct games started in [2021-01-01, 2023-01-01).

    Exported as region_with_most_games_dates.
    """
    report = reports.top_locations(_games(spark, tables_dir), RANGE_START, RANGE_END)
    return export_report(spark, report, "region_with_most_games_dates")


def games_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct games per location, for every location."""
    return reports.games_per_location(_games(spark, tables_dir))


def location_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct games per location and game type that occur; exported as stats_for_region."""
    return export_report(spark, reports.location_stats(_games(spark, tables_dir)), "stats_for_region")


def top_location_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each game type, the locations tied for its most distinct games."""
    return reports.top_location_per_type(_games(spark, tables_dir))


def top_locations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each calendar year of start, the locations tied for the most distinct games."""
    return reports.top_locations_by_year(_games(spark, tables_dir))


def location_type_stats_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct games per start year, location and game type that occur."""
    return reports.location_type_stats_by_year(_games(spark, tables_dir))


def top_tournaments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tournaments tied for the most distinct games; cash games belong to none."""
    return reports.top_tournaments(_games(spark, tables_dir))


# ---------------------------------------------------------------- linked and estimated

def event_type_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct actions per game location and event type, actions linked to games by game id."""
    return activity.event_type_by_location(_events(spark, tables_dir), _games(spark, tables_dir))


def players_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct acting players per game location."""
    return activity.players_per_location(_events(spark, tables_dir), _games(spark, tables_dir))


def events_by_game_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct actions per game type and event type."""
    return activity.events_by_game_type(_events(spark, tables_dir), _games(spark, tables_dir))


def top_games_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games tied for the most distinct actions."""
    return activity.top_games_by_events(_events(spark, tables_dir))


def approx_games_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct games per location, from one pass of sketches."""
    return activity.approx_games_per_location(_games(spark, tables_dir))


def approx_player_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct CALL actions per player id."""
    return activity.approx_player_event_counts(_events(spark, tables_dir), "CALL")


def approx_players_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct acting players per calendar year and month."""
    return activity.approx_players_by_month(_events(spark, tables_dir))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations tied for the most games under estimated counts."""
    return activity.approx_top_locations(_games(spark, tables_dir))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows per hour of event time and event type."""
    return activity.hourly_event_counts(_events(spark, tables_dir))


def player_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player id: first and last action time, distinct games and distinct actions."""
    return activity.player_first_last_seen(_events(spark, tables_dir))


def game_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game id: first and last action time, distinct players and distinct actions."""
    return activity.game_activity_span(_events(spark, tables_dir))


def late_event_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay bands of the delivered event lines, times as wall clock."""
    parsed = feed.as_table_rows(landing_lines.parse_lines(_landing(spark, tables_dir), "event", keep_meta=True))
    return activity.late_event_arrivals(parsed)


# ---------------------------------------------------------------- data quality

def event_reference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: action rows, and those whose player or game cannot be found."""
    return quality.event_reference_summary(
        _events(spark, tables_dir), _players(spark, tables_dir), _games(spark, tables_dir)
    )


def orphan_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids that act but have no player record, with their distinct actions."""
    return quality.orphan_player_ids(_events(spark, tables_dir), _players(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action ids on two or more rows, with row and version counts."""
    return quality.duplicate_event_ids(_events(spark, tables_dir))


def conflicting_game_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ids recorded with two or more different sets of attributes."""
    return quality.conflicting_game_records(_games(spark, tables_dir))


def conflicting_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids recorded with two or more different person records."""
    return quality.conflicting_player_records(_players(spark, tables_dir))


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the action table without whole-row repeats as a new table and return it."""
    return _write_new_table(spark, quality.dedup_events(_events(spark, tables_dir)), "dedup-events")


# ---------------------------------------------------------------- landing lines

def ingest_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered event line read permissively under the fixed event schema."""
    return landing_lines.parse_lines(_landing(spark, tables_dir), "event")


def ingest_game_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered game line read permissively under the fixed game schema."""
    return landing_lines.parse_lines(_landing(spark, tables_dir), "game")


def ingest_player_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered player line read permissively under the fixed player schema."""
    return landing_lines.parse_lines(_landing(spark, tables_dir), "player")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines that lose information to a quarantine folder and return them."""
    return _write_new_table(spark, landing_lines.bad_lines(_landing(spark, tables_dir)), "quarantine")


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: kind, arrival time, lines, blank lines and unparsable lines."""
    return landing_lines.file_stats(_landing(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files whose whole content repeats an earlier file, with that earlier file."""
    return landing_lines.redelivered_files(_landing(spark, tables_dir))


def upsert_events_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered event lines into a new version of the action table and return it.

    Lines that cannot be merged (no event id after parsing) are set aside in a folder beside it.
    """
    parsed = materialize(feed.parsed_feed(_landing(spark, tables_dir)))  # the lines are parsed once for both
    merged = _write_new_table(spark, feed.merge_feed(_events(spark, tables_dir), parsed.where("event_id IS NOT NULL")),
                              "game-event-merged")
    unmerged = parsed.where("event_id IS NULL").select("file_name", "line_no", "received_at", "line")
    write_table(unmerged, fresh_dir(spark, "game-event-unmerged"))
    return merged


def top_players_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named top-players report run from delivered event and player lines, then exported."""
    landing = _landing(spark, tables_dir)
    events = landing_lines.parse_lines(landing, "event")
    players = landing_lines.parse_lines(landing, "player")
    return export_report(spark, reports.top_players(events, players, "CALL", per_event=True),
                         "players_with_most_events")


def events_by_month_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month pivot of delivered event lines, every parsed line counted, then exported."""
    events = feed.as_table_rows(landing_lines.parse_lines(_landing(spark, tables_dir), "event"))
    return export_report(spark, reports.events_by_month(events), "pivoted_month")


def top_locations_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest-location report run from delivered game lines, then exported."""
    report = reports.top_locations(landing_lines.parse_lines(_landing(spark, tables_dir), "game"))
    return export_report(spark, report, "region_with_most_games")


# ---------------------------------------------------------------- exports

def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export location_type_stats into a stamped folder and return what a CSV reader sees there."""
    folder = write_csv(reports.location_stats(_games(spark, tables_dir)), fresh_dir(spark, "export") + "/",
                       name="stats_for_region")
    return read_csv_report(spark, folder)


def export_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the action table as JSON lines and return it read back under the event schema."""
    path = write_json_lines(_events(spark, tables_dir), fresh_dir(spark, "events-json"))
    return read_events(spark, path, timeZone="UTC")


def export_games_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the game table as JSON lines and return it read back under the game schema."""
    path = write_json_lines(_games(spark, tables_dir), fresh_dir(spark, "games-json"))
    return read_games(spark, path, timeZone="UTC")


def export_players_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player table as JSON lines and return it read back under the player schema."""
    path = write_json_lines(_players(spark, tables_dir), fresh_dir(spark, "players-json"))
    return read_players(spark, path)


# ---------------------------------------------------------------- named reports

# Report jobs by scope, under their command-line names, with the default folder name each
# export is stamped with.
REPORT_JOBS = {
    "EVENT": {
        "get_players_with_most_events": "players_with_most_events",
        "get_pivoted_events_type_stats_by_month": "pivoted_month",
        "get_pivoted_events_type_stats_by_year": "pivoted_year",
    },
    "GAME": {
        "get_region_with_most_games": "region_with_most_games",
        "get_region_with_most_games_in_dates": "region_with_most_games_dates",
        "get_stats_for_each_region": "stats_for_region",
    },
}


def validate_job(scope: str, job: str) -> tuple[str, str]:
    """Upper-case the scope and check both names; raise ValueError on unknown ones."""
    key = str(scope).upper()
    if key not in REPORT_JOBS:
        raise ValueError(f"unknown scope {scope!r}; use one of {', '.join(REPORT_JOBS)}")
    if job not in REPORT_JOBS[key]:
        raise ValueError(f"unknown job {job!r} for scope {key}; use one of {', '.join(REPORT_JOBS[key])}")
    return key, job


def _read(spark: SparkSession, kind: str, paths: str | Sequence[str], input_format: str) -> DataFrame:
    if input_format == "json":
        reader = {"event": read_events, "game": read_games, "player": read_players}[kind]
        return reader(spark, paths)
    if input_format == "parquet":
        schema = {"event": EVENT, "game": GAME, "player": PLAYER}[kind]
        return conform(spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths))), schema)
    raise ValueError(f"unknown input format {input_format!r}; use json or parquet")


def build_report(
    spark: SparkSession,
    scope: str,
    job: str,
    inputs: Sequence[str],
    arguments: Sequence[str] = (),
    input_format: str = "json",
) -> tuple[DataFrame, str]:
    """Validate names and arguments, read the inputs and return (report, default export name).

    inputs[0] is the scope's own table (events or games); the players report also needs the
    player input as inputs[1].
    """
    scope, job = validate_job(scope, job)
    if not inputs:
        raise ValueError("no input files given")
    args = list(arguments or ())
    name = REPORT_JOBS[scope][job]
    if job == "get_players_with_most_events":
        if not args:
            raise ValueError("give the event type as the first argument")
        if len(inputs) < 2:
            raise ValueError("no player input given")
        events = _read(spark, "event", inputs[0], input_format)
        players = _read(spark, "player", inputs[1], input_format)
        return reports.top_players(events, players, args[0]), name
    if job == "get_region_with_most_games_in_dates":
        if len(args) < 2:
            raise ValueError("give start and end dates as arguments")
        parse_bound(args[0])
        parse_bound(args[1])
        return reports.top_locations(_read(spark, "game", inputs[0], input_format), args[0], args[1]), name
    if scope == "EVENT":
        events = _read(spark, "event", inputs[0], input_format)
        unit = "month" if job.endswith("by_month") else "year"
        return (reports.events_by_month(events) if unit == "month" else reports.events_by_year(events)), name
    games = _read(spark, "game", inputs[0], input_format)
    if job == "get_region_with_most_games":
        return reports.top_locations(games), name
    return reports.location_stats(games), name


def run_report(
    spark: SparkSession,
    scope: str,
    job: str,
    inputs: Sequence[str],
    export_path: str,
    arguments: Sequence[str] = (),
    input_format: str = "json",
    run_time: dt.datetime | None = None,
) -> str:
    """Run one named report and export it as one header CSV file in a new stamped folder."""
    report, name = build_report(spark, scope, job, inputs, arguments, input_format)
    return write_csv(report, export_path, name=name, run_time=run_time)


def run_all(
    spark: SparkSession,
    events: DataFrame,
    games: DataFrame,
    players: DataFrame,
    export_path: str,
    event_type: str = "CALL",
    start: object = RANGE_START,
    end: object = RANGE_END,
    run_time: dt.datetime | None = None,
) -> dict[str, str]:
    """All six reports over one set of inputs, each exported to its own stamped folder.

    Returns report name -> folder. Bounds are checked before any work.
    """
    parse_bound(start)
    parse_bound(end)
    base = export_path if export_path.endswith("/") else export_path + "/"
    built = {
        "players_with_most_events": reports.top_players(events, players, event_type),
        "pivoted_month": reports.events_by_month(events),
        "pivoted_year": reports.events_by_year(events),
        "region_with_most_games": reports.top_locations(games),
        "region_with_most_games_dates": reports.top_locations(games, start, end),
        "stats_for_region": reports.location_stats(games),
    }
    return {name: write_csv(df, base, name=name, run_time=run_time) for name, df in built.items()}


def json_inputs_as_tables(spark: SparkSession, event_paths, game_paths, player_paths) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse JSON-line inputs once into Parquet under the shared checkpoint folder.

    Six reports then scan columnar copies (pruned to the columns each needs) instead of
    parsing the JSON six times.
    """
    base = fresh_dir(spark, "parsed-inputs")
    out = []
    for kind, paths in (("event", event_paths), ("game", game_paths), ("player", player_paths)):
        target = write_table(_read(spark, kind, paths, "json"), f"{base}/{kind}")
        out.append(spark.read.parquet(target))
    return out[0], out[1], out[2]


def export_summary(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """(report, folder, rows) for exported reports, the rows counted by reading each folder back."""
    parts = [
        read_csv_report(spark, folder).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), F.lit(folder).alias("folder"), "rows")
        for name, folder in folders.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_named_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the players report by scope and job name over the tables and return the export read back."""
    folder = run_report(
        spark, "event", "get_players_with_most_events",
        [f"{tables_dir.rstrip('/')}/game_event.parquet", f"{tables_dir.rstrip('/')}/player.parquet"],
        fresh_dir(spark, "named-report") + "/", ["CALL"], input_format="parquet",
    )
    return read_csv_report(spark, folder)


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports over the tables, each exported to its own stamped folder; one row per report."""
    folders = run_all(
        spark, _events(spark, tables_dir), _games(spark, tables_dir), _players(spark, tables_dir),
        fresh_dir(spark, "all-reports") + "/",
    )
    return export_summary(spark, folders)


def generate_then_report(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Generate players, games and actions as many as the tables hold, write them as JSON lines,
    then run all six reports over the generated files."""
    from cardroom.sources import synthetic

    require_checkpoint_root(spark)
    sizes = {name: read_table(spark, tables_dir, name).count() for name in ("player", "game", "game_event")}
    base = fresh_dir(spark, "generated")
    paths = synthetic.write_all(spark, base, sizes["player"], sizes["game"], sizes["game_event"], seed)
    events, games, players = json_inputs_as_tables(spark, paths["event"], paths["game"], paths["player"])
    folders = run_all(spark, events, games, players, f"{base}/reports/", start="2000-01-01", end="2010-01-01")
    return export_summary(spark, folders)


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# Over views named game_event, game, player and landing_line. Exports are stated as what a
# CSV reader sees: every column text, outer white space of values trimmed.

TOP_PLAYERS_FROM_LANDING_SQL = reports.top_players_sql(
    events=f"({landing_lines.EVENT_LINES_SQL})", players=f"({landing_lines.PLAYER_LINES_SQL})"
)
# Month buckets found among the delivered event lines of the tables this is tested on.
LANDING_EVENT_MONTHS = ("April", "August", "December", "February", "July", "June", "March", "May",
                        "November", "October", "September")
EVENTS_BY_MONTH_FROM_LANDING_SQL = (
    f"SELECT event_type, {month_cells('monthname(event_time)', LANDING_EVENT_MONTHS, True)} "
    f"FROM ({landing_lines.EVENT_LINES_SQL}) GROUP BY event_type"
)
TOP_LOCATIONS_FROM_LANDING_SQL = top_with_ties_sql(
    f"SELECT location, count(DISTINCT game_id) AS games FROM ({landing_lines.GAME_LINES_SQL}) GROUP BY location",
    "games", "location, games",
)
EXPORT_REPORT_CSV_SQL = (
    "SELECT trim(location, ' ' || chr(9)) AS location, trim(type, ' ' || chr(9)) AS type, "
    f"CAST(games AS VARCHAR) AS games FROM ({reports.LOCATION_TYPE_STATS_SQL})"
)
EXPORT_EVENTS_JSON_SQL = "SELECT event_id, game_id, player_id, event_type, event_time FROM game_event"
EXPORT_GAMES_JSON_SQL = "SELECT game_id, location, type, started_at, tournament_id FROM game"
EXPORT_PLAYERS_JSON_SQL = "SELECT id, last_name, first_name, address, email, phone, description FROM player"
RUN_NAMED_REPORT_SQL = (
    "SELECT trim(\"Player\", ' ' || chr(9)) AS \"Player\", CAST(\"CALL_events\" AS VARCHAR) AS \"CALL_events\" "
    f"FROM ({reports.TOP_PLAYERS_BY_EVENT_TYPE_SQL})"
)
LATE_EVENT_ARRIVALS_SQL = activity.late_event_arrivals_sql(parsed_lines_sql("event", meta=True))
