"""The six activity reports and their variants.

Actions (events) have event_id, game_id, player_id, event_type, event_time; games have
game_id, location, type, started_at, tournament_id; players have id, first_name, last_name
and contact fields. Ids are not keys: they repeat, may be null, and may point nowhere.
Group values are exact text: case and outer spaces count, and null and the empty string
are groups of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.functions.text import full_name
from cardroom.functions.time import calendar_year, parse_bound
from cardroom.duckdb_sql import month_cells, top_per_group_sql, top_with_ties_sql, year_cells
from cardroom.operators.aggregates import count_totals, distinct_counts, distinct_counts_with_rows
from cardroom.operators.filters import equal_to, within
from cardroom.operators.pivots import MONTHS, calendar_pivot
from cardroom.operators.ranking import top_with_ties
from cardroom.operators.replicate import repeat_rows

DEFAULT_EVENT_TYPE = "CALL"


# ---------------------------------------------------------------- players

def player_event_counts(events: DataFrame, event_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    """Distinct non-null event_id per player_id among actions of exactly `event_type`.

    Columns: player_id, num_events. A null player_id is a group; a group may count 0.
    """
    return distinct_counts(equal_to(events, "event_type", event_type), "player_id", "event_id", "num_events")


def player_event_leaders(events: DataFrame, event_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    """Player ids tied for the most distinct actions of `event_type`, before any name lookup."""
    return top_with_ties(player_event_counts(events, event_type), "num_events")


def player_event_totals(events: DataFrame, event_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    """One row: max_events (largest per-player count) and total_events (sum of the counts).

    An event id found under two players counts twice in the total. Both null without matches.
    """
    return count_totals(player_event_counts(events, event_type), "num_events", "max_events", "total_events")


def top_players_per_event_type(events: DataFrame) -> DataFrame:
    """For every non-null event type at once, the player ids tied for its most distinct actions.

    Columns: event_type, player_id, num_events. One pass for all types; the per-type maxima
    are joined back instead of ranking each type's players in one task.
    """
    counts = distinct_counts(events.where(F.col("event_type").isNotNull()), ["event_type", "player_id"], "event_id", "num_events")
    return top_with_ties(counts, "num_events", within="event_type")


def _named_leaders(events: DataFrame, players: DataFrame, event_type: str) -> DataFrame:
    """Leaders with their action-row counts, joined to every player row with their id.

    The leaders are picked before the join, so a leader without a player row vanishes and
    no runner-up replaces it. Columns: Player, <event_type>_events, rows.
    """
    matching = equal_to(events, "event_type", event_type)
    counts = distinct_counts_with_rows(matching, "player_id", "event_id", "num_events", "action_rows")
    leaders = top_with_ties(counts, "num_events")
    # Null-safe equality against non-null player ids matches exactly the equal non-null ids,
    # but, unlike plain equality, lets the optimizer infer no not-null filter on player_id.
    # Such a filter would be pushed below the count on this branch only, so the maximum's
    # subquery could no longer reuse the counting shuffle and the actions would be read twice.
    known = players.where(F.col("id").isNotNull()).select("id", "first_name", "last_name")
    named = known.join(leaders, known["id"].eqNullSafe(leaders["player_id"]), "inner")
    return named.select(
        full_name("first_name", "last_name").alias("Player"),
        F.col("num_events").alias(f"{event_type}_events"),
        F.col("action_rows"),
    )


def top_players(
    events: DataFrame,
    players: DataFrame,
    event_type: str = DEFAULT_EVENT_TYPE,
    per_event: bool = True,
) -> DataFrame:
    """Names of the players tied for the most distinct actions of `event_type`.

    Player is first_name, a space and last_name (null when either is null) and
    <event_type>_events is the leader's count. With per_event (the default) each leader's
    name appears once per (matching action row, player row) pair, so repeated actions and
    repeated player ids multiply rows; otherwise once per player row.

    The action table is scanned once: the same aggregate that counts distinct actions also
    counts the leader's action rows, and the names are repeated that many times in tasks
    spread across the cluster, rather than joining the actions back to the leaders (a join
    whose hot key would be the busiest player).

    The leaders meet the players in a join that adaptive execution broadcasts when the
    leaders turn out small at run time (ties can make them as many as the players).
    """
    named = _named_leaders(events, players, event_type)
    if per_event:
        return repeat_rows(named, "action_rows")
    return named.drop("action_rows")


def top_players_in_range(
    events: DataFrame,
    players: DataFrame,
    start: object,
    end: object,
    event_type: str = DEFAULT_EVENT_TYPE,
) -> DataFrame:
    """top_players (one row per leader's player row) over actions with start <= event_time < end."""
    parse_bound(start)
    parse_bound(end)
    return top_players(within(events, "event_time", start, end), players, event_type, per_event=False)


# ---------------------------------------------------------------- calendar pivots

def events_by_month(events: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """Action rows per event_type and month name (all years merged), as a wide table.

    Columns are the months found in the data, alphabetically, after a null column when some
    time is null; pass `values` to fix them.
    """
    return calendar_pivot(events, "event_type", "event_time", "month", values)


def events_by_month_calendar(events: DataFrame) -> DataFrame:
    """events_by_month with exactly the twelve months, January to December, and no null column."""
    return calendar_pivot(events, "event_type", "event_time", "month", MONTHS)


def events_by_year(events: DataFrame, values: Sequence[int] | None = None) -> DataFrame:
    """Action rows per event_type and calendar year, as a wide table with data-found year columns."""
    return calendar_pivot(events, "event_type", "event_time", "year", values)


def monthly_event_counts(events: DataFrame) -> DataFrame:
    """Long form: action rows per (event_type, year, month); year and month null for null times."""
    return events.groupBy(
        "event_type",
        calendar_year("event_time").alias("year"),
        F.month("event_time").alias("month"),
    ).agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- locations

def games_per_location(games: DataFrame) -> DataFrame:
    """Distinct non-null game_id per location. Columns: location, games."""
    return distinct_counts(games, "location", "game_id", "games")


def top_locations(games: DataFrame, start: object = None, end: object = None) -> DataFrame:
    """Locations tied for the most distinct games, optionally of games with start <= started_at < end.

    Bounds are checked before any work. Columns: location, games.
    """
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is not None:
        games = within(games, "started_at", start, end)
    return top_with_ties(games_per_location(games), "games")


def location_stats(games: DataFrame) -> DataFrame:
    """Distinct games per (location, type) that occurs, without subtotals. Columns: location, type, games."""
    return distinct_counts(games, ["location", "type"], "game_id", "games")


def top_location_per_type(games: DataFrame) -> DataFrame:
    """For each game type (null included), the locations tied for its most distinct games."""
    counts = distinct_counts(games, ["type", "location"], "game_id", "games")
    return top_with_ties(counts, "games", within="type")


def _with_year(games: DataFrame) -> DataFrame:
    return games.where(F.col("started_at").isNotNull()).withColumn("year", calendar_year("started_at"))


def top_locations_by_year(games: DataFrame) -> DataFrame:
    """For each calendar year of start, the locations tied for the most distinct games that year."""
    counts = distinct_counts(_with_year(games), ["year", "location"], "game_id", "games")
    return top_with_ties(counts, "games", within="year")


def location_type_stats_by_year(games: DataFrame) -> DataFrame:
    """Distinct games per (start year, location, type) that occurs."""
    return distinct_counts(_with_year(games), ["year", "location", "type"], "game_id", "games")


def game_types_by_calendar(games: DataFrame, unit: str = "month", values: Sequence[object] | None = None) -> DataFrame:
    """Game rows per type against the month or year of started_at, as a wide table."""
    return calendar_pivot(games, "type", "started_at", unit, values)


def top_tournaments(games: DataFrame) -> DataFrame:
    """Tournaments tied for the most distinct games; cash games (null tournament) belong to none."""
    counts = distinct_counts(games.where(F.col("tournament_id").isNotNull()), "tournament_id", "game_id", "games")
    return top_with_ties(counts, "games")


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# What the reports return, over tables registered as views named game_event, game and
# player, with the default parameters (CALL; 2021-01-01 to 2023-01-01). Wide tables list
# the bucket columns found in the tables they are tested on.

MONTHS_ALPHABETICAL = tuple(sorted(MONTHS))

PLAYER_EVENT_COUNTS_SQL = (
    "SELECT player_id, count(DISTINCT event_id) AS num_events FROM game_event "
    "WHERE event_type = 'CALL' GROUP BY player_id"
)
PLAYER_EVENT_LEADERS_SQL = top_with_ties_sql(PLAYER_EVENT_COUNTS_SQL, "num_events", "player_id, num_events")
PLAYER_EVENT_TOTALS_SQL = (
    f"SELECT max(num_events) AS max_events, CAST(sum(num_events) AS BIGINT) AS total_events "
    f"FROM ({PLAYER_EVENT_COUNTS_SQL})"
)
TOP_PLAYERS_PER_EVENT_TYPE_SQL = top_per_group_sql(
    "SELECT event_type, player_id, count(DISTINCT event_id) AS num_events FROM game_event "
    "WHERE event_type IS NOT NULL GROUP BY event_type, player_id",
    "num_events", "event_type", "c.event_type, c.player_id, c.num_events",
)


def top_players_sql(events: str = "game_event", players: str = "player", per_event: bool = True,
                    where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    join_back = " JOIN m ON m.player_id = l.player_id" if per_event else ""
    return (
        f"WITH m AS (SELECT * FROM {events} WHERE event_type = 'CALL'{extra}), "
        "c AS (SELECT player_id, count(DISTINCT event_id) AS n FROM m GROUP BY player_id), "
        "l AS (SELECT * FROM c WHERE n = (SELECT max(n) FROM c)) "
        "SELECT p.first_name || ' ' || p.last_name AS \"Player\", l.n AS \"CALL_events\" "
        f"FROM l JOIN {players} p ON p.id = l.player_id{join_back}"
    )


TOP_PLAYERS_BY_EVENT_TYPE_SQL = top_players_sql()
TOP_PLAYERS_ONCE_SQL = top_players_sql(per_event=False)
TOP_PLAYERS_IN_RANGE_SQL = top_players_sql(
    per_event=False,
    where="event_time >= TIMESTAMP '2021-01-01 00:00:00' AND event_time < TIMESTAMP '2023-01-01 00:00:00'",
)

EVENTS_BY_MONTH_SQL = (
    f"SELECT event_type, {month_cells('monthname(event_time)', MONTHS_ALPHABETICAL, True)} "
    f"FROM game_event GROUP BY event_type"
)
EVENTS_BY_MONTH_CALENDAR_SQL = (
    f"SELECT event_type, {month_cells('monthname(event_time)', MONTHS, False)} "
    f"FROM game_event GROUP BY event_type"
)
EVENTS_BY_YEAR_SQL = (
    f"SELECT event_type, {year_cells('year(event_time)', (1970, 2019, 2020, 2021, 2022, 2023, 2024, 2031), True)} "
    f"FROM game_event GROUP BY event_type"
)
MONTHLY_EVENT_COUNTS_SQL = (
    "SELECT event_type, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, "
    "count(*) AS events FROM game_event GROUP BY ALL"
)
GAME_TYPES_BY_MONTH_SQL = (
    f"SELECT type, {month_cells('monthname(started_at)', MONTHS_ALPHABETICAL, True)} FROM game GROUP BY type"
)
GAME_TYPES_BY_YEAR_SQL = (
    f"SELECT type, {year_cells('year(started_at)', (1970, 2019, 2020, 2021, 2022, 2023, 2024), True)} "
    f"FROM game GROUP BY type"
)

GAMES_PER_LOCATION_SQL = "SELECT location, count(DISTINCT game_id) AS games FROM game GROUP BY location"
TOP_LOCATIONS_SQL = top_with_ties_sql(GAMES_PER_LOCATION_SQL, "games", "location, games")
TOP_LOCATIONS_IN_RANGE_SQL = top_with_ties_sql(
    "SELECT location, count(DISTINCT game_id) AS games FROM game WHERE started_at >= TIMESTAMP '2021-01-01 00:00:00' "
    "AND started_at < TIMESTAMP '2023-01-01 00:00:00' GROUP BY location",
    "games", "location, games",
)
LOCATION_TYPE_STATS_SQL = (
    "SELECT location, type, count(DISTINCT game_id) AS games FROM game GROUP BY location, type"
)
TOP_LOCATION_PER_TYPE_SQL = top_per_group_sql(
    "SELECT type, location, count(DISTINCT game_id) AS games FROM game GROUP BY type, location",
    "games", "type", "c.type, c.location, c.games",
)
TOP_LOCATIONS_BY_YEAR_SQL = top_per_group_sql(
    "SELECT CAST(year(started_at) AS INTEGER) AS year, location, count(DISTINCT game_id) AS games FROM game "
    "WHERE started_at IS NOT NULL GROUP BY ALL",
    "games", "year", "c.year, c.location, c.games",
)
LOCATION_TYPE_STATS_BY_YEAR_SQL = (
    "SELECT CAST(year(started_at) AS INTEGER) AS year, location, type, count(DISTINCT game_id) AS games "
    "FROM game WHERE started_at IS NOT NULL GROUP BY ALL"
)
TOP_TOURNAMENTS_SQL = top_with_ties_sql(
    "SELECT tournament_id, count(DISTINCT game_id) AS games FROM game WHERE tournament_id IS NOT NULL "
    "GROUP BY tournament_id",
    "games", "tournament_id, games",
)
