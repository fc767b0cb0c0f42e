"""Reports that link actions to games, per-player activity, and estimated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.operators.aggregates import approx_distinct_counts, distinct_counts, spans_with_distinct_counts
from cardroom.operators.filters import equal_to
from cardroom.operators.links import link_on_game
from cardroom.operators.ranking import top_with_ties
from cardroom.operators.spread import spread
from cardroom.schemas import EVENT_TYPES

# Size of the theta sketches behind the estimated counts: 2**12 hashes per group, so groups
# of up to 4,096 distinct ids are exact and larger ones have a relative standard error of
# about 1.6%, keeping every estimate far inside a 15% band.
SKETCH_LG_ENTRIES = 12


def event_type_by_location(events: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct actions per (game location, event_type), actions linked to games by game_id.

    Actions without a game row drop out; an action whose game id sits under two locations
    counts under both. Columns: location, event_type, events.
    """
    linked = link_on_game(events, games, ["event_type", "event_id"], ["location"])
    return distinct_counts(linked, ["location", "event_type"], "event_id", "events")


def players_per_location(events: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct acting players per game location. Columns: location, players."""
    linked = link_on_game(events, games, ["player_id"], ["location"])
    return distinct_counts(linked, "location", "player_id", "players")


def events_by_game_type(events: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct actions per (game type, event_type). Columns: type, event_type, events."""
    linked = link_on_game(events, games, ["event_type", "event_id"], ["type"])
    return distinct_counts(linked, ["type", "event_type"], "event_id", "events")


def top_games_by_events(events: DataFrame) -> DataFrame:
    """Games (non-null game_id) tied for the most distinct actions. Columns: game_id, events."""
    counts = distinct_counts(events.where(F.col("game_id").isNotNull()), "game_id", "event_id", "events")
    return top_with_ties(counts, "events")


def player_activity_pivot(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Per player_id (null included), distinct actions of each listed type side by side, 0 when none.

    The (player, type, action) triples are de-duplicated first (a shuffle on the triple,
    which spreads the busiest player), then one conditional count per type gives all the
    columns in a single aggregate; other event types only make sure the player has a row.
    """
    wanted = list(event_types)
    triple = ["player_id", "event_type", "event_id"]
    triples = spread(events.select(*triple), *triple).distinct()
    return triples.groupBy("player_id").agg(
        *[
            F.count(F.when(F.col("event_type") == F.lit(t), F.col("event_id"))).alias(t)
            for t in wanted
        ]
    )


def approx_games_per_location(games: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct games per location (exact set of locations). Columns: location, games_estimate."""
    return approx_distinct_counts(games, "location", "game_id", "games_estimate", lg_entries)


def approx_player_event_counts(events: DataFrame, event_type: str = "CALL", lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct actions of one type per player_id. Columns: player_id, num_events_estimate."""
    return approx_distinct_counts(equal_to(events, "event_type", event_type), "player_id", "event_id", "num_events_estimate", lg_entries)


def approx_players_by_month(events: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct acting players per calendar (year, month) of event_time."""
    dated = events.where(F.col("event_time").isNotNull()).select(
        F.year("event_time").alias("year"), F.month("event_time").alias("month"), "player_id"
    )
    return approx_distinct_counts(dated, ["year", "month"], "player_id", "players_estimate", lg_entries)


def approx_top_locations(games: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Locations tied for the most games by estimated distinct counts, in one pass over games."""
    return top_with_ties(approx_games_per_location(games, lg_entries), "games_estimate")


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Action rows per hour of event_time and event_type, over every action with a time.

    The exact batch form of the windowed stream: windows [window_start, window_end) of one
    hour, no lateness limit. Columns: window_start, window_end, event_type, events.
    """
    start = F.date_trunc("hour", F.col("event_time"))
    hourly = events.where(F.col("event_time").isNotNull()).groupBy(start.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return hourly.select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "event_type",
        "events",
    )


# Arrival delay bands of delivered event lines: upper bounds in seconds, in order.
DELAY_BANDS = (("early", 0), ("under_1h", 3600), ("1h_to_1d", 86400), ("1d_to_7d", 604800))
LATE_BAND = "7d_or_more"


def late_event_arrivals(parsed_events: DataFrame) -> DataFrame:
    """Delivered event lines per (event_type, delay band) of received_at minus event_time.

    Bands: early (the action is timed after its delivery), under_1h, 1h_to_1d, 1d_to_7d,
    7d_or_more, and unknown for lines without a time. Both times are wall clock; input rows
    carry received_at and event_time as TIMESTAMP_NTZ. Columns: event_type, delay, lines,
    events (distinct non-null event ids). Sizes the lateness limit of event-time streams.
    """
    delay = F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_at"))
    band = F.when(F.col("event_time").isNull(), F.lit("unknown"))
    for name, upper in DELAY_BANDS:
        band = band.when(delay < F.lit(upper), F.lit(name))
    band = band.otherwise(F.lit(LATE_BAND))
    return parsed_events.groupBy("event_type", band.alias("delay")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("event_id").alias("events")
    )


def player_first_last_seen(events: DataFrame) -> DataFrame:
    """Per non-null player_id: first and last action time, distinct games and distinct actions.

    Columns: player_id, first_seen, last_seen, games, events.
    """
    return spans_with_distinct_counts(events.where(F.col("player_id").isNotNull()), "player_id", "event_time",
                                      "first_seen", "last_seen", {"game_id": "games", "event_id": "events"})


def game_activity_span(events: DataFrame) -> DataFrame:
    """Per non-null game_id: first and last action time, distinct players and distinct actions.

    How long games run and how busy they are. Columns: game_id, first_action, last_action,
    players, events.
    """
    return spans_with_distinct_counts(events.where(F.col("game_id").isNotNull()), "game_id", "event_time",
                                      "first_action", "last_action", {"player_id": "players", "event_id": "events"})


# ---------------------------------------------------------------- results stated in SQL (DuckDB)
# Exact statements of the linked and per-player reports; the estimated counts have none.

EVENT_TYPE_BY_LOCATION_SQL = (
    "SELECT g.location, e.event_type, count(DISTINCT e.event_id) AS events "
    "FROM game_event e JOIN game g ON e.game_id = g.game_id GROUP BY g.location, e.event_type"
)
PLAYERS_PER_LOCATION_SQL = (
    "SELECT g.location, count(DISTINCT e.player_id) AS players "
    "FROM game_event e JOIN game g ON e.game_id = g.game_id GROUP BY g.location"
)
EVENTS_BY_GAME_TYPE_SQL = (
    "SELECT g.type, e.event_type, count(DISTINCT e.event_id) AS events "
    "FROM game_event e JOIN game g ON e.game_id = g.game_id GROUP BY g.type, e.event_type"
)
TOP_GAMES_BY_EVENTS_SQL = (
    "WITH c AS (SELECT game_id, count(DISTINCT event_id) AS events FROM game_event "
    "WHERE game_id IS NOT NULL GROUP BY game_id) "
    "SELECT game_id, events FROM c WHERE events = (SELECT max(events) FROM c)"
)
PLAYER_ACTIVITY_PIVOT_SQL = (
    "SELECT player_id, "
    "count(DISTINCT event_id) FILTER (WHERE event_type = 'CALL') AS \"CALL\", "
    "count(DISTINCT event_id) FILTER (WHERE event_type = 'FOLD') AS \"FOLD\", "
    "count(DISTINCT event_id) FILTER (WHERE event_type = 'RAISE') AS \"RAISE\" "
    "FROM game_event GROUP BY player_id"
)
HOURLY_EVENT_COUNTS_SQL = (
    "SELECT date_trunc('hour', event_time) AS window_start, "
    "date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events "
    "FROM game_event WHERE event_time IS NOT NULL GROUP BY ALL"
)
PLAYER_FIRST_LAST_SEEN_SQL = (
    "SELECT player_id, min(event_time) AS first_seen, max(event_time) AS last_seen, "
    "count(DISTINCT game_id) AS games, count(DISTINCT event_id) AS events FROM game_event "
    "WHERE player_id IS NOT NULL GROUP BY player_id"
)


def late_event_arrivals_sql(parsed_events_sql: str) -> str:
    delay = "date_diff('second', event_time, received_at)"
    cases = " ".join(f"WHEN {delay} < {upper} THEN '{name}'" for name, upper in DELAY_BANDS)
    return (
        f"SELECT event_type, CASE WHEN event_time IS NULL THEN 'unknown' {cases} ELSE '{LATE_BAND}' END AS delay, "
        f"count(*) AS lines, count(DISTINCT event_id) AS events FROM ({parsed_events_sql}) GROUP BY ALL"
    )
GAME_ACTIVITY_SPAN_SQL = (
    "SELECT game_id, min(event_time) AS first_action, max(event_time) AS last_action, "
    "count(DISTINCT player_id) AS players, count(DISTINCT event_id) AS events FROM game_event "
    "WHERE game_id IS NOT NULL GROUP BY game_id"
)
