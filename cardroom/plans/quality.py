"""Data-quality checks: dangling references, repeated ids, conflicting records, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.operators.aggregates import distinct_counts
from cardroom.operators.records import drop_repeats, versions_by_key
from cardroom.schemas import EVENT_COLUMNS, GAME_COLUMNS, PLAYER_COLUMNS


def _rows_without_match(events: DataFrame, column: str, known_ids: DataFrame, label: str) -> DataFrame:
    """(label, rows, unmatched rows) of the actions, checking one id column against known ids.

    The actions are first counted per id (a map-side partial aggregate, so the busiest
    player is one row per task), and only those per-id counts meet the distinct known ids.
    """
    per_id = events.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = known_ids.where(F.col("known_id").isNotNull()).distinct().withColumn("found", F.lit(True))
    flagged = per_id.join(known, F.col(column) == F.col("known_id"), "left")
    return flagged.select(
        F.lit(label).alias("check"),
        F.col("n"),
        F.when(F.col("found").isNull(), F.col("n")).otherwise(F.lit(0)).alias("missing"),
    )


def event_reference_summary(events: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """One row: rows (all action rows), without_player and without_game (null or unknown id).

    Repeated player or game rows do not change the counts. The two checks are combined by
    a union and one final aggregate, not a join of two one-row results.
    """
    by_player = _rows_without_match(events, "player_id", players.select(F.col("id").alias("known_id")), "player")
    by_game = _rows_without_match(events, "game_id", games.select(F.col("game_id").alias("known_id")), "game")
    both = by_player.unionByName(by_game)
    is_player = F.col("check") == F.lit("player")
    return both.agg(
        F.coalesce(F.sum(F.when(is_player, F.col("n"))), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(is_player, F.col("missing"))), F.lit(0)).cast("long").alias("without_player"),
        F.coalesce(F.sum(F.when(~is_player, F.col("missing"))), F.lit(0)).cast("long").alias("without_game"),
    )


def orphan_player_ids(events: DataFrame, players: DataFrame) -> DataFrame:
    """Non-null player ids of actions with no player row, with their distinct actions (all types).

    Counting comes first, so the anti-join meets one row per player id, not every action.
    Columns: player_id, events.
    """
    counts = distinct_counts(events.where(F.col("player_id").isNotNull()), "player_id", "event_id", "events")
    known = players.select(F.col("id").alias("player_id")).where(F.col("player_id").isNotNull())
    return counts.join(known, "player_id", "left_anti")


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Non-null event ids on two or more rows: rows, and versions (distinct whole rows, nulls equal)."""
    attrs = [c for c in EVENT_COLUMNS if c != "event_id"]
    return versions_by_key(events, "event_id", attrs, min_versions=1, min_rows=2).select("event_id", "rows", "versions")


def conflicting_game_records(games: DataFrame) -> DataFrame:
    """Game ids with two or more distinct (location, type, started_at, tournament_id). Columns: game_id, versions."""
    attrs = [c for c in GAME_COLUMNS if c != "game_id"]
    return versions_by_key(games, "game_id", attrs).select("game_id", "versions")


def conflicting_player_records(players: DataFrame) -> DataFrame:
    """Player ids with two or more distinct person records, compared exactly. Columns: id, versions."""
    attrs = [c for c in PLAYER_COLUMNS if c != "id"]
    return versions_by_key(players, "id", attrs).select("id", "versions")


def dedup_events(events: DataFrame) -> DataFrame:
    """The action table with whole-row repeats removed; rows sharing an id but differing all stay."""
    return drop_repeats(events.select(*EVENT_COLUMNS))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

EVENT_REFERENCE_SUMMARY_SQL = (
    "SELECT count(*) AS rows, "
    "count(*) FILTER (WHERE player_id IS NULL OR player_id NOT IN (SELECT id FROM player WHERE id IS NOT NULL)) "
    "AS without_player, "
    "count(*) FILTER (WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM game WHERE game_id IS NOT NULL)) "
    "AS without_game FROM game_event"
)
ORPHAN_PLAYER_IDS_SQL = (
    "SELECT player_id, count(DISTINCT event_id) AS events FROM game_event WHERE player_id IS NOT NULL "
    "AND player_id NOT IN (SELECT id FROM player WHERE id IS NOT NULL) GROUP BY player_id"
)
DUPLICATE_EVENT_IDS_SQL = (
    "WITH v AS (SELECT event_id, game_id, player_id, event_type, event_time, count(*) AS r FROM game_event "
    "WHERE event_id IS NOT NULL GROUP BY ALL) "
    "SELECT event_id, CAST(sum(r) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY event_id HAVING sum(r) >= 2"
)
CONFLICTING_GAME_RECORDS_SQL = (
    "WITH v AS (SELECT DISTINCT game_id, location, type, started_at, tournament_id FROM game "
    "WHERE game_id IS NOT NULL) SELECT game_id, count(*) AS versions FROM v GROUP BY game_id HAVING count(*) >= 2"
)
CONFLICTING_PLAYER_RECORDS_SQL = (
    "WITH v AS (SELECT DISTINCT id, last_name, first_name, address, email, phone, description FROM player "
    "WHERE id IS NOT NULL) SELECT id, count(*) AS versions FROM v GROUP BY id HAVING count(*) >= 2"
)
DEDUP_EVENTS_SQL = "SELECT DISTINCT event_id, game_id, player_id, event_type, event_time FROM game_event"
