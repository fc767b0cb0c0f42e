"""Readers for player, game and event files written as JSON lines.

Schemas are fixed and passed to the reader, never inferred. Reading is permissive: unknown
fields are ignored, missing or mistyped fields are null, a line that is not a JSON object
is a row of nulls and blank lines are skipped. Times without a zone are read in the
`timeZone` option when given, otherwise in the session time zone. No timestampFormat is
set, so both 'yyyy-MM-dd HH:mm:ss' and the ISO form with 'T' are accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardroom.schemas import EVENT, GAME, PLAYER


def _read(spark: SparkSession, schema: StructType, paths: str | Sequence[str], options: dict) -> DataFrame:
    if not paths:
        raise ValueError("no input path given")
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.json(paths if isinstance(paths, str) else list(paths))


def read_events(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Action rows: event_id, game_id, player_id, event_type, event_time."""
    return _read(spark, EVENT, paths, options)


def read_games(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Game rows: game_id, location, type, started_at, tournament_id."""
    return _read(spark, GAME, paths, options)


def read_players(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Player rows: id, last_name, first_name, address, email, phone, description."""
    return _read(spark, PLAYER, paths, options)
