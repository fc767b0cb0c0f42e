"""Seeded synthetic players, games and actions generated by Spark at any size.

Rows come from ``spark.range(n)``; every field is a function of (seed, field name, row
number) through a 64-bit hash, so the data does not depend on how Spark partitions the
range and the same seed always gives the same rows. Ids are drawn with replacement from
fixed ranges, so they repeat and need not match across tables, like real deliveries.
Text (names, cities, streets, notes) is built from a syllable list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.schemas import EVENT_COLUMNS, EVENT_TYPES, GAME_COLUMNS, GAME_TYPES, PLAYER_COLUMNS
from cardroom.sinks.export import write_json_lines

# Id ranges drawn from: players and actions 1..1,000,000, games 1..100,000, tournaments 1..1,000.
PLAYER_IDS = 1_000_000
EVENT_IDS = 1_000_000
GAME_IDS = 100_000
TOURNAMENT_IDS = 1_000

DEFAULT_START = dt.datetime(2000, 1, 1)
DEFAULT_END = dt.datetime(2010, 1, 1)

_SYLLABLES = (
    "ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pe", "qui", "ro", "sa",
    "te", "vi", "wo", "xa", "ye", "zu", "bel", "cor", "dan", "fen", "gor", "hal", "lin", "mar",
    "nor", "pal", "ran", "sel", "tor", "val", "wen",
)
_STREETS = ("Street", "Avenue", "Road", "Lane", "Court", "Way", "Row")
_DOMAINS = ("mail.example", "post.test", "inbox.example")
_PLACE_PREFIXES = ("", "", "", "North ", "East ", "Port ", "Old ", "San ")
_PLACE_SUFFIXES = ("ton", "ford", "vale", "mere", "bridge", "haven", "wick")


def _draw(seed: int, field: str, salt: int = 0) -> Column:
    """A non-negative 63-bit pseudo-random number for this row and field."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), F.lit(salt), F.col("id")) % F.lit(2**62))


def _between(seed: int, field: str, low: int, high: int, salt: int = 0) -> Column:
    """A whole number in [low, high]."""
    return (_draw(seed, field, salt) % F.lit(high - low + 1) + F.lit(low)).cast("long")


def _pick(seed: int, field: str, values: tuple[str, ...], salt: int = 0) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_between(seed, field, 1, len(values), salt)).cast("int"))


def _word(seed: int, field: str, syllables: int, capital: bool = True) -> Column:
    parts = [_pick(seed, field, _SYLLABLES, salt=i) for i in range(syllables)]
    word = F.concat(*parts)
    return F.initcap(word) if capital else word


def _time(seed: int, field: str, start: dt.datetime, end: dt.datetime) -> Column:
    span = int((end - start).total_seconds()) - 1
    base = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _between(seed, field, 0, max(span, 0)), base)


def players(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n player rows: id in 1..1,000,000, names, address, email, phone and a free-text note."""
    last = _word(seed, "last_name", 3)
    first = _word(seed, "first_name", 2)
    city = F.concat(_pick(seed, "city_prefix", _PLACE_PREFIXES), _word(seed, "city", 2),
                    _pick(seed, "city_suffix", _PLACE_SUFFIXES))
    return spark.range(n).select(
        _between(seed, "id", 1, PLAYER_IDS).alias("id"),
        last.alias("last_name"),
        first.alias("first_name"),
        F.format_string("%d %s %s, %s %05d", _between(seed, "house", 1, 9999), _word(seed, "street", 2),
                        _pick(seed, "street_kind", _STREETS), city, _between(seed, "zip", 0, 99999)).alias("address"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("@"), _pick(seed, "domain", _DOMAINS)).alias("email"),
        F.format_string("555-01%02d-%04d", _between(seed, "phone_a", 0, 99), _between(seed, "phone_b", 0, 9999)).alias("phone"),
        F.concat(F.concat_ws(" ", *[_word(seed, "note", 2, capital=(i == 0)) for i in range(6)]), F.lit(".")).alias("description"),
    ).select(*PLAYER_COLUMNS)


def games(spark: SparkSession, n: int, seed: int = 42, start: dt.datetime = DEFAULT_START,
          end: dt.datetime = DEFAULT_END) -> DataFrame:
    """n game rows: game_id in 1..100,000, a city, one of four types, a start in [start, end),
    and a tournament in 1..1,000."""
    city = F.concat(_pick(seed, "city_prefix", _PLACE_PREFIXES), _word(seed, "city", 2),
                    _pick(seed, "city_suffix", _PLACE_SUFFIXES))
    return spark.range(n).select(
        _between(seed, "game_id", 1, GAME_IDS).alias("game_id"),
        city.alias("location"),
        _pick(seed, "type", GAME_TYPES).alias("type"),
        _time(seed, "started_at", start, end).alias("started_at"),
        _between(seed, "tournament_id", 1, TOURNAMENT_IDS).alias("tournament_id"),
    ).select(*GAME_COLUMNS)


def events(spark: SparkSession, n: int, seed: int = 42, start: dt.datetime = DEFAULT_START,
           end: dt.datetime = DEFAULT_END) -> DataFrame:
    """n action rows: event and player ids in 1..1,000,000, game id in 1..100,000, one of three
    action types and a time in [start, end)."""
    return spark.range(n).select(
        _between(seed, "event_id", 1, EVENT_IDS).alias("event_id"),
        _between(seed, "game_id", 1, GAME_IDS).alias("game_id"),
        _between(seed, "player_id", 1, PLAYER_IDS).alias("player_id"),
        _pick(seed, "event_type", EVENT_TYPES).alias("event_type"),
        _time(seed, "event_time", start, end).alias("event_time"),
    ).select(*EVENT_COLUMNS)


def write_all(spark: SparkSession, base: str, n_players: int, n_games: int, n_events: int, seed: int = 42,
              mode: str = "errorifexists") -> dict[str, str]:
    """Generate the three tables and write each as JSON lines under `base`; returns kind -> path."""
    paths = {"player": f"{base}/player", "game": f"{base}/game", "event": f"{base}/event"}
    write_json_lines(players(spark, n_players, seed), paths["player"], mode=mode)
    write_json_lines(games(spark, n_games, seed), paths["game"], mode=mode)
    write_json_lines(events(spark, n_events, seed), paths["event"], mode=mode)
    return paths
