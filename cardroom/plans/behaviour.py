"""Jobs that describe how players act: pace, habits before leaving, activity over time.

The busiest player may have a large share of all actions, so no step puts one player's actions
into one task: they are split by day or by position, and only small summaries meet per player.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardroom.operators.ordering import with_positions
from cardroom.operators.spread import may_broadcast
from cardroom.schemas import EVENT, EVENT_COLUMNS, GAME
from cardroom.sources.tables import read_entity
from cardroom.storage import materialize

UNKNOWN_TIME = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
LONGEST_GAP = 30 * 60
LONGEST_PATTERN = 4
AWAY_DAYS = 90
LAST_INSTANT = "2025-01-01 00:00:00"
PATTERN_BLOCK = 100_000
MANY_GAMES = 100  # of one id, up to which an action is compared with each of them
SKETCH_SIZE = 12  # log2 of the hashes a day's sketch keeps: 1.6% relative standard error


def with_game_at_the_time(actions: DataFrame, games: DataFrame) -> DataFrame:
    """Every action with the game that its game_id stood for when it happened.

    That is the game with this id that started last, but not after the action; of several started
    at once, the one with the greatest location, type and tournament_id. Actions without such a
    game, or without a known time, keep nulls. A game is joined to the actions of its id from its
    start until the next one starts. Ids of more than MANY_GAMES game rows are looked up day by day.
    """
    counts = games.where("game_id IS NOT NULL").groupBy("game_id").agg(F.count("*").alias("n"))
    many = materialize(counts.where(F.col("n") > MANY_GAMES).select("game_id"))
    if many.isEmpty():
        return _with_game_by_span(actions, games)
    busy, others = ([rows.join(many, "game_id", how) for rows in (actions, games)] for how in ("left_semi", "left_anti"))
    return _with_game_by_span(*others).unionByName(_with_game_by_day(*map(materialize, busy)))


def _with_game_by_span(actions: DataFrame, games: DataFrame) -> DataFrame:
    """with_game_at_the_time for ids of few games, which are brought together for each id.

    Unless they are so few that Spark may broadcast them, games are looked up in a hash table for
    each partition, so the actions of a busy id are never held for sorting.
    """
    known = games.where(f"game_id IS NOT NULL AND started_at <> {UNKNOWN_TIME}").repartition("game_id")
    first = known.groupBy("game_id", "started_at").agg(F.max(F.struct("location", "type", "tournament_id")).alias("game"))
    following = F.lead("started_at").over(Window.partitionBy("game_id").orderBy("started_at"))
    spans = materialize(first.select(F.col("game_id").alias("id"), "game.location", "game.type", "started_at", "game.tournament_id",
                                     following.alias("ended_at")))
    if not may_broadcast(spans):
        spans = spans.hint("shuffle_hash")
    time = F.col("event_time")
    meets = (F.col("game_id") == F.col("id")) & (time != F.expr(UNKNOWN_TIME)) & (time >= F.col("started_at")) & (
        F.col("ended_at").isNull() | (time < F.col("ended_at")))
    return actions.select(*EVENT_COLUMNS).join(spans, meets, "left").drop("id", "ended_at")


def _with_game_by_day(actions: DataFrame, games: DataFrame) -> DataFrame:
    """with_game_at_the_time for ids of any number of games.

    Games and actions of an id meet day by day; what an earlier day hands on is the last game of
    each day, so a busy id is spread over many tasks.
    """
    details = ["location", "type", "started_at", "tournament_id"]
    latest = lambda time, *rest: F.struct(F.col(time).alias("started_at"), *rest)
    game = latest("started_at", "location", "type", "tournament_id")
    known = games.where(f"game_id IS NOT NULL AND started_at <> {UNKNOWN_TIME}").groupBy("game_id", "started_at").agg(F.max(game).alias("game"))
    timed = F.coalesce(F.col("game_id").isNotNull() & (F.col("event_time") != F.expr(UNKNOWN_TIME)), F.lit(False))
    placed = actions.select(*EVENT_COLUMNS).where(timed).withColumn("at", F.col("event_time"))
    met = placed.unionByName(known.select("game_id", F.col("started_at").alias("at"), "game"), allowMissingColumns=True)
    met = met.withColumn("day", F.to_date("at")).withColumn("is_action", F.col("game").isNull())

    last_of_day = known.groupBy("game_id", F.to_date("started_at").alias("day")).agg(F.max("game").alias("handed_on"))
    action_days = placed.select("game_id", F.to_date("at").alias("day")).distinct()
    days = action_days.join(last_of_day, ["game_id", "day"], "full")
    before = Window.partitionBy("game_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("game_id", "day", F.max("handed_on").over(before).alias("handed_on"))
    so_far = Window.partitionBy("game_id", "day").orderBy("at", "is_action").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = met.join(days, ["game_id", "day"]).withColumn(
        "game", F.coalesce(F.last("game", ignorenulls=True).over(so_far), "handed_on")).where("is_action")
    others = actions.select(*EVENT_COLUMNS).where(~timed)
    return found.select(*EVENT_COLUMNS, *[F.col("game")[c].alias(c) for c in details]).unionByName(others, allowMissingColumns=True)


def action_rhythm(actions: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """Per player the quartiles of the seconds between neighbouring actions, and the hours of the day played.

    Gaps over longest_gap seconds are breaks and do not count. The quartiles are exact: they are
    read from how often each gap occurs, which is counted before a player's gaps come together.
    """
    times = actions.where(f"player_id IS NOT NULL AND event_time <> {UNKNOWN_TIME}").select(
        "player_id", "event_time", F.to_date("event_time").alias("day")).distinct()
    ends = times.groupBy("player_id", "day").agg(F.max("event_time").alias("last"))
    ends = ends.select("player_id", "day", F.lag("last").over(Window.partitionBy("player_id").orderBy("day")).alias("before"))
    previous = F.coalesce(F.lag("event_time").over(Window.partitionBy("player_id", "day").orderBy("event_time")), "before")
    microseconds = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    gaps = times.join(ends, ["player_id", "day"]).withColumn("previous", previous).select(
        "player_id", F.hour("event_time").alias("hour"), ((microseconds("event_time") - microseconds("previous")) / 1e6).alias("gap"))
    counted = gaps.withColumn("gap", F.when(F.col("gap") <= longest_gap, F.col("gap"))).groupBy("player_id", "gap").agg(
        F.count("gap").alias("n"), F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"))
    player = Window.partitionBy("player_id")
    ranked = counted.withColumns({"up_to": F.sum("n").over(player.orderBy(F.asc_nulls_first("gap"))), "all": F.sum("n").over(player)})
    quartile = lambda share: F.min(F.when(F.col("up_to") >= F.col("all") * share, F.col("gap")))
    return ranked.groupBy("player_id").agg(
        F.sum("n").alias("gaps"), quartile(0.25).alias("gap_q1"), quartile(0.5).alias("gap_median"), quartile(0.75).alias("gap_q3"),
        F.bit_count(F.bit_or("hours")).cast("int").alias("day_hours"))


def patterns_before_leaving(actions: DataFrame, longest: int = LONGEST_PATTERN, away_days: int = AWAY_DAYS,
                            end: str = LAST_INSTANT) -> DataFrame:
    """How often players leave after each run of up to `longest` neighbouring actions.

    A player has left after an action if none follows within away_days. Only actions that lie more
    than away_days before `end` are judged, since what follows the others is not known yet.
    Whole-row repeats count once. Actions are numbered per player and compared in blocks, which
    also hold the few neighbours they need from the blocks beside them.
    """
    end_time = F.lit(end).cast("timestamp_ntz")
    away = F.make_dt_interval(F.lit(away_days))
    used = actions.select(*EVENT_COLUMNS).distinct().where(
        f"player_id IS NOT NULL AND event_type IS NOT NULL AND event_time <> {UNKNOWN_TIME}").where(F.col("event_time") < end_time)
    placed = with_positions(used, "player_id", "event_time", "event_id", "game_id", "event_type")
    own, at = F.floor(F.col("position") / PATTERN_BLOCK), F.col("position") % PATTERN_BLOCK
    blocks = F.array_compact(F.array(own, F.when(at >= PATTERN_BLOCK - longest + 1, own + 1), F.when((at == 0) & (own > 0), own - 1)))
    copies = placed.select("player_id", "position", "event_type", "event_time", own.alias("own"), F.explode(blocks).alias("block"))
    in_block = Window.partitionBy("player_id", "block").orderBy("position")
    back = [F.lag("event_type", n).over(in_block) for n in range(longest - 1, 0, -1)]
    judged = copies.select("*", F.array(*back, "event_type").alias("types"), F.lead("event_time").over(in_block).alias("next")).where(
        F.col("own") == F.col("block")).where(F.col("event_time") < end_time - away)
    patterns = F.filter(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.slice("types", -n, n)), lambda p: p[0].isNotNull())
    left = F.col("next").isNull() | (F.col("next") > F.col("event_time") + away)
    return judged.select(F.explode(patterns).alias("pattern"), left.cast("long").alias("left")).groupBy("pattern").agg(
        F.count("*").alias("times"), F.sum("left").alias("left_after")).withColumn("leave_share", F.col("left_after") / F.col("times"))


def daily_player_sketches(actions: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per day on which anyone acted: day, and a sketch of its players that can be merged with others."""
    used = actions.where(f"player_id IS NOT NULL AND event_time <> {UNKNOWN_TIME}")
    return used.groupBy(F.to_date("event_time").alias("day")).agg(F.theta_sketch_agg("player_id", size).alias("players"))


def active_players(summaries: DataFrame, first: dt.date, last: dt.date, size: int = SKETCH_SIZE) -> int:
    """Estimated distinct players from day `first` to day `last`, from stored daily summaries alone."""
    span = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return span.agg(F.theta_sketch_estimate(F.theta_union_agg("players", size))).first()[0] or 0


def rolling_active_players(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30), size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct players in the spans of calendar days that end with each day of the summaries.

    The summaries have one row per day, so the window over all of them holds a few thousand rows
    at any number of players.
    """
    def within(days: int) -> Column:
        span = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
        return F.theta_sketch_estimate(F.theta_union_agg("players", size).over(span)).alias(f"players_{days}")

    return summaries.select("day", *map(within, spans))


def actions_with_their_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide table of actions and the games they belonged to."""
    actions, games = read_entity(spark, tables_dir, "game_event", EVENT), read_entity(spark, tables_dir, "game", GAME)
    return materialize(with_game_at_the_time(actions, games))


def player_action_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pace and hours of every player."""
    return action_rhythm(read_entity(spark, tables_dir, "game_event", EVENT))


def actions_before_leaving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of up to four actions and how often players stay away for 90 days after them."""
    return patterns_before_leaving(read_entity(spark, tables_dir, "game_event", EVENT))


def active_players_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players active on each day, and in the 7 and 30 days that end with it."""
    return rolling_active_players(materialize(daily_player_sketches(read_entity(spark, tables_dir, "game_event", EVENT))))


ACTIONS_WITH_THEIR_GAME_SQL = """
WITH g AS (SELECT game_id, started_at, location, type, tournament_id FROM game
           WHERE game_id IS NOT NULL AND started_at <> TIMESTAMP '1970-01-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY game_id, started_at ORDER BY location DESC NULLS LAST,
                                      type DESC NULLS LAST, tournament_id DESC NULLS LAST) = 1)
SELECT e.*, g.location, g.type, g.started_at, g.tournament_id
FROM game_event e ASOF LEFT JOIN g ON e.game_id = g.game_id
     AND nullif(e.event_time, TIMESTAMP '1970-01-01 00:00:00') >= g.started_at
"""
PLAYER_ACTION_RHYTHM_SQL = """
WITH t AS (SELECT DISTINCT player_id, event_time FROM game_event
           WHERE player_id IS NOT NULL AND event_time <> TIMESTAMP '1970-01-01 00:00:00'),
g AS (SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY player_id ORDER BY event_time)) AS gap FROM t),
k AS (SELECT player_id, hour(event_time) AS h, CASE WHEN gap <= 1800 THEN gap::DOUBLE END AS gap FROM g)
SELECT player_id, count(gap) AS gaps, quantile_disc(gap, 0.25) AS gap_q1, quantile_disc(gap, 0.5) AS gap_median,
       quantile_disc(gap, 0.75) AS gap_q3, count(DISTINCT h)::INT AS day_hours
FROM k GROUP BY player_id
"""
ACTIONS_BEFORE_LEAVING_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_event),
u AS (SELECT * FROM d WHERE player_id IS NOT NULL AND event_type IS NOT NULL AND event_time < TIMESTAMP '2025-01-01 00:00:00'
      AND event_time <> TIMESTAMP '1970-01-01 00:00:00'),
n AS (SELECT event_time, [lag(event_type, 3) OVER w, lag(event_type, 2) OVER w, lag(event_type) OVER w, event_type] AS types,
             lead(event_time) OVER w AS next
      FROM u WINDOW w AS (PARTITION BY player_id ORDER BY event_time, event_id NULLS FIRST, game_id NULLS FIRST, event_type)),
p AS (SELECT types[5 - k:4] AS pattern, coalesce(next > event_time + INTERVAL 90 DAY, true) AS gone
      FROM n, range(1, 5) r(k) WHERE types[5 - k] IS NOT NULL AND event_time < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY)
SELECT pattern, count(*) AS times, sum(gone::INT)::BIGINT AS left_after, left_after / times AS leave_share FROM p GROUP BY pattern
"""
