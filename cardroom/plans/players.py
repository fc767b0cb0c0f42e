"""Jobs that follow players over time and across accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardroom.operators.components import connected_components
from cardroom.operators.spread import spread
from cardroom.schemas import EVENT, PLAYER
from cardroom.sinks.export import read_csv_report, write_csv
from cardroom.sources.tables import read_entity
from cardroom.storage import fresh_dir, materialize

IDLE_SECONDS = 30 * 60
SHARED_GAMES = 10
TELLING_GAMES = 3


def sessions(actions: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Each player's actions split wherever more than idle_seconds lie between two of them.

    Actions are put in order, and most sessions counted, day by day, so those of one very busy
    player are spread over many tasks. Only sessions that go on past midnight need more: they are
    found from the first and last times of the days, and their actions are brought together.
    """
    used = actions.where("player_id IS NOT NULL AND event_time IS NOT NULL").select(
        "player_id", "event_time", "event_id", "game_id", F.to_date("event_time").alias("day")).where("day IS NOT NULL")
    in_day = Window.partitionBy("player_id", "day").orderBy("event_time")
    days = Window.partitionBy("player_id").orderBy("day")
    idle = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(idle_seconds))
    part = ["player_id", "day", "begun"]

    def in_parts(rows: DataFrame) -> DataFrame:
        """With `begun`, when the part of a session that lies within the day begins."""
        last = F.lag("event_time").over(in_day)
        opens = F.when(last.isNull() | (F.col("event_time") > last + idle), F.col("event_time"))
        return rows.withColumn("opens", opens).withColumn("begun", F.max("opens").over(in_day)).drop("opens")

    second = lambda time: F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    ends = in_parts(spread(used.select("player_id", "event_time", "day"), "player_id", "day")).groupBy("player_id", "day").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.max("begun").alias("latest")).where(
        (second("first") <= idle_seconds) | (second("last") >= 24 * 3600 - 1 - idle_seconds))  # others touch no other day
    goes_on = F.coalesce(F.col("first") <= F.lag("last").over(days) + idle, F.lit(False))
    opened = F.when(~F.col("goes_on") | (F.col("latest") > F.col("first")), F.col("latest"))
    started = F.max("opened").over(days.rowsBetween(Window.unboundedPreceding, -1))
    later = materialize(ends.withColumn("goes_on", goes_on).withColumn("opened", opened).withColumn("started_at", started).where(
        "goes_on").select("player_id", "day", F.col("first").alias("begun"), "started_at"))
    earliest = later.select("player_id", F.to_date("started_at").alias("day"), F.col("started_at").alias("begun"), "started_at")
    past_midnight = later.unionByName(earliest.distinct())

    def counted(rows: DataFrame, *session: str) -> DataFrame:
        """One row per session. Each id is a row of its own at first, so parts are counted where they lie."""
        ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in ("event_id", "game_id")])
        single = rows.select(*session, "event_time", F.inline(ids)).groupBy(*session, "kind", "id").agg(F.max("event_time").alias("last"))
        distinct = lambda kind: F.count(F.when(F.col("kind") == kind, F.col("id")))
        return single.groupBy(*session).agg(
            F.max("last").alias("ended_at"), distinct("event_id").alias("actions"), distinct("game_id").alias("games"))

    parts = in_parts(spread(used, "player_id", "day"))
    within = counted(parts, *part).join(past_midnight, part, "left_anti")
    across = counted(parts.join(past_midnight, part), "player_id", "started_at")
    return within.drop("day").withColumnRenamed("begun", "started_at").unionByName(across)


def retention(actions: DataFrame) -> DataFrame:
    """Of the players who first acted in a month, how many act in each later one.

    The first instant of 1970 stands for an unknown time and is left out.
    """
    used = actions.where("player_id IS NOT NULL AND event_time <> TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    months = used.select("player_id", F.trunc("event_time", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("player_id"))
    counts = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count("player_id").alias("players"))
    size = F.max_by("players", -F.unix_date("month")).over(Window.partitionBy("cohort_month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return counts.select("cohort_month", later.alias("months_later"), "players", (F.col("players") / size).alias("share"))


def accounts_sharing_email(players: DataFrame) -> DataFrame:
    """Player ids in groups that are connected through shared e-mail addresses."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    used = players.select(F.col("id").alias("player_id"), email.alias("email")).where("player_id IS NOT NULL AND email <> ''").distinct()
    links = used.join(used.groupBy("email").agg(F.min("player_id").alias("first")), "email").where("player_id <> first")
    groups = connected_components(links, "player_id", "first")
    sizes = groups.groupBy("component").agg(F.count("node").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("player_id"), F.col("component").alias("group_id"), "accounts")


def players_meeting_often(actions: DataFrame, min_games: int = SHARED_GAMES) -> DataFrame:
    """Pairs of players who take part in at least min_games of the same games.

    Games are ordered by how many players they have, and the busiest few of each player are left
    out at first. Two players with enough games in common also share some that neither of them left
    out, and most others share fewer, so few pairs remain; games that nearly everyone plays pair
    nobody. Only for those are the games counted that one of the two had left out. As all leave out
    games in the same order, the one who went further in it has left out all of these.
    """
    telling_games = min(min_games, TELLING_GAMES)
    taking = spread(actions.where("player_id IS NOT NULL AND game_id IS NOT NULL").select("player_id", "game_id"), "game_id").distinct()
    of_player = Window.partitionBy("player_id")
    busiest = F.row_number().over(of_player.orderBy(F.desc("players"), F.desc("game_id")))
    shared = materialize(
        taking.withColumn("players", F.count("*").over(Window.partitionBy("game_id")))
        .withColumn("nth", busiest).withColumn("games", F.count("*").over(of_player))
        .where((F.col("players") > 1) & (F.col("games") >= min_games)))

    is_left_out = F.col("nth") <= min_games - telling_games
    left_out = shared.where(is_left_out).select("player_id", "game_id")
    telling = spread(shared.where(~is_left_out).select("game_id", "player_id"), "game_id")
    pair = ["player_a", "player_b"]
    met = telling.alias("a").join(telling.alias("b"), "game_id").where("a.player_id < b.player_id").groupBy(
        F.col("a.player_id").alias("player_a"), F.col("b.player_id").alias("player_b")).agg(F.count("*").alias("told"))
    last = shared.where(F.col("nth") == max(min_games - telling_games, 1)).withColumn("last", F.struct("players", "game_id"))
    last_a, last_b = (last.select(*[F.col(c).alias(f"{name}_{x}") for c, name in (
        ("player_id", "player"), ("games", "games"), ("last", "last"))]) for x in "ab")
    met = materialize(met.where(F.col("told") >= telling_games).join(last_a, "player_a").join(last_b, "player_b"))

    further = lambda x, y: F.when(F.col("last_a") < F.col("last_b"), F.col(x)).otherwise(F.col(y))
    sides = met.select(*pair, further(*pair).alias("one"), further(*pair[::-1]).alias("other"))
    missed = sides.join(left_out.withColumnRenamed("player_id", "one"), "one").join(
        shared.select(F.col("player_id").alias("other"), "game_id"), ["other", "game_id"])
    missed = missed.groupBy(*pair).agg(F.count("*").alias("missed"))
    often = met.join(missed, pair, "left").withColumn("shared_games", F.col("told") + F.coalesce("missed", F.lit(0)))
    return often.where(F.col("shared_games") >= min_games).select(*pair, "shared_games", "games_a", "games_b")


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playing sessions, split after 30 idle minutes."""
    return sessions(read_entity(spark, tables_dir, "game_event", EVENT))


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts and how many of their players come back."""
    return retention(read_entity(spark, tables_dir, "game_event", EVENT))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts connected through e-mail addresses."""
    return accounts_sharing_email(read_entity(spark, tables_dir, "player", PLAYER))


def frequent_co_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of players with ten or more games in common."""
    return players_meeting_often(read_entity(spark, tables_dir, "game_event", EVENT))


def export_players_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the players as CSV, one part file per partition, and read the folder back."""
    quotes = {"escape": '"'}  # doubled quotes leave backslashes as they are
    players = read_entity(spark, tables_dir, "player", PLAYER).repartition(spark.sparkContext.defaultParallelism)
    folder = write_csv(players, fresh_dir(spark, "export") + "/", name="export", single_file=False, **quotes)
    return read_csv_report(spark, folder, PLAYER, **quotes)


PLAYER_SESSIONS_SQL = """
WITH used AS (SELECT * FROM game_event WHERE player_id IS NOT NULL AND event_time IS NOT NULL),
opened AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens
           FROM used WINDOW w AS (PARTITION BY player_id ORDER BY event_time)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY player_id ORDER BY event_time) AS session FROM opened)
SELECT player_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(DISTINCT event_id) AS actions,
       count(DISTINCT game_id) AS games
FROM numbered GROUP BY player_id, session
"""
PLAYER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT player_id, date_trunc('month', event_time)::DATE AS month FROM game_event
           WHERE player_id IS NOT NULL AND event_time <> TIMESTAMP '1970-01-01 00:00:00'),
c AS (SELECT *, min(month) OVER (PARTITION BY player_id) AS cohort_month FROM m),
n AS (SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, count(*) AS players
      FROM c GROUP BY ALL)
SELECT cohort_month, months_later, players, players / first(players) OVER (PARTITION BY cohort_month ORDER BY months_later) AS share
FROM n
"""
FREQUENT_CO_PLAYERS_SQL = """
WITH t AS (SELECT DISTINCT player_id, game_id FROM game_event WHERE player_id IS NOT NULL AND game_id IS NOT NULL),
n AS (SELECT player_id, count(*) AS games FROM t GROUP BY player_id),
p AS (SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS shared_games
      FROM t a JOIN t b ON a.game_id = b.game_id AND a.player_id < b.player_id GROUP BY ALL HAVING count(*) >= 10)
SELECT player_a, player_b, shared_games, a.games AS games_a, b.games AS games_b
FROM p JOIN n a ON a.player_id = player_a JOIN n b ON b.player_id = player_b
"""
