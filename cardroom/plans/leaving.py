"""Jobs about players who stop playing: who is likely to, and whose details are to be erased."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.functions.text import file_kind, is_blank
from cardroom.plans.behaviour import UNKNOWN_TIME
from cardroom.schemas import EVENT, PLAYER
from cardroom.sources.landing import PLAYER_LINES_SQL, parsed
from cardroom.sources.tables import read_entity, read_table
from cardroom.storage import fresh_dir, materialize

EXPIRED_BEFORE = dt.date(2023, 1, 1)
FORECAST_DAY = dt.date(2024, 1, 1)
AWAY_DAYS = 90
SEEN_DAYS = 365
EARLIER_DAYS = 4  # how many earlier days, each AWAY_DAYS before the next, the forecast learns from
HABITS = ["quiet", "steady", "often", "lately", "age"]


def expired_players(actions: DataFrame, before: dt.date = EXPIRED_BEFORE) -> DataFrame:
    """player_id of everyone whose actions with a known time all lie before a day."""
    known = actions.where(f"player_id IS NOT NULL AND event_time <> {UNKNOWN_TIME}")
    return known.groupBy("player_id").agg(F.max("event_time").alias("last")).where(
        F.col("last") < F.lit(before).cast("timestamp_ntz")).select("player_id")


def erase_rows(rows: DataFrame, owner: Column, unclear: Column, expired: DataFrame, path: str) -> dict[str, int]:
    """Write rows without those whose owner has expired, unchanged, and count them: erased, unclear, kept.

    unclear marks rows whose owner cannot be told; they are kept.
    """
    kept = [F.col(f"row.{c}").alias(c) for c in rows.columns]
    marked = rows.select(F.struct(*rows.columns).alias("row"), owner.alias("owner"), unclear.alias("unclear")).join(
        expired.select("player_id", F.lit(True).alias("gone")), F.col("owner") == F.col("player_id"), "left")
    gone = F.col("gone").isNotNull()
    marked.where(~gone).select(*kept).write.parquet(path)
    return marked.agg(F.count_if(gone).alias("erased"), F.count_if(F.col("unclear") & ~gone).alias("unclear"),
                      F.count_if(~gone).alias("kept")).first().asDict()


def erase_players(spark: SparkSession, players: DataFrame, actions: DataFrame, landing: DataFrame, folder: str,
                  before: dt.date = EXPIRED_BEFORE) -> DataFrame:
    """Write the player table and the delivered lines to `folder` without players who expired before a day.

    Delivered files of other kinds stay as they are. One report row per table.
    """
    expired = materialize(expired_players(actions, before))
    own = (file_kind("file_name") == "player") & ~is_blank("line")
    line_owner = F.when(own, parsed("line", "player")["id"])
    found = {
        "player": erase_rows(players, F.col("id"), F.col("id").isNull(), expired, f"{folder}/player"),
        "landing_line": erase_rows(landing, line_owner, own & line_owner.isNull(), expired, f"{folder}/landing_line"),
    }
    return spark.createDataFrame([(name, *counts.values()) for name, counts in found.items()],
                                 "table_name string, erased long, unclear long, kept long")


def habits(days: DataFrame, day: dt.date) -> DataFrame:
    """What is known on a day of each player who acted in the year before: HABITS, and `stayed_away` afterwards.

    days: the distinct player_id and day of actions. stayed_away is true if the player has no action
    in the AWAY_DAYS from that day on.
    """
    placed = days.select("player_id", F.datediff(F.lit(day), "day").alias("ago")).where(F.col("ago") > -AWAY_DAYS)
    seen = placed.select("player_id", F.when(F.col("ago") > 0, F.col("ago")).alias("before"), F.when(F.col("ago") <= 0, 1).alias("after"),
                         F.when(F.col("ago").between(1, SEEN_DAYS), F.col("ago")).alias("year"),
                         F.when(F.col("ago").between(1, AWAY_DAYS), 1).alias("lately"))
    known = seen.groupBy("player_id").agg(
        F.min("before").alias("last"), F.max("before").alias("first"), F.max("year").alias("first_of_year"), F.count("year").alias("often"),
        F.count("lately").alias("lately"), F.count("after").alias("after")).where(F.col("last") <= SEEN_DAYS)
    every = (F.col("first_of_year") - F.col("last")) / F.greatest(F.col("often") - 1, F.lit(1))
    return known.select("player_id", F.log1p("last").alias("quiet"), F.log1p(every).alias("steady"), F.log1p("often").alias("often"),
                        F.log1p("lately").alias("lately"), F.log1p("first").alias("age"), (F.col("after") == 0).alias("stayed_away"))


def churn_scores(actions: DataFrame, day: dt.date = FORECAST_DAY) -> DataFrame:
    """The chance that each player seen in the year before `day` stays away for the AWAY_DAYS that follow.

    A logistic regression learns from the same view of earlier days, of which all that followed also
    lies before `day`. Later actions are never read. When the earlier players all stayed away or all
    came back, or there are none, everyone has the same score.
    """
    used = actions.where(f"player_id IS NOT NULL AND event_time IS NOT NULL AND event_time <> {UNKNOWN_TIME}").where(
        F.col("event_time") < F.lit(day).cast("timestamp_ntz"))
    days = materialize(used.select("player_id", F.to_date("event_time").alias("day")).distinct())
    past = reduce(DataFrame.unionByName, [habits(days, day - dt.timedelta(n * AWAY_DAYS)) for n in range(1, EARLIER_DAYS + 1)])
    vectors = VectorAssembler(inputCols=HABITS, outputCol="features")
    known = materialize(past.select(*HABITS, F.col("stayed_away").cast("double").alias("label")))
    shares = known.agg(F.count("*"), F.avg("label")).first()
    now = habits(days, day)
    if shares[1] in (None, 0.0, 1.0):
        return now.select("player_id", F.lit(0.5 if shares[1] is None else shares[1]).alias("churn_score"))
    model = LogisticRegression(regParam=0.001).fit(vectors.transform(known))
    return model.transform(vectors.transform(now)).select("player_id", vector_to_array("probability")[1].alias("churn_score"))


def erase_expired_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player table and the delivered lines without players last seen before 2023."""
    return erase_players(spark, read_entity(spark, tables_dir, "player", PLAYER), read_entity(spark, tables_dir, "game_event", EVENT),
                         read_table(spark, tables_dir, "landing_line"), fresh_dir(spark, "erased"))


def player_churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely players of 2023 are to stay away for the first 90 days of 2024."""
    return churn_scores(read_entity(spark, tables_dir, "game_event", EVENT))


ERASE_EXPIRED_PLAYERS_SQL = f"""
WITH x AS (SELECT player_id FROM game_event WHERE player_id IS NOT NULL AND event_time <> TIMESTAMP '1970-01-01 00:00:00'
           GROUP BY player_id HAVING max(event_time) < TIMESTAMP '2023-01-01 00:00:00'),
l AS (SELECT id FROM ({PLAYER_LINES_SQL})),
n AS (SELECT (SELECT count(*) FROM player WHERE id IN (FROM x)) AS p, (SELECT count(*) FROM l WHERE id IN (FROM x)) AS l)
SELECT 'player' AS table_name, p AS erased, (SELECT count(*) FROM player WHERE id IS NULL) AS unclear,
       (SELECT count(*) FROM player) - p AS kept FROM n
UNION ALL SELECT 'landing_line', l, (SELECT count(*) FROM l WHERE id IS NULL), (SELECT count(*) FROM landing_line) - l FROM n
"""
