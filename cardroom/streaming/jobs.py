"""Stream jobs over a folder of tables: the landing table is read as a stream until it is drained.

Each job starts one of the streams in `feeds` on the files of the landing table, writes its
output and checkpoint under a new folder on shared storage, and returns what readers of the
output see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardroom.duckdb_sql import top_with_ties_sql
from cardroom.sources import landing as landing_lines
from cardroom.sources.tables import read_table
from cardroom.storage import fresh_dir
from cardroom.streaming import feeds

DRAIN = {"availableNow": True}


def _run(spark: SparkSession, tables_dir: str, label: str) -> tuple[DataFrame, str]:
    source = f"{tables_dir.rstrip('/')}/landing_line*.parquet"
    return feeds.landing_stream(spark, source), fresh_dir(spark, label)


def stream_ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-ingest")
    feeds.start_ingest_events(stream, f"{out}/table", f"{out}/rejects", f"{out}/checkpoint", DRAIN).awaitTermination()
    return feeds.ingested_events(spark, f"{out}/table")


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-dedup")
    feeds.start_dedup_events(stream, f"{out}/table", f"{out}/checkpoint", DRAIN).awaitTermination()
    return feeds.first_deliveries(spark, f"{out}/table")


def stream_upsert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-upsert")
    feeds.start_upsert_events(stream, f"{out}/changes", f"{out}/checkpoint", DRAIN).awaitTermination()
    actions = read_table(spark, tables_dir, "game_event")
    return spark.read.parquet(feeds.compact_upserts(spark, actions, f"{out}/changes", f"{out}/merged"))


def stream_monthly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-monthly")
    feeds.start_monthly_event_counts(stream, f"{out}/counts", f"{out}/checkpoint", DRAIN).awaitTermination()
    return feeds.monthly_counts(spark, f"{out}/counts")


def stream_location_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-location-stats")
    feeds.start_location_type_stats(stream, f"{out}/stats", f"{out}/checkpoint", DRAIN).awaitTermination()
    return feeds.location_type_stats(spark, f"{out}/stats")


def stream_top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-top-players")
    feeds.start_top_players(stream, f"{out}/leaders", f"{out}/checkpoint", "CALL", DRAIN).awaitTermination()
    return feeds.current_leaders(spark, f"{out}/leaders")


def stream_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-redelivered")
    feeds.start_file_fingerprints(stream, f"{out}/prints", f"{out}/checkpoint", DRAIN).awaitTermination()
    return feeds.redelivered_from_fingerprints(spark, f"{out}/prints")


def stream_windowed_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out = _run(spark, tables_dir, "stream-windows")
    feeds.start_future_actions(stream, f"{out}/future", f"{out}/future-checkpoint", trigger=DRAIN).awaitTermination()
    feeds.start_windowed_event_counts(stream, f"{out}/windows", f"{out}/checkpoint", "2 hours", "1 hour",
                                      DRAIN).awaitTermination()
    return spark.read.parquet(f"{out}/windows")


# What the drained streams hold, over a view named landing_line (DuckDB).
STREAM_MONTHLY_EVENT_COUNTS_SQL = (
    "SELECT event_type, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, "
    f"count(*) AS events FROM ({landing_lines.EVENT_LINES_SQL}) GROUP BY ALL"
)
STREAM_LOCATION_TYPE_STATS_SQL = (
    "SELECT location, type, count(DISTINCT game_id) AS games "
    f"FROM ({landing_lines.GAME_LINES_SQL}) GROUP BY location, type"
)
STREAM_TOP_PLAYERS_SQL = top_with_ties_sql(
    "SELECT player_id, count(DISTINCT event_id) AS num_events "
    f"FROM ({landing_lines.EVENT_LINES_SQL}) WHERE event_type = 'CALL' GROUP BY player_id",
    "num_events", "player_id, num_events",
)
