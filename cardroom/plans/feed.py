"""Merging delivered event lines into the action table, and the reports run from landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cardroom.functions.time import utc_wall_clock
from cardroom.operators.records import keep_last
from cardroom.duckdb_sql import parsed_lines_sql
from cardroom.schemas import EVENT_COLUMNS
from cardroom.sinks.export import write_bucketed_table
from cardroom.functions.text import is_blank
from cardroom.sources.landing import lines_of_kind, parse_lines, parsed

# Order of deliveries: a later delivery of an event id replaces an earlier one.
DELIVERY_ORDER = ("received_at", "file_name", "line_no")


def as_table_rows(parsed_events: DataFrame) -> DataFrame:
    """Parsed event lines with event_time as TIMESTAMP_NTZ wall-clock time, like the action table."""
    return parsed_events.withColumn("event_time", utc_wall_clock("event_time"))


def feed_events(landing: DataFrame) -> DataFrame:
    """Event lines as typed rows with their delivery (received_at, file_name, line_no).

    Only rows with an event id can be merged; all-null and null-id rows are left out.
    """
    rows = parse_lines(landing, "event", keep_meta=True)
    return as_table_rows(rows).where(F.col("event_id").isNotNull())


def parsed_feed(landing: DataFrame) -> DataFrame:
    """Every event line as a typed row with its delivery, and its text where it has no event id."""
    rows = as_table_rows(parse_lines(landing, "event", keep_meta=True, keep_line=True))
    return rows.withColumn("line", F.when(F.col("event_id").isNull(), F.col("line")))


def unmergeable_lines(landing: DataFrame) -> DataFrame:
    """Non-blank event lines that cannot be merged: no event id after permissive parsing."""
    rows = lines_of_kind(landing, "event").where(~is_blank("line"))
    no_id = parsed("line", "event").getField("event_id").isNull()
    return rows.where(no_id).select("file_name", "line_no", "received_at", "line")


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per event id: its latest delivery by received_at, then file_name, then line_no."""
    keep = [c for c in EVENT_COLUMNS if c != "event_id"]
    return keep_last(feed, "event_id", DELIVERY_ORDER, keep).select(*EVENT_COLUMNS)


def merge_feed(actions: DataFrame, feed: DataFrame) -> DataFrame:
    """The action table with the feed merged in by event_id.

    Each feed event id's latest delivery replaces every action row with that id; action rows
    whose id is null or absent from the feed stay unchanged, repeats included. Merging the
    same feed again changes nothing. The anti-join needs only the feed's ids; adaptive
    execution broadcasts them when they are few and splits skewed partitions otherwise.
    """
    latest = latest_deliveries(feed)
    if not isinstance(actions.schema["event_time"].dataType, TimestampNTZType):
        latest = latest.withColumn("event_time", F.col("event_time").cast(actions.schema["event_time"].dataType))
    kept = actions.select(*EVENT_COLUMNS).join(latest.select("event_id"), "event_id", "left_anti")
    return kept.unionByName(latest)


def upsert_events_from_feed(actions: DataFrame, landing: DataFrame) -> DataFrame:
    """merge_feed over all event lines of the landing table."""
    return merge_feed(actions, feed_events(landing))


def upsert_into_table(spark, actions_table: str, landing: DataFrame, output_table: str, buckets: int) -> str:
    """Merge the event lines into a catalog action table bucketed by event_id; write the new version.

    With the action table bucketed by event_id, the merge reads it without a shuffle: only
    the feed's ids and rows are redistributed to the table's buckets, so a merge costs a
    scan of the table plus a shuffle of the feed, not a shuffle of the whole table. The new
    version is written bucketed the same way, ready for the next merge. Returns its name.

    Spark keeps the side with more partitions in place, so `buckets` should be at least
    spark.sql.shuffle.partitions; with fewer, the table itself is redistributed.
    """
    merged = upsert_events_from_feed(spark.table(actions_table), landing)
    return write_bucketed_table(merged, output_table, "event_id", buckets)


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

FEED_EVENTS_SQL = f"SELECT * FROM ({parsed_lines_sql('event', meta=True)}) WHERE event_id IS NOT NULL"
LATEST_DELIVERIES_SQL = (
    f"SELECT event_id, game_id, player_id, event_type, event_time FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY event_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM ({FEED_EVENTS_SQL})) "
    f"WHERE rn = 1"
)
UPSERT_EVENTS_FROM_FEED_SQL = (
    f"WITH latest AS ({LATEST_DELIVERIES_SQL}) "
    "SELECT event_id, game_id, player_id, event_type, event_time FROM game_event "
    "WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM latest) "
    "UNION ALL SELECT event_id, game_id, player_id, event_type, event_time FROM latest"
)
FIRST_DELIVERIES_SQL = (
    f"SELECT event_id, game_id, player_id, event_type, event_time FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY event_id ORDER BY received_at, file_name, line_no) AS rn FROM ({FEED_EVENTS_SQL})) WHERE rn = 1"
)
