"""Nightly work on delivered files: load them into the tables, fold change logs, keep player history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cardroom.duckdb_sql import parsed_lines_sql
from cardroom.functions.text import file_kind, is_blank
from cardroom.functions.time import utc_wall_clock
from cardroom.operators.records import keep_last, with_neighbour
from cardroom.plans.feed import DELIVERY_ORDER, feed_events, merge_feed
from cardroom.schemas import BY_KIND, EVENT, PLAYER_COLUMNS
from cardroom.sources.landing import META, REDELIVERED_FILES_SQL, parse_lines, redelivered_files
from cardroom.sources.tables import read_entity, read_table
from cardroom.storage import fresh_dir, materialize

# Of each kind of file: the table it belongs to and that table's id.
TABLES = {"event": ("game_event", "event_id"), "game": ("game", "game_id"), "player": ("player", "id")}
DETAILS = [c for c in PLAYER_COLUMNS if c != "id"]


def player_versions(landing: DataFrame) -> DataFrame:
    """Each version of a player's details with the time span valid_from to valid_to in which it held.

    A delivered record opens a new version when its details differ from the player's record
    before it. Files that repeat an earlier file take no part; of the records that arrive at
    one time the last counts.
    """
    used = landing.join(redelivered_files(landing), "file_name", "left_anti")
    rows = parse_lines(used, "player", keep_meta=True).where("id IS NOT NULL")
    last = keep_last(rows, ["id", "received_at"], ["file_name", "line_no"], DETAILS)
    records = materialize(last.withColumn("day", F.to_date("received_at")))
    details = F.struct(*DETAILS)
    opened = with_neighbour(records, "id", "day", "received_at", details, "before").where(
        ~details.eqNullSafe(F.col("before"))).drop("before")
    spans = with_neighbour(opened, "id", "day", "received_at", F.col("received_at"), "valid_to", following=True)
    return spans.select("id", *DETAILS, F.col("received_at").alias("valid_from"), "valid_to")


def load_files(spark: SparkSession, landing: DataFrame, tables: dict[str, DataFrame], folder: str,
               loaded: DataFrame | None = None) -> DataFrame:
    """Merge delivered files into new versions of the tables and report what changed in each.

    tables: the current table for each file kind. Files listed in `loaded` (file_name) and files
    that repeat an earlier one are skipped. Of each id the latest delivery replaces all its rows.
    `folder` receives the merged tables under their names, `rejected_lines` (those without an id)
    and, once the tables are complete, `loaded_files` for the next run.
    """
    files = landing.groupBy("file_name").agg(F.count_if(~is_blank("line")).alias("lines")).where(
        file_kind("file_name").isin(*BY_KIND)).join(redelivered_files(landing), "file_name", "left_anti")
    if loaded is not None:
        files = files.join(loaded, "file_name", "left_anti")
    files = materialize(files)
    delivered = {r["kind"]: r for r in files.groupBy(file_kind("file_name").alias("kind")).agg(
        F.count("file_name").alias("files"), F.sum("lines").alias("lines")).collect()}  # a row per kind
    used = landing.join(files, "file_name", "left_semi")

    report = []
    for kind, (name, key) in TABLES.items():
        current = tables[kind]
        rows = parse_lines(used, kind, keep_meta=True, keep_line=True)
        for field in current.schema.fields:
            if isinstance(field.dataType, TimestampNTZType):
                rows = rows.withColumn(field.name, utc_wall_clock(field.name))
        rows = materialize(rows.withColumn("line", F.when(F.col(key).isNull(), F.col("line"))))
        rejected = rows.where(F.col(key).isNull()).select(*META, "line")
        rejected.write.parquet(f"{folder}/rejected_lines/table_name={name}")
        values = [c for c in current.columns if c != key]
        latest = materialize(keep_last(rows.where(F.col(key).isNotNull()), key, DELIVERY_ORDER, values))
        current.join(latest, key, "left_anti").unionByName(latest).write.parquet(f"{folder}/{name}")

        ids, replaced = latest.count(), latest.join(current, key, "left_semi").count()
        own = delivered.get(kind)
        report.append((name, own["files"] if own else 0, own["lines"] if own else 0, rejected.count(), ids - replaced,
                       replaced, spark.read.parquet(f"{folder}/{name}").count()))
    files.select("file_name").write.parquet(f"{folder}/loaded_files")
    return spark.createDataFrame(
        report, "table_name string, files long, lines long, rejected long, added long, replaced long, rows long")


def player_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of every player's details as a table and return it."""
    return materialize(player_versions(read_table(spark, tables_dir, "landing_line")))


def load_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered files into new versions of the three tables; one report row per table."""
    tables = {kind: read_entity(spark, tables_dir, name, BY_KIND[kind]) for kind, (name, _) in TABLES.items()}
    return load_files(spark, read_table(spark, tables_dir, "landing_line"), tables, fresh_dir(spark, "load"))


def compact_upserted_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the log of delivered changes into a new version of the action table.

    The version before it stays as it is, so readers can use it until the new one is complete.
    """
    changes = materialize(feed_events(read_table(spark, tables_dir, "landing_line")))
    return materialize(merge_feed(read_entity(spark, tables_dir, "game_event", EVENT), changes))


_FIRST_DELIVERED = f"file_name NOT IN (SELECT file_name FROM ({REDELIVERED_FILES_SQL}))"
_DETAILS = ", ".join(DETAILS)
PLAYER_HISTORY_SQL = f"""
WITH p AS (SELECT * FROM ({parsed_lines_sql("player", meta=True)}) WHERE id IS NOT NULL AND {_FIRST_DELIVERED}),
one AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY file_name DESC, line_no DESC) = 1),
opened AS (SELECT * FROM one
           QUALIFY row({_DETAILS}) IS DISTINCT FROM lag(row({_DETAILS})) OVER (PARTITION BY id ORDER BY received_at))
SELECT id, {_DETAILS}, received_at AS valid_from, lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS valid_to
FROM opened
"""


def _load_report_sql(kind: str, name: str, key: str) -> str:
    parsed = f"(SELECT * FROM ({parsed_lines_sql(kind, meta=True)}) WHERE {_FIRST_DELIVERED})"
    files = f"landing_line WHERE regexp_matches(file_name, '(^|/){kind}_[^/]*$') AND {_FIRST_DELIVERED}"
    ids = f"(SELECT DISTINCT {key} FROM {parsed} WHERE {key} IS NOT NULL)"
    return f"""
    SELECT '{name}' AS table_name, (SELECT count(DISTINCT file_name) FROM {files}) AS files,
           (SELECT count(*) FROM {parsed}) AS lines, (SELECT count(*) FROM {parsed} WHERE {key} IS NULL) AS rejected,
           (SELECT count(*) FROM {ids} WHERE {key} NOT IN (SELECT {key} FROM {name} WHERE {key} IS NOT NULL)) AS added,
           (SELECT count(*) FROM {ids} WHERE {key} IN (SELECT {key} FROM {name})) AS replaced,
           (SELECT count(*) FROM {name} WHERE {key} IS NULL OR {key} NOT IN {ids}) + (SELECT count(*) FROM {ids}) AS rows"""


LOAD_DELIVERED_FILES_SQL = " UNION ALL ".join(_load_report_sql(kind, *table) for kind, table in TABLES.items())
