"""Writers for reports and tables.

Report folders are stamped with the run time so that every run writes a new folder:
``<UTC yyyy-MM-dd_HH-mm>_<name>``. A target path without a trailing slash names the
report: ``out/x`` becomes ``out/<stamp>_x``, beside the other reports in ``out``. A path
ending in a slash is a folder to write into: ``out/`` becomes ``out/<stamp>_<report name>``.
URI schemes such as ``s3a://`` are kept. An existing folder is an error, never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

STAMP = "%Y-%m-%d_%H-%M"
# Second precision, no zone: the layout every JSON-lines input and output uses.
TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def stamped_path(path: str, name: str = "export", run_time: dt.datetime | None = None) -> str:
    """The folder a report run writes to (see the module note). run_time defaults to now, UTC."""
    when = run_time or dt.datetime.now(dt.timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc)
    stamp = when.strftime(STAMP)
    if not path or path.endswith("/"):
        return f"{path}{stamp}_{name}"
    head, _, last = path.rpartition("/")
    if not head:
        return f"{path[:-len(last)]}{stamp}_{last}"
    if head.endswith(":/"):
        # A bare bucket such as s3a://bucket: the stamped folder goes inside it.
        return f"{path}/{stamp}_{name}"
    return f"{head}/{stamp}_{last}"


def write_csv(
    df: DataFrame,
    path: str,
    name: str = "export",
    single_file: bool = True,
    run_time: dt.datetime | None = None,
    **options,
) -> str:
    """Write `df` as header CSV into a new stamped folder and return the folder's path.

    single_file writes one part file through a final shuffle to one task, so the stages
    that compute the report keep their parallelism (a plain coalesce(1) would pull the
    whole computation into that one task). Otherwise each partition writes its own part.
    Every part file starts with the header, and an empty report still gets a header.
    Spark's CSV defaults apply: null is an empty field, the empty string is "", outer
    spaces of values are trimmed and quotes are escaped. `options` pass to the writer.
    """
    target = stamped_path(path, name, run_time)
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").option("header", True)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(target)
    return target


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists", **options) -> str:
    """Write one JSON object per line; null fields are left out, times are second precision.

    Time-zone aware timestamps are written as their UTC wall-clock time, so reading back
    with timeZone=UTC gives the same instants. The target is replaced only with
    mode='overwrite'; by default an existing target is an error.
    """
    writer = (
        df.write.mode(mode)
        .option("timestampFormat", TIME_LAYOUT)
        .option("timestampNTZFormat", TIME_LAYOUT)
        .option("timeZone", "UTC")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.json(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write `df` as a Parquet table at `path`; an existing table is an error unless mode says otherwise."""
    df.write.mode(mode).parquet(path)
    return path


def read_csv_report(spark, folder: str, schema: StructType | None = None, **options) -> DataFrame:
    """Read every CSV part of an exported folder by its header, all columns as text by default.

    An unquoted empty field (how null is written) reads back as null, and a quoted empty
    field (how the empty string is written) reads back as the empty string: the reader's
    null marker is set to a character that never appears in a report. Line breaks inside
    quoted values are kept. `schema` types the columns; `options` pass to the reader.
    """
    reader = spark.read.options(header=True, nullValue="\u0000", multiLine=True, **options)
    return (reader.schema(schema) if schema else reader).csv(folder)


def write_bucketed_table(df: DataFrame, table: str, key: str, buckets: int, mode: str = "errorifexists") -> str:
    """Save `df` as a catalog table hash-bucketed and sorted by `key` into `buckets` files per write.

    Joins and aggregates on `key` against such a table read it without a shuffle: only the
    other side is redistributed to match the buckets, provided `buckets` is at least
    spark.sql.shuffle.partitions (Spark keeps the side with more partitions in place).
    """
    df.write.mode(mode).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return table
