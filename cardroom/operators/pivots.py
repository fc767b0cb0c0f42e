"""Row counts of a key column against calendar buckets of a time column, as a wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.functions.time import calendar_bucket, check_unit
from cardroom.operators._names import temp_name
from cardroom.storage import materialize

MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def calendar_pivot(
    df: DataFrame,
    by: str,
    time_column: str,
    unit: str = "month",
    values: Sequence[object] | None = None,
) -> DataFrame:
    """Rows of `df` counted per value of `by` (null a row of its own) and calendar bucket.

    unit is 'month' (full English month name, all years merged) or 'year'; case is ignored
    and any other unit raises ValueError before any work. Cells count rows, repeats
    included; an empty cell is null, never 0.

    Without `values` the columns are the buckets found in the data, in ascending order
    (month names alphabetically), with a leading column named null when some time is null.
    With `values` the columns are exactly those, in that order, and other buckets count in
    no cell; every key still gets its row.

    The input is read once: the long-form counts (a few rows per key) are aggregated and
    written to shared storage, and column discovery and the pivot run over that small table.
    """
    key = check_unit(unit)
    bucket = temp_name(df.columns, "bucket")
    rows = temp_name(df.columns + [bucket], "rows")
    long_form = (
        df.select(F.col(by), calendar_bucket(time_column, key).alias(bucket))
        .groupBy(by, bucket)
        .agg(F.count(F.lit(1)).alias(rows))
    )
    long_form = materialize(long_form)
    grouped = long_form.groupBy(by)
    pivoted = grouped.pivot(bucket, list(values)) if values is not None else grouped.pivot(bucket)
    return pivoted.agg(F.sum(rows))
