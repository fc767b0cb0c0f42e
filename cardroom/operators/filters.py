"""Row filters: exact equality and half-open time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.functions.time import bound_literal, parse_bound


def equal_to(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose `column` equals `value` exactly; case and spaces count, null never matches."""
    return df.where(F.col(column) == F.lit(value))


def within(df: DataFrame, time_column: str, start: object, end: object) -> DataFrame:
    """Rows with start <= time_column < end. Null times never qualify; start >= end keeps nothing.

    Bounds are parsed before the plan is built, so a bad bound raises ValueError without any
    Spark job. They are cast to the column's own type, which keeps the filter pushed into
    the scan.
    """
    parse_bound(start)
    parse_bound(end)
    dtype = df.schema[time_column].dataType
    col = F.col(time_column)
    return df.where((col >= bound_literal(start, dtype)) & (col < bound_literal(end, dtype)))
