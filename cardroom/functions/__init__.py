"""Column expressions shared by the operators: calendar buckets, range bounds, names, file kinds."""

from cardroom.functions.text import file_kind, full_name, is_blank, last_segment
from cardroom.functions.time import (
    bound_literal,
    calendar_bucket,
    calendar_month,
    calendar_year,
    month_name,
    parse_bound,
    utc_wall_clock,
)

__all__ = [
    "bound_literal",
    "calendar_bucket",
    "calendar_month",
    "calendar_year",
    "file_kind",
    "full_name",
    "is_blank",
    "last_segment",
    "month_name",
    "parse_bound",
    "utc_wall_clock",
]
