"""Column-agnostic DataFrame operators the reports are composed from."""

from cardroom.operators.aggregates import (
    approx_distinct_counts,
    count_totals,
    distinct_counts,
    distinct_counts_with_rows,
)
from cardroom.operators.filters import equal_to, within
from cardroom.operators.links import link_on_game
from cardroom.operators.pivots import calendar_pivot
from cardroom.operators.ranking import top_with_ties
from cardroom.operators.replicate import repeat_rows

__all__ = [
    "approx_distinct_counts",
    "calendar_pivot",
    "count_totals",
    "distinct_counts",
    "distinct_counts_with_rows",
    "equal_to",
    "link_on_game",
    "repeat_rows",
    "top_with_ties",
    "within",
]
