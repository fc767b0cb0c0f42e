"""Keep every row tied for the maximum, overall or within groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.operators._names import as_list, temp_name


def top_with_ties(df: DataFrame, measure: str, within: str | Iterable[str] | None = None) -> DataFrame:
    """Rows whose `measure` equals the maximum, all ties kept; never a runner-up.

    Overall: the rows are filtered against a scalar subquery of the maximum. The subquery
    reuses the shuffle that produced `df` (one scan of the input), and the surviving rows stay
    distributed, so millions of ties do not funnel into one task as a global window would.

    Within groups: the per-group maxima (one row per group) are joined back on the group keys,
    null-safe so a null group has a maximum too. A group holding most rows never meets a
    single task either, unlike a window partitioned by the group.
    """
    keys = as_list(within)
    if not keys:
        # The maximum of (measure, every other column) as a struct has the largest measure
        # first. Referencing every column keeps the subquery's copy of `df` identical to
        # the filtered one (column pruning would otherwise drop aggregates only the outer
        # plan needs), which is what lets adaptive execution reuse its shuffle.
        first = temp_name(df.columns, "measure")
        widest = F.struct(F.col(measure).alias(first), *[F.col(c) for c in df.columns if c != measure])
        return df.where(F.col(measure) == df.select(F.max(widest).getField(first)).scalar())
    top = temp_name(df.columns, "top")
    renamed = {k: temp_name(df.columns + [top], f"key_{i}") for i, k in enumerate(keys)}
    maxima = df.groupBy(*keys).agg(F.max(measure).alias(top))
    maxima = maxima.select(*[F.col(k).alias(renamed[k]) for k in keys], top)
    cond = [df[k].eqNullSafe(maxima[renamed[k]]) for k in keys] + [df[measure] == maxima[top]]
    return df.join(maxima, on=cond, how="left_semi")
