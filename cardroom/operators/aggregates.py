"""Exact and estimated distinct counts per group, and totals over group counts.

Distinct counts run as Spark's two-level aggregate: the first shuffle is on (group, id),
which spreads a hot group over every partition, and the second carries one partial
count per group and partition. No salting is needed for skewed groups. Nearly all ids are
different, so they are first compared after that shuffle: before it, a task would hold all
the ids it reads and save little.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.operators._names import as_list, temp_name
from cardroom.operators.spread import spread


def distinct_counts(df: DataFrame, by: str | Iterable[str], of: str, alias: str) -> DataFrame:
    """One row per group of `by` (null is a group) with the number of distinct non-null `of`.

    A group whose ids are all null counts 0; repeated rows do not change counts.
    """
    keys = as_list(by)
    return spread(df, *keys, of).groupBy(*keys).agg(F.count_distinct(F.col(of)).alias(alias))


def spans_with_distinct_counts(
    df: DataFrame, by: str, time: str, first: str, last: str, counted: dict[str, str]
) -> DataFrame:
    """Per group of `by`: the first and last `time`, and per entry (column: alias) its distinct non-null values.

    Each value of each counted column is a row of its own, so a task holds the values of one
    partition and not every combination of them that it reads.
    """
    values = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("value")) for i, c in enumerate(counted)])
    rows = df.select(F.col(by), F.col(time).alias("time"), F.inline(values))
    single = spread(rows, by, "kind", "value").groupBy(by, "kind", "value").agg(F.min("time").alias("low"), F.max("time").alias("high"))
    return single.groupBy(by).agg(
        F.min("low").alias(first), F.max("high").alias(last),
        *[F.count(F.when(F.col("kind") == i, F.col("value"))).alias(alias) for i, alias in enumerate(counted.values())])


def distinct_counts_with_rows(
    df: DataFrame, by: str | Iterable[str], of: str, alias: str, rows_alias: str
) -> DataFrame:
    """As distinct_counts, and also the number of input rows per group, in the same pass.

    The first level groups by (group, id) and counts rows; the second counts the non-null
    ids and sums the row counts, so both figures come from one scan and one shuffle each.
    """
    keys = as_list(by)
    rows = temp_name(df.columns, "rows")
    per_id = df.groupBy(*keys, of).agg(F.count(F.lit(1)).alias(rows))
    return per_id.groupBy(*keys).agg(
        F.count(F.col(of)).alias(alias), F.sum(F.col(rows)).alias(rows_alias)
    )


def approx_distinct_counts(
    df: DataFrame, by: str | Iterable[str], of: str, alias: str, lg_nominal_entries: int = 12
) -> DataFrame:
    """Estimated distinct non-null `of` per group, from a theta sketch per group.

    The set of groups is exact; only the count is estimated. A sketch keeps the smallest
    2**lg_nominal_entries hashes of its group, so a group with up to that many distinct ids
    (4,096 by default) is counted exactly (a group of nulls gives 0), and larger groups get
    a relative standard error of about 1/sqrt(2**lg_nominal_entries), 1.6% by default. Each
    task builds sketches map-side and only sketches are shuffled, never the ids themselves;
    a small group's sketch is no larger than its ids.
    """
    sketch = F.theta_sketch_agg(F.col(of), lg_nominal_entries)
    return df.groupBy(*as_list(by)).agg(F.theta_sketch_estimate(sketch).alias(alias))


def count_totals(counts: DataFrame, measure: str, max_alias: str = "max", sum_alias: str = "sum") -> DataFrame:
    """One row: the largest and the summed group count. Both null when there are no groups."""
    return counts.agg(F.max(measure).alias(max_alias), F.sum(measure).alias(sum_alias))
