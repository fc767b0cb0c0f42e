"""Positions of rows within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardroom.storage import materialize


def with_positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """rows with `position`, from 0 in each group by `order` (nulls first), and `size`, the group's rows.

    Rows are sorted across partitions, and the first position in each follows from the number of
    rows in those before it, so a large group is never numbered in one task. Rows that are equal in
    `order` come in any order. Rows with a null group are dropped.
    """
    dealt = rows.where(F.col(group).isNotNull()).withColumn("tie", F.monotonically_increasing_id())
    placed = materialize(dealt.repartitionByRange(group, *order, "tie").sortWithinPartitions(group, *order, "tie")
                         .withColumn("place", F.monotonically_increasing_id())
                         .withColumn("stretch", F.shiftright("place", 33)).drop("tie"))
    in_group = Window.partitionBy(group)
    earlier = in_group.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = materialize(  # one row per partition and group in it
        placed.groupBy(group, "stretch").agg(F.count("*").alias("n"), F.min("place").alias("first"))
        .select(group, "stretch", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                F.sum("n").over(in_group).alias("size")))
    numbered = placed.join(stretches, [group, "stretch"]).withColumn("position", F.col("place") + F.col("shift"))
    return numbered.drop("place", "stretch", "shift")
