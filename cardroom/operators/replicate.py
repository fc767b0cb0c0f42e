"""Repeat each row a counted number of times, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.operators._names import temp_name


def repeat_rows(df: DataFrame, times: str, chunk: int = 4096, partitions: int | None = None) -> DataFrame:
    """Each row of `df` repeated `times` times (rows with times <= 0 or null vanish).

    A row to be repeated a billion times would otherwise be expanded by one task. Instead it
    is first split into chunks of at most `chunk` copies, the chunks are hash-distributed
    over `partitions` tasks (default: spark.sql.shuffle.partitions), and each task expands
    its chunks. The `times` column is dropped.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    part = temp_name(df.columns, "chunk")
    size = temp_name(df.columns + [part], "size")
    keep = [c for c in df.columns if c != times]
    n = F.col(times)
    chunks = (
        df.where(n > 0)
        .withColumn(part, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
        .withColumn(size, F.least(F.lit(chunk).cast("long"), n - F.col(part) * chunk))
    )
    spread = chunks.repartition(n_parts, *[F.col(c) for c in keep], F.col(part))
    return spread.select(*keep, F.explode(F.array_repeat(F.lit(True), F.col(size).cast("int"))).alias(size)).drop(size)
