"""A folder of Parquet tables, one file or folder per table named <table>.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from the folder `root`. Columns and filters are pruned at the scan."""
    return spark.read.parquet(table_path(root, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of a fixed entity schema, in its order and types.

    Missing columns become nulls and extra columns are dropped. Time columns keep their
    stored flavour (with or without a zone), since both describe the same wall clock.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        stored = df.schema[field.name].dataType
        if isinstance(field.dataType, TimestampType) and isinstance(stored, (TimestampType, TimestampNTZType)):
            cols.append(F.col(field.name))
        elif stored == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_entity(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read table `name` under a fixed entity schema (see conform)."""
    return conform(read_table(spark, root, name), schema)
