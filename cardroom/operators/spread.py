"""Deal rows over all shuffle partitions by their values."""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITION_BYTES = 8_000_000


def input_bytes(rows: DataFrame) -> int:
    """Bytes of the files behind rows; 0 for a stream. Starts no job."""
    if rows.isStreaming:
        return 0
    spark = rows.sparkSession
    jvm, settings = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in rows.inputFiles()]
    return sum(path.getFileSystem(settings).getFileStatus(path).getLen() for path in paths)


def may_broadcast(rows: DataFrame) -> bool:
    """Whether the files behind rows are small enough for Spark to broadcast them by itself."""
    return input_bytes(rows) <= rows.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _partitions(rows: DataFrame) -> int:
    """spark.sql.shuffle.partitions, or more where the files behind rows are larger than so many parts should be."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(least, -(-input_bytes(rows) // PARTITION_BYTES))


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """rows with equal values of `columns` in one partition, in as many partitions as their input needs.

    For steps that need far more work or memory than the size of their rows tells: Spark would
    put small partitions together. An aggregate by the same columns needs no other shuffle and
    holds the groups of one partition, never those of a whole input split. There are at least
    spark.sql.shuffle.partitions, and more as the input grows, so a partition does not grow with it.
    """
    return rows.repartition(_partitions(rows), *columns)
