"""Shuffle a table uniformly into shards of exactly equal size.

The rows are written once in numbered blocks. How many go from each block to each shard is drawn
first, as a **communication matrix**: a row of it is a multivariate hypergeometric draw from what
the shards still take, so sizes come out exact and every assignment of rows to shards is equally
likely (from 10**9 rows on, only nearly so). The rows of a block are then permuted by dealing out its draws in random order, exchanged,
and permuted again inside each shard. A row's shard follows from its written number alone, so it
does not matter how later jobs split the written table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardroom.operators._names import temp_name
from cardroom.sources.tables import read_table
from cardroom.storage import materialize

SHARDS = 16
BLOCK_BITS = 16  # a block has up to 2**16 rows
SLOT_GROUP = 50_000  # rows of a shard that are put in order together


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each source sends to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], "i8")
    matrix = np.zeros((len(rows), shards), "i8")
    for source, n in enumerate(rows):
        left = n
        for shard in range(shards):  # shard by shard, from the room in it and in those after it
            after = int(room[shard + 1:].sum())
            matrix[source, shard] = _hypergeometric(rng, int(room[shard]), after, left)
            left -= matrix[source, shard]
        room -= matrix[source]
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """numpy draws from up to 10**9 items; larger pools are drawn from half by half.

    How the draws divide between the halves is then approximate, a rounded normal variate.
    """
    if not draws or not good:
        return 0
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, draws))
    half_good, half_bad = good // 2, bad // 2
    size = half_good + half_bad
    share = min(draws, size, max(draws - (good + bad - size), round(rng.normal(draws * size / (good + bad), np.sqrt(
        draws * size / (good + bad) * (1 - size / (good + bad)) * (1 - draws / (good + bad)))))))
    return _hypergeometric(rng, half_good, half_bad, share) + _hypergeometric(
        rng, good - half_good, bad - half_bad, draws - share)


def _deal(seed: int) -> Column:
    """The shard of each row, from its number and the numbers of rows that its block sends out."""
    def dealt(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, order = None, np.zeros(0, "i4")  # rows of a block lie together
        for numbers, sends in batches:
            number = numbers.to_numpy()
            block, out = number >> BLOCK_BITS, np.empty(len(number), "i4")
            for own in np.unique(block):
                at = np.flatnonzero(block == own)
                if own != last:
                    counts = sends[int(at[0])].as_py()
                    last, order = own, np.random.default_rng([seed, int(own)]).permutation(np.repeat(np.arange(len(counts)), counts))
                out[at] = order[number[at] & (1 << BLOCK_BITS) - 1]
            yield pa.array(out)

    dealt.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(dealt, "int")


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """All rows and columns of docs with `shard` and `slot`, in uniformly random order.

    Shards count from 0 and their sizes differ by one at most; slots run from 0 without gaps in
    each. Equal rows are rows of their own. Input columns named shard or slot are replaced. The
    drawn matrix has one short row per block.
    """
    spark = docs.sparkSession
    number, block, sends, tie, grp = (temp_name(docs.columns, n) for n in ("number", "block", "sends", "tie", "grp"))
    rows = materialize(docs.drop("shard", "slot").withColumn(number, F.monotonically_increasing_id()).withColumn(tie, F.rand(seed)))
    rows = rows.withColumn(block, F.shiftright(number, BLOCK_BITS))
    counts = sorted((r[block], r["count"]) for r in rows.groupBy(block).count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    table = spark.createDataFrame([(b, row.tolist()) for (b, _), row in zip(counts, matrix)], f"{block} long, {sends} array<long>")
    sent = rows.join(F.broadcast(table), block).withColumn("shard", _deal(seed)(number, sends)).drop(number, block, sends)

    groups = 1 + sum(n for _, n in counts) // shards // SLOT_GROUP
    sent = sent.withColumn(grp, F.floor(F.col(tie) * groups).cast("int"))
    before = Window.partitionBy("shard").orderBy(grp).rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", grp).count().select(
        "shard", grp, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(sends))
    nth = F.row_number().over(Window.partitionBy("shard", grp).orderBy(tie))
    return sent.withColumn("slot", nth).join(F.broadcast(starts), ["shard", grp]).withColumn(
        "slot", F.col("slot") - 1 + F.col(sends)).drop(grp, tie, sends)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts."""
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
