"""Judge the quality of documents from their text and from where they come from.

A logistic regression on the shape of a text (symbols, capitals, repeated words and lines) gives
each document a probability of being good. What a site is worth is estimated by **hierarchical
empirical Bayes**: every host has a share of good documents drawn around the global share, every
path of a host one drawn around the host's. How far they spread is estimated from the groups
themselves, so a host or path with few documents stays close to what lies above it, and one with
many speaks for itself. The path's share then shifts the odds of each of its documents.

Sites enter only through sums per host and path, so the size of a host does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.llm.regression import logistic
from cardroom.sources.tables import read_table
from cardroom.storage import materialize

TRAIN_DOCUMENTS = 20_000
_LETTERS_AND_SPACE = bytes([*range(9, 14), 32, *range(65, 91), *range(97, 123), *range(128, 256)])
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)


def shape(text: bytes) -> list[float]:
    """What the classifier sees of a UTF-8 text."""
    words, lines = text.split(), text.split(b"\n")
    n, size = max(len(words), 1), max(len(text), 1)
    symbols = len(text.translate(None, _LETTERS_AND_SPACE)) / size
    return [1.0, min(symbols, 0.3) * 10, len(text.translate(None, _NOT_CAPITALS)) / size * 5,
            len(set(words)) / n, 1 - len(set(lines)) / len(lines), min(len(text) / n, 20) / 10, float(np.log10(n))]


def _probability(weights: tuple[float, ...]) -> Column:
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            seen = np.array([shape(t.encode()) for t in texts.to_pylist()]).reshape(-1, len(weights))
            yield pa.array(1 / (1 + np.exp(-np.clip(seen @ np.array(weights), -12, 12))))

    judged.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(judged, "double")(F.coalesce("text", F.lit("")))


def train(docs: DataFrame, labels: DataFrame, train_documents: int = TRAIN_DOCUMENTS) -> tuple[float, ...]:
    """Weights of `shape`, from at most train_documents labelled documents taken by the hash of doc_id.

    labels: doc_id and quality (1 good, 0 bad); rows with a null are ignored. Without labels all
    weights are 0 and every text has even odds.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(train_documents)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shape(t.encode()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "text", "quality").mapInArrow(seen, "x array<double>, y double").collect()
    if not rows:
        return (0.0,) * len(shape(b""))
    return logistic(np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows]))


def _shrunk(groups: DataFrame, prior: Column, share: str) -> DataFrame:
    """Add `share`: each group's good / n, drawn towards `prior` by the spread between groups.

    The prior weighs as much as the number of documents at which the differences between the
    groups and their priors are as large as chance alone makes them.
    """
    p = F.col("good") / F.col("n")
    gap = F.sum(F.col("n") * (p - prior) ** 2)
    chance = F.sum(prior * (1 - prior))
    spread = groups.agg(F.greatest((gap - chance) / F.sum("n"), F.lit(1e-4)).alias("between"), (chance / F.count("n")).alias("within"))
    weight = F.coalesce(F.col("within") / F.col("between"), F.lit(1.0))
    return groups.crossJoin(F.broadcast(spread)).withColumn(  # one row
        share, (F.col("good") + weight * prior) / (F.col("n") + weight)).drop("between", "within")


def site_shares(sums: DataFrame) -> DataFrame:
    """From host, path, n and good (a sum of probabilities): host, path, path_share, global_share."""
    overall = sums.agg((F.sum("good") / F.sum("n")).alias("global_share"))
    hosts = sums.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).crossJoin(F.broadcast(overall))
    hosts = _shrunk(hosts, F.col("global_share"), "host_share").select(F.col("host").alias("h"), "host_share", "global_share")
    paths = sums.join(hosts, sums["host"].eqNullSafe(hosts["h"])).drop("h")
    return _shrunk(paths, F.col("host_share"), "path_share").select("host", "path", "path_share", "global_share")


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, train_documents: int = TRAIN_DOCUMENTS) -> DataFrame:
    """doc_id, text_score, site_share, score and keep (score of one half or more) for every row.

    docs: doc_id and text; null texts count as empty, and null hosts or paths are groups of their
    own.
    """
    scored = materialize(docs.select("doc_id", host.alias("host"), path.alias("path"),
                                     _probability(train(docs, labels, train_documents)).alias("text_score")))
    shares = site_shares(scored.groupBy("host", "path").agg(F.count("text_score").alias("n"), F.sum("text_score").alias("good")))
    shares = shares.select(F.col("host").alias("h"), F.col("path").alias("p"), "path_share", "global_share")
    odds = lambda p: F.log(F.col(p) / (1 - F.col(p)))
    total = odds("text_score") + odds("path_share") - odds("global_share")
    joined = scored.join(shares, scored["host"].eqNullSafe(shares["h"]) & scored["path"].eqNullSafe(shares["p"]))
    return joined.select("doc_id", "text_score", F.col("path_share").alias("site_share"), (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "keep", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; its source is the host and its language the path."""
    docs = read_table(spark, tables_dir, "documents")
    return judge(docs, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))
