"""Remove passages that are repeated, within a document or between documents.

A window is a run of consecutive words; each word covered by a window whose word sequence also
starts anywhere else in the corpus is removed. Windows are judged on the texts as given.

The repeats are found with a **compacted de Bruijn graph**. Its edges are k-mers of words. Each
window belongs to the smallest hash among its k-mers, and neighbouring windows with the same one
are compacted into a path, so the corpus is shuffled as paths, not as windows:

1. A smallest k-mer that occurs once lies on no repeat, and its path is dropped.
2. If all paths through a k-mer are equal, the path does not branch and every window on it is
   repeated.
3. Where different paths share a k-mer, the graph branches. Only there do the source
   coordinates go back to the texts, and the windows themselves are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardroom.operators._names import temp_name
from cardroom.sources.tables import read_table

WINDOW_WORDS = 35
EDGE_WORDS = 8
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that their powers can be divided by


class RollingHash:
    """64-bit hashes of any run of words, from the running sum of word hash times base**position."""

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self._up = self._down = np.ones(1, "u8")

    def sums(self, words: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(words):
            steps = np.full(2 * len(words), self._base, "u8"), np.full(2 * len(words), self._inverse, "u8")
            self._up, self._down = (np.concatenate((np.ones(1, "u8"), np.cumprod(s))) for s in steps)
        return np.concatenate((np.zeros(1, "u8"), np.cumsum(words * self._up[:len(words)])))

    def runs(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The hash of each run of words from first up to, not including, last."""
        value = (sums[last] - sums[first]) * self._down[first]
        return (value ^ (value >> np.uint64(32))) * np.uint64(_BASES[1])


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))


def _first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest value, the first of equal ones, in each run of `width`."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        later = values[step:] < values[:-step]
        at = np.where(later, at[step:], at[:-step])
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return at


def compacted_paths(words: np.ndarray, window: int, edge: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """The paths of one text: smallest k-mer, hash of all words on the path, first window, windows."""
    count = len(words) - window + 1
    if count < 1:
        return (np.empty(0, "i8"),) * 4
    sums, positions = rolling.sums(words), np.arange(len(words) - edge + 1)
    edges = rolling.runs(sums, positions, positions + edge)
    smallest = _first_minimum(edges, window - edge + 1)
    first = np.concatenate(([0], np.flatnonzero(np.diff(smallest)) + 1))
    size = np.diff(np.append(first, count))
    return edges[smallest[first]].view("i8"), rolling.runs(sums, first, first + size + window - 1).view("i8"), first, size


def _paths(docs: DataFrame, key: str, window: int, edge: int) -> DataFrame:
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(_BASES[0])
        for batch in batches:
            found = [compacted_paths(word_hashes(text.split()), window, edge, rolling) for text in batch.column(1).to_pylist()]
            keys = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate([f[i] for f in found] or [np.empty(0, "i8")]) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip((keys, *columns), [pa.int64()] * 3 + [pa.int32()] * 2)],
                ["doc", "edge", "path", "first", "windows"])

    return docs.select(key, F.col("text").cast("binary")).where("text IS NOT NULL").mapInArrow(
        walk, "doc long, edge long, path long, first int, windows int")


def _windows_at(located: DataFrame, spans: str, key: str, window: int) -> DataFrame:
    """Every window (h1, h2, doc, first) that lies on the spans of a text."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [RollingHash(base) for base in _BASES]
        for batch in batches:
            rows = []
            for text, doc, runs in zip(*(batch.column(c).to_pylist() for c in ("text", key, spans))):
                words = word_hashes(text.encode().split())
                first = np.concatenate([np.arange(r["first"], r["first"] + r["windows"]) for r in runs])
                own = [h.runs(h.sums(words), first, first + window).view("i8") for h in hashes]
                rows.append((*own, np.full(len(first), doc), first))
            columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0, "i8")] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 3 + [pa.int32()])], ["h1", "h2", "doc", "first"])

    return located.mapInArrow(spell, "h1 long, h2 long, doc long, first int")


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, edge_words: int = EDGE_WORDS) -> DataFrame:
    """docs with repeated passages cut out of `text`, and the columns n_words and n_removed.

    Words are runs of characters other than ASCII white space. Where words were removed, the
    others are joined by single spaces; an untouched text stays as it is, a null text null with
    no words. A repeated row repeats the whole text. The other columns of docs are kept, except
    that earlier columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    kept_columns = docs.columns
    key, spans = (temp_name(kept_columns, name) for name in ("row", "spans"))
    texts = docs.withColumn(key, F.xxhash64("text", "doc_id"))
    paths = _paths(texts, key, window_words, edge_words)
    shared = paths.groupBy("edge").agg(
        F.count("path").alias("n"), (F.min("path") != F.max("path")).alias("branches")).where("n > 1").drop("n")
    live = paths.join(shared, "edge").select("doc", "first", "windows", "branches")
    gathered = lambda rows: rows.groupBy(F.col("doc").alias(key)).agg(
        F.collect_list(F.struct("first", "windows")).alias(spans))  # no more than the document has words

    # The same shuffled texts serve both joins below, so both read all their columns.
    branching = _windows_at(texts.join(gathered(live.where("branches")), key), spans, key, window_words)
    repeated = branching.groupBy("h1", "h2").agg(F.count("doc").alias("n")).where("n > 1").drop("n")
    verified = branching.join(repeated, ["h1", "h2"]).select("doc", "first", F.lit(1).alias("windows"))
    cuts = gathered(live.where("NOT branches").drop("branches").unionByName(verified))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_out, totals, removed = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist()):
                words = (text or "").encode().split()
                totals.append(len(words))
                gone = np.zeros(len(words) + 1, "i4")
                for r in runs or ():
                    gone[r["first"]] += 1
                    gone[r["first"] + r["windows"] + window_words - 1] -= 1
                kept = np.cumsum(gone[:-1]) == 0
                removed.append(len(words) - int(kept.sum()))
                texts_out.append(b" ".join([words[i] for i in np.flatnonzero(kept)]).decode() if removed[-1] else text)
            columns = {name: batch.column(name) for name in kept_columns} | {
                "text": pa.array(texts_out, pa.string()), "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = StructType([*docs.schema, *StructType().add("n_words", "long").add("n_removed", "long")])
    return texts.join(cuts, key, "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: its words, how many were removed, and a hash of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))
