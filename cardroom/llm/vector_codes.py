"""Compress vectors into short codes: each part of a vector becomes the number of its nearest entry.

Vectors are turned into whole numbers and cut into equal parts. Every part position has a codebook,
which starts as the parts of the first vectors and is refined in a fixed number of rounds.

Distances come from **value dictionaries**. In each batch, every dimension has few distinct whole
numbers. Their squared differences to all entries are tabulated once; the distance of a part to
all entries is then a sum of table rows, looked up by the dictionary codes of its numbers. All
arithmetic is on whole numbers, so results do not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.sources.tables import read_table
from cardroom.storage import materialize

SCALE = 1024
LARGEST = 1 << 20  # distances of numbers up to here fit 64 bits
ROWS_TOGETHER = 1024


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """The components times scale, rounded down; null if any is missing, not a number or infinite.

    Results beyond LARGEST on either side are held there.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return F.when(usable, held)


def nearest(numbers: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of numbers its nearest row of book, the first of several, and the squared distance."""
    reach = int(abs(numbers).max(initial=0)) + int(abs(book).max(initial=0))
    kind = np.int32 if numbers.shape[1] * reach * reach < 1 << 31 else np.int64
    tables, codes = [], []
    for column, entries in zip(numbers.T, book.T):
        values, code = np.unique(column, return_inverse=True)
        tables.append(np.square(values.astype(kind)[:, None] - entries.astype(kind)))
        codes.append(code)
    entry, error = np.zeros(len(numbers), "i4"), np.zeros(len(numbers), "i8")
    for lo in range(0, len(numbers), ROWS_TOGETHER):
        rows = slice(lo, lo + ROWS_TOGETHER)
        distances = np.zeros((len(numbers[rows]), len(book)), kind)
        looked_up = np.empty_like(distances)
        for table, code in zip(tables, codes):
            distances += np.take(table, code[rows], axis=0, out=looked_up, mode="clip")
        entry[rows] = distances.argmin(axis=1)
        error[rows] = distances[np.arange(len(distances)), entry[rows]]
    return entry, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; short ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return column.flatten().to_numpy().reshape(len(column), width)
    return np.array([[*v, *[0] * (width - len(v))] for v in column.to_pylist()], "i4").reshape(len(column), width)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, "i8"), np.zeros((parts, entries), "i8")
        for batch in batches:
            numbers = _matrix(batch.column(0), parts * width)
            for part in range(parts):
                own = numbers[:, part * width:(part + 1) * width]
                entry, _ = nearest(own, books[part])
                counts[part] += np.bincount(entry, minlength=entries)
                order = entry.argsort(kind="stable")
                found, first = np.unique(entry[order], return_index=True)
                if len(found):
                    sums[part, found] += np.add.reduceat(own[order].astype("i8"), first, axis=0)
        used = np.flatnonzero(counts)
        slots = np.repeat(used, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums.reshape(-1, width)[used].ravel()), pa.array(np.repeat(counts.ravel()[used], width))],
            ["slot", "at", "total", "n"])

    found = vectors.select("numbers").mapInArrow(totals, "slot long, at long, total long, n long")
    means = found.groupBy("slot", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    slot, at, total, n = (c.to_numpy() for c in means.columns)  # as many rows as the codebooks have numbers
    refined = books.copy()
    refined.reshape(-1, width)[slot, at] = total // n
    return refined


def train(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for vectors (vec_id, numbers) by part, entry and position within the part.

    They start as the vectors with the smallest vec_id; with fewer vectors than entries, there are
    as many entries as vectors. Entries that no part is nearest to stay as they are. Vectors shorter
    than the longest, or than the next multiple of parts, count as filled up with zeros.
    """
    longest = vectors.agg(F.max(F.size("numbers"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.orderBy("vec_id", "numbers").limit(entries).select("numbers").toArrow()["numbers"]
    rows = _matrix(first.combine_chunks(), parts * width) if len(first) else np.zeros((0, parts * width), "i4")
    books = np.ascontiguousarray(rows.reshape(len(rows), parts, width).transpose(1, 0, 2)).astype("i8")
    for _ in range(rounds if books.size else 0):
        books = _refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vectors with `code`, two hexadecimal digits a part, and `error`, the squared distance, for numbers."""
    parts, entries, width = books.shape
    names = [c for c in vectors.columns if c not in ("numbers", "code", "error")]
    digits = max(2, len(f"{max(entries - 1, 0):x}"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.array([f"{i:0{digits}x}" for i in range(entries)])
        for batch in batches:
            numbers = _matrix(batch.column("numbers"), parts * width)
            found = [nearest(numbers[:, p * width:(p + 1) * width], books[p]) for p in range(parts)]
            code = texts[found[0][0]]
            for entry, _ in found[1:]:
                code = np.char.add(code, texts[entry])
            yield batch.select(names).append_column("code", pa.array(code.tolist(), pa.string())).append_column(
                "error", pa.array(sum(error for _, error in found)))

    rows = vectors.select(*names, "numbers")
    return rows.mapInArrow(coded, vectors.select(*names).schema.add("code", "string").add("error", "long"))


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in decimal, joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code every vector of embeddings (vec_id, embedding, label), with the errors it leaves.

    Rows whose vector is null, or holds a null, NaN or infinite component, are dropped. label_error
    is the error of all rows with an equal label, null labels together. Repeated rows count each
    time. Other columns are ignored; no usable rows give an empty result.
    """
    vectors = materialize(embeddings.select("vec_id", "label", whole_numbers("embedding").alias("numbers"))
                          .where("numbers IS NOT NULL"))
    books = train(vectors, parts, entries, rounds)
    coded = materialize(encode(vectors, books))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"), "label")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of the embeddings table as a code of four bytes."""
    return compress(read_table(spark, tables_dir, "embeddings"))
