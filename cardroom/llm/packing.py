"""Pack documents into training sequences of a fixed token capacity.

Every document becomes its token ids followed by an end-of-document id; documents longer than
the capacity are cut into full pieces, the first of which may be shorter. The pieces are then
laid into sequences by **large-item matching**: at most two pieces above one third of the
capacity fit in a sequence, so those are paired greedily (largest with the largest that still
fits), and the smaller ones go, longest first, into the tightest gap that holds them.

The layout depends only on how many pieces there are of each length, a histogram with at most
`capacity` entries. It is worked out for whole runs of equal pieces at once, and every piece
finds its place from its rank among the pieces of its length, so the work on the driver does
not grow with the corpus and no task sees more than a bounded group.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import accumulate
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardroom.sources.tables import read_table
from cardroom.storage import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RANK_GROUP = 4_000  # pieces numbered in one task; with the ids of 2048 tokens they are 32 MB
CACHED_CHUNKS = 200_000
TEXTS_TOGETHER = 64
BATCH_BYTES = 2_000_000  # of ids that a task hands back to Spark at a time

# White space as the byte-level tokenizer's split pattern sees it. A cut in front of white space
# that follows a visible character is always a cut between tokens, so a chunk (white space, then
# visible characters) has the same ids alone as inside its text.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


# How byte-level tokenizers part a text before merging.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _encoder(tokenizer_file: str) -> Callable[[list[str]], Iterable[list[int]]]:
    """A function from texts to the ids that the tokenizer in the file gives them.

    Plain byte-level pair encodings whose merges are numbered in order are run by tiktoken, which
    gives the same ids several times faster; all others by tokenizers itself.
    """
    @cache
    def tokenizer():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(tokenizer_file)

    slow = lambda texts: (e.ids for e in tokenizer().encode_batch_fast(texts, add_special_tokens=False))
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    model, before = settings["model"], settings.get("pre_tokenizer") or {}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model.get("merges", [])]
    vocabulary = model.get("vocab", {})
    plain = (model.get("type") == "BPE" and not settings.get("normalizer") and before.get("type") == "ByteLevel"
             and before.get("use_regex", True) and not before.get("add_prefix_space") and not model.get("ignore_merges")
             and all(vocabulary.get(text) == 256 + n for n, text in enumerate(merged)))
    if not plain:
        return slow

    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)}.difference(shown)))}
    added = [token["content"] for token in settings.get("added_tokens", [])]
    ranks = {bytes(map(byte.__getitem__, text)): number for text, number in vocabulary.items() if text not in added}
    encode = tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def fast(texts: list[str]) -> Iterable[list[int]]:
        return (next(iter(slow([text]))) if any(token in text for token in added) else encode(text) for text in texts)

    return fast


class ChunkTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, with the ids of common chunks remembered."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self._encode = _encoder(tokenizer_file)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, tokenizer_file: str) -> ChunkTokenizer:
        """The tokenizer of this Python worker, which lives on from task to task with all it remembers."""
        kept = sys.modules.setdefault("cardroom_chunk_tokenizers", ModuleType("cardroom_chunk_tokenizers")).__dict__
        if tokenizer_file not in kept:
            kept[tokenizer_file] = cls(tokenizer_file)
        return kept[tokenizer_file]

    def _learn(self, chunks: set[str]) -> None:
        again = chunks & self._older.keys()
        self._known.update((chunk, self._older[chunk]) for chunk in again)
        new = list(chunks - again)
        self._known.update(zip(new, (array("I", ids).tobytes() for ids in self._encode(new))))

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS_TOGETHER):
            chunked = [_CHUNKS.findall(text) for text in texts[at:at + TEXTS_TOGETHER].to_pylist()]
            found = set().union(*chunked)
            new = found.difference(self._known)
            if len(self._known) + len(new) > CACHED_CHUNKS // 2:  # what was not used for longest makes room
                self._known, self._older, new = {}, self._known, found
            self._learn(new)
            for chunks in chunked:
                yield b"".join(map(self._known.__getitem__, chunks))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and a CRC-32 of the ids.

    `start` is how many of the document's ids lie before the piece. keep_ids adds the ids
    themselves as little-endian unsigned 32-bit numbers in a binary column. A null text counts
    as empty: one piece holding only the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        tokenize = ChunkTokenizer.of_worker(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenize(batch.column(1))):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or min(capacity, total), total + 1, capacity)]
                for piece, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * lo:4 * hi]
                    rows.append((doc_id, piece, lo, hi - lo, crc32(part), *([part] if keep_ids else [])))
                    held += len(part) if keep_ids else 0
                    if held >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
            yield as_batch(rows)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


def plan_layout(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go, as runs (length, pieces, first sequence, offset).

    A run puts that many pieces of one length at one offset of consecutive sequences; the runs
    of a length are in the order of the pieces' ranks. Sequences are numbered from 0.
    """
    left = {size: n for size, n in counts.items() if n}
    runs: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    open_gaps: list[int] = []
    used = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not gaps[room]:
                insort(open_gaps, room)
            gaps[room].append((first, n))

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        fits = bisect_left(large, capacity - size + 1) - 1
        mate = large[fits] if fits >= 0 else 0
        n = left[size] // 2 if mate == size else min(left[size], left[mate]) if mate else left[size]
        if not n:  # one piece left whose best mate would be itself
            mate, n = (large[fits - 1] if fits else 0), 1
        runs.append((size, n, used, 0))
        left[size] -= n
        if mate:
            runs.append((mate, n, used, size))
            left[mate] -= n
        leave(capacity - size - mate, used, n)
        used += n
        large = [s for s in large if left[s]] if not (left[size] and (not mate or left[mate])) else large

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(open_gaps, size)
            if at == len(open_gaps):
                each = min(capacity // size, left[size])
                n = left[size] // each
                runs += [(size, n, used, k * size) for k in range(each)]
                left[size] -= n * each
                leave(capacity - each * size, used, n)
                used += n
                continue
            room = open_gaps[at]
            first, n = gaps[room].pop()
            take = min(n, left[size])
            if take < n:
                gaps[room].append((first + take, n - take))
            if not gaps[room]:
                open_gaps.pop(at)
            runs.append((size, take, first, capacity - room))
            left[size] -= take
            leave(room - size, first, take)
    return runs


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add `rank`, gapless from 0 among the pieces of each length.

    Common lengths are dealt over groups of about RANK_GROUP pieces; a group's ranks start
    after those of the groups before it.
    """
    spark = pieces.sparkSession
    spread = spark.createDataFrame([(s, 1 + n // RANK_GROUP) for s, n in counts.items()], "length long, groups long")
    keyed = pieces.join(F.broadcast(spread), "length").withColumn(
        "grp", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))).drop("groups")
    before = Window.partitionBy("length").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("length", "grp").count().select(
        "length", "grp", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "grp").orderBy("doc_id", "piece", "ids_crc32")
    return keyed.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["length", "grp"]).withColumn(
        "rank", F.col("nth") + F.col("before")).drop("nth", "before", "grp")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece (doc_id, piece, length, ids_crc32, ...) its sequence_id and offset.

    Pieces of a sequence lie one after another from offset 0 without gaps. Repeated rows are
    pieces of their own; no rows give an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    placed = defaultdict(list)
    for run in plan_layout(counts, capacity):
        placed[run[0]].append(run)
    runs = [run for size in sorted(placed) for run in placed[size]]
    first_rank = [r for size in sorted(placed) for r in accumulate((0, *(x[1] for x in placed[size][:-1])))]
    sizes = np.array([r[0] for r in runs], "i8")
    keys = (sizes << 44) + np.array(first_rank, "i8")  # ordered by length, then rank
    firsts, offsets, ranks = (np.array(x, "i8") for x in ([r[2] for r in runs], [r[3] for r in runs], first_rank))

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lengths, ranks_of in batches:
            rank = ranks_of.to_numpy()
            at = np.searchsorted(keys, (lengths.to_numpy() << 44) + rank, "right") - 1
            yield pa.array((firsts[at] + rank - ranks[at]) * capacity + offsets[at])

    place.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    # Only two numbers of each piece go through Python, however long its ids are.
    placed_pieces = _ranked(pieces, counts).withColumn("place", F.arrow_udf(place, "long")("length", "rank"))
    return placed_pieces.select(*pieces.columns, F.expr(f"place div {capacity}").alias("sequence_id"),
                                (F.col("place") % capacity).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize documents (doc_id, text) and pack them: one row per piece with its place.

    Other columns are ignored. The pieces are written once to shared storage, since the layout
    needs their lengths before the first can be placed.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer_file, capacity, end_id, keep_ids)), capacity)


def default_tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer_file())
