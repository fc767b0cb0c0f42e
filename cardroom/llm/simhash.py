"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

A document's words are runs of characters other than ASCII white space, with A-Z lower-cased.
Every shingle of consecutive words is hashed with XXH64 (seed 42), repeats included, and a
fingerprint bit is 1 if it is set in over half of the hashes. A text with fewer words than a
shingle is one shingle; a text without words has the fingerprint zero and is linked like any
other.

Links come from a **binary trie self-join**. Pairs of trie nodes are followed downwards
together, adding up the bits in which their paths differ, and a pair is dropped once that
exceeds the allowed distance. The 64 bits are cut into blocks, two more than may differ; since
at least two blocks must then agree, there is one trie for each choice of two blocks, with these
on top, where both paths are one. Node pairs that hold few fingerprints are compared directly,
larger ones are split again, so no task ever holds a large group of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.operators._names import temp_name
from cardroom.operators.components import connected_components
from cardroom.sources.tables import read_table
from cardroom.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
LEAF = 256  # fingerprints compared directly within one node pair
STEP = 8  # bits by which larger node pairs are split


def fingerprint(text: bytes, width: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="u4")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *keys: str) -> DataFrame:
    """One row (doc_id, fingerprint) per row of docs; the fingerprint is a signed 64-bit number.

    `keys` names further columns of whole numbers to keep.
    """
    names = ["doc_id", *keys, "fingerprint"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            prints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(prints, pa.int64())], names)

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    numbers = [F.col(name).cast("long").alias(name) for name in names[:-1]]
    return docs.select(*numbers, text).mapInArrow(hashed, ", ".join(f"`{name}` long" for name in names))


def _tries(prints: DataFrame, max_bits: int) -> tuple[DataFrame, int]:
    """Every fingerprint once per trie, its bits reordered so that two whole blocks come first.

    Returns rows (trie, a, b, side, bits) at the nodes under those blocks, and their depth. `a`
    and `b` are the paths of the node pair, here the same node; `bits` is the fingerprint in
    the trie's order.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    widths = [hi - lo for lo, hi in zip(edges, edges[1:])]
    depth = min(widths[i] + widths[j] for i, j in combinations(range(blocks), 2))

    def ordered(top: tuple[int, int]) -> Column:
        out, to = F.lit(0).cast("long"), 64
        for i in [*top, *(i for i in range(blocks) if i not in top)]:
            to -= widths[i]
            block = F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND((1 << widths[i]) - 1)
            out = out.bitwiseOR(F.shiftleft(block, to))
        return out

    tops = combinations(range(blocks), 2)
    each = F.array(*[F.struct(F.lit(n).alias("trie"), ordered(top).alias("bits")) for n, top in enumerate(tops)])
    rows = prints.select("fingerprint", F.inline(each))
    node = F.shiftrightunsigned("bits", 64 - depth)
    return rows.select("trie", node.alias("a"), node.alias("b"), F.lit(0).alias("side"), "bits", "fingerprint"), depth


def _children(nodes: DataFrame, depth: int, max_bits: int) -> DataFrame:
    """Follow both nodes of every pair STEP bits down, to the pairs still within max_bits.

    A fingerprint goes to each pair of children that its own child can belong to.
    """
    step = min(STEP, 64 - depth)
    masks = sorted(range(1 << step), key=int.bit_count)
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    allowed = F.filter(F.lit(np.array([m for m in masks if m.bit_count() <= max_bits], "i8")),
                       lambda m: differing + F.bit_count(m) <= max_bits)
    own = F.shiftrightunsigned("bits", 64 - depth - step).bitwiseAND((1 << step) - 1)
    pair = nodes.withColumn("own", own).withColumn("mask", F.explode(allowed)).withColumn(
        "other", F.col("own").bitwiseXOR(F.col("mask")))
    same = F.col("a") == F.col("b")
    side = F.when(same, (F.col("own") > F.col("other")).cast("int")).otherwise(F.col("side"))
    down = lambda path, child: F.shiftleft(path, step).bitwiseOR(child)
    first = F.when(side == 0, F.col("own")).otherwise(F.col("other"))
    second = F.when(side == 0, F.col("other")).otherwise(F.col("own"))
    return pair.select("trie", down(F.col("a"), first).alias("a"), down(F.col("b"), second).alias("b"),
                       side.alias("side"), "bits", "fingerprint")


def _leaf_links(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links (x, y) that connect what is within max_bits in each small group of fingerprints."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, bounds = column.flatten().to_numpy(), np.concatenate(([0], np.cumsum(column.value_lengths())))
            found = []
            for lo, hi in zip(bounds, bounds[1:]):
                own = values[lo:hi]
                near = np.bitwise_count(own[:, None] ^ own[None, :]) <= max_bits
                root = np.arange(len(own))
                while True:  # every member takes the first position it is connected to
                    lower = np.where(near, root[None, :], len(own)).min(axis=1)
                    if (lower == root).all():
                        break
                    root = lower
                other = root != np.arange(len(own))
                found.append(np.stack((own[other], own[root[other]])))
            x, y = np.concatenate(found, axis=1) if found else np.empty((2, 0), "i8")
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())], ["x", "y"])

    return groups.mapInArrow(linked, "x long, y long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (x, y) between distinct fingerprints that connect all pairs within max_bits.

    Not every pair is listed: a group of near copies gives a link for each member, never the
    square of their number, and what is connected through the pairs is connected through these.
    """
    nodes, depth = _tries(prints, max_bits)
    pair = ["trie", "a", "b"]
    links = []
    while True:
        sizes = nodes.groupBy(*pair).agg(F.count("side").alias("n"), F.count_if(F.col("side") == 0).alias("n0"))
        paired = sizes.where("n > 1 AND (a = b OR n0 BETWEEN 1 AND n - 1)")
        sized = materialize(nodes.join(paired, pair))
        small = sized.where(F.col("n") <= LEAF).groupBy(*pair).agg(F.collect_list("fingerprint").alias("own"))
        links.append(_leaf_links(small.select("own"), max_bits))
        large = sized.where(F.col("n") > LEAF)
        if depth == 64 or large.isEmpty():
            break
        nodes = _children(large.drop("n", "n0"), depth, max_bits)
        depth += min(STEP, 64 - depth)
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _first_of_groups(prints: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with `first`, the lowest `order` among the rows of its group."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(order).alias("own")))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits), "x", "y")
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lowest = joined.groupBy("component").agg(F.min("own").alias("first"))
    return joined.join(lowest, "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked at max_bits or fewer differing bits.

    docs: doc_id and text; other columns are ignored. A null text counts as empty. Returns, for
    every row, doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that is
    reachable over links, the own one included. A repeated row is a copy of itself.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    named = _first_of_groups(prints, F.col("doc_id"), max_bits)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fingerprint").select("doc_id", digits, F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, null ids last.

    Rows are told apart by a number written with them, so of a repeated row one stays, and texts
    that share a doc_id, or have none, are judged each by itself.
    """
    key = temp_name(docs.columns, "row")
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()))
    prints = materialize(fingerprints(rows, shingle_words, key))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row"))
    copies = prints.join(_first_of_groups(prints, order, max_bits), "fingerprint").where(F.col(key) != F.col("first.row"))
    return rows.join(copies.select(key), key, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
