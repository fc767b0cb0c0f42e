"""Merkle trees over the rows of a table, with the witness that proves each row.

The rows of a group are the leaves of its tree, in order. Level by level, every two consecutive
nodes become the digest of both; the last one, if alone, becomes the digest of itself. The groups'
roots form one more tree in the same way, whose root stands for the whole table.

Witnesses are built **incrementally**. Leaves are appended from left to right to a row of open,
aligned subtrees. Each leaf keeps a partial witness, the siblings met so far; when a subtree meets
its sibling, the witnesses of both sides are extended by the other side's digest. Spark deals the
leaves into aligned blocks, each of which is appended by itself, and the roots of the blocks are
then appended as leaves of the next tree up. So no task holds more than a block, and a group may
have any number of rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cardroom.operators.ordering import with_positions
from cardroom.storage import materialize

HEIGHT = 12  # levels of a block, which thus holds 4096 leaves
GROWN = StructType().add(
    "witness", ArrayType(StructType().add("before", "string").add("after", "string"))).add("top", "string")


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as `size:value` in UTF-8, or `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(leaf: str | Column, witness: str | Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def witness_digest(witness: str | Column) -> Column:
    """SHA-256 of a witness: its siblings from the leaf to the root, one after another."""
    return F.sha2(F.array_join(F.transform(witness, lambda at: F.concat(at["before"], at["after"])), ""), 256)


def append_all(leaves: list[bytes], levels: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Append leaves to a tree of so many levels: the siblings before and after each, and the root.

    Digests are hexadecimal text. Row i of both arrays is the witness of leaf i, one column a
    level; an empty text means no sibling on that side.
    """
    before, after = (np.zeros((len(leaves), levels), "S64") for _ in range(2))
    open_trees: list[tuple[int, int, bytes]] = []  # height, first leaf, digest; heights fall to the right

    def close(height: int, first: int, digest: bytes, end: int) -> None:
        """Put a finished subtree beside the open ones, joined with each sibling that waits for it."""
        while open_trees and open_trees[-1][0] == height:
            _, left_first, left = open_trees.pop()
            after[left_first:first, height] = digest
            before[first:end, height] = left
            height, first, digest = height + 1, left_first, sha256(left + digest).hexdigest().encode()
        open_trees.append((height, first, digest))

    for at, leaf in enumerate(leaves):
        close(0, at, leaf, at + 1)
    while open_trees[-1][0] < levels:  # the last subtree has no sibling to come
        height, first, digest = open_trees.pop()
        close(height + 1, first, sha256(digest).hexdigest().encode(), len(leaves))
    return before, after, open_trees[0][2]


def _grow(nodes: DataFrame) -> DataFrame:
    """nodes (grp, position, size, digest, ...) with their witness up to the root of their group, and that root.

    position counts from 0 in each group, and size is how many nodes the group has.
    """
    def append_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block["size"][0].as_py()
        levels = HEIGHT if size > 1 << HEIGHT else (size - 1).bit_length()
        before, after, root = append_all([d.encode() for d in block["digest"].to_pylist()], levels)
        steps = pa.StructArray.from_arrays(
            [pa.array(side.ravel(), pa.binary()).cast(pa.string()) for side in (before, after)], ["before", "after"])
        ends = pa.array(np.arange(block.num_rows + 1, dtype="i4") * levels)
        return block.append_column("witness", pa.ListArray.from_arrays(ends, steps)).append_column(
            "top", pa.array([root.decode()] * block.num_rows))

    blocked = nodes.withColumn("block", F.shiftright("position", HEIGHT))
    schema = StructType([*blocked.schema, *GROWN])
    grown = materialize(blocked.groupBy("grp", "block").applyInArrow(append_block, schema))
    if grown.where(F.col("size") > 1 << HEIGHT).isEmpty():
        return grown.drop("block")
    roots = grown.where(F.col("position") == F.shiftleft("block", HEIGHT)).select(
        "grp", F.col("block").alias("position"), F.shiftright(F.col("size") - 1, HEIGHT).alias("last"),
        F.col("top").alias("digest")).withColumn("size", F.col("last") + 1).drop("last")
    above = _grow(roots).select(
        "grp", F.col("position").alias("block"), F.col("witness").alias("upper"), F.col("top").alias("summit"))
    joined = grown.join(above, ["grp", "block"])
    return joined.withColumns({"witness": F.concat("witness", "upper"), "top": F.col("summit")}).drop(
        "block", "upper", "summit")


def with_witnesses(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Add to every row its group's root (`subroot`), the table's `root` and its `witness`.

    digest names the column that holds each row's digest as hexadecimal text. Groups are ordered by
    name, null first, and rows within a group by `order`, null first, then by digest. Repeated rows
    are leaves of their own. A group of one row has its digest as root. An existing column named
    subroot, root or witness is replaced. No rows give an empty result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    name = F.col(group).cast("string")
    leaves = with_positions(rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("grp"), F.col(order).alias("key"),
        F.col(digest).alias("digest"), F.struct(*kept).alias("row")), "grp", "key", "digest")
    grown = _grow(leaves.drop("key"))
    subroots = with_positions(grown.where("position = 0").select(
        F.lit("").alias("grp"), F.col("grp").alias("member"), F.col("top").alias("digest")), "grp", "member")
    tops = _grow(subroots).select(
        F.col("member").alias("grp"), F.col("witness").alias("upper"), F.col("top").alias("root"))
    return grown.join(tops, "grp").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("witness", "upper").alias("witness"))


def document_digest(n_chars: str | Column = "n_chars") -> Column:
    """Digest of a row of documents."""
    return row_digest("doc_id", "source", "lang", n_chars, "text")


def document_manifest(docs: DataFrame, **claims: Column) -> DataFrame:
    """One row per document: doc_id, lang, its digest as `leaf`, and what with_witnesses adds.

    claims are further columns worked out from the documents, such as digests to be checked
    against the manifest. Trees are built per language, in the order of doc_id.
    """
    leaves = docs.select("doc_id", "lang", document_digest().alias("leaf"), *(c.alias(n) for n, c in claims.items()))
    return with_witnesses(materialize(leaves), "leaf", "lang", "doc_id")
