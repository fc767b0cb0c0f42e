"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardroom.storage import materialize


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Every pair (u, v) with `low`, the smallest v that u is paired with."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("low")), "u")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per node on an edge; the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller neighbours are. Both only take minima and joins,
    so no neighbourhood is gathered in one place, the number of edges never grows, and a chain
    of n nodes takes about log n rounds. Edges with a null end are ignored; an edge from a node
    to itself makes a component of one. Each round is written to shared storage.
    """
    ends = edges.select(F.col(left).alias("x"), F.col(right).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    pairs = materialize(ends.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct())
    before = None
    while True:
        after = pairs.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            break
        before = after
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        larger = _lowest_neighbour(both).where("v >= u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        smaller = _lowest_neighbour(larger.distinct()).select(
            F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                             F.struct(F.col("u"), F.col("low").alias("v")))))
        pairs = materialize(smaller.distinct())
    return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
