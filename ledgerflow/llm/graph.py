"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.tables import materialize


def _settled(ordered: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it has larger ones."""
    ends = ordered.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.smaller").alias("smaller"), F.max("e.larger").alias("larger"))
    return nodes.agg(F.max(F.col("smaller") + F.col("larger") * F.least("smaller", F.lit(1)))).first()[0] in (None, 0, 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge.

    ``edges`` has long columns ``a`` and ``b``. Each pass hangs the neighbours of
    every node on the smallest of them, larger ones first and then smaller ones,
    which leaves a star around each smallest node after a few passes.
    """
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered = materialize(ordered, "edges")
    while not _settled(ordered):
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        ordered = materialize(small.select("e.a", "e.b").filter("a <> b").distinct(), "edges")
    roots = ordered.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
