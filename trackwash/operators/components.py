"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwash.session import checkpoint_root


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    a, b = F.col("a"), F.col("b")
    return edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the edges ``a, b``; the label is the component's least node.

    Each round links the larger neighbours of every node, then its smaller ones,
    to the least node near by.  Paths shrink by half, so the rounds grow with the
    logarithm of the longest path.  Neighbours are only aggregated, never
    gathered in one place, and every round ends in a checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    edges = _downward(edges).checkpoint()
    before, after = None, _fingerprint(edges)
    while before != after:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _downward(edges)
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _downward(smaller.unionAll(least.select("a", F.col("m").alias("b")))).checkpoint()
        before, after = after, _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
