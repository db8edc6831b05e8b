"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import store


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest neighbour; counted before the join, so a hub's edges stay spread out."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two long columns, ``a`` and ``b``. Each round links all larger
    neighbours of a node to its smallest, then all smaller ones. A component
    ends as a star around its smallest node after a number of rounds that grows
    with the logarithm of its size.
    """
    stars = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "stars")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = larger.where("a > b").distinct()
        near = _smallest(larger)
        smaller = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(near.select("a", F.col("least").alias("b")))
        stars = store(smaller.where("a > b").distinct(), "stars")
        mark = F.xxhash64("a", "b")
        now = stars.agg(F.count("*"), F.bit_xor(mark), F.bit_xor(F.shiftright(mark, 1) + F.shiftright("a", 1))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
