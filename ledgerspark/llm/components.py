"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; the component is its smallest id.

    Each pass hangs the neighbours of a node below the smallest of them, first the larger ones and
    then the smaller ones, until only stars are left. No node's neighbours are gathered in one
    place: a pass is a minimum per node and a join. Null ids and links of an id to itself are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a != b").distinct(), "links")
    before = None
    while True:
        edges = stored(_hang_smaller(_hang_larger(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()
