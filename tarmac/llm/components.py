"""Connected components of a graph that no single machine could hold.

Alternates two steps until nothing changes: every node hangs its larger
neighbours below the smallest node it knows, then its smaller ones too. Each
step is a grouped minimum and a join, so a node with millions of neighbours is
reduced before the shuffle and split by the join, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``) but the roots."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while not _settled(edges):
        edges = stored(_to_least(_to_least(edges, larger=True), larger=False).where("a != b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs below one node only, which hangs below none."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("above")).union(edges.select("b", F.lit(None)))
    nodes = ends.groupBy("node").agg(F.min("above").alias("least"), F.max("above").alias("most"), F.count(F.lit(1)).alias("links"), F.count("above").alias("up"))
    loose = (F.col("least") != F.col("most")) | ((F.col("up") > 0) & (F.col("up") < F.col("links")))
    return not nodes.agg(F.bool_or(loose)).first()[0]


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the least node among it and them, from larger ``a`` to smaller ``b``."""
    around = edges.select("a", "b")
    if larger:
        around = around.union(edges.select("b", "a"))
    least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = around.where("b > a") if larger else around
    linked = moved.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked if larger else linked.union(least.select("node", "least"))
