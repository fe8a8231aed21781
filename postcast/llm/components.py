"""Connected components of a graph that no single task or the driver can hold.

The large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond") rewrite the edges until every node points at the
smallest node of its component. Each step is a grouped minimum, which Spark
combines before the shuffle, and a join back that adaptive execution can split,
so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postcast.session import shared_dir


def _edges(a: F.Column, b: F.Column) -> list[F.Column]:
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("root")]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "root").union(edges.select(F.col("root"), F.col("node"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(*_edges(F.col("v"), F.col("m")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = edges.join(least, "node").where(F.col("root") != F.col("m")).select(*_edges(F.col("root"), F.col("m")))
    return moved.union(least.select("node", F.col("m").alias("root")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest id it reaches) for all linked nodes
    that are not their own root.

    ``links`` has two columns of ids. Repeated links, links in both directions
    and links of a node to itself do no harm; a link with a null is ignored.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(*_edges(a, b)).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("node", "root").cast("long"))).first()
        if tuple(state) == before or not state[0]:
            return edges
        before = tuple(state)
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
