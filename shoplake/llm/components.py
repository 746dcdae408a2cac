"""Connected components of a graph of links, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import staged


def _stars(links: DataFrame, name: str) -> DataFrame:
    """One round: tie each node's larger neighbours, then its smaller ones, to its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staged(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), name)
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = staged(large.where("a != b").distinct(), name)
    least = staged(large.groupBy("a").agg(F.min("b").alias("least")), name)
    small = large.join(least, "a")
    small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )
    return staged(small.where("a != b").distinct(), name)


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Nodes without a link to another node are left out. Every round replaces
    the links by stars around ever smaller nodes, in shared storage, until a round
    changes nothing; rounds grow with the logarithm of the node count.
    """
    order = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = staged(links.where("a != b").select(*order).distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        links = _stars(links, "links")
