"""Connected components of a link graph, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import checkpoint


def connected_components(nodes: DataFrame, links: DataFrame, id_col: str = "id") -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes`` has ``id_col``; ``links`` has ``src`` and ``dst`` (undirected).
    Each round first links a node's larger neighbours to its smallest one,
    then its smaller neighbours and itself.  Components keep their nodes and
    turn into stars around their smallest ones; the rounds end when nothing
    changes any more, and their number grows with the logarithm of the longest
    chain.  Links are checkpointed each round to cut the lineage.  Returns
    ``id_col`` and ``component``.
    """
    links = checkpoint(links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
                       .filter("a != b").distinct())
    before, now = None, _mark(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(lowest, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = checkpoint(larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                           .filter("a != b").distinct())
        before, now = now, _mark(links)
    return (nodes.select(F.col(id_col).alias("v")).join(links, F.col("v") == F.col("a"), "left")
            .select(F.col("v").alias(id_col), F.coalesce("b", "v").alias("component")))


def _mark(links: DataFrame) -> tuple:
    """A number and a hash that tell one set of links from another."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
