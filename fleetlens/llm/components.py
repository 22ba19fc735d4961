"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import pinned


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Links (a, b) with the least node next to a, or a itself, as ``least``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the least node that it reaches.

    ``links`` has two columns, ``a`` and ``b``, of one ordered type; direction, repeated
    links and links of a node to itself do not matter, and links with a null end are
    ignored.  Returns (node, component), without nodes that have no link to another node;
    no links give no rows.

    Alternates the large-star and small-star steps: every node hands its larger, then its
    smaller neighbours to the least one, until each component is a star around its least
    node.  The number of rounds grows with the logarithm of the component size, and a hub
    is handled by aggregation and join, never gathered in one row.
    """
    links = pinned(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _least_neighbour(large.where("a > b").distinct())
        links = pinned(small.select("b", "least").union(small.select("a", "least"))
                       .toDF("a", "b").where("a > b").distinct())
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
