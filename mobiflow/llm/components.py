"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.tables import stored


def _star(edges: DataFrame, name: str) -> DataFrame:
    """Link each node's neighbours to the smallest id among them.

    ``edges`` (node, other) lists the neighbours to re-link. The minima go to a
    table first, so the join can split a node with very many neighbours.
    """
    lowest = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low")), f"{name}-low")
    return edges.join(lowest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node id reachable from every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and loops
    do not matter. Returns ``id`` and ``component_id`` for every node with a
    link to another node. Alternates large-star and small-star steps, which
    flatten each component to a star around its smallest id in a number of
    rounds that grows with the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = stored(
            _star(both, "large").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b")).distinct(),
            "large",
        )
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        linked = _star(down, "small")
        edges = stored(
            linked.select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(linked.select("node", "low"))
            .where("a <> b")
            .distinct(),
            "small",
        )
        # Both steps keep components whole, so all is done once no centre of a star hangs on another node.
        centres = edges.select(F.col("b").alias("a")).distinct()
        if edges.join(centres, "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
