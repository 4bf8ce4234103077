"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns a, b): node, root.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until only stars around the smallest nodes are
    left; that takes a logarithmic number of rounds, on long chains too. A
    round's edges are written to the checkpoint folder. Minima are combined
    before the shuffle and joined back to the edges, so well-linked nodes
    never gather in one task.
    """
    def relink(pairs: DataFrame, around: str) -> DataFrame:
        """Link ``other`` and the node itself to the least of the node's neighbourhood."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        joined = pairs.where(around).join(least, "node")
        return joined.selectExpr("other AS a", "least AS b").unionByName(
            least.selectExpr("node AS a", "least AS b")).where("a <> b").distinct()

    stars, seen = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct().checkpoint(), None
    while True:
        both = stars.selectExpr("a AS node", "b AS other").unionByName(stars.selectExpr("b AS node", "a AS other"))
        large = relink(both, "other > node")
        stars = relink(large.selectExpr("a AS node", "b AS other"), "true").checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.selectExpr("a AS node", "b AS root").unionByName(stars.selectExpr("b AS node", "b AS root").distinct())
        seen = state
