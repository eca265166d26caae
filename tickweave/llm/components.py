"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Each step points nodes at the smallest node they see, and the steps end when
    the edges no longer change. Only counts and a checksum reach the driver process.
    """
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").where("node != root").distinct()
    before = None
    while True:
        both = edges.union(edges.selectExpr("root AS node", "node AS root"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        # Large star: larger neighbours move to the smallest one seen.
        large = both.join(least, "node").where("root > node").selectExpr("root AS node", "least(node, least) AS root").distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").selectExpr("stack(2, root, least, node, least) AS (node, root)").where("node != root").distinct()
        edges = stored(small, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
        if now == before:
            return edges.selectExpr("node", "root AS component").union(edges.selectExpr("root AS node", "root AS component").distinct())
        before = now
