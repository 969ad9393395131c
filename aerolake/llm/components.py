"""Connected components of very large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.plans.workspace import cut_lineage


def component_ids(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (id, root).

    ``links`` holds pairs (a, b) in any direction; repeats and self-links are
    harmless.  Nodes without a link to another node have no row.

    Alternates two rewrites of the edge list until it no longer changes: every
    node hands its larger neighbours to its smallest one, then its smaller
    neighbours.  Each keeps the graph connected, and it ends as one star per
    component.  Both are a minimum per node and a join, so no task has to hold
    the neighbours of one node, and the number of rounds grows with the
    logarithm of the longest path.
    """
    edges = cut_lineage(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = state
        ways = edges.union(edges.select("b", "a"))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(smaller.union(least.select("a", "least")).distinct())
