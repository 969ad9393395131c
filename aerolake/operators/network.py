"""The route network: airports joined by flown routes.

The graph is first aggregated from flights (one row per directed route with
its flight count), so iterations touch routes, not flights.  Each algorithm
iterates with DataFrame joins and aggregations; lineage is cut with a
reliable checkpoint every few rounds so a lost executor never replays the
whole history, and convergence is read from one small aggregate per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import not_cancelled
from aerolake.plans.workspace import cut_lineage

CHECKPOINT_EVERY = 5


def route_edges(flights: DataFrame) -> DataFrame:
    """Directed routes flown (not cancelled, both codes known), with flight counts."""
    return (
        flights.where(not_cancelled() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def _maybe_cut(df: DataFrame, round_no: int) -> DataFrame:
    return cut_lineage(df) if round_no % CHECKPOINT_EVERY == 0 else df.cache()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12
) -> DataFrame:
    """Weighted PageRank; dangling airports spread their rank evenly.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_dangling r(u) / N).
    Iterates until the largest relative change is below ``tol``.
    """
    nodes = cut_lineage(graph_nodes(edges))
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = cut_lineage(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    sources = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = cut_lineage(
        nodes.join(sources, "node", "left").select(
            "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
        )
    )
    held = ranks
    for round_no in count(1):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
        incoming = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        new = ranks.join(incoming, "node", "left").select(
            "node",
            "has_out",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = _maybe_cut(new, round_no)
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).collect()[0][0]
        held.unpersist()
        held = new
        ranks = new.drop("old")
        if change is None or change < tol:
            break
    return ranks.select(F.col("node").alias("airport"), "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components labelled by their smallest code (code-point order).

    Labels spread along edges as the minimum seen so far until nothing changes.
    """
    links = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .union(edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    labels = cut_lineage(graph_nodes(edges).select("node", F.col("node").alias("label")))
    held = labels
    for round_no in count(1):
        offered = (
            links.join(labels.select(F.col("node").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        new = labels.join(offered, "node", "left").select(
            "node",
            F.when(F.col("offer") < F.col("label"), F.col("offer")).otherwise(F.col("label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("moved"),
        )
        new = _maybe_cut(new, round_no)
        moved = new.where(F.col("moved")).limit(1).count()
        held.unpersist()
        held = new
        labels = new.drop("moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport"), F.col("label").alias("component_id"), "component_size"
    )


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Fewest legs from ``source`` to every reachable airport (breadth-first)."""
    links = cut_lineage(edges.select("src", "dst").distinct())
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "node string, hops bigint")
    frontier = reached
    for round_no in count(1):
        nxt = (
            links.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(round_no).cast("bigint").alias("hops"))
        )
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _maybe_cut(reached.unionByName(nxt), round_no)
        frontier = nxt
    served = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("routes_from"))
    return reached.join(served, "node", "left").select(
        F.col("node").alias("airport"),
        "hops",
        F.coalesce(F.col("routes_from"), F.lit(0)).cast("bigint").alias("routes_from"),
    )
