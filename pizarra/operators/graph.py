"""Graph operators over edge DataFrames: connected components and PageRank.

Connected components alternate two star operations (Kiveris et al., Connected
Components in MapReduce and Beyond), each a join and an aggregate, so a chain
of n links needs about log n rounds. Each round's edges are checkpointed, which
keeps the plan small and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pizarra.sources.tables import cut_lineage


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node around: those larger than the node itself, or all others."""
    around = (edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if larger
              else edges)
    least = around.groupBy("src").agg(F.min("dst").alias("least")).select(
        "src", F.least("src", "least").alias("least"))
    joined = around.join(least, "src")
    if larger:
        hooked = joined.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        hooked = (joined.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                  .unionByName(least.select("src", F.col("least").alias("dst"))))
    return hooked.where(F.col("src") != F.col("dst")).distinct()


def star_forest(edges: DataFrame) -> DataFrame:
    """Edges (src, dst) from every linked node to the least node of its component.

    Takes undirected edges (src, dst) in any orientation; self-links, repeated
    edges and edges with a null end are ignored. Least nodes have no row.
    """
    ordered = cut_lineage(edges.where(F.col("src") != F.col("dst"))
                          .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()

    before = state(ordered)
    while before[0]:
        ordered = cut_lineage(_hook(_hook(ordered, larger=True), larger=False))
        after = state(ordered)
        if after == before:
            break
        before = after
    return ordered


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the least node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``src`` and
    ``dst`` of the same type (undirected). A node without edges is its own
    component.
    """
    labels = star_forest(edges).select(F.col("src").alias(node), F.col("dst").alias("component"))
    return (nodes.select(node).distinct().join(labels, node, "left")
            .withColumn("component", F.coalesce("component", node)))


def bipartite_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Components of members linked through shared groups, labelled by the least member.

    A group links its members to its least one, which is one edge per
    membership rather than all pairs of a group's members.
    """
    links = memberships.where(F.col(member).isNotNull() & F.col(group).isNotNull()).select(member, group).distinct()
    least = links.groupBy(group).agg(F.min(member).alias("dst"))
    edges = links.join(least, group).select(F.col(member).alias("src"), "dst")
    return connected_components(memberships.where(F.col(member).isNotNull()).select(member), edges, member)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Weighted PageRank of an undirected graph: columns ``node`` and ``score``, which add up to 1.

    A node passes rank to its neighbours in proportion to edge weight; a node
    without edges spreads its rank evenly; teleport is uniform. The update is
    a join and an aggregate, repeated until the scores move by less than
    ``tolerance`` in total, which the damping guarantees.
    """
    ends = edges.where(F.col("src") != F.col("dst")).select("src", "dst", F.col("weight").cast("double").alias("weight"))
    both = ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out = both.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = cut_lineage(both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).join(out, "src")
                         .select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    names = cut_lineage(nodes.select("node").distinct()
                        .join(shares.select(F.col("src").alias("node")).distinct().withColumn("linked", F.lit(True)),
                              "node", "left"))
    count = names.count()
    ranks = names.withColumn("score", F.lit(1.0 / max(count, 1)))
    moved = 1.0 if count else 0.0
    while moved > tolerance:
        loose = ranks.where(F.col("linked").isNull()).agg(F.sum("score")).first()[0] or 0.0
        base = (1 - damping + damping * loose) / count
        given = (ranks.join(shares, F.col("node") == F.col("src"))
                 .groupBy("dst").agg(F.sum(F.col("score") * F.col("share")).alias("given")))
        after = cut_lineage(ranks.withColumnRenamed("score", "old").join(given, F.col("node") == F.col("dst"), "left")
                            .select("node", "linked", "old",
                                    (F.lit(base) + damping * F.coalesce("given", F.lit(0.0))).alias("score")))
        moved = after.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        ranks = after.drop("old")
    return ranks.select("node", "score")
