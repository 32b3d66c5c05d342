"""Connected components of an undirected graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id reachable.

    Alternates two steps that keep all components as they are. The first links
    every larger neighbour of a node to the smallest one around it; the second
    does the same with the smaller neighbours and the node itself. Paths
    shrink by a constant factor per round, so the number of rounds grows with
    the logarithm of the longest path, until each component is a star around
    its smallest node. Both steps are one aggregation and one join by node. The
    aggregate is checkpointed before the join: only then can Spark split the
    join when a node has very many links. Every round is checkpointed to the
    session's checkpoint folder, so the plan stays short and a lost executor
    costs one round. Nodes only appear through edges; NULL ends are ignored.
    """
    shared_dir(edges.sparkSession)
    low, high = F.least(F.col(src), F.col(dst)), F.greatest(F.col(src), F.col(dst))
    links = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(high.alias("a"), low.alias("b"))
        .distinct()
        .checkpoint()
    )
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    links = links.where("a > b")
    before = None
    while True:
        both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both_ways.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()
        larger = (
            both_ways.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct().checkpoint()
        below = larger.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        links = (
            larger.join(below, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.*")
            .where("a > b")
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
