"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import stored


def connected_components(spark: SparkSession, links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node each linked node reaches, as rows (node, component).

    ``links`` has long columns a and b; direction, repeats and self-links do not matter. Nodes
    without a link to another node are left out. Large-star and small-star steps alternate until
    the links form stars; each step is a minimum per node (combined before the shuffle) and a join,
    so no neighbourhood is ever gathered in one place, and every round is stored.
    """
    edges = stored(
        spark,
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Large star: every larger neighbour of u is tied to the smallest node around u.
        large = (
            both.where("v > u").join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        large = stored(spark, large, "large-star")
        # Small star: u and its smaller neighbours are tied to the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(lowest, "u")
        small = (
            tied.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .where("u <> v").distinct()
        )
        small = stored(spark, small, "small-star")
        # Done when every node has one link and no link's target has a link of its own.
        parents = small.groupBy("u").count()
        open_nodes = parents.where("count > 1").select("u").unionByName(
            small.join(parents.select(F.col("u").alias("v")), "v", "left_semi").select("u")
        )
        edges = small
        if open_nodes.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
