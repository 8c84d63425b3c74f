"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir


def connected_components(edges: DataFrame, most_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is
    named by its smallest node.

    Alternates two steps that hang neighbours below their smallest neighbour:
    first a node's larger neighbours, then its smaller ones. The number of
    rounds grows with the logarithm of the graph's size, not its diameter.
    Each round is checkpointed. Raises an error if the rounds run out.
    """
    work_dir(edges.sparkSession)
    links = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .where("node <> to").distinct().checkpoint())
    state = None
    for _ in range(most_rounds):
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            roots = links.select(F.col("to").alias("node")).distinct()
            return links.select("node", F.col("to").alias("component")).unionByName(
                roots.select("node", F.col("node").alias("component")))
        state = now
        links = _small_star(_large_star(links)).checkpoint()
    raise RuntimeError(f"components did not settle within {most_rounds} rounds")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    hung = links.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return hung.unionByName(least.select("node", F.col("least").alias("to"))).distinct()
