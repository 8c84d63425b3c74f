"""Following ``next`` links between landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir


def follow_links(nodes: DataFrame, starts: DataFrame, node: str = "url", link: str = "next",
                 chain: str = "chain", most_rounds: int = 64) -> DataFrame:
    """Walk each chain from its start node along ``link``: chain, node, step.

    ``nodes`` has one row per node with the node it links to (or null).
    ``starts`` has one row per chain with its first node, which must be a
    node. A walk stops at a null link, at a link to a node that is not in
    ``nodes``, or at a node the chain has already visited. The start has
    step 1.

    Every round joins the links with themselves, so that they reach twice as
    far, and takes all places reached so far that much further: a chain of a
    thousand nodes takes ten rounds and one more that finds nothing new. Rounds
    are checkpointed to the shared checkpoint folder. Raises an error if
    ``most_rounds`` don't suffice.
    """
    work_dir(nodes.sparkSession)
    landed = nodes.select(F.col(node).alias("at"))
    none = F.lit(None).cast(nodes.schema[node].dataType)
    links = nodes.select(none.alias("chain"), F.col(node).alias("origin"), F.col(link).alias("at"),
                         F.lit(0).alias("step")).join(landed, "at", "left_semi")
    walks = starts.select(F.col(chain).alias("chain"), none.alias("origin"), F.col(node).alias("at"),
                          F.lit(1).alias("step"))
    # Links have an origin, places reached have a chain.
    state = links.select(walks.columns).unionByName(walks).checkpoint()
    reached = None
    for round_ in range(most_rounds):
        walks = state.where(F.col("chain").isNotNull())
        now = walks.count()
        if now == reached:
            return walks.select(F.col("chain").alias(chain), F.col("at").alias(node), "step")
        reached = now
        jumps = state.where(F.col("origin").isNotNull()).select(F.col("origin").alias("at"), F.col("at").alias("to"))
        ahead = state.join(jumps, "at").select(
            "chain", "origin", F.col("to").alias("at"), (F.col("step") + (1 << min(round_, 30))).alias("step"))
        # A cycle comes back to places that the chain reached in fewer steps.
        state = walks.unionByName(ahead).groupBy("chain", "origin", "at").agg(F.min("step").alias("step")).checkpoint()
    raise RuntimeError(f"chains did not end within {most_rounds} rounds")
