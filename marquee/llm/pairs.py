"""Compare the members of groups with each other, however large a group is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components


def meetings(members: DataFrame, key: list[str], member: str, most: int) -> DataFrame:
    """Cut groups into parts of about ``most`` members, and bring every two
    parts of a group together.

    Adds low, high and part. Rows of one (key, low, high) meet in one task:
    the two parts low and high of a group, or one part with itself. So every
    two members meet once.
    """
    sizes = members.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / most)
    return (members.join(sizes, key)
            .withColumn("part", F.pmod(F.xxhash64(member), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("members", "other"))


def link_rows(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarise links between positions: per id the linked rows, and the
    smallest id it hangs together with here. One row per linked id, however
    many links there are."""
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    root = rank.copy()
    while len(left):
        lower = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, lower)
        np.minimum.at(root, right, lower)
        if (root == before).all():
            break
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": np.sort(ids)[root[linked]]})


def grouped_links(found: DataFrame) -> DataFrame:
    """(id, links, component) of the rows that link_rows gave in all tasks."""
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (found.groupBy("id").agg(F.sum("links").alias("links"))
            .join(groups.withColumnRenamed("node", "id"), "id"))
