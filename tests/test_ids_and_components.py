"""Dense numbering of many rows, and connected components."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.ids import sequential_ids


def test_many_rows_are_numbered_without_gaps_in_order(spark):
    rows = spark.range(60_000).select((F.col("id") * 7919 % 60_000).alias("place"), F.col("id").alias("label"))
    found = sequential_ids(rows.repartition(7), ["place"], "number", 5).toPandas()
    assert len(found) == 60_000
    assert (found["number"] == found["place"] + 5).all()


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    edges = spark.createDataFrame([*chain, (9, 1), (9, 2), (9, 3), (50, 50)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{n: 100 for n in range(100, 161)}, 1: 1, 2: 1, 3: 1, 9: 1}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
