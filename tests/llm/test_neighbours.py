"""Top-k search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import neighbours, queries
from tests.conftest import data_dir


def expected(ids, rows, asked, k):
    found = []
    for at in asked:
        scores = rows @ rows[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:k]
        found += [(int(ids[at]), rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)]
    return sorted(found)


@pytest.mark.parametrize("ring", [7, 64, 4_096])
def test_all_results_whatever_the_rings(spark, monkeypatch, ring):
    """Tight groups, equal vectors and ties, with small rings so that queries stop early."""
    monkeypatch.setattr(neighbours, "RING", ring)
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (6, 8))
    rows = centres[rng.integers(0, 6, 500)] + rng.integers(-3, 4, (500, 8))
    rows[400:450] = rows[0]
    ids = rng.permutation(500) - 50
    table = spark.createDataFrame([(int(i), r.tolist()) for i, r in zip(ids, rows)], "id long, vector array<long>")
    found = neighbours.top_products(table.where("id % 20 = 0"), table, k=20)
    assert sorted(map(tuple, found.collect())) == expected(ids, rows, np.flatnonzero(ids % 20 == 0), 20)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, [3]), (2, None), (3, [None, 1]), (4, [2 ** 40, 0]), (5, []), (20, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = neighbours.top_products(table.where("id % 20 = 0"), table)
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 20, 5), (0, 2, 1, 3), (0, 3, 5, 0), (20, 1, 0, 5), (20, 2, 1, 3), (20, 3, 5, 0)]
    assert neighbours.top_products(table.limit(0), table.limit(0)).count() == 0
    assert neighbours.top_products(table.limit(0), table).count() == 0
    steps = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in steps.select(neighbours.in_steps("v", 64)).collect()] == [[32, -1], None, None, None]


def test_report_over_the_vector_table(spark):
    root = data_dir("sf0.01")
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(F.col("embedding").isNotNull()).toPandas()
    rows = np.array([np.floor(np.asarray(v, np.float64) * 64) for v in table.embedding])
    ids = table.vec_id.to_numpy()
    found = queries.best_products(spark, root).collect()
    assert sorted(map(tuple, found)) == expected(ids, rows, np.flatnonzero(ids % 20 == 0), 20)
