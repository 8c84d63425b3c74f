"""Exact top-k search by inner product, with a pivot-distance index.

One more component gives all vectors the same length. Then the vectors with
the greatest inner products are the nearest ones, and distances obey the
triangle inequality. Every vector gets a key: its nearest reference point
(pivot) and the distance to it. Sorted by key, the vectors are cut into rings
of equal size, each an annulus around a pivot or a few whole cells.

A query visits rings in order of the best score that the triangle inequality
allows there. It visits one ring, then eight, then sixty-four, and stops as
soon as no other ring can hold a score as good as its k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ids import sequential_ids
from marquee.session import ship_package, work_dir

RING = 4_096
# Rings grow with the table beyond this number, so their directory stays small.
MOST_RINGS = 1 << 16
MOST_PIVOTS = 256
# Vectors looked at for each pivot wanted.
CANDIDATES = 16
# Squared length up to which all scores and their order are exact.
LONGEST = 1 << 46
# Queries compared with a ring at once.
TOGETHER = 256
VISITS = pa.schema([("ring", pa.int64()), ("asks", pa.bool_()), ("id", pa.int64()), ("vector", pa.list_(pa.int32())),
                    ("least", pa.int64())])


def in_steps(vector: str, steps: int) -> Column:
    """The components of a vector in whole steps of 1/steps; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    values = column.flatten().to_numpy().astype(np.float64)
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _spread(rows: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows that lie apart: each one is the farthest from those before."""
    chosen = [0]
    apart = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmax(apart)))
        apart = np.minimum(apart, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    return rows[chosen]


class Space:
    """Distances to the pivots once all vectors have the same length."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.pivots, self.longest = pivots, longest
        self.lift = np.sqrt(np.maximum(longest - (pivots ** 2).sum(axis=1), 0))

    def distances(self, rows: np.ndarray, lifted: bool) -> np.ndarray:
        """Queries are not lifted, so that products with them stay the same."""
        squares = (rows ** 2).sum(axis=1)
        products = rows @ self.pivots.T
        if lifted:
            products += np.sqrt(np.maximum(self.longest - squares, 0))[:, None] * self.lift
            squares = self.longest
        else:
            squares = squares[:, None]
        return np.sqrt(np.maximum(squares + self.longest - 2 * products, 0))


def top_products(queries: DataFrame, vectors: DataFrame, *, row_id: str = "id", vector: str = "vector",
                 k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product with each query.

    Both tables have whole-number ids and arrays of whole numbers. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A
    row with the query's own id is no result. A query with fewer than ``k``
    other vectors gets them all. Missing components of shorter vectors count as
    zero. Vectors that are null, hold a null, or have a squared length over
    2**46 take no part. Ids should be unique; empty tables give an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        return rows.withColumn("square", square).where(F.col("square") <= LONGEST).withColumn(
            "vector", F.col("vector").cast("array<int>"))

    queries, vectors = usable(queries).drop("square"), usable(vectors)
    count, longest, width = vectors.agg(F.count("*"), F.max("square"), F.max(F.size("vector"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    ring_size = max(RING, count // MOST_RINGS + 1)
    wanted = min(max(count // RING, 8), MOST_PIVOTS)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(CANDIDATES * wanted).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space = Space(_spread(_matrix(sample["vector"].combine_chunks(), width), wanted), longest)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = space.distances(_matrix(batch["vector"], width), lifted=True)
            nearest = distances.argmin(axis=1)
            yield pa.record_batch({"id": batch["id"], "vector": batch["vector"], "pivot": nearest.astype(np.int32),
                                   "distance": distances[np.arange(len(nearest)), nearest]})

    keyed = vectors.select("id", "vector").mapInArrow(key, "id long, vector array<int>, pivot int, distance double")
    ranked = sequential_ids(keyed, ["pivot", "distance", "id"], "place")
    rings = ranked.select(F.expr(f"place div {ring_size}").alias("ring"), "id", "vector", "pivot", "distance")
    annuli = (rings.groupBy("ring", "pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
              .orderBy("ring", "pivot").toPandas())
    ring, pivot, inner, outer = (annuli[c].to_numpy() for c in annuli.columns)
    firsts = np.flatnonzero(np.diff(ring, prepend=-1))

    def visits(first: int, last: int):
        """Which rings each query visits as its ``first`` to ``last``."""
        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, TOGETHER):
                    batch = whole.slice(start, TOGETHER)
                    rows = _matrix(batch["vector"], width)
                    to_pivots = space.distances(rows, lifted=False)[:, pivot]
                    gaps = np.maximum(np.maximum(inner - to_pivots, to_pivots - outer), 0)
                    squares = (rows ** 2).sum(axis=1)[:, None] + longest
                    # The margin covers the rounding of distances.
                    best = np.maximum.reduceat((squares - gaps ** 2) / 2 + 1e-9 * squares + 1e-3, firsts, axis=1)
                    order = np.argsort(-best, axis=1, kind="stable")[:, first:last]
                    least = batch["least"].to_numpy()
                    query, at = np.nonzero(np.take_along_axis(best, order, 1) >= least[:, None])
                    yield pa.record_batch([ring[firsts][order[query, at]], np.ones(len(query), bool), batch["id"].take(pa.array(query)),
                                           batch["vector"].take(pa.array(query)), least[query]], schema=VISITS)
        return plan

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of a ring come before the queries that visit it."""
        current, parts, ids, members = None, [], None, None
        for batch in batches:
            group = batch["ring"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                here = batch.slice(start, end - start)
                if here["ring"][0].as_py() != current:
                    current, parts, members = here["ring"][0].as_py(), [], None
                if not here["asks"][0].as_py():
                    parts.append((here["id"].to_numpy(), _matrix(here["vector"], width)))
                    continue
                if members is None:
                    ids, members = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                    order = np.argsort(ids)
                    ids, members = ids[order], members[order]
                for part in range(0, here.num_rows, TOGETHER):
                    yield _best(here.slice(part, TOGETHER), ids, members, width, k)

    best = None
    asking = queries.withColumn("least", F.lit(-LONGEST).cast("long"))
    first, step = 0, 1
    while first < len(firsts):
        plan = asking.mapInArrow(visits(first, first + step), "ring long, asks boolean, id long, vector array<int>, least long")
        members = rings.select("ring", F.lit(False).alias("asks"), "id", "vector", F.lit(0).cast("long").alias("least"))
        found = (members.unionByName(plan).repartition("ring").sortWithinPartitions("ring", "asks")
                 .mapInArrow(search, "query_id long, vec_id long, score long"))
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = (found if best is None else best.select(found.columns).unionByName(found)).withColumn(
            "rank", F.row_number().over(by_score)).where(F.col("rank") <= k).checkpoint()
        full = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("full"))
        asking = queries.join(full, F.col("id") == F.col("query_id"), "left").select(
            "id", "vector", F.coalesce("full", F.lit(-LONGEST)).alias("least"))
        first, step = first + step, step * 8
    return best.select("query_id", "rank", "vec_id", "score")


def _best(queries: pa.RecordBatch, ids: np.ndarray, members: np.ndarray, width: int, k: int) -> pa.RecordBatch:
    """The k best members for each query, those below its least score left out."""
    scores = (_matrix(queries["vector"], width) @ members.T).astype(np.int64)
    asked = queries["id"].to_numpy()
    good = (scores >= queries["least"].to_numpy()[:, None]) & (ids != asked[:, None])
    if len(ids) > k:
        # One number orders by score, then by smaller id: members are sorted by id.
        order = scores * len(ids) - np.arange(len(ids))
        order[~good] = np.iinfo(np.int64).min + 1
        chosen = np.argpartition(-order, k - 1, axis=1)[:, :k]
        kept = np.zeros_like(good)
        np.put_along_axis(kept, chosen, True, axis=1)
        good &= kept
    query, member = np.nonzero(good)
    return pa.record_batch({"query_id": asked[query], "vec_id": ids[member], "score": scores[query, member]})
