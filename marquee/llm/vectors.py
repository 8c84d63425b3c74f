"""Find vectors that nearly coincide, by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order.
Each pivot has an inverted list of the vectors that count it among their
nearest. Near copies see the pivots from almost the same place, so they meet
in a list and share several pivots; only such pairs are verified by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.pairs import grouped_links, link_rows, meetings
from marquee.session import ship_package, work_dir

# Vectors of one inverted list that a task compares with as many others.
PART = 1_000
# Candidates looked at for each pivot wanted.
CANDIDATES = 16


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows, scaled to length 1 in double precision."""
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _apart(units: np.ndarray, most: int, threshold: float) -> np.ndarray:
    """The first rows, ``most`` at the most, that lie apart from each other.

    Pivots within a group of near copies would be ordered by noise alone, so
    such a group gets one. What counts as near follows how close the vectors
    lie in general, but two linked vectors are never both pivots.
    """
    usual = max(0.0, float(np.quantile(units[:256] @ units.T, 0.01)))
    limit = min(usual + 0.8 * (1 - usual), max(0.8, 2 * threshold * threshold - 1))
    free, chosen = np.ones(len(units), bool), []
    while len(chosen) < most and free.any():
        chosen.append(int(np.argmax(free)))
        free &= units @ units[chosen[-1]] < limit
        free[chosen[-1]] = False
    return units[chosen]


def similar_vectors(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.98, pivots: int = 256, nearest: int = 10, shared: int = 2) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    The reference points, ``pivots`` at the most, are vectors of the table
    that lie apart, taken in the order of their hashed ids; every vector is indexed by its ``nearest`` pivots, and
    pairs with at least ``shared`` of them in common are verified. Returns
    per row: vec_id, n_links (other rows linked), component_id (smallest id
    reachable by links) and kept (vec_id is component_id). Rows with a null
    label, and vectors that are null, empty, zero or not finite link with
    nothing; neither do vectors of different lengths. Equal vectors are one
    entry of the index. Ids should be unique; an empty table gives an empty
    result.
    """
    ship_package(vectors.sparkSession)
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    entries = (usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
               .withColumn("length", F.size("vector")).checkpoint())
    candidates = (entries.orderBy(F.xxhash64("id"), "id").limit(CANDIDATES * pivots)
                  .select("length", "vector").toArrow())
    lengths, counts = np.unique(candidates["length"].to_numpy(), return_counts=True)
    known = {length: _apart(_matrix(candidates.filter(pc.equal(candidates["length"], length))["vector"]),
                            -(-pivots * count // candidates.num_rows), threshold)
             for length, count in zip(lengths.tolist(), counts.tolist())}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                # Vectors of a length without pivots share one list.
                order = np.zeros((part.num_rows, 1), np.int64)
                if length in known:
                    order = np.argsort(-(_matrix(part["vector"]) @ known[length].T), axis=1, kind="stable")[:, :nearest]
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * order.shape[1]
                yield pa.record_batch({"id": part["id"], "seen": pa.ListArray.from_arrays(ends, order.ravel())})

    kind = rows.schema["id"].dataType.simpleString()
    seen = entries.select("id", "length", "vector").mapInArrow(describe, f"id {kind}, seen array<long>")
    lists = (seen.withColumn("pivot", F.explode("seen"))
             .join(entries.select("id", "label", "length"), "id"))

    def verify(table: pa.Table) -> pa.Table:
        ids, copies, part = (table[c].to_numpy() for c in ("id", "copies", "part"))
        seen = np.array(table["seen"].to_pylist())
        marks = np.zeros((len(ids), int(seen.max()) + 1), np.float32)
        np.put_along_axis(marks, seen, 1, axis=1)
        own = marks[:, :table["pivot"][0].as_py()]
        met = (marks @ marks.T >= min(shared, seen.shape[1])) & (own @ own.T == 0)  # in the first list they share
        if table["low"][0].as_py() != table["high"][0].as_py():
            met &= part[:, None] != part
        units = _matrix(table["vector"])
        return link_rows(ids, copies, *np.nonzero(np.triu(met & (units @ units.T >= threshold), 1)))

    links = grouped_links(
        meetings(lists, ["label", "length", "pivot"], "id", PART).join(entries.select("id", "vector", "copies"), "id")
        .groupBy("label", "length", "pivot", "low", "high").applyInArrow(verify, f"id {kind}, links long, root {kind}"))
    classes = entries.join(links.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = usable.join(classes, ["label", "vector"]).select(F.col("id").alias("of"), "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(joined, F.col("id") == F.col("of"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
