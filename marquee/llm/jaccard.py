"""Join documents that share most of their word n-grams.

MinHash signatures are cut into bands, and documents that agree in a band
become candidates. Band and row counts follow from the recall wanted at the
threshold. Candidates hang together in groups; within a group, every pair
that agrees in a band is verified on the full n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.fingerprints import Texts, mix, prefix_sums, run_fingerprints, slices, whole_windows, window_fingerprints
from marquee.llm.pairs import grouped_links, link_rows, meetings
from marquee.operators.components import connected_components
from marquee.session import ship_package, work_dir

# Documents of a candidate group that one task compares with as many others.
PART = 300


def band_settings(threshold: float, recall: float, hashes: int = 120) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at the threshold
    agrees in at least one band with probability ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold ** rows) ** bands >= recall:
            return bands, rows
    raise ValueError("too few hashes for this recall")


def gram_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram) pairs, sorted. A text of fewer words than an
    n-gram has one gram of all its words."""
    words = texts.words()
    grams = window_fingerprints(words.hashes, size)
    whole = whole_windows(words.bounds, len(words.hashes), size)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:len(whole)][whole]
    lengths = np.diff(words.bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    all_words = run_fingerprints(prefix_sums(words.hashes), words.bounds[short], words.bounds[short + 1])
    owner, grams = np.concatenate([owner, short]), np.concatenate([grams[whole], all_words])
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    return owner[new], grams[new]


def band_values(grams: np.ndarray, firsts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """(set, band) table of the sets that begin at ``firsts``."""
    factors = mix(np.arange(bands * rows)) | np.uint64(1)
    result = np.zeros((len(firsts), bands), np.uint64)
    for n, factor in enumerate(factors):
        band = result[:, n // rows]
        band[:] = mix(band + np.minimum.reduceat(grams * factor, firsts))
    return result


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                      threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Find documents whose sets of ``size``-word grams have a Jaccard
    similarity of ``threshold`` or more.

    Words are runs without ASCII white space. Returns per row of ``docs``:
    doc_id, class_id (smallest id with the same grams), n_links (other rows
    found similar), component_id (smallest id reachable by links) and kept
    (doc_id is component_id). Null, empty and blank texts have no grams and
    link with nothing. Ids are whole numbers and should be unique; rows that
    repeat an id count as copies. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    bands, rows = band_settings(threshold, recall)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, grams = gram_sets(Texts(batch["text"]), size)
            if len(owner):
                filled, firsts = np.unique(owner, return_index=True)
                mixed = mix(grams)
                values = band_values(grams, firsts, bands, rows).view(np.int64)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(filled)),
                    "grams": np.diff(np.append(firsts, len(owner))),
                    "sum": np.add.reduceat(mixed, firsts).view(np.int64),
                    "xor": np.bitwise_xor.reduceat(mixed, firsts).view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * bands, values.ravel())})

    signed = texts.mapInArrow(sign, "doc_id long, grams long, sum long, xor long, bands array<long>").checkpoint()
    # Documents with equal gram sets form a class; one of them stands for all.
    same = ["grams", "sum", "xor"]
    classes = (signed.groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")).checkpoint())
    heads = (signed.join(classes.select(F.col("class_id").alias("doc_id"), "copies"), "doc_id", "left_semi")
             .select("doc_id", F.posexplode("bands").alias("band", "value")))
    buckets = heads.groupBy("band", "value").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    candidates = connected_components(heads.join(buckets, ["band", "value"]).select(F.col("doc_id").alias("a"), "b"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, grams = gram_sets(Texts(batch["text"]), size)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.record_batch({"doc_id": batch["doc_id"], "set": pa.array(
                [grams[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    def verify(table: pa.Table) -> pa.Table:
        ids, copies, part = (table[c].to_numpy() for c in ("doc_id", "copies", "part"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["set"]]
        lengths = np.array([len(s) for s in sets])
        values = band_values(np.concatenate(sets), np.cumsum(lengths) - lengths, bands, rows)
        across = table["low"][0].as_py() != table["high"][0].as_py()
        left, right = [], []
        for n, own in enumerate(sets[:-1]):
            later = np.flatnonzero((values[n + 1:] == values[n]).any(axis=1)) + n + 1
            later = later[(part[later] != part[n]) | (not across)]
            most, least = np.maximum(lengths[later], len(own)), np.minimum(lengths[later], len(own))
            for other in later[least >= threshold * most].tolist():
                both = np.isin(sets[other], own, assume_unique=True, kind="sort").sum()
                if both >= threshold * (len(own) + lengths[other] - both):
                    left.append(n)
                    right.append(other)
        return link_rows(ids, copies, np.array(left, np.int64), np.array(right, np.int64))

    sets = (texts.join(candidates.select(F.col("node").alias("doc_id")).hint("shuffle_hash"), "doc_id", "left_semi")
            .mapInArrow(describe, "doc_id long, set binary"))
    members = (candidates.withColumnRenamed("node", "doc_id")
               .join(classes.select(F.col("class_id").alias("doc_id"), "copies"), "doc_id"))
    links = grouped_links(meetings(members, ["component"], "doc_id", PART).join(sets, "doc_id")
                          .groupBy("component", "low", "high").applyInArrow(verify, "id long, links long, root long"))
    joined = (signed.select("doc_id", *same).join(classes, same)
              .join(links.withColumnRenamed("id", "class_id"), "class_id", "left")
              .select(F.col("doc_id").alias("of"), "class_id", F.coalesce("component", "class_id").alias("component_id"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).distinct())
    found = texts.select("doc_id").join(joined, F.col("doc_id") == F.col("of"), "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
