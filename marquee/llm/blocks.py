"""Blocks of documents that exchange compact lists with owners.

Documents are dealt into blocks of a few megabytes by the hash of their id.
A block sends each owner one message: the values it asks about, packed as
binary arrays in document order. The owner sees every block's values of its
own and answers with one bit or byte per value. Values that repeat within a
block are sent once, so a passage that every document holds costs one value
per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """(doc_id, text, block) of every row, and the bytes of all texts."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(total // block_bytes + 1))), total


def by_id(table: pa.Table) -> pa.Table:
    return table.sort_by("doc_id").combine_chunks()


def owner_of(fingerprints: np.ndarray, owners: int) -> np.ndarray:
    """Equal ranges of the fingerprint space."""
    return (((fingerprints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)).astype(np.int32)


def grouped(owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions by owner, in order, and where each owner's begin."""
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(owners + 1))


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Sorted ids with repetitions, as distinct ids and their counts."""
    values, counts = np.unique(ids, return_counts=True)
    return {"ids": values.tobytes(), "counts": counts.astype(np.int32).tobytes()}


def unpack_ids(message: dict) -> np.ndarray:
    return np.repeat(np.frombuffer(message["ids"], np.int64), np.frombuffer(message["counts"], np.int32))


def equal_rows(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row, the same for rows that agree in all keys, and
    the order that sorts the rows by it."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new)
    return numbers, order


def least_by_group(groups: np.ndarray, values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row the least value among the rows of its group; ``order``
    sorts the rows by group."""
    ranked = groups[order]
    firsts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    least = np.minimum.reduceat(values[order], firsts)
    result = np.empty_like(values)
    result[order] = np.repeat(least, np.diff(np.append(firsts, len(ranked))))
    return result
