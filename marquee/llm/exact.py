"""Exact duplicates found by exchanging compressed fingerprints.

Documents are dealt into blocks. Each block sends its distinct fingerprints,
sorted and Golomb-coded, to the owner of each fingerprint range, and gets a
bitmap back: one bit per fingerprint, set where another block has it too.
Only documents under a repeated fingerprint are suspects, and only their
texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import ship_package, work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_ROWS = 2_000
OWNER_ROWS = 200_000


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct unsigned numbers as (width, quotients, remainders).

    Each gap to the number before is cut into a quotient, written as that
    many 0 bits and a 1, and a remainder of ``width`` bits.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values) if len(values) else 0
    width = max(0, mean.bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(width, dtype=np.uint64)
    remainders = (gaps[:, None] >> places) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    gaps = np.diff(stops, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width)
    low = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((gaps << np.uint64(width)) + low, dtype=np.uint64)


def _owners(fingerprints: np.ndarray, owners: int) -> np.ndarray:
    """Equal ranges of the fingerprint space, in order."""
    return ((fingerprints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def _block_fingerprints(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)


def repeated_fingerprints(marks: DataFrame) -> DataFrame:
    """Rows of ``marks`` (doc_id, fingerprint) whose fingerprint is not unique."""
    rows = marks.count()
    blocks, owners = rows // BLOCK_ROWS + 1, rows // OWNER_ROWS + 1
    dealt = marks.select("doc_id", "fingerprint", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def send(table: pa.Table) -> pa.Table:
        mine = np.unique(_block_fingerprints(table))
        edges = np.searchsorted(_owners(mine, owners), np.arange(owners + 1))
        sent = []
        for owner, (start, end) in enumerate(zip(edges, edges[1:])):
            if start < end:
                width, quotients, remainders = golomb_encode(mine[start:end])
                sent.append({"block": table["block"][0].as_py(), "owner": owner, "count": int(end - start),
                             "width": width, "quotients": quotients, "remainders": remainders})
        return pa.Table.from_pylist(sent, MESSAGE)

    def answer(table: pa.Table) -> pa.Table:
        lists = [golomb_decode(m["count"], m["width"], m["quotients"], m["remainders"]) for m in table.to_pylist()]
        values, where, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = times[where] > 1
        ends = np.cumsum([0, *map(len, lists)])
        return pa.table({"block": table["block"], "owner": table["owner"], "count": table["count"],
                         "repeated": pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(ends, ends[1:])],
                                              pa.binary())})

    def suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
        values, where, times = np.unique(_block_fingerprints(rows), return_inverse=True, return_counts=True)
        bits = [np.unpackbits(np.frombuffer(a["repeated"], np.uint8), count=a["count"])
                for a in answers.sort_by("owner").to_pylist()]
        repeated = (times > 1) | np.concatenate(bits).astype(bool)
        return rows.select(["doc_id"]).filter(pa.array(repeated[where]))

    messages = dealt.groupBy("block").applyInArrow(
        send, "block long, owner long, count long, width long, quotients binary, remainders binary")
    answers = messages.groupBy("owner").applyInArrow(answer, "block long, owner long, count long, repeated binary")
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(suspects, f"doc_id {marks.schema['doc_id'].dataType.simpleString()}"))


MESSAGE = pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("count", pa.int64()), ("width", pa.int64()),
                     ("quotients", pa.binary()), ("remainders", pa.binary())])


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are equal without white space.

    Returns per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256 (digest of the normalised text). Of each group the row with
    the most code points stays, then the smallest id. Null and empty texts
    are equal. Ids should be unique; rows that repeat an id count towards the
    group size and share one decision. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = rows.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("points"),
        normalised(F.col("text")).alias("plain")).select(
        "doc_id", "points", F.xxhash64("plain").alias("fingerprint"), F.sha2("plain", 256).alias("text_sha256")).checkpoint()
    suspects = repeated_fingerprints(marks.select("doc_id", "fingerprint"))
    # The full texts are the grouping key here, so equal digests alone never
    # make a group; copies are merged within each task before the shuffle.
    groups = (rows.join(suspects.hint("shuffle_hash"), "doc_id", "left_semi")
              .groupBy(normalised(F.col("text")).alias("plain"))
              .agg(F.count("*").alias("group_size"),
                   F.min(F.struct((-F.coalesce(F.length("text"), F.lit(0))).alias("points"), "doc_id")).alias("first"))
              .select(F.sha2("plain", 256).alias("digest"), "group_size", F.col("first.doc_id").alias("keep_id")))
    keep = F.coalesce("keep_id", "doc_id")
    return (marks.join(groups, F.col("text_sha256") == F.col("digest"), "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (keep == F.col("doc_id")).alias("kept"), "text_sha256"))
