"""Remove word passages that were seen before.

Every word starts a suffix of its document. Suffixes are dealt into groups by
a prefix of one to twenty words: common prefixes are lengthened, and what is
still too large for a task is cut further down. Each group is one subtree of
the corpus's suffix tree, or some branches of one. A node at the depth of a
full window stands for one sequence of words, told by its fingerprints; if
several suffixes lie below it, all but the first are repeats, and runs of them
are the maximal repeated passages.

Two sequences are taken for the same only if they agree in 80 bits of
fingerprint and, by another fingerprint, belong to the same group. As groups
keep their size, chance matches stay unlikely in corpora of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import by_id, equal_rows, grouped, in_blocks, least_by_group, owner_of, pack_ids, unpack_ids
from marquee.llm.fingerprints import Texts, covered, mix, second_values, slices, whole_windows, window_fingerprints
from marquee.session import ship_package

BLOCK_BYTES = 2 << 20
# Text bytes whose suffixes one group holds; about two million suffixes.
GROUP_BYTES = 12 << 20
PREFIXES = (1, 2, 4, 8)
# A prefix with more than this share of all suffixes is lengthened.
LARGE_SHARE = 1 / 2048
# Groups are cut until the largest holds at most this share of GROUP_BYTES, so
# that several of them fit one owner.
GROUP_SHARE = 1 / 4

MESSAGE = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("windows", pa.binary()), ("more", pa.binary()),
                     ("ids", pa.binary()), ("counts", pa.binary())])


def common_prefixes(texts: DataFrame, width: int) -> np.ndarray:
    """Fingerprints of the prefixes that hold more than LARGE_SHARE of all
    suffixes; at most 2,048 for each prefix length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Texts(batch["text"]).words()
            whole = whole_windows(words.bounds, len(words.hashes), width)
            yield pa.record_batch({"prefix": np.zeros(1, np.int64), "n": np.array([whole.sum()], np.int64)})
            for length in PREFIXES:
                values, counts = np.unique(window_fingerprints(words.hashes, length)[:len(whole)][whole], return_counts=True)
                # Below half the share here, a prefix may be left out of the sum.
                common = counts > whole.sum() * LARGE_SHARE / 2
                yield pa.record_batch({"prefix": values[common].view(np.int64), "n": counts[common]})

    counts = texts.select("text").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    total = (counts.where("prefix = 0").first() or {"n": 0})["n"]
    common = counts.where((F.col("n") > total * LARGE_SHARE) & (F.col("prefix") != 0)).toPandas()
    return np.sort(common["prefix"].to_numpy(np.int64).view(np.uint64))


def repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """Find passages of ``width`` words and more that occur earlier.

    Words are runs without ASCII white space. Earlier means in a document
    with a smaller id, or further ahead in the same one. Returns per row of
    ``docs``: doc_id, n_words, spans (removed word ranges, end exclusive) and
    kept (the other words, joined by single spaces). Null and empty texts
    have no words. Ids are whole numbers and should be unique; an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts, total = in_blocks(docs, doc_id, text, BLOCK_BYTES)
    owners = total // GROUP_BYTES + 1
    common = common_prefixes(texts, width) if owners > 1 else np.zeros(0, np.uint64)
    branches = np.uint64(max(1, math.ceil(owners * LARGE_SHARE / GROUP_SHARE)))

    def suffixes(table: pa.Table):
        """The block's texts and words, its distinct windows by first start,
        their second fingerprints, and their owners."""
        laid = Texts(table["text"])
        words = laid.words()
        windows = window_fingerprints(words.hashes, width)
        starts = np.flatnonzero(whole_windows(words.bounds, len(words.hashes), width))
        _, firsts = np.unique(windows[starts], return_index=True)
        firsts = starts[np.sort(firsts)]
        second = window_fingerprints(second_values(words.hashes), width)[firsts]
        group = second.copy()
        open_ = np.ones(len(firsts), bool)
        for length in PREFIXES:
            prefix = window_fingerprints(words.hashes, length)[firsts]
            settled = open_ & ~np.isin(prefix, common)
            group[settled] = mix(prefix[settled] + second[settled] % branches)
            open_ &= ~settled
        return laid, words, windows, starts, firsts, second, owner_of(group, owners)

    def send(table: pa.Table) -> pa.Table:
        table = by_id(table)
        _, words, windows, _, firsts, second, owner = suffixes(table)
        more = (second >> np.uint64(16)).astype(np.uint16)
        ids = np.repeat(table["doc_id"].to_numpy(), np.diff(words.bounds))[firsts]
        order, edges = grouped(owner, owners)
        return pa.Table.from_pylist(
            [{"block": table["block"][0].as_py(), "owner": n, "windows": windows[firsts[order[a:b]]].tobytes(),
              "more": more[order[a:b]].tobytes(), **pack_ids(ids[order[a:b]])} for n, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], MESSAGE)

    def answer(table: pa.Table) -> pa.Table:
        messages = table.select(["ids", "counts"]).to_pylist()
        leaves, order = equal_rows(*[np.concatenate([np.frombuffer(w.as_buffer(), kind) for w in table[name]])
                                     for name, kind in (("more", np.uint16), ("windows", np.uint64))])
        ids = [unpack_ids(m) for m in messages]
        ends = np.cumsum([0, *map(len, ids)])
        ids = np.concatenate(ids)
        seen = ids > least_by_group(leaves, ids, order)
        return pa.table({"block": table["block"], "owner": table["owner"],
                         "seen": pa.array([np.packbits(seen[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = by_id(table)
        laid, words, _, starts, firsts, _, owner = suffixes(table)
        order, edges = grouped(owner, owners)
        repeated = np.zeros(len(words.hashes), bool)
        repeated[starts] = True
        repeated[firsts] = False
        for n, bits in zip(answers["owner"].to_pylist(), answers["seen"].to_pylist()):
            mine = order[edges[n]:edges[n + 1]]
            repeated[firsts[mine]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(mine)).astype(bool)
        removed = covered(repeated, len(words.hashes), width)
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(words.bounds).astype(np.int64),
                         "spans": removed_spans(removed, words.bounds), "kept": _joined(laid, words, ~removed)})

    messages = texts.groupBy("block").applyInArrow(
        send, "block long, owner int, windows binary, more binary, ids binary, counts binary")
    answers = messages.groupBy("owner").applyInArrow(answer, "block long, owner int, seen binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, spans array<struct<start:long,end:long>>, kept string")


def removed_spans(removed: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Runs of removed values of each text, counted from the text's start."""
    before = np.concatenate([[False], removed[:-1]])
    after = np.concatenate([removed[1:], [False]])
    before[bounds[:-1][bounds[:-1] < len(removed)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(removed & ~before), np.flatnonzero(removed & ~after) + 1
    offsets = np.searchsorted(starts, bounds).astype(np.int32)
    base = np.repeat(bounds[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"]))


def _joined(laid: Texts, words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    chosen = np.flatnonzero(kept)
    starts, ends = words.starts[chosen], words.ends[chosen]
    counts = np.searchsorted(chosen, words.bounds)
    steps = np.zeros(len(laid.data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    mask = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    # The byte before a word is white space; it joins the word to the one before.
    joint = np.ones(len(chosen), bool)
    joint[counts[:-1][counts[:-1] < len(chosen)]] = False
    data = laid.data.copy()
    data[starts[joint] - 1] = 32
    mask[starts[joint] - 1] = True
    sizes = np.concatenate([[0], np.cumsum(mask)])[laid.bounds]
    return pa.LargeStringArray.from_buffers(len(laid.bounds) - 1, pa.py_buffer(sizes.astype(np.int64)),
                                            pa.py_buffer(data[mask])).cast(pa.string())
