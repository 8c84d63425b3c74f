"""Remove repeated byte strings, by prefix-free parsing.

A rolling hash sets triggers in the text, and the text is parsed into phrases
around them. Whether a byte string holds a trigger, and where, depends on its
own bytes alone, so equal strings are parsed alike wherever they stand. In
highly repetitive text most phrases are copies, and one entry in a dictionary
of phrases stands for all of them.

Suffixes of the corpus are ordered in two steps. Phrases with different
triggers never share a string of full width, so the dictionary is dealt out
by trigger. Where one trigger has several different phrases, a suffix array
of those dictionary entries brings their equal strings together. At the edges
of a passage that many documents share, one trigger has a different phrase in
nearly every document; the strings of such phrases are dealt out, and matched,
by 128 bits of fingerprint instead. The parse, which says which document holds which phrase,
carries the result back to every place in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.blocks import by_id, equal_rows, grouped, in_blocks, least_by_group, owner_of, pack_ids, unpack_ids
from marquee.llm.fingerprints import (
    BYTE_VALUES, Texts, covered, mix, prefix_sums, run_fingerprints, second_values, whole_windows, window_fingerprints)
from marquee.llm.passages import removed_spans
from marquee.session import ship_package

# A task needs about a hundred bytes for each byte of its block.
BLOCK_BYTES = 1 << 20
# Text bytes whose phrases one owner holds; about a million phrases.
OWNER_BYTES = 12 << 20
# A trigger with more phrases than this to compare is frequent.
FREQUENT = 1_000
# What an owner says about a phrase; SPREAD is COMPARE for frequent triggers.
NEW, COPIED, COMPARE, SPREAD = 0, 1, 2, 3

PHRASES = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("triggers", pa.binary()), ("phrases", pa.binary()),
                     ("ids", pa.binary()), ("counts", pa.binary())])
ENTRIES = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()),
                     ("lengths", pa.binary()), ("bytes", pa.binary())])


def first_lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the first lowest value in each run of ``span`` values."""
    at = np.arange(len(values), dtype=np.int32)
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


class Parse:
    """The phrases of a block of texts.

    Phrase p holds the windows that start at ``starts[p]`` to ``lasts[p]``;
    all contain its trigger. ``entry[p]`` is its number among the distinct
    phrases of the block, and ``firsts`` has the first phrase of each.
    """

    def __init__(self, table: pa.Table, width: int, trigger: int):
        self.texts = Texts(table["text"])
        values = BYTE_VALUES[self.texts.data]
        rolling = window_fingerprints(values, trigger)
        whole = whole_windows(self.texts.bounds, len(values), width)
        chosen = first_lowest((rolling >> np.uint64(32)).astype(np.uint32), width - trigger + 1)
        edge = whole.copy()
        edge[1:] &= ~whole[:-1] | (chosen[1:] != chosen[:-1])
        last = whole.copy()
        last[:-1] &= ~whole[1:] | (chosen[1:] != chosen[:-1])
        self.starts, self.lasts = np.flatnonzero(edge), np.flatnonzero(last)
        # Triggers are the lowest of their surroundings; mixed again, they
        # spread evenly over the owners.
        self.triggers = mix(rolling[chosen[self.starts]])
        self.width, self.sums = width, prefix_sums(values)
        self.prints = run_fingerprints(self.sums, self.starts, self.lasts + width)
        text = np.searchsorted(self.texts.bounds, self.starts, side="right") - 1
        self.ids = table["doc_id"].to_numpy()[text]
        _, firsts, entry = np.unique(self.prints, return_index=True, return_inverse=True)
        rank = np.argsort(np.argsort(firsts))
        self.firsts, self.entry = np.sort(firsts), rank[entry]

    def windows(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The windows of some phrases: position and id of each, the position
        among them of the first equal one, and two fingerprints."""
        counts = self.lasts[phrases] - self.starts[phrases] + 1
        at = _ranges(self.starts[phrases], counts)
        prints = run_fingerprints(self.sums, at, at + self.width)
        _, firsts, entry = np.unique(prints, return_index=True, return_inverse=True)
        sums = prefix_sums(second_values(BYTE_VALUES)[self.texts.data]) if len(at) else self.sums
        return at, np.repeat(self.ids[phrases], counts), firsts[entry], prints, run_fingerprints(sums, at, at + self.width)


def repeated_strings(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 50,
                     trigger: int = 24) -> DataFrame:
    """Find byte strings of ``width`` bytes and more that a document with a
    smaller id holds too.

    Returns per row of ``docs``: doc_id, n_bytes, spans (removed byte ranges,
    end exclusive) and kept (the other bytes). Repeats within one document
    stay. Null and empty texts have no bytes. Ids are whole numbers and
    should be unique; an empty table gives an empty result. ``trigger`` is
    the length of a trigger; longer ones set more of them.
    """
    ship_package(docs.sparkSession)
    texts, total = in_blocks(docs, doc_id, text, BLOCK_BYTES)
    owners = total // OWNER_BYTES + 1

    def send(table: pa.Table) -> pa.Table:
        parse = Parse(by_id(table), width, trigger)
        order, edges = grouped(owner_of(parse.triggers[parse.firsts], owners), owners)
        sent = []
        for owner, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                mine = parse.firsts[order[a:b]]
                # Six bytes tell the phrases of one trigger apart.
                sent.append({"block": table["block"][0].as_py(), "owner": owner,
                             "triggers": parse.triggers[mine].astype(np.uint32).tobytes(),
                             "phrases": parse.prints[mine].view(np.uint8).reshape(-1, 8)[:, :6].tobytes(),
                             **pack_ids(parse.ids[mine])})
        return pa.Table.from_pylist(sent, PHRASES)

    def judge(table: pa.Table) -> pa.Table:
        messages = table.to_pylist()
        triggers = np.concatenate([np.frombuffer(m["triggers"], np.uint32) for m in messages])
        six = np.frombuffer(b"".join([m["phrases"] for m in messages]), np.uint8).reshape(-1, 6)
        phrases = np.pad(six, ((0, 0), (0, 2))).view(np.uint64).ravel()
        ids = [unpack_ids(m) for m in messages]
        ends = np.cumsum([0, *map(len, ids)])
        ids = np.concatenate(ids)
        both, order = equal_rows(phrases, triggers)
        copied = ids > least_by_group(both, ids, order)
        # A trigger with one phrase only has nothing to compare.
        lowest = least_by_group(triggers, phrases, order)
        highest = ~least_by_group(triggers, ~phrases, order)
        _, trigger_of = np.unique(triggers, return_inverse=True)
        frequent = (np.bincount(trigger_of, ~copied) > FREQUENT)[trigger_of]
        said = np.where(copied, COPIED, np.where(lowest < highest, np.where(frequent, SPREAD, COMPARE), NEW)).astype(np.uint8)
        return pa.table({"block": table["block"], "owner": table["owner"],
                         "said": pa.array([said[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                         "repeats": pa.nulls(len(messages), pa.binary())})

    def verdicts(parse: Parse, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the owners said of each distinct phrase, and who they are."""
        order, edges = grouped(owner_of(parse.triggers[parse.firsts], owners), owners)
        said = np.zeros(len(parse.firsts), np.uint8)
        for owner, one in zip(answers["owner"].to_pylist(), answers["said"].to_pylist()):
            if one is not None:
                said[order[edges[owner]:edges[owner + 1]]] = np.frombuffer(one, np.uint8)
        return said, order, edges

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The bytes of the phrases that share their trigger with others."""
        parse = Parse(by_id(table), width, trigger)
        said, order, edges = verdicts(parse, answers)
        sent = []
        for owner, (a, b) in enumerate(zip(edges, edges[1:])):
            mine = order[a:b]
            mine = parse.firsts[mine[said[mine] == COMPARE]]
            if len(mine):
                data = parse.texts.data
                sent.append({"block": table["block"][0].as_py(), "owner": owner, **pack_ids(parse.ids[mine]),
                             "lengths": (parse.lasts[mine] - parse.starts[mine] + width).astype(np.int32).tobytes(),
                             "bytes": b"".join([data[x:y].tobytes() for x, y in zip(
                                 parse.starts[mine].tolist(), (parse.lasts[mine] + width).tolist())])})
        _, ids, first, prints, second = parse.windows(parse.firsts[said == SPREAD])
        own = np.unique(first)
        order, edges = grouped(owner_of(prints[own], owners), owners)
        for owner, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                mine = own[order[a:b]]
                # Fingerprints have owners of their own, numbered after the others.
                sent.append({"block": table["block"][0].as_py(), "owner": owners + owner, **pack_ids(ids[mine]),
                             "lengths": None, "bytes": np.stack([prints[mine], second[mine]], 1).tobytes()})
        return pa.Table.from_pylist(sent, ENTRIES)

    def answered(table: pa.Table, seen: np.ndarray, windows: list[np.ndarray]) -> pa.Table:
        """One bit for each window of every message."""
        ends = np.cumsum([0, *[int(n.sum()) for n in windows]])
        return pa.table({"block": table["block"], "owner": table["owner"], "said": pa.nulls(len(table), pa.binary()),
                         "repeats": pa.array([np.packbits(seen[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        """Sort the suffixes of the dictionary; say which a smaller id has too."""
        messages = table.to_pylist()
        if messages[0]["owner"] >= owners:
            lengths = [np.array([len(m["bytes"]) // 16]) for m in messages]
            prints = np.frombuffer(b"".join([m["bytes"] for m in messages]), np.uint64).reshape(-1, 2)
            strings, order = equal_rows(prints[:, 1], prints[:, 0])
            ids = np.concatenate([unpack_ids(m) for m in messages])
            return answered(table, ids > least_by_group(strings, ids, order), lengths)
        data = np.frombuffer(b"".join([m["bytes"] for m in messages]), np.uint8)
        lengths = [np.frombuffer(m["lengths"], np.int32) for m in messages]
        lengths = [n - width + 1 for n in lengths]
        windows = np.concatenate(lengths)
        ids = np.repeat(np.concatenate([unpack_ids(m) for m in messages]), windows)
        inside = np.ones(len(data), bool)
        for back in range(1, width):
            inside[np.cumsum(windows + width - 1) - back] = False
        strings = np.lib.stride_tricks.sliding_window_view(data, width)[np.flatnonzero(inside)]
        strings = np.ascontiguousarray(strings).view(f"S{width}").ravel()
        return answered(table, ids > least_by_group(strings, ids, np.argsort(strings)), lengths)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = by_id(table)
        parse = Parse(table, width, trigger)
        said, order, edges = verdicts(parse, answers)
        data = parse.texts.data
        repeated = np.zeros(max(0, len(data) - width + 1), bool)
        at, ids, first, prints, _ = parse.windows(parse.firsts[said == SPREAD])
        own = np.unique(first)
        dealt, ends = grouped(owner_of(prints[own], owners), owners)
        elsewhere = np.zeros(len(at), bool)
        for owner, bits in zip(answers["owner"].to_pylist(), answers["repeats"].to_pylist()):
            if bits is not None and owner >= owners:
                mine = own[dealt[ends[owner - owners]:ends[owner - owners + 1]]]
                elsewhere[mine] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(mine)).astype(bool)
            elif bits is not None:
                mine = order[edges[owner]:edges[owner + 1]]
                mine = parse.firsts[mine[said[mine] == COMPARE]]
                counts = parse.lasts[mine] - parse.starts[mine] + 1
                bits = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(counts.sum())).astype(bool)
                repeated[_ranges(parse.starts[mine], counts)[bits]] = True
        repeated[at] = repeated[at] | elsewhere[first] | (ids > ids[first])
        # Later phrases equal to an entry: whole copies in another document,
        # and the same answer within the entry's own.
        first = parse.firsts[parse.entry]
        whole = (said[parse.entry] == COPIED) | (parse.ids > parse.ids[first])
        again = np.flatnonzero(~whole & (first != np.arange(len(first))))
        counts = parse.lasts - parse.starts + 1
        repeated[_ranges(parse.starts[again], counts[again])] |= repeated[_ranges(parse.starts[first[again]], counts[again])]
        repeated[_ranges(parse.starts[whole], counts[whole])] = True
        removed = covered(repeated, len(data), width)
        bounds = parse.texts.bounds
        sizes = np.concatenate([[0], np.cumsum(~removed)])[bounds]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[~removed])])
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(bounds), "spans": removed_spans(removed, bounds),
                         "kept": kept.cast(pa.binary())})

    said = (texts.groupBy("block").applyInArrow(
        send, "block long, owner int, triggers binary, phrases binary, ids binary, counts binary")
        .groupBy("owner").applyInArrow(judge, "block long, owner int, said binary, repeats binary"))
    repeats = (texts.groupBy("block").cogroup(said.groupBy("block")).applyInArrow(
        describe, "block long, owner int, ids binary, counts binary, lengths binary, bytes binary")
        .groupBy("owner").applyInArrow(compare, "block long, owner int, said binary, repeats binary"))
    return texts.groupBy("block").cogroup(said.union(repeats).groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions start .. start + count - 1, range after range."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)
