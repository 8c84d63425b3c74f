"""Repair conversations at the least cost, with an audit of every edit.

A well-formed conversation is empty, or an optional system turn followed by
pairs of user and assistant turns. A dynamic program reads the turns in order
and keeps, for each place in that form, the cheapest list of edits that leads
there. The lists share their beginnings: each is a linked node that knows its
ancestors 1, 2, 4, ... edits back and a rolling hash of all letters up to it.
Of two lists of equal cost the one that spells first in ASCII order wins. Their
longest common prefix is found by jumping over ancestors with unequal hashes,
and then checked letter by letter.

Turns stream through sorted partitions. Edits that all remaining lists agree on
are settled and written at once, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Places in a well-formed conversation, by the turn last seen. It may end at
# START and ANSWERED.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
# From any place, three inserts or deletions lead to any later one, so a list
# that costs more than this above the cheapest can't win.
SLACK = 10
# Turns read before agreed edits are settled.
SETTLE_AFTER = 1_000
_BASE, _PRIME = 1_000_003, (1 << 61) - 1

EDIT_SCHEMA = pa.schema([("conversation", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                         ("sent_role", pa.string()), ("role", pa.string()), ("text", pa.string()),
                         ("fault", pa.string()), ("cost", pa.int64())])
SUMMARY_SCHEMA = pa.schema([(name, pa.int64()) for name in (
    "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())])


class Edits:
    """A list of edit letters: the list before it and one letter more."""

    __slots__ = ("letter", "length", "hash", "ancestors")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.length, self.hash, self.ancestors = letter, 0, 0, []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
            self.ancestors.append(before)
            while len(self.ancestors[-1].ancestors) >= len(self.ancestors):
                self.ancestors.append(self.ancestors[-1].ancestors[len(self.ancestors) - 1])

    def first(self, length: int) -> Edits:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        node, found = self, []
        while node.length:
            found.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(found))

    def same(self, other: Edits) -> bool:
        """Compare letter by letter, back to where both lists are one."""
        a, b = self, other
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.ancestors[0], b.ancestors[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        shared = min(self.length, other.length)
        a, b = self.first(shared), other.first(shared)
        if a.hash == b.hash:
            return self.length < other.length if a.same(b) else self.letters() < other.letters()
        for jump in reversed(range(len(a.ancestors))):
            if jump < len(a.ancestors) and a.ancestors[jump].hash != b.ancestors[jump].hash:
                a, b = a.ancestors[jump], b.ancestors[jump]
        if a.ancestors[0].same(b.ancestors[0]):
            return a.letter < b.letter
        return self.letters() < other.letters()


class Repair:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self):
        self.lists = {START: (0, Edits())}
        self.waiting: list[tuple] = []
        self.place = START

    def _offer(self, lists: dict, place: int, cost: int, before: Edits, letter: str) -> None:
        held = lists.get(place)
        if held is None or cost < held[0]:
            lists[place] = cost, Edits(before, letter)
        elif cost == held[0]:
            offered = Edits(before, letter)
            if offered < held[1]:
                lists[place] = cost, offered

    def _insert(self) -> None:
        for place, after in ((START, ASKED), (SYSTEM, ASKED), (ANSWERED, ASKED), (ASKED, ANSWERED)):
            if place in self.lists:
                cost, edits = self.lists[place]
                self._offer(self.lists, after, cost + INSERT, edits, "I")

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.waiting.append((turn, role, text, fault))
        self._insert()
        lists: dict = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for place, (cost, edits) in self.lists.items():
            self._offer(lists, place, cost + DELETE, edits, "D")
            if fault in ("blank", "duplicate"):
                continue
            if (place, role[:1]) in NEXT:
                self._offer(lists, NEXT[place, role[:1]], cost + extra, edits, "K")
            self._offer(lists, ANSWERED if place == ASKED else ASKED, cost + REROLE + extra, edits, "R")
        limit = min(cost for cost, _ in lists.values()) + SLACK
        self.lists = {place: held for place, held in lists.items() if held[0] <= limit}
        if len(self.waiting) >= SETTLE_AFTER:
            spelled = {place: (cost, edits.letters()) for place, (cost, edits) in self.lists.items()}
            agreed = os.path.commonprefix([letters for _, letters in spelled.values()])
            yield from self._apply(agreed)
            root = Edits()
            for place, (cost, letters) in spelled.items():
                edits = root
                for letter in letters[len(agreed):]:
                    edits = Edits(edits, letter)
                self.lists[place] = cost, edits

    def finish(self) -> Iterator[tuple]:
        self._insert()
        best = min(self.lists[place] for place in (START, ANSWERED) if place in self.lists)
        yield from self._apply(best[1].letters())

    def _apply(self, letters: str) -> Iterator[tuple]:
        """(edit, turn, sent_role, role, text, fault, cost) of each letter."""
        used = 0
        for letter in letters:
            turn = sent = fault = None
            text, cost = "", INSERT
            if letter != "I":
                turn, sent, text, fault = self.waiting[used]
                used += 1
                cost = {"K": 0, "R": REROLE, "D": DELETE}[letter]
                if letter != "D" and fault == "truncated":
                    cost += TRUNCATED
            role = sent if letter == "K" else None
            if letter in "RI":
                role = "assistant" if self.place == ASKED else "user"
            if letter != "D":
                self.place = NEXT[self.place, role[:1]]
            yield EDITS[letter], turn, sent, role, text, fault, cost
        del self.waiting[:used]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, found = None, None, []

    def write() -> pa.RecordBatch:
        rows = [pa.array(column, field.type) for column, field in zip(zip(*found), EDIT_SCHEMA)]
        found.clear()
        return pa.record_batch(rows, EDIT_SCHEMA)

    for batch in batches:
        for conversation, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conversation != current:
                if repair is not None:
                    found.extend((current, *edit) for edit in repair.finish())
                current, repair = conversation, Repair()
            found.extend((current, *edit) for edit in repair.read(*row))
        if found:
            yield write()
    if repair is not None:
        found.extend((current, *edit) for edit in repair.finish())
        yield write()


def repair_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation well-formed.

    Turns are taken in order of ``turn``, nulls first; turns of one number by
    role and text. A turn has at most one fault: blank (no text but white
    space), duplicate (role and text seen earlier in the conversation) or
    truncated (the last character is not one of ``.!?``). Keeping a turn costs
    nothing, giving it the role user or assistant 3, deleting it 4, and adding
    an empty user or assistant turn 3. Blank and duplicate turns must go;
    truncated ones cost 3 more where they stay.

    Returns one row per edit: conversation, edit (keep, rerole, delete,
    insert), turn and sent_role as given, the role and text after the repair
    (a deleted turn has no role), fault and cost. The rows of a conversation
    follow each other in one partition, in order. Null roles and texts count as
    empty; rows with a null conversation form one. Repeated rows are
    duplicates. An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.repartition("conversation")
    times_seen = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", "blank").when(times_seen > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = rows.select("*", fault.alias("fault")).sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(_repaired, "conversation long, edit string, turn long, sent_role string, role string, "
                                         "text string, fault string, cost long")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = seen = None

    def summary() -> pa.RecordBatch:
        first, last, numbers = seen["turns"]
        gaps = last - first + 1 - numbers if numbers else 0
        return pa.RecordBatch.from_pylist([{
            "conversation": current, "gaps": gaps, **{fault: seen[fault] for fault in ("blank", "duplicate", "truncated")},
            "illegal": seen["illegal"], "cost": seen["cost"], "audit": "".join(seen["audit"]),
            "repaired_sha256": seen["hash"].hexdigest()}], SUMMARY_SCHEMA)

    for batch in batches:
        for conversation, edit, turn, sent_role, role, text, fault, cost in zip(*(c.to_pylist() for c in batch.columns)):
            if seen is None or conversation != current:
                if seen is not None:
                    yield summary()
                current = conversation
                seen = {"turns": (0, 0, 0), "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                        "audit": [], "hash": hashlib.sha256(), "before": None, "kept": False}
            seen["audit"].append(edit[0].upper())
            seen["cost"] += cost
            if fault:
                seen[fault] += 1
            if edit != "insert":
                if seen["before"] is not None and seen["before"] + sent_role[:1] not in ("su", "ua", "au"):
                    seen["illegal"] += 1
                seen["before"] = sent_role[:1]
                first, last, numbers = seen["turns"]
                if turn is not None and (not numbers or turn != last):
                    seen["turns"] = first if numbers else turn, turn, numbers + 1
            if edit != "delete":
                seen["hash"].update((("\n" if seen["kept"] else "") + f"{role}:{text}").encode())
                seen["kept"] = True
    if seen is not None:
        yield summary()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned.

    conversation; gaps (turn numbers missing between the first and the last);
    blank, duplicate and truncated turns; illegal (neighbouring turns whose
    roles don't follow each other); cost; audit (initials of the edits in
    order); repaired_sha256 of the repaired turns, ``role:text`` on one line
    each. ``edits`` must come as they are, since they are read in order.
    """
    return edits.mapInArrow(_summaries, "conversation long, gaps long, blank long, duplicate long, truncated long, "
                                        "illegal long, cost long, audit string, repaired_sha256 string")
