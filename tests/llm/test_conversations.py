"""Conversation repair against a search over all edits. All turns are made up for these tests."""

import random
from functools import cache

import pytest

from marquee.llm import conversations
from marquee.llm.conversations import Repair, repair_conversations, summarise_repairs

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns):
    """(cost, audit) by trying every edit, from the last turn backwards."""
    @cache
    def best(at, last, inserts):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []
        if inserts < 2:
            for role in AFTER[last].keys() - {"s"}:
                cost, audit = best(at, role, inserts + 1)
                options.append((cost + 3, "I" + audit))
        if at < len(turns):
            role, fault = turns[at]
            cost, audit = best(at + 1, last, 0)
            options.append((cost + 4, "D" + audit))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if role in AFTER[last]:
                    cost, audit = best(at + 1, role, 0)
                    options.append((cost + extra, "K" + audit))
                for new in AFTER[last].keys() - {"s"}:
                    cost, audit = best(at + 1, new, 0)
                    options.append((cost + 3 + extra, "R" + audit))
        return min(options, default=(10 ** 9, ""))
    return best(0, "", 0)


@pytest.mark.parametrize("settle_after, prime", [(1_000, (1 << 61) - 1), (3, (1 << 61) - 1), (1_000, 2)])
def test_edits_are_the_cheapest_and_spell_first(monkeypatch, settle_after, prime):
    # A prime of 2 makes nearly all hashes collide.
    monkeypatch.setattr(conversations, "SETTLE_AFTER", settle_after)
    monkeypatch.setattr(conversations, "_PRIME", prime)
    rng = random.Random(5)
    for _ in range(600):
        turns = [(rng.choice("suaaux"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(12))]
        repair, edits = Repair(), []
        for at, (role, fault) in enumerate(turns):
            edits.extend(repair.read(at, role, "", fault))
        edits.extend(repair.finish())
        assert (sum(e[-1] for e in edits), "".join(e[0][0].upper() for e in edits)) == cheapest(tuple(turns)), turns
        kept = "".join(e[3][0] for e in edits if e[3])
        assert kept in ("", "s" * kept.startswith("s") + "ua" * (len(kept) // 2))


def test_faults_edits_and_summary(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 1, "user", "Hi.", "x"),
        (1, 2, "assistant", "Hello", "x"), (1, 5, "user", " \t", "x"),
        (2, None, None, None, "x"), (2, None, "user", "Why?", None),
        (None, 3, "assistant", "Yes.\n", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    edits = repair_conversations(turns)
    found = [tuple(r) for r in edits.where("conversation = 1").select("edit", "turn", "role", "text", "fault", "cost").collect()]
    assert found == [
        ("keep", 0, "system", "Be kind.", None, 0), ("keep", 1, "user", "Hi.", None, 0), ("delete", 1, None, "Hi.", "duplicate", 4),
        ("keep", 2, "assistant", "Hello", "truncated", 3), ("delete", 5, None, " \t", "blank", 4)]
    summary = {r.conversation: r for r in summarise_repairs(edits).collect()}
    first = summary[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == \
        (2, 1, 1, 1, 1, 11, "KKDKD")
    assert (summary[2].gaps, summary[2].audit, summary[2].cost) == (0, "DKI", 7)
    assert (summary[None].audit, summary[None].cost) == ("IK", 3)
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0


def test_a_long_conversation_streams(spark):
    turns = spark.range(50_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                           "concat('Turn ', id, '.') text")
    row = summarise_repairs(repair_conversations(turns)).first()
    assert (row.cost, row.audit) == (0, "K" * 50_000)
