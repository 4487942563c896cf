"""Repaired conversations against a search of all edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from quarry.llm.conversation_repair import edited_turns, repair_reports

SCHEMA = "conv_id long, turn int, role string, text string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        again = (role, text) in seen
        seen.add((role, text))
        found.append("blank" if blank else "duplicate" if again else "truncated" if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else None)
    return found


def cheapest(turns):
    """The least ``(cost, audit, repaired lines)`` of all edits, by trying each of them at every turn."""
    found = faults(turns)

    @cache
    def best(i: int, last: str, inserted: int):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            new = "a" if last == "u" else "u"
            cost, audit, lines = best(i, new, inserted + 1)
            ways.append((cost + 3, "I" + audit, (NAMES[new] + ":", *lines)))
        if i < len(turns):
            (role, text), fault = turns[i], found[i]
            cost, audit, lines = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                broken = 3 if fault else 0
                if (last, role[:1]) in AFTER:
                    cost, audit, lines = best(i + 1, role[:1], 0)
                    ways.append((cost + broken, "K" + audit, (f"{role}:{text}", *lines)))
                new = "a" if last == "u" else "u"
                cost, audit, lines = best(i + 1, new, 0)
                ways.append((cost + broken + 3, "R" + audit, (f"{NAMES[new]}:{text}", *lines)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def check(spark, chats, chunk_bits):
    rows = [(i, turn, *content) for i, chat in enumerate(chats) for turn, content in enumerate(chat)]
    random.shuffle(rows)
    reports = repair_reports(edited_turns(spark.createDataFrame(rows, SCHEMA), chunk_bits)).collect()
    assert len(reports) == len(chats)
    for r in reports:
        cost, audit, lines = cheapest(chats[r.conv_id])
        assert (r.cost, r.audit) == (cost, audit), chats[r.conv_id]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        found = faults(chats[r.conv_id])
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))


def test_edits_are_the_cheapest_of_all(spark):
    random.seed(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool"]
    chats = [
        [(random.choice(roles), random.choice(["", " \n", "Yes.", "No!", "Why? ", "cut", f"{i}.{j}.", f"{i} {j}."])) for j in range(random.randint(1, 9))]
        for i in range(250)
    ]
    check(spark, chats, 16)


def test_long_conversations_are_repaired_in_chunks(spark):
    random.seed(8)
    fair = [[("user" if j % 2 == 0 else "assistant", f"{j}.") for j in range(n)] for n in (60, 61)]
    # Turns that can only be deleted carry costs unchanged through several chunks.
    stuck = [[("user", "Hi."), *[("tool", f"cut {j}") for j in range(40)], ("assistant", "Yes.")]]
    mixed = [[(random.choice(["user", "assistant", "system"]), f"{j}{random.choice('.. ')}") for j in range(80)] for _ in range(4)]
    check(spark, fair + stuck + mixed, 2)


def test_nulls_gaps_and_empty_tables(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, None, None), (1, 7, "assistant", "Yes."), (1, 7, "assistant", "Yes."), (2, None, None, "x.")]
    reports = {r.conv_id: r for r in repair_reports(edited_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (reports[1].gaps, reports[1].blank, reports[1].duplicate, reports[1].illegal, reports[1].audit) == (3, 1, 1, 3, "KDKD")
    assert (reports[2].gaps, reports[2].cost, reports[2].audit) == (0, 4, "D")
    assert repair_reports(edited_turns(spark.createDataFrame([], SCHEMA))).count() == 0
