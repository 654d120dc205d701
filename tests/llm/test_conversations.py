"""Repairs against a search through all changes in order of their price. All
turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from copperline.llm import conversations as cv

TURNS = "conv_id bigint, turn bigint, role string, text string"


def cheapest(turns):
    """Price and initials, by taking the cheapest and then least text first."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        before = roles[-1:]
        if at == len(turns) and before in ("", "a"):
            return cost, audit
        if (at, before) in done:
            continue
        done.add((at, before))
        due = "a" if before == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, due))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, before))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, due))
                if role == due or role == "s" and not before:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role))


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for size in [*range(10)] * 300 + [70, 500]:
        turns = [(rng.choice("uuaast"), rng.choice(["", "", "", *cv.FAULTS])) for _ in range(size)]
        assert cv.cheapest_repair(turns) == cheapest(turns)


def test_long_conversations_take_time_in_proportion():
    turns = [("u", "" if i % 7 else "truncated") for i in range(20_000)]
    cost, audit = cv.cheapest_repair(turns)
    assert cost >= 3 * 10_000 and len(audit) >= 20_000


def test_audits_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."),                                      # good
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hi."), (2, 4, "user", "And?"), (2, 5, "assistant", "Well.")
        , (3, 0, "user", " \x0b\n"), (3, None, "user", None),                                    # blank
        (4, 7, "user", "Same."), (4, 7, "user", "Same."), (4, 8, "assistant", "Cut of"),
        (5, 0, None, "Who?"), (5, 1, "tool", "Me.\n"), (None, 0, "user", "No id!"),
    ]
    turns = spark.createDataFrame([(*r, "own") for r in rows], TURNS + ", cost string")
    found = {r.conv_id: r for r in cv.audit_conversations(turns).collect()}
    figures = lambda i: tuple(found[i])[1:8]
    assert figures(1) == (0, 0, 0, 0, 0, 0, "KK")
    assert figures(2) == (2, 0, 0, 0, 1, 3, "KKIKK")
    assert figures(3) == (0, 2, 0, 0, 1, 8, "DD")
    assert figures(4) == (0, 0, 1, 1, 1, 7, "KDK")
    assert figures(5) == (0, 0, 0, 0, 1, 6, "RR")
    assert figures(None) == (0, 0, 0, 0, 0, 3, "KI")
    repaired = {}
    for r in cv.repair_conversations(turns).orderBy("turn").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[2] == ["system:Be kind.", "user:Hi.", "assistant:", "user:And?", "assistant:Well."]
    assert repaired[5] == ["user:Who?", "assistant:Me.\n"] and 3 not in repaired
    for conv_id, row in found.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(conv_id, [])).encode()).hexdigest()
    assert cv.audit_conversations(turns.limit(0)).collect() == []
