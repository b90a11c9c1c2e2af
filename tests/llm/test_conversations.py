"""Repairs against a search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tableworks.llm.conversations import Repair, audit_conversations, repair_conversations

WELL_FORMED = re.compile("(s?(ua)+)?")


def cheapest(messages: list[tuple[str, bool, bool]]) -> tuple[int, str, str]:
    """Least cost, then first letters, over all edit sequences; messages are (role initial, must go, truncated)."""
    heap = [(0, "", "", 0)]
    while True:
        cost, letters, said, i = heapq.heappop(heap)
        if i == len(messages) and WELL_FORMED.fullmatch(said):
            return cost, letters, said
        if re.search("^(?!s?(ua)*u?$)", said):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, letters + "I", said + role, i))
        if i < len(messages):
            initial, must_go, truncated = messages[i]
            heapq.heappush(heap, (cost + 3, letters + "D", said, i + 1))
            if not must_go:
                heapq.heappush(heap, (cost + truncated, letters + "K", said + initial, i + 1))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + truncated, letters + "R", said + role, i + 1))


def test_repairs_are_cheapest_and_first():
    r = random.Random(13)
    for _ in range(1500):
        messages = [(r.choice("suauax"), r.random() < 0.15, r.random() < 0.4) for _ in range(r.randint(0, 6))]
        edits = []
        repair = Repair(lambda letter, role, text: edits.append((letter, role[:1])))
        for initial, must_go, truncated in messages:
            repair.add(initial, "text", must_go, int(truncated))
        assert (repair.finish(), "".join(e[0] for e in edits), "".join(e[1] for e in edits)) == cheapest(messages), messages


def test_long_conversations_leave_memory():
    r, unresolved = random.Random(14), []
    repair = Repair(lambda letter, role, text: None)
    for _ in range(20_000):
        repair.add(r.choice("suauaua"), "text", r.random() < 0.1, int(r.random() < 0.3))
        unresolved.append(max(path.depth for _, path in repair.best.values()) - repair.final.depth)
    assert max(unresolved) < 50


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hello!"),
        (2, 5, "assistant", "No end"), (2, 5, "assistant", "No end"), (2, None, "user", "First?"), (2, 9, None, " \t"),
        (3, None, None, None), (None, 1, "user", "Alone."),
    ]
    talks = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, said int").repartition(4)
    got = {x.conv_id: x for x in audit_conversations(talks).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    facts = lambda x: (x.gaps, x.blank, x.duplicate, x.truncated, x.illegal, x.cost, x.audit)
    assert facts(got[1]) == (0, 0, 0, 0, 0, 0, "KKK") and got[1].repaired_sha256 == digest("system:Be kind.\nuser:Hello there.\nassistant:Hello!")
    assert facts(got[2]) == (3, 1, 1, 1, 2, 7, "KKDD") and got[2].repaired_sha256 == digest("user:First?\nassistant:No end")
    assert facts(got[3]) == (0, 1, 0, 0, 0, 3, "D") and got[3].repaired_sha256 == digest("")
    assert facts(got[None]) == (0, 0, 0, 0, 0, 2, "KI") and got[None].repaired_sha256 == digest("user:Alone.\nassistant:")
    repaired = sorted(tuple(x) for x in repair_conversations(talks.where("conv_id = 2")).collect())
    assert repaired == [(2, 0, "K", "user", "First?"), (2, 1, "K", "assistant", "No end")]
    assert audit_conversations(talks.limit(0)).count() == 0 and repair_conversations(talks.limit(0)).count() == 0
