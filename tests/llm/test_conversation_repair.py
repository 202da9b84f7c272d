import hashlib
import heapq
import random

import pytest

from capsight.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost long, code string"


def cheapest(turns):
    """All edit scripts by cost, then alphabetically, until one is sound: (cost, audit, roles)."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns):
            if roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s":
                return cost, edits, roles
        else:
            turn = turns[at]
            extra = 5 if turn.isupper() else 0
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if turn != "x":
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + turn.lower().replace("e", "")))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, roles + role))
        if not roles.endswith("us") and len(roles) < len(turns) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
    raise AssertionError


def test_edits_are_the_cheapest_and_alphabetically_least():
    draw = random.Random(1)
    for _ in range(150):
        turns = "".join(draw.choice("suauauSUAox") for _ in range(draw.randint(1, 5)))
        edits, cost, state = cr.trace(turns, cr.END, cr.START)
        missing = cr.END[state] // cr.INSERT
        assert (cost + 5 * missing, edits + "I" * missing) == cheapest(turns)[:2], turns


def test_a_corrected_chunk_equals_one_that_ran_from_the_right_costs():
    draw = random.Random(2)
    for _ in range(200):
        turns = "".join(draw.choice("suauauUAox") for _ in range(draw.randint(1, 30)))
        right = cr.costs_before("".join(draw.choice("uaUA") for _ in range(3)), cr.END)
        guessed = cr.costs_before(turns, cr.END)
        assert cr.corrected(turns, guessed, cr.END, right) == cr.costs_before(turns, right)


@pytest.fixture
def conversations(spark):
    """Made-up conversations with faults: (conversation, turn, role, text)."""
    draw, rows = random.Random(3), []
    for conv in range(12):
        for turn in range(draw.randint(1, 40)):
            role = draw.choice(["user", "assistant"]) if draw.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = draw.choice(["", "  ", "Cut off", "Again.", f"Turn {turn}.", f"Turn {turn}!", f"Is it {turn}? "])
            rows.append((conv, turn, role, text))
    rows += [(50, None, None, None), (50, None, "user", "Hello."), (50, 3, "", "Odd."), (51, 0, "user", "Twice."),
             (51, 0, "user", "Twice."), (51, 4, "assistant", "Yes."), (None, 1, "user", "Lost."),
             (52, 0, "user", "Long " * 50_000 + ".")]
    return spark.createDataFrame([(*r, 7, "z") for r in rows], SCHEMA)


def test_small_chunks_give_the_same_result(conversations, monkeypatch):
    whole = {r.conv_id: r for r in cr.audit(conversations).collect()}
    monkeypatch.setattr(cr, "CHUNK", 3)
    assert {r.conv_id: r for r in cr.audit(conversations).collect()} == whole
    assert len(whole) == 15
    assert (whole[51].audit, whole[51].duplicate, whole[51].gaps, whole[51].illegal) == ("KDK", 1, 3, 1)
    assert (whole[50].blank, whole[50].gaps, whole[52].audit) == (1, 0, "D")
    repaired = {}
    for r in cr.repair(conversations).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, row in whole.items():
        text = "\n".join(repaired.get(conv, []))
        assert hashlib.sha256(text.encode()).hexdigest() == row.repaired_sha256


def test_no_conversations(spark):
    assert cr.audit(spark.createDataFrame([], SCHEMA)).count() == 0
