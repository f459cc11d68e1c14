"""Turn repair against a shortest-path search over whole conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from epitrace.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, fault int"  # one name clashes
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def _fault(seen: set, role: str, text: str) -> str | None:
    said = text.rstrip(turn_repair.BLANKS)
    known = (role, text) in seen
    seen.add((role, text))
    return "blank" if not said else "duplicate" if known else None if said[-1] in ".!?" else "truncated"


def _searched(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, letters and digest of the cheapest edits, trying all in order of cost and letters."""
    rows = sorted((t is not None, t or 0, r or " ", x or (" " if x is None else "")) for t, r, x in rows)
    seen: set = set()
    faults = [_fault(seen, r[2], r[3]) for r in rows]
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, kept = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            text = "\n".join(kept)
            return cost, letters, hashlib.sha256(text.encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        new = FOLLOWING[last][-1]
        heapq.heappush(heap, (cost + 5, letters + "I", at, new, (*kept, f"{FULL[new]}:")))
        if at == len(rows):
            continue
        heapq.heappush(heap, (cost + 2, letters + "D", at + 1, last, kept))
        if faults[at] in ("blank", "duplicate"):
            continue
        cost += 5 * (faults[at] == "truncated")
        role, text = rows[at][2:]
        if role[0] in FOLLOWING[last]:
            heapq.heappush(heap, (cost, letters + "K", at + 1, role[0], (*kept, f"{role}:{text}")))
        heapq.heappush(heap, (cost + 1, letters + "R", at + 1, new, (*kept, f"{FULL[new]}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    made = {}
    for conv_id in range(40):
        roles = rng.choices(["user", "assistant", "system", "tool", None], [8, 8, 2, 1, 1], k=rng.randint(1, 12))
        made[conv_id] = [(rng.choice([i, i, i, i - 1, None]), r, rng.choice(["Yes.", f"No {i}!", f"Cut {i}", "", None, f"So {i}? \n"])) for i, r in enumerate(roles)]
    made[99] = [(i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice(['.', '.', ''])}") for i in range(300)]
    made[100] = [(1, "user", "Again.")] * 60
    return made


@pytest.mark.parametrize("chunk_bits", [12, 2])
def test_edits_are_the_cheapest(spark, conversations, chunk_bits):
    rows = [(c, *turn, 7) for c, turns in conversations.items() for turn in turns]
    edits = turn_repair.plan_edits(spark.createDataFrame(rows, SCHEMA), chunk_bits=chunk_bits)
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in turn_repair.report(edits).collect()}
    assert got == {c: _searched(turns) for c, turns in conversations.items()}


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello.", 0), (1, 3, "user", "Anyone?", 0), (1, 4, "assistant", "Here.", 0), (2, 0, "user", "", 0)]
    edits = turn_repair.plan_edits(spark.createDataFrame(rows, SCHEMA))
    got = sorted(tuple(r) for r in turn_repair.repaired_turns(edits).collect())
    assert got == [(1, 0, "system", "Be kind."), (1, 1, "user", "Anyone?"), (1, 2, "assistant", "Here.")]
    counts = {r.conv_id: (r.gaps, r.blank, r.illegal, r.audit) for r in turn_repair.report(edits).collect()}
    assert counts == {1: (1, 0, 1, "KDKK"), 2: (0, 1, 0, "D")}


def test_empty_table(spark):
    edits = turn_repair.plan_edits(spark.createDataFrame([], SCHEMA))
    assert turn_repair.report(edits).count() == 0 and turn_repair.repaired_turns(edits).count() == 0
