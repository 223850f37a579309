"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from dockflow.llm import conversations
from dockflow.llm.conversations import repair_conversations, report_repairs

# Made-up turns: sound, cut off, blank and odd ones.
TEXTS = ["Yes.", "No!", "why?", "cut off", "", " \n", "fine. ", None, "é"]
COLUMNS = "conv_id string, turn long, role string, text string, fault string, step int"


def made_up(n: int, seed: int, size: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(draw.randint(1, size)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(TEXTS) if draw.random() < 0.5 else f"turn {turn}."
            rows += [(f"c{conv}", draw.choice([turn, turn, None]), role, text, "clash", 7)] * draw.choice([1, 1, 1, 2])
    return rows


def expected(rows: list[tuple]) -> dict:
    """Dijkstra's search for the cheapest edits, ties by their initials, over each whole conversation."""
    held = {}
    for conv, turn, role, text, *_ in rows:
        held.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in held.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        faults, seen = [], set()
        for _, role, text in turns:
            kept = text.rstrip(" \t\n\v\f\r")
            faults.append("blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated")
            seen.add((role, text))
        queue, done = [(0, "", 0, "", ())], set()
        while True:
            cost, audit, at, roles, lines = heapq.heappop(queue)
            last = roles[-1:]
            if (at, last) in done:
                continue
            if at == len(turns) and last in ("", "a"):
                break
            done.add((at, last))
            due = "assistant" if last == "u" else "user"
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + due[0], (*lines, f"{due}:")))
            if at == len(turns):
                continue
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                if role[:1] == due[0] or (not roles and role[:1] == "s"):
                    heapq.heappush(queue, (cost + cut, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", at + 1, roles + due[0], (*lines, f"{due}:{text}")))
        numbers = [t[0] for t in turns if t[0] is not None]
        initials = [t[1][:1] for t in turns]
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    return out


def reports(spark, rows):
    return {r[0]: tuple(r[1:]) for r in report_repairs(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_cheapest_repairs_match_a_plain_search(spark):
    rows = made_up(300, 1, 9)
    assert reports(spark, rows) == expected(rows)


@pytest.mark.parametrize("turns", [1, 3])
def test_long_conversations_repair_the_same_in_blocks(spark, turns, monkeypatch):
    rows = made_up(40, 2, 60)
    want = expected(rows)
    assert reports(spark, rows) == want
    monkeypatch.setattr(conversations, "BLOCK_TURNS", turns)
    held = {}
    for conv, turn, role, text, *_ in rows:
        held.setdefault(conv, []).append((turn, role or " " * (role is None), " " if text is None else text))
    for conv, own in held.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen = set()
        marked = [(*t, t[1:] in seen or seen.add(t[1:]) is not None) for t in own]
        assert conversations.report_edits(conversations.edit_turns(iter(marked))) == want[conv]


def test_repaired_turns(spark):
    rows = [(None, 0, "system", "Be kind."), (None, 1, "user", "Hi"), (None, 2, "user", "Hi"), (None, 3, "tool", "4.")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).sort("step")
    assert [tuple(r)[1:] for r in found.collect()] == [
        (1, "keep", 0, None, "system", "system", "Be kind."), (2, "keep", 1, "truncated", "user", "user", "Hi"),
        (3, "delete", 2, "duplicate", "user", None, None), (4, "rerole", 3, None, "tool", "assistant", "4."),
    ]


def test_no_turns(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert repair_conversations(none).count() == report_repairs(none).count() == 0
