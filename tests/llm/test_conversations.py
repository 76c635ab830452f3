"""Repaired conversations against plain searches; all chat turns are made up for these tests."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest

from eventlake.llm.conversations import repair_conversations, summarise_repairs

TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. ", "One.", "Two.", "Three.", None]
MESSAGES = "conv_id long, turn long, role string, text string, edit int, segment string"


def ordered(rows: list[tuple]) -> list[tuple]:
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2].encode()))


def faults(rows: list[tuple]) -> list[str | None]:
    found = []
    for i, (_, role, text) in enumerate(rows):
        words = re.sub(r"[ \t-\r]+\Z", "", text)
        again = any(row[1:] == (role, text) for row in rows[:i])
        found.append("blank" if not words else "duplicate" if again else None if words[-1] in ".!?" else "truncated")
    return found


def edits_of(role: str, text: str, fault: str | None) -> list[tuple]:
    """Everything that can be done with a row: cost, letter and the message left."""
    if fault in ("blank", "duplicate"):
        return [(4, "D", None)]
    more = 3 * (fault == "truncated")
    return [(4, "D", None), (more, "K", (role, text)), *[(3 + more, "R", (other, text)) for other in ("user", "assistant")]]


def try_everything(rows: list[tuple]) -> tuple:
    """The cheapest edits, by trying all."""
    inserts = [(3 * n, "I" * n, tuple((role, "") for role in roles)) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [inserts]
    for (_, role, text), fault in zip(rows, faults(rows), strict=True):
        choices += [[(cost, letter, (left,) if left else ()) for cost, letter, left in edits_of(role, text, fault)], inserts]
    best = None
    for way in itertools.product(*choices):
        cost, audit = sum(part[0] for part in way), "".join(part[1] for part in way)
        if best is None or (cost, audit) < best[:2]:
            left = [message for part in way for message in part[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
                best = cost, audit, left
    return best


def go_through(rows: list[tuple]) -> tuple:
    """The cheapest edits of a longer conversation, keeping the best whole way to each state, from row to row."""

    def moved(state: str, role: str) -> str | None:
        return role if state + role in ("0s", "0u", "su", "ua", "au") else None

    def with_inserts(ways: dict) -> dict:
        for _ in range(2):
            for state, (cost, audit, left) in list(ways.items()):
                role = "assistant" if state == "u" else "user"
                way = cost + 3, audit + "I", [*left, (role, "")]
                ways[role[0]] = min(ways.get(role[0], way), way)
        return ways

    ways = {"0": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults(rows), strict=True):
        found: dict = {}
        for state, (cost, audit, left) in with_inserts(ways).items():
            for more, letter, message in edits_of(role, text, fault):
                if after := state if message is None else moved(state, message[0][:1]):
                    way = cost + more, audit + letter, [*left, message] if message else left
                    found[after] = min(found.get(after, way), way)
        ways = found
    return min(way for state, way in with_inserts(ways).items() if state in "0a")


def invented(seed: int, size: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(draw.choice([None, *range(size)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(TEXTS) if draw.random() < 0.4 else f"{draw.random()}.") for _ in range(size)]


@pytest.mark.parametrize("segment_rows", [20_000, 3])
def test_repairs_are_the_cheapest(spark, segment_rows):
    conversations = {None: invented(1, 3)} | {i: invented(i, 1 + i % 3) for i in range(30)} | {i: invented(i, i) for i in range(30, 60)}
    rows = [(conv, *row, 1, "x") for conv, messages in conversations.items() for row in messages]
    found = summarise_repairs(repair_conversations(spark.createDataFrame(rows, MESSAGES).repartition(4), segment_rows=segment_rows)).collect()
    assert len(found) == len(conversations)
    for row in found:
        messages = ordered(conversations[row.conv_id])
        cost, audit, left = go_through(messages)
        if len(messages) < 3:
            assert try_everything(messages) == (cost, audit, left)
        assert (row.cost, row.audit) == (cost, audit), messages
        assert row.repaired_sha256 == sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults(messages).count(fault) for fault in ("blank", "duplicate", "truncated")]
        turns = {turn for turn, _, _ in messages if turn is not None}
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        initials = [role[:1] for _, role, _ in messages]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_no_messages(spark):
    none = repair_conversations(spark.createDataFrame([], MESSAGES))
    assert none.count() == summarise_repairs(none).count() == 0
