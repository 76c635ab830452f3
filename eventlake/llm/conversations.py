"""Repair the structure of conversations with the fewest changes, so that they can serve as training examples.

A sound conversation is empty, or has an optional system message and then user
and assistant messages in turn, an assistant's last.  Rows may be kept, given
another role or deleted, and empty messages may be inserted, each at a cost.

Method: Hirschberg's divide and conquer over a four-state automaton.  Cost vectors
run forward from a conversation's start and backward from its end and meet in the
middle; the best crossing there splits the problem in two, so space stays linear.
Of equally cheap repairs, the one whose edits come first in alphabetical order
wins; forward vectors rank the states by that order.  A very long conversation is
cut into segments that many tasks repair: to find the crossings between them,
whole segments take the place of rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.positions import with_positions
from eventlake.runtime import cut_lineage

# Rows of one conversation that a task repairs at a time.
SEGMENT_ROWS = 20_000
# Repaired rows that leave a task at a time.
BATCH_ROWS = 2_000

ORDER = ["turn", "role", "text"]
MADE = ["key", "place", "turn", "role", "text", "edit", "fault", "old_role"]

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, give another role, delete, insert
TRUNCATED_COST = 3  # for every truncated row that stays
# States of a conversation: what its last message is.
START, SYSTEM, USER, ASSISTANT, END = range(5)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# What a row, or a segment, can do: for each state before it, the states after it with their costs and
# something to order them by.
Step = dict[int, list[tuple[int, int, str | int]]]


def _inserted(state: int, count: int) -> list[int]:
    """The states that inserted user and assistant messages lead through."""
    states = [state]
    for _ in range(count):
        states.append(ASSISTANT if states[-1] == USER else USER)
    return states


@functools.cache
def _row_step(role: str, fault: str | None) -> Step:
    """The edits of a row with this role initial, after up to two insertions; ordered by their letters."""
    step: Step = {}
    for before in NEXT:
        best: dict[int, tuple[int, str]] = {}
        for count in range(3):
            state = _inserted(before, count)[-1]
            moves = [(state, "D")]
            if fault not in ("blank", "duplicate"):
                moves += [(after, "R") for initial, after in NEXT[state].items() if initial != "s"]
                moves += [(NEXT[state][role], "K")] if role in NEXT[state] else []
            for after, edit in moves:
                cost = COSTS["I"] * count + COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
                best[after] = min(best.get(after, (cost, "Z")), (cost, "I" * count + edit))
        step[before] = [(after, *found) for after, found in best.items()]
    return step


# After the last row, messages may still be inserted.
END_STEP: Step = {START: [(END, 0, "")], SYSTEM: [(END, 6, "II")], USER: [(END, 3, "I")], ASSISTANT: [(END, 0, "")]}


def _forward(steps: list[Step], enter: int) -> dict[int, tuple[int, int]]:
    """Of every state reached: the least cost, and its rank by the alphabetical order of the edits that lead there."""
    reached = {enter: (0, 0)}
    for step in steps:
        found: dict[int, tuple] = {}
        for before, (cost, rank) in reached.items():
            for after, more, order in step[before]:
                way = (cost + more, rank, order)
                if after not in found or way < found[after]:
                    found[after] = way
        reached = {state: (found[state][0], rank) for rank, state in enumerate(sorted(found, key=lambda state: found[state][1:]))}
    return reached


def _backward(steps: list[Step], leave: int) -> dict[int, int]:
    """The least cost from every state to the last one."""
    left = {leave: 0}
    for step in reversed(steps):
        left = {before: min(costs) for before, moves in step.items() if (costs := [more + left[after] for after, more, _ in moves if after in left])}
    return left


def crossings(steps: list[Step], enter: int, leave: int) -> list[int]:
    """The state after every step of the best way from one state to another."""
    if len(steps) < 2:
        return [leave] * len(steps)
    middle = len(steps) // 2
    reached, left = _forward(steps[:middle], enter), _backward(steps[middle:], leave)
    state = min(reached.keys() & left.keys(), key=lambda state: (reached[state][0] + left[state], reached[state][1]))
    return crossings(steps[:middle], enter, state) + crossings(steps[middle:], state, leave)


def _faults(roles: Sequence[str], texts: Sequence[str], seen: Sequence[bool]) -> Iterator[str | None]:
    """The first fault of every row; ``seen``: its role and text occur in an earlier segment."""
    earlier = set()
    for role, text, before in zip(roles, texts, seen, strict=True):
        words = text.rstrip(" \t\n\v\f\r")
        yield "blank" if not words else "duplicate" if before or (role, text) in earlier else None if words[-1] in ".!?" else "truncated"
        earlier.add((role, text))


def _steps(roles: Sequence[str], texts: Sequence[str], seen: Sequence[bool]) -> tuple[list[Step], list[str | None]]:
    """The steps of a segment's rows, and their faults."""
    faults = list(_faults(roles, texts, seen))
    return [_row_step(role[:1], fault) for role, fault in zip(roles, faults, strict=True)], faults


def _segment_step(rows: pa.Table) -> pa.Table:
    """A whole segment as one step."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[(name, "ascending") for name in ORDER], null_placement="at_start"))
    steps, _ = _steps(*(rows[name].to_pylist() for name in ("role", "text", "seen")))
    moves = [[before, after, cost, rank] for before in NEXT for after, (cost, rank) in _forward(steps, before).items()]
    return pa.table({"conv": rows["conv"][:1], "segment": rows["segment"][:1], "moves": [moves]})


def _segment_states(segments: pa.Table) -> pa.Table:
    """The states in which each segment of a conversation begins and ends."""
    segments = segments.sort_by("segment")
    steps: list[Step] = []
    for moves in segments["moves"].to_pylist():
        step: Step = {state: [] for state in NEXT}
        for before, *move in moves:
            step[before].append(tuple(move))
        steps.append(step)
    states = crossings([*steps, END_STEP], START, END)
    enter, leave = [START, *states[:-2]], [*states[:-2], END]
    return pa.table({"conv": segments["conv"], "segment": segments["segment"], "enter": pa.array(enter, pa.int32()), "leave": pa.array(leave, pa.int32())})


def _repair(rows: list[tuple]) -> Iterator[tuple]:
    """All rows of a segment, and the inserted ones, with their edits."""
    convs, segments, turns, roles, texts, seen, enter, leave = zip(*rows, strict=True)
    steps, faults = _steps(roles, texts, seen)
    if leave[0] == END:
        steps.append(END_STEP)
    state, place = enter[0], segments[0] << 32
    for i, after in enumerate(crossings(steps, state, leave[0])):
        edits = next(order for reached, _, order in steps[i][state] if reached == after)
        for inserted in _inserted(state, edits.count("I"))[1:]:
            yield convs[0], place, None, ROLES[inserted], "", "I", None, None
            place += 1
        if i < len(rows):
            yield convs[0], place, turns[i], ROLES[after] if edits[-1] == "R" else roles[i], texts[i], edits[-1], faults[i], roles[i]
            place += 1
        state = after


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair segments whose rows follow each other in order, one at a time."""
    first = next(batches, None)
    if first is None:
        return
    kinds = [first.schema.field("key").type, pa.int64(), first.schema.field("turn").type, *[pa.string()] * 5]
    rows = itertools.chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in itertools.chain([first], batches))
    repaired = (row for _, segment in itertools.groupby(rows, lambda row: row[:2]) for row in _repair(list(segment)))
    while made := list(itertools.islice(repaired, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made, strict=True), kinds, strict=True)], MADE)


def _cut(rows: DataFrame, long: DataFrame, segment_rows: int) -> DataFrame:
    """The rows of very long conversations with their segment, its first and last state, and whether an earlier segment has the same message."""
    spark = rows.sparkSession
    placed = with_positions(rows.join(long, "conv", "left_semi"), "conv", *ORDER)
    firsts = placed.groupBy("conv").agg(F.min("position").alias("first"))
    placed = placed.join(firsts, "conv").withColumn("segment", F.floor((F.col("position") - F.col("first")) / segment_rows)).drop("position", "first")
    message = ["conv", "role", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("digest")]
    earliest = placed.select("segment", *message).groupBy("conv", "role", "hash", "digest").agg(F.min("segment").alias("earliest"), F.max("segment").alias("latest"))
    again = earliest.where("latest > earliest").drop("latest")
    placed = placed.select("*", *message[2:]).join(again, ["conv", "role", "hash", "digest"], "left")
    placed = placed.withColumn("seen", F.coalesce(F.col("segment") > F.col("earliest"), F.lit(False))).drop("hash", "digest", "earliest")
    placed = cut_lineage(spark, placed, "conversation-segments")
    conv = placed.schema["conv"].dataType.simpleString()
    moves = placed.groupBy("conv", "segment").applyInArrow(_segment_step, f"conv {conv}, segment long, moves array<array<long>>")
    states = moves.groupBy("conv").applyInArrow(_segment_states, f"conv {conv}, segment long, enter int, leave int")
    return placed.join(states, ["conv", "segment"])


def repair_conversations(messages: DataFrame, key: str = "conv_id", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Every message with its ``edit`` (K, R, D or I: kept, given another role, deleted, inserted), in order of ``place``.

    ``messages`` has a key, ``turn``, ``role`` and ``text``; a null role or text
    counts as one space, null turns come first, and rows of one turn are ordered by
    role and text.  ``fault`` names what is wrong with a row: ``blank`` (no text),
    ``duplicate`` (an earlier row has its role and text) or ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end); blank and duplicate rows are always deleted.
    ``role`` is the repaired one, ``old_role`` the former.
    """
    rows = messages.select(F.struct(F.col(key).alias("key")).alias("conv"), "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    long = rows.groupBy("conv").count().where(F.col("count") > segment_rows).select("conv")
    long = cut_lineage(messages.sparkSession, long, "long-conversations")  # one per ``segment_rows`` rows at most
    whole = {"segment": F.lit(0).cast("long"), "seen": F.lit(False), "enter": F.lit(START), "leave": F.lit(END)}
    if long.isEmpty():
        parts = rows.withColumns(whole)
    else:
        parts = rows.join(long, "conv", "left_anti").withColumns(whole).unionByName(_cut(rows, long, segment_rows))
    parts = parts.select("conv.key", "segment", *ORDER, "seen", "enter", "leave")
    parts = parts.repartition("key", "segment").sortWithinPartitions("key", "segment", *ORDER)
    kinds = [parts.schema["key"].dataType.simpleString(), "long", parts.schema["turn"].dataType.simpleString(), *["string"] * 5]
    made = parts.mapInArrow(_repair_all, ", ".join(map(" ".join, zip(MADE, kinds, strict=True))))
    return made.withColumnRenamed("key", key)


def summarise_repairs(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cost and the edits of its repair, and a digest of what it is now.

    ``gaps`` counts turns missing between the first and the last, ``illegal`` the
    neighbours whose roles can't follow each other.  A digest needs a conversation's
    messages in order, so one task reads them, but it never holds more than a batch.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = counts = None

        def finished() -> pa.RecordBatch:
            columns = [pa.array([current], kind), *[pa.array([counts[name]], pa.int64()) for name in names], pa.array(["".join(audit)]), pa.array([digest.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, [key, *names, "audit", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field(key).type
            for conv, turn, role, text, edit, fault, old_role in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if counts is None or conv != current:
                    if counts is not None:
                        yield finished()
                    current, counts, audit, digest = conv, dict.fromkeys(names, 0), [], sha256()
                    last_turn = last_role = None
                    separator = ""
                audit.append(edit)
                counts["cost"] += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
                if edit != "I":
                    if fault:
                        counts[fault] += 1
                    if turn is not None:
                        counts["gaps"] += max(turn - last_turn - 1, 0) if last_turn is not None else 0
                        last_turn = turn
                    counts["illegal"] += last_role is not None and last_role + old_role[:1] not in ("su", "ua", "au")
                    last_role = old_role[:1]
                if edit != "D":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
        if counts is not None:
            yield finished()

    ordered = repaired.repartition(key).sortWithinPartitions(key, "place").select(key, "turn", "role", "text", "edit", "fault", "old_role")
    kind = repaired.schema[key].dataType.simpleString()
    return ordered.mapInArrow(summarise, f"{key} {kind}, {', '.join(f'{name} long' for name in names)}, audit string, repaired_sha256 string")
