"""Conversations whose turns are out of order, and the cheapest edits that repair them.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Each turn is kept, given the other role or deleted, and empty turns can be inserted. The states of such
a repair form a lattice: how many turns are done, and which role stands last. The cheapest way through it
is searched from both ends at once (Dijkstra's algorithm with one heap for each direction).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_TRUNCATED = 1  # added for a truncated turn that stays

# What stands last: nothing, a system turn, a user turn, an assistant turn. The conversation may end in 0 and 3.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEXT = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role of a turn that is inserted or given another role
_ROLES = {"u": "user", "a": "assistant"}
_FIELDS = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
_ARROW = [*[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
          ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated


def faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """Each turn with its first fault: no text, a repeat of an earlier turn, or an end without a full stop."""
    seen, out = set(), []
    for role, text in turns:
        words = text.strip(SPACE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(Turn(role, text, fault))
    return out


def _edits(turns: list[Turn], done: int, last: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits possible after ``done`` turns with role ``last`` standing last: letter, cost and where they lead."""
    follower = _AFTER[last, _NEXT[last]]
    yield INSERT, _COST[INSERT], (done, follower)
    if done < len(turns):
        turn = turns[done]
        yield DELETE, _COST[DELETE], (done + 1, last)
        if turn.fault not in ("blank", "duplicate"):
            more = _TRUNCATED if turn.fault else 0
            yield REROLE, _COST[REROLE] + more, (done + 1, follower)
            if (last, turn.role[:1]) in _AFTER:
                yield KEEP, _COST[KEEP] + more, (done + 1, _AFTER[last, turn.role[:1]])


def _edits_into(turns: list[Turn], done: int, last: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """The same edits backwards: those that lead to this place, and where they come from."""
    for before in (done, done - 1):
        for state in range(4) if before >= 0 else ():
            for letter, cost, to in _edits(turns, before, state):
                if to == (done, last):
                    yield letter, cost, (before, state)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and, of all repairs that cost as little, the letters that come first in order.

    The two searches go on until together they are past the best meeting point, so that every place on
    every cheapest way is settled from at least one side. The way is then read off from the start, taking the
    first letter that still leads to the end at this cost; no search carries letters along.
    """
    ends = [(len(turns), 0), (len(turns), 3)]
    sides = [({}, [(0, (0, 0))], _edits), ({}, [(0, end) for end in ends], _edits_into)]
    reached = [{(0, 0): 0}, dict.fromkeys(ends, 0)]
    best = None
    while sides[0][1] and sides[1][1] and (best is None or sides[0][1][0][0] + sides[1][1][0][0] <= best):
        side = sides[0][1][0][0] > sides[1][1][0][0]
        settled, heap, edits = sides[side]
        cost, place = heapq.heappop(heap)
        if place in settled:
            continue
        settled[place] = cost
        for _, step, to in edits(turns, *place):
            if cost + step < reached[side].get(to, cost + step + 1):
                reached[side][to] = cost + step
                heapq.heappush(heap, (cost + step, to))
        if place in reached[not side]:
            total = cost + reached[not side][place]
            best = total if best is None else min(best, total)
    there, back = sides[0][0], sides[1][0]

    def leads_on(cost: int, step: int, to: tuple[int, int]) -> bool:
        """Whether the edit lies on a cheapest way, given the cost before it."""
        return cost + step + back[to] == best if to in back else to in good and there[to] == cost + step

    good: set[tuple[int, int]] = set()  # places settled from the start that a cheapest way passes
    for place in sorted(there, key=lambda p: (-p[0], -there[p])):
        if place in ends and there[place] == best or any(
                leads_on(there[place], step, to) for _, step, to in _edits(turns, *place)):
            good.add(place)
    place, cost, letters = (0, 0), 0, []
    while not (place in ends and cost == best):
        letter, step, place = min(e for e in _edits(turns, *place) if leads_on(cost, e[1], e[2]))
        letters.append(letter)
        cost += step
    return best, "".join(letters)


def apply_edits(turns: list[Turn], audit: str) -> list[dict[str, str]]:
    """The repaired turns; ``audit`` holds one letter per edit."""
    out, last, rest = [], 0, iter(turns)
    for letter in audit:
        turn = next(rest) if letter != INSERT else Turn("", "", None)
        if letter != DELETE:
            role = turn.role if letter == KEEP else _ROLES[_NEXT[last]]
            last = _AFTER[last, role[:1]]
            out.append({"role": role, "text": turn.text})
    return out


def _repair(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    numbers = {n for n, _, _ in rows if n is not None}
    turns = faults([(role or " ", " " if text is None else text) for _, role, text in rows])
    count = {f: sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated")}
    illegal = sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *count.values(), illegal, cost, audit, apply_edits(turns, audit)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)``: what was wrong, and the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles don't follow each other. ``cost`` and ``audit`` describe the
    cheapest edits (K keep, R other role, D delete, I insert), and ``repaired`` is their result.

    Turns are taken by number, unknown ones first, those with one number by role and text. A null role or text reads as one
    space, and turns without a conversation form one of their own. Conversations that only ``conversations (conv_id)``
    names have no turns and need no edits. Other columns are ignored. Spark sorts the turns, and tasks read one
    conversation after the other, so memory holds a single one.
    """
    kind = turns.schema["conv_id"].dataType
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text", F.lit(True).alias("held"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast(kind)).distinct()
        rows = rows.unionByName(named.withColumn("held", F.lit(False)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in parts:
            yield from zip(*(column.to_pylist() for column in part.columns))

    def repaired(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, out, size = [], [], 0
        for conversation, group in groupby(read(parts), key=lambda row: row[0]):
            ids.append(conversation)
            out.append(_repair([row[1:4] for row in group if row[4]]))
            size += sum(len(turn["text"]) for turn in out[-1][-1]) + 100
            if size > 1 << 20:
                yield batch(ids, out)
                ids, out, size = [], [], 0
        if ids:
            yield batch(ids, out)

    def batch(ids: list, out: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*out), _ARROW)]
        return pa.RecordBatch.from_arrays([pa.array(ids), *columns], ["conv_id", *(name for name, _ in _ARROW)])

    return ordered.mapInArrow(repaired, f"conv_id {kind.simpleString()}, {_FIELDS}")


def with_digest(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of the turns as lines ``role:text``, in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.concat_ws("\n", lines), 256)).drop("repaired")
