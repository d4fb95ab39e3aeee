"""Repairs of conversations against a search through all edits; every turn here is made up for the test."""

from __future__ import annotations

import random
import re

from tableworks.llm.conversations import apply_edits, cheapest_edits, faults, repair_conversations, with_digest


def brute_force(turns):
    """The least ``(cost, audit)``, from the best rest at each place, worked out without heaps."""
    best = {}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    for done in range(len(turns), -1, -1):
        for _ in range(3):  # insertions lead from role to role; three rounds settle them
            for last in follows:
                options = [(0, "")] if done == len(turns) and last in ("", "a") else []
                new = follows[last][-1]
                if (done, new) in best:
                    options.append((2 + best[done, new][0], "I" + best[done, new][1]))
                if done < len(turns):
                    turn = turns[done]
                    rest = [(3, "D", last)]
                    if turn.fault not in ("blank", "duplicate"):
                        cut = turn.fault == "truncated"
                        rest.append((2 + cut, "R", new))
                        if turn.role[:1] and turn.role[:1] in follows[last]:
                            rest.append((0 + cut, "K", turn.role[:1]))
                    options += [(c + best[done + 1, to][0], letter + best[done + 1, to][1])
                                for c, letter, to in rest if (done + 1, to) in best]
                if options:
                    best[done, last] = min(options)
    return best[0, ""]


def test_the_cheapest_edits_are_found_with_the_first_letters(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "also cut"]
    whole = [("system", "Be brief."), *[(r, f"{i}.") for i in range(4) for r in ("user", "assistant")]]
    made = [whole[:n] for n in range(10)] + [whole[1:n] for n in range(1, 10)]
    for size in [0, 1, 2, 3] * 40 + [6, 9, 14] * 60:
        made.append([(rng.choice(["user", "assistant", "system", "tool", " ", "user"]), rng.choice(texts) + rng.choice(["", " "]))
                     for _ in range(size)])
    for turns in map(faults, made):
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == brute_force(turns), turns
        roles = "".join(t["role"][0] for t in apply_edits(turns, audit))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_faults_and_repairs_of_odd_conversations(spark):
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello."),
        (2, 5, "user", "Hi?"), (2, 5, "user", "Hi?"), (2, 9, "assistant", "Well"), (2, None, "system", "Now."),
        (3, None, None, None), (None, 1, "user", "x."), (None, 2, "user", "y."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (4,), (4,), (None,)], "conv_id int")
    out = {r["conv_id"]: r for r in repair_conversations(turns, ids).collect()}
    found = {i: tuple(r)[1:8] for i, r in out.items()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KKDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 1, 2, "KR"),
    }
    assert [(t["role"], t["text"]) for t in out[None]["repaired"]] == [("user", "x."), ("assistant", "y.")]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in with_digest(repair_conversations(turns, ids)).collect()}
    assert digests[3] == digests[4] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_needs_no_memory_for_its_letters(spark):
    turns = faults([("user" if i % 3 else "assistant", f"{i}.") for i in range(20_000)])
    cost, audit = cheapest_edits(turns)
    assert len(audit) >= 20_000 and cost == sum({"K": 0, "R": 2, "D": 3, "I": 2}[c] for c in audit)
