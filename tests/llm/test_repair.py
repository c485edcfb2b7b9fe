"""Conversation repair against a plain search for the cheapest edits, on made-up turns."""

import random
from functools import cache

import pytest

from tessera.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, at string, segment string"


def plain_repair(turns):
    """Faults, cost, edits and repaired lines of one conversation, each way tried."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, roles, inserts):
        """The cheapest edits from turn i on; ``roles`` are the last initials, from the start at most two."""
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        name = {"u": "user", "a": "assistant"}[following]
        ways = [(0, "", ())] if i == len(turns) and roles[-1:] in ("", "a") else []
        if inserts < 2:
            cost, edits, lines = best(i, following, inserts + 1)
            ways.append((cost + 5, "I" + edits, (f"{name}:", *lines)))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            cost, edits, lines = best(i + 1, roles, 0)
            ways.append((cost + 2, "D" + edits, lines))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if role[:1] == following or role[:1] == "s" and not roles:
                    cost, edits, lines = best(i + 1, role[:1], 0)
                    ways.append((cost + extra, "K" + edits, (f"{role}:{text}", *lines)))
                cost, edits, lines = best(i + 1, following, 0)
                ways.append((cost + extra + 1, "R" + edits, (f"{name}:{text}", *lines)))
        return min(ways) if ways else (1 << 30, "", ())

    cost, edits, lines = best(0, "", 0)
    illegal = sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits), list(lines)


@pytest.mark.parametrize("segment", [4096, 4])
def test_repair_equals_a_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    rng = random.Random(5)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randrange(1, 14)):
            text = rng.choice(["", " \n", "cut off", "same.", *[f"text {rng.random()}{end}" for end in (".", "! ", "?\n", ".", ".", "")]])
            rows.append((conv_id, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), text, "clash", "clash"))
    got = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in got.conversations.collect()}
    lines = {}
    for r in sorted(got.turns.collect(), key=lambda r: (r.conv_id, r.segment, r.place)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id in range(60):
        own = [(role, text) for i, _, role, text, _, _ in rows if i == conv_id]
        want, want_lines = plain_repair(own)
        assert found[conv_id] == want and lines.get(conv_id, []) == want_lines, own


def test_checkpoints_give_the_same_edits_as_a_whole_sweep():
    rng = random.Random(1)
    for n in (1, 2, 3, 16, 17, 500):
        codes = bytes(rng.choice([0, 1, 2, 3, 5, 9, 10]) for _ in range(n))
        end = repair.with_inserts(repair.ENDS)
        whole = repair.tight_edits(codes, end, True)
        sweep = [end]
        for code in reversed(codes):
            sweep.append(repair.before(code, sweep[-1]))
        for start, (edits, states) in enumerate(whole):
            cost, turn, state = 0, 0, start
            for edit, after in zip(edits, map(int, states[1:])):
                cost += repair.INSERT if edit == "I" else min(c for e, c, s in repair.edits(codes[turn])[state] if (e, s) == (edit, after))
                turn, state = turn + (edit != "I"), after
            assert (cost, turn) == (sweep[-1][start], n) and state in (0, 3)


def test_odd_conversations(spark):
    rows = [(None, None, None, None), (None, 3, "user", "a."), (None, 7, "assistant", "b."), (1, None, "user", "c."), (1, None, "user", "c."), (2, 5, "user", "x" * 100_000)]
    got = repair.repair_conversations(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in got.conversations.collect()}
    assert found == {None: (3, 1, 0, 0, 1, 2, "DKK"), 1: (0, 0, 1, 0, 1, 4, "DD"), 2: (0, 0, 0, 1, 0, 2, "D")}
    assert [(r.role, r.text) for r in got.turns.orderBy("segment", "place").collect()] == [("user", "a."), ("assistant", "b.")]
    empty = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.conversations.count() == empty.turns.count() == 0
