"""Repair the turns of conversations with the cheapest edits, by a checkpointed dynamic program.

A repaired conversation has an optional system turn and then pairs of a user and an assistant
turn, or no turn at all. The cost of the cheapest way from a turn to the end depends on where
in that pattern the turns before it ended: four states, four costs. A backward sweep works
these costs out and stores them only at checkpoints, about one per square root of the turns.
A forward walk then works the costs of one block at a time out again and takes, among the
edits that keep the cost tight, the one with the smallest letter.

A conversation can be too long for one task. So it is cut into segments, and each is first
summed up as a table: the cost from every state at its start to every state at its end. Joined
from the last segment to the first, these give the costs at the borders between segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written

SPACE = " \t\n\v\f\r"
#: Turns of one segment.
SEGMENT = 4096
#: Costs of the edits. A turn that is cut off and stays costs TRUNCATED more.
RECAST, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_NEVER = 1 << 40

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES, ENDS = range(4), (0, _NEVER, _NEVER, 0)
ROLES = ("system", "user", "assistant")
#: The state after a new user or assistant turn, whichever may come next.
NEXT = (2, 2, 3, 2)
#: The states after which a turn may stay, for system, user, assistant and any other role.
MAY_STAY = ((0,), (0, 1, 3), (2,), ())

Costs = tuple[int, ...]


@lru_cache
def edits(code: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state the edits of a turn, by letter: letter, cost, next state.

    ``code``: role (place in MAY_STAY) + 4 if the turn must go + 8 if it is cut off. Insert (I),
    which leaves the turn where it is, is not among them; Delete, Keep and Rerole are D, K and R.
    """
    role, must_go, extra = code & 3, code & 4, TRUNCATED if code & 8 else 0
    found = []
    for state in STATES:
        own = [("D", DELETE, state)]
        if not must_go:
            own += [("K", extra, role + 1)] if state in MAY_STAY[role] else []
            own.append(("R", RECAST + extra, NEXT[state]))
        found.append(tuple(own))
    return tuple(found)


def with_inserts(costs: Costs) -> Costs:
    """Costs to the end when turns may be inserted first."""
    for _ in STATES:
        costs = tuple(min(costs[s], INSERT + costs[NEXT[s]]) for s in STATES)
    return costs


def before(code: int, after: Costs) -> Costs:
    """Costs to the end before a turn, from those after it."""
    return with_inserts(tuple(min(cost + after[end] for _, cost, end in own) for own in edits(code)))


@lru_cache(maxsize=4096)
def cost_table(codes: bytes) -> list[int]:
    """The cost from each state before the turns to each state after them, by rows of the latter."""
    table = []
    for end in STATES:
        costs = tuple(0 if s == end else _NEVER for s in STATES)
        for code in reversed(codes):
            costs = before(code, costs)
        table += costs
    return table


@lru_cache(maxsize=4096)
def tight_edits(codes: bytes, after: Costs, last: bool) -> list[tuple[str, str]]:
    """From each state before the turns, the ASCII-least of the cheapest edits, and the state after each (a digit).

    ``after``: costs to the end after the turns. Only the ``last`` turns of a conversation may be
    followed by inserted ones.
    """
    size = isqrt(len(codes)) + 1
    marks, costs = {}, after  # the costs after each block
    for place in range(len(codes) - 1, -1, -1):
        if (place + 1) % size == 0 or place == len(codes) - 1:
            marks[place // size] = costs
        costs = before(codes[place], costs)
    walks = [[("", start)] for start in STATES]
    for block in range(len(marks)):
        own = codes[block * size : (block + 1) * size]
        sweep = [marks[block]]
        for code in reversed(own):
            sweep.append(before(code, sweep[-1]))
        for code in own:
            here, then = sweep.pop(), sweep[-1]
            for walk in walks:
                while True:
                    state = walk[-1][1]
                    tight = [(letter, end) for letter, cost, end in edits(code)[state] if cost + then[end] == here[state]]
                    if INSERT + here[NEXT[state]] == here[state]:
                        tight.append(("I", NEXT[state]))
                    walk.append(min(tight))
                    if walk[-1][0] != "I":
                        break
    for walk in walks:
        while last and after[walk[-1][1]]:
            walk.append(("I", NEXT[walk[-1][1]]))
    return [("".join(letter for letter, _ in walk), "".join(str(state) for _, state in walk)) for walk in walks]


@dataclass
class Repair:
    """``conversations``: one row for each, with its faults, cost and edits. ``turns``: the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def _coded(turns: DataFrame) -> DataFrame:
    """Add the first fault of each turn and its code. ``turns`` have their place in ``at``."""
    end = F.rtrim("text", F.lit(SPACE))
    same = ["conv_id", "role", F.sha2("text", 256).alias("_text")]
    # A text can fill most of a table, so first turns are looked up by place, not by text.
    first = turns.groupBy(*same).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("_first"))
    fault = (
        F.when(end == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rule = F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0)
    return turns.join(first, "at", "left").select("conv_id", "at", "turn", fault.alias("fault"), role.alias("_role")).withColumn("code", F.col("_role") + rule)


def _breaks_order(code: Column, following: Column) -> Column:
    """Whether two neighbours are not system-user, user-assistant or assistant-user."""
    return ~(code.bitwiseAND(F.lit(3)) * 4 + following.bitwiseAND(F.lit(3))).isin(1, 6, 9)


def _illegal(codes: Column) -> Column:
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)), _breaks_order)
    return F.size(F.filter(pairs, lambda broken: broken))


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them. ``turns``: conv_id, turn, role, text.

    Turns are taken in the order of ``turn``, nulls first; ties by role and a hash of the text. Nulls in role
    and text count as one space. Roles go by their first letter. A turn's fault is the first of:
    blank (no text), duplicate (role and text of an earlier turn), truncated (no ``.``, ``!`` or
    ``?`` at its end). Blank and duplicate turns are deleted.

    ``conversations`` has conv_id, gaps (turn numbers missing between the smallest and the
    largest), blank, duplicate, truncated, illegal (neighbours that break the order of roles),
    cost, and audit: D, I, K or R for each deleted, inserted, kept or recast turn. ``turns`` has
    conv_id, segment and place (which order them), role, text and edit. Other columns are ignored; an
    empty table gives empty ones.
    """
    order = ["conv_id", "turn", "role", "_text"]
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    sorted_ = filled.withColumn("_text", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(sorted_.drop("_text").withColumn("at", F.monotonically_increasing_id()), "turns")
    coded = written(_coded(placed), "turn-faults")
    # A segment is known by its first turn's place, and a conversation by its first segment.
    own = F.sort_array(F.collect_list(F.struct("at", "code")))
    segments = coded.groupBy("conv_id", F.floor(F.col("at") / SEGMENT)).agg(F.min("at").alias("segment"), own.alias("own"))
    codes = F.col("own.code")

    @F.arrow_udf("array<long>")
    def table_of(codes: pa.Array) -> pa.Array:
        return pa.array([cost_table(bytes(c)) for c in codes.to_pylist()], pa.list_(pa.int64()))

    segments = written(
        segments.select("conv_id", "segment", F.col("own.at").alias("places"), codes.alias("codes"), table_of(codes).alias("table"), _illegal(codes).alias("illegal")),
        "segments",
    )

    @F.arrow_udf("array<array<long>>")
    def costs_around(tables: pa.Array) -> pa.Array:
        """Costs to the end before the first segment of a conversation and after each."""
        found = []
        for own in tables.to_pylist():
            costs = [with_inserts(ENDS)]
            for table in reversed(own):
                costs.append(tuple(min(table[4 * end + s] + costs[-1][end] for end in STATES) for s in STATES))
            found.append(costs[::-1])
        return pa.array(found, pa.list_(pa.list_(pa.int64())))

    # A conversation's chain has one short entry for every 4096 of its turns.
    entry = F.struct("segment", "table", "illegal", F.get("codes", F.lit(0)).alias("first"), F.element_at("codes", -1).alias("last"))
    chains = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("chain"))
    borders = F.zip_with(F.slice("chain.last", F.lit(1), F.size("chain") - 1), F.slice("chain.first", F.lit(2), F.size("chain")), _breaks_order)
    illegal = F.aggregate("chain.illegal", F.size(F.filter(borders, lambda b: b)), lambda a, b: a + b)
    chains = written(chains.select("chain.segment", costs_around("chain.table").alias("costs"), illegal.cast("long").alias("illegal")), "chains")
    after = chains.select(F.posexplode("segment").alias("n", "segment"), "costs").select(
        "segment", F.get("costs", F.col("n") + 1).alias("after"), (F.col("n") + 2 == F.size("costs")).alias("last")
    )

    @F.arrow_udf("array<struct<edits: string, states: string>>")
    def walks_of(codes: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
        found = [tight_edits(bytes(c), tuple(a), e) for c, a, e in zip(codes.to_pylist(), after.to_pylist(), last.to_pylist())]
        return pa.array([[{"edits": e, "states": s} for e, s in own] for own in found], pa.list_(pa.struct([("edits", pa.string()), ("states", pa.string())])))

    walked = segments.join(after, "segment").select("conv_id", "segment", "places", walks_of("codes", "after", "last").alias("walks"))
    walked = written(walked, "walks")
    # The state that a segment starts in follows from the one before it.
    ends = F.transform("walks", lambda w: F.right(w["states"], F.lit(1)).cast("int"))
    own = F.sort_array(F.collect_list(F.struct("segment", ends.alias("ends"))))
    states = F.aggregate("own.ends", F.array(F.lit(0)), lambda known, ends: F.concat(known, F.array(F.get(ends, F.element_at(known, -1)))))
    starts = walked.groupBy("conv_id").agg(own.alias("own")).select(F.posexplode("own.segment").alias("n", "segment"), states.alias("states"))
    chosen = walked.join(starts.select("segment", F.get("states", F.col("n")).alias("start")), "segment")
    chosen = written(chosen.select("conv_id", "segment", "places", F.get("walks", F.col("start")).alias("walk")), "edits")

    audits = chosen.groupBy("conv_id").agg(
        F.min("segment").alias("head"), F.array_join(F.sort_array(F.collect_list(F.struct("segment", "walk.edits")))["edits"], "").alias("audit")
    )
    faults = coded.groupBy("conv_id").agg(
        F.min("at").alias("head"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    costs = chains.select(F.get("segment", F.lit(0)).alias("head"), "illegal", F.get(F.get("costs", F.lit(0)), F.lit(0)).alias("cost"))
    return Repair(faults.join(costs, "head").join(audits.drop("conv_id"), "head").drop("head"), _repaired(placed, chosen))


def _repaired(placed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The turns kept, recast or inserted by the ``chosen`` edits."""

    @F.arrow_udf("array<struct<at: long, edit: string, role: string>>")
    def steps_of(places: pa.Array, walks: pa.Array) -> pa.Array:
        found = []
        for own, walk in zip(places.to_pylist(), walks.to_pylist()):
            turns = iter(own)
            steps = [(None if e == "I" else next(turns), e, None if e == "K" else ROLES[int(s) - 1]) for e, s in zip(walk["edits"], walk["states"][1:])]
            found.append([dict(zip(("at", "edit", "role"), step)) for step in steps if step[1] != "D"])
        return pa.array(found, pa.list_(pa.struct([("at", pa.int64()), ("edit", pa.string()), ("role", pa.string())])))

    steps = chosen.select("conv_id", "segment", F.posexplode(steps_of("places", "walk")).alias("place", "s")).select("conv_id", "segment", "place", "s.*")
    texts = placed.select("at", F.col("role").alias("_role"), "text")
    return steps.join(texts, "at", "left").select(
        "conv_id", "segment", "place", F.coalesce("role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
