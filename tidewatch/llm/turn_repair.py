"""Repairing the turns of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation. Turns are kept, deleted, given another role, or
inserted without text.

For any rest of a conversation, four numbers say what its repair costs after each
possible last turn. Less their minimum, only a few such vectors exist, so what a turn
does to each of them is computed once, and from that what every block of BLOCK turns
does. A conversation is then read from its end, one lookup per block. To trace the
edits, each block is opened from its end back to its start, and the turns are walked
forward, so that of equally cheap edits the ones with the least letters are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.common import SPACES, whole

BLOCK = 4
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: What stands last: nothing, a system, a user or an assistant turn. Only one role may be written next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
WRITTEN = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Kinds of turns: the role's initial (s, u, a or another), 4 more if the text is cut off; those that must go; padding.
INITIALS = "sua"
OTHER, LATE, MUST_GO, PADDING = 3, 4, 8, 9
#: The state after a kept turn of each initial, where it may follow.
KEPT = [{0: SYSTEM, 1: USER}, {1: USER}, {2: ASSISTANT}, {1: USER}]
#: What the end of a conversation costs after each last turn, and the turns inserted there.
ENDS = (0, 2 * INSERT, INSERT, 0)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def choices(rest: tuple[int, ...], kind: int, state: int) -> Iterator[tuple[int, str, int]]:
    """What may be done with a turn: the cost to the end, the edit's letter, and the state behind it."""
    yield DELETE + rest[state], "D", state
    if kind != MUST_GO:
        late = CUT_OFF if kind & LATE else 0
        if kind % LATE in KEPT[state]:
            yield late + rest[KEPT[state][kind % LATE]], "K", KEPT[state][kind % LATE]
        yield REROLE + late + rest[WRITTEN[state]], "R", WRITTEN[state]


def costs_with(rest: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """The costs to the end from before a turn, given those from behind it."""
    if kind == PADDING:
        return rest
    costs = [min(c for c, _, _ in choices(rest, kind, state)) for state in range(4)]
    for _ in costs:
        costs = [min(c, INSERT + costs[WRITTEN[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def edits_for(rest: tuple[int, ...], kind: int, state: int) -> tuple[str, int]:
    """The cheapest edits up to a turn and with it, least letters first, and the state behind them."""
    costs, inserted = costs_with(rest, kind), ""
    while True:
        best = {letter: behind for cost, letter, behind in choices(rest, kind, state) if cost == costs[state]}
        if "D" not in best and INSERT + costs[WRITTEN[state]] == costs[state]:
            inserted, state = inserted + "I", WRITTEN[state]
        else:
            return inserted + min(best), best[min(best)]


class Tables(NamedTuple):
    """Lookups by number of a cost vector: for one turn, and for a block of turns."""

    vectors: list[tuple[int, ...]]
    step: list[list[int]]
    block_step: list[list[int]]
    block_cost: list[list[int]]


@cache
def tables() -> Tables:
    """Find all cost vectors, and what each kind of turn and each block of turns does to them."""
    numbers, vectors, step, cost = {ENDS: 0}, [ENDS], [], []
    for rest in vectors:  # grows while it is read
        found = [costs_with(rest, kind) for kind in range(PADDING + 1)]
        cost.append([min(f) for f in found])
        levelled = [tuple(c - min(f) for c in f) for f in found]
        for vector in levelled:
            if numbers.setdefault(vector, len(vectors)) == len(vectors):
                vectors.append(vector)
        step.append([numbers[vector] for vector in levelled])
    one, price = np.array(step), np.array(cost)
    steps, costs = np.arange(len(one))[:, None], np.zeros((len(one), 1), int)
    for _ in range(BLOCK):  # each block gets one more turn in front
        costs = (costs[:, :, None] + price[steps]).reshape(len(one), -1)
        steps = one[steps].reshape(len(one), -1)
    return Tables(vectors, step, steps.tolist(), costs.tolist())


@cache
def traced(vector: int, kind: int, state: int) -> tuple[str, int]:
    """``edits_for`` with the number of a vector."""
    return edits_for(tables().vectors[vector], kind, state)


def repair(kinds: bytes) -> tuple[int, list[str]]:
    """The least cost of repairing turns of these kinds, and the edits for each turn and for the end."""
    _, step, block_step, block_cost = tables()
    padded = bytes([PADDING] * (-len(kinds) % BLOCK)) + kinds
    vector, cost, behind = 0, 0, []
    for start in range(len(padded) - BLOCK, -1, -BLOCK):
        code = 0
        for kind in padded[start:start + BLOCK][::-1]:
            code = code * (PADDING + 1) + kind
        behind.append(vector)
        cost += block_cost[vector][code]
        vector = block_step[vector][code]
    cost += tables().vectors[vector][NOTHING]
    state, edits = NOTHING, []
    for start, last in zip(range(0, len(padded), BLOCK), reversed(behind)):
        inner = [last]  # the vectors behind each turn of the block, from the last one back
        for kind in padded[start + BLOCK - 1:start:-1]:
            inner.append(step[inner[-1]][kind])
        for kind, vector in zip(padded[start:start + BLOCK], reversed(inner)):
            if kind != PADDING:
                letters, state = traced(vector, kind, state)
                edits.append(letters)
    return cost, edits + ["I" * (ENDS[state] // INSERT)]


class Conversation:
    """One conversation while its turns pass by: first without their texts, then with them."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.kinds, self.initial = conv_id, bytearray(), None
        self.first = self.last = None
        self.counts = dict.fromkeys(COUNTS, 0)
        self.edits: list[str] | None = None
        self.text, self.lines, self.state = sha256(), 0, NOTHING

    def count(self, turn: int | None, initial: str, fault: str | None) -> None:
        """Take in a turn without its text."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.counts["gaps"] += turn - self.last - 1 if self.last is not None else 0
            self.last = turn
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        role = INITIALS.find(initial) if initial else -1
        self.kinds.append(MUST_GO if fault in ("blank", "duplicate") else
                          (role if role >= 0 else OTHER) + (LATE if fault == "truncated" else 0))

    def solve(self) -> None:
        """Find the edits, once all turns are counted."""
        self.counts["cost"], self.edits = repair(bytes(self.kinds))
        self.audit = "".join(self.edits)
        self.edits.reverse()

    def write(self, role: str = "", text: str = "") -> None:
        """Add what the next turn's edits leave of it to the repaired conversation; without one, the end."""
        for letter in self.edits.pop():
            if letter == "D":
                continue
            if letter == "K":
                self.state = KEPT[self.state][INITIALS.index(role[0])]
            else:
                self.state = WRITTEN[self.state]
            line = f"{role if letter == 'K' else NAMES[self.state]}:{'' if letter == 'I' else text}"
            self.text.update(("\n" if self.lines else "").encode() + line.encode())
            self.lines += 1

    def result(self) -> tuple:
        """The finished row."""
        if self.edits is None:
            self.solve()
        self.write()
        return self.conv_id, *self.counts.values(), self.audit, self.text.hexdigest()


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Count the faults of every conversation and repair it.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit, repaired_sha256``: missing turn
    numbers; turns by their first fault (no text; role and text as in an earlier turn;
    no full stop, exclamation or question mark at the end); neighbours whose roles do
    not follow each other; the cost of the repair; its edits (Keep, Rerole, Delete,
    Insert), of equally cheap ones those with the least letters; and a checksum of the
    repaired turns as ``role:text`` lines.

    Null roles and texts count as empty, turns without a number come first, and turns
    with the same number are put in order of role and text. Conversations of
    ``conv_ids`` that have no turns get a row with zeros and an empty audit. Other
    columns are left out, and an empty table gives an empty result. Texts are read as a
    stream, so a conversation only needs memory for its audit, a few bytes per turn.
    """
    bare = F.rtrim(F.col("text"), F.lit(" " + SPACES))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), whole(F.col("role")).alias("role"),
                        whole(F.col("text")).alias("text"))
    rows = rows.withColumn("same", F.md5(F.concat_ws("\0", "role", "text").cast("binary")))
    copies = Window.partitionBy("conv_id", "same").orderBy("turn")
    marks = rows.select("conv_id", "turn", "same", F.substring("role", 1, 1).alias("role"), (bare == "").alias("blank"),
                        F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended")).withColumn("copy", F.row_number().over(copies))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ended"), "truncated")
    marks = marks.select("conv_id", "turn", "same", "role", fault.alias("text"), "copy")
    heads = (turns if conv_ids is None else conv_ids).select("conv_id").distinct()
    order = ["conv_id", "phase", "turn", "same", "copy"]
    both = (heads.withColumn("phase", F.lit(0))
            .unionByName(marks.withColumn("phase", F.lit(1)), allowMissingColumns=True)
            .unionByName(rows.withColumn("phase", F.lit(2)), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "phase", "turn", "role", "text"))
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, ids = None, [], pa.null()
        for batch in batches:
            ids = batch["conv_id"].type
            for conv_id, phase, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    done += [now.result()] if now else []
                    now = Conversation(conv_id)
                if phase == 1:
                    now.count(turn, role, text)
                elif phase == 2:
                    if now.edits is None:
                        now.solve()
                    now.write(role, text)
            if done:
                yield packed(done, ids)
                done = []
        if now:
            yield packed([now.result()], ids)

    def packed(done: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*done), (ids, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()))], names=schema.names)

    return both.mapInArrow(run, schema)
