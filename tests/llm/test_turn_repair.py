from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tidewatch.llm import turn_repair
from tidewatch.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string, phase int"
WHITE = " \t\n\x0b\x0c\r"


def plain_faults(turns):
    """The fault of each (role, text), in order."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """Cost, audit and repaired lines, by trying every edit at every place."""
    faults = plain_faults(turns)

    def best(i, roles, inserted=0):
        """The cheapest end from turn i on, if ``roles`` are written and so many turns in a row were inserted last."""
        options = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))

        def add(cost, letter, line, j):
            after = roles + line[0] if line else roles
            rest = re.fullmatch("s?(ua)*u?", after) and best(j, after, inserted + 1 if letter == "I" else 0)
            if rest:
                options.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))

        if i < len(turns):
            role, text = turns[i]
            late = faults[i] == "truncated"
            add(3, "D", "", i + 1)
            if faults[i] not in ("blank", "duplicate"):
                if role[:1] in ("s", "u", "a"):
                    add(late, "K", f"{role}:{text}", i + 1)
                for name in ("user", "assistant"):
                    add(2 + late, "R", f"{name}:{text}", i + 1)
        if inserted < 3:
            for name in ("user", "assistant"):
                add(2, "I", f"{name}:", i)
        return min(options) if options else None

    return best(0, "")


def expected(conv_id, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    turns = [(role, text) for _, role, text in rows]
    faults, numbers = plain_faults(turns), {t for t, _, _ in rows if t is not None}
    cost, audit, lines = plain_repair(turns)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_equals_trying_all_edits(spark):
    rng, made = random.Random(3), {}
    texts = ["mu.", "ka!", "no end", "", " \n", "tu? ", "漢字.", "sol "]  # made up for the test
    for conv_id in range(150):
        turns = [(rng.choice(["system", "user", "assistant", "tool", "user", "assistant"]), rng.choice(texts))
                 for _ in range(rng.randint(1, 4))]
        numbers = sorted(rng.sample(range(9), len(turns)))
        made[conv_id] = [(None if i == 0 and conv_id % 9 == 0 else n, *t) for i, (n, t) in enumerate(zip(numbers, turns))]
    rows = [(c, *r, "x", 1) for c, turns in made.items() for r in turns]
    rng.shuffle(rows)
    got = {r.conv_id: tuple(r) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: expected(c, turns) for c, turns in made.items()}


def plain_cost(kinds):
    """Costs and letters by walking back turn by turn, without tables."""
    best = {0: (0, ""), 1: (4, "II"), 2: (2, "I"), 3: (0, "")}
    for kind in reversed(kinds):
        now = {}
        for state in range(4):
            options = [(3 + best[state][0], "D" + best[state][1])]
            if kind != 8:
                for role, late in [(kind % 4, kind // 4)]:
                    for letter, to, price in [("K", turn_repair.KEPT[state].get(role), 0), ("R", [2, 2, 3, 2][state], 2)]:
                        if to is not None:
                            options.append((price + late + best[to][0], letter + best[to][1]))
            now[state] = min(options)
        for _ in range(4):
            now = {s: min(o, (2 + now[[2, 2, 3, 2][s]][0], "I" + now[[2, 2, 3, 2][s]][1])) for s, o in now.items()}
        best = now
    return best[0]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 40, 403])
def test_blocks_equal_single_turns(length):
    rng = random.Random(length)
    some = product(range(9), repeat=length) if length <= 3 else (rng.choices(range(9), k=length) for _ in range(200))
    for kinds in some:
        cost, edits = turn_repair.repair(bytes(kinds))
        assert (cost, "".join(edits)) == plain_cost(kinds)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "hm.", None, 0), (None, None, None, None, None, 0), (7, 2, "user", "eh.", None, 0),
            (7, 2, "user", "eh.", None, 0), (8, 0, "assistant", "word " * 300_000 + ".", None, 0)]
    listed = spark.createDataFrame([(7,), (9,), (9,), (None,), (8,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), listed).collect()}
    assert set(got) == {None, 7, 8, 9}
    assert (got[None].blank, got[None].cost, got[None].audit) == (1, 5, "DKI")
    assert (got[7].duplicate, got[7].audit, got[7].gaps) == (1, "KDI", 0)
    assert (got[8].cost, got[8].audit) == (2, "IK")
    assert tuple(got[9]) == (9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
