"""Repair of conversations against a plain search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from ledgerwatch.llm import turns

ACCEPTED = re.compile("(s?(ua)+)?")


def plain_repair(rows: list[tuple[str, str]]) -> tuple:
    """Faults, illegal neighbours, cost, audit and repaired text of turns (role, text) in order."""
    faults, seen, kinds = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for row in rows:
        body = row[1].strip(" \t\n\x0b\f\r")
        kinds.append("blank" if not body else "duplicate" if row in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(row)
        if kinds[-1]:
            faults[kinds[-1]] += 1
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]

    @cache
    def best(at: int, state: str, inserts: int) -> tuple[int, str, str] | None:
        """The cheapest end from turn `at` on after the last role initial `state`."""
        options = []
        follow = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follow]

        def option(cost, letter, line, rest):
            if rest is not None:
                options.append((cost + rest[0], letter + rest[1], (line,) * (line is not None) + rest[2]))

        if at == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        if inserts < 3:
            option(3, "I", f"{name}:", best(at, follow, inserts + 1))
        if at < len(rows):
            role, text = rows[at]
            option(4, "D", None, best(at + 1, state, 0))
            if kinds[at] in ("", "truncated"):
                extra = 3 if kinds[at] else 0
                if role[:1] == follow or (role[:1] == "s" and state == ""):
                    option(extra, "K", f"{role}:{text}", best(at + 1, role[:1], 0))
                option(3 + extra, "R", f"{name}:{text}", best(at + 1, follow, 0))
        return min(options, default=None)

    cost, audit, lines = best(0, "", 0)
    assert ACCEPTED.fullmatch("".join(line[0] for line in lines))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (*faults.values(), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def test_repairs_equal_a_search_over_all_edits(spark):
    pick = random.Random(3)
    texts = ["Yes.", "No!  \n", "why?", "cut off", "", " \t", "a. b", *(f"text {i}." for i in range(9))]
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool", " "]
    talks = {i: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 14))] for i in range(400)}
    rows = [(i, at * 3, role, text, "x") for i, talk in talks.items() for at, (role, text) in enumerate(talk)]
    got = turns.repair_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(3))
    found = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert found == {i: (2 * len(talk) - 2, *plain_repair(talk)) for i, talk in talks.items()}


def test_long_conversations_are_put_in_order_over_many_parts(spark):
    talk = [("user" if i % 7 else "assistant", f"turn {i % 1500}.") for i in range(5000)]
    rows = spark.range(5000).selectExpr("'a' conv_id", "id turn", "if(id % 7 > 0, 'user', 'assistant') role", "concat('turn ', id % 1500, '.') text")
    (row,) = turns.repair_report(rows.repartition(5)).collect()
    letters = row["audit"]
    assert (row["duplicate"], row["blank"], row["gaps"]) == (5000 - len(set(talk)), 0, 0)
    assert len(letters.replace("I", "")) == 5000
    assert row["cost"] == sum({"D": 4, "R": 3, "I": 3, "K": 0}[x] for x in letters)


def test_nulls_ties_and_missing_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 2, None, None), (1, 5, "assistant", "Yes."), (None, 1, "assistant", "Lone.")]
    every = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in turns.repair_report(spark.createDataFrame(rows, schema), every).collect()}
    first = plain_repair([("user", "Hi."), ("user", "Hi."), (" ", " "), ("assistant", "Yes.")])
    assert found == {1: (2, *first), None: (0, *plain_repair([("assistant", "Lone.")])), 2: (0, *plain_repair([]))}
    nothing = spark.createDataFrame([], schema)
    assert turns.repair_report(nothing).collect() == []


def test_repaired_turns_can_be_read(spark):
    rows = [(1, 1, "user", "One?"), (1, 2, "user", "Two."), (1, 3, "assistant", "Two.")]
    marked = turns.mark_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    fixed = turns.apply_edits(marked, turns.find_edits(marked)).orderBy("place")
    assert [tuple(r)[:5] for r in fixed.collect()] == [
        (1, 0, "K", "user", "One?"),
        (1, 1, "I", "assistant", ""),
        (1, 2, "K", "user", "Two."),
        (1, 3, "K", "assistant", "Two."),
    ]
