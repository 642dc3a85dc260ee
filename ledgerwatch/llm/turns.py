"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong role.

A sound conversation has an optional system turn, then user and assistant in turn. Turns are kept,
given another role, deleted or inserted so that the result is sound at the least cost.

The costs of finishing the repair from each state after a turn form a vector. Less their minimum,
few such vectors exist, so what a block of four turns does to each is tabulated once (the method of
Four Russians). Blocks are looked up from the last to the first; then the edits are traced back
through them, expanding each block, from the first turn on. The first letter of a tie is thus known
to be the right one when it is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.common import WORD, save

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Marks of turns by role (system, user, assistant, any other): sound ones, ones cut off, ones to delete.
SOUND, CUT, BAD = "suao", "SUAO", "1234"
#: What the tables tell apart: all turns to delete are alike, and `-` is no turn.
SYMBOLS = SOUND + CUT + "x-"
BLOCK = 4
#: Turn numbers that one task puts in order.
SPAN = 1024

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or retyped turn; its role is the only one that can follow.
NEXT = (USER, USER, ASSISTANT, USER)
LAST = (0, 2 * INSERT, INSERT, 0)


def _moves(symbol: str, state: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """(cost to the end, letter, next state) of each way to treat a turn, given the costs after it."""
    if symbol == "-":
        return [(after[state], "", state)]
    moves = [(DELETE + after[state], "D", state)]
    if symbol != "x":
        extra = CUT_OFF if symbol in CUT else 0
        to = {"s": SYSTEM if state == START else None, "u": USER if state != USER else None, "a": ASSISTANT if state == USER else None}
        kept = to.get(symbol.lower())
        if kept is not None:
            moves.append((extra + after[kept], "K", kept))
        moves.append((RETYPE + extra + after[NEXT[state]], "R", NEXT[state]))
    return moves


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs to the end from each state before a turn, with turns inserted wherever that is cheaper."""
    plain = [min(_moves(symbol, state, after))[0] for state in range(4)]
    user, assistant = min(plain[USER], INSERT + plain[ASSISTANT]), min(plain[ASSISTANT], INSERT + plain[USER])
    return min(plain[START], INSERT + user), min(plain[SYSTEM], INSERT + user), user, assistant


class Repairs:
    """Tables of all cost vectors, and of what each symbol and each block of symbols turns them into."""

    def __init__(self):
        self.vectors, steps = [LAST], []
        number = {LAST: 0}
        for vector in self.vectors:  # grows until no symbol leads to a new vector
            row = []
            for symbol in SYMBOLS:
                costs = _before(symbol, vector)
                low = min(costs)
                normal = tuple(c - low for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append((number[normal], low))
            steps.append(row)
        self.step = np.array(steps)
        to, cost = self.step[..., 0], self.step[..., 1]
        for _ in range(BLOCK - 1):  # another symbol in front of each block
            first, single = to, self.step
            to = single[first, :, 0].transpose(0, 2, 1).reshape(len(first), -1)
            cost = (cost[:, None, :] + single[first, :, 1].transpose(0, 2, 1)).reshape(len(first), -1)
        self.to, self.cost = to.tolist(), cost.tolist()
        self.expand = lru_cache(1 << 16)(self._expand)

    def _expand(self, block: int, state: int, vector: int) -> tuple[str, int]:
        """The edits of a block entered in `state`, and the state after it, if the costs after it are `vector`."""
        symbols = [block // len(SYMBOLS) ** i % len(SYMBOLS) for i in range(BLOCK)]  # the last one first
        after = [vector]
        for symbol in symbols[:-1]:
            after.append(int(self.step[after[-1], symbol, 0]))
        letters = ""
        for symbol, vector in zip(reversed(symbols), reversed(after)):
            costs = self.vectors[vector]
            before = _before(SYMBOLS[symbol], costs)
            while True:
                moves = _moves(SYMBOLS[symbol], state, costs)
                if SYMBOLS[symbol] != "-":
                    moves.append((INSERT + before[NEXT[state]], "I", NEXT[state]))
                letter, state = min((letter, to) for cost, letter, to in moves if cost == before[state])
                letters += letter
                if letter != "I":
                    break
        return letters, state

    def edits(self, marks: str) -> tuple[int, str]:
        """The least cost of repairing turns with these marks, and the initials of the edits."""
        codes = np.frombuffer(marks.translate(_CODES).encode(), np.uint8) - 48
        codes = np.concatenate([np.full(-len(codes) % BLOCK, SYMBOLS.index("-")), codes]).reshape(-1, BLOCK)
        blocks = (codes @ (len(SYMBOLS) ** np.arange(BLOCK)[::-1])).tolist()
        total, after = 0, [0]
        for block in reversed(blocks):
            total += self.cost[after[-1]][block]
            after.append(self.to[after[-1]][block])
        total += self.vectors[after.pop()][START]
        state, letters = START, []
        for block in blocks:
            found, state = self.expand(block, state, after.pop())
            letters.append(found)
        return total, "".join(letters) + "I" * (LAST[state] // INSERT)


_CODES = str.maketrans({mark: str(min(i, 8)) for i, mark in enumerate(SOUND + CUT + BAD)})


@cache
def repairs() -> Repairs:
    return Repairs()


def illegal(marks: str) -> int:
    """Neighbouring turns whose roles can't follow each other."""
    roles = marks.lower().translate(str.maketrans(BAD, SOUND))
    return max(len(roles) - 1, 0) - sum(roles.count(pair) for pair in ("su", "ua", "au"))


REPAIR = T.StructType([T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])


@F.pandas_udf(REPAIR)
def _repair(marks: pd.Series) -> pd.DataFrame:
    rows = [(illegal(m), *repairs().edits(m)) for m in marks]
    return pd.DataFrame(rows, columns=REPAIR.names)


def mark_turns(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its marks, one for each of its copies, and how many of them have which fault.

    `turns` has conv_id, turn (its number), role and text; null roles and texts count as one space.
    The first fault counts: `blank`, `duplicate` (an earlier turn has the role and the text), or
    `truncated` (no end of a sentence at the end). Turns are in order of number, nulls first, then
    role and text. `at` numbers those of a `part` of SPAN turn numbers.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *filled)
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("copies"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = rows.withColumns({"seen": seen, "part": F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62)))})

    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    bad = F.translate(role, SOUND, BAD)
    blank = ~F.col("text").rlike(WORD)
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    once = F.concat(F.when(cut, F.upper(role)).otherwise(role), F.repeat(bad, F.col("copies") - 1))
    copies = F.col("copies").cast("long")
    repeated = F.when(blank, 0).when(F.col("seen"), copies).otherwise(copies - 1)
    return rows.select(
        "conv_id",
        "part",
        F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")).alias("at"),
        "turn",
        "role",
        "text",
        F.when(blank | F.col("seen"), F.repeat(bad, F.col("copies"))).otherwise(once).alias("marks"),
        F.when(blank, copies).otherwise(0).alias("blank"),
        repeated.alias("duplicate"),
        (~blank & ~F.col("seen") & cut).cast("long").alias("truncated"),
    )


def find_edits(marked: DataFrame) -> DataFrame:
    """Per conversation of `mark_turns`: its faults, missing turn numbers (`gaps`), neighbours that can't
    follow each other (`illegal`), and the `cost` and edits (`audit`) of the cheapest repair.

    A letter of `audit` is an edit: K keeps a turn, R gives it another role, D deletes it, I inserts one.
    Of equally cheap repairs the one first in order of letters is taken.
    """
    faults = ("blank", "duplicate", "truncated")
    sums = [F.sum(c).alias(c) for c in faults]
    ordered = lambda key: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key, "marks"))), lambda x: x["marks"]), "")
    parts = marked.groupBy("conv_id", "part").agg(
        ordered("at").alias("marks"), *sums, F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers")
    )
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long")
    whole = parts.groupBy("conv_id").agg(gaps.alias("gaps"), *sums, _repair(ordered("part")).alias("_"))
    return whole.select("conv_id", "gaps", *faults, "_.*")


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of conversations, whose rows follow each other: first one with the audit, then the turns."""
    audit, at, place, last, digest = "", 0, 0, "", hashlib.sha256()
    for batch in batches:
        found = []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal place, last
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            digest.update((("\n" if place else "") + f"{role}:{text}").encode())
            found.append((conv_id, place, edit, role, text, digest.hexdigest()))
            place, last = place + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add("I", "", "")
                at += 1

        for conv_id, new, role, text, copies in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text", "copies"))):
            if new is not None:
                audit, at, place, last, digest = new, 0, 0, "", hashlib.sha256()
                insert()
            for _ in range(copies):
                if audit[at] != "D":
                    add(audit[at], role, text)
                at += 1
                insert()
        columns = list(zip(*found)) or [[]] * 6
        names = ["conv_id", "place", "edit", "role", "text", "sha256"]
        types = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def apply_edits(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), edit, role and text.

    `sha256` is the hash of the conversation up to the turn, a line `role:text` for each. The turns
    of a conversation pass through a task one by one, so that a very long one needs no more memory.
    """
    turns = marked.select("conv_id", "part", "at", F.lit(None).cast("string").alias("audit"), "role", "text", F.length("marks").alias("copies"))
    first = edits.select("conv_id", F.lit(-(1 << 63)).alias("part"), F.lit(0).alias("at"), "audit", *(F.lit("").alias(c) for c in ("role", "text")), F.lit(0).alias("copies"))
    ordered = first.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "at")
    kind = marked.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_rebuild, f"conv_id {kind}, place long, edit string, role string, text string, sha256 string")


def repair_report(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Per conversation what `find_edits` found, and `repaired_sha256`, the hash of the repaired turns.

    `every` may name more conversations (conv_id); those without turns get zeros, no edits and the
    hash of an empty text. Turns without a conv_id form one conversation.
    """
    marked = save(mark_turns(turns), "marked-turns")
    edits = save(find_edits(marked), "turn-edits")
    hashes = apply_edits(marked, edits).groupBy("conv_id").agg(F.max_by("sha256", "place").alias("repaired_sha256"))
    rows = edits.unionByName(hashes, allowMissingColumns=True)
    if every is not None:
        rows = rows.unionByName(every.select("conv_id"), allowMissingColumns=True)
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [c for c in rows.columns if c != "conv_id"]
    found = rows.groupBy("conv_id").agg(*(F.coalesce(F.max(c), F.lit(empty.get(c, 0))).alias(c) for c in columns))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
