"""Packing of tokenised documents into training sequences of fixed length.

Each document fills as many whole sequences as it can. What remains of all documents is counted
by length, and a plan is made for the histogram: all combinations of up to three lengths that fill
a sequence are listed, non-negative least squares says how often to use each, and the counts
are rounded down. Pieces that no combination takes are packed greedily, longest first, each
sequence being filled up with the head of the next piece. The plan has a fixed greatest size
and says for the n-th piece of any length where it goes, so tasks place documents on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.bpe import read_definition
from ledgerwatch.llm.common import save
from ledgerwatch.llm.tokens import token_ids

#: Lengths are planned in units of 1/256 sequence, rounded up: a piece wastes less than a unit.
UNITS = 256
#: Bytes of text that are encoded at once.
SLICE = 16 << 20


def combinations(units: int = UNITS) -> np.ndarray:
    """All ways to fill `units` with up to three lengths, as rows of descending lengths padded with 0."""
    a, b = np.meshgrid(np.arange(1, units + 1), np.arange(0, units), indexing="ij")
    c = units - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, limit: int = 2000) -> np.ndarray:
    """x >= 0 that minimises |matrix x - target|, by the active-set method of Lawson and Hanson."""
    columns = matrix.shape[1]
    x, used = np.zeros(columns), np.zeros(columns, bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max(initial=0))
    for _ in range(limit):
        gain = matrix.T @ (target - matrix @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used[best] = True
        while True:
            own = np.flatnonzero(used)
            solved = np.linalg.lstsq(matrix[:, own], target, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[own] = solved
                break
            # Go towards the solution until the first count reaches 0, and drop that combination.
            down = solved <= 0
            step = (x[own][down] / np.maximum(x[own][down] - solved[down], 1e-300)).min()
            x[own] += step * (solved - x[own])
            used[own[(x[own] <= tolerance * 1e-3) & down]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


class Plan:
    """Where the n-th piece of each length goes, for a histogram of lengths in units (index 0 unused)."""

    def __init__(self, histogram: np.ndarray):
        left = histogram.astype(np.int64).copy()
        left[0] = 0
        total = max(1, left.sum())
        fills = combinations()
        fills = fills[((left[fills] > 0) | (fills == 0)).all(axis=1)]
        matrix = np.zeros((UNITS + 1, len(fills)))
        for column in range(3):
            np.add.at(matrix, (fills[:, column], np.arange(len(fills))), 1)
        matrix[0] = 0
        times = non_negative_least_squares(matrix, left / total) * total if len(fills) else np.zeros(0)

        taken = np.zeros(UNITS + 1, np.int64)
        self.starts: list[list[int]] = [[] for _ in range(UNITS + 1)]  # first rank of each run of pieces
        self.first: list[list[int]] = [[] for _ in range(UNITS + 1)]  # sequence of that rank
        self.sequences = 0
        for i in np.argsort(-times, kind="stable"):
            lengths, uses = np.unique(fills[i][fills[i] > 0], return_counts=True)
            count = int(min(times[i] + 1e-6, *(left[lengths] // uses)))
            if count:
                for length, use in zip(lengths, uses):
                    for _ in range(use):
                        self.starts[length].append(int(taken[length]))
                        self.first[length].append(self.sequences)
                        taken[length] += count
                    left[length] -= count * use
                self.sequences += count
        self.taken = taken
        # The rest stands end to end, longest first, and is cut where a sequence is full.
        before = np.cumsum((left * np.arange(UNITS + 1))[::-1])[::-1]
        self.rest = np.append(before[1:], 0)
        self.all_sequences = self.sequences - int(-before[0] // UNITS)

    def place(self, length: int, rank: int) -> tuple[int, int]:
        """The sequence of a piece, and how many units of its head fit there (the rest opens the next one)."""
        if rank < self.taken[length]:
            run = int(np.searchsorted(self.starts[length], rank, "right")) - 1
            return self.first[length][run] + rank - self.starts[length][run], length
        at = int(self.rest[length]) + (rank - int(self.taken[length])) * length
        return self.sequences + at // UNITS, min(length, UNITS - at % UNITS)


def tokenise(docs: DataFrame, doc_id: str, text: str, path: str, end: int, size: int) -> DataFrame:
    """A saved table of documents with their ids (little-endian, of 2 bytes if all fit, else 4), closed by `end`.

    `units` is the length of what whole sequences of `size` leave over. `task` and `rank` number
    documents of equal `units` from 0 within each task that wrote the table, `whole` the whole sequences.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    unit = size // UNITS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(definition.value)
        kind = "<u2" if encoder.largest < 1 << 16 else "<u4"
        task, seen, whole = TaskContext.get().partitionId(), np.zeros(UNITS + 1, np.int64), 0
        for batch in batches:
            rows = max(1, int(batch.num_rows * SLICE / max(batch.nbytes, SLICE)))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                ids, until = encoder.many(part.column(1))
                out: dict[str, list] = {k: [] for k in ("ids", "tokens", "units", "rank", "whole")}
                start = 0
                for stop in until.tolist():
                    own = np.append(ids[start:stop], end).astype(kind)
                    start, units = stop, -(-(len(own) % size) // unit)
                    for k, v in zip(out, (own.tobytes(), len(own), units, int(seen[units]), whole)):
                        out[k].append(v)
                    seen[units] += 1
                    whole += len(own) // size
                columns = [pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()]
                task_column = pa.array(np.full(len(part), task, np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), task_column, *columns], ["doc_id", "task", *out])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, task long, ids binary, tokens long, units long, rank long, whole long"
    return save(rows.mapInArrow(encode, schema), "tokenised")


def pieces(docs: DataFrame, doc_id: str, text: str, path: str, end: int = 1, size: int = 2048) -> DataFrame:
    """The documents cut and dealt out: doc_id, start, length, ids (binary, little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and `slot`, by which the pieces of a sequence are ordered.

    `path` names the tokenizer file, `end` the id that closes each document, `size` (a multiple of
    256) the length of a sequence. Null texts are empty documents, of the closing id alone; null and
    repeated ids are kept as they are. Sequence ids are unique, but some numbers are left out.
    """
    if size % UNITS:
        raise ValueError(f"the sequence length must be a multiple of {UNITS}")
    table = tokenise(docs, doc_id, text, path, end, size)
    sizes = table.groupBy("task", "units").agg(F.count("*").alias("n"))
    before = Window.partitionBy("units").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("task", "units", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = np.zeros(UNITS + 1, np.int64)
    for units, n in sizes.groupBy("units").agg(F.sum("n")).collect():  # 257 rows at most
        histogram[units] = n
    plan = docs.sparkSession.sparkContext.broadcast(Plan(histogram))
    unit = size // UNITS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "length", "ids", "doc_tokens", "sequence_id", "slot")
        for batch in batches:
            owner: list[int] = []
            out: list[tuple] = []
            columns = (batch.column(c).to_pylist() for c in ("task", "ids", "tokens", "units", "whole", "place"))
            for row, (task, ids, tokens, units, whole, rank) in enumerate(zip(*columns)):
                array = np.frombuffer(ids, f"<u{len(ids) // tokens}").astype("<u4")
                full = tokens // size
                # Whole sequences are numbered after the planned ones, each task having its own range.
                spans = [(i * size, size, plan.value.all_sequences + (task << 36) + whole + i, 0) for i in range(full)]
                if units:
                    sequence, head = plan.value.place(units, rank)
                    start, left = full * size, tokens - full * size
                    first = min(left, head * unit)
                    spans.append((start, first, sequence, rank))
                    if left > first:
                        spans.append((start + first, left - first, sequence + 1, -1))
                for start, length, sequence, slot in spans:
                    owner.append(row)
                    out.append((start, length, array[start : start + length].tobytes(), tokens, sequence, slot))
            arrays = [
                pa.array(list(v), pa.binary() if k == "ids" else pa.int64()) for k, v in zip(names, zip(*out) if out else [()] * 6)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int64())), *arrays], ["doc_id", *names])

    placed = table.join(base, ["task", "units"]).withColumn("place", F.col("base") + F.col("rank"))
    kind = table.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, slot long"
    columns = ("doc_id", "task", "ids", "tokens", "units", "whole", "place")
    return placed.select(*columns).mapInArrow(cut, schema)


def with_offsets(parts: DataFrame) -> DataFrame:
    """Pieces with `offset`, their place in the sequence, in place of `slot`. A sequence has few pieces.

    Drop the ids first where they aren't needed: all columns are moved to bring a sequence together.
    """
    before = Window.partitionBy("sequence_id").orderBy("slot", "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")
