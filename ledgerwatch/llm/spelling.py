"""Spelling variants: words one edit apart, and the frequent form that a rare variant stands for.

Words are compared by their letter counts. One inserted, deleted or replaced letter moves the
counts by a squared distance of at most 2, so a NumPy product of the count matrices of two
blocks of words finds every candidate at once, and only these are compared letter by letter.

A block holds words of one length with equal totals in five groups of letters. An edit changes
the length by one at most and the totals in few ways, so a block meets only its neighbours.
Large blocks are cut into parts of bounded size, and each pair of parts is a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import save

#: Letters of a word; only A-Z have their case ignored.
LETTER = r"[A-Za-z\x{C0}-\x{FF}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Four groups of letters, every fifth one from a, b, c and d on; the fifth group holds all others.
GROUPS = tuple(LOWER[i::5] for i in range(4))
#: Letter counts a word is described by: one for each of a-z, six for all other letters together.
COUNTS = 32
#: Characters in a part of a block, each word counting as 64 at least: 4,096 words of usual length.
PART = 1 << 18

#: What comparing two parts finds.
FOUND = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

_UNIT = np.eye(5, dtype=int)
#: How an edit can change the totals of the five groups; the opposite changes are met from the other side.
SHIFTS = np.array([_UNIT[0] * 0, *_UNIT, *(_UNIT[i] - _UNIT[j] for i in range(5) for j in range(i + 1, 5))]).tolist()


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """`word` and its number of occurrences `n`: maximal runs of letters in whole texts, A-Z in lower case.

    Words have at least `min_letters` letters and `min_count` occurrences. Null texts hold no words.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """A row of COUNTS letter counts for each row of code points."""
    place = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % 6)
    place = place + COUNTS * np.arange(len(letters), dtype=np.int64)[:, None]
    # Squares of these counts are exact in 32 bits for all but very long words.
    exact = np.float32 if letters.shape[1] < 2000 else np.float64
    return np.bincount(place.ravel(), minlength=COUNTS * len(letters)).reshape(-1, COUNTS).astype(exact)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows of `a` and `b` (code points, at most one letter longer) differ by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    before = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= short.shape[1]


def near_rows(a: np.ndarray, b: np.ndarray | None, rows: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and `b` (a word's code points a row) of all words one edit apart; without `b`, each pair within `a` once."""
    other = a if b is None else b
    x, y = letter_counts(a), letter_counts(other)
    # Two more columns on either side make the product |x|^2 + |y|^2 - 2xy, the squared distance.
    x = np.column_stack([-2 * x, (x * x).sum(1), np.ones_like(x[:, 0])])
    y = np.column_stack([y, np.ones_like(y[:, 0]), (y * y).sum(1)]).T.copy()
    found = []
    for start in range(0, len(a), rows):
        close = np.flatnonzero((x[start : start + rows] @ y <= 2).ravel())
        i, j = close // y.shape[1] + start, close % y.shape[1]
        if b is None:
            i, j = i[i < j], j[i < j]
        same = one_edit_apart(a[i], other[j])
        found.append((i[same], j[same]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair of the words in `a` and `b`: structs of all words put together, and their counts `n`."""
    for batch in batches:
        for row in batch.to_pylist():
            sides = [(row[k]["words"], np.array(row[k]["n"]), len(row[k]["words"]) // len(row[k]["n"])) for k in "ab"]
            letters = [np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, size) for text, _, size in sides]
            places = near_rows(letters[0], None if row["within"] else letters[1])
            near = [[text[k : k + size] for k in (own * size).tolist()] for (text, _, size), own in zip(sides, places)]
            counts = [n[own] for (_, n, _), own in zip(sides, places)]
            yield pa.RecordBatch.from_pydict({"word": near[0] + near[1], "near": near[1] + near[0], "near_n": np.append(counts[1], counts[0])}, FOUND)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of different `words` (columns word and n, each word once) that one inserted, deleted
    or replaced letter tells apart: `word`, `near` and `near_n`, in both directions."""
    spark = words.sparkSession
    totals = [F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS]
    block = F.array(*totals, F.length("word") - sum(totals[1:], totals[0]))
    placed = words.select("word", "n", block.alias("block"))
    size = F.ceil(F.count("*") * F.max(F.greatest(F.length("word"), F.lit(64))) / PART)
    blocks = placed.groupBy("block").agg(size.cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = placed.join(blocks, "block").groupBy("block", part.alias("part"))
    # Words of a part have equal lengths, so they can travel as one text.
    parts = parts.agg(F.collect_list(F.struct("word", "n")).alias("_"))
    parts = save(parts.select("block", "part", F.struct(F.array_join("_.word", "").alias("words"), F.col("_.n").alias("n")).alias("words")), "word-blocks")

    own = parts.select("block", F.col("part").alias("i"))
    shift = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in SHIFTS))).alias("shift")
    met = own.select("block", "i", shift).select("*", F.zip_with("block", "shift", lambda x, y: x + y).alias("other"))
    within = F.col("block") == F.col("other")
    met = met.join(parts.select(F.col("block").alias("other"), F.col("part").alias("j")), "other").filter(~within | (F.col("i") <= F.col("j")))

    # These rows are few and each is much work, so the number of tasks must not follow their bytes.
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    left = met.join(parts.select("block", F.col("part").alias("i"), F.col("words").alias("a")), ["block", "i"])
    right = parts.select(F.col("block").alias("other"), F.col("part").alias("j"), F.col("words").alias("b"))
    pairs = left.repartition(tasks, "other", "j").join(right.repartition(tasks, "other", "j").hint("shuffle_merge"), ["other", "j"])
    same = within & (F.col("i") == F.col("j"))
    return pairs.select("a", "b", same.alias("within")).mapInArrow(_compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The form and the root of every word of `words` (columns word and n, each word once).

    `n_near`: words one edit apart. `form`: the most frequent of these (of equal ones the first in
    code-point order) if it is at least `times` as frequent as the word, and `form_n` its count;
    else null. `root`: the last word reached by following forms, which is the word itself without one.
    """
    words = save(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False))
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    )
    judged = save(judged, "word-forms")
    # Each form is `times` as frequent as the last, so chains are short; every pass doubles the steps taken.
    roots = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = save(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "word-roots")
        if roots.filter("_next is not null").isEmpty():
            break
        roots = roots.drop("_next")
    joined = judged.join(roots.drop("_next"), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
