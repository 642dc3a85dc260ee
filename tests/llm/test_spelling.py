"""Spelling variants against a plain comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(w, v) == 1] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(5)
    counts = Counter({"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "éabcdefghi": 2000, "ébcdefghi": 200})
    for _ in range(400):  # short alphabets make many near words, swapped letters and ties
        word = "".join(pick.choices("abéüz", k=pick.randint(7, 9)))
        counts[word] = pick.choice([2, 3, 30, 300])
    words = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("near", F.lit("x")).repartition(3)
    got = spelling.group_variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == expected(counts)


def test_large_blocks_are_cut_and_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 64 * 7)
    counts = {"".join(reversed(f"{i:07b}")).translate({48: "a", 49: "f"}): i + 1 for i in range(128)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling.group_variants(words).collect())) == expected(counts)


def test_very_long_words_are_compared_exactly():
    long = "a" * 50_000
    words = [long, long[:-1] + "b", long[:-2] + "bb"]
    points = np.array(words).view(np.uint32).reshape(3, -1)
    assert sorted(zip(*(side.tolist() for side in spelling.near_rows(points, None)))) == [(0, 1), (1, 2)]


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Straßen-Straßen STRAßEN", "ÉCOLIERS Écoliers écoliers", "shorty shorty", "x" * 100_000, "x" * 100_000 + "1"]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"straßen": 3, "Écoliers": 2, "x" * 100_000: 2}  # only A-Z have their case ignored
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).collect() == []
