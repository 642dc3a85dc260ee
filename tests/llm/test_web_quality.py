"""The quality classifier on made-up texts: accuracy on texts it has not seen, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerwatch.llm import web_quality


def text(kind: str, seed: int) -> str:
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(pick.randint(30, 200))]
    if kind == "symbols":
        words = [w + "#%&" for w in words]
    if kind == "repeats":
        words = [w for w in words[:9] for _ in range(12)]
    return " ".join(words).capitalize() + "."


def test_bad_texts_are_told_apart_without_bad_examples(spark):
    kinds = {i: "good" if i % 4 else ("symbols", "repeats")[i // 4 % 2] for i in range(2400)}
    rows = [(i, text(kind, i), kind) for i, kind in kinds.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, measures string").repartition(3)
    texts = web_quality.measured(docs, "doc_id", "text").cache()
    good = docs.filter("measures = 'good' and doc_id % 3 = 0").select("doc_id", F.lit("y").alias("measures"))
    model = web_quality.train(texts, good, "doc_id")
    assert abs(model.prior - 0.75) < 0.05
    scored = texts.select("doc_id", web_quality.scores(F.col("measures"), model).alias("score")).filter("doc_id % 3 > 0").collect()
    right = [(r["score"] >= web_quality.THRESHOLD) == (kinds[r["doc_id"]] == "good") for r in scored]
    assert np.mean(right) > 0.98


def test_odd_texts_and_missing_examples_have_scores(spark):
    odd = [None, "", " \n", "x", "東京 東京\n東京", "a" * 1_000_000, "\n\n one", text("good", 1), text("good", 1)]
    texts = web_quality.measured(spark.createDataFrame([(i % 8, t) for i, t in enumerate(odd)], "id long, text string"), "id", "text")
    for good, expected in (([], {0.5}), ([(3,), (7,), (7,), (None,)], None)):
        model = web_quality.train(texts, spark.createDataFrame(good, "id long"), "id")
        found = {r[0] for r in texts.select(web_quality.scores(F.col("measures"), model)).collect()}
        assert all(0 <= s <= 1 for s in found) and (expected is None or found == expected)
    nothing = texts.limit(0)
    model = web_quality.train(nothing, spark.createDataFrame([(1,)], "id long"), "id")
    assert nothing.select(web_quality.scores(F.col("measures"), model)).collect() == []
