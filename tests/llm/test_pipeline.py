"""Stages of the corpus pipeline on small rows. All texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwatch.llm import jobs


def test_one_document_of_each_group_of_near_duplicates_stays(spark):
    text = lambda i: " ".join(f"p{i}w{j}" for j in range(60))
    rows = [(1, text(1), "a"), (1, text(1), "a"), (1, text(1), "b"), (2, text(1), "a"), (None, text(1), "a")]
    rows += [(None, text(2), "a"), (None, text(2), "a"), (None, text(2), None), (3, text(3), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(text(1), 1), (text(2), None), (text(3), 3)]


def test_bad_and_toxic_documents_go_and_the_rest_is_packed_whole(spark, tmp_path):
    prose = lambda i: " ".join(f"{w}{i % 37}" for w in ("quiet", "river", "stone", "garden", "lamp") for _ in range(1)) + f" number {i} " + " ".join(f"n{i}x{j}" for j in range(30))
    rows = [(i, prose(i) + (" vile filth scum" if i % 5 == 0 else ""), "en", f"s{i % 3}", "x", "y") for i in range(400)]
    rows += [(1000, "too short", "en", "s0", "x", "y"), (1001, None, None, None, None, None), (1002, "again and " * 200, "en", "s1", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _id string, _key string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).repartition(3)

    good = corpus_pipeline.apply_quality_rules(spark, docs, "")
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == set(range(400))

    spark.range(400).selectExpr("id doc_id", "int(id % 5 = 0) toxic", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.remove_toxic(spark, good, str(tmp_path))
    kept = {r["doc_id"] for r in clean.collect()}
    assert clean.columns == docs.columns and kept == {i for i in range(400) if i % 5}

    pieces = corpus_pipeline.pack(spark, clean, "").collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer("byte_bpe_50k.json"))
    for doc_id in (1, 399):
        own = sorted((r for r in pieces if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(rows[doc_id][1], add_special_tokens=False).ids, 1]
    assert {r["doc_id"] for r in pieces} == kept
