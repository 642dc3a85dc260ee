"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before it kept. All but the
last return rows with the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs, packing, quality, simhash, toxicity
from ledgerwatch.llm.common import save
from ledgerwatch.sources.storage import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their hosts."""
    kept = quality.apply_rules(docs).filter("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = jobs.toxicity_model(spark, docs, tables_dir)
    return docs.filter(toxicity.scores(F.col("text"), model) < toxicity.THRESHOLD)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of smallest id, of each group of near-duplicates; one without an id only if none has one."""
    # Rows are told apart by all of their columns, so only wholly equal ones share a key; of these one stays.
    columns = [F.col(c) for c in docs.columns]
    content = F.xxhash64(*columns, *(c.isNull() for c in columns))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", content.alias("content")).alias("key")
    keyed = docs.select(key, "text", F.struct(*columns).alias("row"))
    groups = simhash.near_duplicates(keyed, "key", "text", shingle=4, radius=4)
    first = groups.select(F.col("component_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return packing.with_offsets(packing.pieces(docs, "doc_id", "text", jobs.tokenizer("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
