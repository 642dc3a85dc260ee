"""Jobs over the text tables `documents`, `pages`, `embeddings` and `labels`; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, language_model, packing, quality, sharding, simhash, toxicity, vectors, warc, web_quality
from ledgerwatch.llm.common import save
from ledgerwatch.sources.storage import new_table_dir, read_table

SHARDS = sharding.grid(regions=4, racks=2, shards=2)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document on one of 16 shards, and where it would be with one shard more."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sizes, "doc_id", SHARDS)
    grown = sharding.place(F.col("doc_id"), sharding.extend(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    parts = packing.pieces(docs, "doc_id", "text", tokenizer("byte_bpe_50k.json"))
    return packing.with_offsets(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and hash of every document's token ids, and the hash of the text they decode to."""
    docs, path = read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json")
    ids = docs.select("doc_id", bpe.encode(spark, F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    path = new_table_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    return warc.read_pages(warc.open_archives(spark, path)).drop("payload")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document (4-word shingles) and its group within 4 bits."""
    docs = read_table(spark, tables_dir, "documents")
    linked = simhash.near_duplicates(docs, "doc_id", "text", shingle=4, radius=4)
    return linked.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.apply_rules(read_table(spark, tables_dir, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, "base_failed", "kept")


def remainder(doc_id: str, parts: int) -> Column:
    """A fixed part of the ids, by which documents are held out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """The classifier trained on the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").filter(remainder("doc_id", 4) != 2)
    return toxicity.train(docs, labels, "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from a classifier that has not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vectors.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, "vec_id", "embedding")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under models that have not seen the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    scored = language_model.score(docs, "doc_id", "text", remainder("doc_id", 7) != 2)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), *columns)


def document_web_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from good ones that aren't held out and from unlabelled text."""
    texts = save(web_quality.measured(read_table(spark, tables_dir, "documents"), "doc_id", "text"), "text-measures")
    good = read_table(spark, tables_dir, "labels").filter("quality = 1").filter(remainder("doc_id", 5) != 0)
    model = web_quality.train(texts, good, "doc_id")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    scored = texts.select("doc_id", held_out.alias("held_out"), web_quality.scores(F.col("measures"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= web_quality.THRESHOLD).cast("int"))
