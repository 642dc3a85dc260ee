"""Quality rules for documents: measures of each text, and lines that many documents of a host share.

A line is boilerplate when it stands in many different documents of one host: menus, licence
notices, reused passages. Copies of a document don't make its lines boilerplate, so documents of
equal text count once. Boilerplate lines are removed, and a document that loses most of its text
to this is rejected. All of it is made of built-in expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import WORD

#: A line is boilerplate from this many documents of its host on, and above this share of them.
MIN_DOCUMENTS = 20
MAX_SHARE = 0.1
#: A document is depleted when less than this share of the characters of its lines remains.
MIN_REMAINING = 0.3

MIN_WORDS = 20
WINDOW = 8


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` refers to it and wherever
    Spark moves the expression."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the hash of each window by position.

    Sorting (hash, position) puts equal windows side by side; the positions that have an equal
    neighbour are then swept in order, each adding the words that the one before it did not cover.
    """

    def repeated(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["h"], F.get(ordered, i + 1)["h"]
            return before.eqNullSafe(x["h"]) | after.eqNullSafe(x["h"])

        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))

    def sweep(acc: Column, i: Column) -> Column:
        total = acc["total"] + F.least(F.lit(WINDOW), i - acc["last"])
        return F.struct(i.alias("last"), total.alias("total"))

    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    swept = _let(ordered, lambda o: F.aggregate(repeated(o), start, sweep, lambda acc: acc["total"]))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), swept).otherwise(F.lit(0))


def measures(text: Column) -> Column:
    """A struct of MEASURES (long) and `base_failed` for each text; a null text counts as an empty one.

    `base_failed`: fewer than 20 words, or over 30% of the words in repeated 8-word windows.
    """
    text = F.coalesce(text, F.lit(""))

    def count(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
        windows = F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW))))
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
            _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))),
            _let(windows, _covered),
        )
        return F.struct(*(v.cast("long").alias(k) for k, v in zip(MEASURES, values)))

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        return F.struct(*(m[k].alias(k) for k in MEASURES), failed.alias("base_failed"))

    return _let(_let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), count), judge)


def _lines(docs: DataFrame, text: str, host: str, keys: dict[str, Column]) -> DataFrame:
    """A row per line with a word: `keys`, `host` and `line` (hashes), its characters and its
    place `at` in the text."""

    def read(line: Column, at: Column) -> Column:
        normal = F.xxhash64(F.lower(F.trim(line)))
        return F.struct(normal.alias("line"), F.length(line).alias("chars"), line.rlike(WORD).alias("worded"), at.alias("at"))

    read_lines = F.transform(F.split(F.col(text), "\n"), read)
    split = docs.select(F.xxhash64(host).alias("host"), *(c.alias(k) for k, c in keys.items()), F.inline(read_lines))
    return split.filter("worded").drop("worded")


def _keys(text: str, doc_id: str, host: str) -> dict[str, Column]:
    """What tells documents apart, also where ids are null or repeated."""
    return {"_id": F.col(doc_id), "_content": F.xxhash64(text, host)}


def boilerplate(
    docs: DataFrame, text: str, host: str, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE
) -> DataFrame:
    """Hashes (host, line) of the lines that at least `min_documents` different documents of a
    host and more than `max_share` of its different documents hold. Rows without a host form one host."""
    content = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_content")
    seen = _lines(docs, text, host, {"_content": content}).select("host", "line", "_content").distinct()
    often = seen.groupBy("host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") >= min_documents)
    hosts = docs.select(F.xxhash64(host).alias("host"), content).distinct().groupBy("host").agg(F.count("*").alias("all"))
    return often.join(hosts, "host").filter(F.col("documents") > max_share * F.col("all")).select("host", "line")


def _losses(docs: DataFrame, doc_id: str, text: str, host: str, limits: dict) -> DataFrame:
    """Per document with boilerplate: its keys, the lines it loses and their characters."""
    lines = _lines(docs, text, host, _keys(text, doc_id, host))
    lost = lines.join(boilerplate(docs, text, host, **limits), ["host", "line"])
    once = lost.groupBy("_id", "_content", "at").agg(F.first("line").alias("line"), F.first("chars").alias("chars"))
    return once.groupBy("_id", "_content").agg(F.collect_set("line").alias("_lost"), F.sum("chars").alias("_lost_chars"))


def apply_rules(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_remaining: float = MIN_REMAINING,
    **limits: float,
) -> DataFrame:
    """`docs` with the fields of `measures`, `clean_text` and `kept`; columns of these names are replaced.

    `clean_text`: the text without its host's boilerplate lines. `kept`: not `base_failed`, and
    at least `min_remaining` of the characters remain. Null texts count as empty (their clean
    text stays null); null ids and hosts are values like others, and repeated rows get equal
    verdicts. `limits` go to `boilerplate`.
    """
    keys = _keys(text, doc_id, host)
    own_text = F.col("row")[text]
    own_chars = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "\n", ""))
    # The row travels as one value, so that its columns can have any names.
    measured = docs.select(
        F.struct(*docs.columns).alias("row"),
        measures(F.col(text)).alias("measured"),
        keys["_id"].alias("id"),
        keys["_content"].alias("content"),
        own_chars.alias("chars"),
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
    joined = measured.join(_losses(docs, doc_id, text, host, limits), same, "left")
    left = F.filter(F.split(own_text, "\n"), lambda x: ~F.array_contains("_lost", F.xxhash64(F.lower(F.trim(x)))))
    remaining = F.col("chars") - F.coalesce("_lost_chars", F.lit(0)) >= min_remaining * F.col("chars")
    found = {k: F.col("measured")[k] for k in (*MEASURES, "base_failed")}
    found["clean_text"] = F.when(F.col("_lost").isNull(), own_text).otherwise(F.array_join(left, "\n"))
    found["kept"] = ~F.col("measured.base_failed") & remaining
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in found]
    return joined.select(*kept, *(value.alias(name) for name, value in found.items()))
