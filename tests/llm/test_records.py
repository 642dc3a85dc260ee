"""Chat logs, web archives and vectors against brute force, on small rows. All content is made up."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import chat, vectors, warc
from ledgerwatch.sources.storage import new_table_dir

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string, loss int"


def test_events_fold_into_the_final_messages(spark):
    rows = [
        (1, 5, 2, "delta", "assistant", "wor"),
        (1, 1, 1, "delta", "user", "hello "),
        (1, 2, 1, "delta", None, "there"),
        (1, 3, 1, "edit", "user", "hi "),
        (1, 4, 1, "delta", "user", "you"),
        (1, 6, 2, "regenerate", "assistant", None),
        (1, 7, 2, "delta", "assistant", "fine"),
        (1, 8, 2, "delta", "assistant", None),
        (2, 1, 1, "regenerate", None, None),
        (None, 1, 1, "delta", "user", "no conversation"),
    ]
    folded = chat.fold(spark.createDataFrame([(*r, 0) for r in rows], EVENTS)).orderBy("conv_id", "seq")
    assert [tuple(r)[0:1] + tuple(r)[3:] for r in folded.collect()] == [
        (None, "user", "no conversation"),
        (1, "user", "hi you"),
        (1, "assistant", "fine"),
        (2, "", ""),
    ]


def test_any_text_survives_the_template(spark):
    texts = ["", "\\", "\\\\|>", "<|>\n", "<|/|>\n", "<|assistant|>\n", "<\\|>", "<", "|>", "a<|b|>c", "<|", "\\<\\|\\>", "$1 \\n", "<<|>>\n\n"]
    roles = ["user", "assistant", "a<", "|>\n", "", "\\", "/"]
    rows = [(i % 4, i, i, "delta", roles[i % len(roles)], t, 0) for i, t in enumerate(texts * 2)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, EVENTS))
    found = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), "segments", "formatted").collect()
    assert len(found) == 4
    for r in found:
        own = [(x[4], x[5]) for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert sum(s["loss"] for s in r["segments"]) == sum(role == "assistant" for role, _ in own)
    assert chat.digest(chat.format_conversations(spark.createDataFrame([], EVENTS))).count() == 0


def as_record(payload: str) -> str:
    """A whole record, to stand inside a page."""
    return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n"


@pytest.mark.parametrize("part", ["128m", "4k"])
def test_pages_come_back_from_archives(spark, part):
    htmls = [None, "", "<p>one</p>", "<p>one</p>", "", "x" * 3000, "é\r\n\r\nü", "WARC/1.1\r\n", as_record("trap") * 3, "a" + as_record("b") + "c"]
    rows = [(i, f"http://example.org/{i}\r\nX-Bad: 1", h, "extra") for i, h in enumerate(htmls * 3)] + [(None, None, "<p>one</p>", "extra")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    path = new_table_dir(spark, "archives")
    warc.write_archives(pages, path, "page_id", "url", "html")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    try:
        found = sorted(map(tuple, warc.read_pages(warc.open_archives(spark, path)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first: dict[str, int] = {}
    want = []
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        source = None if i is None else first.setdefault(html or "", i)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        stored = source == i
        want.append((i, len(raw), digest, "response" if stored else "revisit", None if stored else source, bytearray(raw) if stored else None))
    assert found == sorted(want, key=repr)


def test_small_payloads_are_always_stored(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    path = new_table_dir(spark, "archives")
    warc.write_archives(pages, path, "page_id", "url", "html", min_revisit=3)
    found = warc.read_pages(warc.open_archives(spark, path)).select("page_id", "refers_to").collect()
    assert {tuple(r) for r in found} == {(1, None), (2, None), (3, None), (4, 3)}


def test_pages_that_share_an_id_are_all_kept(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (2, None)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    path = new_table_dir(spark, "archives")
    warc.write_archives(pages, path, "page_id", "url", "html")
    found = warc.read_pages(warc.open_archives(spark, path)).collect()
    shown = list((r["page_id"], r["record_type"], r["refers_to"], bytes(r["payload"]).decode() if r["payload"] is not None else None) for r in found)
    assert sorted(shown, key=repr) == sorted(
        [
            (1, "response", None, "a"),
            (2, "revisit", 1, None),
            (2, "response", None, "b"),
            (2, "response", None, "b"),
            (3, "revisit", 2, None),
            (2, "response", None, ""),
        ],
        key=repr,
    )


def test_nearest_vectors_reach_the_recall_and_keep_ties_in_order(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST", 60)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 1500)] + 0.5 * rng.normal(size=(1500, 16))).round(3)
    points[100:500] = points[100]  # one vector many times
    rows = [(i, p.tolist(), "extra") for i, p in enumerate(points)]
    odd = [(2000, None, "e"), (2020, [0.0] * 16, "e"), (2040, [float("nan")] * 16, "e"), (2060, [None] * 16, "e"), (None, [1.0] * 16, "e")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(3)
    found: dict[int, list] = {}
    for r in vectors.search(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        scores = points @ points[q]
        want = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        hits += len({i for i, _ in got} & set(want))
        assert all(s == pytest.approx(scores[i]) for i, s in got)
        assert len(got) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert vectors.search(table.limit(0), F.lit(True), "vec_id", "embedding").count() == 0


def test_different_vectors_of_equal_score_are_ranked_by_id(spark):
    rng = np.random.default_rng(6)
    points = np.unique(rng.integers(0, 2, (400, 12)), axis=0)[1:]
    points = points[rng.permutation(len(points))].astype(float)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in vectors.search(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding", k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for q, got in found.items():
        assert got == [i for i in np.lexsort((np.arange(len(points)), -(points @ points[q]))) if i != q][:5]
    assert sorted(found) == list(range(0, len(points), 20))


def test_neighbours_are_found_among_many_lists_of_vectors_without_structure(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST", 50)
    points = np.random.default_rng(8).normal(size=(2000, 24))
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vectors.search(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding").groupBy("query_id").agg(F.collect_list("vec_id"))
    hits = sum(len(set(np.argsort(-(points @ points[q]))[1:21]) & set(near)) for q, near in found.collect())
    assert hits >= 0.9 * 20 * 100
