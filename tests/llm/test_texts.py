"""Operators on texts against brute force, on small rows with odd ones among them. All texts are made up."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import bpe, language_model, packing, quality, sharding, simhash, toxicity

PROSE = "the quick brown fox jumps over one lazy dog while seven grey geese watch from their quiet pond near old mill"
ODD = [
    None,
    "",
    " ",
    "one",
    "  two  spaces\tand\ttabs \n\n new lines ",
    "don't I'LL 's 't it ' s <|endoftext|> x<|startoftext|>y",
    "Ünï cödé ǅ 東京 １２ 　 x\x85y\xa0z \x1c q é",
    "a" * 3000,
    PROSE,
    PROSE,
    PROSE.upper(),
    f"{PROSE}\n{PROSE}\nend",
    " ".join(f"w{i % 997}" for i in range(9000)),
]
SCHEMA = "doc_id long, text string, source string, shard string, code string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with a repeated row, a null id, and columns named like those of results."""
    rows = [(i, t, "a" if i % 2 else None, "x", "y", "z") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[8], (None, PROSE, "a", "x", "y", "z")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_shards_have_gapless_slots_and_grow_into_the_new_shard_only(spark):
    tree = sharding.grid(2, 2, 2)
    keys = spark.range(4000).withColumn("slot", F.lit("old")).union(spark.createDataFrame([(None, "n")] * 3, "id long, slot string"))
    grown = sharding.place(F.col("id"), sharding.extend(tree))
    rows = sharding.assign_shards(keys, "id", tree).withColumn("grown", grown).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 8 and min(map(len, slots.values())) > 400
    assert 350 < sum(r["grown"] == 8 for r in rows) < 540
    assert len({r["shard"] for r in rows if r["id"] is None}) == 1


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_rack(spark):
    before = sharding.grid(2, 2, 2)
    after = [sharding.Shard(s.shard, s.region, s.rack, 3.0 if s.shard == 0 else 1.0) for s in before]
    moved = spark.range(3000).select(sharding.place(F.col("id"), before).alias("a"), sharding.place(F.col("id"), after).alias("b"))
    pairs = {(r["a"], r["b"]) for r in moved.filter("a <> b").collect()}
    region, rack = (lambda s: s // 4), (lambda s: s // 2)
    assert pairs
    for a, b in pairs:
        # Across regions only into the heavier one, across its racks only into the heavier one.
        assert region(b) == 0
        assert region(a) == 1 or rack(b) == 0 or rack(a) == rack(b)


def test_packed_pieces_give_back_every_id(spark, docs, nothing):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.with_offsets(packing.pieces(docs, "doc_id", "text", path, size=1024)).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["doc_id"] not in (8, None):
            texts[r["doc_id"]].append((r["start"], r["ids"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    for i, text in enumerate(ODD):
        if i != 8:
            want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
            assert np.frombuffer(b"".join(x for _, x in sorted(texts[i])), "<u4").tolist() == want
    assert packing.pieces(nothing, "doc_id", "text", path).count() == 0


def test_packing_plan_places_every_piece_once_within_a_sequence():
    rng = np.random.default_rng(3)
    histogram = np.bincount(np.append(rng.integers(1, 257, 3000), np.full(2000, 180)), minlength=257)
    plan, load = packing.Plan(histogram), Counter()
    for length in range(1, 257):
        for rank in range(histogram[length]):
            sequence, head = plan.place(length, rank)
            load[sequence] += head
            load[sequence + 1] += length - head
    assert max(load.values()) <= 256
    assert sum(load.values()) / 256 / plan.all_sequences > 0.99


def test_non_negative_least_squares_meets_the_optimality_conditions():
    rng = np.random.default_rng(5)
    matrix, target = rng.random((12, 30)) - 0.3, rng.random(12)
    x = packing.non_negative_least_squares(matrix, target)
    slope = matrix.T @ (matrix @ x - target)
    assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope[x > 0]).max() < 1e-6


def test_codec_equals_the_library(spark, docs, nothing):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coded = docs.select("text", bpe.encode(spark, F.col("text"), path).alias("ids"))
    for text, ids, back in coded.select("text", "ids", bpe.decode(spark, F.col("ids"), path)).collect():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert back == library.decode(want, skip_special_tokens=False)
    assert nothing.select(bpe.encode(spark, F.col("text"), path)).count() == 0


def test_overlapping_pairs_merge_as_in_the_library():
    path = tokenizer("word_bpe_49k.json")
    texts = ["a" * n for n in range(12)] + ["ha" * 500, "!!!!!!!", "aa aaa<|endoftext|>aaaa", "\n", "e\u0301\x1c\u0130"]
    ids = [np.frombuffer(x, "<u4").tolist() for x in bpe.Codec(bpe.read_definition(path)).encode(texts)]
    assert ids == [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def brute_fingerprint(text: str | None) -> int:
    own = words(text)
    runs = [b" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_have_brute_force_fingerprints_and_groups(spark, docs, nothing):
    rows = simhash.near_duplicates(docs, "doc_id", "text", 4, 4).collect()
    codes = {i: brute_fingerprint(t) for i, t in enumerate(ODD)}
    group = {i: min(j for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4) for i in codes}
    assert len(rows) == len(ODD) + 2
    for r in rows:
        i = 8 if r["doc_id"] is None else r["doc_id"]
        assert (r["code"] % (1 << 64), r["component_id"]) == (codes[i], group[i])
    assert simhash.near_duplicates(nothing, "doc_id", "text", 4, 4).count() == 0


def test_links_connect_all_codes_within_the_radius(spark):
    rng = np.random.default_rng(11)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = {int(c) for c in centres}
    for c in centres[:20]:  # chains and clouds of similar codes
        for _ in range(30):
            c ^= np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 63, rng.integers(1, 6), dtype=np.uint64))
            codes.add(int(c))
    ordered = sorted(codes)
    name = {c: c for c in ordered}

    def top(c: int) -> int:
        while name[c] != c:
            c = name[c]
        return c

    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if (a ^ b).bit_count() <= 4:
                x, y = sorted((top(a), top(b)))
                name[y] = x
    edges = simhash.near_codes(spark.createDataFrame([(c,) for c in ordered], "code long"), 4)
    roots = {r["node"]: r["root"] for r in simhash.components(edges).collect()}
    assert {c: roots.get(c, c) for c in ordered} == {c: top(c) for c in ordered}


def test_quality_measures_equal_brute_force(docs, nothing):
    for r in quality.apply_rules(docs).collect():
        text = r["text"] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        covered = {j for i in range(len(own) - 7) if runs[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[k] for k in quality.MEASURES) == want
        assert r["base_failed"] == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
        assert r["kept"] == (not r["base_failed"])
    assert quality.apply_rules(nothing).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "all of these pages belong to a made-up publisher of the test and say so at some length in every one of them"
    own = lambda i: " ".join(f"p{i}w{j}" for j in range(25))
    rows = [(i, f"{own(i)}\n{notice}\n{own(i + 1000)}", "h") for i in range(30)]  # text around a notice
    rows += [(100 + i, f"p{i}\n{notice}\n{notice}\n{notice}\nq{i}", "h") for i in range(5)]  # hardly more than notices
    rows += [(200 + i, f"{own(5000)}\n{own(5001)}", "h") for i in range(60)]  # copies of one document
    judged = {r["doc_id"]: r for r in quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert judged[3]["clean_text"] == f"{own(3)}\n{own(1003)}"
    assert {i for i, r in judged.items() if not r["kept"]} == {100 + i for i in range(5)}
    assert judged[210]["clean_text"] == rows[-1][1]


def test_boilerplate_is_counted_by_documents(spark):
    own = lambda i: " ".join(f"p{i}w{j}" for j in range(25))
    notice = "\n".join(f"line {i} of a made-up notice that every page of the test repeats" for i in range(3))
    rows = [(i, f"{own(i)}\n{notice}\n{own(i + 1000)}", "h") for i in range(30)]
    rows += [(100 + i, f"{own(i + 2000)}\n{own(i + 3000)}", "h") for i in range(30)]
    song = "\n".join(f"{own(i + 4000)}\na made-up refrain of one song" for i in range(30))
    rows.append((200, song, "h"))
    judged = quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    clean = {r["doc_id"]: r["clean_text"] for r in judged.collect()}
    assert clean == {i: f"{own(i)}\n{own(i + 1000)}" if i < 30 else t for i, t, _ in rows}


def test_copies_do_not_hide_boilerplate(spark):
    own = lambda i: " ".join(f"p{i}w{j}" for j in range(25))
    rows = [(i, f"{own(i)}\na made-up notice of the test\n{own(i + 1000)}", "h") for i in range(30)]
    rows += [(100 + i, own(5000), "h") for i in range(400)]  # copies of one document
    judged = quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("doc_id < 100")
    assert {r["doc_id"]: r["clean_text"] for r in judged.collect()} == {i: f"{own(i)}\n{own(i + 1000)}" for i in range(30)}


def test_classifier_finds_held_out_toxic_texts(spark, nothing):
    rng = np.random.default_rng(2)
    syllables = ["ba", "do", "ki", "mu", "re", "sa", "to", "vi", "wen", "zor"]
    word = lambda: "".join(rng.choice(syllables, 3))
    rows = []
    for i in range(600):
        own = [word() for _ in range(40)]
        if i % 4 == 0:
            own[7] = own[20] = "nastyword"  # stands for an insult
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").filter("doc_id < 400").union(spark.createDataFrame([(None, 1), (5, None)], "a long, b int"))
    model = toxicity.train(table.select("doc_id", "text"), labels, "doc_id", "text", "toxic")
    rest = table.filter("doc_id >= 400").select("toxic", toxicity.scores(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= toxicity.THRESHOLD) == r["toxic"] for r in rest]) > 0.97
    assert 0 <= model.score(None) == model.score("") <= 1
    assert toxicity.train(nothing, labels, "doc_id", "text", "toxic").score("x") < 0.01


def brute_mixture(train: list[bytes], context: bytes, byte: int, depth: int) -> float:
    """The probability of a byte by context-tree weighting, from its definition, for contexts seen in training."""
    from math import lgamma

    def code_length(zeros: int, ones: int) -> float:
        return np.exp(lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - 2 * lgamma(0.5))

    seen = defaultdict(lambda: [0, 0])
    for text in train:
        padded = b"\n" * depth + text + b"\n"
        for i in range(depth, len(padded)):
            for d in range(depth + 1):
                for bit in range(8):
                    seen[padded[i - d : i], bit, padded[i] >> (8 - bit)][padded[i] >> (7 - bit) & 1] += 1

    def weighted(c: bytes, bit: int, prefix: int) -> float:
        alone = code_length(*seen[c, bit, prefix]) if (c, bit, prefix) in seen else 1.0
        if len(c) == depth:
            return alone
        longer = [k for k in list(seen) if k[1:] == (bit, prefix) and len(k[0]) == len(c) + 1 and k[0].endswith(c)]
        return 0.5 * alone + 0.5 * float(np.prod([weighted(k[0], bit, prefix) for k in longer]))

    chance = 1.0
    for bit in range(8):
        prefix, one = byte >> (8 - bit), byte >> (7 - bit) & 1
        mixed = None
        for d in range(depth, -1, -1):
            c = context[len(context) - d :]
            if (c, bit, prefix) not in seen:
                continue
            counts = seen[c, bit, prefix]
            estimate = (counts[one] + 0.5) / (sum(counts) + 1)
            own = 0.5 * code_length(*counts) / weighted(c, bit, prefix)
            mixed = estimate if mixed is None else own * estimate + (1 - own) * mixed
        chance *= mixed
    return chance


def test_context_tree_weighting_equals_its_definition():
    train, depth = [b"abab", b"abc", b"ba"], 2
    keys, counts = np.unique(language_model.grams(train, depth)[0], return_counts=True)
    for key, value in zip(keys.tolist(), language_model.weigh(keys, counts, depth)):
        raw = key.to_bytes(3, "big")
        assert 10**value == pytest.approx(brute_mixture(train, raw[:2], raw[2], depth), rel=1e-6)


def test_probabilities_after_any_context_add_up_to_one():
    keys, counts = np.unique(language_model.grams([b"abracadabra"], 2)[0], return_counts=True)
    for context in (b"ab", b"zz"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        table = np.unique(np.concatenate([keys, every]))
        filled = np.zeros(len(table), np.int64)
        filled[np.searchsorted(table, keys)] = counts
        assert (10 ** language_model.weigh(table, filled, 2)[np.searchsorted(table, every)]).sum() == pytest.approx(1)


def test_language_model_counts_tokens_of_training_texts_only(docs, nothing):
    train = [t for i, t in enumerate(ODD) if i % 3] + [PROSE]
    seen = Counter(w for t in train for w in [*words(t), b"\n"])
    total, distinct = sum(seen.values()), len(seen)
    rows = language_model.score(docs, "doc_id", "text", F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        own = [*words(PROSE if r["doc_id"] is None else ODD[r["doc_id"]]), b"\n"]
        want = sum(np.log10((seen[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(want)
        assert r["score"] < 0 and r["learnt"] == (r["doc_id"] is not None and r["doc_id"] % 3 != 0)
    assert language_model.score(nothing, "doc_id", "text", F.lit(True)).count() == 0


def test_scores_do_not_depend_on_sizes(spark, monkeypatch):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(PROSE.split(), 40)) for _ in range(60)]
    train, own = [t.encode() for t in texts[:40]], [t.encode() for t in texts]
    keys = np.unique(language_model.grams(own, language_model.DEPTH)[0])
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, np.searchsorted(keys, language_model.grams(train, language_model.DEPTH)[0]), 1)
    chances = language_model.weigh(keys, counts, language_model.DEPTH)
    # Every size above which data is divided is far exceeded.
    for name, value in list(vars(language_model).items()):
        if name.isupper() and isinstance(value, int) and value > 1000:
            monkeypatch.setattr(language_model, name, 300)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scores = {r["doc_id"]: r["score"] for r in language_model.score(table, "doc_id", "text", F.col("doc_id") < 40).collect()}
    for i, text in enumerate(own):
        want = chances[np.searchsorted(keys, language_model.grams([text], language_model.DEPTH)[0])].sum()
        assert scores[i] == pytest.approx(want, rel=1e-5)
