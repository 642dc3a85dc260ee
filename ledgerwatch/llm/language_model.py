"""Scores of documents under a byte-level language model: context-tree weighting.

Each byte is coded as eight binary choices. For every context, the bytes before it from none up to
`depth`, and every choice within a byte, the corpus says how often it was 0 and 1. Such counts
give Krichevsky-Trofimov estimates, and context-tree weighting mixes the estimates of all depths by
how well each would have coded the corpus. A choice depends only on the last few bytes, so
the model is a table with one log-probability for each run of bytes that occurs (a gram). The table
stays in Spark, whatever its size: each block of texts is scored with the grams that occur in it.

A text is its words, ASCII letters in lower case, with a space between them and a line
break at the end. A unigram model of the same words is scored beside it for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import batch_rows, save

#: Longest context in bytes.
DEPTH = 5
#: Bytes by which contexts are shortened in one group.
SPAN = 2
#: Grams in a group on average; sets how many groups there are.
GROUP_ROWS = 50_000
#: Bytes of text in a block, which is scored with the grams and words that occur in it.
BLOCK = 32 << 20
#: Bytes of text that are handled at once, and for which the table of grams gets another part.
CHUNK = 4 << 20
#: Bytes of text whose grams are counted or looked up at once.
COUNTED = 1 << 20
#: Texts that a task receives at once.
SENT_TEXTS = 1000
#: Words that a task hands back at once.
SENT = 1 << 15

END = b"\n"


def words_of(text: str | None) -> bytes:
    """The words of a text as the models see them, without the end."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and their ends, the byte with the `depth` before it as one number
    (before a text stand line breaks); and where each text starts among them."""
    joined = b"".join(END * depth + t + END for t in texts)
    raw = np.frombuffer(joined, np.uint8)
    keys = np.zeros(max(0, len(raw) - depth), np.uint64)
    for i in range(depth + 1):
        keys = (keys << np.uint64(8)) | raw[i : i + len(keys)]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    # Runs that reach from one text into the next are left out.
    return keys[np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * depth, sizes)], starts


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x > 0, by Stirling's series eight steps further up."""
    y = x + 8
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - below


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with the sums of their counts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _merge(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of distinct ascending keys and their counts as one."""
    keys, counts = map(np.concatenate, zip(a, b))
    order = np.argsort(keys, kind="stable")  # quick for two ascending parts
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts)


def _last(keys: np.ndarray, size: int) -> np.ndarray:
    """The last `size` bytes of each gram."""
    return keys & np.uint64((1 << 8 * size) - 1)


class Level:
    """Grams with contexts of one length: distinct ascending keys, their counts and, unless these are the
    longest contexts, the summed log-probabilities of the next longer ones for each of the eight choices."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, longer: np.ndarray | None = None):
        self.keys, self.counts, self.longer = keys, counts.astype(np.float64), longer

    def nodes(self, bit: int) -> np.ndarray:
        """The number of the choice (a context and the bits before `bit`) that each gram takes part in."""
        prefix = self.keys >> np.uint64(bit + 1)
        return np.cumsum(np.concatenate([[False], prefix[1:] != prefix[:-1]]))

    def weighted(self, bit: int) -> tuple[np.ndarray, ...]:
        """`nodes`, and for each choice: ones, all, and log-probabilities by its own estimate and mixed."""
        node = self.nodes(bit)
        one = (self.keys >> np.uint64(bit)) & np.uint64(1) == 1
        ones, both = np.bincount(node, self.counts * one), np.bincount(node, self.counts)
        alone = log_gamma(ones + 0.5) + log_gamma(both - ones + 0.5) - log_gamma(both + 1) - np.log(np.pi)
        if self.longer is None:
            return node, one, ones, both, alone, alone
        longer = np.zeros(len(both))
        longer[node] = self.longer[:, bit]
        # Half of the weight on this context, half on the longer ones.
        return node, one, ones, both, alone, np.logaddexp(alone, longer) + np.log(0.5)

    def shorter(self, size: int) -> Level:
        """The level of the last `size` bytes, one fewer than here. Needs all grams of each shorter context."""
        keys, up = np.unique(_last(self.keys, size), return_inverse=True)
        short = Level(keys, np.bincount(up, self.counts), np.zeros((len(keys), 8)))
        for bit in range(8):
            node, *_, weighted = self.weighted(bit)
            above = short.nodes(bit)
            parent = np.zeros(len(weighted), np.int64)
            parent[node] = above[up]
            short.longer[:, bit] = np.bincount(parent, weighted)[above]
        return short

    def mix(self, state: np.ndarray) -> np.ndarray:
        """The state of each gram after this level, from that after the shorter contexts (see START)."""
        out = np.empty_like(state)
        for bit in range(8):
            node, one, ones, both, alone, weighted = self.weighted(bit)
            estimate = np.where(one, ones[node] + 0.5, (both - ones)[node] + 0.5) / (both[node] + 1)
            own = 1.0 if self.longer is None else np.exp(np.log(0.5) + alone - weighted)[node]
            done, left, chance = state[:, 0, bit], state[:, 1, bit], state[:, 2, bit]
            out[:, 0, bit] = done + left * own * estimate
            out[:, 1, bit] = left * (1 - own)
            out[:, 2, bit] = np.where(both[node] > 0, done + left * estimate, chance)
        return out


#: State before any context, for each of the eight choices: the part of the probability that is mixed already,
#: the weight left for longer contexts, and the probability if no longer context has counts.
START = np.repeat([[[0.0], [1.0], [0.5]]], 8, axis=2)


def descend(level: Level, depth: int, top: int, keys: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The state of each gram of `level` (contexts of `depth` bytes) from the `state` of the grams `keys`,
    whose contexts have one byte fewer than `top`."""
    levels = [level]
    for size in range(depth, top, -1):
        levels.append(levels[-1].shorter(size))
    for size, own in enumerate(reversed(levels), top):
        state = own.mix(state[np.searchsorted(keys, _last(own.keys, size))])
        keys = own.keys
    return state


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the bytes before it.

    `keys` are distinct and ascending; a count of 0 is a gram that was not learnt from. Contexts
    without counts leave the choice to the shorter ones.
    """
    return np.log10(descend(Level(keys, counts), depth, 0, np.zeros(1, np.uint64), START)[:, 2]).sum(axis=1)


def _pack(rows: np.ndarray) -> pa.Array:
    """Each row of numbers as one binary value."""
    flat = np.ascontiguousarray(rows).reshape(len(rows), math.prod(rows.shape[1:]))
    ends = np.arange(len(flat) + 1, dtype=np.int32) * (flat.shape[1] * flat.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(ends), pa.py_buffer(flat)])


def _unpack(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _level(rows: pa.Table) -> Level:
    """A level from its rows (gram, n and, for all but the longest contexts, longer)."""
    rows = rows.sort_by("gram")
    longer = _unpack(rows["longer"], "f8").reshape(-1, 8) if "longer" in rows.column_names else None
    return Level(rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy(), longer)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the table of grams that each gram is in."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) % parts


def learn(found: DataFrame, depth: int, parts: int) -> DataFrame:
    """The log-probability of every gram of `found` (gram, n): part, gram, chance.

    Contexts are shortened by SPAN bytes at a time, where all grams that share the shorter context
    meet, and the results go back from the shortest contexts to the longest in the same groups.
    """
    groups = found.count() // GROUP_ROWS + 1

    def by_context(rows: DataFrame, size: int):
        context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * size) - 1))
        return rows.groupBy(F.pmod(F.xxhash64(context), F.lit(groups)).alias("group"))

    def shorten(size: int):
        def run(rows: pa.Table) -> pa.Table:
            level = _level(rows)
            for i in range(size, size - SPAN, -1):
                level = level.shorter(i)
            return pa.table({"gram": level.keys.astype(np.int64), "n": level.counts.astype(np.int64), "longer": _pack(level.longer)})

        return run

    def state(size: int, top: int):
        def run(rows: pa.Table, above: pa.Table) -> pa.Table:
            level, above = _level(rows), above.sort_by("gram")
            keys, start = above["gram"].to_numpy().astype(np.uint64), _unpack(above["state"], "f8").reshape(-1, 3, 8)
            found = descend(level, size, top, keys, start) if len(rows) else np.zeros((0, 3, 8))
            grams = pa.array(level.keys.astype(np.int64))
            if size < depth:
                return pa.table({"gram": grams, "state": _pack(found)})
            chance = np.log10(found[:, 2]).sum(axis=1).astype(np.float32)
            return pa.table({"part": _part(level.keys, parts), "gram": grams, "chance": chance})

        return run

    levels = [(depth, found)]
    while levels[-1][0] >= SPAN:
        size, rows = levels[-1]
        shorter = by_context(rows, size - SPAN).applyInArrow(shorten(size), "gram long, n long, longer binary")
        levels.append((size - SPAN, save(shorter, "contexts")))
    schema = lambda size: "gram long, state binary" if size < depth else "part long, gram long, chance float"
    # The shortest contexts have at most one byte, so these are at most 256 ** 2 grams.
    above, result = -1, found.sparkSession.createDataFrame([(0, bytearray(START.tobytes()))], "gram long, state binary")
    while levels:
        size, rows = levels.pop()
        pairs = by_context(rows, max(above, 0)).cogroup(by_context(result, max(above, 0)))
        result = save(pairs.applyInArrow(state(size, above + 1), schema(size)), "chances")
        above = size
    return result


def _slices(texts: list[bytes], size: int = CHUNK) -> Iterator[list[bytes]]:
    """The texts in parts of about `size` bytes."""
    ends = np.cumsum([len(t) + 1 for t in texts]) // size
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)


def _count(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of the texts and how often each occurs."""
    found = []
    for part in _slices(texts, COUNTED):
        keys = np.sort(grams(part, depth)[0])
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        found.append((keys[starts], np.diff(starts, append=len(keys))))
        # Tables of like size become one, so that few are kept and each gram is moved few times.
        while len(found) > 1 and len(found[-2][0]) < 2 * len(found[-1][0]):
            found.append(_merge(found.pop(), found.pop()))
    while len(found) > 1:
        found.append(_merge(found.pop(), found.pop()))
    return found[0] if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts and their ends as places in a list of distinct words, where each text
    starts among them, and that list. Equal texts in equal order always give the same."""
    codes, sizes, words, before = [], [np.zeros(1, np.int64)], [], 0
    for part in _slices(texts):
        tokens = pc.split_pattern(pa.array([t + b" " + END if t else END for t in part], pa.large_binary()), b" ")
        coded = tokens.flatten().dictionary_encode()
        codes.append(coded.indices.to_numpy() + before)
        sizes.append(np.diff(tokens.offsets.to_numpy()))
        words.append(coded.dictionary)
        before += len(coded.dictionary)
    merged = pa.chunked_array(words, pa.large_binary()).combine_chunks().dictionary_encode()
    places = merged.indices.to_numpy()
    codes = np.concatenate([places[c] for c in codes])
    del tokens, coded
    pa.default_memory_pool().release_unused()
    return codes, np.cumsum(np.concatenate(sizes)), merged.dictionary


def _count_words(texts: list[bytes], use: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of the texts and how often each occurs in those to `use`."""
    codes, ends, words = _words(texts)
    return words.cast(pa.binary()), np.bincount(codes[np.repeat(use, np.diff(ends))], minlength=len(words))


def _count_grams(texts: list[bytes], use: np.ndarray, depth: int, parts: int) -> dict[str, pa.Array]:
    """For each part of the table of grams, the packed grams of the texts and how often they occur in those to `use`."""
    own, others = (_count([t for t, x in zip(texts, use) if x == y], depth) for y in (True, False))
    keys, times = _merge(own, (others[0], np.zeros_like(others[1])))
    place = _part(keys, parts)
    order = np.argsort(place, kind="stable")
    keys, times, place = keys[order], times[order], place[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
    packed = {k: pa.array([v[a:b].tobytes() for a, b in cuts], pa.binary()) for k, v in (("grams", keys), ("times", times))}
    return {"part": pa.array(place[starts]), **packed}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, pa.Array]]:
    """Rows of text, whether it is learnt from and id, in blocks of about BLOCK bytes: the words of each text, and
    the other two columns. These are copied, since a column that is kept would keep the texts of its batch."""
    texts, learnt, ids, size = [], [], [], 0
    for batch in batches:
        rows = max(1, int(batch.num_rows * BLOCK / max(batch.nbytes, BLOCK)))
        for i in range(0, batch.num_rows, rows):
            part = batch.slice(i, rows)
            if texts and size + part.nbytes > BLOCK:
                yield texts, np.concatenate(learnt), pa.concat_arrays(ids)
                texts, learnt, ids, size = [], [], [], 0
            texts += [words_of(t.as_py()) for t in part.column(0)]
            learnt.append(part.column(1).to_numpy(zero_copy_only=False))
            ids.append(part.column(2).take(pa.array(np.arange(part.num_rows))))
            size += part.nbytes
    if texts:
        yield texts, np.concatenate(learnt), pa.concat_arrays(ids)


def score(docs: DataFrame, doc_id: str, text: str, learnt: Column, depth: int = DEPTH) -> DataFrame:
    """Per document: doc_id, learnt, n_tokens (words and the end), n_known (tokens found in training),
    train_tokens, base_score (log10 by the unigram model with one added to each count), score (log10
    by context-tree weighting) and bits_per_byte.

    Both models learn only where `learnt` is true; null means false. Null texts are empty and have
    an end only. Each block of texts gets its own part of the tables of words and grams, so both
    may be of any size.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(doc_id).alias("doc_id"))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for texts, use, ids in _blocks(batches):
            types = {"doc_id": ids.type, "learnt": pa.bool_(), "at": pa.int64(), "texts": pa.binary(), "word": pa.binary()}
            types |= {"n": pa.int64(), "part": pa.int64(), "grams": pa.binary(), "times": pa.binary()}

            def made(size: int, **columns: pa.Array) -> pa.RecordBatch:
                arrays = [columns[k] if k in columns else pa.nulls(size, t) for k, t in types.items()]
                return pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), *arrays], ["block", *types])

            yield made(len(texts), doc_id=ids, learnt=pa.array(use), at=pa.array(np.arange(len(texts))))
            joined = END.join(texts)
            packed = pa.compress(joined, codec="zstd", asbytes=True)
            yield made(1, texts=pa.array([packed], pa.binary()), n=pa.array([len(joined)]))

            del joined, packed

            # How often each word and each gram of the block occurs in its training texts. Each kind is
            # counted by a function of its own, so that what it needs is free again for the next.
            words, times = _count_words(texts, use)
            for i in range(0, len(words), SENT):
                some = words[i : i + SENT]
                yield made(len(some), word=some, at=pa.array(np.arange(i, i + len(some))), n=pa.array(times[i : i + SENT]))
            del words, times
            pieces = _count_grams(texts, use, depth, parts)
            yield made(len(pieces["part"]), **pieces)
            del texts, pieces
            pa.default_memory_pool().release_unused()
            block += 1

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id {kind}, learnt boolean, at long, texts binary, word binary, n long, part long, grams binary, times binary"
    with batch_rows(docs.sparkSession, SENT_TEXTS):
        encoded = save(rows.mapInArrow(encode, schema), "encoded")

    def add_grams(pieces: pa.Table) -> pa.Table:
        keys, times = _add_up(_unpack(pieces["grams"], "u8"), _unpack(pieces["times"], "i8"))
        return pa.table({"gram": keys.astype(np.int64), "n": times})

    def look_up(pieces: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        keys, chances = table["gram"].to_numpy().astype(np.uint64), table["chance"].to_numpy()
        found = [chances[np.searchsorted(keys, np.frombuffer(g, "u8"))].tobytes() for g in pieces["grams"].to_pylist()]
        return pa.table({"block": pieces["block"], "grams": pieces["grams"], "chances": pa.array(found, pa.binary())})

    pieces = encoded.filter("part is not null")
    found = save(pieces.select("part", "grams", "times").groupBy("part").applyInArrow(add_grams, "gram long, n long"), "grams")
    table = learn(found, depth, parts).groupBy("part")
    looked_up = pieces.select("part", "block", "grams").groupBy("part").cogroup(table)
    looked_up = looked_up.applyInArrow(look_up, "block long, grams binary, chances binary")

    # How often each word of each block occurs in all of the training texts.
    word = Window.partitionBy("word")
    first = F.row_number().over(word.orderBy("block"))
    counted = encoded.filter("word is not null").select("block", "at", "n", F.sum("n").over(word).alias("count"), first.alias("first"))
    counted = save(counted, "words")
    distinct = F.sum(F.when((F.col("first") == 1) & (F.col("count") > 0), 1).otherwise(0))
    train_tokens, vocabulary = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(distinct, F.lit(0))).first()

    def add_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        docs = docs.sort_by("at")
        packed = known.filter(pc.is_valid(known["texts"]))
        texts = pa.decompress(packed["texts"][0].as_py(), packed["size"][0].as_py(), codec="zstd", asbytes=True).split(END)

        words = known.filter(pc.is_valid(known["count"])).sort_by("at")
        count = words["count"].to_numpy()
        chance = np.log10((count + 1) / (train_tokens + vocabulary + 1))
        codes, ends, _ = _words(texts)
        n_known = np.add.reduceat((count > 0)[codes], ends[:-1], dtype=np.int64)

        base_score, n_tokens = np.add.reduceat(chance[codes], ends[:-1]), np.diff(ends).astype(np.int64)
        del words, count, chance, codes, ends

        pieces = known.filter(pc.is_valid(known["grams"]))
        keys, chances = pa.array(_unpack(pieces["grams"], "u8")), _unpack(pieces["chances"], "f4")
        scores = []
        for part in _slices(texts, COUNTED):
            own, starts = grams(part, depth)
            scores.append(np.add.reduceat(chances[pc.index_in(pa.array(own), keys).to_numpy()], starts, dtype=np.float64))
        score = np.concatenate(scores)
        del pieces, keys, chances
        pa.default_memory_pool().release_unused()
        return pa.table({
            "doc_id": docs["doc_id"],
            "learnt": docs["learnt"],
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": np.full(len(score), train_tokens),
            "base_score": base_score,
            "score": score,
            "bits_per_byte": -score / np.array([len(t) + 1 for t in texts]) / np.log10(2),
        })

    known = encoded.filter("texts is not null").select("block", "texts", F.col("n").alias("size"))
    for more in (counted.select("block", "at", "count"), looked_up):
        known = known.unionByName(more, allowMissingColumns=True)
    both = encoded.filter("learnt is not null").select("block", "doc_id", "learnt", "at").groupBy("block")
    out = f"doc_id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return both.cogroup(known.groupBy("block")).applyInArrow(add_up, out)
