"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

A fingerprint has 64 bits, and two that differ in few bits stem from similar texts. All
documents of one fingerprint form a class; only the distinct fingerprints are compared.
Two of them within `radius` bits agree on at least `radius` fewer bands than there are,
so each is filed under every choice of that many bands, and any close pair meets in a file
(a shard). Each shard holds its fingerprints in BK-trees, whose children are keyed by their
distance to the parent; a search follows only the edges within the radius of its own distance.
The trees are built where the shard's rows meet and never pass through Spark's driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import save

#: Fingerprints in one shard on average; sets how many shards there are.
SHARD_ROWS = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text: ASCII letters in lower case, all runs of `shingle`
    words hashed with XXH64 (seed 42), a bit set where over half of the hashes have it set.
    A text of fewer words is one run; one without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], 42) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())], np.uint64
    )
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # a very long text is counted piece by piece
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """`fingerprint` of a string column, as a long column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


class Forest:
    """BK-trees over the distinct codes of each file, all built and searched together."""

    def __init__(self, file: np.ndarray, code: np.ndarray, radius: int):
        """`file` ascending; each (file, code) once. Codes within the radius of a node that they
        pass on their way down are joined with it at once."""
        self.code, self.radius, n = code, radius, len(code)
        roots = np.flatnonzero(np.concatenate([[True], file[1:] != file[:-1]]))
        at = np.repeat(roots, np.diff(np.append(roots, n)))
        self.group = np.arange(n)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        slots = []
        waiting = np.setdiff1d(np.arange(n), roots, assume_unique=True)
        while len(waiting):
            far = np.bitwise_count(code[waiting] ^ code[at[waiting]]).astype(np.int64)
            self.join(waiting[far <= radius], at[waiting[far <= radius]])
            slot, first, inverse = np.unique(at[waiting] * 65 + far, return_index=True, return_inverse=True)
            child = waiting[first]
            self.levels.append((child, slot // 65))
            slots.append((slot, child))
            at[waiting] = child[inverse]
            waiting = waiting[at[waiting] != waiting]
        self.root = np.repeat(roots, np.diff(np.append(roots, n)))
        self.slot = np.concatenate([s for s, _ in slots] or [np.empty(0, np.int64)])
        order = np.argsort(self.slot)
        self.slot = self.slot[order]
        self.child = np.concatenate([c for _, c in slots] or [np.empty(0, np.int64)])[order]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Unite the groups of each pair; a group is named by its first member."""
        while len(a):
            x, y = self.group[a], self.group[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.group, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.group[self.group], self.group):
                self.group = up

    def mixed(self) -> np.ndarray:
        """Nodes whose subtree holds members of more than one group."""
        out = np.zeros(len(self.code), bool)
        for child, parent in reversed(self.levels):
            out[parent[out[child] | (self.group[child] != self.group[parent])]] = True
        return out

    def link_all(self) -> np.ndarray:
        """Search every code in its own tree and unite all within the radius. A subtree whose
        members are all in the searcher's group already has nothing to add and is skipped."""
        mixed = self.mixed()
        todo = np.flatnonzero(mixed[self.root])
        step = max(64, 4_000_000 // max(1, np.bincount(self.root).max(initial=1)))
        for i in range(0, len(todo), step):
            if i:
                mixed = self.mixed()
            who = todo[i : i + step]
            node = self.root[who]
            found = []
            while len(who):
                useful = mixed[node] | (self.group[node] != self.group[who])
                who, node = who[useful], node[useful]
                far = np.bitwise_count(self.code[who] ^ self.code[node]).astype(np.int64)
                near = far <= self.radius
                found.append((who[near], node[near]))
                low = np.searchsorted(self.slot, node * 65 + np.maximum(far - self.radius, 1))
                high = np.searchsorted(self.slot, node * 65 + np.minimum(far + self.radius, 64), "right")
                many = high - low
                edge = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
                who, node = np.repeat(who, many), self.child[edge]
            self.join(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
        return self.group


def _filed(code: Column, radius: int, spare: int) -> Column:
    """Names of the files of a code: every choice of `spare` of `radius + spare` bands, with their bits."""
    bands = radius + spare
    edges = [64 * i // bands for i in range(bands + 1)]
    bits = [F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), *(bits[j] for j in c)) for i, c in enumerate(combinations(range(bands), spare))))


def near_codes(codes: DataFrame, radius: int, spare: int = 2) -> DataFrame:
    """Edges (a, b) that connect all codes within `radius` bits of each other, directly or over
    others. `codes` has one distinct long column `code`. Each shard returns at most one edge per
    code, so a large group of similar codes doesn't give all of its pairs."""
    filed = codes.select(F.explode(_filed(F.col("code"), radius, spare)).alias("file"), "code")
    shards = codes.count() * len(list(combinations(range(radius + spare), spare))) // SHARD_ROWS + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        # Files with one code have nothing to compare.
        rows = rows[rows["file"].duplicated(keep=False)].sort_values(["file", "code"])
        if rows.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        code = rows["code"].to_numpy()
        group = Forest(rows["file"].to_numpy(), code.view(np.uint64), radius).link_all()
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": code[linked], "b": code[group[linked]]}).drop_duplicates()

    shard = F.pmod(F.xxhash64("file"), F.lit(shards))
    return filed.groupBy(shard.alias("shard")).applyInPandas(link, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the `edges` (a, b): root is the smallest node connected with it.

    Alternates two steps until nothing changes: hang each node's larger neighbours on its smallest
    neighbour, then its smaller ones. The number of rounds grows with the logarithm of the longest chain.
    """
    now = save(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == state or not sums[0]:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        state = sums
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = save(small.union(least.select("a", "m")).distinct(), "links")


def near_duplicates(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int) -> DataFrame:
    """One row per document: `doc_id`, `code` (the fingerprint, a signed long) and `component_id`,
    the smallest id of the documents connected with it by fingerprints within `radius` bits.

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids are never the
    smallest, and a component without any id has none. Repeated rows stay, other columns are ignored.
    """
    codes = save(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("code")), "fingerprints")
    classes = codes.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_codes(classes.select("code"), radius)).withColumnRenamed("node", "code")
    rooted = classes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return codes.join(rooted.join(firsts, "root").select("code", "component_id"), "code").select("doc_id", "code", "component_id")
