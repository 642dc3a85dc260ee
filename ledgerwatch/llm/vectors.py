"""Nearest neighbours of many vectors by inner product, over balanced posting lists.

Vectors are divided into lists around centroids, all of about the same length. A vector near the
border of its list also stands in the next ones. Each query looks for its closest centroids in
a graph that links every centroid with its neighbours, and searches the lists whose centroids
are not much further away than the closest one. How much further is measured in each run: some
queries are answered exactly first, and the lists that hold their neighbours show how far to look.
Queries and lists meet in blocks, one for each list.

The largest inner product is the smallest distance once every vector gets a further component
that makes all lengths equal, so lists are made by distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import save

#: Vectors in a list on average, as long as MAX_SAMPLE allows lists as short as this.
LIST = 500
#: Vectors from which the centroids are learnt; every vector is indexed, whatever the sample is.
MAX_SAMPLE = 50_000
#: Sampled vectors behind each centroid at least.
MIN_BEHIND = 10
#: Queries that are answered exactly to find out how far to look.
TESTED = 200
#: Rows of a list that one task compares with its queries; longer lists are divided.
BLOCK = 10_000
#: Scores that are held at once.
SCORES = 1_000_000


class Centroids:
    """Centres of balanced lists, and a graph over them for search."""

    def __init__(self, sample: np.ndarray, lists: int, links: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        groups = [np.arange(len(sample))]
        while len(groups) < lists:
            groups.sort(key=len)
            group = groups.pop()
            if len(group) < 2:
                groups.append(group)
                break
            # Halve the longest list at the median along the line between two centres.
            own = sample[group]
            a, b = own[rng.choice(len(own), 2, replace=False)]
            for _ in range(5):
                near = ((own - a) ** 2).sum(1) < ((own - b) ** 2).sum(1)
                if near.all() or not near.any():
                    break
                a, b = own[near].mean(0), own[~near].mean(0)
            order = np.argsort(own @ (a - b), kind="stable")
            groups += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
        self.centre = np.stack([sample[g].mean(0) for g in groups])
        n = len(groups)
        near = [np.argsort(self.distance(self.centre[i : i + 256]), axis=1)[:, : links + 1] for i in range(0, n, 256)]
        # A few links to anywhere keep the graph in one piece.
        self.links = np.concatenate([np.concatenate(near), rng.integers(0, n, (n, 4)), (np.arange(n)[:, None] + 1) % n], axis=1)
        self.entries = rng.choice(n, min(n, 1 + math.isqrt(n)), replace=False)

    def distance(self, points: np.ndarray) -> np.ndarray:
        square = (points**2).sum(1)[:, None] - 2 * points @ self.centre.T + (self.centre**2).sum(1)
        return np.sqrt(np.maximum(square, 0))

    def search(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids within `ratio` times that of the closest one; infinite for others.

        Starts at a few entries and follows the links of all centroids that are close enough so far.
        """
        found = np.full((len(points), len(self.centre)), np.inf)
        found[:, self.entries] = np.linalg.norm(points[:, None] - self.centre[self.entries], axis=2)
        done = np.zeros(found.shape, bool)
        while True:
            best = found.min(axis=1, keepdims=True)
            who, centre = np.nonzero((found <= best * ratio) & ~done)
            if not len(who):
                return np.where(found <= best * ratio, found, np.inf)
            done[who, centre] = True
            new = np.zeros(found.shape, bool)
            new[np.repeat(who, self.links.shape[1]), self.links[centre].ravel()] = True
            who, centre = np.nonzero(new & np.isinf(found))
            for i in range(0, len(who), 1 << 16):
                q, c = who[i : i + (1 << 16)], centre[i : i + (1 << 16)]
                found[q, c] = np.linalg.norm(points[q] - self.centre[c], axis=1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows of the `k` entries of largest score for each test, with every list that they are in."""
    found = found.sort_values(["test", "score", "entry"], ascending=[True, False, True])
    new = found["entry"].ne(found["entry"].shift()) | found["test"].ne(found["test"].shift())
    return found[new.groupby(found["test"]).cumsum() <= k]


def exact_neighbours(filed: DataFrame, tests: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` entries of largest inner product with each of a few `tests` (entry, vector) but itself: test (its
    place), entry, list, score. Reads all of `filed` (list, entry, vector); each task hands back its own best."""
    points, own = _stack(tests["vector"]), tests["entry"].to_numpy()

    def best(batches):
        found = []
        for batch in batches:
            for i in range(0, len(batch), 4000):
                part = batch.iloc[i : i + 4000]
                entry, place = part["entry"].to_numpy(), part["list"].to_numpy()
                score = np.where(own[:, None] == entry, -np.inf, points @ _stack(part["vector"]).T)
                # Twice as many rows, since an entry can stand in several lists of one part.
                near = np.argsort(-score, axis=1)[:, : 2 * k].ravel()
                test = np.repeat(np.arange(len(own)), len(near) // len(own))
                rows = pd.DataFrame({"test": test, "entry": entry[near], "list": place[near], "score": score[test, near].round(12)})
                found = [_best(pd.concat([*found, rows[np.isfinite(rows["score"])]]), k)]
        yield from found

    found = filed.select("list", "entry", "vector").mapInPandas(best, "test long, entry long, list long, score double")
    rank = F.dense_rank().over(Window.partitionBy("test").orderBy(F.desc("score"), "entry"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank").toPandas()


def search(
    base: DataFrame,
    queries: Column,
    row_id: str,
    vector: str,
    k: int = 20,
    replicas: int = 2,
    border: float = 1.05,
    recall: float = 0.95,
) -> DataFrame:
    """For each row of `base` that fulfils `queries`, the `k` other rows of largest inner product:
    query_id, rank (from 1), `row_id` and score, ties going to the smaller id.

    Rows without an id, and vectors that are null, zero or hold a null or non-finite component,
    take no part; neither do vectors of another length than most. Equal vectors are searched
    once: only the `k` + 1 smallest ids of each can be in a result. A vector stands in up to
    `replicas` lists whose centroids are within `border` times the distance of the closest one.
    A query searches the lists within a ratio that would have found the part `recall` of the true
    neighbours of TESTED queries, without a limit on their number.
    """
    rows = base.select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = save(rows.filter(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("entry", F.xxhash64("vector")), "vectors")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id long, rank int, {row_id} long, score double"
    if size is None:
        return base.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == size["size"])

    # The smallest ids of each distinct vector, and whether it is searched for.
    first = F.row_number().over(Window.partitionBy("entry").orderBy("id"))
    members = rows.withColumn("n", first).filter(F.col("n") <= k + 1)
    entries = members.groupBy("entry").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    entries = save(entries, "entries")
    asking = save(rows.filter("asks").select("entry", F.col("id").alias("query_id")), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = entries.agg(F.count("*"), F.max(norm)).first()
    sample = entries.orderBy("entry").limit(MAX_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.flatten().to_numpy().reshape(len(sample), -1)

    def lifted(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) / longest

    lists = max(1, min(count // LIST, len(sample) // MIN_BEHIND))
    centroids = base.sparkSession.sparkContext.broadcast(Centroids(lifted(sample), lists))

    def file(batches):
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                far = centroids.value.distance(lifted(_stack(part["vector"])))
                near = np.argsort(far, axis=1)[:, :replicas]
                far = np.take_along_axis(far, near, 1)
                row, place = np.nonzero((far <= far[:, :1] * border) | (np.arange(far.shape[1]) == 0))
                yield part.iloc[row].assign(list=near[row, place])[["list", "entry", "first", "vector"]]

    def direction(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors / np.linalg.norm(vectors, axis=1)[:, None], np.zeros(len(vectors))])

    def route(batches):
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i : i + 256]
                row, place = np.nonzero(np.isfinite(centroids.value.search(direction(_stack(part["vector"])), ratio)))
                yield part.iloc[row].assign(list=place)[["list", "entry", "vector"]]

    named = entries.select("entry", F.col("ids")[0].alias("first"), "vector")
    filed = save(named.mapInPandas(file, "list long, entry long, first long, vector array<double>"), "lists")
    blocks = filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    asked = entries.join(asking.select("entry").distinct(), "entry", "left_semi").select("entry", "vector")
    ratio, tests = 1.0, asked.orderBy("entry").limit(TESTED).toPandas()
    if lists > 1 and len(tests):
        # How much further than the closest centroid that of each true neighbour is, at its nearest list.
        far = centroids.value.distance(direction(_stack(tests["vector"])))
        near = exact_neighbours(filed, tests, k)
        near["ratio"] = far[near["test"], near["list"]] / far[near["test"]].min(axis=1)
        ratio = float(near.groupby(["test", "entry"])["ratio"].min().quantile(recall)) + 1e-9
    routed = asked.mapInPandas(route, "list long, entry long, vector array<double>").join(blocks, "list")
    routed = routed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    filed = filed.join(blocks, "list").withColumn("block", F.pmod("entry", F.col("blocks")).cast("int")).drop("blocks")

    def compare(asks: pd.DataFrame, holds: pd.DataFrame) -> pd.DataFrame:
        if asks.empty or holds.empty:
            return pd.DataFrame({"query": [], "entry": [], "first": [], "score": []}).astype({"query": "int64", "entry": "int64", "first": "int64"})
        holds = holds.sort_values("first")
        held, out = _stack(holds["vector"]), []
        most, step = min(k + 1, len(held)), max(1, SCORES // len(held))
        for i in range(0, len(asks), step):
            points = _stack(asks["vector"].iloc[i : i + step])
            near = points @ held.T
            last = -np.partition(-near, most - 1, axis=1)[:, most - 1]
            # All that tie with the last one, however the product was rounded; of these the smallest ids stay.
            row, place = np.nonzero(near >= (last - 1e-12 * longest * np.linalg.norm(points, axis=1))[:, None])
            parts = [slice(j, j + (1 << 16)) for j in range(0, len(row), 1 << 16)]
            score = np.concatenate([(points[row[p]] * held[place[p]]).sum(axis=1) for p in parts])
            order = np.lexsort((place, -score, row))
            best = order[np.arange(len(row)) - np.searchsorted(row, row) < most]
            row, place = row[best], place[best]
            names = {"query": asks["entry"].to_numpy()[i + row], "entry": holds["entry"].to_numpy()[place]}
            out.append(pd.DataFrame({**names, "first": holds["first"].to_numpy()[place], "score": score[best]}))
        return pd.concat(out)

    pairs = routed.groupBy("list", "block").cogroup(filed.groupBy("list", "block"))
    hits = pairs.applyInPandas(compare, "query long, entry long, first long, score double")
    hits = hits.repartition("query").dropDuplicates(["query", "entry"])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    hits = hits.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")
    named = hits.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("id"))
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id")))
    found = named.groupBy("query").agg(order.alias("found")).withColumnRenamed("query", "entry")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = asking.join(found, "entry").select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias(row_id), (-F.col("hit.less")).alias("score")
    )
