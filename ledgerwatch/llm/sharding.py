"""Placement of rows on shards by a weighted hash tree of regions, racks and shards.

A row starts at the root and descends one level at a time. At each level every child
draws a number from a hash of the row's key and the child's name, divided by the child's
weight; the smallest draw wins, so a child gets rows in proportion to its weight. A change
of weight alters only the draws of the subtrees that hold it: rows move into or out of
those subtrees, and placement inside all others stays.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.common import number_rows


@dataclass(frozen=True)
class Shard:
    shard: int
    region: int
    rack: int
    weight: float = 1.0


def grid(regions: int, racks: int, shards: int) -> list[Shard]:
    """Equal shards: `regions` regions of `racks` racks with `shards` shards each."""
    size = racks * shards
    return [Shard(i, i // size, i // shards % racks) for i in range(regions * size)]


def extend(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, in a region of its own, so that rows move only into the new shard.

    (In a rack that exists already it would raise the weight of its rack and region, and
    some of the rows drawn to these would land on the shards next to it.)
    """
    return [*tree, Shard(max(s.shard for s in tree) + 1, max(s.region for s in tree) + 1, 0, weight)]


def _draw(key: Column, level: int, path: list[Column], children: Column) -> Column:
    """The child of smallest draw; a draw is exponential with the child's weight as its rate."""

    def drawn(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), *path, child["id"]), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / child["weight"]).alias("draw"), child["id"])

    return F.array_min(F.transform(children, drawn))["id"]


def _children(weights: dict[int, float]) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(weights.items())))


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of each key, an int. All null keys share one shard; shards of weight 0 get no rows."""
    regions: dict[int, float] = defaultdict(float)
    racks: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
    for s in tree:
        if s.weight > 0:
            regions[s.region] += s.weight
            racks[s.region][s.rack] += s.weight
            shards[s.region, s.rack][s.shard] = s.weight
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    region = _draw(key, 0, [], _children(regions))
    by_region = F.create_map(*(x for r, w in racks.items() for x in (F.lit(r), _children(w))))
    by_rack = F.create_map(*(x for (r, k), w in shards.items() for x in (F.lit(f"{r}/{k}"), _children(w))))

    def in_region(region: Column) -> Column:
        rack = _draw(key, 1, [region], by_region[region])
        return F.transform(F.array(rack), lambda rack: in_rack(region, rack))[0]

    def in_rack(region: Column, rack: Column) -> Column:
        return _draw(key, 2, [region, rack], by_rack[F.concat_ws("/", region.cast("string"), rack.cast("string"))])

    # Each choice is bound to a variable, so it is drawn once however often it is used below.
    return F.transform(F.array(region), in_region)[0]


def assign_shards(df: DataFrame, key: str, tree: list[Shard]) -> DataFrame:
    """`df` with `shard` (int) and `slot` (long, gapless from 0 in each shard).

    The key and the tree decide the shard. Rows with equal keys, null included, share a
    shard. Columns of `df` named `shard` or `slot` are replaced; an empty `df` gives no rows.
    """
    placed = df.drop("shard", "slot").withColumn("shard", place(F.col(key), tree))
    rest = [F.col(c) for c, kind in df.dtypes if c not in (key, "shard", "slot") and "map<" not in kind]
    return number_rows(placed, "shard", [key, F.xxhash64(F.lit(0), *rest)], "slot")
