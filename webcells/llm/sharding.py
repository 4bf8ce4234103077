"""Sharding over a weighted tree of regions, racks and shards.

A row descends the tree: on each level every child draws a number from the
row's key and the child's name, scaled by the child's weight, and the highest
draw wins. A child's chance is its share of the weight, and its draw depends
on nothing but itself, so a changed weight moves rows only into or out of
subtrees whose weight changed. A new region takes rows only into itself.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.llm.spans import free_name


class Shard(NamedTuple):
    """One shard with its place in the tree and its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Equal shards, numbered from 0, in racks and regions of fixed size."""
    return [Shard(f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}", i) for i in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(f"new-region-{number}", "rack", number, weight)]


def _draw(key: Column, path: Column, weight: Column) -> Column:
    """Exponential draw of the node at ``path`` for ``key``; the highest among siblings wins by weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, path), 11).cast("double") + 0.5) / float(1 << 53)
    return F.log(uniform) / weight


def _nodes(tree: list[Shard]) -> list[dict]:
    """The tree level by level from its root, siblings side by side; each node knows where its children stand."""
    level, nodes = [("", tree)], [{"path": "", "weight": 1.0}]
    for name in ("region", "rack", "shard"):
        below, parents = [], nodes[-len(level):]
        for parent, (path, inside) in zip(parents, level):
            children: dict = {}
            for s in inside:
                children.setdefault(getattr(s, name), []).append(s)
            parent |= {"first": len(nodes) + len(below), "children": len(children)}
            below += [(f"{path}/{child}", own) for child, own in children.items()]
        nodes += [{"path": path, "weight": sum(s.weight for s in own), "shard": own[0].shard} for path, own in below]
        level = below
    return nodes


def place(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that ``key`` descends to. Shards of no weight take nothing.

    The tree is one constant, so the expression is as small for thousands of
    shards as for a few. A row draws once for each child on its way down.
    """
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with weight")
    nodes = F.from_json(F.lit(json.dumps(_nodes(live))),
                        "array<struct<path:string,weight:double,first:int,children:int,shard:int>>")

    def descend(at: Column, level: Column) -> Column:
        children = F.slice(nodes, F.get(nodes, at)["first"] + 1, F.get(nodes, at)["children"])
        draws = F.transform(children, lambda c, i: F.struct(_draw(key, c["path"], c["weight"]).alias("draw"), i.alias("i")))
        return F.get(nodes, at)["first"] + F.array_max(draws)["i"]

    levels = F.array(*map(F.lit, ("region", "rack", "shard")))
    return F.aggregate(levels, F.lit(0), descend, lambda at: F.get(nodes, at)["shard"])


def assign_shards(rows: DataFrame, key: str, tree: list[Shard], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with their shard and a gapless position from 0 inside it.

    Positions follow a hash of the key. Each shard's range of hashes is cut
    into blocks that are numbered apart, and the sizes of earlier blocks are
    added, so no task sees a whole shard. Null keys are a key like any other;
    rows with equal keys share a shard and get positions of their own. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c not in (shard, slot)]
    hashed, block, before = (free_name([*rows.columns, shard, slot], n) for n in ("hash", "block", "before"))
    # Enough blocks for every shuffle partition; their number does not change positions.
    bits = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // max(1, len(tree))).bit_length() + 1
    placed = (rows.select(*kept, place(F.col(key), tree).alias(shard), F.xxhash64(F.lit("slot"), F.col(key)).alias(hashed))
              .withColumn(block, F.shiftright(hashed, 64 - bits)))
    sizes = placed.groupBy(shard, block).agg(F.count("*").alias("n"))
    offsets = sizes.selectExpr(f"`{shard}`", f"`{block}`", f"coalesce(sum(n) OVER (PARTITION BY `{shard}` ORDER BY `{block}` "
                               f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS `{before}`")
    order = f"row_number() OVER (PARTITION BY `{shard}`, `{block}` ORDER BY `{hashed}`, `{key}`)"
    return (placed.withColumn(slot, F.expr(order)).join(offsets, [shard, block])
            .select(*kept, shard, (F.col(slot) - 1 + F.col(before)).cast("long").alias(slot)))
