"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of its name and the
row's key, divided by its weight, and the lowest score wins. Each child therefore receives rows in
proportion to its weight, and changing a weight only moves rows into or out of that child. This is
the "straw" selection of Weil et al., "CRUSH: controlled, scalable, decentralized placement of
replicated data" (2006). Routing uses only DataFrame expressions and needs no shuffle.
"""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.numbering import with_shuffled_index

_CHILDREN_SCHEMA = "array<array<struct<name: string, weight: double, number: int>>>"


class Shard(NamedTuple):
    """A shard's location and its relative share of the rows."""

    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of shards, which are numbered from 0 in the order given.

    The weight of a rack or region is the sum of its shards' weights, unless ``pinned`` overrides
    it under the key ``(region,)`` or ``(region, rack)``. Adding a shard rebalances rows as follows.

    - In a new region: rows move only into the new shard, evenly from all others.
    - In a region or rack whose weight and ancestors' weights are pinned: rows move only into the
      new shard, from within that subtree.
    - Otherwise: rows move into the region and rack that grew, never between unchanged subtrees.
    """

    shards: tuple[Shard, ...]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            not any(weights)
            or min(weights) < 0
            or min(self.pinned.values(), default=1) <= 0
        ):
            raise ValueError(
                "weights must be positive; only some of the shards may have 0"
            )

    @classmethod
    def even(
        cls, count: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of ``count`` equally weighted shards, filling racks and regions in order."""
        sizes = shards_per_rack * racks_per_region, shards_per_rack
        return cls(
            tuple(
                Shard(*(f"from{n - n % size}" for size in sizes)) for n in range(count)
            )
        )

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a copy with an extra shard in a new region, so that only that shard gains rows.

        For an :meth:`even` tree whose regions are full, this is the even tree with one more shard.
        """
        name = f"from{len(self.shards)}"
        return ShardTree((*self.shards, Shard(name, name, weight)), self.pinned)

    def _levels(self) -> list[list[list[dict]]]:
        """Return the children with nonzero weight, indexed by level and then by parent id."""
        levels, parent_ids = [], {(): 0}
        for depth in (1, 2, 3):
            weights = Counter()
            for shard_id, (region, rack, weight) in enumerate(self.shards):
                if weight:
                    weights[(region, rack, shard_id)[:depth]] += weight
            node_ids = {
                path: path[-1] if depth == 3 else n for n, path in enumerate(weights)
            }
            children = [[] for _ in parent_ids]
            for path, weight in weights.items():
                child = {
                    "name": json.dumps(path),
                    "weight": self.pinned.get(path, weight),
                }
                children[parent_ids[path[:-1]]].append(
                    child | {"number": node_ids[path]}
                )
            levels.append(children)
            parent_ids = node_ids
        return levels

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard id for ``key``; null keys are hashed like any other value."""

        def score_child(child: Column) -> Column:
            hash_bits = F.shiftrightunsigned(F.xxhash64(child["name"], key), 12)
            score = -F.log((hash_bits + 0.5) / 2**52) / child["weight"]
            return F.struct(score.alias("waiting"), child["number"].alias("number"))

        node_id = F.lit(0)
        for level in self._levels():
            children = F.get(
                F.from_json(F.lit(json.dumps(level)), _CHILDREN_SCHEMA), node_id
            )
            node_id = F.array_min(F.transform(children, score_child))["number"]
        return node_id


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", row_id: str | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard in pseudorandom order.

    The shard depends only on the key. Rows with duplicate or null keys are preserved and get
    adjacent slots. If the key identifies a group, such as a source, also pass ``row_id``: the group
    stays in one shard, but its rows are interleaved with the others and indexed by multiple tasks.
    Other columns pass through unchanged, and empty input gives empty output.
    """
    sharded = df.withColumn("shard", tree.shard_of(key))
    return with_shuffled_index(
        sharded, "shard", [key, row_id] if row_id else [key], "slot"
    )


def write_shards(df: DataFrame, path: str, slots_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    file_index = F.floor(F.col("slot") / slots_per_file)
    sorted_df = df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", slots_per_file).parquet(
        path, partitionBy="shard"
    )
