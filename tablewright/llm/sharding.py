"""Shard assignment using a weighted hierarchy of regions, racks and shards.

Each level uses weighted rendezvous hashing. Every child gets an exponential draw from a hash of
the document id and the child's label, scaled by its weight, and the smallest draw is selected (as
in Weil et al., "CRUSH", 2006). Draws are independent of other nodes, so adding, removing or
reweighting a node only moves documents between that node and its siblings.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    crc32,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
)

from tablewright.llm.expressions import hash_exponential, null_to_empty
from tablewright.operators.ordered import OrderedRows, running_sum
from tablewright.session import checkpoint

LEVELS = ("region", "rack", "shard")
ID_BYTES = 8

# Shards are few and typically large, so even the smaller ones are split for row numbering.
_MAX_UNSPLIT_SHARD_ROWS = 1024

Node = tuple[int, ...]


@dataclass(frozen=True)
class ShardTree:
    """A tree of weighted ``(region,)``, ``(region, rack)`` and ``(region, rack, shard)`` nodes.

    A parent's documents are distributed among its children in proportion to their weights.
    """

    weights: Mapping[Node, float]

    def __post_init__(self) -> None:
        shards = [node[-1] for node in self.weights if len(node) == len(LEVELS)]
        internal_nodes = {node for node in self.weights if len(node) != len(LEVELS)}
        if not shards or len(set(shards)) < len(shards):
            raise ValueError(
                "A tree needs at least one shard, and each under a number of its own."
            )
        if {node[:-1] for node in self.weights} != internal_nodes | {()}:
            raise ValueError(
                "Every shard needs a rack and a region, and each of those a shard."
            )
        if not all(0 < weight < math.inf for weight in self.weights.values()):
            raise ValueError("Weights must be positive and finite.")

    @classmethod
    def balanced(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> ShardTree:
        """Build a tree of equal-weight shards numbered from 0, filling racks and regions in order."""
        racks = [shard // shards_per_rack for shard in range(num_shards)]
        leaves = [
            (rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
        ]
        return cls(Counter(node for leaf in leaves for node in _path_from_root(leaf)))

    def with_shard(
        self, region: int, rack: int, shard: int, weight: float = 1.0
    ) -> ShardTree:
        """Add a shard, creating its rack and region with the same weight if they don't exist.

        Existing weights are unchanged, so documents only move to the new shard. In an existing
        rack they come from that rack, and in a new region they come evenly from all shards.
        """
        if (region, rack, shard) in self.weights:
            raise ValueError(f"The tree already has shard {shard}.")
        return ShardTree(
            {
                **dict.fromkeys(_path_from_root((region, rack, shard)), weight),
                **self.weights,
            }
        )

    def reweighted(self, node: Node, weight: float) -> ShardTree:
        if node not in self.weights:
            raise KeyError(node)
        return ShardTree({**self.weights, node: weight})

    def place(self, key: Column | str) -> Column:
        """Return a struct of the ``region``, ``rack`` and ``shard`` for a nullable key."""
        parents: list[Node] = [()]
        node_index = lit(0)
        for depth in range(1, len(LEVELS) + 1):
            nodes = sorted(node for node in self.weights if len(node) == depth)
            children: dict[Node, list[dict]] = {parent: [] for parent in parents}
            for index, node in enumerate(nodes):
                child = {
                    "index": index,
                    "label": str(node),
                    "weight": float(self.weights[node]),
                }
                children[node[:-1]].append(child)
            schema = "array<array<struct<index: int, label: string, weight: double>>>"
            node_index = _choose_weighted_child(
                _json_literal(list(children.values()), schema)[node_index], key
            )
            parents = nodes
        leaves = [dict(zip(LEVELS, leaf)) for leaf in parents]
        return _json_literal(
            leaves, "array<struct<region: int, rack: int, shard: int>>"
        )[node_index]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Assign each document to a shard and return the manifest.

    Returns one row per input row: ``doc_id``, ``size`` (text plus id, in bytes), ``text_crc32``,
    ``region``, ``rack``, ``shard`` and ``slot`` (0-based row number in the shard, ordered by id).

    Null text is treated as empty. Rows with the same id, including null, share a shard but get
    distinct slots; null ids sort first. The text column is read once and never shuffled.
    """
    text_bytes = null_to_empty("text").cast("binary")
    assigned = docs.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        inline(array(tree.place(col("doc_id").cast("long")))),
    )
    assigned = checkpoint(assigned.withColumn("row", monotonically_increasing_id()))
    sort_keys = ["doc_id", "text_crc32", "size", "row"]
    ordered = OrderedRows.of(assigned, sort_keys, ["shard"], _MAX_UNSPLIT_SHARD_ROWS)
    numbered = ordered.add(slot=running_sum(lit(1))).rows
    return numbered.withColumn("slot", col("slot") - 1).drop("row")


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write the documents to a new Parquet directory, partitioned by region, rack and shard.

    Each row is nested in a ``document`` struct so its column names can't collide with the
    partition columns. Large shards are written by multiple tasks.
    """
    placement = tree.place(col("doc_id").cast("long"))
    assigned = docs.select(struct("*").alias("document"), inline(array(placement)))
    assigned.hint("rebalance", "shard").write.partitionBy(*LEVELS).parquet(path)


def _path_from_root(leaf: Node) -> list[Node]:
    return [leaf[:depth] for depth in range(1, len(leaf) + 1)]


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _choose_weighted_child(children: Column, key: Column | str) -> Column:
    def score_child(child: Column) -> Column:
        draw = hash_exponential(child.weight, key, child.label)
        return struct(draw.alias("wait"), child["index"].alias("index"))

    return array_min(transform(children, score_child))["index"]
