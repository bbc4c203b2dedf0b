"""Connected components of rows linked through shared values, by paths of any length.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node merges into the node with the lowest hash among itself and its
neighbours. On average an iteration shrinks any graph by a constant fraction, long chains included,
so the number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tablewright.operators.joins import join_null_safe
from tablewright.session import checkpoint

_JOINS_PER_CHECKPOINT = 8


def connected_components_by_value(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Label the integer node ids that share a value, directly or transitively.

    Returns ``node_column`` and ``label``, the id of an arbitrary member of the node's component.
    Nodes that share no value are omitted.
    """
    edges = _build_edges(
        df.select(col(node_column).alias("a"), value_column).dropna(), value_column
    )
    return connected_components(edges).toDF(node_column, "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges``, whose columns ``a`` and ``b`` hold two distinct 64-bit ids.

    Returns ``node`` and ``label``, the id of an arbitrary member of the node's component.
    """
    edges = checkpoint(edges.select("a", "b"))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(checkpoint(_find_merge_targets(edges, seed=len(mappings))))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for join_count, mapping in enumerate(reversed(mappings), start=1):
        labels = mapping.join(
            labels.toDF("label", "final_label"), "label", "left"
        ).select("node", coalesce("final_label", "label").alias("label"))
        if join_count == len(mappings) or join_count % _JOINS_PER_CHECKPOINT == 0:
            labels = checkpoint(labels)
    return labels


def _build_edges(node_values: DataFrame, value_column: str) -> DataFrame:
    """Link each node only to the lowest node id with the same value, so n nodes need n - 1 edges."""
    hubs = node_values.groupBy(value_column).agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    joined = join_null_safe(node_values, hubs.where("holders > 1"), [value_column])
    return joined.where("a <> b").selectExpr("bigint(a) AS a", "bigint(b) AS b")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.toDF("a", "new_a"), "a")
        .join(merge_targets.toDF("b", "new_b"), "b")
        .where("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
