"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each step merges every node into its leader: the node with the smallest hash among itself and its
neighbours. This shrinks the graph by a constant factor, so even a long chain takes only a
logarithmic number of steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyloom.operators.skew import lookup_join
from tallyloom.sources.scratch import materialize

# Reusing a seed contracts a star graph in two steps: the hub's leader still has the smallest hash,
# so all remaining leaves merge into it.
_STEPS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each non-isolated node, given undirected (`node`, `neighbour`) edges.

    Each component is identified by one of its nodes.
    """
    leader_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _select_leaders(edges, seed=len(leader_mappings) // _STEPS_PER_SEED)
        leader_mappings.append(leaders)
        edges = _normalize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "node", leaders), "neighbour", leaders
            )
        )
    if not leader_mappings:
        return edges.toDF("node", "component")
    # Resolve from the smallest graph backwards so each step's cost scales with its own node count.
    resolved = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        resolved = materialize(_replace_with_leaders(leaders, "leader", resolved))
    return resolved.select("node", col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "neighbour").alias("node"),
        greatest("node", "neighbour").alias("neighbour"),
    ]
    return materialize(edges.filter("node != neighbour").select(*endpoints).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("leader")
        )

    candidates = edges.select(
        least(hash_sort_key("node"), hash_sort_key("neighbour")).alias("best"),
        explode(array("node", "neighbour")).alias("node"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("best")["leader"].alias("leader"))
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    other_cols = [c for c in df.columns if c != node_col]
    leader_lookup = leaders.select(
        col("node").alias(node_col), col("leader").alias("_moved")
    )
    joined = lookup_join(df, leader_lookup, [node_col], "left", spread_by=other_cols)
    return joined.withColumn(node_col, coalesce("_moved", node_col)).drop("_moved")
