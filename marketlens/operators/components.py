"""Connected components by iterative graph contraction.

Implements the randomised contraction of Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from __future__ import annotations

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

from marketlens.operators.joins import lookup
from marketlens.session import materialize, materialize_with_cleanup

# The first passes rank nodes by ID instead of by hash. Duplicate clusters are mostly linked to
# their lowest ID, so this contracts them in one pass, whereas a hash would only halve them.
_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``component``, which is the ID of one of the component's nodes. Self-loops
    and edges with a null endpoint are ignored, so nodes with no other edges are omitted.

    Each pass maps every node to the lowest-hash node among itself and its neighbours. This merges
    a constant fraction of the nodes for any graph topology, and fully contracted components drop
    out, so there are O(log n) passes, each smaller than the last. Adjacency lists are never
    collected, and each pass is materialized, so losing an executor recomputes at most one pass.
    Only the final result stays materialized.
    """
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    edges = _distinct_edges(input_edges.toDF("a", "b"), "a", "b")
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leaders_by_pass))
        leaders_by_pass.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint], "inner"
            )
        edges = _distinct_edges(edges, "a_leader", "b_leader")

    for leaders in reversed(leaders_by_pass):
        labels = lookup(leaders, labels.toDF("leader", "component"), ["leader"]).select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return materialize(
        df.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = lit(0) if seed < _ORDERED_PASSES else xxhash64(lit(seed), endpoint)
        return struct(priority.alias("draw"), col(endpoint).alias("holder"))

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(sort_key("a"), sort_key("b")).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["holder"].alias("leader"))
    )
