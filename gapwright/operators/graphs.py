"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    when,
)

from gapwright.operators.skew import salted_join
from gapwright.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-isolated node; ``root`` is its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never increases.
    """
    current_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.unionByName(
        current_edges.select(col("root").alias("node"), "root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "side", "end")
    has_extra_edges = (count("*") > 1) & bool_or(col("side") == "node")
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("node").alias(name)).agg(
        F.min(edges["root"]).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = salted_join(
        edges, _get_min_neighbours(edges, "root"), ["root"], "left", "node"
    )
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(
        edges, _get_min_neighbours(edges, "node"), ["node"], "inner", "root"
    )
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Resolve ``(node, successor)`` to ``(node, last, hops)``; a null successor ends a chain.

    Chains may merge but must not contain cycles. Uses pointer jumping: each iteration doubles the
    distance covered and writes only the nodes that were still unresolved.
    """
    successor = col("successor")
    is_resolved = col("done")
    initial = materialize(
        successors.select(
            "node",
            coalesce(successor, "node").alias("last"),
            successor.isNotNull().cast("int").alias("hops"),
            successor.isNull().alias("done"),
        )
    )
    resolved = initial.filter(is_resolved)
    pending = initial.filter(~is_resolved)
    while not pending.isEmpty():
        pointers = resolved.unionByName(pending).select(
            col("node").alias("last"), struct("last", "hops", "done").alias("onward")
        )
        updated = materialize(
            salted_join(pending, pointers, ["last"], "inner", spread_by="node").select(
                "node",
                "onward.last",
                (col("hops") + col("onward.hops")).alias("hops"),
                "onward.done",
            )
        )
        resolved = resolved.unionByName(updated.filter(is_resolved))
        pending = updated.filter(~is_resolved)
    return resolved.drop("done")
