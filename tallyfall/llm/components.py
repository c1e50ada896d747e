"""Connected components of a graph that is too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tallyfall.functions.joins import lookup_join
from tallyfall.sources.scratch import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Expects edges ``(node, other)`` with ``other < node``. Roots have no output row of their own.

    Each iteration picks a node's smallest neighbour as its parent, links the node to its grandparent and moves
    its other edges to the parent. This halves path lengths, so few iterations are needed. Neighbours are only
    aggregated and joined, never collected into lists, and roots of large components are salted to avoid skew.
    """
    edges_df = materialize(
        edges_df.select("node", "other", lit(True).alias("moved")).distinct(), "links"
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        neighbour_parents_df = parents_df.select(
            col("node").alias("other"), col("parent").alias("above")
        )
        joined_df = lookup_join(
            edges_df.join(parents_df, "node"),
            neighbour_parents_df,
            ["other"],
            spread_by="node",
            probe=edges_df,
        )
        is_parent_edge = col("other") == col("parent")
        endpoints = when(is_parent_edge, col("node")).otherwise(
            col("parent")
        ), coalesce("above", "other")
        next_edges_df = (
            joined_df.filter(endpoints[0] != endpoints[1])
            .groupBy(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
            .agg(bool_or(~is_parent_edge | col("above").isNotNull()))
        )
        edges_df = materialize(next_edges_df.toDF("node", "other", "moved"), "links")
    return edges_df.select("node", col("other").alias("root"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of indices in place, in a union-find array that maps every index to the smallest in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
