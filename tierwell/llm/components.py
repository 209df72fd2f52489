"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from tierwell.operators.joins import can_broadcast, join_lookup
from tierwell.tables.scratch import materialize, materialize_with_metric


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two columns of the same orderable type. Each iteration hooks every node to its
    smallest neighbour, halves the resulting paths, and moves all other edges up to the parents (Liu
    and Tarjan, 2019), so the iteration count is logarithmic in component size. The algorithm
    converges when every component is a star. To handle skew, edges of high-degree nodes are
    partially aggregated before each grouping, and joins are salted unless the parents are small
    enough to broadcast. Every iteration is materialized to the shared scratch directory.
    """
    edges, num_changed = _materialize_edges(
        raw_edges.toDF("left", "right").withColumn("moved", lit(True))
    )
    while num_changed:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        use_broadcast = can_broadcast(parents)
        with_node_parent = join_lookup(edges, parents, ["node"], "inner", use_broadcast)
        with_both_parents = join_lookup(
            with_node_parent,
            parents.toDF("root", "above"),
            ["root"],
            "left",
            use_broadcast,
        )
        is_parent_edge = col("root") == col("parent")
        edges, num_changed = _materialize_edges(
            with_both_parents.select(
                when(is_parent_edge, col("node"))
                .otherwise(col("parent"))
                .alias("left"),
                coalesce("above", "root").alias("right"),
                (~is_parent_edge | col("above").isNotNull()).alias("moved"),
            )
        )
    return edges


def _materialize_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the deduplicated edges and return them with the number that changed.

    Self-loops are dropped, and each edge is directed from its larger node to its smaller one.
    """
    edges = (
        raw_edges.filter("left != right")
        .groupBy(
            greatest("left", "right").alias("node"),
            least("left", "right").alias("root"),
        )
        .agg(F.max("moved").alias("moved"))
    )
    edges, num_changed = materialize_with_metric(edges, count_if("moved"))
    return edges.drop("moved"), num_changed
