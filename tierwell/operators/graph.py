"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are materialized to shared storage to truncate lineage and survive executor
loss. No join hints are used: Spark broadcasts a side only if its stored size allows it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from tierwell.errors import LakeError
from tierwell.tables.scratch import scratch_folder, materialize, materialize_with_metric


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_interval: int = 6,
    max_iterations: int = 600,
) -> DataFrame:
    """Compute weighted PageRank over ``source, target, weight`` edges, returning ``node, score``.

    Dangling nodes distribute their score evenly across all nodes. Scores sum to 1.
    Iteration stops when the relative L1 change in one step falls below ``tolerance``.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        transitions = materialize(
            _build_transitions(materialize(edges, scratch / "edges"), damping),
            scratch / "moves",
        )

        def propagate(scores: DataFrame) -> DataFrame:
            joined = transitions.join(scores, col("source").eqNullSafe(col("node")))
            new_score = F.sum(col("score") * col("chance"))
            return joined.groupBy(col("target").alias("node")).agg(
                new_score.alias("score")
            )

        hub_edges = transitions.filter(col("source").isNull())
        scores = hub_edges.select(
            col("target").alias("node"), col("chance").alias("score")
        )
        delta_expr = F.sum(F.abs(col("score") - col("before"))) / F.sum("score")
        for iteration in range(0, max_iterations, check_interval):
            for _ in range(check_interval - 1):
                scores = propagate(scores)
            previous_scores = scores.select("node", col("score").alias("before"))
            comparison = propagate(scores).join(previous_scores, "node", "left")
            scores, delta = materialize_with_metric(
                comparison, delta_expr, scratch / f"scores-{iteration}"
            )
            if delta is None or delta < tolerance:
                nodes = scores.filter(col("node").isNotNull())
                (total,) = nodes.agg(F.sum("score")).first()
                return materialize(
                    nodes.select("node", (col("score") / lit(total)).alias("score"))
                )
    raise LakeError(f"scores still moved after {max_iterations} steps")


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build transition probabilities (``chance``), routing teleportation through a null hub node.

    The hub has an edge to every real node. It avoids computing and broadcasting a global sum
    in each iteration, and preserves the relative scores of the real nodes.
    """
    nodes = edges.select(explode(array("source", "target")).alias("target")).distinct()
    hub = lit(None).cast(edges.schema["source"].dataType)
    hub_edges = nodes.select(hub, "target", lit(1))
    all_edges = edges.select("source", "target", "weight").union(hub_edges)
    out_weights = (
        all_edges.select("source", "weight")
        .union(nodes.select("target", lit(0)))
        .groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("total"))
    )
    transitions = all_edges.join(
        out_weights, col("source").eqNullSafe(col("node"))
    ).select(
        "source", "target", (damping * col("weight") / col("total")).alias("chance")
    )
    teleports = out_weights.select(
        "node", hub, when(col("total") > 0, 1 - damping).otherwise(1.0)
    )
    return transitions.union(teleports)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over distinct ``source, target, cost`` edges.

    Costs must be positive. Returns ``source, target, cost, hops`` for each connected pair of
    distinct nodes. Iteration ``k`` extends only the paths improved in iteration ``k - 1`` and
    accepts only strictly cheaper ones, so ``hops`` is the minimum among the lowest-cost paths.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        edges = materialize(
            edges.filter(col("source") != col("target")), scratch / "links"
        )
        next_edges = edges.selectExpr(
            "source AS target", "target AS next", "cost AS step"
        )
        best_paths = edges.select("source", "target", "cost", lit(1).alias("hops"))
        for hops in itertools.count(2):
            candidate_paths = (
                best_paths.filter(col("hops") == hops - 1)
                .join(next_edges, "target")
                .filter(col("source") != col("next"))
                .selectExpr("source", "next AS target", "cost + step AS offer")
            )
            keep_existing = coalesce(
                F.min("cost") <= F.min("offer"), F.min("offer").isNull()
            )
            merged = (
                best_paths.unionByName(candidate_paths, allowMissingColumns=True)
                .groupBy("source", "target")
                .agg(
                    least(F.min("cost"), F.min("offer")).alias("cost"),
                    when(keep_existing, F.min("hops")).otherwise(hops).alias("hops"),
                )
            )
            best_paths, max_hops = materialize_with_metric(
                merged, F.max("hops"), scratch / f"paths-{hops}"
            )
            if max_hops != hops:
                return materialize(best_paths)
