"""K-means clustering of rows by their feature vectors."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tierwell.errors import ConvergenceError
from tierwell.session import run_in_parallel
from tierwell.tables.scratch import materialize

MAX_ITERATIONS = 2_000


def k_means(
    df: DataFrame, key_col: str, features_col: str, clusters: int, num_runs: int = 8
) -> DataFrame:
    """Add ``cluster_id``, numbered from 1 in order of each cluster's minimum ``key_col``.

    ``features_col`` must be an array of doubles. Fits ``num_runs`` seeded models to convergence
    in parallel and selects the one with the fewest empty clusters, then the lowest cost.
    ``clusters`` is capped at the number of distinct feature vectors.
    """
    points = materialize(df).withColumn("_vector", array_to_vector(features_col))
    effective_k = points.select(features_col).distinct().limit(clusters).count()
    if effective_k < 2:
        return points.drop("_vector").withColumn("cluster_id", lit(1))

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            featuresCol="_vector",
            predictionCol="_cluster",
            k=effective_k,
            initSteps=clusters,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
            seed=seed,
        ).fit(points)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the centres were still moving after {MAX_ITERATIONS} steps"
            )
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return effective_k - num_nonempty, model.summary.trainingCost, seed, model

    runs = run_in_parallel(
        df.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    assignments = min(runs)[-1].transform(points)
    min_keys = assignments.groupBy("_cluster").agg(F.min(key_col)).collect()
    cluster_order = [cluster for cluster, _ in sorted(min_keys, key=lambda row: row[1])]
    cluster_id = array_position(lit(cluster_order), col("_cluster")).cast("int")
    return assignments.withColumn("cluster_id", cluster_id).drop("_vector", "_cluster")
