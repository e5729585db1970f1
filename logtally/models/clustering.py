"""K-means clustering on array columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

_MAX_ATTEMPTS = 5


class ClusteringResult(NamedTuple):
    """The input rows with their assigned ``cluster_no``, and the centroid of each cluster."""

    members: DataFrame
    centres: list[np.ndarray]


def kmeans(df: DataFrame, features: Column, k: int) -> ClusteringResult:
    """Run k-means on a materialized DataFrame.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct points. A run that
    produces an empty cluster is retried with a different seed.
    """
    if df.isEmpty():
        return ClusteringResult(df.withColumn("cluster_no", lit(0).cast("bigint")), [])
    features_df = df.withColumn("features", array_to_vector(features))
    for seed in range(_MAX_ATTEMPTS):
        # Use the row solver: the block solver crashes on fewer than k distinct points.
        model = KMeans(k=k, initSteps=k, maxIter=30, seed=seed, solver="row").fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    members = model.transform(features_df).select(
        *df.columns, col("prediction").cast("bigint").alias("cluster_no")
    )
    return ClusteringResult(members, model.clusterCenters())
