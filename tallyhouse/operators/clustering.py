"""K-means on standardized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    lit,
    stddev_pop,
    when,
)

from tallyhouse.sources.scratch import materialize

# The fit converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.002
MAX_ITERATIONS = 100


def assign_clusters(
    df: DataFrame, features: Sequence[Column], k: int, output_col: str, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardized features and add each row's cluster id as `output_col`.

    Features must not be null. Clusters are numbered by the sum of their centroid's coordinates.
    Centroids are fitted on all rows without sampling, regardless of the input size.
    """
    scaled_features = _standardize_features(df, features)
    centroids = _fit_centres(df, scaled_features, k, seed)
    if not centroids:
        return df.withColumn(output_col, lit(0))
    squared_distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    cluster_id = array_position(squared_distances, array_min(squared_distances)) - 1
    return df.withColumn(output_col, cluster_id.cast("int"))


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Convert each feature to a z-score, or to 0 if it is constant."""
    stats = df.agg(
        *(array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features)
    ).first()
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, stats)
    ]


def _fit_centres(
    df: DataFrame, features: Sequence[Column], k: int, seed: int
) -> list[list[float]]:
    # Sort so that the random initialization does not depend on the input row order.
    points = materialize(df.select(array(*features).alias("point")).orderBy("point"))
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(vectors)
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)
