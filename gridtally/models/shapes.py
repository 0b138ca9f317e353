"""Build and cluster normalised daily load shapes for each meter."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, expr, lit

from gridtally.functions import energy
from gridtally.operators.readings import hour_values
from gridtally.schema import (
    ENERGY_TOLERANCE,
    FINAL_VERSION,
    HOURS,
    HOURS_PER_DAY,
    IMPORT_FLOW,
)
from gridtally.storage import materialize

_SEED = 1
# K-means has converged once no centroid moves further than this in an iteration.
_KMEANS_TOLERANCE = 1e-3


def load_shapes(readings: DataFrame, version: str = FINAL_VERSION) -> DataFrame:
    """Return each meter's median hourly import as a `shape` of 24 fractions of `day_energy`.

    Meters with no value for some hour, or with near-zero energy, are excluded. The result is
    materialized because every consumer reads it several times.
    """
    imports = readings.filter(
        (col("version") == version) & (col("flow") == IMPORT_FLOW)
    )
    shapes = (
        hour_values(imports)
        .groupBy("agent", "meter_id")
        .agg(*energy.build_hour_columns("median({hour})"))
        .withColumn("day_energy", expr(" + ".join(HOURS)))
        .filter(
            (col("day_energy") > ENERGY_TOLERANCE) & (col("day_energy") < float("inf"))
        )
        .select(
            "agent",
            "meter_id",
            "day_energy",
            energy.hour_array("{hour} / day_energy").alias("shape"),
        )
    )
    return materialize(shapes, "shapes")


def _euclidean_distance(left: str, right: str) -> Column:
    squared_diffs = (
        f"pow({left}[{index}] - {right}[{index}], 2)" for index in range(HOURS_PER_DAY)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def cluster_shapes(shapes: DataFrame, max_clusters: int = 6) -> DataFrame:
    """Add a k-means `cluster_id` to each shape."""
    if max_clusters < 2 or shapes.select("shape").distinct().limit(2).count() < 2:
        return shapes.withColumn("cluster_id", lit(0))
    features_df = shapes.withColumn("features", array_to_vector(col("shape")))
    kmeans = KMeans(
        k=max_clusters, predictionCol="cluster_id", tol=_KMEANS_TOLERANCE, seed=_SEED
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return the centroid (`mean_shape`) and meter count of each cluster."""
    hourly_means = (expr(f"avg(shape[{index}])") for index in range(HOURS_PER_DAY))
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("meters"), array(*hourly_means).alias("mean_shape")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each meter's cluster and the Euclidean distance from its shape to the centroid."""
    # Safe to broadcast: one row per cluster.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "agent",
        "meter_id",
        "day_energy",
        "cluster_id",
        _euclidean_distance("shape", "mean_shape").alias("distance"),
    )
