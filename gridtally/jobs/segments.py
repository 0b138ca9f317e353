"""Cluster meters by load shape and store each cluster's centroid."""

from pyspark.sql import DataFrame

from gridtally import storage
from gridtally.jobs.warehouse import Warehouse
from gridtally.models import shapes


def segment_meters(
    readings: DataFrame, warehouse: Warehouse, max_clusters: int = 6
) -> DataFrame:
    """Write the `cluster_shapes` table and return each meter's cluster and centroid distance."""
    clustered = shapes.cluster_shapes(shapes.load_shapes(readings), max_clusters)
    centroids = shapes.compute_centroids(clustered)
    centroids_path = warehouse.path("cluster_shapes")
    storage.write_folder(centroids, centroids_path)
    stored_centroids = warehouse.spark.read.schema(centroids.schema).parquet(
        centroids_path
    )
    return shapes.compute_centroid_distances(clustered, stored_centroids)
