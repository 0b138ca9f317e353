"""Find the meters with the most similar load shapes, without comparing all pairs.

The shapes are split into cells around randomly chosen members, and the cells again, until each
is small enough to be searched exactly by one task. Several such trees, with different choices,
make up for neighbours that a split has separated. The work grows as n log n. The distances are
true ones, but a meter's very nearest neighbour may be missed.
"""

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, row_number, xxhash64

from gridtally.operators.joins import attach
from gridtally.storage import materialize

# The tasks get this module's functions with the job, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PIVOTS = 256
# Cells come out uneven, so a split aims at this fraction of the leaf size.
_LEAF_FILL_RATIO = 0.3
# A large cell is split by many tasks, each of which takes about this many of its shapes.
_LANE_SIZE = 20_000

_POINT_COLUMNS = ["agent", "meter_id", "shape"]
_POINT_SCHEMA = "agent string, meter_id string, shape array<double>"
_PAIR_SCHEMA = "agent string, meter_id string, similar_agent string, similar_meter_id string, distance double"


def _to_shape_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(points.num_rows, -1)
    )


def _relative_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances, less a term that is the same along each row."""
    centre = np.median(targets, axis=0)
    points = points - centre
    targets = targets - centre
    return (targets**2).sum(axis=1) - 2 * points @ targets.T


def _assign_nearest_pivots(points: pa.Table, pivots: pa.Table) -> pa.Table:
    """Give each point its nearest pivot. Equal pivots share their points, so copies part too."""
    branch = np.zeros(0, np.int64)
    if points.num_rows:
        distinct, copies = np.unique(
            _to_shape_matrix(pivots), axis=0, return_counts=True
        )
        nearest = _relative_squared_distances(
            _to_shape_matrix(points), distinct
        ).argmin(axis=1)
        branch = copies.cumsum()[nearest] - points["draw"].to_numpy() % copies[nearest]
    return points.select([*_POINT_COLUMNS, "cell"]).append_column(
        "branch", pa.array(branch)
    )


def _split_oversized_cells(points: DataFrame, leaf_size: int) -> DataFrame:
    """Move the points of oversized cells, which carry their cell's `size`, into smaller cells."""
    points = points.withColumns(
        {
            "draw": xxhash64("cell", "agent", "meter_id"),
            "lanes": ceil(col("size") / _LANE_SIZE),
        }
    )
    # With a constant bound on the rank, each task cuts its own rows before the shuffle.
    pivots = (
        points.withColumn(
            "rank", row_number().over(Window.partitionBy("cell").orderBy("draw"))
        )
        .filter(col("rank") <= _MAX_PIVOTS)
        .filter(col("rank") <= ceil(col("size") / (leaf_size * _LEAF_FILL_RATIO)))
        .selectExpr("cell", "explode(sequence(0, lanes - 1))", "shape")
        .toDF("pivot_cell", "pivot_lane", "shape")
    )
    return (
        points.selectExpr(*_POINT_COLUMNS, "cell", "draw", "pmod(draw, lanes) AS lane")
        .groupBy("cell", "lane")
        .cogroup(pivots.groupBy("pivot_cell", "pivot_lane"))
        .applyInArrow(
            _assign_nearest_pivots, f"{_POINT_SCHEMA}, cell bigint, branch bigint"
        )
        .select(*_POINT_COLUMNS, xxhash64("cell", "branch").alias("cell"))
    )


def _assign_leaf_cells(shapes: DataFrame, trees: int, leaf_size: int) -> DataFrame:
    """Each shape once per tree, in a `cell` of at most `leaf_size` shapes. Roots always split."""
    points = shapes.selectExpr(
        *_POINT_COLUMNS, f"explode(sequence(1L, {trees}L)) AS cell"
    )
    leaves = []
    while True:
        sizes = points.groupBy("cell").agg(F.count("*").alias("size"))
        too_large = col("size") > (leaf_size if leaves else 0)
        oversized = materialize(sizes.filter(too_large), "oversized-cells")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaves, points)
        leaves.append(attach(points, oversized, ["cell"], "left_anti"))
        points = materialize(
            _split_oversized_cells(attach(points, oversized, ["cell"]), leaf_size),
            "cells",
        )


def _select_fallback_candidates(shapes: DataFrame, places: int) -> pa.Table:
    """A few shapes among which every meter finds enough candidates, should its cells lack them."""
    meter_ids = shapes.select("meter_id").distinct().sort("meter_id").limit(places + 1)
    copy_no = row_number().over(Window.partitionBy("meter_id").orderBy("agent"))
    return (
        shapes.join(broadcast(meter_ids), "meter_id")
        .withColumn("copy_no", copy_no)
        .filter(col("copy_no") <= places)
        .select(*_POINT_COLUMNS)
        .toArrow()
    )


def _find_nearest_neighbours(
    points: pa.Table, reserve: pa.Table, places: int
) -> pa.Table:
    """Each point's nearest shapes of other meters, among its cell's and the reserve."""

    def keys(table: pa.Table) -> list[tuple[str, str]]:
        return list(zip(table["agent"].to_pylist(), table["meter_id"].to_pylist()))

    points = points.select(_POINT_COLUMNS)
    members = set(keys(points))
    outside = pa.array([key not in members for key in keys(reserve)], pa.bool_())
    candidates = pa.concat_tables([points, reserve.filter(outside).cast(points.schema)])

    shapes = _to_shape_matrix(candidates)
    count = points.num_rows
    meter = (
        candidates["meter_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    remoteness = _relative_squared_distances(shapes[:count], shapes)
    remoteness[meter[:count, None] == meter] = np.inf
    places = min(places, len(shapes))
    others = np.argpartition(remoteness, places - 1, axis=1)[:, :places].ravel()
    own = np.arange(count).repeat(places)
    allowed = meter[own] != meter[others]
    own, others = own[allowed], others[allowed]
    return pa.table(
        {
            "agent": candidates["agent"].take(own),
            "meter_id": candidates["meter_id"].take(own),
            "similar_agent": candidates["agent"].take(others),
            "similar_meter_id": candidates["meter_id"].take(others),
            "distance": np.linalg.norm(shapes[own] - shapes[others], axis=1),
        }
    )


def find_similar_meters(
    shapes: DataFrame, places: int = 5, trees: int = 8, leaf_size: int = 128
) -> DataFrame:
    """For each shape, the nearest shapes of other meters, under any company, by `place`.

    The search is the same at every size: a shape is compared with the at most `leaf_size` others
    in its cell of each of the `trees`. More of either finds nearer shapes, at proportional cost.
    """
    reserve = _select_fallback_candidates(shapes, places)
    meter = ["agent", "meter_id"]
    other = ["similar_agent", "similar_meter_id"]
    by_distance = Window.partitionBy(*meter).orderBy("distance", *other)
    return (
        _assign_leaf_cells(shapes, trees, leaf_size)
        .groupBy("cell")
        .applyInArrow(
            lambda points: _find_nearest_neighbours(points, reserve, places),
            _PAIR_SCHEMA,
        )
        # A meter has only a few pairs per tree, so one shuffle serves both steps below.
        .repartition(*meter)
        .groupBy(*meter, *other)
        .agg(F.min("distance").alias("distance"))
        .select(
            *meter, row_number().over(by_distance).alias("place"), *other, "distance"
        )
        .filter(col("place") <= places)
    )
