"""Predict a meter's voltage level from its loss factors. Lower voltages have higher losses.

Meters with a known level cast kernel-weighted votes that decay with the difference in losses.
Votes are aggregated in a histogram to avoid pairwise comparisons, and each meter's own vote is
excluded from its prediction (leave-one-out).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    percentile_approx,
    row_number,
    struct,
    transform,
    when,
)

from gridtally.operators.factors import get_usable_factors
from gridtally.storage import materialize

# Bin width is 5% of the loss, except for losses near `_SMALL_LOSS`. All finite doubles map to
# fewer than 30,000 bins, which bounds the size of the broadcast histogram.
_BIN_WIDTH = 0.05
_SMALL_LOSS = 0.001

# Gaussian kernel weights indexed by distance in bins, scaled to integers so that sums are exact.
_KERNEL_RADIUS = 12
_KERNEL_WEIGHTS = [
    round(1e6 * math.exp(-((distance / 3) ** 2) / 2))
    for distance in range(_KERNEL_RADIUS + 1)
]


def _build_meter_features(factors: DataFrame) -> DataFrame:
    """Return each meter's `known_level` (null unless unique) and its median loss factor's `bin`."""
    losses = greatest(least(col("factor") - 1, lit(1e300)), lit(-1e300))
    min_level = F.min("voltage_level")
    return (
        get_usable_factors(factors)
        .select(
            "meter_id", "voltage_level", nullifzero("loss_factor").alias("loss_factor")
        )
        .distinct()
        .groupBy("meter_id")
        .agg(
            when(min_level == F.max("voltage_level"), min_level).alias("known_level"),
            percentile_approx("loss_factor", 0.5).alias("factor"),
        )
        .filter("factor IS NOT NULL")
        .withColumn("bin", floor(asinh(losses / _SMALL_LOSS) / _BIN_WIDTH))
        .select("meter_id", "known_level", "bin")
    )


def _leave_one_out_vote(candidates_col: str, self_weight: int) -> Column:
    """Return the most-voted level excluding the meter's own vote, or null if no votes remain.

    A meter votes for only one level, so the top two candidates are enough to find the winner.
    """

    def subtract_self_vote(candidate: Column) -> Column:
        self_vote = when(candidate.level == col("known_level"), self_weight).otherwise(
            0
        )
        return candidate.withField("votes", candidate.votes - self_vote)

    best = array_max(transform(candidates_col, subtract_self_vote))
    return when(best.votes > 0, best.level)


def impute_voltage_levels(factors: DataFrame) -> DataFrame:
    """Return each meter's `known_level` and the `predicted_level` inferred from other meters."""
    meters = materialize(_build_meter_features(factors), "meter-losses")
    histogram = (
        meters.dropna().groupBy("bin", col("known_level").alias("level")).count()
    )
    vote_order = [desc("votes"), desc("level")]

    weight = lit(_KERNEL_WEIGHTS)[F.abs("offset")]
    top_levels_by_bin = (
        histogram.withColumn(
            "offset", expr(f"explode(sequence({-_KERNEL_RADIUS}, {_KERNEL_RADIUS}))")
        )
        .groupBy((col("bin") + col("offset")).alias("bin"), "level")
        .agg(F.sum(col("count") * weight).alias("votes"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("bin").orderBy(*vote_order))
        )
        .filter("rank <= 2")
        .groupBy("bin")
        .agg(collect_list(struct("votes", "level")).alias("nearby"))
    )
    # Fall back to the most common level when no other labelled meter is within the kernel radius.
    level_counts = histogram.groupBy("level").agg(F.sum("count").alias("votes"))
    most_common_levels = [
        struct(lit(row.votes).alias("votes"), lit(row.level).alias("level"))
        for row in level_counts.sort(*vote_order).take(2)
    ]
    predicted = coalesce(
        _leave_one_out_vote("nearby", _KERNEL_WEIGHTS[0]),
        _leave_one_out_vote("commonest", 1),
    )
    return (
        meters.join(broadcast(top_levels_by_bin), "bin", "left")
        .withColumn(
            "commonest",
            array(*most_common_levels).cast("array<struct<votes long,level string>>"),
        )
        .select("meter_id", "known_level", predicted.alias("predicted_level"))
    )
