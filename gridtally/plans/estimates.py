"""Model-based queries: forecasting, risk scoring, clustering and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.segments import segment_meters
from gridtally.jobs.warehouse import Warehouse
from gridtally.models import forecast, inspection, neighbours, revision, voltage
from gridtally.models.shapes import load_shapes
from gridtally.schema import FINAL_VERSION
from gridtally.sources.tables import (
    loss_factors,
    meter_readings,
    read_readings_and_factors,
)


def similar_meters(
    spark: SparkSession,
    data_dir: str,
    places: int = 5,
    trees: int = 8,
    leaf_size: int = 128,
) -> DataFrame:
    """Find each meter's nearest neighbours by load shape, as candidate substitutes."""
    shapes = load_shapes(meter_readings(spark, data_dir))
    return neighbours.find_similar_meters(shapes, places, trees, leaf_size)


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters into up to six segments by daily load shape."""
    return segment_meters(meter_readings(spark, data_dir), Warehouse.temporary(spark))


def daily_consumption_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-23",
    version: str = FINAL_VERSION,
) -> DataFrame:
    """Forecast each meter's daily energy for the week starting on `first_day`."""
    return forecast.daily_consumption_forecast(
        meter_readings(spark, data_dir), first_day, version
    )


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-23",
    version: str = FINAL_VERSION,
) -> DataFrame:
    """Forecast each company's hourly imported energy for the week starting on `first_day`."""
    return forecast.hourly_demand_forecast(
        meter_readings(spark, data_dir), first_day, version
    )


def revision_risk(
    spark: SparkSession, data_dir: str, period: str = "2024-02"
) -> DataFrame:
    """Estimate the probability that each preliminary daily reading in `period` is revised."""
    return revision.estimate_revision_risk(meter_readings(spark, data_dir), period)


def voltage_level_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each meter's voltage level from its loss factors, alongside the published level."""
    return voltage.impute_voltage_levels(loss_factors(spark, data_dir))


def abnormal_meters(
    spark: SparkSession,
    data_dir: str,
    version: str = FINAL_VERSION,
    last_day: str | None = None,
) -> DataFrame:
    """Rank meters as candidates for field inspection."""
    return inspection.detect_abnormal_meters(
        *read_readings_and_factors(spark, data_dir), version, last_day
    )
