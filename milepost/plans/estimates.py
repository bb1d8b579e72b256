"""Approximate aggregations based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import sketches
from milepost.sources.folders import make_work_folder
from milepost.sources.sinks import write_table
from milepost.sources.tables import read_reports


def approx_exit_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct exiting vehicles at four grains using only a persisted sketch table."""
    sketches_df = sketches.exit_vehicle_sketches(read_reports(spark, data_dir))
    return sketches.exit_vehicle_totals(
        write_table(sketches_df, make_work_folder(spark, "sketches"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of report arrival delay per expressway and hour."""
    return sketches.delay_quantiles(read_reports(spark, data_dir))


def approx_heavy_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: vehicle IDs that account for more than 1% of an hour's reports."""
    return sketches.heavy_hitter_vehicle_ids(read_reports(spark, data_dir))
