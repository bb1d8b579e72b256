"""Compliance metrics and alerts for posted speed limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from milepost.analytics.speeding import mean_exceeds
from milepost.functions.predicates import in_traffic, all_not_null
from milepost.functions.values import normalize_vehicle_class
from milepost.operators.joins import broadcast_if_small
from milepost.operators.windows import Windowing, group_by_window, tumble
from milepost.road import ROAD_SEGMENT


def posted_limits(road_segments: DataFrame) -> DataFrame:
    """Return a lookup table of non-null speed limits by segment, broadcast if small enough."""
    return broadcast_if_small(
        road_segments.select(*ROAD_SEGMENT, "speed_limit").filter(
            all_not_null("speed_limit")
        )
    )


def with_excess(reports: DataFrame, road_segments: DataFrame) -> DataFrame:
    """Join valid travel-lane reports to posted limits and add ``excess`` (speed minus limit)."""
    return (
        reports.filter(in_traffic() & all_not_null("vid"))
        .join(posted_limits(road_segments), list(ROAD_SEGMENT))
        .withColumn("excess", col("speed").cast("bigint") - col("speed_limit"))
    )


def posted_limit_compliance(
    reports: DataFrame, road_segments: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Summarize how often, and by how much, each vehicle class exceeds each posted limit.

    The vehicles table grows with the fleet and some IDs are hot keys, so reports are pre-aggregated
    to one row per vehicle and limit before the join. This also avoids distinct counts.
    """
    positive_excess = when(col("excess") > 0, col("excess"))
    per_vehicle = (
        with_excess(reports, road_segments)
        .groupBy("vid", "speed_limit")
        .agg(
            F.count("*").alias("n_reports"),
            F.count(positive_excess).alias("n_over"),
            F.sum(positive_excess).alias("excess_sum"),
        )
    )
    classes = vehicles.select(
        "vid", normalize_vehicle_class("vehicle_class").alias("known_class")
    )
    return (
        per_vehicle.join(classes, "vid", "left")
        .groupBy(
            coalesce("known_class", lit("unknown")).alias("vehicle_class"),
            "speed_limit",
        )
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_over").alias("n_over"),
            F.count("*").alias("n_vehicles"),
            F.count("excess_sum").alias("n_vehicles_over"),
            try_divide(F.sum("excess_sum"), F.sum("n_over")).alias("avg_excess"),
        )
    )


def posted_limit_alerts(
    reports: DataFrame,
    road_segments: DataFrame,
    window_seconds: int = 600,
    tolerance: int = 10,
    windowing: Windowing = tumble,
) -> DataFrame:
    """Return vehicles whose mean excess over posted limits in a window is above ``tolerance``."""
    total = col("excess_sum")
    count = col("n_reports")
    valid_reports = with_excess(reports, road_segments).filter(all_not_null("time_s"))
    return (
        group_by_window(windowing(valid_reports, window_seconds), "vid")
        .agg(
            F.min("time_s").alias("first_time"),
            F.count("*").alias("n_reports"),
            F.sum("excess").alias("excess_sum"),
            F.max("excess").alias("max_excess"),
        )
        .filter(mean_exceeds(total, count, tolerance))
        .withColumn("avg_excess", total / count)
        .select(
            "window_start", "vid", "first_time", "n_reports", "avg_excess", "max_excess"
        )
    )
