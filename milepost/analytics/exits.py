"""Exit-lane usage metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, min_by, rank, struct

from milepost.functions.predicates import on_exit_lane, all_not_null
from milepost.operators.sequences import with_lookahead
from milepost.operators.windows import Windowing, group_by_window, tumble
from milepost.road import HOUR, ROAD_SEGMENT


def exit_reports(reports: DataFrame) -> DataFrame:
    """Return exit-lane reports with a non-null time and expressway."""
    return reports.filter(on_exit_lane() & all_not_null("time_s", "xway"))


def exit_lane_usage(
    reports: DataFrame, window_seconds: int = HOUR, windowing: Windowing = tumble
) -> DataFrame:
    """Count exit-lane reports per window and expressway, across both directions.

    This counts reports, not vehicles. ``first_time`` is the time of the earliest report.
    """
    return (
        group_by_window(
            windowing(exit_reports(reports), window_seconds), "xway", "lane"
        )
        .agg(F.min("time_s").alias("first_time"), count("*").alias("n_reports"))
        .select("window_start", "first_time", "xway", "lane", "n_reports")
    )


def exit_ramp_ranking(reports: DataFrame) -> DataFrame:
    """Count distinct vehicles per exit and hour, with each exit's share and rank by expressway."""
    valid_reports = exit_reports(reports).filter(all_not_null("vid", "dir", "seg"))
    by_expressway = Window.partitionBy("window_start", "xway")
    return (
        group_by_window(tumble(valid_reports, HOUR), *ROAD_SEGMENT)
        .agg(count_distinct("vid").alias("n_vehicles"))
        .withColumn(
            "share", col("n_vehicles") / F.sum("n_vehicles").over(by_expressway)
        )
        .withColumn("place", rank().over(by_expressway.orderBy(desc("n_vehicles"))))
    )


def exit_peak_hour(reports: DataFrame, span_seconds: int = HOUR) -> DataFrame:
    """Find each exit's busiest sliding window that starts at a report; ties go to the earliest."""
    per_second = (
        exit_reports(reports)
        .filter(all_not_null("dir", "seg"))
        .groupBy(*ROAD_SEGMENT, "time_s")
        .agg(count("*").alias("n"))
    )
    # Subtracting running totals takes linear time; Spark would recompute a sliding frame per row.
    by_offset = Window.partitionBy(*ROAD_SEGMENT, "block").orderBy("offset")
    total_through_span = F.sum("n").over(
        by_offset.rangeBetween(Window.unboundedPreceding, span_seconds - 1)
    )
    total_before_span = F.sum("n").over(by_offset) - col("n")
    return (
        with_lookahead(per_second, "time_s", span_seconds)
        .withColumn("offset", col("time_s") - col("block"))
        .withColumn("in_span", total_through_span - total_before_span)
        .filter("is_own")
        .groupBy(*ROAD_SEGMENT)
        .agg(
            min_by("time_s", struct(-col("in_span"), "time_s")).alias("peak_start"),
            F.max("in_span").alias("peak_reports"),
            F.sum("n").alias("n_reports"),
        )
    )
