"""Each vehicle's mean speed per window, and the fastest vehicles on a segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, try_add

from milepost.functions.predicates import all_not_null
from milepost.functions.values import pack_sort_key, truncated_mean
from milepost.operators.windows import (
    Windowing,
    top_n_per_window,
    group_by_window,
    top_per_window,
    tumble,
)
from milepost.road import HOUR

# Break speed ties by earliest report, then by lowest vehicle id.
SPEED_TIEBREAKERS = ("first_time", "vid")


def speed_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with a null in any column needed to compute a vehicle's mean speed."""
    return reports.filter(all_not_null("time_s", "vid", "speed", "xway"))


def segment_reports(reports: DataFrame, segment: int) -> DataFrame:
    """Return the speed reports for one segment across all expressways, lanes and directions."""
    return speed_reports(reports).filter(col("seg") == segment)


def vehicle_totals(windowed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate reports per window and vehicle into ``first_time, xway, n_reports, speed_sum``.

    A vehicle that changes expressway still produces one row, attributed to the expressway of its
    earliest report. Ties are broken by the lowest expressway number.
    """
    sort_key = pack_sort_key(col("time_s") - col("window_start"), col("xway"))
    return group_by_window(windowed, *keys, "vid").agg(
        F.min("time_s").alias("first_time"),
        min_by("xway", sort_key).alias("xway"),
        count("*").alias("n_reports"),
        F.sum("speed").alias("speed_sum"),
    )


def vehicle_window_means(reports: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each vehicle's report count and unrounded mean speed per window, across segments."""
    return vehicle_totals(tumble(speed_reports(reports), window_seconds)).select(
        "window_start",
        try_add("window_start", lit(window_seconds)).alias("window_end"),
        "vid",
        "first_time",
        "xway",
        "n_reports",
        "speed_sum",
        (col("speed_sum") / col("n_reports")).alias("avg_speed"),
    )


def segment_speeds(
    reports: DataFrame,
    segment: int,
    window_seconds: int = HOUR,
    windowing: Windowing = tumble,
) -> DataFrame:
    """Compute each vehicle's mean speed on one segment per window, truncated to an integer."""
    windowed = windowing(segment_reports(reports, segment), window_seconds)
    return _with_truncated_mean(vehicle_totals(windowed))


def fastest_vehicle(speeds: DataFrame) -> DataFrame:
    """Return the single `segment_speeds` row with the highest mean speed in each window."""
    return top_per_window(speeds, "avg_speed", SPEED_TIEBREAKERS)


def segment_top_vehicles(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` fastest vehicles per hour and segment, with no tied ranks."""
    windowed = tumble(speed_reports(reports).filter(all_not_null("seg")), HOUR)
    speeds = _with_truncated_mean(vehicle_totals(windowed, ["seg"]))
    return top_n_per_window(
        speeds, "avg_speed", SPEED_TIEBREAKERS, top_n, ["seg"]
    ).select("window_start", "seg", "place", "vid", "xway", "avg_speed", "first_time")


def _with_truncated_mean(totals: DataFrame) -> DataFrame:
    mean = truncated_mean("speed_sum", "n_reports")
    return totals.withColumn("avg_speed", mean).drop("speed_sum", "n_reports")
