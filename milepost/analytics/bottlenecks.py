"""Bottleneck detection: the segments where queues form and the delays they cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from milepost.analytics.congestion import SLOW_SPEED
from milepost.analytics.flow import GRID_SECONDS, flow_reports
from milepost.analytics.limits import posted_limits
from milepost.functions.predicates import in_range
from milepost.operators.sequences import number_runs
from milepost.operators.windows import group_by_window, tumble
from milepost.road import CARRIAGEWAY, EAST, HOUR, REPORT_PERIOD, ROAD_SEGMENT


def bottleneck_delays(
    reports: DataFrame,
    road_segments: DataFrame,
    window_seconds: int = GRID_SECONDS,
    slow_speed: int = SLOW_SPEED,
) -> DataFrame:
    """Return the queue count, maximum queue length and vehicle-hours lost per bottleneck segment.

    A queue is a run of consecutive slow segments in one window, and its bottleneck is the segment
    furthest downstream. Each report adds a delay of ``1 - speed / speed_limit`` reporting periods.
    Reports at or above the limit, or without a positive limit, add no delay.
    """
    limit = col("speed_limit")
    delay_fraction = when(limit > col("speed"), 1 - col("speed") / limit).otherwise(0)
    valid_reports = flow_reports(reports).filter(in_range("dir") & in_range("seg"))
    with_limits = valid_reports.join(
        posted_limits(road_segments), list(ROAD_SEGMENT), "left"
    )
    slow_segments = (
        group_by_window(tumble(with_limits, window_seconds), *ROAD_SEGMENT)
        .agg(avg("speed").alias("avg_speed"), F.sum(delay_fraction).alias("lost_beats"))
        .filter(col("avg_speed") < slow_speed)
    )
    head_seg = when(col("dir") == EAST, F.max("seg")).otherwise(F.min("seg"))
    runs = number_runs(
        slow_segments, ["window_start", *CARRIAGEWAY], "seg", "seg", max_gap=1
    )
    queues = group_by_window(runs, *CARRIAGEWAY, "run_no").agg(
        head_seg.alias("seg"),
        count("*").alias("miles"),
        F.sum("lost_beats").alias("lost_beats"),
    )
    return queues.groupBy(*ROAD_SEGMENT).agg(
        count("*").alias("n_windows"),
        F.max("miles").cast("int").alias("max_miles"),
        (F.sum("lost_beats") * REPORT_PERIOD / HOUR).alias("lost_hours"),
    )
