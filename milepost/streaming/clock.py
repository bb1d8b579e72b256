"""Event time, watermarking and end-of-input handling for report streams.

Spark closes a window only when a later row arrives, so a finite stream would never emit its last
results. The clock therefore reads a second source, a folder that stays empty until the input ends
and then yields a sentinel row with a far-future timestamp. The sentinel is unioned with the reports
after they are filtered, so the filters cannot drop it.

Spark's watermark starts at the Unix epoch and its timestamps have a smaller range than a bigint.
The clock adds an offset to ``time_s``, so that negative times are not dropped, and tracks it
exactly for about 35,000 years on either side of zero. For tumbling windows it is clamped beyond
that range: it stays monotonic, and out-of-range reports keep their correct windows and never cause
each other to be dropped as late. Jobs that measure gaps need it to keep advancing, so for them it
wraps around within the outer half of the range instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    timestamp_seconds,
    try_add,
    try_subtract,
    unix_seconds,
    when,
    window,
)

from milepost.operators.windows import STREAM_WINDOW, tumble
from milepost.sources.folders import make_folder
from milepost.streaming.job import StreamOptions

ERA_SECONDS = 2**40

# To support chained aggregations, Spark filters late rows by the previous micro-batch's watermark.
# A single aggregation can use the current watermark, which reflects all earlier deliveries.
EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

# Report timestamps span at most 2 * ERA_SECONDS, so this delay closes no window until input ends.
_UNBOUNDED_SECONDS = 2 * ERA_SECONDS
_AFTER_ALL_REPORTS = 3 * ERA_SECONDS
_MAX_CLOCK_SECONDS = 6 * ERA_SECONDS


@dataclass(frozen=True)
class EventClock:
    """Derives the watermarked event-time column ``clock`` from a stream's ``time_s``.

    Adding the ``clock_offset`` column to a clock value converts it back to report time.
    """

    options: StreamOptions

    def attach(
        self,
        reports: DataFrame,
        step: int = 1,
        announce_end: bool = False,
        saturate: bool = False,
    ) -> DataFrame:
        """Add the clock and the end-of-input source, keeping multiples of ``step`` aligned.

        With ``announce_end``, an extra sentinel row of nulls is finalized when the input ends, to
        notify a downstream stage. With ``saturate``, the clock is clamped instead of wrapping.
        """
        half_range = ERA_SECONDS // 2 // step * step - step
        time = col("time_s")
        if saturate:
            time = greatest(lit(-2 * half_range), least(time, lit(2 * half_range)))
        else:
            wrap_sign = (
                when(time >= half_range, 1).when(time <= -half_range, -1).otherwise(0)
            )
            time = time % half_range + wrap_sign * half_range
        clock_seconds = time + (2 * half_range + step)
        timestamped_reports = reports.withColumns(
            {
                "reading": clock_seconds,
                "clock_offset": try_subtract("time_s", clock_seconds),
            }
        )
        spark = reports.sparkSession
        sentinel_times = (
            [_AFTER_ALL_REPORTS, _MAX_CLOCK_SECONDS]
            if announce_end
            else [_MAX_CLOCK_SECONDS]
        )
        sentinels = spark.readStream.text(
            make_folder(spark, self.options.end_folder)
        ).select(
            explode(lit(sentinel_times)).alias("reading"), lit(0).alias("clock_offset")
        )
        lateness = self.options.lateness_seconds
        delay = (
            _UNBOUNDED_SECONDS
            if lateness is None
            else min(lateness, _UNBOUNDED_SECONDS)
        )
        return (
            timestamped_reports.unionByName(sentinels, allowMissingColumns=True)
            .withColumn("clock", timestamp_seconds("reading"))
            .drop("reading")
            .withWatermark("clock", f"{delay} seconds")
        )

    def tumble(self, reports: DataFrame, seconds: int) -> DataFrame:
        """Assign reports to watermarked tumbling windows."""
        windowed = tumble(self.attach(reports, step=seconds, saturate=True), seconds)
        return windowed.withColumn(STREAM_WINDOW, window("clock", f"{seconds} seconds"))


def to_report_time(timestamp_col: str) -> Column:
    """Convert a clock timestamp, such as a window bound, back to ``time_s`` seconds."""
    return try_add(unix_seconds(timestamp_col), col("clock_offset"))
