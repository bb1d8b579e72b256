"""Streaming jobs that write each event-time window's results once, when the window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window

from milepost.analytics.exits import exit_lane_usage
from milepost.analytics.flow import GRID_SECONDS, flow_reports
from milepost.analytics.limits import posted_limit_alerts
from milepost.analytics.speeding import section_speeders
from milepost.analytics.speeds import fastest_vehicle, segment_speeds
from milepost.road import MINUTE, ROAD_SEGMENT, Section
from milepost.sources.folders import require_disjoint_paths
from milepost.streaming.clock import (
    EAGER_WATERMARK_SETTINGS,
    EventClock,
    to_report_time,
)
from milepost.streaming.job import (
    StreamJob,
    StreamOptions,
    build_append_writer,
    read_parquet_stream,
    batch_folder,
    materialize_batch,
)

EXIT_USAGE_SCHEMA = (
    "window_start bigint, first_time bigint, xway int, lane int, n_reports bigint"
)
SPEEDERS_SCHEMA = (
    "window_start bigint, first_time bigint, xway int, n_vehicles bigint, vids string"
)
SEGMENT_SPEED_SCHEMA = "window_start bigint, vid bigint, xway int, avg_speed bigint"
SLIDING_SPEED_SCHEMA = (
    "window_end bigint, xway int, dir int, seg int, n_reports bigint, avg_speed double"
)
LIMIT_ALERT_SCHEMA = (
    "window_start bigint, vid bigint, first_time bigint, n_reports bigint, avg_excess double, "
    "max_excess bigint"
)

_SEGMENT_SPEED_COLUMNS = ["window_start", "vid", "xway", "avg_speed"]


def exit_lane_usage_job(
    spark: SparkSession, input_path: str, output_path: str, options: StreamOptions
) -> StreamJob:
    """Append hourly exit-lane counts to a CSV folder as typed reports arrive.

    A window is finalized once a previous micro-batch has contained an exit-lane report with an
    event time at or after the window end plus the watermark delay.
    """
    reports = read_parquet_stream(spark, input_path, options)
    usage = exit_lane_usage(reports, windowing=EventClock(options).tumble)
    writers = {"usage": build_append_writer(usage, output_path, "csv")}
    return StreamJob(spark, options, writers, EAGER_WATERMARK_SETTINGS)


def section_speeders_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    section: Section,
) -> StreamJob:
    """Append each window's speeders per expressway to a CSV folder."""
    reports = read_parquet_stream(spark, input_path, options)
    speeders = section_speeders(reports, section, EventClock(options).tumble)
    return StreamJob(
        spark, options, {"speeders": build_append_writer(speeders, output_path, "csv")}
    )


def segment_speeds_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    segment: int,
) -> StreamJob:
    """Append each vehicle's hourly average speed on a segment to a CSV folder."""
    reports = read_parquet_stream(spark, input_path, options)
    speeds = segment_speeds(reports, segment, windowing=EventClock(options).tumble)
    writer = build_append_writer(
        speeds.select(_SEGMENT_SPEED_COLUMNS), output_path, "csv"
    )
    return StreamJob(spark, options, {"speeds": writer})


def segment_report_job(
    spark: SparkSession,
    input_path: str,
    speeds_path: str,
    fastest_path: str,
    options: StreamOptions,
    segment: int,
) -> StreamJob:
    """Write a segment's hourly speeds and fastest vehicles to two CSV folders from one stream.

    All rows for an hour are emitted in the same micro-batch. If the job stops between the two
    writes, that micro-batch is retried and overwrites its subfolder in both outputs.
    """
    require_disjoint_paths(spark, input_path, speeds_path, fastest_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        speeds = materialize_batch(batch, options)
        if speeds.isEmpty():
            return
        for df, path in (
            (speeds, speeds_path),
            (fastest_vehicle(speeds), fastest_path),
        ):
            writer = df.select(_SEGMENT_SPEED_COLUMNS).write
            writer.csv(batch_folder(path, batch_id), mode="overwrite")

    reports = read_parquet_stream(spark, input_path, options)
    hourly_speeds = segment_speeds(
        reports, segment, windowing=EventClock(options).tumble
    )
    writer = hourly_speeds.select(*_SEGMENT_SPEED_COLUMNS, "first_time").writeStream
    return StreamJob(spark, options, {"segment": writer.foreachBatch(write_batch)})


def sliding_segment_speed_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    window_seconds: int = GRID_SECONDS,
    slide_seconds: int = MINUTE,
) -> StreamJob:
    """Append each segment's average speed over a sliding window of ``window_seconds`` to a table.

    Reports are pre-aggregated per slide interval, so only the partial aggregates are duplicated
    across overlapping windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    reports = flow_reports(read_parquet_stream(spark, input_path, options))
    window_duration = f"{window_seconds} seconds"
    slide_duration = f"{slide_seconds} seconds"
    speeds = (
        EventClock(options)
        .attach(reports, step=slide_seconds)
        .groupBy(window("clock", slide_duration), "clock_offset", *ROAD_SEGMENT)
        .agg(count("*").alias("n"), F.sum("speed").alias("speed_sum"))
        .groupBy(
            window("window", window_duration, slide_duration),
            "clock_offset",
            *ROAD_SEGMENT,
        )
        .agg(
            F.sum("n").alias("n_reports"),
            (F.sum("speed_sum") / F.sum("n")).alias("avg_speed"),
        )
        .withColumn("window_end", to_report_time("window.end"))
        .select("window_end", *ROAD_SEGMENT, "n_reports", "avg_speed")
    )
    return StreamJob(
        spark, options, {"speeds": build_append_writer(speeds, output_path)}
    )


def posted_limit_alerts_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    road_segments: DataFrame,
) -> StreamJob:
    """Append an alert to a table for each vehicle and window well above the posted speed limits."""
    reports = read_parquet_stream(spark, input_path, options)
    alerts = posted_limit_alerts(
        reports, road_segments, windowing=EventClock(options).tumble
    )
    return StreamJob(
        spark, options, {"alerts": build_append_writer(alerts, output_path)}
    )
