"""Streaming jobs that read incoming raw report files and write results directly to CSV folders.

Each job reads and validates every line once. Lines missing a required field are appended, with
their file name, to a Parquet table at ``rejects_path`` (by default ``_rejected`` inside the first
output). With ``strict``, the first invalid line fails the stream instead.

Each micro-batch writes to its own subfolder of each output. If the job stops between two writes,
the micro-batch is retried and overwrites its subfolders, so the outputs are eventually consistent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, struct

from milepost.analytics.exits import exit_lane_usage
from milepost.analytics.speeding import section_speeders
from milepost.analytics.speeds import fastest_vehicle, segment_speeds
from milepost.functions.lines import EXIT_LANE_LAYOUT, SEGMENT_LAYOUT, SPEEDERS_LAYOUT
from milepost.functions.predicates import in_section, on_exit_lane, all_not_null
from milepost.jobs.raw_files import EVIDENCE, SPEED_COLUMNS, filter_relevant_or_invalid
from milepost.road import Section
from milepost.sources.folders import require_disjoint_paths
from milepost.sources.sinks import rejects_folder
from milepost.sources.text import parse_lines
from milepost.streaming.clock import EAGER_WATERMARK_SETTINGS, EventClock
from milepost.streaming.job import (
    StreamJob,
    StreamOptions,
    read_line_stream,
    batch_folder,
    materialize_batch,
)

# Maps each output path to the transform that builds its CSV rows from finalized window results.
_Outputs = Mapping[str, Callable[[DataFrame], DataFrame]]


def exit_lane_usage_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> StreamJob:
    """Append ``window_start,first_time,xway,lane,n_reports`` as each hourly window closes."""
    require_disjoint_paths(spark, input_path, output_path, rejects_path)
    lines = parse_lines(
        read_line_stream(spark, input_path, options), EXIT_LANE_LAYOUT, strict
    )
    reports, rejects = _split_reports_and_rejects(lines, on_exit_lane(), options)
    usage = exit_lane_usage(reports, windowing=EventClock(options).tumble)
    outputs = {output_path: lambda df: df}
    return _build_job(
        usage, rejects, outputs, rejects_path, options, EAGER_WATERMARK_SETTINGS
    )


def section_speeders_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    section: Section,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> StreamJob:
    """Append ``first_time,xway,n_vehicles,vids`` as each window closes."""
    require_disjoint_paths(spark, input_path, output_path, rejects_path)
    lines = parse_lines(
        read_line_stream(spark, input_path, options), SPEEDERS_LAYOUT, strict
    )
    reports, rejects = _split_reports_and_rejects(lines, in_section(section), options)
    speeders = section_speeders(reports, section, EventClock(options).tumble)
    outputs = {output_path: lambda df: df.drop("window_start")}
    return _build_job(speeders, rejects, outputs, rejects_path, options, {})


def segment_report_job(
    spark: SparkSession,
    input_path: str,
    speeds_path: str,
    fastest_path: str,
    options: StreamOptions,
    segment: int,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> StreamJob:
    """Append ``vid,xway,avg_speed`` for all vehicles and for the fastest as each hour closes."""
    require_disjoint_paths(spark, input_path, speeds_path, fastest_path, rejects_path)
    lines = parse_lines(
        read_line_stream(spark, input_path, options), SEGMENT_LAYOUT, strict
    )
    reports, rejects = _split_reports_and_rejects(lines, col("seg") == segment, options)
    speeds = segment_speeds(reports, segment, windowing=EventClock(options).tumble)
    outputs = {
        speeds_path: lambda df: df.select(*SPEED_COLUMNS),
        fastest_path: lambda df: fastest_vehicle(df).select(*SPEED_COLUMNS),
    }
    return _build_job(
        speeds, rejects, outputs, rejects_path, options, EAGER_WATERMARK_SETTINGS
    )


def _split_reports_and_rejects(
    parsed: DataFrame, predicate: Column, options: StreamOptions
) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into reports matching ``predicate`` and invalid lines, using one scan.

    Spark reuses identical shuffle exchanges. Unpacking the rows after the shuffle blocks predicate
    pushdown and column pruning, which would make the branches' exchanges differ and prevent reuse.
    """
    n_partitions = (
        options.state_partitions or parsed.sparkSession.sparkContext.defaultParallelism
    )
    packed = filter_relevant_or_invalid(parsed, predicate).select(
        array(struct("*")).alias("line")
    )
    shuffled = packed.repartition(n_partitions).select(inline("line"))
    return shuffled.filter("readable").drop(*EVIDENCE), shuffled.filter(
        "NOT readable"
    ).select(EVIDENCE)


def _build_job(
    results: DataFrame,
    rejects: DataFrame,
    outputs: _Outputs,
    rejects_path: str | None,
    options: StreamOptions,
    settings: Mapping[str, str],
) -> StreamJob:
    rejects_path = rejects_path or rejects_folder(next(iter(outputs)))
    is_rejected = all_not_null("raw_line")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        counts = count_if(is_rejected).alias("bad"), count_if(~is_rejected).alias(
            "closed"
        )
        materialized = materialize_batch(batch.observe(observation, *counts), options)
        if observation.get["bad"]:
            batch_rejects = materialized.filter(is_rejected).select(EVIDENCE)
            batch_rejects.write.parquet(
                batch_folder(rejects_path, batch_id), mode="overwrite"
            )
        if observation.get["closed"]:
            for path, transform in outputs.items():
                output_df = transform(materialized.filter(~is_rejected).drop(*EVIDENCE))
                output_df.write.csv(batch_folder(path, batch_id), mode="overwrite")

    writer = results.unionByName(
        rejects, allowMissingColumns=True
    ).writeStream.foreachBatch(write_batch)
    return StreamJob(results.sparkSession, options, {"lines": writer}, settings)
