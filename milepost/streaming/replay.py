"""Run a streaming job to completion over a recorded feed.

A backfill reads the recorded files in place. A replay reproduces what a job would have emitted as
the deliveries arrived; it copies every recorded row into a temporary input folder.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from heapq import nlargest
from itertools import groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_millis

from milepost.session import choose_num_partitions
from milepost.sources import folders
from milepost.sources.tables import FEED_SCHEMA
from milepost.sources.text import write_lines
from milepost.streaming.clock import ERA_SECONDS
from milepost.streaming.job import StreamJob, StreamOptions

# Builds a job from its input path and options.
JobFactory = Callable[[str, StreamOptions], StreamJob]

FILES_PER_BATCH = 1_000
ROWS_PER_SORT = 500_000


class _ArrivalStats(NamedTuple):
    """Row count and event-time range, if any, for the rows that share an arrival key."""

    arrival: int
    n_rows: int
    earliest: int | None
    latest: int | None


def backfill(
    spark: SparkSession,
    path: str,
    job_factory: JobFactory,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run a job over a stored report table in place, without dropping any report as late.

    Files are read ``files_per_batch`` at a time, oldest first, with the smallest watermark delay
    that drops nothing in that order. Windows close incrementally, and state stays bounded, only to
    the extent that the files were written in event-time order. If every file spans the whole
    period, all windows stay open until the end. A job that sorts reports gets one task per
    `ROWS_PER_SORT` rows, regardless of file size.
    """
    reports = spark.read.schema(FEED_SCHEMA).parquet(path, recursiveFileLookup=True)
    arrival_stats = _collect_arrival_stats(
        reports, unix_millis("_metadata.file_modification_time"), col("time_s")
    )
    options = _build_stream_options(
        spark, arrival_stats, _safe_watermark_delay(arrival_stats, ties_split=True)
    )
    # Each arrival group has at least one file, so the N largest groups bound a batch of N files.
    max_batch_rows = sum(
        nlargest(
            files_per_batch or len(arrival_stats),
            (stats.n_rows for stats in arrival_stats),
        )
    )
    n_sort_partitions = max(
        options.state_partitions, ceil(max_batch_rows / ROWS_PER_SORT)
    )
    options = replace(
        options, max_files_per_batch=files_per_batch, sort_partitions=n_sort_partitions
    )
    job_factory(path, options).finish()


def replay_with_restart(
    feed: DataFrame,
    job_factory: JobFactory,
    *,
    time: Column | None = None,
    as_text: bool = False,
) -> None:
    """Replay the first half of the deliveries, then restart the job and replay the rest.

    ``feed`` contains typed reports or archived lines; with ``as_text``, lines are written as raw
    text files. Given the event-time column ``time``, the job uses the smallest watermark delay that
    drops no rows. Otherwise any windows stay open until the end of the input.
    """
    deliveries = _collect_arrival_stats(feed, col("delivery_no"), time)
    delivery_numbers = [delivery.arrival for delivery in deliveries] or [0]
    midpoint = (delivery_numbers[0] + delivery_numbers[-1]) // 2
    arrival_stats = [
        delivery._replace(arrival=delivery.arrival > midpoint)
        for delivery in deliveries
    ]
    watermark_delay = (
        None if time is None else _safe_watermark_delay(arrival_stats, ties_split=False)
    )
    options = _build_stream_options(feed.sparkSession, deliveries, watermark_delay)
    in_second_half = col("delivery_no") > midpoint
    runs = {
        "early": (~in_second_half, lambda job: job.without_idle_batches().catch_up()),
        "late": (in_second_half, StreamJob.finish),
    }
    with _replay_scratch_folder(feed.sparkSession) as input_path:
        for name, (predicate, run_job) in runs.items():
            if as_text:
                write_lines(feed.filter(predicate), f"{input_path}/{name}")
            else:
                feed.filter(predicate).write.parquet(f"{input_path}/{name}")
            run_job(job_factory(input_path, options))


def replay_by_delivery(
    feed: DataFrame, job_factory: JobFactory, lateness_seconds: int = 0
) -> None:
    """Replay one complete delivery per micro-batch, in ascending order, then finish the job."""
    spark = feed.sparkSession
    deliveries = _collect_arrival_stats(feed, col("delivery_no"))
    options = _build_stream_options(spark, deliveries, lateness_seconds)
    with _replay_scratch_folder(spark) as scratch_path:
        staging_path = f"{scratch_path}/staged"
        input_path = folders.make_folder(spark, f"{scratch_path}/inbox")
        feed.withColumn("lot", col("delivery_no")).write.parquet(
            staging_path, partitionBy="lot"
        )
        job = job_factory(input_path, options)
        with job.without_idle_batches().running() as queries:
            for partition in (f"lot={delivery.arrival}" for delivery in deliveries):
                folders.move(
                    spark, f"{staging_path}/{partition}", f"{input_path}/{partition}"
                )
                # Wait twice: the first call can return on a file listing started before the move.
                for query in queries * 2:
                    query.processAllAvailable()
        job.finish()


def compute_delivery_cutoffs(feed: DataFrame, parts: int) -> list[int]:
    """Split the delivery numbers into ``parts`` equal ranges and return the last number of each."""
    first, last = feed.agg(F.min("delivery_no"), F.max("delivery_no")).first()
    if first is None:
        return [0] * parts
    return [first + (last - first) * part // parts for part in range(1, parts + 1)]


@contextmanager
def _replay_scratch_folder(spark: SparkSession) -> Iterator[str]:
    with folders.scratch_folder(
        spark, folders.make_work_folder(spark, "replay")
    ) as path:
        yield path


def _collect_arrival_stats(
    df: DataFrame, arrival: Column, time: Column | None = None
) -> list[_ArrivalStats]:
    """Aggregate rows in one pass by ``arrival``, which has one value per file or delivery."""
    time = lit(None).cast("bigint") if time is None else time
    stats_df = df.groupBy(arrival).agg(count("*"), F.min(time), F.max(time))
    return sorted(_ArrivalStats(*row) for row in stats_df.collect())


def _build_stream_options(
    spark: SparkSession,
    arrival_stats: list[_ArrivalStats],
    lateness_seconds: int | None,
) -> StreamOptions:
    n_partitions = choose_num_partitions(
        spark, sum(stats.n_rows for stats in arrival_stats)
    )
    return StreamOptions(
        folders.make_work_folder(spark, "checkpoint"), lateness_seconds, n_partitions
    )


def _safe_watermark_delay(
    arrival_stats: list[_ArrivalStats], ties_split: bool
) -> int | None:
    """Return a delay that keeps the watermark behind the event time of every row yet to arrive.

    Set ``ties_split`` if rows with the same arrival key may land in different micro-batches.
    """
    delay, max_time_seen = 0, -ERA_SECONDS
    stats_with_times = (stats for stats in arrival_stats if stats.latest is not None)
    for _, group in groupby(stats_with_times, lambda stats: stats.arrival):
        earliest, *_, latest = sorted(time for stats in group for time in stats[2:])
        if max(-earliest, latest) > ERA_SECONDS // 2:
            # The event clock may wrap around, so its values need not follow event-time order.
            return None
        max_prior_time = max(max_time_seen, latest) if ties_split else max_time_seen
        delay = max(delay, max_prior_time - earliest + 1)
        max_time_seen = max(max_time_seen, latest)
    return delay
