"""Streaming jobs that ingest raw lines and deduplicate reports."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.functions.predicates import all_not_null
from milepost.functions.time import floor_to
from milepost.jobs.ingest import classify_lines
from milepost.road import HOUR, REPORT_FIELDS, REPORT_KEY
from milepost.sources.tables import LINE_SCHEMA
from milepost.sources.text import number_lines, split_start
from milepost.sources.upsert import overwrite_partitions
from milepost.streaming.job import (
    StreamJob,
    StreamOptions,
    read_line_stream,
    read_parquet_stream,
    materialize_batch,
)


def ingest_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    *,
    archived: bool = False,
) -> StreamJob:
    """Build a job that appends lines to the report table or quarantine of `milepost.jobs.ingest`.

    The input is raw text files or, if ``archived``, Parquet files of numbered lines. Raw lines are
    numbered within each file and use the micro-batch ID as their delivery number. Each micro-batch
    overwrites its own subpartition within each hour, so retries are idempotent.
    """
    if archived:
        lines = read_parquet_stream(spark, input_path, options, LINE_SCHEMA)
    else:
        lines = read_line_stream(spark, input_path, options, split_start())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = (
            batch_df
            if archived
            else number_lines(batch_df, lambda df: materialize_batch(df, options))
        )
        output_df = classify_lines(numbered, delivery_no=batch_id).withColumn(
            "batch", lit(batch_id)
        )
        overwrite_partitions(output_df, output_path, "outcome", "hour_start", "batch")

    return StreamJob(
        spark, options, {"ingest": lines.writeStream.foreachBatch(write_batch)}
    )


def report_dedup_job(
    spark: SparkSession, input_path: str, output_path: str, options: StreamOptions
) -> StreamJob:
    """Build a job that appends each distinct report to an hour-partitioned table on first arrival.

    Deduplication state never expires, so duplicates are detected however late they arrive, and only
    the current micro-batch is shuffled. Reports are checked against the state store one at a time,
    whereas an aggregation would hold all of a task's distinct reports in memory.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df.withColumn("batch", lit(batch_id))
        overwrite_partitions(output_df, output_path, "hour_start", "batch")

    reports = read_parquet_stream(spark, input_path, options).filter(
        all_not_null(*REPORT_KEY)
    )
    deduplicated = (
        _deduplicate_within_batches(reports.select(*REPORT_FIELDS))
        .dropDuplicates()
        .withColumn("hour_start", floor_to("time_s", HOUR))
    )
    return StreamJob(
        spark, options, {"dedup": deduplicated.writeStream.foreachBatch(write_batch)}
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so heavily duplicated rows do not skew the shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
