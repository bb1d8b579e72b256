"""Load raw lines into a typed table and quarantine those that fail to parse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from milepost.functions.lines import FULL_REPORT_LAYOUT, line_parse_error
from milepost.functions.time import floor_to
from milepost.road import HOUR, REPORT_FIELDS
from milepost.sources.sinks import (
    ACCEPTED,
    QUARANTINED,
    outcome_column,
    read_outcome,
    write_by_outcome,
    write_table,
)
from milepost.sources.tables import FEED_SCHEMA
from milepost.sources.text import filter_bad_lines, raise_on_bad_lines, parse_lines

_SOURCE_SCHEMA = "line_id bigint, file_name string"
LOADED_SCHEMA = f"{_SOURCE_SCHEMA}, {FEED_SCHEMA}, hour_start bigint"
QUARANTINE_SCHEMA = (
    f"{_SOURCE_SCHEMA}, reason string, bad_field string, raw_line string"
)


def with_parse_results(
    lines: DataFrame, delivery_no: int = 0, received_s: int | None = None
) -> DataFrame:
    """Add typed fields and ``hour_start`` to valid lines, and a ``reason`` to malformed ones.

    ``delivery_no`` and ``received_s`` come from the input columns if present, otherwise from the
    arguments. If neither provides an arrival time, it defaults to the report's event time.
    """
    arrival_defaults = {
        "received_s": coalesce(lit(received_s), col("time_s")),
        "delivery_no": lit(delivery_no),
    }
    return (
        parse_lines(lines, FULL_REPORT_LAYOUT)
        .withColumns(
            {
                name: value
                for name, value in arrival_defaults.items()
                if name not in lines.columns
            }
        )
        .withColumn("fault", when(~col("readable"), line_parse_error(col("raw_line"))))
        .select(
            "line_id",
            "file_name",
            *REPORT_FIELDS,
            *arrival_defaults,
            "fault.*",
            "raw_line",
        )
        .withColumn("hour_start", floor_to("time_s", HOUR))
    )


def classify_lines(
    lines: DataFrame, delivery_no: int = 0, received_s: int | None = None
) -> DataFrame:
    """Apply `with_parse_results` and add ``outcome``. Only malformed lines keep their raw text."""
    is_malformed = isnotnull("reason")
    return with_parse_results(lines, delivery_no, received_s).withColumns(
        {
            "raw_line": when(is_malformed, col("raw_line")),
            "outcome": outcome_column(~is_malformed),
        }
    )


def ingest_lines(
    lines: DataFrame,
    output_path: str,
    *,
    strict: bool = False,
    delivery_no: int = 0,
    received_s: int | None = None,
) -> None:
    """Overwrite the hour-partitioned report table and the quarantine under ``output_path``.

    ``lines`` must have ``line_id``, ``file_name`` and ``raw_line``. With ``strict``, a malformed
    line raises `BadLineError` before anything is written. The table includes the full typed feed
    schema, so every other job can read it; see `with_parse_results` for the two columns that raw
    files lack.
    """
    if strict:
        raise_on_bad_lines(filter_bad_lines(lines, FULL_REPORT_LAYOUT))
    write_by_outcome(
        classify_lines(lines, delivery_no, received_s), output_path, ["hour_start"]
    )


def quarantine_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Overwrite a quarantine table with the malformed lines, without loading the valid ones."""
    malformed = filter_bad_lines(lines, FULL_REPORT_LAYOUT).withColumn(
        "fault", line_parse_error(col("raw_line"))
    )
    return write_table(
        malformed.select("line_id", "file_name", "fault.*", "raw_line"), output_path
    )


def loaded_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the typed reports written by an ingest run."""
    return read_outcome(spark, output_path, ACCEPTED, LOADED_SCHEMA)


def quarantined_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the lines quarantined by an ingest run, with their raw text and rejection reason."""
    return read_outcome(spark, output_path, QUARANTINED, QUARANTINE_SCHEMA)


def file_ledger(spark: SparkSession, output_path: str) -> DataFrame:
    """Compute each file's loaded and quarantined line counts and the time range loaded."""
    loaded = loaded_reports(spark, output_path).select("file_name", "time_s")
    quarantined = quarantined_lines(spark, output_path).select("file_name", "reason")
    return (
        loaded.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("time_s").alias("n_loaded"),
            count("reason").alias("n_quarantined"),
            F.min("time_s").alias("min_time"),
            F.max("time_s").alias("max_time"),
        )
    )
