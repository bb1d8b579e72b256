"""Jobs that read raw report files and write directly to CSV directories.

Each job reads its input once and overwrites its outputs. Lines with a missing or malformed required
field are quarantined, with their file name, in a Parquet table at ``rejects_path`` (by default
``_rejected`` inside the first output). With ``strict``, such a line raises `BadLineError` before
any output is modified.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.analytics.exits import exit_lane_usage
from milepost.analytics.speeding import section_speeders
from milepost.analytics.speeds import fastest_vehicle, segment_speeds
from milepost.functions.lines import (
    EXIT_LANE_LAYOUT,
    SEGMENT_LAYOUT,
    SPEEDERS_LAYOUT,
    LineLayout,
)
from milepost.functions.predicates import in_section, on_exit_lane
from milepost.road import Section
from milepost.session import cached
from milepost.sources.folders import materialize, require_disjoint_paths
from milepost.sources.sinks import rejects_folder, write_csv, write_table
from milepost.sources.text import raise_on_bad_lines, parse_lines, read_lines

SPEED_COLUMNS = ("vid", "xway", "avg_speed")

# Columns retained for rejected lines.
EVIDENCE = ["file_name", "raw_line"]


def run_exit_lane_usage(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Write ``first_time,xway,lane,n_reports`` for each hour and expressway."""
    with _read_validated_reports(
        spark,
        input_path,
        [output_path],
        EXIT_LANE_LAYOUT,
        on_exit_lane(),
        strict,
        rejects_path,
    ) as reports:
        return write_csv(exit_lane_usage(reports).drop("window_start"), output_path)


def run_section_speeders(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    section: Section,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Write ``first_time,xway,n_vehicles,vids`` for each window and expressway with speeders."""
    with _read_validated_reports(
        spark,
        input_path,
        [output_path],
        SPEEDERS_LAYOUT,
        in_section(section),
        strict,
        rejects_path,
    ) as reports:
        return write_csv(
            section_speeders(reports, section).drop("window_start"), output_path
        )


def run_segment_speeds(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    segment: int,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Write ``vid,xway,avg_speed`` for each hour and vehicle on the segment."""
    with _read_validated_reports(
        spark,
        input_path,
        [output_path],
        SEGMENT_LAYOUT,
        _on_segment(segment),
        strict,
        rejects_path,
    ) as reports:
        return write_csv(
            segment_speeds(reports, segment).select(*SPEED_COLUMNS), output_path
        )


def run_fastest_vehicle(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    segment: int,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Write ``vid,xway,avg_speed`` of each hour's fastest vehicle on the segment."""
    with _read_validated_reports(
        spark,
        input_path,
        [output_path],
        SEGMENT_LAYOUT,
        _on_segment(segment),
        strict,
        rejects_path,
    ) as reports:
        fastest = fastest_vehicle(segment_speeds(reports, segment))
        return write_csv(fastest.select(*SPEED_COLUMNS), output_path)


def run_segment_report(
    spark: SparkSession,
    input_path: str,
    speeds_path: str,
    fastest_path: str,
    segment: int,
    *,
    strict: bool = False,
    rejects_path: str | None = None,
) -> None:
    """Write the segment's hourly vehicle speeds and fastest vehicles from a single input scan."""
    outputs = [speeds_path, fastest_path]
    with _read_validated_reports(
        spark,
        input_path,
        outputs,
        SEGMENT_LAYOUT,
        _on_segment(segment),
        strict,
        rejects_path,
    ) as reports:
        speeds = materialize(segment_speeds(reports, segment), "segment-speeds")
        write_csv(speeds.select(*SPEED_COLUMNS), speeds_path)
        write_csv(fastest_vehicle(speeds).select(*SPEED_COLUMNS), fastest_path)


def filter_relevant_or_invalid(parsed: DataFrame, predicate: Column) -> DataFrame:
    """Keep malformed lines and lines matching ``predicate``.

    Only malformed lines retain their file name and raw text.
    """
    is_malformed = ~col("readable")
    return parsed.filter(is_malformed | predicate).withColumns(
        {name: when(is_malformed, col(name)) for name in EVIDENCE}
    )


def _on_segment(segment: int) -> Column:
    return col("seg") == segment


@contextmanager
def _read_validated_reports(
    spark: SparkSession,
    input_path: str,
    outputs: Sequence[str],
    layout: LineLayout,
    predicate: Column,
    strict: bool,
    rejects_path: str | None,
) -> Iterator[DataFrame]:
    """Yield the valid reports matching ``predicate``, then quarantine the malformed lines.

    Only these two small subsets of the input are cached between the writes.
    """
    require_disjoint_paths(spark, input_path, *outputs, rejects_path)
    is_malformed = ~col("readable")
    filtered = filter_relevant_or_invalid(
        parse_lines(read_lines(spark, input_path), layout), predicate
    )
    with cached(filtered):
        rejected = filtered.filter(is_malformed).select(EVIDENCE)
        if strict:
            raise_on_bad_lines(rejected)
        yield filtered.filter(~is_malformed).select(*layout.fields)
        write_table(rejected, rejects_path or rejects_folder(outputs[0]))
