"""File-to-file batch jobs, run on the dataset's archived lines after staging them as text files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.jobs import raw_files
from milepost.plans import sql_parts as sql
from milepost.plans.standard import WATCHED_SECTION, WATCHED_SEGMENT
from milepost.sources.folders import scratch_folder, make_work_folder
from milepost.sources.tables import read_table
from milepost.sources.text import write_lines

_SPEEDER_LINES = sql.readable_lines(
    "time_s", "vid", "speed", "xway", "dir", "seg", fraction=True
)
_SEGMENT_SPEEDS = sql.segment_speeds(
    sql.readable_lines("time_s", "vid", "speed", "xway", "seg")
)


@contextmanager
def _unpack_lines(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, str]]:
    """Stage the archived lines as temporary text files and yield the input and output paths."""
    work_dir = make_work_folder(spark, "raw-files")
    with scratch_folder(spark, work_dir) as staging_dir:
        write_lines(read_table(spark, data_dir, "report_lines"), f"{staging_dir}/lines")
        yield f"{staging_dir}/lines", f"{work_dir}/output"


def exit_lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exit-lane reports per expressway and hour from raw files and write CSV."""
    with _unpack_lines(spark, data_dir) as (input_dir, output_dir):
        return raw_files.run_exit_lane_usage(spark, input_dir, output_dir)


EXIT_LANE_USAGE_SQL = f"""
SELECT first_time, xway, lane, n_reports
FROM {sql.exit_usage(sql.readable_lines("time_s", "xway", "lane"))}
"""


def section_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watched-section speeders per window and expressway from raw files and write CSV."""
    with _unpack_lines(spark, data_dir) as (input_dir, output_dir):
        return raw_files.run_section_speeders(
            spark, input_dir, output_dir, WATCHED_SECTION
        )


SECTION_SPEEDERS_SQL = f"""
SELECT first_time, xway, n_vehicles, vids FROM {sql.speeder_lists(_SPEEDER_LINES)}
"""


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average watched-segment speeds per vehicle and hour from raw files and write CSV."""
    with _unpack_lines(spark, data_dir) as (input_dir, output_dir):
        return raw_files.run_segment_speeds(
            spark, input_dir, output_dir, WATCHED_SEGMENT
        )


SEGMENT_SPEEDS_SQL = f"SELECT vid, xway, avg_speed FROM {_SEGMENT_SPEEDS}"


def fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the watched segment's fastest vehicle per hour from raw files and write CSV."""
    with _unpack_lines(spark, data_dir) as (input_dir, output_dir):
        return raw_files.run_fastest_vehicle(
            spark, input_dir, output_dir, WATCHED_SEGMENT
        )


FASTEST_VEHICLE_SQL = (
    f"SELECT vid, xway, avg_speed FROM {_SEGMENT_SPEEDS} WHERE place = 1"
)


def segment_report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both CSV outputs for the watched segment in one run and return their lines."""
    with _unpack_lines(spark, data_dir) as (input_dir, output_dir):
        raw_files.run_segment_report(
            spark,
            input_dir,
            f"{output_dir}/speeds",
            f"{output_dir}/fastest",
            WATCHED_SEGMENT,
        )
    speeds_df, fastest_df = (
        spark.read.text(f"{output_dir}/{name}").select(lit(name), "value")
        for name in ("speeds", "fastest")
    )
    return speeds_df.union(fastest_df).toDF("output_name", "csv_line")


SEGMENT_REPORT_FANOUT_SQL = f"""
SELECT 'speeds' AS output_name, concat_ws(',', vid, xway, avg_speed) AS csv_line
FROM ({SEGMENT_SPEEDS_SQL})
UNION ALL
SELECT 'fastest', concat_ws(',', vid, xway, avg_speed) FROM ({FASTEST_VEHICLE_SQL})
"""
