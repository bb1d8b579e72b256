"""Schemas and readers for a traffic dataset: a folder with one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.road import REPORT_TYPES

REPORT_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in REPORT_TYPES.items()
)
FEED_SCHEMA = f"{REPORT_SCHEMA}, received_s bigint, delivery_no int"
LINE_SCHEMA = "line_id bigint, file_name string, delivery_no int, raw_line string"
CORRECTION_SCHEMA = (
    f"correction_id bigint, issued_s bigint, retracted boolean, {REPORT_SCHEMA}"
)
ROAD_SEGMENT_SCHEMA = "xway int, dir int, seg int, speed_limit int"
VEHICLE_SCHEMA = "vid bigint, vehicle_class string, registered_on date"
SECTION_SCHEMA = (
    "section_id bigint, window_seconds int, start_segment int, end_segment int, "
    "speed_limit int, dir int"
)

TABLE_SCHEMAS = {
    "position_reports": FEED_SCHEMA,
    "report_lines": LINE_SCHEMA,
    "report_corrections": CORRECTION_SCHEMA,
    "road_segments": ROAD_SEGMENT_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
    "speed_sections": SECTION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's typed position reports, one row per report received."""
    return read_table(spark, data_dir, "position_reports")
