"""Ingestion of raw CSV lines into typed tables, and export back to CSV."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import quality
from milepost.jobs.cleaning import export_reports, exported_lines
from milepost.jobs.ingest import ingest_lines, loaded_reports, quarantine_lines
from milepost.plans import sql_parts as sql
from milepost.road import REPORT_FIELDS
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_reports, read_table


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into a typed table partitioned by hour and return the loaded rows."""
    output_dir = make_work_folder(spark, "ingest")
    ingest_lines(read_table(spark, data_dir, "report_lines"), output_dir)
    return loaded_reports(spark, output_dir).drop(
        "file_name", "received_s", "delivery_no"
    )


CSV_INGEST_SQL = f"""
SELECT line_id, {sql.FIELDS}, {sql.HOUR_START} AS hour_start
FROM {sql.readable_lines(*REPORT_FIELDS)}
"""


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return each with its source file and rejection reason."""
    lines_df = read_table(spark, data_dir, "report_lines")
    return quarantine_lines(lines_df, make_work_folder(spark, "quarantine"))


_FIELD_FAULTS = "".join(
    f"""
    WHEN NOT regexp_full_match({sql.field_text(name)}, '{sql.INTEGER_PATTERN}')
        THEN ['not_integer', '{name}']
    WHEN {sql.field_value(name)} IS NULL THEN ['overflow', '{name}']"""
    for name in REPORT_FIELDS
)
BAD_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_name, fault[1] AS reason, fault[2] AS bad_field, raw_line
FROM (SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN ['blank']
                     WHEN len(string_split(raw_line, ',')) < 8 THEN ['short']
                     {_FIELD_FAULTS} END AS fault
      FROM report_lines)
WHERE fault IS NOT NULL
"""


def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether strict parsing would fail for each file and job, and on which line."""
    return quality.strict_file_check(read_table(spark, data_dir, "report_lines"))


STRICT_FILE_CHECK_SQL = f"""
SELECT file_name, job, count(*) AS n_lines, count(*) FILTER (NOT readable) AS n_bad,
       min(line_id) FILTER (NOT readable) AS first_bad_line_id, bool_and(readable) AS accepted
FROM (SELECT 'exit_lane' AS job, file_name, line_id, readable
      FROM {sql.parsed_lines("time_s", "xway", "lane")}
      UNION ALL
      SELECT 'speeders', file_name, line_id, readable
      FROM {sql.parsed_lines("time_s", "vid", "speed", "xway", "dir", "seg", fraction=True)}
      UNION ALL
      SELECT 'segment', file_name, line_id, readable
      FROM {sql.parsed_lines("time_s", "vid", "speed", "xway", "seg")})
GROUP BY file_name, job
"""


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reports to hourly CSV files sorted by event time and return the exported lines."""
    output_dir = make_work_folder(spark, "export")
    export_reports(read_reports(spark, data_dir), output_dir)
    return exported_lines(spark, output_dir)


REPORT_CSV_EXPORT_SQL = f"""
SELECT {sql.HOUR_START} AS hour_start, concat_ws(',', {sql.FIELDS}) AS csv_line
FROM position_reports WHERE {sql.all_not_null(*REPORT_FIELDS)}
"""
