"""Data quality checks and deduplication for parsed position reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import quality
from milepost.jobs.cleaning import validate_reports, write_deduplicated
from milepost.plans import sql_parts as sql
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_reports


def report_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports by validity and count null and out-of-range values per delivery and field."""
    return validate_reports(
        read_reports(spark, data_dir), make_work_folder(spark, "validation")
    )


REPORT_RANGE_VALIDATION_SQL = """
SELECT delivery_no, field_name, count(*) AS n_reports, count(*) FILTER (ok IS NULL) AS n_null,
       count(*) FILTER (NOT ok) AS n_out_of_range
FROM (SELECT delivery_no,
             unnest(['time_s', 'vid', 'speed', 'xway', 'lane', 'dir', 'seg', 'pos', 'seg_pos'])
                 AS field_name,
             unnest([time_s >= 0, vid = vid, speed BETWEEN 0 AND 100, xway BETWEEN 0 AND 9,
                     lane BETWEEN 0 AND 4, dir BETWEEN 0 AND 1, seg BETWEEN 0 AND 99,
                     pos BETWEEN 0 AND 527999, seg = floor(pos / 5280)]) AS ok
      FROM position_reports)
GROUP BY delivery_no, field_name
"""


def report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by vehicle and event time, counting copies and distinct versions."""
    return write_deduplicated(
        read_reports(spark, data_dir), make_work_folder(spark, "dedup")
    )


REPORT_DEDUP_SQL = f"""
SELECT {sql.FIELDS}, received_s, count(*) OVER same_key AS n_copies,
       count(DISTINCT [speed, xway, lane, dir, seg, pos]) OVER same_key AS n_versions
FROM position_reports WHERE {sql.all_not_null("vid", "time_s")}
WINDOW same_key AS (PARTITION BY vid, time_s)
QUALIFY row_number() OVER (
    PARTITION BY vid, time_s ORDER BY received_s, xway, dir, seg, pos, lane, speed) = 1
"""


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late reports a windowed stream would drop for each allowed-lateness setting."""
    return quality.late_report_audit(read_reports(spark, data_dir))


LATE_REPORT_AUDIT_SQL = f"""
WITH clocked AS (
    SELECT time_s, max(time_s) OVER (
        ORDER BY received_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM position_reports WHERE time_s IS NOT NULL),
cases AS (
    SELECT *, {sql.floor_to("time_s", "window_seconds")} AS window_start,
           window_start + window_seconds + allowance_seconds <= clock AS late
    FROM (SELECT *, unnest([0, 60, 600, 3600, 7200]) AS allowance_seconds
          FROM (SELECT unnest([600, 3600]) AS window_seconds))
    LEFT JOIN clocked ON true)
SELECT window_seconds, allowance_seconds, count(time_s) AS n_reports,
       count(*) FILTER (late) AS n_late, count(DISTINCT window_start) FILTER (late) AS n_windows_hit
FROM cases GROUP BY window_seconds, allowance_seconds
"""


def suspect_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle IDs with physically impossible movement, suggesting a shared or cloned ID."""
    return quality.suspect_vehicle_ids(read_reports(spark, data_dir))


SUSPECT_VEHICLE_IDS_SQL = f"""
WITH seconds AS (
    SELECT vid, time_s, min(pos) AS place, count(DISTINCT (xway, pos)) > 1 AS clash
    FROM position_reports
    WHERE {sql.all_not_null("time_s", "vid", "xway")} AND pos BETWEEN 0 AND 527999 GROUP BY vid, time_s),
steps AS (
    SELECT *, abs(place - lag(place) OVER w) > 150::HUGEINT * (time_s - lag(time_s) OVER w) AS jump
    FROM seconds WINDOW w AS (PARTITION BY vid ORDER BY time_s))
SELECT vid, count(*) AS n_times, count(*) FILTER (clash) AS n_clashes,
       count(*) FILTER (jump) AS n_jumps, min(time_s) FILTER (clash OR jump) AS first_time
FROM steps GROUP BY vid HAVING first_time IS NOT NULL
"""
