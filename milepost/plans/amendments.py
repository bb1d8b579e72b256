"""Queries whose results are updated by corrections and late-arriving deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.analytics.corrections import speeder_restatement
from milepost.jobs.deliveries import delivery_ledger, refresh_store
from milepost.jobs.exit_usage_table import stored_exit_usage, update_exit_usage
from milepost.jobs.report_store import merge_corrections, store_reports, stored_reports
from milepost.plans import sql_parts as sql
from milepost.plans.standard import WATCHED_SECTION
from milepost.road import REPORT_FIELDS
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_reports, read_table
from milepost.streaming.replay import compute_delivery_cutoffs


def report_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reports after merging corrections as updates, inserts and deletes."""
    table = make_work_folder(spark, "reports")
    store_reports(read_reports(spark, data_dir), table)
    merge_corrections(read_table(spark, data_dir, "report_corrections"), table)
    return stored_reports(spark, table)


REPORT_CORRECTIONS_MERGE_SQL = f"""
WITH latest AS (
    SELECT * FROM report_corrections WHERE {sql.all_not_null("vid", "time_s")}
    QUALIFY row_number() OVER (
        PARTITION BY vid, time_s ORDER BY issued_s DESC, correction_id DESC) = 1)
SELECT {sql.FIELDS}, correction_id FROM latest WHERE NOT retracted
UNION ALL
SELECT {sql.FIELDS}, NULL FROM position_reports ANTI JOIN latest USING (vid, time_s)
"""


def exit_lane_usage_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly exit-lane usage after three incremental runs over cumulative deliveries."""
    reports = read_reports(spark, data_dir)
    table = make_work_folder(spark, "exit-usage")
    for cutoff in compute_delivery_cutoffs(reports, parts=3):
        update_exit_usage(reports.filter(col("delivery_no") <= cutoff), table)
    return stored_exit_usage(spark, table)


EXIT_LANE_USAGE_INCREMENTAL_SQL = f"""
SELECT {sql.HOUR_START} AS window_start, xway, min(time_s) AS first_time, count(*) AS n_reports,
       count(DISTINCT delivery_no) AS n_deliveries, max(delivery_no) AS last_delivery_no
FROM position_reports WHERE lane = 4 AND {sql.all_not_null("time_s", "xway")} GROUP BY ALL
"""


def section_speeders_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeding violations added or withdrawn by corrections."""
    corrections = read_table(spark, data_dir, "report_corrections")
    return speeder_restatement(
        read_reports(spark, data_dir), corrections, WATCHED_SECTION
    )


SECTION_SPEEDERS_RESTATEMENT_SQL = f"""
SELECT window_start, vid, if(amended.avg_speed > 55, 'added', 'withdrawn') AS outcome,
       original.avg_speed AS old_avg_speed, amended.avg_speed AS new_avg_speed
FROM {sql.vehicle_window_totals("position_reports", sql.IN_SECTION, 600)} AS original
FULL JOIN {sql.vehicle_window_totals(f"({REPORT_CORRECTIONS_MERGE_SQL})", sql.IN_SECTION, 600)} AS amended
    USING (window_start, vid)
WHERE coalesce(original.avg_speed > 55, false) <> coalesce(amended.avg_speed > 55, false)
"""


def raw_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw deliveries into stored exit-lane usage in three runs and return the ledger."""
    lines = read_table(spark, data_dir, "report_lines")
    store = make_work_folder(spark, "store")
    for cutoff in compute_delivery_cutoffs(lines, parts=3):
        refresh_store(lines.filter(col("delivery_no") <= cutoff), store)
    return delivery_ledger(spark, store)


RAW_DELIVERY_REFRESH_SQL = f"""
WITH judged AS (
    SELECT *, readable AND time_s >= 0 AND speed BETWEEN 0 AND 100 AND xway BETWEEN 0 AND 9
              AND lane BETWEEN 0 AND 4 AND dir IN (0, 1) AND pos BETWEEN 0 AND 527999
              AND seg = pos // 5280 AS valid,
           valid AND row_number() OVER (PARTITION BY {sql.FIELDS} ORDER BY delivery_no) = 1 AS kept
    FROM {sql.parsed_lines(*REPORT_FIELDS)}),
ledger AS (
    SELECT delivery_no, count(*) FILTER (NOT readable) AS n_unreadable,
           count(*) FILTER (readable AND NOT valid) AS n_invalid,
           count(*) FILTER (valid AND NOT kept) AS n_repeats, count(*) FILTER (kept) AS n_stored
    FROM judged GROUP BY delivery_no)
SELECT * FROM ledger, LATERAL (
    SELECT count(DISTINCT (xway, time_s // 3600)) AS usage_rows, count(*) AS usage_reports
    FROM judged WHERE kept AND lane = 4 AND judged.delivery_no <= ledger.delivery_no)
"""
