"""Speed enforcement queries: violations, repeat offenders and supporting evidence."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import limits, speeding, speeds
from milepost.jobs.section_watch import watch_sections
from milepost.plans import sql_parts as sql
from milepost.plans.standard import WATCHED_SECTION
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_reports, read_table


def vehicles_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeding violations in the watched section, one row per vehicle and window."""
    return speeding.vehicles_over_limit(read_reports(spark, data_dir), WATCHED_SECTION)


VEHICLES_OVER_LIMIT_SQL = f"""
SELECT window_start, vid, first_time, xway, n_reports, avg_speed FROM {sql.speeding_findings()}
"""


def multi_section_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeders in each configured section, using its own window, segment range and limit."""
    sections_df = read_table(spark, data_dir, "speed_sections")
    return watch_sections(
        read_reports(spark, data_dir), sections_df, make_work_folder(spark, "sections")
    )


_SECTION_POOLS = sql.vehicle_window_totals(
    "position_reports JOIN speed_sections USING (dir)",
    "window_seconds >= 1 AND seg BETWEEN start_segment AND end_segment",
    "window_seconds",
    keys="section_id, speed_limit, vid",
)
MULTI_SECTION_SPEEDERS_SQL = f"""
SELECT section_id, window_start, xway, min(first_time) AS first_time, count(*) AS n_vehicles,
       list(vid ORDER BY vid) AS vids
FROM {_SECTION_POOLS} WHERE avg_speed > speed_limit GROUP BY ALL
"""


def segment_top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest vehicles per segment and hour."""
    return speeds.segment_top_vehicles(read_reports(spark, data_dir))


SEGMENT_TOP_VEHICLES_SQL = f"""
SELECT window_start, seg,
       row_number() OVER (
           PARTITION BY window_start, seg ORDER BY avg_speed DESC, first_time, vid)::INT AS place,
       vid, xway, avg_speed, first_time
FROM (SELECT * REPLACE ((speed_sum // n_reports)::BIGINT AS avg_speed)
      FROM {sql.vehicle_window_totals("position_reports", "seg IS NOT NULL", 3600, keys="seg, vid")})
QUALIFY place <= 3
"""


def section_crossing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed (distance / time) for each full crossing of the watched section."""
    return speeding.section_crossing_speeds(
        read_reports(spark, data_dir), WATCHED_SECTION
    )


_PLACED_IN_SECTION = f"""(
    SELECT * FROM position_reports
    WHERE {sql.IN_SECTION} AND pos BETWEEN 0 AND 527999
      AND {sql.all_not_null("time_s", "vid", "xway")})"""
SECTION_CROSSING_SPEEDS_SQL = f"""
SELECT vid, xway, min(time_s) AS start_time, max(time_s) AS end_time,
       (last(pos ORDER BY time_s, pos) - first(pos ORDER BY time_s, pos))::BIGINT AS feet,
       feet / 5280 / ((end_time - start_time) / 3600) AS avg_speed
FROM {sql.numbered_runs(_PLACED_IN_SECTION, "vid, xway", "time_s", 90)}
GROUP BY vid, xway, run_no HAVING count(DISTINCT seg) = 6 AND end_time > start_time
"""


def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that sped in the watched section on at least two separate occasions."""
    return speeding.repeat_speeders(read_reports(spark, data_dir), WATCHED_SECTION)


REPEAT_SPEEDERS_SQL = f"""
SELECT vid, count(DISTINCT run_no) AS n_occasions, count(*) AS n_windows,
       min(window_start) AS first_window, max(window_start) AS last_window,
       max(avg_speed) AS top_avg_speed
FROM {sql.numbered_runs(sql.speeding_findings(), "vid", "window_start", 600)} GROUP BY vid HAVING n_occasions >= 2
"""


def speeder_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position reports that support each speeding violation."""
    return speeding.speeder_evidence(read_reports(spark, data_dir), WATCHED_SECTION)


SPEEDER_EVIDENCE_SQL = f"""
SELECT {sql.floor_to("time_s", 600)} AS window_start, vid, time_s, speed, xway, lane, seg, pos,
       avg(speed) OVER (PARTITION BY window_start, vid) AS avg_speed
FROM position_reports WHERE {sql.IN_SECTION} AND {sql.all_not_null("time_s", "vid", "speed", "xway")}
QUALIFY avg_speed > 55
"""


def posted_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize speeding frequency by vehicle class and posted limit."""
    return limits.posted_limit_compliance(
        read_reports(spark, data_dir),
        read_table(spark, data_dir, "road_segments"),
        read_table(spark, data_dir, "vehicles"),
    )


POSTED_LIMIT_COMPLIANCE_SQL = f"""
WITH classes AS (
    SELECT vid, lower(trim(vehicle_class, ' ')) AS name FROM vehicles
    WHERE name IN ('car', 'van', 'truck', 'motorbike')
      AND regexp_full_match(vehicle_class, '[ A-Za-z]*'))
SELECT coalesce(name, 'unknown') AS vehicle_class, speed_limit, count(*) AS n_reports,
       count(*) FILTER (speed > speed_limit) AS n_over, count(DISTINCT vid) AS n_vehicles,
       count(DISTINCT vid) FILTER (speed > speed_limit) AS n_vehicles_over,
       avg(speed::BIGINT - speed_limit) FILTER (speed > speed_limit) AS avg_excess
FROM position_reports JOIN road_segments USING (xway, dir, seg) LEFT JOIN classes USING (vid)
WHERE {sql.IN_TRAFFIC} AND {sql.all_not_null("vid", "speed_limit")} GROUP BY ALL
"""
