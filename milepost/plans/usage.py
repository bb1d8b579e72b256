"""Query plans for road, lane and exit usage, and for vehicle trips."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import exits, trips, volumes
from milepost.plans import sql_parts as sql
from milepost.plans.standard import WATCHED_SECTION, WATCHED_SEGMENT
from milepost.sources.tables import read_reports

_PLACED = sql.all_not_null("time_s", "xway", "dir", "seg")


def hourly_traffic_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize exit-lane usage, speeders and the fastest vehicle per expressway and hour."""
    reports = read_reports(spark, data_dir)
    return volumes.hourly_traffic_digest(reports, WATCHED_SECTION, WATCHED_SEGMENT)


HOURLY_TRAFFIC_DIGEST_SQL = f"""
WITH volume AS (
    SELECT {sql.HOUR_START} AS window_start, xway, count(*) AS n_reports,
           count(*) FILTER (lane = 4) AS n_exit_reports
    FROM position_reports WHERE {sql.all_not_null("time_s", "xway")} GROUP BY ALL),
speeders AS (
    SELECT {sql.floor_to("first_time", 3600)} AS window_start, xway, count(DISTINCT vid) AS n
    FROM {sql.speeding_findings()} GROUP BY 1, 2),
fastest AS (
    SELECT window_start, xway, arg_min(vid, place) AS fastest_vid, max(avg_speed) AS fastest_speed
    FROM {sql.segment_speeds()} GROUP BY ALL)
SELECT volume.*, coalesce(n, 0) AS n_speeders, fastest_vid, fastest_speed
FROM volume
LEFT JOIN speeders USING (window_start, xway) LEFT JOIN fastest USING (window_start, xway)
"""


def exit_ramp_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exits by distinct vehicle count within each expressway and hour."""
    return exits.exit_ramp_ranking(read_reports(spark, data_dir))


EXIT_RAMP_RANKING_SQL = f"""
SELECT *, n_vehicles / sum(n_vehicles) OVER (PARTITION BY window_start, xway) AS share,
       rank() OVER (PARTITION BY window_start, xway ORDER BY n_vehicles DESC)::INT AS place
FROM (SELECT {sql.HOUR_START} AS window_start, xway, dir, seg, count(DISTINCT vid) AS n_vehicles
      FROM position_reports WHERE lane = 4 AND vid IS NOT NULL AND {_PLACED} GROUP BY ALL)
"""


def exit_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute sliding window for each exit."""
    return exits.exit_peak_hour(read_reports(spark, data_dir))


EXIT_PEAK_HOUR_SQL = f"""
SELECT xway, dir, seg, first(time_s ORDER BY in_span DESC, time_s) AS peak_start,
       max(in_span) AS peak_reports, count(*) AS n_reports
FROM (SELECT *, count(*) OVER (PARTITION BY xway, dir, seg ORDER BY time_s
                               RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS in_span
      FROM position_reports WHERE lane = 4 AND {_PLACED})
GROUP BY ALL
"""


def lane_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lane usage per expressway and direction, with one column per lane."""
    return volumes.lane_usage_shares(read_reports(spark, data_dir))


LANE_USAGE_SHARES_SQL = f"""
SELECT {sql.HOUR_START} AS window_start, xway, dir,
       count(*) FILTER (lane = 0) AS n_lane0, count(*) FILTER (lane = 1) AS n_lane1,
       count(*) FILTER (lane = 2) AS n_lane2, count(*) FILTER (lane = 3) AS n_lane3,
       count(*) FILTER (lane = 4) AS n_lane4,
       count(*) FILTER (lane IS NULL OR lane NOT BETWEEN 0 AND 4) AS n_other,
       n_lane4 / nullif(count(*) - n_other, 0) AS exit_share
FROM position_reports WHERE {sql.all_not_null("time_s", "xway", "dir")} GROUP BY 1, 2, 3
"""


def traffic_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report count, distinct vehicles and mean speed from segment-hour to grand total."""
    return volumes.traffic_volume_rollup(read_reports(spark, data_dir))


TRAFFIC_VOLUME_ROLLUP_SQL = f"""
SELECT (4 - bit_count(grouping(window_start, xway, dir, seg)))::INT AS depth,
       window_start, xway, dir, seg,
       count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles, avg(speed) AS avg_speed
FROM (SELECT *, {sql.HOUR_START} AS window_start FROM position_reports WHERE {_PLACED})
GROUP BY ROLLUP (window_start, xway, dir, seg) HAVING n_reports > 0
"""


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips with origin, destination and mean speed."""
    return trips.vehicle_trips(read_reports(spark, data_dir))


_TRIP_REPORTS = f"""(
    SELECT *, {{'time': time_s, 'xway': xway, 'seg': seg, 'lane': lane}} AS place
    FROM position_reports WHERE {sql.all_not_null("time_s", "vid", "xway", "seg", "lane")})"""
VEHICLE_TRIPS_SQL = f"""
SELECT vid, run_no::INT AS trip_no, min(time_s) AS start_time, max(time_s) AS end_time,
       min(place).xway AS start_xway, min(place).seg AS start_seg,
       max(place).xway AS end_xway, max(place).seg AS end_seg,
       count(*) AS n_reports, avg(speed) AS avg_speed,
       min(place).lane = 0 AND max(place).lane = 4 AS complete
FROM {sql.numbered_runs(_TRIP_REPORTS, "vid", "time_s", 90)} GROUP BY vid, run_no
"""


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and travel time of complete trips per origin-destination pair."""
    return trips.origin_destination_matrix(vehicle_trips(spark, data_dir))


ORIGIN_DESTINATION_MATRIX_SQL = f"""
SELECT start_xway AS from_xway, start_seg AS from_seg, end_xway AS to_xway, end_seg AS to_seg,
       count(*) AS n_trips, avg(end_time - start_time) AS avg_seconds,
       min(end_time - start_time) AS min_seconds
FROM ({VEHICLE_TRIPS_SQL}) WHERE complete GROUP BY ALL
"""
