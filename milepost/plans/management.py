"""Traffic management queries: bottlenecks, mile marker flows, tolls and race detection."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import bottlenecks, detectors, races
from milepost.jobs.toll_accounts import bill_tolls
from milepost.plans import sql_parts as sql
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_reports, read_table


def bottleneck_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bottleneck segments and the vehicle-hours lost in their upstream queues."""
    limits_df = read_table(spark, data_dir, "road_segments")
    return bottlenecks.bottleneck_delays(read_reports(spark, data_dir), limits_df)


BOTTLENECK_DELAYS_SQL = f"""
WITH slow AS (
    SELECT xway, dir, seg, {sql.floor_to("time_s", 300)} AS window_start,
           sum(if(speed_limit > 0, greatest(0, 30 * (1 - speed / speed_limit)), 0)) AS lost
    FROM position_reports LEFT JOIN road_segments USING (xway, dir, seg)
    WHERE {sql.IN_TRAFFIC} AND dir IN (0, 1) AND seg BETWEEN 0 AND 99
      AND {sql.all_not_null("time_s", "xway")}
    GROUP BY ALL HAVING avg(speed) < 40),
queues AS (
    SELECT xway, dir, if(dir = 0, max(seg), min(seg)) AS seg, count(*) AS miles, sum(lost) AS lost
    FROM {sql.numbered_runs("slow", "xway, dir, window_start", "seg", 1)}
    GROUP BY xway, dir, window_start, run_no)
SELECT xway, dir, seg, count(*) AS n_windows, max(miles)::INT AS max_miles,
       sum(lost) / 3600 AS lost_hours
FROM queues GROUP BY ALL
"""


def mile_marker_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic counts and average speed per mile marker and five-minute window."""
    return detectors.mile_marker_flows(read_reports(spark, data_dir))


MILE_MARKER_FLOWS_SQL = f"""
WITH places AS (
    SELECT * FROM (
        SELECT DISTINCT vid, time_s, xway, dir, pos FROM position_reports
        WHERE dir IN (0, 1) AND pos BETWEEN 0 AND 527999 AND {sql.all_not_null("time_s", "vid", "xway")})
    QUALIFY count(*) OVER (PARTITION BY vid, time_s) = 1),
moves AS (
    SELECT *, lead(pos) OVER in_time AS next_pos, lead(time_s) OVER in_time - time_s AS duration,
           (next_pos - pos) * (1 - 2 * dir) AS feet
    FROM places WINDOW in_time AS (PARTITION BY vid ORDER BY time_s)
    QUALIFY lead([xway, dir]) OVER in_time = [xway, dir]
        AND duration <= 90 AND feet BETWEEN 1 AND 150 * duration),
passages AS (
    SELECT *, time_s + abs(mile * 5280 - pos) * duration // feet AS moment
    FROM (SELECT *, unnest(generate_series(
              least(pos, next_pos) // 5280 + 1, greatest(pos, next_pos) // 5280)) AS mile
          FROM moves))
SELECT xway, dir, mile::INT AS mile, {sql.floor_to("moment", 300)} AS window_start,
       count(*) AS n_passages, count(*) / sum(duration / feet) * 3600 / 5280 AS avg_speed
FROM passages GROUP BY ALL
"""


def congestion_toll_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly congestion tolls and a running balance for each vehicle."""
    return bill_tolls(read_reports(spark, data_dir), make_work_folder(spark, "tolls"))


CONGESTION_TOLL_ACCOUNTS_SQL = f"""
WITH tolled AS (
    SELECT * FROM position_reports WHERE lane BETWEEN 0 AND 3 AND speed BETWEEN 0 AND 100
      AND {sql.all_not_null("time_s", "vid", "xway", "dir", "seg")}),
entries AS (
    SELECT vid, xway, dir, seg, min(time_s) AS entered, {sql.floor_to("entered", 60)} AS m
    FROM {sql.numbered_runs("tolled", "vid, xway, dir, seg", "time_s", 90)}
    GROUP BY vid, xway, dir, seg, run_no),
priced AS (
    SELECT e.vid, entered, if(avg(speed) < 40, count(DISTINCT t.vid), 0) AS cents
    FROM entries AS e LEFT JOIN tolled AS t
        ON e.xway = t.xway AND e.dir = t.dir AND e.seg = t.seg AND time_s >= m - 300 AND time_s < m
    GROUP BY e.vid, e.xway, e.dir, e.seg, entered)
SELECT *, (sum(toll_cents) OVER (PARTITION BY vid ORDER BY window_start))::BIGINT AS balance_cents
FROM (SELECT vid, {sql.floor_to("entered", 3600)} AS window_start, count(*) AS n_entries,
             count(*) FILTER (cents > 0) AS n_charged, sum(cents)::BIGINT AS toll_cents
      FROM priced GROUP BY ALL)
"""


def racing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely races: vehicle pairs that stay close together at high speed for minutes."""
    return races.racing_pairs(read_reports(spark, data_dir))


RACING_PAIRS_SQL = f"""
WITH fast AS MATERIALIZED (
    SELECT * FROM position_reports WHERE lane BETWEEN 1 AND 3 AND speed BETWEEN 95 AND 100
      AND pos BETWEEN 0 AND 527999),
meetings AS (
    SELECT DISTINCT a.vid AS vid_a, b.vid AS vid_b, xway, dir, a.time_s
    FROM fast AS a JOIN fast AS b USING (xway, dir)
    WHERE a.vid < b.vid AND abs(a.time_s - b.time_s) <= 15 AND abs(a.pos - b.pos) <= 2640)
SELECT vid_a, vid_b, xway, dir, min(time_s) AS start_time, max(time_s) AS end_time,
       count(*) AS n_times
FROM {sql.numbered_runs("meetings", "vid_a, vid_b, xway, dir", "time_s", 90)}
GROUP BY vid_a, vid_b, xway, dir, run_no HAVING n_times >= 6
"""
