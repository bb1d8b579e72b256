"""Traffic condition queries: speeds, travel times, congestion and accidents."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import congestion, flow, incidents
from milepost.plans import sql_parts as sql
from milepost.sources.tables import read_reports

_FLOWING = (
    f"""{sql.IN_TRAFFIC} AND {sql.all_not_null("time_s", "xway", "dir", "seg")}"""
)
_SLOW_CELLS = f"(SELECT * FROM {sql.traffic_cells(60)} WHERE avg_speed < 40)"


def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly speed percentiles for each segment."""
    return flow.segment_speed_percentiles(read_reports(spark, data_dir))


SEGMENT_SPEED_PERCENTILES_SQL = f"""
SELECT * EXCLUDE (speeds), speeds[(15 * n_reports + 99) // 100] AS p15,
       speeds[(50 * n_reports + 99) // 100] AS p50, speeds[(85 * n_reports + 99) // 100] AS p85
FROM (SELECT {sql.HOUR_START} AS window_start, xway, dir, seg, count(*) AS n_reports,
             list(speed ORDER BY speed) AS speeds
      FROM position_reports WHERE {_FLOWING} GROUP BY ALL)
"""


def segment_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-minute speed grid, weighting vehicles equally and forward-filling short gaps."""
    return flow.segment_speed_grid(read_reports(spark, data_dir))


SEGMENT_SPEED_GRID_SQL = f"""
WITH observed AS (
    SELECT xway, dir, seg, seen_at, count(*) AS n, avg(speed) AS avg_speed
    FROM (SELECT xway, dir, seg, {sql.floor_to("time_s", 300)} AS seen_at, vid, avg(speed) AS speed
          FROM position_reports WHERE {_FLOWING} AND vid IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT xway, dir, seg, seen_at + age AS window_start, if(age = 0, n, 0) AS n_vehicles, avg_speed,
       age::BIGINT AS age_seconds
FROM (SELECT *, unnest([0, 300, 600, 900]) AS age FROM observed)
QUALIFY row_number() OVER (PARTITION BY xway, dir, seg, window_start ORDER BY age) = 1
"""


def corridor_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate end-to-end travel time per expressway, direction and departure time."""
    return flow.corridor_travel_time(read_reports(spark, data_dir))


CORRIDOR_TRAVEL_TIME_SQL = f"""
WITH RECURSIVE paces AS MATERIALIZED (
    SELECT *, greatest(speed_sum // n_reports, 5) AS pace FROM {sql.traffic_cells(300)}
    WHERE dir IN (0, 1) AND seg BETWEEN 0 AND 99),
drives AS (
    SELECT DISTINCT xway, dir, window_start AS depart_time, 0::BIGINT AS travel_seconds,
           0 AS n_unobserved, 0 AS crossed
    FROM paces
    UNION ALL
    SELECT d.xway, d.dir, depart_time, travel_seconds + ceil(3600 / coalesce(pace, 60))::BIGINT,
           n_unobserved + (pace IS NULL)::INT, crossed + 1
    FROM drives AS d LEFT JOIN paces AS p
        ON p.xway = d.xway AND p.dir = d.dir AND p.seg = if(d.dir = 0, crossed, 99 - crossed)
        AND p.window_start = depart_time + travel_seconds // 300 * 300
    WHERE crossed < 100)
SELECT * EXCLUDE (crossed) FROM drives WHERE crossed = 100
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained slow traffic on each segment."""
    return congestion.congestion_episodes(read_reports(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""
SELECT xway, dir, seg, min(window_start) AS start_time, max(window_start) + 60 AS end_time,
       sum(n_reports)::BIGINT AS n_reports, sum(speed_sum) / sum(n_reports) AS avg_speed
FROM {sql.numbered_runs(_SLOW_CELLS, "xway, dir, seg", "window_start", 60)}
GROUP BY xway, dir, seg, run_no HAVING count(*) >= 3
"""


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion across adjacent segments and minutes into traffic jams."""
    return congestion.congestion_clusters(read_reports(spark, data_dir))


CONGESTION_CLUSTERS_SQL = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY xway, dir, window_start, seg) AS cell FROM {_SLOW_CELLS}),
touching AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there FROM cells AS a JOIN cells AS b USING (xway, dir)
    WHERE abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.window_start - b.window_start) <= 60),
reached AS (
    SELECT cell AS origin, cell FROM cells
    UNION
    SELECT origin, there FROM reached JOIN touching ON cell = here WHERE there > origin)
SELECT xway, dir, min(window_start) AS start_time, arg_min(seg, cell) AS start_seg,
       max(window_start) + 60 AS end_time, min(seg) AS min_seg, max(seg) AS max_seg,
       count(*) AS n_cells, sum(n_reports)::BIGINT AS n_reports
FROM cells JOIN (SELECT cell, min(origin) AS jam FROM reached GROUP BY cell) USING (cell)
GROUP BY xway, dir, jam
"""


def accident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely accidents: two or more vehicles stopped at the same position and time."""
    return incidents.accidents(read_reports(spark, data_dir))


ACCIDENT_DETECTION_SQL = f"""
WITH marked AS (
    SELECT *, start_time > max(end_time) OVER (
        PARTITION BY xway, dir, lane, pos ORDER BY start_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM {sql.stops()}),
grouped AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY xway, dir, lane, pos ORDER BY start_time) AS group_no
    FROM marked)
SELECT xway, dir, lane, pos, min(start_time) AS start_time, max(end_time) AS end_time,
       count(DISTINCT vid) AS n_vehicles, list(DISTINCT vid ORDER BY vid) AS vids
FROM grouped GROUP BY xway, dir, lane, pos, group_no HAVING n_vehicles >= 2
"""


def accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that approached an accident and the time each should have been warned."""
    return incidents.accident_warnings(read_reports(spark, data_dir))


ACCIDENT_WARNINGS_SQL = f"""
WITH confirmations AS (
    SELECT a.*, vid, min(times[4]) AS confirmed
    FROM ({ACCIDENT_DETECTION_SQL}) AS a JOIN {sql.stops()} AS s USING (xway, dir, lane, pos)
    WHERE s.start_time BETWEEN a.start_time AND a.end_time GROUP BY ALL),
crashes AS (
    SELECT * FROM confirmations QUALIFY row_number() OVER (
        PARTITION BY xway, dir, lane, pos, start_time ORDER BY confirmed) = 2)
SELECT xway, dir, c.pos AS accident_pos, start_time AS accident_time, r.vid,
       min(time_s) AS warning_time, first(r.pos // 5280 ORDER BY time_s, r.pos) AS warning_seg
FROM position_reports AS r JOIN crashes AS c USING (xway, dir)
WHERE r.lane BETWEEN 1 AND 3 AND speed > 0 AND NOT list_contains(vids, r.vid)
  AND dir IN (0, 1) AND c.pos BETWEEN 0 AND 527999 AND r.pos BETWEEN 0 AND 527999
  AND (c.pos - r.pos::BIGINT) * (1 - 2 * dir::BIGINT) BETWEEN 1 AND 4 * 5280
  AND time_s BETWEEN confirmed AND end_time
GROUP BY ALL
"""
