"""Streaming jobs, each run to completion on a replay of the dataset's recorded feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from milepost.analytics.speeds import segment_reports
from milepost.jobs.ingest import file_ledger
from milepost.plans import sql_parts as sql
from milepost.plans.raw_files import SECTION_SPEEDERS_SQL, SEGMENT_REPORT_FANOUT_SQL
from milepost.plans.standard import WATCHED_SECTION, WATCHED_SEGMENT
from milepost.road import REPORT_FIELDS
from milepost.sources.folders import make_work_folder
from milepost.sources.sinks import read_output
from milepost.sources.tables import REPORT_SCHEMA, read_reports, read_table, table_path
from milepost.streaming import feed, leaderboard, raw_files, vehicles, windowed
from milepost.streaming.replay import (
    JobFactory,
    backfill,
    replay_by_delivery,
    replay_with_restart,
)

# A replay copies its input, so select only the columns the job reads.
_EXIT_COLUMNS = ["delivery_no", "time_s", "xway", "lane"]
_SEGMENT_COLUMNS = ["delivery_no", "time_s", "vid", "speed", "xway", "seg"]


def _replay_as_files(lines: DataFrame, job_factory: JobFactory) -> None:
    event_time = substring_index("raw_line", ",", 1).try_cast("bigint")
    replay_with_restart(lines, job_factory, time=event_time, as_text=True)


def stream_exit_lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exit-lane reports per expressway and hour from a stream of raw files."""
    output_dir = make_work_folder(spark, "exit-usage")
    _replay_as_files(
        read_table(spark, data_dir, "report_lines"),
        lambda input_dir, options: raw_files.exit_lane_usage_job(
            spark, input_dir, output_dir, options
        ),
    )
    return read_output(spark, output_dir, windowed.EXIT_USAGE_SCHEMA, "csv")


STREAM_EXIT_LANE_USAGE_SQL = f"""
SELECT * FROM {sql.exit_usage(sql.readable_lines("time_s", "xway", "lane"))}
"""


def stream_raw_section_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watched section's speeders per window and expressway from a stream of raw files."""
    output_dir = make_work_folder(spark, "speeders")
    _replay_as_files(
        read_table(spark, data_dir, "report_lines"),
        lambda input_dir, options: raw_files.section_speeders_job(
            spark, input_dir, output_dir, options, WATCHED_SECTION
        ),
    )
    schema = "first_time bigint, xway int, n_vehicles bigint, vids string"
    return read_output(spark, output_dir, schema, "csv")


STREAM_RAW_SECTION_SPEEDERS_SQL = SECTION_SPEEDERS_SQL


def stream_raw_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into both CSV outputs for the watched segment and return their lines."""
    output_dir = make_work_folder(spark, "segment-report")
    _replay_as_files(
        read_table(spark, data_dir, "report_lines"),
        lambda input_dir, options: raw_files.segment_report_job(
            spark,
            input_dir,
            f"{output_dir}/speeds",
            f"{output_dir}/fastest",
            options,
            WATCHED_SEGMENT,
        ),
    )
    speeds_df, fastest_df = (
        read_output(spark, f"{output_dir}/{name}", "value string", "text").select(
            lit(name), "value"
        )
        for name in ("speeds", "fastest")
    )
    return speeds_df.union(fastest_df).toDF("output_name", "csv_line")


STREAM_RAW_SEGMENT_REPORT_SQL = SEGMENT_REPORT_FANOUT_SQL


def stream_section_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the watched section's speeders per expressway as each window closes."""
    output_dir = make_work_folder(spark, "speeders")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: windowed.section_speeders_job(
            spark, input_dir, output_dir, options, WATCHED_SECTION
        ),
    )
    return read_output(spark, output_dir, windowed.SPEEDERS_SCHEMA, "csv")


STREAM_SECTION_SPEEDERS_SQL = f"SELECT * FROM {sql.speeder_lists()}"


def stream_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit average speed per vehicle on the watched segment as each hourly window closes."""
    output_dir = make_work_folder(spark, "segment-speeds")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: windowed.segment_speeds_job(
            spark, input_dir, output_dir, options, WATCHED_SEGMENT
        ),
    )
    return read_output(spark, output_dir, windowed.SEGMENT_SPEED_SCHEMA, "csv")


STREAM_SEGMENT_SPEEDS_SQL = (
    f"SELECT window_start, vid, xway, avg_speed FROM {sql.segment_speeds()}"
)


def stream_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched segment's hourly speeds and fastest vehicles, written by one stream."""
    output_dir = make_work_folder(spark, "segment-report")
    replay_with_restart(
        segment_reports(read_reports(spark, data_dir), WATCHED_SEGMENT).select(
            _SEGMENT_COLUMNS
        ),
        lambda input_dir, options: windowed.segment_report_job(
            spark,
            input_dir,
            f"{output_dir}/speeds",
            f"{output_dir}/fastest",
            options,
            WATCHED_SEGMENT,
        ),
        time=col("time_s"),
    )
    speeds_df, fastest_df = (
        read_output(
            spark, f"{output_dir}/{name}", windowed.SEGMENT_SPEED_SCHEMA, "csv"
        ).select(lit(name).alias("output_name"), "*")
        for name in ("speeds", "fastest")
    )
    return speeds_df.union(fastest_df)


STREAM_SEGMENT_REPORT_SQL = f"""
SELECT unnest(if(place = 1, ['speeds', 'fastest'], ['speeds'])) AS output_name,
       window_start, vid, xway, avg_speed
FROM {sql.segment_speeds()}
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly exit-lane reports with zero allowed lateness, one delivery at a time."""
    output_dir = make_work_folder(spark, "punctual-usage")
    replay_by_delivery(
        read_reports(spark, data_dir).select(_EXIT_COLUMNS),
        lambda input_dir, options: windowed.exit_lane_usage_job(
            spark, input_dir, output_dir, options
        ),
        lateness_seconds=0,
    )
    return read_output(spark, output_dir, windowed.EXIT_USAGE_SCHEMA, "csv")


_PUNCTUAL_EXITS = f"""(
    SELECT * FROM position_reports WHERE lane = 4 AND {sql.all_not_null("time_s", "xway")}
    QUALIFY coalesce({sql.HOUR_START} + 3600 > max(time_s) OVER (
        ORDER BY delivery_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""
STREAM_LATE_DATA_SQL = f"SELECT * FROM {sql.exit_usage(_PUNCTUAL_EXITS)}"


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine incoming lines and return ingestion statistics per file."""
    output_dir = make_work_folder(spark, "ingest")
    replay_with_restart(
        read_table(spark, data_dir, "report_lines"),
        lambda input_dir, options: feed.ingest_job(
            spark, input_dir, output_dir, options, archived=True
        ),
    )
    return file_ledger(spark, output_dir)


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (readable) AS n_loaded,
       count(*) FILTER (NOT readable) AS n_quarantined,
       min(time_s) FILTER (readable) AS min_time, max(time_s) FILTER (readable) AS max_time
FROM {sql.parsed_lines(*REPORT_FIELDS)} GROUP BY file_name
"""


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by dropping retransmitted reports."""
    output_dir = make_work_folder(spark, "dedup")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: feed.report_dedup_job(
            spark, input_dir, output_dir, options
        ),
    )
    return read_output(spark, output_dir, REPORT_SCHEMA)


STREAM_REPORT_DEDUP_SQL = f"""
SELECT DISTINCT {sql.FIELDS} FROM position_reports WHERE {sql.all_not_null("time_s", "vid")}
"""


def stream_fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fastest-vehicle leaderboard and return its change log by delivery."""
    output_dir = make_work_folder(spark, "leaderboard")
    replay_with_restart(
        segment_reports(read_reports(spark, data_dir), WATCHED_SEGMENT).select(
            _SEGMENT_COLUMNS
        ),
        lambda input_dir, options: leaderboard.fastest_vehicle_job(
            spark,
            input_dir,
            f"{output_dir}/board",
            f"{output_dir}/log",
            options,
            WATCHED_SEGMENT,
        ),
    )
    return read_output(spark, f"{output_dir}/log", leaderboard.LEADER_SCHEMA)


STREAM_FASTEST_VEHICLE_SQL = f"""
WITH standings AS (
    SELECT {sql.HOUR_START} AS window_start, d.delivery_no, vid, min(time_s) AS first_time,
           (sum(speed) // count(*))::BIGINT AS avg_speed
    FROM (SELECT DISTINCT delivery_no FROM position_reports) AS d
    JOIN position_reports AS r ON r.delivery_no <= d.delivery_no
    WHERE seg = 50 AND {sql.all_not_null("time_s", "vid", "speed", "xway")} GROUP BY ALL),
leaders AS (
    SELECT * FROM standings QUALIFY row_number() OVER (
        PARTITION BY window_start, delivery_no ORDER BY avg_speed DESC, first_time, vid) = 1)
SELECT window_start, delivery_no, vid, avg_speed FROM leaders
QUALIFY [vid, avg_speed] IS DISTINCT FROM
    lag([vid, avg_speed]) OVER (PARTITION BY window_start ORDER BY delivery_no)
"""


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a table of each vehicle's latest position from the report stream."""
    output_dir = make_work_folder(spark, "positions")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: vehicles.last_position_job(
            spark, input_dir, output_dir, options
        ),
    )
    return vehicles.read_last_positions(spark, output_dir)


STREAM_LAST_POSITION_SQL = f"""
SELECT vid, time_s, speed, xway, lane, dir, seg, pos, count(*) OVER (PARTITION BY vid) AS n_reports
FROM position_reports WHERE {sql.all_not_null("vid", "time_s")}
QUALIFY row_number() OVER (
    PARTITION BY vid ORDER BY time_s DESC, received_s DESC, xway, dir, seg, pos, lane, speed) = 1
"""


def stream_sliding_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed per segment over a five-minute window that slides every minute."""
    output_dir = make_work_folder(spark, "sliding-speeds")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: windowed.sliding_segment_speed_job(
            spark, input_dir, output_dir, options
        ),
    )
    return read_output(spark, output_dir, windowed.SLIDING_SPEED_SCHEMA)


STREAM_SLIDING_SEGMENT_SPEED_SQL = f"""
SELECT window_end, xway, dir, seg, sum(n_reports)::BIGINT AS n_reports,
       sum(speed_sum) / sum(n_reports) AS avg_speed
FROM (SELECT *, window_start + unnest([60, 120, 180, 240, 300]) AS window_end
      FROM {sql.traffic_cells(60)})
GROUP BY ALL
"""


def stream_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports into trips and emit each trip's summary after an inactivity gap."""
    output_dir = make_work_folder(spark, "trips")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: vehicles.vehicle_trips_job(
            spark, input_dir, output_dir, options
        ),
    )
    return read_output(spark, output_dir, vehicles.TRIP_SCHEMA)


_IDENTIFIED = (
    f"""(SELECT * FROM position_reports WHERE {sql.all_not_null("vid", "time_s")})"""
)
STREAM_VEHICLE_TRIPS_SQL = f"""
SELECT vid, min(time_s) AS start_time, max(time_s) AS end_time, count(*) AS n_reports,
       avg(speed) AS avg_speed, max(speed) AS max_speed, count(*) FILTER (lane = 4) > 0 AS exited
FROM {sql.numbered_runs(_IDENTIFIED, "vid", "time_s", 90)} GROUP BY vid, run_no
"""


def stream_posted_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for vehicles with sustained speeds above the posted limits."""
    output_dir = make_work_folder(spark, "limit-alerts")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: windowed.posted_limit_alerts_job(
            spark,
            input_dir,
            output_dir,
            options,
            read_table(spark, data_dir, "road_segments"),
        ),
    )
    return read_output(spark, output_dir, windowed.LIMIT_ALERT_SCHEMA)


STREAM_POSTED_LIMIT_ALERTS_SQL = f"""
SELECT {sql.floor_to("time_s", 600)} AS window_start, vid, min(time_s) AS first_time,
       count(*) AS n_reports, avg(speed::BIGINT - speed_limit) AS avg_excess,
       max(speed::BIGINT - speed_limit) AS max_excess
FROM {_IDENTIFIED} JOIN road_segments USING (xway, dir, seg)
WHERE {sql.IN_TRAFFIC} AND speed_limit IS NOT NULL GROUP BY ALL HAVING avg_excess > 10
"""


def stream_stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a vehicle stops in a travel lane."""
    output_dir = make_work_folder(spark, "stops")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: vehicles.stopped_vehicles_job(
            spark, input_dir, output_dir, options
        ),
    )
    return read_output(spark, output_dir, vehicles.STOP_ALERT_SCHEMA)


STREAM_STOPPED_VEHICLES_SQL = f"""
SELECT vid, xway, dir, lane, pos, start_time, times[4] AS alert_time
FROM {sql.stops("lane BETWEEN 1 AND 3")}
"""


def stream_entry_exit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each road entry in the stream to the vehicle's next exit within an hour, if any."""
    output_dir = make_work_folder(spark, "entries")
    backfill(
        spark,
        table_path(data_dir, "position_reports"),
        lambda input_dir, options: vehicles.entry_exit_job(
            spark, input_dir, output_dir, options
        ),
    )
    return read_output(spark, output_dir, vehicles.ENTRY_EXIT_SCHEMA)


STREAM_ENTRY_EXIT_MATCH_SQL = f"""
WITH ramps AS (
    SELECT * FROM {_IDENTIFIED} WHERE lane IN (0, 4) AND {sql.all_not_null("xway", "seg")}
    QUALIFY row_number() OVER (PARTITION BY vid, time_s, lane ORDER BY xway, seg) = 1)
SELECT a.vid, a.time_s AS entry_time, a.xway AS entry_xway, a.seg AS entry_seg,
       b.time_s AS exit_time, b.xway AS exit_xway, b.seg AS exit_seg
FROM (SELECT * FROM ramps WHERE lane = 0) AS a
LEFT JOIN (SELECT * FROM ramps WHERE lane = 4) AS b
    ON a.vid = b.vid AND b.time_s > a.time_s AND b.time_s <= a.time_s + 3600
QUALIFY row_number() OVER (PARTITION BY a.vid, a.time_s ORDER BY b.time_s) = 1
"""
