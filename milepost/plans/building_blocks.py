"""Queries for the individual steps of larger jobs: filters, windows, aggregations and the sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_subtract

from milepost.analytics import events
from milepost.analytics.exits import exit_reports
from milepost.analytics.speeding import section_reports, section_speeders
from milepost.analytics.speeds import segment_reports, vehicle_window_means
from milepost.operators.windows import tumble, with_event_time
from milepost.plans import sql_parts as sql
from milepost.plans.standard import WATCHED_SECTION, WATCHED_SEGMENT
from milepost.road import DAY, HOUR, MINUTE
from milepost.sources.folders import make_work_folder
from milepost.sources.sinks import write_csv
from milepost.sources.tables import read_reports, read_table

_HAS_SPEED = sql.all_not_null("time_s", "vid", "speed", "xway")
_TIMED_EVENTS = f"""(
    SELECT *, {sql.floor_to("epoch_us(ts)", 1_000_000)} // 1000000 AS time_s
    FROM events WHERE ts IS NOT NULL)"""


def filter_exit_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reports and columns used to count exit-lane usage."""
    return exit_reports(read_reports(spark, data_dir)).select("time_s", "xway", "lane")


FILTER_EXIT_LANE_SQL = f"""
SELECT time_s, xway, lane FROM position_reports WHERE lane = 4 AND {sql.all_not_null("time_s", "xway")}
"""


def filter_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reports and columns used to detect speeders in the watched section."""
    reports = section_reports(read_reports(spark, data_dir), WATCHED_SECTION)
    return reports.select("time_s", "vid", "speed", "xway", "dir", "seg")


FILTER_SECTION_SQL = f"""
SELECT time_s, vid, speed, xway, dir, seg FROM position_reports
WHERE {sql.IN_SECTION} AND {_HAS_SPEED}
"""


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reports and columns used to compute speeds in the watched segment."""
    reports = segment_reports(read_reports(spark, data_dir), WATCHED_SEGMENT)
    return reports.select("time_s", "vid", "speed", "xway", "seg")


FILTER_SEGMENT_SQL = f"""
SELECT time_s, vid, speed, xway, seg FROM position_reports WHERE seg = 50 AND {_HAS_SPEED}
"""


def vehicle_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's report count and mean speed per ten minutes, across all segments."""
    return vehicle_window_means(read_reports(spark, data_dir), window_seconds=600)


VEHICLE_WINDOW_MEAN_SQL = f"""
SELECT window_start, window_start + 600 AS window_end, vid, first_time, xway, n_reports,
       speed_sum::BIGINT AS speed_sum, avg_speed
FROM {sql.vehicle_window_totals("position_reports", "true", 600)}
"""


def csv_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write provisional speeder lists to CSV, then overwrite them from the full typed feed."""
    reports = read_reports(spark, data_dir)
    output_dir = make_work_folder(spark, "speeders")
    on_time_reports = reports.filter(try_subtract("received_s", "time_s") <= MINUTE)
    for df in (on_time_reports, reports):
        written = write_csv(
            section_speeders(df, WATCHED_SECTION).drop("window_start"), output_dir
        )
    return written


CSV_SINK_OVERWRITE_SQL = (
    f"SELECT first_time, xway, n_vehicles, vids FROM {sql.speeder_lists()}"
)


def event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time in epoch seconds and its ten-minute tumbling window."""
    events_df = with_event_time(read_table(spark, data_dir, "events"), "ts")
    return tumble(events_df, 600).select("event_id", "time_s", "window_start")


EVENT_TIME_WINDOWS_SQL = f"""
SELECT event_id, time_s, {sql.floor_to("time_s", 600)} AS window_start FROM {_TIMED_EVENTS}
"""


def event_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, earliest time, first user and mean value per hour and event type."""
    return events.window_totals(
        read_table(spark, data_dir, "events"),
        HOUR,
        time="ts",
        row_id="event_id",
        key="event_type",
        first="user_id",
        mean="value",
    )


EVENT_WINDOW_TOTALS_SQL = f"""
SELECT {sql.HOUR_START} AS window_start, event_type, count(*) AS n_events,
       min(time_s) AS first_time,
       first(user_id ORDER BY time_s, event_id, user_id) AS first_user_id,
       avg(value) FILTER (isfinite(value)) AS avg_value
FROM {_TIMED_EVENTS} GROUP BY ALL
"""


def event_collect_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each day's users, grouped by the type of their first event that day."""
    user_lists = events.members_per_window(
        read_table(spark, data_dir, "events"),
        DAY,
        time="ts",
        row_id="event_id",
        member="user_id",
        key="event_type",
    )
    return user_lists.withColumnsRenamed(
        {"n_members": "n_users", "members": "user_ids"}
    ).select(
        "window_start", "event_type", "first_time", "n_users", "n_events", "user_ids"
    )


EVENT_COLLECT_PER_WINDOW_SQL = f"""
SELECT window_start, event_type, min(first_time) AS first_time, count(*) AS n_users,
       sum(n_events)::BIGINT AS n_events, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT {sql.floor_to("time_s", DAY)} AS window_start, user_id, min(time_s) AS first_time,
             first(event_type ORDER BY time_s, event_id, event_type) AS event_type,
             count(*) AS n_events
      FROM {_TIMED_EVENTS} WHERE {sql.all_not_null("user_id", "event_type")} GROUP BY ALL)
GROUP BY ALL
"""


def event_top_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event with the highest value in each hour."""
    df = read_table(spark, data_dir, "events").drop("props")
    top_events = events.top_row_per_window(
        df, HOUR, time="ts", row_id="event_id", measure="value"
    )
    return top_events.withColumnRenamed("time_s", "event_time").select(
        "window_start", "event_id", "event_time", "user_id", "event_type", "value"
    )


EVENT_TOP_PER_WINDOW_SQL = f"""
SELECT {sql.HOUR_START} AS window_start, event_id, time_s AS event_time, user_id, event_type, value
FROM {_TIMED_EVENTS} WHERE NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY value DESC, time_s, event_id) = 1
"""
