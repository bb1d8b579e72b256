"""Model training and scoring queries. Any model report is published alongside the scored rows."""

from pyspark.sql import DataFrame, SparkSession

from milepost.models import effects, forecasts, segments, tracks, vehicles
from milepost.plans import sql_parts as sql
from milepost.plans.standard import CLASS_TRAINING_CUTOFF, FORECAST_SPLIT_TIME
from milepost.sources.folders import make_work_folder
from milepost.sources.tables import read_reports, read_table


def driver_speed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's speed factor relative to surrounding traffic."""
    return effects.fit_driver_speed_effects(read_reports(spark, data_dir))


_SWEEPS = "".join(
    f""",
sweep_{iteration} AS (
    SELECT * EXCLUDE (base, factor),
           sum(speed) OVER (PARTITION BY vid) / sum(base) OVER (PARTITION BY vid) AS factor
    FROM (SELECT *, sum(speed) OVER cell / sum(factor) OVER cell AS base FROM sweep_{iteration - 1}
          WINDOW cell AS (PARTITION BY xway, dir, seg, window_start)))"""
    for iteration in range(1, 11)
)
DRIVER_SPEED_EFFECTS_SQL = f"""
WITH sweep_0 AS (
    SELECT vid, speed, xway, dir, seg, {sql.floor_to("time_s", 900)} AS window_start,
           1::DOUBLE AS factor
    FROM position_reports
    WHERE {sql.IN_TRAFFIC} AND speed > 0 AND {sql.all_not_null("time_s", "vid", "xway", "dir", "seg")})
{_SWEEPS}
SELECT vid, count(*) AS n_reports, avg(speed) AS avg_speed, min(factor) AS speed_factor
FROM sweep_10 GROUP BY vid
"""


def speed_density_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress speed on traffic density per segment, returning the slope and free-flow speed."""
    return segments.speed_density_fit(read_reports(spark, data_dir))


SPEED_DENSITY_FIT_SQL = f"""
SELECT xway, dir, seg, n_points, if(abs(a) < 0.000001, 0, a) AS free_speed,
       if(abs(b) < 0.000001, 0, b) AS slope
FROM (SELECT xway, dir, seg, count(*) AS n_points,
             regr_intercept(avg_speed, n_reports / 10) AS a,
             regr_slope(avg_speed, n_reports / 10) AS b
      FROM {sql.traffic_cells(300)}
      GROUP BY ALL HAVING n_points >= 5 AND count(DISTINCT n_reports) >= 2)
"""


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's predicted and actual average speed for the next five minutes."""
    result = forecasts.segment_speed_forecast(
        read_reports(spark, data_dir), FORECAST_SPLIT_TIME
    )
    return result.publish(make_work_folder(spark, "speed-forecast"))


def exit_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exit's predicted and actual demand for the next ten minutes."""
    result = forecasts.exit_demand_forecast(
        read_reports(spark, data_dir), FORECAST_SPLIT_TIME
    )
    return result.publish(make_work_folder(spark, "exit-forecast"))


def _publish_vehicle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    result = vehicles.classify_vehicles(
        read_reports(spark, data_dir),
        read_table(spark, data_dir, "vehicles"),
        read_table(spark, data_dir, "road_segments"),
        CLASS_TRAINING_CUTOFF,
    )
    return result.publish(make_work_folder(spark, "vehicle-classes"))


def vehicle_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reporting vehicles by driving behavior, returning predicted and declared classes."""
    return _publish_vehicle_classes(spark, data_dir).drop("confidence")


def register_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest vehicle register entries to fill in or review from high-confidence predictions."""
    return vehicles.suggest_register_updates(_publish_vehicle_classes(spark, data_dir))


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles."""
    result = vehicles.cluster_driving_styles(read_reports(spark, data_dir))
    return result.publish(make_work_folder(spark, "driving-styles"))


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deviation from baseline speed, volume and exits per segment and five-minute window."""
    return segments.traffic_anomaly_scores(read_reports(spark, data_dir))


def shared_id_track_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports from shared or cloned IDs into one track per physical vehicle and trip."""
    return tracks.split_shared_ids(read_reports(spark, data_dir))


def shared_id_track_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track of a shared or cloned ID, with its average speed."""
    return tracks.summarize_tracks(shared_id_track_split(spark, data_dir))
