"""Tests for the models: held-out accuracy, temporal and label leakage, and degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from milepost.analytics.quality import suspect_vehicle_ids
from milepost.functions.values import normalize_vehicle_class
from milepost.models import forecasts, segments, tracks, vehicles
from milepost.operators import joins
from milepost.plans import learning, sql_parts
from milepost.plans.feed_quality import SUSPECT_VEHICLE_IDS_SQL
from milepost.plans.standard import CLASS_TRAINING_CUTOFF, FORECAST_SPLIT_TIME
from milepost.road import VEHICLE_CLASSES
from milepost.sources.folders import get_shared_folder, list_subfolders
from milepost.sources.tables import read_reports, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_feed_df,
    report,
    rows_of,
)

SPEED_PAIRS_SQL = f"""
WITH cells AS {sql_parts.traffic_cells(300)}
SELECT xway, dir, seg, b.window_start, a.avg_speed AS previous_speed, b.avg_speed AS actual_speed
FROM cells AS a JOIN cells AS b USING (xway, dir, seg)
WHERE b.window_start = a.window_start + 300 AND b.window_start >= {{split}}
"""
EXIT_LOADS_SQL = f"""
SELECT xway, dir, seg, window_start,
       count(*) FILTER (time_s - window_start BETWEEN -600 AND -1) AS previous_reports,
       count(*) FILTER (time_s - window_start BETWEEN 0 AND 599) AS actual_reports
FROM (SELECT *, {{split}} + 600 * unnest(range(12)) AS window_start FROM position_reports
      WHERE lane = 4 AND {sql_parts.all_not_null("time_s", "xway", "dir", "seg")})
GROUP BY xway, dir, seg, window_start HAVING min(time_s) < {{split}}
"""
parametrize_forecasts = pytest.mark.parametrize(
    ("forecast", "quantity", "statement"),
    [
        pytest.param(
            forecasts.segment_speed_forecast, "speed", SPEED_PAIRS_SQL, id="speed"
        ),
        pytest.param(
            forecasts.exit_demand_forecast, "reports", EXIT_LOADS_SQL, id="exits"
        ),
    ],
)


@parametrize_forecasts
def test_forecast_beats_naive_baseline(
    spark, recorded_dir, forecast, quantity, statement
):
    result = forecast(read_reports(spark, recorded_dir), FORECAST_SPLIT_TIME)
    observed = result.scored.drop(f"predicted_{quantity}")
    assert_matches_sql(
        observed, recorded_dir, statement.format(split=FORECAST_SPLIT_TIME)
    )
    previous, actual, predicted = np.array(
        [row[-3:] for row in result.scored.collect()]
    ).T
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((y_pred - actual) ** 2)) for y_pred in (predicted, previous)
    )
    assert model_rmse < 0.95 * baseline_rmse
    assert tuple(result.report.first()) == pytest.approx(
        (len(actual), model_rmse, baseline_rmse)
    )


@parametrize_forecasts
def test_forecast_has_no_temporal_leakage(
    spark, awkward_dir, forecast, quantity, statement
):
    split_time, cutoff = 4200, 5400
    reports = read_reports(spark, awkward_dir)
    scored = forecast(reports, split_time).scored
    prediction_col = f"predicted_{quantity}"
    assert_matches_sql(
        scored.drop(prediction_col), awkward_dir, statement.format(split=split_time)
    )
    assert all(row[prediction_col] >= 0 for row in scored.collect())

    def filter_to_cutoff(df):
        return df.where(col("window_start") <= cutoff).drop(f"actual_{quantity}")

    future = reports.where((col("time_s") >= cutoff) & col("speed").between(0, 100))
    perturbed = forecast(
        reports.union(future.withColumn("speed", lit(3))), split_time
    ).scored
    assert_same_rows(filter_to_cutoff(perturbed), rows_of(filter_to_cutoff(scored)))


def test_forecast_without_history_falls_back_to_previous_window(spark):
    reports = create_feed_df(spark, [report(0, speed=40), report(300, speed=50)])
    scored = forecasts.segment_speed_forecast(reports, split_time=0).scored
    assert rows_of(scored) == [(0, 0, 50, 300, 40.0, 50.0, 40.0)]


def test_exit_demand_forecast_trains_on_full_history(spark, monkeypatch):
    times = [-(10**15), *range(0, 30_000, 600)]
    monkeypatch.setattr(forecasts, "_forecast", lambda examples, *_: examples)
    reports = create_feed_df(spark, [report(time, lane=4) for time in times])
    examples = forecasts.exit_demand_forecast(
        reports, split_time=29_400, scored_windows=1
    )
    next_window_starts = [(time // 600 * 600 + 600,) for time in times[:-1]]
    assert rows_of(examples.select("window_start")) == next_window_starts


def test_speed_effects_split_hot_key_and_retain_one_table(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    folders_before = list_subfolders(spark, get_shared_folder(spark))
    effects = learning.driver_speed_effects(spark, awkward_dir)
    assert (
        len(list_subfolders(spark, get_shared_folder(spark))) == len(folders_before) + 1
    )
    assert_matches_sql(effects, awkward_dir, learning.DRIVER_SPEED_EFFECTS_SQL)


def classify(spark, data_dir, register):
    limits = read_table(spark, data_dir, "road_segments")
    reports = read_reports(spark, data_dir)
    return vehicles.classify_vehicles(reports, register, limits, CLASS_TRAINING_CUTOFF)


def test_classifier_beats_majority_class_baseline(spark, recorded_dir):
    result = classify(spark, recorded_dir, read_table(spark, recorded_dir, "vehicles"))
    test_pdf = result.scored.where("split = 'test'").toPandas()
    accuracy = (test_pdf.predicted_class == test_pdf.declared_class).mean()
    baseline = test_pdf.declared_class.value_counts(normalize=True).max()
    assert accuracy >= baseline + 0.15
    assert tuple(result.report.first()) == pytest.approx(
        (len(test_pdf), accuracy, baseline)
    )


def test_suggestions_recover_corrupted_and_missing_labels(spark, recorded_dir):
    register = read_table(spark, recorded_dir, "vehicles").where(
        "registered_on is not null"
    )
    corrupted_class = (
        when(year("registered_on") < 2022, col("vehicle_class"))
        .when(year("registered_on") == 2022, "motorbike")
        .otherwise(None)
    )
    result = classify(
        spark, recorded_dir, register.withColumn("vehicle_class", corrupted_class)
    )
    ground_truth = register.where(year("registered_on") >= 2022).withColumn(
        "true_class", normalize_vehicle_class("vehicle_class")
    )
    suggestions = (
        vehicles.suggest_register_updates(result.scored)
        .join(ground_truth.dropna(), "vid")
        .toPandas()
    )
    correct_by_action = (suggestions.predicted_class == suggestions.true_class).groupby(
        suggestions.action
    )
    assert set(correct_by_action.groups) == {"fill", "question"}
    assert correct_by_action.size().min() >= 25
    assert correct_by_action.mean().min() >= 0.8


def test_single_class_training_data_yields_constant_prediction(spark, awkward_dir):
    register = read_table(spark, awkward_dir, "vehicles").withColumn(
        "vehicle_class", lit("van")
    )
    scored = classify(spark, awkward_dir, register).scored
    assert rows_of(scored.select("predicted_class", "confidence").distinct()) == [
        ("van", None)
    ]


def test_classifies_every_vehicle_without_label_leakage(spark, awkward_dir):
    register = read_table(spark, awkward_dir, "vehicles")
    scored = classify(spark, awkward_dir, register).scored
    assert_matches_sql(
        scored.drop("predicted_class", "confidence"),
        awkward_dir,
        """SELECT vid, CASE WHEN class IS NULL THEN 'unlabelled'
                            WHEN registered_on < '2022-01-01' THEN 'train' ELSE 'test' END AS split,
                  class AS declared_class
           FROM (SELECT DISTINCT vid FROM position_reports WHERE vid IS NOT NULL)
           LEFT JOIN (SELECT *, lower(trim(vehicle_class)) AS class FROM vehicles
                      WHERE vehicle_class IN ('car', ' Van ', 'TRUCK', 'motorbike')) USING (vid)""",
    )
    predictions = rows_of(scored.select("vid", "predicted_class"))
    assert {label for _, label in predictions} <= set(VEHICLE_CLASSES)
    without_test_labels = classify(
        spark, awkward_dir, register.where("registered_on < '2022-01-01'")
    ).scored
    assert rows_of(without_test_labels.select("vid", "predicted_class")) == predictions


def test_driving_style_clusters_are_compact_and_converged(spark, recorded_dir):
    result = vehicles.cluster_driving_styles(read_reports(spark, recorded_dir))
    assert_matches_sql(
        result.scored.drop("style"),
        recorded_dir,
        f"""SELECT vid, avg(speed) AS avg_speed, stddev_pop(speed) AS speed_sd,
                   avg(lane) AS avg_lane
            FROM position_reports WHERE {sql_parts.IN_TRAFFIC} AND speed > 0 AND vid IS NOT NULL
            GROUP BY vid HAVING count(*) >= 10""",
    )
    pdf = result.scored.toPandas()
    points, labels = (
        pdf[list(vehicles.STYLE_FEATURES)].to_numpy(),
        pdf["style"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    cluster_sizes = rows_of(result.report.select("style", "n_vehicles"))
    assert cluster_sizes == list(enumerate(np.bincount(labels)))


def test_identical_vehicles_form_one_cluster(spark):
    reports = create_feed_df(
        spark, [report(time, vid=vid) for vid in range(3) for time in range(10)]
    )
    styles = vehicles.cluster_driving_styles(reports).scored.select("style")
    assert rows_of(styles) == [(0,)] * 3


def test_speed_effects_without_broadcast_join(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    effects = learning.driver_speed_effects(spark, awkward_dir)
    assert_matches_sql(effects, awkward_dir, learning.DRIVER_SPEED_EFFECTS_SQL)


def test_flags_injected_anomalies_but_not_rush_hour(spark):
    reports = []
    for seg in range(12):
        for window in range(20):
            volume = {(1, 5): 0}.get((seg, window), 90 if window in (10, 11) else 30)
            for n in range(volume):
                is_exit = n % 10 == 0 or (seg, window) == (2, 7) and n > 1
                speed = 15 if (seg, window) == (3, 9) else 60 + (n + window) % 7
                reports.append(
                    report(window * 300, seg=seg, speed=speed, lane=4 if is_exit else 2)
                )
    scores = segments.traffic_anomaly_scores(create_feed_df(spark, reports))
    assert scores.count() == 12 * 20
    assert rows_of(
        scores.where("is_anomaly").select("seg", "window_start", "cause")
    ) == [
        (1, 1500, "volume"),
        (2, 2100, "exit"),
        (3, 2700, "speed"),
    ]


def test_tracks_recover_vehicles_sharing_one_id(spark, recorded_dir):
    join_keys = ["time_s", "xway", "dir", "pos"]
    reports = read_reports(spark, recorded_dir).dropna()
    valid = reports.join(suspect_vehicle_ids(reports), "vid", "left_anti")
    tracked = tracks.assign_tracks(valid.withColumn("vid", lit(0))).where(
        "track_id is not null"
    )
    pdf = valid.join(tracked.select(*join_keys, "track_id"), join_keys).toPandas()
    pdf = pdf.sort_values(["vid", "time_s"])
    pdf["trip"] = (pdf.vid.diff().ne(0) | pdf.time_s.diff().gt(90)).cumsum()
    overlap = pdf.groupby(["track_id", "trip"]).size()
    assert len(pdf) > 20_000
    assert overlap.groupby("track_id").max().sum() / len(pdf) > 0.99
    assert overlap.groupby("trip").max().sum() / len(pdf) > 0.97


def test_tracks_handle_overtaking_missing_report_and_expressway_change(spark):
    slow = [
        report(30 * n, speed=40, pos=9000 + 1760 * n, xway=n // 6) for n in range(8)
    ]
    fast = [report(30 * n, speed=80, pos=5000 + 3520 * n) for n in range(8) if n != 4]
    null_pos_report = report(45, pos=None)
    observations = tracks.split_shared_ids(
        create_feed_df(spark, [*slow, *fast, slow[0], null_pos_report])
    )
    summary = tracks.summarize_tracks(observations).select(
        "track_id", "n_reports", "avg_speed"
    )
    assert rows_of(summary) == [("1/0/0/0/5000", 7, 80.0), ("1/0/0/0/9000", 9, 40.0)]
    assert rows_of(observations.where("track_id is null").select("time_s")) == [(45,)]


def test_track_split_preserves_report_counts_for_suspect_ids(spark, awkward_dir):
    observations = learning.shared_id_track_split(spark, awkward_dir)
    assert assert_matches_sql(
        observations.groupBy("vid").agg(F.sum("n_reports").alias("n")),
        awkward_dir,
        f"""SELECT vid, count(*) AS n
            FROM position_reports SEMI JOIN ({SUSPECT_VEHICLE_IDS_SQL}) USING (vid) GROUP BY vid""",
    )
    track_time_counts = (
        observations.where("track_id is not null").groupBy("track_id", "time_s").count()
    )
    assert track_time_counts.where("count > 1").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        learning.segment_speed_forecast,
        learning.exit_demand_forecast,
        learning.vehicle_class_model,
        learning.driving_style_clusters,
        learning.traffic_anomaly_scores,
        learning.shared_id_track_speeds,
    ],
)
def test_models_accept_empty_feed(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_anomaly_scores_are_finite_on_edge_case_rows(spark, awkward_dir):
    scores = learning.traffic_anomaly_scores(spark, awkward_dir).toPandas()
    assert len(scores) > 0
    assert np.isfinite(scores.anomaly_score).all()
