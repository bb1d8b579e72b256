"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from milepost import Section
from milepost.analytics import detectors, exits, speeding, speeds
from milepost.plans.catalog import all_queries
from milepost.sources.tables import read_reports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("analysis", "pushed", "columns", "shuffles"),
    [
        (exits.exit_lane_usage, "EqualTo(lane,4)", "time_s xway lane", 1),
        (
            lambda reports_df: speeding.section_speeders(
                reports_df, Section(600, 47, 52, 55)
            ),
            "GreaterThanOrEqual(seg,47)",
            "time_s vid speed xway dir seg",
            2,
        ),
        (
            lambda reports_df: speeds.segment_speeds(reports_df, 50),
            "EqualTo(seg,50)",
            "time_s vid speed xway seg",
            1,
        ),
    ],
)
def test_core_analyses_push_down_filters_and_prune_columns(
    spark, recorded_dir, plan_of, analysis, pushed, columns, shuffles
):
    plan = plan_of(analysis(read_reports(spark, recorded_dir)))
    assert pushed in re.search("PushedFilters: .*", plan).group()
    assert (
        re.findall(r"(\w+):\w", re.search("ReadSchema: .*", plan).group())
        == columns.split()
    )
    assert count(plan, "Exchange") == shuffles
    assert count(plan, "SortAggregate") == 0


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("vehicle_window_mean", 1),
        ("vehicles_over_limit", 1),
        ("lane_usage_shares", 1),
        ("approx_delay_quantiles", 1),
        ("approx_heavy_vehicle_ids", 1),
        ("segment_top_vehicles", 2),
        ("repeat_speeders", 2),
        ("segment_speed_percentiles", 2),
        ("congestion_episodes", 2),
        ("speed_density_fit", 2),
        ("section_crossing_speeds", 3),
        ("vehicle_trips", 3),
        ("suspect_vehicle_ids", 3),
        ("mile_marker_flows", 3),
        ("exit_peak_hour", 3),
        ("exit_ramp_ranking", 3),
        ("segment_speed_grid", 3),
        ("corridor_travel_time", 3),
        ("hourly_traffic_digest", 4),
        ("traffic_volume_rollup", 4),
        ("traffic_anomaly_scores", 4),
    ],
)
def test_reports_are_scanned_once_and_aggregated_before_first_shuffle(
    spark, recorded_dir, plan_of, name, shuffles
):
    plan = plan_of(all_queries()[name](spark, recorded_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") == shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow|SinglePartition", plan)


def test_trips_avoid_sorting_raw_reports_and_partition_by_vid_and_day(
    spark, recorded_dir, plan_of
):
    plan = plan_of(all_queries()["vehicle_trips"](spark, recorded_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert "Sort" not in operators[: operators.index("Exchange")]
    assert re.search(r"hashpartitioning\(vid#\w+, day#", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, recorded_dir, plan_of):
    plan = plan_of(all_queries()["segment_top_vehicles"](spark, recorded_dir))
    assert count(plan, "WindowGroupLimit") == 2


def test_vehicle_moves_shuffles_location_as_single_column(spark, awkward_dir, plan_of):
    plan = plan_of(detectors.vehicle_moves(read_reports(spark, awkward_dir)))
    assert re.findall(r"^\(\d+\) Exchange\nInput \[(\d+)\]", plan, re.MULTILINE) == [
        "4",
        "4",
    ]
