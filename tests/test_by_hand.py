"""Tests for analytics on small synthetic inputs, with hand-computed rows and schemas."""

from milepost import Section
from milepost.analytics import (
    congestion,
    corrections,
    exits,
    flow,
    incidents,
    quality,
    volumes,
)
from milepost.analytics.bottlenecks import bottleneck_delays
from milepost.analytics.detectors import mile_marker_flows, vehicle_moves
from milepost.analytics.races import racing_pairs
from milepost.jobs.toll_accounts import bill_tolls
from milepost.sources.tables import CORRECTION_SCHEMA, ROAD_SEGMENT_SCHEMA
from tests.support import assert_same_rows, create_feed_df, report

SECTION = Section(window_seconds=600, start_segment=47, end_segment=52, speed_limit=55)
ACCIDENT_POSITION = 264_100


def assert_result(df, expected_schema, expected_rows):
    assert ", ".join(" ".join(column) for column in df.dtypes) == expected_schema
    assert_same_rows(df, expected_rows)


def make_stopped_reports(vid, start_s, end_s, **overrides):
    return [
        report(t, vid=vid, speed=0, pos=ACCIDENT_POSITION, **overrides)
        for t in range(start_s, end_s + 1, 30)
    ]


def test_overlapping_stops_form_one_accident(spark):
    overlapping = (
        make_stopped_reports(3, 0, 90)
        + make_stopped_reports(1, 90, 300)
        + make_stopped_reports(2, 300, 390)
    )
    too_short = make_stopped_reports(4, 0, 60) * 2
    too_late = make_stopped_reports(5, 391, 600)
    other_lane = make_stopped_reports(6, 0, 90)
    reports = (
        overlapping + too_short + too_late + [{**row, "lane": 2} for row in other_lane]
    )
    assert_result(
        incidents.accidents(create_feed_df(spark, reports)),
        "xway int, dir int, lane int, pos int, start_time bigint, end_time bigint, "
        "n_vehicles bigint, vids array<bigint>",
        [(0, 0, 1, ACCIDENT_POSITION, 0, 390, 3, [1, 2, 3])],
    )


def test_warns_only_vehicles_approaching_confirmed_accident(spark):
    reports = []
    for direction, sign in ((0, 1), (1, -1)):
        # The second stop is confirmed at 160 s, and the accident ends at 310 s.
        reports += make_stopped_reports(
            1, 10, 250, dir=direction
        ) + make_stopped_reports(2, 70, 310, dir=direction)
        scenarios = {
            "approaching": [(3, 159, 9_000), (3, 189, 6_000), (3, 219, 3_000)],
            "already past": [(4, 200, -50)],
            "passing before the crash is known": [(5, 5, 500), (6, 159, 500)],
            "arriving after it": [(7, 311, 500)],
            "too far off": [(8, 200, 4 * 5280 + 1)],
            "crashed": [(2, 40, 500), (1, 280, 500)],
        }
        for vid, time, feet_upstream in sum(scenarios.values(), []):
            reports.append(
                report(
                    time,
                    vid=vid,
                    dir=direction,
                    pos=ACCIDENT_POSITION - sign * feet_upstream,
                )
            )
    assert_result(
        incidents.accident_warnings(create_feed_df(spark, reports)),
        "xway int, dir int, accident_pos int, accident_time bigint, vid bigint, "
        "warning_time bigint, warning_seg int",
        [
            (0, 0, ACCIDENT_POSITION, 10, 3, 189, 48),
            (0, 1, ACCIDENT_POSITION, 10, 3, 189, 51),
        ],
    )


def test_travel_time_uses_segment_speed_at_arrival_time(spark):
    # Departing at 0, the zero-speed segment takes 720 s, and the next mile at 35 mph takes 103 s.
    reports = [
        report(0, seg=0, speed=0),
        *(report(700, seg=1, speed=mph) for mph in (35, 36)),
    ]
    reports += [report(0, dir=1, seg=99, speed=100), report(0, dir=1, seg=0, speed=10)]
    assert_result(
        flow.corridor_travel_time(create_feed_df(spark, reports)),
        "xway int, dir int, depart_time bigint, travel_seconds bigint, n_unobserved int",
        [
            (0, 0, 0, 823 + 98 * 60, 98),
            (0, 0, 600, 103 + 99 * 60, 99),
            (0, 1, 0, 36 + 99 * 60, 99),
        ],
    )


def test_diagonally_adjacent_congested_cells_form_one_cluster(spark):
    cells = [
        (0, 12, 39),
        (0, 10, 5),
        (60, 11, 20),
        (61, 11, 20),
        (120, 11, 40),
        (180, 11, 0),
    ]
    reports = [report(time, seg=seg, speed=speed) for time, seg, speed in cells]
    assert_result(
        congestion.congestion_clusters(create_feed_df(spark, reports)),
        "xway int, dir int, start_time bigint, start_seg int, end_time bigint, min_seg int, "
        "max_seg int, n_cells bigint, n_reports bigint",
        [(0, 0, 0, 10, 120, 10, 12, 3, 4), (0, 0, 180, 11, 240, 11, 11, 1, 1)],
    )


def test_digest_attributes_vehicle_to_its_first_expressway(spark):
    reports = [
        report(10, vid=1, speed=70),
        report(40, vid=1, speed=73, xway=1),
        report(700, vid=1, speed=90, seg=47),
        report(5, vid=2, speed=71, dir=1, lane=4),
        report(20, vid=3, speed=55),
    ]
    assert_result(
        volumes.hourly_traffic_digest(create_feed_df(spark, reports), SECTION, 50),
        "window_start bigint, xway int, n_reports bigint, n_exit_reports bigint, "
        "n_speeders bigint, fastest_vid bigint, fastest_speed bigint",
        [(0, 0, 4, 1, 1, 2, 71), (0, 1, 1, 0, 0, None, None)],
    )


def test_exit_peak_can_span_hour_boundary(spark):
    times = {50: [0, 3500, 3600, 3600, 7099, 7100], 51: [9000, 100]}
    reports = [report(time, lane=4, seg=seg) for seg in times for time in times[seg]]
    assert_result(
        exits.exit_peak_hour(create_feed_df(spark, reports)),
        "xway int, dir int, seg int, peak_start bigint, peak_reports bigint, n_reports bigint",
        [(0, 0, 50, 3500, 4, 6), (0, 0, 51, 100, 1, 2)],
    )


def test_lateness_depends_only_on_previously_received_reports(spark):
    arrivals = [(660, 1), (5, 1), (10, 2), (4200, 3), (700, 4), (20, 4)]
    reports = [report(time, received_s=received) for time, received in arrivals]
    late_counts = {
        600: [(3, 2), (3, 2), (2, 2), (1, 1), (0, 0)],
        3600: [(2, 1), (2, 1), (2, 1), (0, 0), (0, 0)],
    }
    assert_result(
        quality.late_report_audit(create_feed_df(spark, reports)),
        "window_seconds int, allowance_seconds int, n_reports bigint, n_late bigint, "
        "n_windows_hit bigint",
        [
            (size, allowance, 6, *counts)
            for size in late_counts
            for allowance, counts in zip(
                (0, 60, 600, 3600, 7200), late_counts[size], strict=True
            )
        ],
    )


def test_latest_correction_adds_or_withdraws_speeding_violation(spark):
    speeds = {1: 70, 2: 50, 3: 80, 4: 90}
    reports = [report(0, vid=vid, speed=speed) for vid, speed in speeds.items()]
    changes = [(1, 9, 55), (1, 8, 99), (2, 9, 56), (3, 9, None), (4, 9, 60), (5, 9, 77)]
    correction_rows = [
        report(
            0,
            vid=vid,
            speed=speed,
            issued_s=issued,
            retracted=not speed,
            correction_id=index,
        )
        for index, (vid, issued, speed) in enumerate(changes)
    ]
    assert_result(
        corrections.speeder_restatement(
            create_feed_df(spark, reports),
            spark.createDataFrame(correction_rows, CORRECTION_SCHEMA),
            SECTION,
        ),
        "window_start bigint, vid bigint, outcome string, old_avg_speed double, "
        "new_avg_speed double",
        [
            (0, 1, "withdrawn", 70.0, 55.0),
            (0, 2, "added", 50.0, 56.0),
            (0, 3, "withdrawn", 80.0, None),
            (0, 5, "added", None, 77.0),
        ],
    )


def test_queue_delay_is_attributed_to_bottleneck_segment(spark):
    speeds = {10: 30, 11: 0, 12: 40, 13: 10}
    reports = [
        report(0, dir=direction, seg=seg, speed=speeds[seg])
        for seg in speeds
        for direction in (0, 1)
    ]
    limits = [(0, direction, seg, 60) for seg in (10, 11, 12) for direction in (0, 1)]
    assert_result(
        bottleneck_delays(
            create_feed_df(spark, reports),
            spark.createDataFrame(limits, ROAD_SEGMENT_SCHEMA),
        ),
        "xway int, dir int, seg int, n_windows bigint, max_miles int, lost_hours double",
        [
            (0, 0, 11, 1, 2, 45 / 3600),
            (0, 1, 10, 1, 2, 45 / 3600),
            *((0, direction, 13, 1, 1, 0.0) for direction in (0, 1)),
        ],
    )


def test_marker_crossing_time_is_linearly_interpolated(spark):
    # Vehicle 1 drives 60 mph and crosses at 3599, 2 drives 30 mph, and 3 has conflicting positions.
    positions = [(1, 3570, 5280 - 29 * 88), (1, 3630, 5280 + 31 * 88), (2, 3400, 3960)]
    positions += [
        (2, 3430, 5280),
        (2, 3460, 6600),
        (3, 0, 5000),
        (3, 30, 6000),
        (3, 30, 6001),
    ]
    reports = [report(time, vid=vid, pos=pos) for vid, time, pos in positions]
    assert_result(
        mile_marker_flows(create_feed_df(spark, reports)),
        "xway int, dir int, mile int, window_start bigint, n_passages bigint, avg_speed double",
        [(0, 0, 1, 3300, 2, 40.0)],
    )


def test_moves_preserve_location_at_expressway_and_position_bounds(spark):
    starts = [(0, 0, 100), (0, 527_899, 100), (1, 100, -100), (1, 527_999, -100)]
    trips = [
        (xway, *start) for xway in (-(2**31), -1, 0, 2**31 - 1) for start in starts
    ]
    reports = [
        report(30 * i, vid=vid, xway=xway, dir=direction, pos=pos + i * step)
        for vid, (xway, direction, pos, step) in enumerate(trips)
        for i in (0, 1)
    ]
    assert_result(
        vehicle_moves(create_feed_df(spark, reports)),
        "vid bigint, time_s bigint, xway int, dir int, pos int, feet int, seconds bigint",
        [
            (vid, 0, xway, direction, pos, 100, 30)
            for vid, (xway, direction, pos, _) in enumerate(trips)
        ],
    )


def test_moves_near_hour_boundary_are_counted_once(spark):
    times = [
        hour + second for hour in (-3600, 0, 3600) for second in (-1, 0, 1, 89, 90)
    ]
    reports = [report(time, pos=pos) for pos, time in enumerate(times)]
    starts = [(time,) for time in times if time % 3600 != 90]
    assert_result(
        vehicle_moves(create_feed_df(spark, reports)).select("time_s"),
        "time_s bigint",
        starts,
    )


def test_moves_do_not_span_carriageways(spark):
    endpoints = [(0, 0, 527_999), (0, 1, 0), (0, 1, 527_999), (1, 0, 0)]
    reports = [
        report(30 * i, xway=xway, dir=direction, pos=pos)
        for i, (xway, direction, pos) in enumerate(endpoints + endpoints[::-1])
    ]
    assert vehicle_moves(create_feed_df(spark, reports)).isEmpty()


def test_marker_flows_ignore_duplicate_conflicting_and_invalid_reports(spark):
    ignored = [
        report(10, pos=5_000) | {field: None}
        for field in ("time_s", "vid", "xway", "dir")
    ]
    ignored += [report(10, pos=pos) for pos in (None, -1, 528_000)] + [
        report(10, dir=2)
    ]
    for time, field in enumerate(("xway", "dir", "pos"), 20):
        ignored += [report(time), report(time) | {field: 1}]
    valid = [report(0, pos=3_960), report(30, pos=6_600)]
    for reports, expected in (([], []), (ignored + valid * 2, [(0, 0, 1, 0, 1, 60.0)])):
        assert_result(
            mile_marker_flows(create_feed_df(spark, reports)),
            "xway int, dir int, mile int, window_start bigint, n_passages bigint, avg_speed double",
            expected,
        )


def test_racing_pair_requires_six_reports_in_close_proximity(spark):
    offsets = {1: (0, 0), 2: (15, 2640), 3: (0, -2641)}
    reports = [
        report(
            60 * minute + time_offset,
            vid=vid,
            speed=99,
            pos=9_000 * (minute + 1) + pos_offset,
        )
        for vid, (time_offset, pos_offset) in offsets.items()
        for minute in (*range(6), *range(7, 12))
    ]
    assert_result(
        racing_pairs(create_feed_df(spark, reports)),
        "vid_a bigint, vid_b bigint, xway int, dir int, start_time bigint, end_time bigint, "
        "n_times bigint",
        [(1, 2, 0, 0, 0, 300, 6)],
    )


def test_toll_is_one_cent_per_vehicle_in_preceding_congested_minutes(spark, tmp_path):
    times = {1: [3400, 3490, 3581, 3700], 2: [3410, 4100]}
    reports = [report(time, vid=vid, speed=10) for vid in times for time in times[vid]]
    for _ in range(2):
        statements = bill_tolls(create_feed_df(spark, reports), str(tmp_path))
    assert_result(
        statements,
        "vid bigint, window_start bigint, n_entries bigint, n_charged bigint, toll_cents bigint, "
        "balance_cents bigint",
        [
            (1, 0, 2, 1, 2, 2),
            (1, 3600, 1, 1, 2, 4),
            (2, 0, 1, 0, 0, 0),
            (2, 3600, 1, 0, 0, 0),
        ],
    )
    charges = spark.read.parquet(f"{tmp_path}/charges")
    assert_same_rows(charges, [(1, 3581, 0, 0, 50, 2), (1, 3700, 0, 0, 50, 2)])
