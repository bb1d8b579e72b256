"""Test the sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from milepost.analytics import sketches
from milepost.plans import estimates
from milepost.plans.sql_parts import HOUR_START, all_not_null
from tests.support import run_sql


@pytest.fixture(params=["recorded_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_vehicle_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT ['hour_xway', 'hour', 'xway', 'all'][grouping(hour, xway) + 1], hour, xway,
                   count(*) AS n, count(DISTINCT vid)
            FROM (SELECT *, {HOUR_START} AS hour FROM position_reports)
            WHERE lane = 4 AND {all_not_null("time_s", "vid", "xway")}
            GROUP BY CUBE (hour, xway) HAVING n > 0""",
    )
    approx = {
        row[:4]: row[4]
        for row in estimates.approx_exit_vehicles(spark, data_dir).collect()
    }
    assert approx == {row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in exact}


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT {HOUR_START}, xway, list_sort(list(received_s - time_s)) FROM position_reports
            WHERE {all_not_null("time_s", "xway")} GROUP BY ALL""",
    )
    approx = {
        row[:2]: row
        for row in estimates.approx_delay_quantiles(spark, data_dir).collect()
    }
    assert set(approx) == {row[:2] for row in exact}
    for hour, xway, delays in exact:
        row = approx[hour, xway]
        assert (row.n_reports, row.max_delay) == (len(delays), delays[-1])
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert value in delays
            assert bisect_left(delays, value) / len(delays) <= quantile + 0.002
            assert bisect_right(delays, value) / len(delays) >= quantile - 0.002


def assert_heavy_hitters(result_df, exact):
    approx = {row[:2]: row for row in result_df.collect()}
    assert set(approx) <= {row[:2] for row in exact}
    for hour, vid, n_reports, hour_reports in exact:
        row = approx.get((hour, vid))
        if row is None:
            assert n_reports <= 0.01 * hour_reports
        else:
            assert n_reports >= 0.005 * hour_reports
            assert row.hour_reports == hour_reports
            assert abs(row.approx_reports - n_reports) <= 0.005 * hour_reports


def test_detects_all_heavy_hitter_vehicle_ids(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT {HOUR_START} AS hour, vid, count(*), sum(count(*)) OVER (PARTITION BY hour)
            FROM position_reports WHERE {all_not_null("time_s", "vid")} GROUP BY hour, vid""",
    )
    assert_heavy_hitters(estimates.approx_heavy_vehicle_ids(spark, data_dir), exact)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    n_reports = 300_000
    bucket = col("id") % 1000
    vid = (
        when(bucket < 330, -1)
        .when(bucket < 341, -2)
        .when(bucket < 345, -3)
        .otherwise(col("id"))
    )
    constants = {"time_s": lit(0).cast("bigint"), "xway": lit(0), "lane": lit(4)}
    reports_df = spark.range(n_reports, numPartitions=8).withColumns(
        {"vid": vid, **constants}
    )
    exact = [
        (0, -1, 99_000, n_reports),
        (0, -2, 3300, n_reports),
        (0, -3, 1200, n_reports),
    ]
    assert_heavy_hitters(sketches.heavy_hitter_vehicle_ids(reports_df), exact)

    sketches_df = sketches.exit_vehicle_sketches(reports_df)
    assert len(sketches_df.first().vehicles) < 17_000
    totals_df = sketches.exit_vehicle_totals(sketches_df)
    assert totals_df.first().approx_vehicles == pytest.approx(196_503, rel=0.05)
