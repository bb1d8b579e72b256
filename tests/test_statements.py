"""Test each query against its reference SQL, where one exists."""

import pytest

from milepost.plans.catalog import all_queries, get_query_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_recorded_traffic(spark, recorded_dir, query):
    assert assert_matches_sql(
        query(spark, recorded_dir), recorded_dir, get_query_sql(query)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, get_query_sql(query)
    )


@pytest.mark.parametrize(
    "name",
    [
        "segment_report_fanout",
        "csv_ingest",
        "report_csv_export",
        "report_range_validation",
        "late_report_audit",
        "report_corrections_merge",
        "exit_lane_usage_incremental",
        "raw_delivery_refresh",
        "congestion_toll_accounts",
        "traffic_volume_rollup",
        "congestion_clusters",
        "stream_exit_lane_usage",
        "stream_late_data",
        "stream_fastest_vehicle",
        "stream_last_position",
        "stream_entry_exit_match",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    query = all_queries()[name]
    assert_matches_sql(query(spark, empty_dir), empty_dir, get_query_sql(query))
