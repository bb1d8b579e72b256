"""Test the generic operators against brute-force reference implementations."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from milepost.functions.time import floor_to
from milepost.operators import joins
from milepost.operators.chunk_labels import label_connected_components
from milepost.operators.components import with_components
from milepost.operators.sequences import (
    forward_fill,
    number_runs,
    sessionize,
    with_preceding_max,
)
from milepost.operators.windows import top_per_window, with_event_time
from milepost.road import DAY
from milepost.session import session_settings
from tests.support import rows_of


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_floor_to_handles_full_bigint_range(spark):
    times = [-(2**63), -3601, -3600, -1, 0, 3599, 3600, 2**63 - 1]
    df = spark.createDataFrame([(time,) for time in [*times, None]], "time_s bigint")
    assert rows_of(df.select(floor_to("time_s", 3600))) == [
        *((max(time // 3600 * 3600, -(2**63)),) for time in times),
        (None,),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_event_time_ignores_session_time_zone(spark, zone):
    for text in ("1969-12-31 23:59:59.5", "2024-03-10 02:30:00.9"):
        expected = datetime.datetime.fromisoformat(f"{text[:-2]}+00:00").timestamp()
        with session_settings(spark, {"spark.sql.session.timeZone": zone}):
            df = spark.sql(
                f"SELECT TIMESTAMP_NTZ '{text}' AS bare, TIMESTAMP '{text}Z' AS zoned"
            )
            assert [with_event_time(df, c).first().time_s for c in df.columns] == [
                expected
            ] * 2


@pytest.mark.parametrize("max_gap", [0, 1, 7])
def test_sessionize_splits_when_gap_exceeds_max_gap(spark, max_gap):
    rng = random.Random(max_gap)
    rows = [(rng.randrange(3), rng.randrange(-300, 300)) for _ in range(400)]
    sessions = defaultdict(list)
    for key, time in sorted(rows):
        if not sessions[key] or time - sessions[key][-1][-1] > max_gap:
            sessions[key].append([])
        sessions[key][-1].append(time)
    df = spark.createDataFrame(rows, "key int, time_s bigint")
    assert rows_of(sessionize(df, ["key"], max_gap, {"n": (F.sum, lit(1))})) == [
        (key, session_no, times[0], times[-1], len(times))
        for key in sorted(sessions)
        for session_no, times in enumerate(sessions[key], start=1)
    ]


def test_session_can_span_multiple_days(spark):
    times = [*range(-DAY, 3 * DAY, 600), 3 * DAY + 1]
    df = spark.createDataFrame([(0, time) for time in times], "key int, time_s bigint")
    assert rows_of(sessionize(df, ["key"], 600, {"n": (F.sum, lit(1))})) == [
        (0, 1, -DAY, times[-2], len(times) - 1),
        (0, 2, times[-1], times[-1], 1),
    ]


def test_top_per_window_ignores_null_measures(spark):
    rows = [(0, 1, None), (0, 2, -5), (60, 3, None)]
    df = spark.createDataFrame(rows, "window_start bigint, id int, measure int")
    assert rows_of(top_per_window(df, "measure", ["id"])) == [(0, 2, -5)]


def test_number_runs_groups_nested_and_touching_intervals(spark):
    intervals = [(0, 0, 100), (0, 10, 20), (0, 100, 110), (0, 111, 120)]
    df = spark.createDataFrame(intervals, "key int, start bigint, stop bigint")
    numbered_df = number_runs(df, ["key"], "start", "stop", max_gap=0)
    assert [row[-1] for row in rows_of(numbered_df)] == [1, 1, 1, 2]


def test_forward_fill_stops_at_next_row_or_max_age(spark):
    schema = "key int, window_start bigint, value string"
    df = spark.createDataFrame([(0, 0, "a"), (0, 20, "b")], schema)
    filled_df = forward_fill(df, ["key"], step=10, max_age=20)
    assert rows_of(filled_df.drop("key")) == [
        (0, "a", 0),
        (10, "a", 10),
        (20, "b", 0),
        (30, "b", 10),
        (40, "b", 20),
    ]


def test_forward_fill_does_not_overflow_bigint(spark):
    starts = [-(2**63), -(2**63) + 8, 2**63 - 8]
    df = spark.createDataFrame(
        [(0, start) for start in starts], "key int, window_start bigint"
    )
    filled_df = forward_fill(df, ["key"], step=10, max_age=10)
    assert [row[1] for row in rows_of(filled_df)] == sorted([*starts, -(2**63) + 18])


def test_preceding_max_spans_blocks_and_excludes_ties(spark):
    rng = random.Random(0)
    rows = [
        (pos, pos + rng.randrange(40)) for pos in rng.choices(range(-80, 80), k=120)
    ]
    df = spark.createDataFrame(rows, "at bigint, value bigint")
    assert rows_of(with_preceding_max(df, "at", "value", "before", block_size=7)) == [
        (pos, value, max((v for p, v in rows if p < pos), default=None))
        for pos, value in sorted(rows)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
    )
)
def test_chunk_components_are_labelled_by_min_node_id(edges):
    nodes, roots = label_connected_components(*np.array(edges).T)
    assert dict(zip(nodes, roots, strict=True)) == find_connected_components(
        nodes, edges
    )


def test_components_span_chunks_and_partitions(spark):
    rng = random.Random(0)
    nodes = range(1500)
    chain_edges = [(node, node + 1) for node in range(1000) if node != 700]
    random_edges = [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(200)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labelled_df = with_components(
            spark.range(len(nodes)).toDF("node"),
            spark.createDataFrame(chain_edges + random_edges, "src bigint, dst bigint"),
            chunk_edges=40,
        )
    actual = dict(rows_of(labelled_df.select("node", "component")))
    assert actual == find_connected_components(nodes, chain_edges + random_edges)


def test_skew_join_matches_each_row_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    key_counts = {0: 1, 1: 3, 2: 9, 3: 9, 4: 9, 5: 40}
    df = spark.createDataFrame(
        [(k,) for k, n in key_counts.items() for _ in range(n)], "key int"
    )
    joined_df = joins.join_summary(df, df.groupBy("key").count(), ["key"], "count")
    assert rows_of(joined_df) == [
        (key, n) for key, n in key_counts.items() for _ in range(n)
    ]


def test_broadcast_size_estimate_uses_row_count_and_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(
        spark.range(1).select(lit("x" * 1000).alias("text"))
    )
    assert not joins.fits_broadcast(spark.range(1).select(array("id")))


@pytest.mark.parametrize(
    ("n_keys", "n_rows", "hashed"), [(40, 100, True), (41, 100, False), (40, 39, False)]
)
def test_shuffle_hash_requires_small_build_side(
    spark, monkeypatch, capsys, n_keys, n_rows, hashed
):
    monkeypatch.setattr(joins, "HASHED_ROWS_PER_PARTITION", 10)
    build_df = spark.range(n_keys)
    probe_df = spark.range(n_rows)
    probe_df.join(
        joins.shuffle_hash_if_smaller(build_df, probe_df), "id", "left_anti"
    ).explain()
    assert ("ShuffledHashJoin" in capsys.readouterr().out) == hashed
