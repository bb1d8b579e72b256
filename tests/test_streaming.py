"""Test streaming jobs: micro-batch boundaries, restarts, crashes, late data and end of input."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from milepost.analytics.speeds import fastest_vehicle, segment_speeds
from milepost.jobs.ingest import file_ledger, loaded_reports, quarantined_lines
from milepost.plans import streams
from milepost.plans.catalog import get_query_sql
from milepost.road import DAY
from milepost.sources.sinks import read_output
from milepost.sources.tables import FEED_SCHEMA, REPORT_SCHEMA
from milepost.streaming import feed, leaderboard, raw_files, vehicles, windowed
from milepost.streaming.clock import EventClock
from milepost.streaming.job import (
    StreamJob,
    StreamOptions,
    build_append_writer,
    read_parquet_stream,
)
from milepost.streaming.replay import backfill, replay_by_delivery
from tests.awkward import BIGINT_MAX, make_edge_case_tables, write_rows
from tests.support import assert_matches_sql, read_csv_lines, report, rows_of


class StreamHarness:
    """Manage the input, output and checkpoint directories for a streaming test."""

    def __init__(self, folder):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.output = str(folder / "output")
        self.options = StreamOptions(str(folder / "checkpoint"), state_partitions=2)
        self._numbers = count(1)

    def paths(self, **overrides):
        return str(self.inbox), self.output, replace(self.options, **overrides)

    def deliver(self, reports, mtime=None):
        file_no = next(self._numbers)
        temp_file = self.inbox / f".{file_no}.parquet"
        write_rows(temp_file, FEED_SCHEMA, reports)
        os.utime(temp_file, (file_no, mtime or file_no))
        temp_file.rename(self.inbox / f"{file_no}.parquet")


@pytest.fixture
def site(tmp_path):
    return StreamHarness(tmp_path)


def fail_once(monkeypatch, module, name, predicate):
    """Patch a function to raise on the first call whose arguments satisfy ``predicate``."""
    original = getattr(module, name)

    def wrapper(*args):
        if predicate(*args):
            monkeypatch.setattr(module, name, original)
            raise RuntimeError("made-up crash")
        return original(*args)

    monkeypatch.setattr(module, name, wrapper)


def make_edge_case_batches(disorder):
    """Split the edge-case reports into three batches, at most ``disorder`` seconds out of order."""
    batches = [[], [], []]
    for index, row in enumerate(make_edge_case_tables()["position_reports"]):
        arrival_time = (row["time_s"] or 0) + index * 37 % disorder
        batches[(arrival_time > 1500) + (arrival_time > 5200)].append(row)
    return batches


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_section_speeders,
        streams.stream_report_dedup,
        streams.stream_last_position,
        streams.stream_sliding_segment_speed,
        streams.stream_vehicle_trips,
        streams.stream_posted_limit_alerts,
        streams.stream_stopped_vehicles,
        streams.stream_entry_exit_match,
    ],
)
def test_output_is_unaffected_by_restarts_and_batching(
    spark, awkward_dir, site, monkeypatch, query
):
    def restart_after_each_batch(_spark, _path, build_job):
        input_dir, _, options = site.paths(lateness_seconds=900)
        *earlier_batches, last_batch = make_edge_case_batches(disorder=900)
        for batch in earlier_batches:
            site.deliver(batch)
            build_job(input_dir, options).catch_up()
        site.deliver(last_batch)
        build_job(input_dir, options).finish()

    monkeypatch.setattr(streams, "backfill", restart_after_each_batch)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_query_sql(query))


def test_multi_file_backfill_drops_no_records(spark, awkward_dir, site):
    for batch in make_edge_case_batches(disorder=5000):
        site.deliver(batch)
    backfill(
        spark,
        str(site.inbox),
        lambda input_dir, options: vehicles.vehicle_trips_job(
            spark, input_dir, site.output, options
        ),
        files_per_batch=1,
    )
    trips_df = read_output(spark, site.output, vehicles.TRIP_SCHEMA)
    assert_matches_sql(trips_df, awkward_dir, streams.STREAM_VEHICLE_TRIPS_SQL)


@pytest.mark.parametrize(("n_files", "n_batches"), [(1, 1), (70, 3)])
def test_backfill_uses_same_options_for_any_input_size(spark, site, n_files, n_batches):
    def build_job(input_dir, options):
        assert (options.lateness_seconds, options.max_files_per_batch) == (11, 32)
        writer = read_parquet_stream(spark, input_dir, options).writeStream
        count_writer = writer.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        return StreamJob(spark, options, {"sizes": count_writer})

    batch_sizes = []
    for file_no in range(n_files):
        site.deliver([report(100 * file_no), report(100 * file_no + 10)])
    backfill(spark, str(site.inbox), build_job, files_per_batch=32)
    assert (len(batch_sizes), sum(batch_sizes)) == (n_batches, 2 * n_files)


def make_exit_reports(*times):
    return [report(time, lane=4) for time in times]


def test_hourly_window_is_emitted_once_after_watermark_passes(spark, site):
    job = windowed.exit_lane_usage_job(spark, *site.paths(lateness_seconds=100))
    site.deliver([*make_exit_reports(10, 3699), report(9000, lane=1)])
    job.catch_up()
    assert read_csv_lines(site.output) == []
    site.deliver(make_exit_reports(5, 3700))
    job.catch_up()
    assert read_csv_lines(site.output) == ["0,5,0,4,2"]
    site.deliver(make_exit_reports(1, 3650))
    for _ in range(2):
        job.finish()
        assert read_csv_lines(site.output) == ["0,5,0,4,2", "3600,3650,0,4,3"]
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up()


def test_follow_writes_output_as_files_arrive(spark, site):
    job = windowed.exit_lane_usage_job(spark, *site.paths())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.follow, "100 milliseconds")
        site.deliver(make_exit_reports(10, 3600))
        deadline = monotonic() + 120
        while not (
            read_csv_lines(site.output) or future.done() or monotonic() > deadline
        ):
            sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert read_csv_lines(site.output) == ["0,10,0,4,1"]


def test_fastest_vehicle_supports_chained_streaming_aggregation(spark, site):
    reports_df = read_parquet_stream(spark, str(site.inbox), site.options)
    speeds_df = segment_speeds(
        reports_df, 50, windowing=EventClock(site.options).tumble
    )
    fastest_df = fastest_vehicle(speeds_df).select("window_start", "vid", "avg_speed")
    site.deliver(
        [report(9, vid=1, speed=70), report(5, vid=2, speed=70), report(3600, vid=3)]
    )
    StreamJob(
        spark,
        site.options,
        {"fastest": build_append_writer(fastest_df, site.output, "csv")},
    ).finish()
    assert read_csv_lines(site.output) == ["0,2,70", "3600,3,60"]


def test_stream_handles_extreme_event_times(spark, site):
    times = [-(2**63), -(10**15), 0, 10**15, BIGINT_MAX]
    site.deliver(make_exit_reports(*times))
    windowed.exit_lane_usage_job(spark, *site.paths()).finish()
    assert (
        sorted(int(line.split(",")[1]) for line in read_csv_lines(site.output)) == times
    )


@pytest.mark.parametrize("far", [1_099_511_625_620, 2**62 // 3600 * 3600 + 20])
def test_event_clock_is_monotonic(spark, site, far):
    for batch in (
        make_exit_reports(10, far),
        make_exit_reports(30, 7300),
        make_exit_reports(far + 20),
    ):
        site.deliver(batch)
    windowed.exit_lane_usage_job(spark, *site.paths(max_files_per_batch=1)).finish()
    assert read_csv_lines(site.output) == ["0,10,0,4,1", f"{far - 20},{far},0,4,2"]


def test_raw_stream_reads_each_line_once(spark, site):
    # Synthetic input: the last line is malformed.
    (site.inbox / "a.csv").write_text("7,1,50,0,4\n8,1,50,0,1\nx\n")
    with raw_files.exit_lane_usage_job(spark, *site.paths()).running() as (query,):
        query.processAllAvailable()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_raw_outputs_are_consistent_after_crash_between_writes(
    spark, site, monkeypatch
):
    speeds_dir = f"{site.output}/speeds"
    fastest_dir = f"{site.output}/fastest"
    # Synthetic input: the last line is malformed.
    (site.inbox / "a.csv").write_text(
        "0,1,70,0,1,0,50\n9,2,80,0,1,0,50\n3600,3,60,0,1,0,50\nx\n"
    )
    job = raw_files.segment_report_job(
        spark, str(site.inbox), speeds_dir, fastest_dir, site.options, 50
    )
    fail_once(
        monkeypatch, raw_files, "batch_folder", lambda path, _: path == fastest_dir
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    job.finish()
    assert read_csv_lines(speeds_dir) == ["1,0,70", "2,0,80", "3,0,60"]
    assert read_csv_lines(fastest_dir) == ["2,0,80", "3,0,60"]
    assert rows_of(
        read_output(spark, f"{speeds_dir}/_rejected", "raw_line string")
    ) == [("x",)]


def test_job_restores_session_config(spark, site):
    original_conf = spark.conf.getAll
    windowed.exit_lane_usage_job(spark, *site.paths()).catch_up()
    assert spark.conf.getAll == original_conf


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, site, tmp_path):
    # Synthetic input: the second line is malformed and is not on the exit lane.
    (site.inbox / "a.csv").write_text("7,1,50,0,4\nx,1,50,0,1\n")
    raw_files.exit_lane_usage_job(spark, *site.paths()).finish()
    assert read_csv_lines(site.output) == ["0,7,0,4,1"]
    assert (
        spark.read.parquet(f"{site.output}/_rejected").first().raw_line == "x,1,50,0,1"
    )

    options = StreamOptions(str(tmp_path / "strict-checkpoint"))
    strict_job = raw_files.exit_lane_usage_job(
        spark, str(site.inbox), str(tmp_path / "strict"), options, strict=True
    )
    with pytest.raises(StreamingQueryException, match="unreadable line"):
        strict_job.finish()


def test_windowed_outputs_are_consistent_after_crash_between_writes(
    spark, site, monkeypatch
):
    speeds_dir = f"{site.output}/speeds"
    fastest_dir = f"{site.output}/fastest"
    job = windowed.segment_report_job(
        spark, str(site.inbox), speeds_dir, fastest_dir, site.options, 50
    )
    site.deliver(
        [report(0, vid=1, speed=70), report(9, vid=2, speed=80), report(3600, vid=3)]
    )
    fail_once(
        monkeypatch,
        windowed,
        "batch_folder",
        lambda path, batch_id: (path, batch_id) == (fastest_dir, 1),
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    assert (read_csv_lines(speeds_dir), read_csv_lines(fastest_dir)) == (
        ["0,1,0,70", "0,2,0,80"],
        [],
    )
    job.finish()
    assert read_csv_lines(speeds_dir) == ["0,1,0,70", "0,2,0,80", "3600,3,0,60"]
    assert read_csv_lines(fastest_dir) == ["0,2,0,80", "3600,3,0,60"]


def test_ingest_is_idempotent_on_batch_retry(spark, site, monkeypatch):
    (site.inbox / "a.csv").write_text("7,1,50,0,4,0,0,0\n\n3700,1,50,0,4,0,0,0\n")
    original_write = feed.overwrite_partitions
    fail_once(
        monkeypatch,
        feed,
        "overwrite_partitions",
        lambda *args: original_write(*args) is None,
    )
    job = feed.ingest_job(spark, *site.paths())
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    (site.inbox / "b.csv").write_text("8,1,50,0,4,0,0,0\n")
    job.catch_up()
    ledger_df = file_ledger(spark, site.output).drop("file_name")
    assert rows_of(ledger_df) == [(1, 0, 8, 8), (2, 1, 7, 3700)]
    loaded_df = loaded_reports(spark, site.output).select(
        "time_s", "line_id", "delivery_no"
    )
    assert rows_of(loaded_df) == [(7, 1, 0), (8, 1, 1), (3700, 3, 0)]
    assert rows_of(quarantined_lines(spark, site.output).select("line_id")) == [(2,)]


def test_month_old_text_file_is_loaded_after_restart(spark, site):
    for time, mtime in ((1, 100 * DAY), (2, 70 * DAY)):
        (site.inbox / f"{time}.csv").write_text(f"{time},1,50,0,4,0,0,0\n")
        os.utime(site.inbox / f"{time}.csv", (mtime, mtime))
        feed.ingest_job(spark, *site.paths()).catch_up()
    assert rows_of(loaded_reports(spark, site.output).select("time_s")) == [(1,), (2,)]


def test_month_old_parquet_file_is_loaded_after_restart(spark, site):
    for time, mtime in ((1, 100 * DAY), (2, 70 * DAY)):
        site.deliver([report(time)], mtime)
        feed.report_dedup_job(spark, *site.paths()).catch_up()
    assert rows_of(read_output(spark, site.output, "time_s bigint")) == [(1,), (2,)]


def test_only_changed_vehicles_are_written_and_compaction_is_lossless(spark, site):
    site.deliver([report(0, vid=vid) for vid in range(10)])
    for batch_no in range(1, 5):
        site.deliver([report(batch_no, vid=batch_no), report(-batch_no, vid=0)])
    job_args = site.paths(max_files_per_batch=1)
    vehicles.last_position_job(spark, *job_args, compact_every=2).catch_up()
    assert rows_of(
        read_output(spark, f"{site.output}/changes/slot=0", "vid bigint")
    ) == [(0,), (4,)]
    positions_df = vehicles.read_last_positions(spark, site.output).select(
        "vid", "time_s", "n_reports"
    )
    assert rows_of(positions_df) == [
        (0, 0, 5),
        *((vid, vid, 2) for vid in range(1, 5)),
        *((vid, 0, 1) for vid in range(5, 10)),
    ]


def test_deduplication_emits_reports_immediately_and_exactly_once(
    spark, site, monkeypatch
):
    def read_emitted_reports():
        return rows_of(
            read_output(spark, site.output, REPORT_SCHEMA).select("time_s", "speed")
        )

    job = feed.report_dedup_job(spark, *site.paths())
    site.deliver(
        [report(0, speed=None), report(0, speed=None, received_s=9), report(10**6)]
    )
    job.catch_up()
    assert read_emitted_reports() == [(0, None), (10**6, 60)]

    site.deliver([report(0, speed=None), report(0, speed=1)])
    original_write = feed.overwrite_partitions
    fail_once(
        monkeypatch,
        feed,
        "overwrite_partitions",
        lambda *args: original_write(*args) is None,
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    job.catch_up()
    assert read_emitted_reports() == [(0, 1), (0, None), (10**6, 60)]


def test_changelog_matches_sql_with_one_delivery_per_batch(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(streams, "replay_with_restart", replay_by_delivery)
    changelog_df = streams.stream_fastest_vehicle(spark, awkward_dir)
    assert_matches_sql(changelog_df, awkward_dir, streams.STREAM_FASTEST_VEHICLE_SQL)


def test_leaderboard_updates_when_leader_mean_speed_drops(spark, site, monkeypatch):
    leaderboard_dir = f"{site.output}/board"
    changelog_dir = f"{site.output}/log"
    options = replace(site.options, max_files_per_batch=1)
    job = leaderboard.fastest_vehicle_job(
        spark, str(site.inbox), leaderboard_dir, changelog_dir, options, 50
    )
    site.deliver([report(0, vid=1, speed=90), report(1, vid=2, speed=80)])
    site.deliver(
        [report(2, vid=3, speed=90, delivery_no=1), report(3600, vid=3, delivery_no=1)]
    )
    site.deliver([report(3, vid=vid, speed=10, delivery_no=2) for vid in (1, 3)])
    original_write = leaderboard.overwrite_partitions
    fail_once(
        monkeypatch,
        leaderboard,
        "overwrite_partitions",
        lambda *args: args[-1] == "slot" and original_write(*args) is None,
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    fail_once(
        monkeypatch, leaderboard, "batch_folder", lambda _path, batch_id: batch_id == 2
    )
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    job.catch_up()
    changes = [(0, 0, 1, 90), (0, 2, 2, 80), (3600, 1, 3, 60)]
    assert (
        rows_of(read_output(spark, changelog_dir, leaderboard.LEADER_SCHEMA)) == changes
    )
    assert (
        rows_of(read_output(spark, leaderboard_dir, leaderboard.LEADER_SCHEMA))
        == changes[1:]
    )


def test_stop_alert_is_emitted_while_vehicle_is_still_stopped(spark, site):
    site.deliver([report(time, speed=0) for time in range(0, 600, 30)])
    vehicles.stopped_vehicles_job(spark, *site.paths()).catch_up()
    alerts_df = read_output(spark, site.output, vehicles.STOP_ALERT_SCHEMA)
    assert rows_of(alerts_df.select("start_time", "alert_time")) == [(0, 90)]


def test_entries_are_emitted_as_soon_as_they_match_or_expire(spark, site):
    def read_emitted_entries():
        output_df = read_output(spark, site.output, vehicles.ENTRY_EXIT_SCHEMA)
        return rows_of(output_df.select("vid", "exit_time"))

    job = vehicles.entry_exit_job(spark, *site.paths())
    entries = [report(0, vid=vid, lane=0) for vid in (1, 2, 3)]
    site.deliver([*entries, *make_exit_reports(0, 60, 90)])
    job.catch_up()
    assert read_emitted_entries() == [(1, 60)]
    exits = [report(3600, vid=2, lane=4), report(3601, vid=3, lane=4)]
    site.deliver([*exits, report(3700, vid=4, lane=0)])
    job.catch_up()
    assert read_emitted_entries() == [(1, 60), (2, 3600), (3, None)]
    job.finish()
    assert read_emitted_entries() == [(1, 60), (2, 3600), (3, None), (4, None)]
