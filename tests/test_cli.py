"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from milepost.cli import build_parser, main
from milepost.jobs.deliveries import delivery_ledger
from milepost.jobs.exit_usage_table import stored_exit_usage
from milepost.jobs.ingest import quarantined_lines
from milepost.jobs.report_store import stored_reports
from milepost.plans.amendments import (
    EXIT_LANE_USAGE_INCREMENTAL_SQL,
    REPORT_CORRECTIONS_MERGE_SQL,
)
from milepost.plans.usage import LANE_USAGE_SHARES_SQL
from milepost.streaming.job import StreamJob
from tests.sample import EXIT_USAGE, FASTEST_VEHICLE_LINES, REPORTS, SPEEDERS, SPEEDS
from tests.support import assert_matches_sql, read_csv_lines, rows_of

SECTION_ARGS = (
    "--window-seconds 1800 --start-segment 10 --end-segment 12 --speed-limit 60"
)
FINISH_MODE_ARGS = "--mode finish --checkpoint {tmp}/checkpoint"


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The last line is synthetic and deliberately truncated.
    (tmp_path / "in" / "reports.csv").write_text(REPORTS + "1,2\n")

    def run_command(command, source="in", output="out"):
        source = str(tmp_path / source)
        output = str(tmp_path / output)
        main([*command.split(), "--input", source, "--output", output])
        return output

    return run_command


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("exit-lane-usage", EXIT_USAGE),
        (f"section-speeders {SECTION_ARGS}", SPEEDERS),
        ("segment-speeds --segment 11", SPEEDS),
        ("fastest-vehicle --segment 11", FASTEST_VEHICLE_LINES),
        ("segment-report --segment 11 --fastest-output {tmp}/fastest", SPEEDS),
        (
            f"stream-exit-lane-usage {FINISH_MODE_ARGS}",
            ["0,200,1,4,2", "0,30,0,4,2", "3600,3600,1,4,1", "7200,7200,0,4,1"],
        ),
        (f"stream-raw-section-speeders {SECTION_ARGS} {FINISH_MODE_ARGS}", SPEEDERS),
        (
            f"stream-raw-segment-report --segment 11 --fastest-output {{tmp}}/top {FINISH_MODE_ARGS}",
            SPEEDS,
        ),
    ],
)
def test_raw_files_to_csv(run, tmp_path, command, expected):
    assert read_csv_lines(run(command.format(tmp=tmp_path))) == expected


@pytest.mark.parametrize(
    "arguments",
    [
        SECTION_ARGS.replace("--speed-limit 60", ""),
        SECTION_ARGS.replace("60", "fast"),
        SECTION_ARGS.replace("1800", "0"),
    ],
)
def test_missing_or_invalid_arguments_fail(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(f"section-speeders {arguments}")
    assert exc_info.value.code == 2


def test_ingest_then_export_round_trips_valid_lines(spark, run):
    table_path = run("ingest", output="table")
    assert rows_of(
        quarantined_lines(spark, table_path).select("line_id", "reason")
    ) == [(19, "short")]
    export_path = run("export", source="table/outcome=accepted")
    assert read_csv_lines(export_path) == sorted(REPORTS.splitlines())


def test_downstream_jobs_read_ingest_output(spark, run):
    run("ingest --delivery-no 7 --received-s 9000", output="table")
    summary = spark.read.parquet(f"{run('validate', 'table', 'valid')}/_summary")
    assert rows_of(summary.select("delivery_no", "n_reports").distinct()) == [(7, 18)]
    deduplicated = spark.read.parquet(run("dedup", "table", "unique"))
    assert rows_of(deduplicated.groupBy("received_s").count()) == [(9000, 18)]
    usage = stored_exit_usage(
        spark, run("update-exit-usage", "table/outcome=accepted", "usage")
    )
    assert rows_of(usage.groupBy("last_delivery_no").sum("n_reports")) == [(7, 6)]


def test_redelivery_with_new_number_counts_all_reports_as_duplicates(spark, run):
    run("refresh 1")
    ledger = delivery_ledger(spark, run("refresh 2"))
    assert rows_of(ledger) == [(1, 1, 0, 0, 18, 4, 6), (2, 1, 0, 18, 0, 4, 6)]


def test_check_files_reports_first_bad_line(spark, run):
    results = spark.read.parquet(run("check-files")).select(
        "first_bad_line_id", "accepted"
    )
    assert rows_of(results) == [(19, False)] * 3


def test_table_maintenance(spark, run, awkward_dir):
    reports_path = f"{awkward_dir}/position_reports.parquet"
    run("store", source=reports_path)
    table_path = run("correct", source=f"{awkward_dir}/report_corrections.parquet")
    assert_matches_sql(
        stored_reports(spark, table_path), awkward_dir, REPORT_CORRECTIONS_MERGE_SQL
    )
    usage = stored_exit_usage(
        spark, run("update-exit-usage", source=reports_path, output="usage")
    )
    assert_matches_sql(usage, awkward_dir, EXIT_LANE_USAGE_INCREMENTAL_SQL)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("validate", "_summary"),
        ("dedup", ""),
        ("tolls", "charges"),
        ("watch-sections --sections {data}/speed_sections.parquet", "speeders"),
    ],
)
def test_jobs_on_typed_reports(spark, run, awkward_dir, command, table):
    output = run(
        command.format(data=awkward_dir), f"{awkward_dir}/position_reports.parquet"
    )
    assert not spark.read.parquet(f"{output}/{table}").isEmpty()


def test_predefined_query(spark, run, awkward_dir):
    result = spark.read.parquet(run("query lane_usage_shares", source=awkward_dir))
    assert_matches_sql(result, awkward_dir, LANE_USAGE_SHARES_SQL)


@pytest.mark.parametrize(
    "command",
    [
        "stream-typed-exit-lane-usage --lateness-seconds 60",
        f"stream-section-speeders {SECTION_ARGS}",
        "stream-segment-speeds --segment 11",
        "stream-segment-report --segment 11 --fastest-output {tmp}/fastest",
        "stream-sliding-segment-speed",
        "stream-posted-limit-alerts --limits {data}/road_segments.parquet",
        "stream-fastest-vehicle --segment 11 --log-output {tmp}/log",
        "stream-ingest",
        "stream-dedup",
        "stream-last-position",
        "stream-vehicle-trips",
        "stream-stopped-vehicles",
        "stream-entry-exit-match",
    ],
)
def test_stream_commands_build_stream_jobs(spark, tmp_path, awkward_dir, command):
    path_args = " --input {data}/position_reports.parquet --output {tmp}/out --checkpoint {tmp}/state"
    command_line = (command + path_args).format(tmp=tmp_path, data=awkward_dir)
    args = build_parser().parse_args(command_line.split())
    assert isinstance(args.handler(spark, args), StreamJob)
