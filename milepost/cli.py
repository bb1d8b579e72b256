"""Command-line interface: one subcommand per job, and ``query`` for the predefined queries."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.analytics.quality import strict_file_check
from milepost.jobs import (
    cleaning,
    exit_usage_table,
    raw_files,
    report_store,
    section_watch,
)
from milepost.jobs.deliveries import refresh_store
from milepost.jobs.ingest import ingest_lines
from milepost.jobs.toll_accounts import bill_tolls
from milepost.plans.catalog import all_queries
from milepost.road import EAST, WEST, Section
from milepost.session import build_session
from milepost.sources import tables
from milepost.sources.folders import require_disjoint_paths, list_subfolders
from milepost.sources.sinks import ACCEPTED, read_outcome, write_table
from milepost.sources.text import read_numbered_lines
from milepost.streaming import feed, leaderboard, vehicles, windowed
from milepost.streaming import raw_files as raw_streams
from milepost.streaming.job import StreamJob, StreamOptions

Handler = Callable[[SparkSession, Namespace], StreamJob | None]


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


_RUN_MODES = {
    "follow": StreamJob.follow,
    "catch-up": StreamJob.catch_up,
    "finish": StreamJob.finish,
}

_ARGUMENTS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "delivery_no": {
        "type": int,
        "metavar": "DELIVERY",
        "help": "the number of the delivery",
    },
    "--input": {"required": True, "help": "file, folder or glob to read"},
    "--output": {"required": True, "help": "folder to write"},
    "--fastest-output": {
        "required": True,
        "help": "folder for each hour's fastest vehicle",
    },
    "--log-output": {"required": True, "help": "folder for the changes of leader"},
    "--rejects": {
        "help": "folder for rejected input (default: _rejected inside the output)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--delivery-no": {
        "type": int,
        "default": 0,
        "help": "the lot in which these files arrived",
    },
    "--received-s": {
        "type": int,
        "help": "when they arrived (default: when each was sent)",
    },
    "--sections": {"required": True, "help": "Parquet table of watched sections"},
    "--limits": {"required": True, "help": "Parquet table of posted limits"},
    "--segment": {"required": True, "type": int, "help": "the segment to watch"},
    "--window-seconds": {
        "required": True,
        "type": _int_at_least(1),
        "help": "length of a window",
    },
    "--start-segment": {
        "required": True,
        "type": int,
        "help": "first segment of the section",
    },
    "--end-segment": {
        "required": True,
        "type": int,
        "help": "last segment of the section",
    },
    "--speed-limit": {
        "required": True,
        "type": int,
        "help": "highest mean speed allowed",
    },
    "--direction": {
        "type": int,
        "choices": (EAST, WEST),
        "default": EAST,
        "help": "0 is east",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress and state",
    },
    "--lateness-seconds": {
        "type": _int_at_least(0),
        "default": 0,
        "help": "wait for late reports",
    },
    "--state-partitions": {
        "type": _int_at_least(1),
        "help": "fixed by the stream's first run",
    },
    "--max-files-per-batch": {
        "type": _int_at_least(1),
        "help": "bounds the size of a micro-batch",
    },
    "--mode": {
        "choices": list(_RUN_MODES),
        "default": "follow",
        "help": "keep running, stop once caught up, or end the input and close all windows",
    },
}
_VALIDATION_ARGS = ("--strict", "--rejects")
_SECTION_ARGS = (
    "--window-seconds",
    "--start-segment",
    "--end-segment",
    "--speed-limit",
    "--direction",
)
_STREAM_ARGS = ("--checkpoint", "--mode", "--state-partitions", "--max-files-per-batch")
_TIMED_STREAM_ARGS = (*_STREAM_ARGS, "--lateness-seconds")
_PATH_ARGS = (
    "input",
    "sections",
    "limits",
    "output",
    "fastest_output",
    "log_output",
    "rejects",
    "checkpoint",
)

_COMMANDS: dict[Handler, Sequence[str]] = {}


def _command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand with these arguments plus --input and --output.

    The subcommand is named after the function and uses its docstring as help text.
    """

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = ("--input", "--output", *arguments)
        return handler

    return register


@_command(*_VALIDATION_ARGS)
def exit_lane_usage(spark: SparkSession, args: Namespace) -> None:
    """Raw files to CSV: exit-lane reports per expressway and hour."""
    raw_files.run_exit_lane_usage(
        spark, args.input, args.output, **_validation_options(args)
    )


@_command(*_SECTION_ARGS, *_VALIDATION_ARGS)
def section_speeders(spark: SparkSession, args: Namespace) -> None:
    """Raw files to CSV: a section's speeders per window and expressway."""
    section = _section_from_args(args)
    raw_files.run_section_speeders(
        spark, args.input, args.output, section, **_validation_options(args)
    )


@_command("--segment", *_VALIDATION_ARGS)
def segment_speeds(spark: SparkSession, args: Namespace) -> None:
    """Raw files to CSV: each vehicle's hourly mean speed on a segment."""
    raw_files.run_segment_speeds(
        spark, args.input, args.output, args.segment, **_validation_options(args)
    )


@_command("--segment", *_VALIDATION_ARGS)
def fastest_vehicle(spark: SparkSession, args: Namespace) -> None:
    """Raw files to CSV: each hour's fastest vehicle on a segment."""
    raw_files.run_fastest_vehicle(
        spark, args.input, args.output, args.segment, **_validation_options(args)
    )


@_command("--fastest-output", "--segment", *_VALIDATION_ARGS)
def segment_report(spark: SparkSession, args: Namespace) -> None:
    """Raw files to two CSV folders: a segment's vehicle speeds and its fastest vehicles."""
    raw_files.run_segment_report(
        spark,
        args.input,
        args.output,
        args.fastest_output,
        args.segment,
        **_validation_options(args),
    )


@_command()
def check_files(spark: SparkSession, args: Namespace) -> None:
    """Report whether and where each raw file would fail strict validation."""
    write_table(strict_file_check(read_numbered_lines(spark, args.input)), args.output)


@_command("--strict", "--delivery-no", "--received-s")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw files into a typed table partitioned by hour, and quarantine bad lines."""
    delivery_metadata = {"delivery_no": args.delivery_no, "received_s": args.received_s}
    ingest_lines(
        read_numbered_lines(spark, args.input),
        args.output,
        strict=args.strict,
        **delivery_metadata,
    )


@_command()
def validate(spark: SparkSession, args: Namespace) -> None:
    """Split valid from invalid reports, and write validation error counts to _summary."""
    summary = cleaning.validate_reports(_load_reports(spark, args), args.output)
    write_table(summary, f"{args.output}/_summary")


@_command()
def dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate reports to one per vehicle and second."""
    cleaning.write_deduplicated(_load_reports(spark, args), args.output)


@_command()
def export(spark: SparkSession, args: Namespace) -> None:
    """Export reports as time-ordered, hourly raw files."""
    cleaning.export_reports(_load_reports(spark, args), args.output)


@_command()
def store(spark: SparkSession, args: Namespace) -> None:
    """Store reports as a table that corrections can be merged into."""
    report_store.store_reports(_load_reports(spark, args), args.output)


@_command("--rejects")
def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of corrections into the stored table at the output path."""
    corrections = spark.read.schema(tables.CORRECTION_SCHEMA).parquet(args.input)
    report_store.merge_corrections(corrections, args.output, args.rejects)


@_command()
def update_exit_usage(spark: SparkSession, args: Namespace) -> None:
    """Merge new deliveries into the hourly exit-lane table at the output path."""
    exit_usage_table.update_exit_usage(_load_reports(spark, args), args.output)


@_command("delivery_no")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Clean one delivery of raw files and load it into the store at the output path."""
    lines = read_numbered_lines(spark, args.input)
    refresh_store(lines.withColumn("delivery_no", lit(args.delivery_no)), args.output)


@_command()
def tolls(spark: SparkSession, args: Namespace) -> None:
    """Write the congestion charges and each vehicle's hourly statement."""
    bill_tolls(_load_reports(spark, args), args.output)


@_command("--sections")
def watch_sections(spark: SparkSession, args: Namespace) -> None:
    """Find speeders for every section in a table of sections."""
    sections = spark.read.schema(tables.SECTION_SCHEMA).parquet(args.sections)
    section_watch.watch_sections(_load_reports(spark, args), sections, args.output)


@_command("name")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset folder and write its result as Parquet."""
    write_table(all_queries()[args.name](spark, args.input), args.output)


@_command(*_TIMED_STREAM_ARGS, *_VALIDATION_ARGS)
def stream_exit_lane_usage(spark: SparkSession, args: Namespace) -> StreamJob:
    """Count exit-lane reports per expressway and hour as raw files arrive."""
    return raw_streams.exit_lane_usage_job(
        spark, *_stream_args(args), **_validation_options(args)
    )


@_command(*_TIMED_STREAM_ARGS, *_SECTION_ARGS, *_VALIDATION_ARGS)
def stream_raw_section_speeders(spark: SparkSession, args: Namespace) -> StreamJob:
    """List a section's speeders per window and expressway as raw files arrive."""
    section = _section_from_args(args)
    return raw_streams.section_speeders_job(
        spark, *_stream_args(args), section, **_validation_options(args)
    )


@_command("--fastest-output", *_TIMED_STREAM_ARGS, "--segment", *_VALIDATION_ARGS)
def stream_raw_segment_report(spark: SparkSession, args: Namespace) -> StreamJob:
    """Write a segment's hourly vehicle speeds and its fastest vehicles as raw files arrive."""
    paths = args.input, args.output, args.fastest_output
    return raw_streams.segment_report_job(
        spark, *paths, _stream_options(args), args.segment, **_validation_options(args)
    )


@_command(*_TIMED_STREAM_ARGS)
def stream_typed_exit_lane_usage(spark: SparkSession, args: Namespace) -> StreamJob:
    """Count exit-lane reports per expressway and hour as typed reports arrive."""
    return windowed.exit_lane_usage_job(spark, *_stream_args(args))


@_command(*_TIMED_STREAM_ARGS, *_SECTION_ARGS)
def stream_section_speeders(spark: SparkSession, args: Namespace) -> StreamJob:
    """List a section's speeders as each window closes."""
    return windowed.section_speeders_job(
        spark, *_stream_args(args), _section_from_args(args)
    )


@_command(*_TIMED_STREAM_ARGS, "--segment")
def stream_segment_speeds(spark: SparkSession, args: Namespace) -> StreamJob:
    """Write each vehicle's mean speed on a segment as each hour closes."""
    return windowed.segment_speeds_job(spark, *_stream_args(args), args.segment)


@_command("--fastest-output", *_TIMED_STREAM_ARGS, "--segment")
def stream_segment_report(spark: SparkSession, args: Namespace) -> StreamJob:
    """Write a segment's vehicle speeds and its fastest vehicle as each hour closes."""
    return windowed.segment_report_job(
        spark,
        args.input,
        args.output,
        args.fastest_output,
        _stream_options(args),
        args.segment,
    )


@_command(*_TIMED_STREAM_ARGS)
def stream_sliding_segment_speed(spark: SparkSession, args: Namespace) -> StreamJob:
    """Publish each segment's mean speed over the last five minutes, every minute."""
    return windowed.sliding_segment_speed_job(spark, *_stream_args(args))


@_command(*_TIMED_STREAM_ARGS, "--limits")
def stream_posted_limit_alerts(spark: SparkSession, args: Namespace) -> StreamJob:
    """Flag vehicles that keep driving above the posted limits."""
    limits = spark.read.schema(tables.ROAD_SEGMENT_SCHEMA).parquet(args.limits)
    return windowed.posted_limit_alerts_job(spark, *_stream_args(args), limits)


@_command("--log-output", *_STREAM_ARGS, "--segment")
def stream_fastest_vehicle(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a live leaderboard of each hour's fastest vehicle on a segment."""
    return leaderboard.fastest_vehicle_job(
        spark,
        args.input,
        args.output,
        args.log_output,
        _stream_options(args),
        args.segment,
    )


@_command(*_STREAM_ARGS)
def stream_ingest(spark: SparkSession, args: Namespace) -> StreamJob:
    """Load arriving raw files into a typed table, and quarantine bad lines."""
    return feed.ingest_job(spark, *_stream_args(args))


@_command(*_STREAM_ARGS)
def stream_dedup(spark: SparkSession, args: Namespace) -> StreamJob:
    """Deduplicate retransmitted reports in the live feed."""
    return feed.report_dedup_job(spark, *_stream_args(args))


@_command(*_STREAM_ARGS)
def stream_last_position(spark: SparkSession, args: Namespace) -> StreamJob:
    """Maintain a table of each vehicle's latest position."""
    return vehicles.last_position_job(spark, *_stream_args(args))


@_command(*_TIMED_STREAM_ARGS)
def stream_vehicle_trips(spark: SparkSession, args: Namespace) -> StreamJob:
    """Summarize each trip once its vehicle stops reporting."""
    return vehicles.vehicle_trips_job(spark, *_stream_args(args))


@_command(*_TIMED_STREAM_ARGS)
def stream_stopped_vehicles(spark: SparkSession, args: Namespace) -> StreamJob:
    """Raise an alert whenever a vehicle is stopped in a travel lane."""
    return vehicles.stopped_vehicles_job(spark, *_stream_args(args))


@_command(*_TIMED_STREAM_ARGS)
def stream_entry_exit_match(spark: SparkSession, args: Namespace) -> StreamJob:
    """Pair each entry with the vehicle's next exit within an hour."""
    return vehicles.entry_exit_job(spark, *_stream_args(args))


def _validation_options(args: Namespace) -> dict:
    return {"strict": args.strict, "rejects_path": args.rejects}


def _section_from_args(args: Namespace) -> Section:
    return Section(
        args.window_seconds,
        args.start_segment,
        args.end_segment,
        args.speed_limit,
        args.direction,
    )


def _load_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read typed reports, keeping only accepted rows if ingest or validation wrote the input."""
    if any(name.startswith("outcome=") for name in list_subfolders(spark, args.input)):
        return read_outcome(spark, args.input, ACCEPTED, tables.FEED_SCHEMA)
    return spark.read.parquet(args.input)


def _stream_options(args: Namespace) -> StreamOptions:
    lateness = getattr(args, "lateness_seconds", None)
    return StreamOptions(
        args.checkpoint, lateness, args.state_partitions, args.max_files_per_batch
    )


def _stream_args(args: Namespace) -> tuple[str, str, StreamOptions]:
    return args.input, args.output, _stream_options(args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="milepost", description="Road-traffic analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Arguments are parsed before Spark starts, and exceptions propagate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = build_session(f"milepost {args.command}")
    require_disjoint_paths(spark, *(getattr(args, name, None) for name in _PATH_ARGS))
    stream_job = args.handler(spark, args)
    if stream_job is not None:
        _RUN_MODES[args.mode](stream_job)
