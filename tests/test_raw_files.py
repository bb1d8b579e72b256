"""Test the file-to-file batch jobs, including their exact output lines."""

import pytest
from py4j.protocol import Py4JJavaError

from milepost import Section
from milepost.jobs import raw_files
from milepost.sources.text import BadLineError
from tests.sample import EXIT_USAGE, FASTEST_VEHICLE_LINES, REPORTS, SPEEDERS, SPEEDS
from tests.support import read_csv_lines

# Synthetic malformed lines. The last one is not on the exit lane.
BAD_LINES = ["time_s,vid,speed,xway,lane,dir,seg,pos", "", "1,1,50", ",1,50,0,1,0,11,0"]


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "reports.csv").write_text(REPORTS)
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_exit_lane_usage(spark, source, output):
    raw_files.run_exit_lane_usage(
        spark, str(source / "reports.csv"), output, strict=True
    )
    assert read_csv_lines(output) == EXIT_USAGE


def test_section_speeders(spark, source, output):
    raw_files.run_section_speeders(
        spark, str(source), output, Section(1800, 10, 12, 60)
    )
    assert read_csv_lines(output) == SPEEDERS


def test_reversed_section_has_no_speeders(spark, source, output):
    raw_files.run_section_speeders(spark, str(source), output, Section(1800, 12, 10, 0))
    assert read_csv_lines(output) == []


def test_fractional_speeds_with_mean_equal_to_limit_are_not_flagged(
    spark, source, output
):
    speeds = ["55.1"] * 9 + ["54.1"]
    (source / "reports.csv").write_text(
        "".join(f"0,1,{speed},0,1,0,50\n" for speed in speeds)
    )
    raw_files.run_section_speeders(spark, str(source), output, Section(600, 50, 50, 55))
    assert read_csv_lines(output) == []


def test_second_run_overwrites_output(spark, source, output):
    raw_files.run_segment_speeds(spark, str(source), output, 11)
    assert read_csv_lines(output) == SPEEDS
    raw_files.run_fastest_vehicle(spark, str(source), output, 11)
    assert read_csv_lines(output) == FASTEST_VEHICLE_LINES


def test_segment_report_overwrites_both_outputs(spark, source, output):
    for segment in (10, 11):
        raw_files.run_segment_report(
            spark, str(source), f"{output}/a", f"{output}/b", segment
        )
    assert (read_csv_lines(f"{output}/a"), read_csv_lines(f"{output}/b")) == (
        SPEEDS,
        FASTEST_VEHICLE_LINES,
    )


def test_segment_report_reads_input_once(spark, source, output, monkeypatch):
    original_write_csv = raw_files.write_csv

    def write_then_modify_input(df, path):
        original_write_csv(df, path)
        (source / "reports.csv").write_text(REPORTS.replace(",11,", ",99,"))

    monkeypatch.setattr(raw_files, "write_csv", write_then_modify_input)
    raw_files.run_segment_report(spark, str(source), f"{output}/a", f"{output}/b", 11)
    assert read_csv_lines(f"{output}/b") == FASTEST_VEHICLE_LINES


def test_segment_report_fails_when_second_write_fails(spark, source, output, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Py4JJavaError):
        raw_files.run_segment_report(
            spark, str(source), output, str(tmp_path / "file" / "b"), 11
        )


def test_malformed_lines_are_quarantined_with_file_name(spark, source, output):
    (source / "bad.csv").write_text("\n".join(BAD_LINES))
    raw_files.run_exit_lane_usage(spark, str(source), output)
    rejected = spark.read.parquet(f"{output}/_rejected").collect()
    assert read_csv_lines(output) == EXIT_USAGE
    assert sorted(row.raw_line for row in rejected) == sorted(BAD_LINES)
    assert all(row.file_name.endswith("/bad.csv") for row in rejected)


@pytest.mark.parametrize("line", BAD_LINES)
def test_strict_mode_fails_and_preserves_existing_output(spark, source, tmp_path, line):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0.csv").write_text("earlier\n")
    (source / "bad.csv").write_text(f"{line}\n")
    with pytest.raises(BadLineError, match="bad.csv"):
        raw_files.run_exit_lane_usage(
            spark, str(source), str(tmp_path / "out"), strict=True
        )
    assert read_csv_lines(tmp_path / "out") == ["earlier"]


def test_rejects_output_path_containing_input(spark, source):
    with pytest.raises(ValueError, match="overlap"):
        raw_files.run_exit_lane_usage(spark, str(source), str(source.parent))
    assert (source / "reports.csv").exists()


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        ((0, 1, 2, 3), ValueError),
        (("60", 1, 2, 3), TypeError),
        ((60, 1, None, 3), TypeError),
    ],
)
def test_section_rejects_invalid_arguments(arguments, error):
    with pytest.raises(error):
        Section(*arguments)
