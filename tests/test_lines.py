"""Tests that compare the line-parsing patterns with a reference parser, using synthetic lines."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.functions.lines import EXIT_LANE_LAYOUT, SPEEDERS_LAYOUT
from milepost.jobs.ingest import classify_lines
from milepost.road import REPORT_FIELDS, REPORT_TYPES
from milepost.session import session_settings
from milepost.sources.text import (
    parse_lines,
    read_lines,
    read_numbered_lines,
    write_lines,
)
from tests.support import create_raw_lines_df, rows_of


def expected_parse_result(line):
    """Return the expected eight field values, rejection reason and bad field name for a line."""
    null_values = (None,) * len(REPORT_FIELDS)
    fields = line.split(",")
    if not line.strip(" "):
        return (*null_values, "blank", None)
    if len(fields) < len(REPORT_FIELDS):
        return (*null_values, "short", None)
    for (name, sql_type), raw_value in zip(REPORT_TYPES.items(), fields, strict=False):
        if not re.fullmatch(" *[+-]?[0-9]+ *", raw_value):
            return (*null_values, "not_integer", name)
        bound = 2**63 if sql_type == "bigint" else 2**31
        if not -bound <= int(raw_value) < bound:
            return (*null_values, "overflow", name)
    return (*map(int, fields[: len(REPORT_FIELDS)]), None, None)


def assert_lines_classified(spark, lines):
    classified = classify_lines(create_raw_lines_df(spark, lines))
    actual = rows_of(
        classified.select("line_id", *REPORT_FIELDS, "reason", "bad_field")
    )
    assert actual == [
        (line_id, *expected_parse_result(line)) for line_id, line in enumerate(lines)
    ]


def test_integer_boundary_values(spark):
    numbers = {
        abs(2**bits + digit_delta * 10**exponent + offset)
        for bits in (31, 63)
        for exponent in range(20)
        for digit_delta in (-1, 0, 1)
        for offset in (-1, 0)
    }
    lines = [
        ",".join(["1"] * position + [f"{prefix}{number}"] + ["1"] * (7 - position))
        for number in sorted(numbers)
        for prefix in ("", "-", " +00", "-0")
        for position in (0, 7)
    ]
    assert_lines_classified(spark, lines)


_NUMBERS = st.integers(-(2**64), 2**64).map(str) | st.integers(0, 99).map(str)
_UNICODE_LOOKALIKES = "\N{NO-BREAK SPACE}\N{ARABIC-INDIC DIGIT ONE}\N{LINE SEPARATOR}"
_MALFORMED_FIELDS = st.text(' +-.0019e"\t' + _UNICODE_LOOKALIKES, max_size=4)


@st.composite
def damaged_lines(draw):
    fields = ["7"] * draw(st.sampled_from([1, 7, 8, 8, 8, 8, 10]))
    for position in draw(st.lists(st.integers(0, len(fields) - 1), max_size=3)):
        fields[position] = draw(_NUMBERS | _MALFORMED_FIELDS)
    return ",".join(fields)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(damaged_lines(), min_size=60, max_size=80))
def test_classifies_malformed_lines(spark, texts):
    assert_lines_classified(spark, texts)


def test_layout_validates_only_required_fields(spark):
    lines = ["1,x,y,0,04", "1,1,50,0,4,0,11,0,9,9", "1,1,50,0", ",1,50,0,4", ""]
    parsed = parse_lines(create_raw_lines_df(spark, lines), EXIT_LANE_LAYOUT)
    assert rows_of(parsed.select("line_id", "readable", "lane")) == [
        (0, True, 4),
        (1, True, 4),
        (2, False, None),
        (3, False, None),
        (4, False, None),
    ]


def test_speeders_layout_allows_decimals_only_for_speed(spark):
    speeds = [" +65.50 ", "-0.25", "65.", ".5", "6.5e1", "2147483648.0"]
    lines = [f"1,1,{speed},0,x,0,50" for speed in speeds] + ["1,1,65,0,x,0,50.0"]
    parsed = parse_lines(create_raw_lines_df(spark, lines), SPEEDERS_LAYOUT).filter(
        "readable"
    )
    assert rows_of(parsed.select("line_id", "speed")) == [(0, 65.5), (1, -0.25)]


def test_raw_lines_round_trip_unchanged(spark, tmp_path):
    lines = ["\N{BYTE ORDER MARK}1,2"] * 9 + ["", "  ", 'a"b\\', "x" * 20_000]
    write_lines(create_raw_lines_df(spark, lines), str(tmp_path / "files"))
    reloaded = read_lines(spark, str(tmp_path / "files"))
    assert sorted(row.raw_line for row in reloaded.collect()) == sorted(lines)


@pytest.mark.parametrize("split_bytes", ["1000", "128m"])
def test_lines_are_numbered_per_file(spark, tmp_path, split_bytes):
    line_counts = {"long.csv": 3000, "short.csv": 2}
    for file_name, line_count in line_counts.items():
        (tmp_path / file_name).write_text(
            "".join(f"{n}\n" for n in range(1, line_count + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == sum(line_counts.values())
    assert all(line.line_id == int(line.raw_line) for line in lines)
