"""Parse report fields from raw comma-separated lines.

A field is a valid integer if it consists of ASCII digits with an optional sign and surrounding
spaces, and fits its type. Spark's CSV reader cannot enforce this: it honours quotes, skips blank
lines and turns empty fields into nulls. Instead, a single regex validates the whole line, so only
valid fields are ever cast.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_count,
    regexp_extract,
    size,
    split,
    struct,
    trim,
    when,
)

from milepost.road import REPORT_FIELDS, REPORT_TYPES

_MAX_VALUE_BY_TYPE = {"int": 2**31 - 1, "bigint": 2**63 - 1}

# Unlike sums of doubles, decimal sums do not depend on row order.
_FRACTIONAL_SPEED_TYPE = "decimal(28,18)"


def _bounded_integer_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = rf"\d{{0,{len(digits) - 1}}}+"
    same_length_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"(?=\d)0*+(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


def _exact_pattern(field: str, allow_fraction: bool = False) -> str:
    """Build a regex matching every valid representation of a field."""
    max_value = _MAX_VALUE_BY_TYPE[REPORT_TYPES[field]]
    integer_pattern = rf"(?:\+?{_bounded_integer_pattern(max_value)}|-{_bounded_integer_pattern(max_value + 1)})"
    return (
        rf" *+{integer_pattern}(?:\.\d++)? *+"
        if allow_fraction
        else f" *+{integer_pattern} *+"
    )


def _plain_pattern(field: str) -> str:
    """Build the fast-path regex for a field: digits only, and too few to overflow."""
    return rf"\d{{1,{len(str(_MAX_VALUE_BY_TYPE[REPORT_TYPES[field]])) - 1}}}+"


def _matches(line: Column, patterns: Mapping[str, str]) -> Column:
    leading_fields = REPORT_FIELDS[: max(map(REPORT_FIELDS.index, patterns)) + 1]
    line_pattern = ",".join(patterns.get(name, "[^,]*+") for name in leading_fields)
    return line.rlike(rf"\A{line_pattern}(?:,|\z)")


def split_fields(line: Column) -> Column:
    """Split a line into its raw report fields, with any remainder as the last element."""
    return split(line, ",", len(REPORT_FIELDS) + 1)


@dataclass(frozen=True)
class LineLayout:
    """The fields a job requires from a line. Other fields may be malformed, missing or extra."""

    fields: tuple[str, ...]
    fractional_speed: bool = False

    def is_plain(self, line: Column) -> Column:
        """True where all required fields are short digit strings, which is the common case."""
        return _matches(line, {name: _plain_pattern(name) for name in self.fields})

    def accepts(self, line: Column) -> Column:
        """True where all required fields parse. The full regex runs only if the fast path fails."""
        exact_patterns = {
            name: _exact_pattern(name, self._is_fractional(name))
            for name in self.fields
        }
        return self.is_plain(line) | _matches(line, exact_patterns)

    def values(self, fields_col: str) -> dict[str, Column]:
        """Extract and cast the required fields from an array column of split, valid lines."""
        return {
            name: get(fields_col, REPORT_FIELDS.index(name)).cast(
                _FRACTIONAL_SPEED_TYPE
                if self._is_fractional(name)
                else REPORT_TYPES[name]
            )
            for name in self.fields
        }

    def _is_fractional(self, field: str) -> bool:
        return self.fractional_speed and field == "speed"


FULL_REPORT_LAYOUT = LineLayout(REPORT_FIELDS)
EXIT_LANE_LAYOUT = LineLayout(("time_s", "xway", "lane"))
SPEEDERS_LAYOUT = LineLayout(
    ("time_s", "vid", "speed", "xway", "dir", "seg"), fractional_speed=True
)
SEGMENT_LAYOUT = LineLayout(("time_s", "vid", "speed", "xway", "seg"))

JOB_LAYOUTS = {
    "exit_lane": EXIT_LANE_LAYOUT,
    "speeders": SPEEDERS_LAYOUT,
    "segment": SEGMENT_LAYOUT,
}


def line_parse_error(bad_line: Column) -> Column:
    """Return the parse error for a malformed line as ``struct<reason, bad_field>``.

    The reason is ``blank``, ``short``, or the error for the first invalid field: ``not_integer``
    or ``overflow``.
    """
    valid_prefix = ""
    for name in reversed(REPORT_FIELDS):
        valid_prefix = f"(?:{_exact_pattern(name)},{valid_prefix})?"
    error_index = regexp_count(
        regexp_extract(bad_line, rf"\A{valid_prefix}", 0), lit(",")
    )
    raw_fields = split_fields(bad_line)
    has_all_fields = size(raw_fields) >= len(REPORT_FIELDS)
    reason = (
        when(trim(bad_line) == "", "blank")
        .when(~has_all_fields, "short")
        .when(get(raw_fields, error_index).rlike(r"\A *+[+-]?\d++ *+\z"), "overflow")
        .otherwise("not_integer")
    )
    bad_field = when(has_all_fields, get(lit(list(REPORT_FIELDS)), error_index))
    return struct(reason.alias("reason"), bad_field.alias("bad_field"))
