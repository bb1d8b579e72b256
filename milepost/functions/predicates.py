"""Row filters shared by the analyses. All are simple enough for Parquet predicate pushdown."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from milepost.road import ENTRY_LANE, EXIT_LANE, FIELD_RANGES, TOP_SPEED, Section


def all_of(conditions: Iterable[Column]) -> Column:
    """True where all conditions hold. Requires at least one condition."""
    return reduce(and_, conditions)


def all_not_null(*columns: str) -> Column:
    """True where none of the columns is null."""
    return all_of(map(isnotnull, columns))


def in_range(field: str) -> Column:
    """True where a report field is non-null and within its documented range."""
    low, high = FIELD_RANGES[field]
    condition = all_not_null(field)
    if low is not None:
        condition &= col(field) >= low
    if high is not None:
        condition &= col(field) <= high
    return condition


def on_exit_lane() -> Column:
    """True for reports sent from the exit lane."""
    return col("lane") == EXIT_LANE


def on_travel_lane() -> Column:
    """True for reports sent from the lanes between the entry ramp and the exit lane."""
    return col("lane").between(ENTRY_LANE + 1, EXIT_LANE - 1)


def in_traffic(min_speed: int = 0) -> Column:
    """True for travel-lane reports with a plausible speed, from ``min_speed`` to ``TOP_SPEED``."""
    return on_travel_lane() & col("speed").between(min_speed, TOP_SPEED)


def in_section(section: Section) -> Column:
    """True for reports that match the section's segment range and direction."""
    in_segment_range = col("seg").between(section.start_segment, section.end_segment)
    return (col("dir") == section.direction) & in_segment_range
