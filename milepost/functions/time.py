"""Time expressions in integer seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    hour,
    lit,
    minute,
    pmod,
    second,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

from milepost.road import DAY, HOUR, MINUTE

_MIN_BIGINT = -(2**63)


def floor_to(time_col: str, size: int | Column) -> Column:
    """Round a time down to the start of its ``size``-second window. Supports negative times.

    A window start that would underflow is clamped to the minimum bigint, so a sentinel timestamp
    cannot fail a job.
    """
    if isinstance(size, int) and size < 1:
        raise ValueError(f"a window must last at least one second, not {size}")
    offset = pmod(col(time_col), lit(size))
    return greatest(col(time_col), offset + _MIN_BIGINT) - offset


def epoch_seconds(time: Column, data_type: DataType) -> Column:
    """Convert a time to Unix epoch seconds, rounded down. ``timestamp_ntz`` is treated as UTC."""
    if isinstance(data_type, TimestampType):
        return unix_seconds(time)
    if isinstance(data_type, TimestampNTZType):
        # Casting to TimestampType would apply the session time zone.
        days = unix_date(time.cast("date")).cast("bigint")
        return days * DAY + hour(time) * HOUR + minute(time) * MINUTE + second(time)
    if isinstance(data_type, IntegralType):
        return time.cast("bigint")
    raise TypeError(f"cannot read {data_type.simpleString()} as a time")
