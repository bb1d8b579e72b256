"""Windowed aggregations over any timestamped table, with caller-supplied column names.

``time`` may be a timestamp, with or without a time zone, or a number of seconds. ``row_id`` breaks
ties between rows in the same second.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, struct, when

from milepost.functions.predicates import all_not_null
from milepost.functions.values import nulls_last
from milepost.operators.windows import (
    collect_per_window,
    group_by_window,
    top_per_window,
    tumble,
    with_event_time,
)


def window_totals(
    df: DataFrame,
    window_seconds: int,
    *,
    time: str,
    row_id: str,
    key: str,
    first: str,
    mean: str,
) -> DataFrame:
    """Return the row count, earliest time, first value and mean per window and key.

    ``first`` and ``mean`` name the columns to aggregate. The mean excludes non-finite values. Null
    keys form their own group.
    """
    finite_value = when(F.abs(col(mean)) < float("inf"), col(mean))
    return group_by_window(tumble(with_event_time(df, time), window_seconds), key).agg(
        count("*").alias("n_events"),
        F.min("time_s").alias("first_time"),
        _earliest_value(first, row_id).alias(f"first_{first}"),
        avg(finite_value).alias(f"avg_{mean}"),
    )


def members_per_window(
    df: DataFrame, window_seconds: int, *, time: str, row_id: str, member: str, key: str
) -> DataFrame:
    """Collect each window's members by the key of their earliest row, and count all their rows."""
    windowed = tumble(
        with_event_time(df.filter(all_not_null(member, key)), time), window_seconds
    )
    members = group_by_window(windowed, member).agg(
        F.min("time_s").alias("first_time"),
        _earliest_value(key, row_id).alias(key),
        count("*").alias("n_events"),
    )
    return collect_per_window(
        members, [key], member, F.sum("n_events").alias("n_events")
    )


def top_row_per_window(
    df: DataFrame, window_seconds: int, *, time: str, row_id: str, measure: str
) -> DataFrame:
    """Return the full row with the highest ``measure`` per window, ignoring null and NaN values."""
    valid_rows = df.filter(all_not_null(measure) & ~isnan(measure))
    windowed = tumble(with_event_time(valid_rows, time), window_seconds)
    return top_per_window(windowed, measure, ["time_s", row_id])


def _earliest_value(column: str, row_id: str) -> Column:
    return F.min(struct("time_s", row_id, *nulls_last([column])))[column]
