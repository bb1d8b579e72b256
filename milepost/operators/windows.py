"""Tumbling event-time windows over any table with a time column.

Windows are aligned to time zero and identified by ``window_start``. The aggregations take rows
already assigned to windows, by `tumble` in batch or by an event clock in streaming, and preserve
those windows, so they can be chained in either mode.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    min_by,
    row_number,
    sort_array,
    struct,
)

from milepost.functions.time import epoch_seconds, floor_to

Windowing = Callable[[DataFrame, int], DataFrame]

# Streaming DataFrames also keep Spark's native window column, so the watermark can close windows.
STREAM_WINDOW = "window"


def with_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Drop rows with a null ``time_col`` and add its value in whole epoch seconds as ``time_s``."""
    seconds = epoch_seconds(col(time_col), df.schema[time_col].dataType)
    return df.filter(col(time_col).isNotNull()).withColumn("time_s", seconds)


def tumble(df: DataFrame, seconds: int | Column) -> DataFrame:
    """Add ``window_start``, the start of the tumbling window containing each row's ``time_s``."""
    return df.withColumn("window_start", floor_to("time_s", seconds))


def group_by_window(windowed: DataFrame, *keys: str | Column) -> GroupedData:
    """Group by window and keys."""
    window_cols = (
        ["window_start", STREAM_WINDOW] if windowed.isStreaming else ["window_start"]
    )
    return windowed.groupBy(*window_cols, *keys)


def collect_per_window(
    windowed: DataFrame, keys: Sequence[str], member_col: str, *extra_aggs: Column
) -> DataFrame:
    """Re-aggregate per-member results by ``keys`` within the same window.

    Returns the ascending list ``members``, its size ``n_members``, the minimum ``first_time`` and
    any extra aggregates. Expects one row per window and member, so no intermediate list is larger
    than its output.
    """
    return group_by_window(windowed, *keys).agg(
        F.min("first_time").alias("first_time"),
        count("*").alias("n_members"),
        sort_array(collect_list(member_col)).alias("members"),
        *extra_aggs,
    )


def top_per_window(
    windowed: DataFrame,
    measure: str,
    tiebreakers: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest measure per window, ties broken by lowest ``tiebreakers``.

    Rows with a null measure are ignored.
    """
    value_cols = [
        c for c in windowed.columns if c not in ("window_start", STREAM_WINDOW, *keys)
    ]
    top_row = min_by(struct(*value_cols), struct(-col(measure), *tiebreakers))
    return (
        group_by_window(windowed.filter(isnotnull(measure)), *keys)
        .agg(top_row.alias("winner"))
        .select("window_start", *keys, "winner.*")
    )


def top_n_per_window(
    windowed: DataFrame,
    measure: str,
    tiebreakers: Sequence[str],
    n: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows per window of a batch DataFrame, with their rank in ``place``.

    Spark keeps only ``n`` rows per group and task before the shuffle.
    """
    window = Window.partitionBy("window_start", *keys).orderBy(
        desc(measure), *tiebreakers
    )
    return windowed.withColumn("place", row_number().over(window)).filter(
        col("place") <= n
    )
