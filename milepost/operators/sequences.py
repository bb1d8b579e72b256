"""Order-dependent operators per key: runs, sessions, predecessors and running maxima.

None of these sorts a key's raw rows. They operate on rows pre-aggregated to one per key and time
step, so sort size scales with the time range rather than with traffic volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_add,
    try_subtract,
)

from milepost.functions.time import floor_to
from milepost.road import DAY

# A Combiner is an aggregate function that can merge its own partial results, such as sum or min.
# A Measure pairs one with its input column.
Combiner = Callable[[Column], Column]
Measure = tuple[Combiner, Column]


def number_runs(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add ``run_no``, numbering each key's runs of spans from 1 in time order (gaps and islands).

    A span begins a new run when it starts more than ``max_gap`` after all earlier spans have ended.
    Expects few input rows per key and start time.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn(
            "after_gap", col(start_col) > try_add(prev_max_end, lit(max_gap))
        )
        .withColumn(
            "run_no", count(F.when(col("after_gap"), 1)).over(running_window) + 1
        )
        .drop("after_gap")
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], max_gap: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each key's rows into sessions, split at gaps in ``time_s`` above ``max_gap``.

    Returns the keys, ``run_no``, ``start_time``, ``end_time`` and the measures. Rows are first
    aggregated into slots too short to contain a gap, which reduces hot keys on the map side.
    """
    combiners = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    return merge_spans(
        aggregate_time_slots(df, keys, max_gap, measures), keys, max_gap, combiners
    )


def aggregate_time_slots(
    df: DataFrame, keys: Sequence[str], max_gap: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate rows by key and time ``slot``, using slots too short to contain a session gap."""
    return df.groupBy(*keys, floor_to("time_s", max_gap + 1).alias("slot")).agg(
        F.min("time_s").alias("start_time"),
        F.max("time_s").alias("end_time"),
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in measures.items()),
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    combiners: Mapping[str, Combiner],
) -> DataFrame:
    """Merge each key's time spans into numbered runs, first within each day and then across days.

    This limits each sort to one day of a key's spans, or to one row per run and day.
    """
    combiners = {"start_time": F.min, "end_time": F.max, **combiners}
    spans = spans.withColumn("day", floor_to("start_time", DAY))
    for group_keys in ([*keys, "day"], keys):
        spans = (
            number_runs(spans, group_keys, "start_time", "end_time", max_gap)
            .groupBy(*group_keys, "run_no")
            .agg(*(agg_fn(col(name)).alias(name) for name, agg_fn in combiners.items()))
        )
    return spans


def with_lookahead(
    df: DataFrame, time_col: str, horizon: int, when: Column | None = None
) -> DataFrame:
    """Assign rows to overlapping time blocks that also include the next ``horizon`` seconds.

    A row appears in its own ``block`` with ``is_own`` true and, if it satisfies ``when``, is
    replicated into the previous block. Computations that look ahead at most ``horizon`` seconds
    can then be grouped by block, regardless of the total time range.
    """
    is_own_flags = array(lit(True), lit(False))
    if when is not None:
        is_own_flags = F.when(when, is_own_flags).otherwise(array(lit(True)))
    block_offset = F.when(col("is_own"), 0).otherwise(horizon)
    return df.withColumn("is_own", explode(is_own_flags)).withColumn(
        "block", try_subtract(floor_to(time_col, horizon), block_offset)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], step: int, max_age: int
) -> DataFrame:
    """Forward-fill each row into the empty windows after it, for at most ``max_age`` seconds.

    Expects one row per key and ``window_start``. ``age_seconds`` is 0 on the original rows.
    """
    start = col("window_start")
    next_start = lead(start).over(Window.partitionBy(*keys).orderBy(start))
    fill_limit = least(try_subtract(next_start, start) - 1, lit(max_age))
    return (
        df.withColumn("oldest", fill_limit)
        .withColumn("age_seconds", explode(sequence(lit(0), col("oldest"), lit(step))))
        .withColumn("window_start", try_add(start, "age_seconds"))
        .filter(start.isNotNull())
        .drop("oldest")
    )


def with_preceding_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str, block_size: int
) -> DataFrame:
    """Add the maximum ``value_col`` over all rows with a strictly smaller ``order_col``, or null.

    Each block of ``order_col`` values is processed independently. Only the block maxima, one row
    per block, are sorted globally. The input is scanned twice.
    """
    blocked_df = df.withColumn("block", floor_to(order_col, block_size))
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_maxima = (
        blocked_df.groupBy("block")
        .agg(F.max(value_col).alias("block_max"))
        .select("block", F.max("block_max").over(preceding_blocks).alias("carried"))
    )
    preceding_rows = (
        Window.partitionBy("block")
        .orderBy(col(order_col) - col("block"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked_df.join(prefix_maxima, "block")
        .withColumn(
            output_col, greatest(F.max(value_col).over(preceding_rows), col("carried"))
        )
        .drop("block", "carried")
    )
