"""Short-term forecasts of segment speeds and exit demand.

Both are linear models that predict the change between consecutive windows from lagged features
only. They are trained on windows before ``split_time`` and evaluated on the remaining windows
against a naive baseline that repeats the previous value.
"""

from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sqrt,
    stddev_pop,
    struct,
    try_add,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.window import WindowSpec

from milepost.analytics.flow import GRID_SECONDS, traffic_cells
from milepost.functions.predicates import on_exit_lane, all_not_null
from milepost.models.result import ModelResult
from milepost.operators.windows import tumble
from milepost.road import CARRIAGEWAY, EAST, ROAD_SEGMENT, TOP_SPEED
from milepost.sources.folders import materialize

# Non-feature columns of an example.
_EXAMPLE = (*ROAD_SEGMENT, "window_start", "previous", "actual")

# Ridge penalty strength as an equivalent sample size, so regularization weakens with more data.
_PRIOR_EXAMPLES = 300
_MIN_EXAMPLES_PER_FEATURE = 5


def segment_speed_forecast(
    reports: DataFrame, split_time: int, window_seconds: int = GRID_SECONDS
) -> ModelResult:
    """Predict a segment's mean speed for each window whose previous window had traffic.

    The model learns how far speed reverts from its last value toward the segment's recent and
    long-run means and toward the speeds of surrounding segments. The adjustment is larger when the
    last value is based on few reports.
    """
    _require_aligned(split_time, window_seconds)
    time_spec = _time_window_spec()
    road_spec = _road_window_spec()
    feature_specs = {
        "just_behind": road_spec.rangeBetween(-2, -1),
        "behind": road_spec.rangeBetween(-6, -3),
        "just_ahead": road_spec.rangeBetween(1, 2),
        "carriageway": road_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
        "recent": time_spec.rowsBetween(-2, 0),
        "long_run": time_spec.rowsBetween(Window.unboundedPreceding, 0),
    }
    cells = traffic_cells(reports, window_seconds)
    for name, spec in feature_specs.items():
        mean = F.sum("speed_sum").over(spec) / F.sum("n_reports").over(spec)
        cells = cells.withColumn(name, mean - col("avg_speed"))
    next_window = try_add("window_start", lit(window_seconds))
    has_next_window = lead("window_start").over(time_spec) == next_window
    examples = cells.select(
        *ROAD_SEGMENT,
        next_window.alias("window_start"),
        col("avg_speed").alias("previous"),
        when(has_next_window, lead("avg_speed").over(time_spec)).alias("actual"),
        *feature_specs,
        *(
            (col(name) / sqrt("n_reports")).alias(f"{name}_in_doubt")
            for name in feature_specs
        ),
    )
    return _forecast(
        examples.filter(all_not_null("actual")), split_time, "speed", highest=TOP_SPEED
    )


def exit_demand_forecast(
    reports: DataFrame,
    split_time: int,
    window_seconds: int = 600,
    scored_windows: int = 12,
) -> ModelResult:
    """Predict the exit-lane report count for each exit used before ``split_time``.

    The model combines the previous count with the counts expected from the exit's historical share
    of network-wide and upstream traffic, applied to the previous window's volumes. It is trained on
    the full history before the split.
    """
    _require_aligned(split_time, window_seconds)
    end_time = split_time + scored_windows * window_seconds
    loads = _compute_segment_loads(reports, range(split_time, end_time, window_seconds))
    volume_specs = {
        "network": Window.partitionBy("window_start"),
        "approaching": _road_window_spec().rangeBetween(-14, -5),
        "arriving": _road_window_spec().rangeBetween(-4, -1),
    }
    for name, spec in volume_specs.items():
        loads = loads.withColumn(name, F.sum("volume").over(spec))

    time_spec = _time_window_spec()
    history_spec = time_spec.rowsBetween(Window.unboundedPreceding, -1)
    is_training = col("window_start") < split_time
    is_exit = bool_or(is_training & (col("exits") > 0)).over(
        Window.partitionBy(*ROAD_SEGMENT)
    )

    def estimate_exits(name: str) -> Column:
        exit_rate = try_divide(
            F.sum("exits").over(history_spec), F.sum(name).over(history_spec)
        )
        return (exit_rate * lag(name).over(time_spec)).alias(f"share_of_{name}")

    examples = loads.select(
        *ROAD_SEGMENT,
        "window_start",
        is_exit.alias("is_exit"),
        lag("exits", default=0).over(time_spec).alias("previous"),
        col("exits").alias("actual"),
        *(
            lag(n).over(time_spec).alias(f"last_{n}")
            for n in ("exits", "volume", *volume_specs)
        ),
        *map(estimate_exits, volume_specs),
    )
    # A window that follows one with no network traffic has no signal, so exclude it from training.
    had_traffic = col("last_network") > 0
    examples = examples.filter(col("is_exit") & (had_traffic | ~is_training)).drop(
        "is_exit"
    )
    return _forecast(examples, split_time, "reports")


def _require_aligned(split_time: int, window_seconds: int) -> None:
    if split_time % window_seconds:
        raise ValueError("split_time must be the start of a window")


def _time_window_spec() -> WindowSpec:
    """Return a window spec partitioned by segment and ordered by time."""
    return Window.partitionBy(*ROAD_SEGMENT).orderBy("window_start")


def _road_window_spec() -> WindowSpec:
    """Return a window spec per time window and carriageway, with segments in travel order."""
    seg = col("seg").cast("bigint")
    return Window.partitionBy("window_start", *CARRIAGEWAY).orderBy(
        when(col("dir") == EAST, seg).otherwise(-seg)
    )


def _compute_segment_loads(reports: DataFrame, test_windows: range) -> DataFrame:
    """Compute ``volume`` and ``exits`` per segment and window, filling missing counts with zero.

    Covers the test windows, all earlier windows with traffic, and the window after each of the
    latter. A gap in traffic therefore produces one row per segment, regardless of its length.
    """
    load = struct(count("*").alias("volume"), count_if(on_exit_lane()).alias("exits"))
    observed = materialize(
        tumble(reports.filter(all_not_null("time_s", *ROAD_SEGMENT)), test_windows.step)
        .filter(col("time_s") < test_windows.stop)
        .groupBy(*ROAD_SEGMENT, "window_start")
        .agg(load.alias("load")),
        "segment-loads",
    )
    timelines = observed.groupBy(*ROAD_SEGMENT).agg(
        map_from_entries(collect_list(struct("window_start", "load"))).alias("loads")
    )
    start = col("window_start")
    train_windows = (
        observed.select(
            explode(array(start, start + test_windows.step)).alias("window_start")
        )
        .filter(start < test_windows.start)
        .agg(collect_set(start))
    )
    all_windows = concat(train_windows.scalar(), lit(list(test_windows)))
    window_load = try_element_at("loads", "window_start")
    return timelines.withColumn("window_start", explode(all_windows)).select(
        *ROAD_SEGMENT,
        "window_start",
        *(
            coalesce(window_load[name], lit(0)).alias(name)
            for name in ("volume", "exits")
        ),
    )


def _forecast(
    examples: DataFrame, split_time: int, quantity: str, highest: float = float("inf")
) -> ModelResult:
    """Fit a ridge regression on the examples before ``split_time`` and score the rest.

    Falls back to predicting no change when there are too few training examples.
    """
    feature_cols = [name for name in examples.columns if name not in _EXAMPLE]
    imputed = materialize(examples.fillna(0, feature_cols), "examples")
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        imputed
    )
    test_df = assembled.filter(col("window_start") >= split_time)
    train_df = assembled.filter(col("window_start") < split_time).withColumn(
        "label", col("actual") - col("previous")
    )
    n_examples, label_std = train_df.agg(count("*"), stddev_pop("label")).first()
    if n_examples >= _MIN_EXAMPLES_PER_FEATURE * len(feature_cols) and label_std:
        ridge = LinearRegression(
            solver="normal", regParam=label_std * _PRIOR_EXAMPLES / n_examples
        )
        test_df = ridge.fit(train_df).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(0.0))
    estimate = col("previous") + col("prediction")
    scored = test_df.select(
        *ROAD_SEGMENT,
        "window_start",
        col("previous").alias(f"previous_{quantity}"),
        col("actual").alias(f"actual_{quantity}"),
        greatest(lit(0), least(estimate, lit(highest))).alias(f"predicted_{quantity}"),
    )
    return ModelResult(scored, partial(_compute_error_metrics, quantity=quantity))


def _compute_error_metrics(scored: DataFrame, quantity: str) -> DataFrame:
    def rmse(prefix: str) -> Column:
        return sqrt(avg((col(f"{prefix}_{quantity}") - col(f"actual_{quantity}")) ** 2))

    return scored.agg(
        count("*").alias("n_rows"),
        rmse("predicted").alias("model_rmse"),
        rmse("previous").alias("baseline_rmse"),
    )
