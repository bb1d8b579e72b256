"""Per-segment speed-density regression and traffic anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    when,
)

from milepost.analytics.flow import GRID_SECONDS, traffic_cells
from milepost.functions.predicates import in_traffic, on_exit_lane, all_not_null
from milepost.operators.sequences import forward_fill
from milepost.operators.windows import group_by_window, tumble
from milepost.road import HOUR, REPORT_PERIOD, ROAD_SEGMENT

_EPSILON = 1e-6

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on each signal's spread, so that noise on a low-variance segment is not flagged.
# Speed is in miles per hour, the others in standard deviations of a Poisson count.
_MIN_SPREAD = {"speed": 5.0, "volume": 1.5, "exit": 1.5}


def speed_density_fit(
    reports: DataFrame, window_seconds: int = GRID_SECONDS, min_points: int = 5
) -> DataFrame:
    """Fit speed = free_speed + slope * density for each segment by least squares.

    Each window with traffic is one data point. Density is in vehicles per mile, computed as the
    window's report count divided by the number of reports one vehicle sends per window.
    """
    speed = col("avg_speed")
    density = col("n_reports") / (window_seconds / REPORT_PERIOD)

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    return (
        traffic_cells(reports, window_seconds)
        .groupBy(*ROAD_SEGMENT)
        .agg(
            count("*").alias("n_points"),
            snap_to_zero(regr_intercept(speed, density)).alias("free_speed"),
            snap_to_zero(regr_slope(speed, density)).alias("slope"),
            (F.min("n_reports") < F.max("n_reports")).alias("varies"),
        )
        .filter(col("varies") & (col("n_points") >= min_points))
        .drop("varies")
    )


def traffic_anomaly_scores(
    reports: DataFrame, window_seconds: int = GRID_SECONDS, threshold: float = 4.0
) -> DataFrame:
    """Score each segment and window by its deviation from the segment's baseline.

    Uses three signals: mean speed; volume, relative to the segment's typical share of road-wide
    traffic in that window, so that rush hour is not flagged; and exit-lane reports, relative to
    their typical share of the volume. Each is converted to a z-score using the segment's median and
    interquartile range, which are robust to outliers. ``anomaly_score`` is the Euclidean norm of
    the three z-scores, and ``cause`` names the one with the largest magnitude. A segment that stops
    reporting while the road still has traffic is scored for up to an hour.
    """
    segment_spec = Window.partitionBy(*ROAD_SEGMENT)

    def expected_count(count_col: str, total_col: str) -> Column:
        return col(total_col) * (
            F.sum(count_col).over(segment_spec) / F.sum(total_col).over(segment_spec)
        )

    cells = _aggregate_segment_windows(reports, window_seconds).withColumns(
        {
            "expected_reports": expected_count("n_reports", "road_reports"),
            "expected_exit_reports": expected_count("n_exit_reports", "n_reports"),
        }
    )
    signals = {
        "speed": col("avg_speed"),
        "volume": _poisson_residual("n_reports", "expected_reports"),
        "exit": _poisson_residual("n_exit_reports", "expected_exit_reports"),
    }
    quartiles = {
        f"{name}_quartiles": percentile_approx(signal, [0.25, 0.5, 0.75]).over(
            segment_spec
        )
        for name, signal in signals.items()
    }
    scores = {
        f"{name}_score": _robust_z_score(signal, f"{name}_quartiles", _MIN_SPREAD[name])
        for name, signal in signals.items()
    }
    magnitudes = (
        struct(F.abs(f"{name}_score"), lit(name).alias("signal")) for name in signals
    )
    is_anomaly = col("anomaly_score") > threshold
    return (
        cells.withColumns(quartiles)
        .withColumns(scores)
        .withColumn("anomaly_score", sqrt(sum(col(name) ** 2 for name in scores)))
        .select(
            *ROAD_SEGMENT,
            "window_start",
            "avg_speed",
            get("speed_quartiles", 1).alias("normal_speed"),
            "n_reports",
            "expected_reports",
            "n_exit_reports",
            "expected_exit_reports",
            *scores,
            "anomaly_score",
            is_anomaly.alias("is_anomaly"),
            when(is_anomaly, greatest(*magnitudes)["signal"]).alias("cause"),
        )
    )


def _aggregate_segment_windows(reports: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate traffic per segment and window, fill in empty windows, and add road-wide totals."""
    windowed = tumble(
        reports.filter(all_not_null("time_s", *ROAD_SEGMENT)), window_seconds
    )
    observed = group_by_window(windowed, *ROAD_SEGMENT).agg(
        count("*").alias("n_reports"),
        count_if(on_exit_lane()).alias("n_exit_reports"),
        avg(when(in_traffic(), col("speed"))).alias("avg_speed"),
    )
    is_observed = col("age_seconds") == 0
    fill_values = {"n_reports": 0, "n_exit_reports": 0, "avg_speed": None}
    return (
        forward_fill(observed, ROAD_SEGMENT, window_seconds, max_age=HOUR)
        .withColumns(
            {n: when(is_observed, col(n)).otherwise(v) for n, v in fill_values.items()}
        )
        .withColumn(
            "road_reports", F.sum("n_reports").over(Window.partitionBy("window_start"))
        )
        .filter(col("road_reports") > 0)
    )


def _poisson_residual(count_col: str, expected_col: str) -> Column:
    """Return a count's deviation from its expected value, in Poisson standard deviations."""
    return 2 * (sqrt(count_col) - sqrt(expected_col))


def _robust_z_score(signal: Column, quartiles_col: str, min_spread: float) -> Column:
    q1, median, q3 = (get(quartiles_col, index) for index in range(3))
    spread = greatest((q3 - q1) / _NORMAL_IQR, lit(min_spread))
    return coalesce((signal - median) / spread, lit(0.0))
