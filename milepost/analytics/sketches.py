"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every id."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    try_subtract,
)

from milepost.analytics.exits import exit_reports
from milepost.functions.predicates import all_not_null
from milepost.operators.windows import group_by_window, tumble
from milepost.road import HOUR

# 2**14 registers take at most 16 KiB and have a standard error of 0.8 percent.
_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def exit_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Count exit-lane reports and build a HyperLogLog of vehicle ids per hour and expressway."""
    exits = exit_reports(reports).filter(all_not_null("vid"))
    return group_by_window(tumble(exits, HOUR), "xway").agg(
        count("*").alias("n_reports"),
        hll_sketch_agg("vid", _LOG_REGISTERS).alias("vehicles"),
    )


def exit_vehicle_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct vehicles at each grain of the hour/expressway cube."""
    grains = lit(["hour_xway", "hour", "xway", "all"])
    return (
        sketches.cube("window_start", "xway")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("n_reports").alias("n_reports"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
        )
        .select("grain", "window_start", "xway", "n_reports", "approx_vehicles")
    )


def delay_quantiles(
    reports: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate quantiles of report arrival delay, in seconds, per hour and expressway."""
    delay = try_subtract("received_s", "time_s")
    probabilities = [pct / 100 for pct in percentiles]
    return (
        group_by_window(
            tumble(reports.filter(all_not_null("time_s", "xway")), HOUR), "xway"
        )
        .agg(
            count("*").alias("n_reports"),
            percentile_approx(delay, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max(delay).alias("max_delay"),
        )
        .select(
            "window_start",
            "xway",
            "n_reports",
            *(
                get("quantiles", i).alias(f"p{pct}")
                for i, pct in enumerate(percentiles)
            ),
            "max_delay",
        )
    )


def heavy_hitter_vehicle_ids(reports: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the vehicle ids that account for more than ``share`` of an hour's reports.

    The result may include false positives, but none below half of ``share``. A frequent-items
    sketch tracking k ids has a count error below 3.5 / k of the hour's reports. The sketch is sized
    for an error of ``share / 4``, and its estimates are filtered at ``0.75 * share``.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    max_items_tracked = math.ceil(3.5 / (share / 4))
    n_candidates = math.ceil(2 / share)
    frequent_items = call_function(
        "approx_top_k", col("vid"), lit(n_candidates), lit(max_items_tracked)
    )
    return (
        group_by_window(tumble(reports.filter(all_not_null("time_s", "vid")), HOUR))
        .agg(count("*").alias("hour_reports"), frequent_items.alias("frequent"))
        .select(
            "window_start",
            inline("frequent").alias("vid", "approx_reports"),
            "hour_reports",
        )
        .filter(col("approx_reports") > col("hour_reports") * (0.75 * share))
    )
