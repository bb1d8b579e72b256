"""Detect pairs of vehicles that stay close together at high speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, try_add, when

from milepost.functions.predicates import in_range, in_traffic, all_not_null
from milepost.functions.time import floor_to
from milepost.operators.sequences import sessionize
from milepost.road import (
    CARRIAGEWAY,
    FEET_PER_MILE,
    MAX_SILENCE,
    REPORT_KEY,
    REPORT_PERIOD,
)


def racing_pairs(
    reports: DataFrame,
    min_speed: int = 95,
    max_seconds: int = REPORT_PERIOD // 2,
    max_feet: int = FEET_PER_MILE // 2,
    min_matches: int = 6,
) -> DataFrame:
    """Return one row per session in which two vehicles stay close together at racing speed.

    A session needs at least ``min_matches`` distinct report times at which the vehicle with the
    lower id is close to the other vehicle.

    The input is filtered to the few reports at racing speed, deduplicated, and self-joined on a
    time/position grid. Cells are twice the tolerance in each dimension, so all matches for a report
    fall within four cells.
    """
    fast_reports = (
        reports.filter(
            in_traffic(min_speed)
            & in_range("pos")
            & all_not_null(*REPORT_KEY, *CARRIAGEWAY)
        )
        .select(*CARRIAGEWAY, "vid", "time_s", "pos")
        .distinct()
    )
    tolerances = {"time_s": max_seconds, "pos": max_feet}
    left = fast_reports.withColumnRenamed("vid", "vid_a")
    right = fast_reports.withColumnRenamed("vid", "vid_b")
    is_match = col("vid_a") < col("vid_b")
    for name, tolerance in tolerances.items():
        cell_size = 2 * tolerance
        cell = floor_to(name, 2 * tolerance)
        neighbor_offset = when(
            pmod(name, lit(cell_size)) < tolerance, -cell_size
        ).otherwise(cell_size)
        candidate_cells = array(cell, try_add(cell, neighbor_offset))
        left = left.withColumn(f"{name}_cell", explode(candidate_cells))
        right = right.withColumn(f"{name}_cell", cell).withColumnRenamed(
            name, f"rival_{name}"
        )
        is_match &= F.abs(col(name) - col(f"rival_{name}")) <= tolerance

    pair_keys = ["vid_a", "vid_b", *CARRIAGEWAY]
    matches = left.join(right, [*CARRIAGEWAY, "time_s_cell", "pos_cell"]).filter(
        is_match
    )
    match_times = matches.select(*pair_keys, "time_s").distinct()
    return (
        sessionize(match_times, pair_keys, MAX_SILENCE, {"n_times": (F.sum, lit(1))})
        .filter(col("n_times") >= min_matches)
        .drop("run_no")
    )
