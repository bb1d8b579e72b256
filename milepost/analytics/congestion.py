"""Congestion detection: per-segment episodes and clusters that span segments and minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_add

from milepost.analytics.flow import traffic_cells
from milepost.functions.time import floor_to
from milepost.operators.components import assign_node_ids, with_components
from milepost.operators.sequences import number_runs
from milepost.road import CARRIAGEWAY, DAY, MINUTE, ROAD_SEGMENT

SLOW_SPEED = 40

# (segment, minute) offsets to half of a cell's neighbours; symmetry covers the other half.
_FORWARD_NEIGHBOURS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def slow_cells(reports: DataFrame, slow_speed: int = SLOW_SPEED) -> DataFrame:
    """Return the (segment, minute) cells whose mean speed is below ``slow_speed``."""
    return traffic_cells(reports, MINUTE).filter(col("avg_speed") < slow_speed)


def congestion_episodes(
    reports: DataFrame, slow_speed: int = SLOW_SPEED, min_minutes: int = 3
) -> DataFrame:
    """Find runs of consecutive slow minutes per segment; a minute without reports ends a run."""
    cells = slow_cells(reports, slow_speed)
    return (
        number_runs(cells, ROAD_SEGMENT, "window_start", "window_start", MINUTE)
        .groupBy(*ROAD_SEGMENT, "run_no")
        .agg(
            F.min("window_start").alias("start_time"),
            try_add(F.max("window_start"), lit(MINUTE)).alias("end_time"),
            F.sum("n_reports").alias("n_reports"),
            (F.sum("speed_sum") / F.sum("n_reports")).alias("avg_speed"),
            count("*").alias("n_minutes"),
        )
        .filter(col("n_minutes") >= min_minutes)
        .drop("run_no", "n_minutes")
    )


def congestion_clusters(reports: DataFrame, slow_speed: int = SLOW_SPEED) -> DataFrame:
    """Find jams as connected components of slow cells per carriageway, including diagonals."""
    cell_key = [*ROAD_SEGMENT, "window_start"]
    cells = assign_node_ids(
        slow_cells(reports, slow_speed).select(*cell_key, "n_reports"),
        neighbourhood=[*CARRIAGEWAY, floor_to("window_start", DAY)],
        order=["window_start", "seg"],
    )
    neighbours = array(
        *(
            struct(
                try_add("seg", lit(seg_offset)).alias("seg"),
                try_add("window_start", lit(minute_offset * MINUTE)).alias(
                    "window_start"
                ),
            )
            for seg_offset, minute_offset in _FORWARD_NEIGHBOURS
        )
    )
    edges = cells.select(
        col("node").alias("src"), *CARRIAGEWAY, inline(neighbours)
    ).join(cells.select(*cell_key, col("node").alias("dst")), cell_key)
    return (
        with_components(cells, edges)
        .groupBy(*CARRIAGEWAY, "component")
        .agg(
            F.min("window_start").alias("start_time"),
            F.min(struct("window_start", "seg"))["seg"].alias("start_seg"),
            try_add(F.max("window_start"), lit(MINUTE)).alias("end_time"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            count("*").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("component")
    )
