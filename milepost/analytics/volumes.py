"""Traffic volume aggregations by lane, road hierarchy level and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lag,
    struct,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

from milepost.analytics.speeding import mean_exceeds
from milepost.functions.predicates import (
    in_range,
    in_section,
    on_exit_lane,
    all_not_null,
)
from milepost.functions.time import floor_to
from milepost.functions.values import truncated_mean
from milepost.operators.windows import group_by_window, tumble
from milepost.road import (
    CARRIAGEWAY,
    ENTRY_LANE,
    EXIT_LANE,
    HOUR,
    ROAD_SEGMENT,
    Section,
)


def lane_usage_shares(reports: DataFrame) -> DataFrame:
    """Count hourly reports per carriageway and lane, and compute the exit lane's share."""
    windowed = tumble(reports.filter(all_not_null("time_s", *CARRIAGEWAY)), HOUR)
    return group_by_window(windowed, *CARRIAGEWAY).agg(
        *(
            count_if(col("lane") == lane).alias(f"n_lane{lane}")
            for lane in range(ENTRY_LANE, EXIT_LANE + 1)
        ),
        count_if(~in_range("lane")).alias("n_other"),
        try_divide(count_if(on_exit_lane()), count_if(in_range("lane"))).alias(
            "exit_share"
        ),
    )


def traffic_volume_rollup(reports: DataFrame) -> DataFrame:
    """Roll up report count, exact distinct vehicles and mean speed from segment-hour to total.

    Each vehicle's visits within an hour are sorted and tagged with the shallowest rollup depth at
    which they are its first visit in the group. An extra row per vehicle, with a null hour, counts
    it in the grand total. This makes distinct counts additive, so the rollup runs on the small
    segment-hour table instead of five copies of every report. Each sort is bounded by the number of
    road segments, even for an id shared by multiple vehicles.
    """
    levels = ["window_start", *ROAD_SEGMENT]
    depths = range(len(levels) + 1)
    sum_cols = ["n_reports", "speed_sum", "n_speeds"]
    visits = (
        tumble(reports.filter(all_not_null("time_s", *ROAD_SEGMENT)), HOUR)
        .groupingSets([[*levels, "vid"], ["vid"]], *levels, "vid")
        .agg(
            count("*").alias("n_reports"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("n_speeds"),
        )
    )
    visit_window = Window.partitionBy("vid", "window_start").orderBy(*ROAD_SEGMENT)
    is_hourly_row = all_not_null("window_start")
    first_seen_depth = when(col("vid").isNull(), None).when(~is_hourly_row, 0)
    for depth, level in enumerate(levels, start=1):
        first_seen_depth = first_seen_depth.when(
            ~lag(level).over(visit_window).eqNullSafe(col(level)), depth
        )
    segment_hour_totals = (
        visits.withColumn("new_at", first_seen_depth)
        .groupBy(*levels)
        .agg(
            *(when(is_hourly_row, F.sum(name)).alias(name) for name in sum_cols),
            *(
                count_if(col("new_at") <= depth).alias(f"new_{depth}")
                for depth in depths
            ),
        )
    )
    rolled_up = segment_hour_totals.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        *(F.sum(name).alias(name) for name in sum_cols),
        array(*(F.sum(f"new_{depth}") for depth in depths)).alias("vehicles_by_depth"),
    )
    return rolled_up.filter(all_not_null("n_reports")).select(
        "depth",
        *levels,
        "n_reports",
        get("vehicles_by_depth", "depth").alias("n_vehicles"),
        try_divide("speed_sum", "n_speeds").alias("avg_speed"),
    )


def hourly_traffic_digest(
    reports: DataFrame, section: Section, segment: int
) -> DataFrame:
    """Summarize exit-lane usage, section speeders and the segment's fastest vehicle.

    Returns one row per expressway and hour. All three metrics come from a single scan: reports are
    pre-aggregated per expressway and window, and also by vehicle only within the section or segment.
    """
    if HOUR % section.window_seconds:
        raise ValueError("the section's windows must divide an hour")
    on_segment = col("seg") == segment
    is_monitored = all_not_null("speed") & (in_section(section) | on_segment)
    partial_aggs = group_by_window(
        tumble(reports.filter(all_not_null("time_s", "xway")), HOUR),
        floor_to("time_s", section.window_seconds).alias("section_window"),
        "xway",
        when(is_monitored, col("vid")).alias("watched_vid"),
    ).agg(
        count("*").alias("n_reports"),
        count_if(on_exit_lane()).alias("n_exit_reports"),
        _partial_aggregate(in_section(section)).alias("section"),
        _partial_aggregate(on_segment).alias("segment"),
    )
    vehicle_hour_keys = ["window_start", "watched_vid"]
    merged_aggs = partial_aggs.withColumn(
        "segment",
        _merge_partial_aggregates("segment", Window.partitionBy(*vehicle_hour_keys)),
    ).withColumn(
        "section",
        _merge_partial_aggregates(
            "section", Window.partitionBy(*vehicle_hour_keys, "section_window")
        ),
    )
    is_speeding = mean_exceeds(
        col("section.total"), col("section.n"), section.speed_limit
    )
    mean = truncated_mean("segment.total", "segment.n")
    rank_key = when(
        all_not_null("segment"), struct(-mean, "segment.first_time", "watched_vid")
    )
    return group_by_window(merged_aggs, "xway").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_exit_reports").alias("n_exit_reports"),
        count_distinct(when(is_speeding, col("watched_vid"))).alias("n_speeders"),
        F.min(rank_key)["watched_vid"].alias("fastest_vid"),
        F.max(mean).alias("fastest_speed"),
    )


def _partial_aggregate(condition: Column) -> Column:
    """Aggregate a vehicle's matching reports on one expressway: first time, speed sum and count."""
    is_included = condition & all_not_null("vid", "speed")
    return struct(
        F.min(when(is_included, col("time_s"))).alias("first_time"),
        F.sum(when(is_included, col("speed"))).alias("total"),
        count_if(is_included).alias("n"),
    )


def _merge_partial_aggregates(partial_col: str, window_spec: WindowSpec) -> Column:
    """Sum a partition's partial aggregates onto the row with its earliest report; null elsewhere."""
    sort_key = when(
        all_not_null(f"{partial_col}.first_time"),
        struct(f"{partial_col}.first_time", "xway"),
    )
    merged = struct(
        f"{partial_col}.first_time",
        F.sum(f"{partial_col}.total").over(window_spec).alias("total"),
        F.sum(f"{partial_col}.n").over(window_spec).alias("n"),
    )
    return when(sort_key == F.min(sort_key).over(window_spec), merged)
