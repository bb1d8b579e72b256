"""Traffic speed metrics per road segment over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    map_from_entries,
    reverse,
    sequence,
    struct,
    transform,
    try_add,
    try_element_at,
    when,
)

from milepost.functions.predicates import in_range, in_traffic, all_not_null
from milepost.functions.values import truncated_mean
from milepost.operators.sequences import forward_fill, with_lookahead
from milepost.operators.windows import group_by_window, tumble
from milepost.road import CARRIAGEWAY, EAST, HOUR, ROAD_SEGMENT, SEGMENTS

GRID_SECONDS = 300

# Speeds in mph assumed for stopped traffic and for segments with no reports, respectively.
CRAWL_SPEED = 5
FREE_FLOW_SPEED = 60


def flow_reports(reports: DataFrame, min_speed: int = 0) -> DataFrame:
    """Return travel-lane reports with a valid speed and a non-null time and segment."""
    return reports.filter(in_traffic(min_speed) & all_not_null("time_s", *ROAD_SEGMENT))


def traffic_cells(reports: DataFrame, window_seconds: int) -> DataFrame:
    """Compute ``n_reports``, ``speed_sum`` and ``avg_speed`` per segment and non-empty window."""
    return (
        group_by_window(tumble(flow_reports(reports), window_seconds), *ROAD_SEGMENT)
        .agg(count("*").alias("n_reports"), F.sum("speed").alias("speed_sum"))
        .withColumn("avg_speed", col("speed_sum") / col("n_reports"))
    )


def segment_speed_percentiles(
    reports: DataFrame, percentiles: tuple[int, ...] = (15, 50, 85)
) -> DataFrame:
    """Compute exact hourly speed percentiles per segment, without interpolation.

    Speeds are small integers, so each group reduces to a histogram of at most 101 rows regardless
    of the number of reports.
    """
    histogram = group_by_window(
        tumble(flow_reports(reports), HOUR), *ROAD_SEGMENT, "speed"
    ).agg(count("*").alias("n"))
    by_speed = Window.partitionBy("window_start", *ROAD_SEGMENT).orderBy("speed")
    full_frame = by_speed.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {"at_most": F.sum("n").over(by_speed), "total": F.sum("n").over(full_frame)}
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("at_most") * 100 >= col("total") * percent
        return F.min(when(reaches_rank, col("speed"))).alias(f"p{percent}")

    return group_by_window(cumulative, *ROAD_SEGMENT).agg(
        F.sum("n").alias("n_reports"), *map(compute_percentile, percentiles)
    )


def segment_speed_grid(
    reports: DataFrame, window_seconds: int = GRID_SECONDS, max_age: int = 900
) -> DataFrame:
    """Build a grid of mean speeds, weighting vehicles equally and forward-filling short gaps.

    A slow vehicle sends more reports from a segment than a fast one, so a mean over reports would
    be biased toward slow vehicles.
    """
    windowed = tumble(flow_reports(reports).filter(all_not_null("vid")), window_seconds)
    per_vehicle = group_by_window(windowed, *ROAD_SEGMENT, "vid").agg(
        avg("speed").alias("speed")
    )
    observed = group_by_window(per_vehicle, *ROAD_SEGMENT).agg(
        count("*").alias("n_vehicles"), avg("speed").alias("avg_speed")
    )
    return forward_fill(observed, ROAD_SEGMENT, window_seconds, max_age).select(
        *ROAD_SEGMENT,
        "window_start",
        when(col("age_seconds") == 0, col("n_vehicles"))
        .otherwise(0)
        .alias("n_vehicles"),
        "avg_speed",
        "age_seconds",
    )


def corridor_travel_time(
    reports: DataFrame, window_seconds: int = GRID_SECONDS
) -> DataFrame:
    """Estimate end-to-end carriageway travel time for each departure window with traffic.

    Each segment uses its speed at the time the vehicle reaches it. Trip duration is bounded by
    driving the whole road at ``CRAWL_SPEED``, so a block of departures only needs speeds from a
    bounded period, and all its trips are computed in one pass instead of one join per segment.
    """
    max_trip_seconds = SEGMENTS * HOUR // CRAWL_SPEED
    speed = greatest(truncated_mean("speed_sum", "n_reports"), lit(CRAWL_SPEED))
    cells = traffic_cells(
        reports.filter(in_range("dir") & in_range("seg")), window_seconds
    )
    snapshots = group_by_window(cells, *CARRIAGEWAY).agg(
        map_from_entries(collect_list(struct("seg", speed))).alias("paces")
    )
    blocks = (
        with_lookahead(snapshots, "window_start", max_trip_seconds)
        .groupBy(*CARRIAGEWAY, "block")
        .agg(
            map_from_entries(collect_list(struct("window_start", "paces"))).alias(
                "paces"
            ),
            collect_list(when(col("is_own"), col("window_start"))).alias("departures"),
        )
    )

    def make_state(departure: Column, seconds: Column, n_unobserved: Column) -> Column:
        return struct(
            departure.alias("depart_time"),
            seconds.cast("bigint").alias("travel_seconds"),
            n_unobserved.alias("n_unobserved"),
        )

    def add_segment(acc: Column, seg: Column) -> Column:
        departure = acc["depart_time"]
        seconds = acc["travel_seconds"]
        window_start = try_add(departure, seconds - seconds % window_seconds)
        observed_speed = try_element_at(try_element_at("paces", window_start), seg)
        return make_state(
            departure,
            seconds + ceil(HOUR / coalesce(observed_speed, lit(FREE_FLOW_SPEED))),
            acc["n_unobserved"] + observed_speed.isNull().cast("int"),
        )

    eastbound = sequence(lit(0), lit(SEGMENTS - 1))
    route = when(col("dir") == EAST, eastbound).otherwise(reverse(eastbound))
    trips = transform(
        "departures",
        lambda departure: aggregate(
            route, make_state(departure, lit(0), lit(0)), add_segment
        ),
    )
    return blocks.select(*CARRIAGEWAY, inline(trips))
