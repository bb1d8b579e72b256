"""Stopped-vehicle detection, and accidents inferred from overlapping stops at one location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from milepost.functions.predicates import in_range, on_travel_lane, all_not_null
from milepost.operators.joins import broadcast_if_small
from milepost.operators.sequences import number_runs, sessionize
from milepost.road import (
    CARRIAGEWAY,
    EAST,
    FEET_PER_MILE,
    MAX_SILENCE,
    MINUTE,
    SEGMENTS,
)
from milepost.sources.folders import materialize

SPOT = ("xway", "dir", "lane", "pos")

# Number of zero-speed reports, at distinct times and one location, required to confirm a stop.
STOP_REPORTS = 4

# Target number of (report, crash) pairs per task, which also bounds the warnings a task produces.
PAIRS_PER_TASK = 4_000_000
# Salt buckets ("shares") are hash-partitioned, so several per task are needed to balance the load.
_SHARES_PER_TASK = 8

_ACCIDENT = (*CARRIAGEWAY, "accident_pos", "accident_time")

# A tile groups a carriageway's crashes by position bin ("stretch") and start-time bin ("period").
_TILE = (*CARRIAGEWAY, "accident_stretch", "accident_period")
_STRETCH_FEET = 10 * FEET_PER_MILE
_PERIOD_SECONDS = 20 * MINUTE


def stationary_reports(reports: DataFrame) -> DataFrame:
    """Return zero-speed reports with a non-null time, vehicle ID and location."""
    return reports.filter((col("speed") == 0) & all_not_null("time_s", "vid", *SPOT))


def vehicle_stops(reports: DataFrame) -> DataFrame:
    """Return each confirmed vehicle stop with its location and start, confirmation and end time."""

    def collect_earliest(times: Column) -> Column:
        return F.slice(sort_array(flatten(collect_list(times))), 1, STOP_REPORTS)

    times = stationary_reports(reports).select("vid", *SPOT, "time_s").distinct()
    return (
        sessionize(
            times,
            ["vid", *SPOT],
            MAX_SILENCE,
            {"times": (collect_earliest, array("time_s"))},
        )
        .withColumn("confirmed_time", get("times", STOP_REPORTS - 1))
        .filter(all_not_null("confirmed_time"))
        .select("vid", *SPOT, "start_time", "confirmed_time", "end_time")
    )


def _grouped_stops(reports: DataFrame) -> DataFrame:
    """Return stops with a ``run_no`` shared by overlapping stops at the same location.

    Overlaps are computed from the longest stop per start time, which avoids a pairwise self-join
    and sorting all stops of a hot location in one task.
    """
    stops = materialize(vehicle_stops(reports), "stops")
    longest_stops = stops.groupBy(*SPOT, "start_time").agg(
        F.max("end_time").alias("end_time")
    )
    runs = number_runs(longest_stops, SPOT, "start_time", "end_time", max_gap=0).drop(
        "end_time"
    )
    return stops.join(runs, [*SPOT, "start_time"])


def accidents(reports: DataFrame) -> DataFrame:
    """Group different vehicles' stops that overlap at one location, directly or transitively."""
    return (
        _grouped_stops(reports)
        .groupBy(*SPOT, "run_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            sort_array(collect_set("vid")).alias("vids"),
        )
        .withColumn("n_vehicles", F.size("vids").cast("bigint"))
        .filter(col("n_vehicles") > 1)
        .select(*SPOT, "start_time", "end_time", "n_vehicles", "vids")
    )


def accident_warnings(reports: DataFrame, max_miles: int = 4) -> DataFrame:
    """Return the time and segment of each vehicle's first warning for each of the `accidents`.

    A warning is active from when a second vehicle's stop is confirmed until the accident ends. It
    applies to vehicles moving in a travel lane at most ``max_miles`` upstream of the crash
    position. Vehicles involved in the crash are excluded.
    """
    run_key = [*SPOT, "run_no"]
    stopped = materialize(
        _grouped_stops(reports)
        .filter(in_range("dir") & in_range("pos"))
        .groupBy(*run_key, "vid")
        .agg(
            *(F.min(name).alias(name) for name in ("start_time", "confirmed_time")),
            F.max("end_time").alias("end_time"),
        ),
        "stopped-vehicles",
    )
    rank = row_number().over(Window.partitionBy(*run_key).orderBy("confirmed_time"))
    second_stop = stopped.select(
        *run_key, "confirmed_time", rank.alias("place")
    ).filter("place = 2")
    direction_sign = when(col("dir") == EAST, 1).otherwise(-1)
    crashes = materialize(
        stopped.groupBy(*run_key)
        .agg(
            F.min("start_time").alias("accident_time"),
            F.max("end_time").alias("end_time"),
        )
        .join(second_stop, run_key)
        .withColumn("accident_pos", col("pos"))
        .withColumn(
            "warn_from_pos", col("pos") - direction_sign * max_miles * FEET_PER_MILE
        ),
        "crashes",
    )
    crashed_vids = materialize(
        stopped.join(crashes, run_key).select(*_ACCIDENT, "vid"), "crashed"
    )
    moving_reports = reports.filter(
        on_travel_lane() & (col("speed") > 0) & all_not_null("vid") & in_range("pos")
    ).select(*CARRIAGEWAY, "vid", "time_s", "pos")

    feet_to_crash = (col("accident_pos") - col("pos")) * direction_sign
    # Encode time and segment as one integer, since min() over a struct would sort all pairs.
    time_seg_key = (col("time_s") - col("accident_time")) * SEGMENTS + _integer_divide(
        "pos", FEET_PER_MILE
    )
    return (
        _nearby_pairs(moving_reports, crashes.drop("pos"))
        .filter(col("time_s").between(col("confirmed_time"), col("end_time")))
        .filter(feet_to_crash.between(1, max_miles * FEET_PER_MILE))
        .groupBy(*_TILE, "share", "accident_pos", "accident_time", "vid")
        .agg(F.min(time_seg_key).alias("moment"))
        .join(broadcast_if_small(crashed_vids), [*_ACCIDENT, "vid"], "left_anti")
        .select(
            *_ACCIDENT,
            "vid",
            (col("accident_time") + _integer_divide("moment", SEGMENTS)).alias(
                "warning_time"
            ),
            (col("moment") % SEGMENTS).cast("int").alias("warning_seg"),
        )
    )


def _nearby_pairs(reports: DataFrame, crashes: DataFrame) -> DataFrame:
    """Join each tile's crashes to the reports within the tile's warning bounds.

    Denser traffic means more crashes and more reports near each, so the pair count grows
    superlinearly. Pairs are counted first, and each tile is salted by vehicle ID into enough
    buckets (``share``) to keep tasks small. The output is partitioned by tile and ``share``, so
    grouping on them needs no further shuffle.
    """
    tile_key = list(_TILE)
    salted_key = [*_TILE, "share"]
    crashes = crashes.withColumns(
        {
            "accident_stretch": _integer_divide("accident_pos", _STRETCH_FEET),
            "accident_period": _integer_divide("accident_time", _PERIOD_SECONDS),
        }
    )
    tiles = crashes.groupBy(tile_key).agg(
        count("*").alias("n_crashes"),
        F.min(least("accident_pos", "warn_from_pos")).alias("min_pos"),
        F.max(greatest("accident_pos", "warn_from_pos")).alias("max_pos"),
        F.min("confirmed_time").alias("min_time"),
        F.max("end_time").alias("max_time"),
    )
    nearby = _join_within_bounds(reports, tiles)
    counts = materialize(
        nearby.groupBy(tile_key).agg(F.sum("n_crashes").alias("n_pairs")), "pairs"
    )
    n_pairs = counts.agg(F.sum("n_pairs")).first()[0] or 0
    n_partitions = max(
        reports.sparkSession.sparkContext.defaultParallelism, n_pairs // PAIRS_PER_TASK
    )
    n_buckets = ceil(col("n_pairs") * _SHARES_PER_TASK / PAIRS_PER_TASK)
    bucket_counts = broadcast_if_small(
        counts.select(*tile_key, n_buckets.alias("n_shares"))
    )
    salted_reports = nearby.join(bucket_counts, tile_key).select(
        *tile_key,
        pmod(xxhash64("vid"), "n_shares").alias("share"),
        "vid",
        "time_s",
        "pos",
    )
    replicated_crashes = crashes.join(bucket_counts, tile_key).withColumn(
        "share", explode(sequence(lit(0), col("n_shares") - 1))
    )
    return salted_reports.repartition(n_partitions, *salted_key).join(
        replicated_crashes.repartition(n_partitions, *salted_key).hint("shuffle_hash"),
        salted_key,
    )


def _join_within_bounds(reports: DataFrame, tiles: DataFrame) -> DataFrame:
    """Range-join each report to the tiles whose position and time bounds contain it."""

    def explode_bins(min_col: str, max_col: str, size: int) -> Column:
        return explode(
            sequence(_integer_divide(min_col, size), _integer_divide(max_col, size))
        )

    bins = tiles.withColumn(
        "stretch", explode_bins("min_pos", "max_pos", _STRETCH_FEET)
    )
    bins = bins.withColumn(
        "period", explode_bins("min_time", "max_time", _PERIOD_SECONDS)
    )
    bin_cols = {
        "stretch": _integer_divide("pos", _STRETCH_FEET),
        "period": _integer_divide("time_s", _PERIOD_SECONDS),
    }
    return (
        reports.withColumns(bin_cols)
        .join(broadcast_if_small(materialize(bins, "zones")), [*CARRIAGEWAY, *bin_cols])
        .filter(col("pos").between(col("min_pos"), col("max_pos")))
        .filter(col("time_s").between(col("min_time"), col("max_time")))
    )


def _integer_divide(column: str, size: int) -> Column:
    """Return the integer quotient, which is exact over the full bigint range."""
    return expr(f"{column} div {size}")
