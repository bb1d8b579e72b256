"""Calculate congestion tolls for vehicles entering segments where traffic has been slow."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_add,
    try_subtract,
)

from milepost.analytics.congestion import SLOW_SPEED
from milepost.functions.predicates import in_range, all_not_null
from milepost.functions.time import floor_to
from milepost.operators.joins import broadcast_if_small
from milepost.operators.windows import group_by_window, tumble
from milepost.road import (
    ENTRY_LANE,
    EXIT_LANE,
    HOUR,
    MAX_SILENCE,
    MINUTE,
    REPORT_KEY,
    ROAD_SEGMENT,
)
from milepost.sources.folders import materialize

# Lookback window used to calculate a toll, in whole minutes before the entry.
TOLL_MINUTES = 5


def priced_entries(reports: DataFrame, speed_threshold: int = SLOW_SPEED) -> DataFrame:
    """Return one row per vehicle entry into a segment, with its ``toll_cents``.

    An entry is a report outside the exit lane that is the vehicle's first on that segment or
    follows a gap longer than ``MAX_SILENCE``. If the segment's mean speed over the previous five
    minutes was below ``speed_threshold``, the toll is one cent per distinct vehicle seen there in
    that period. Otherwise it is 0.
    """
    visits = materialize(_visits(reports), "toll-visits")
    tolls = materialize(_tolls(visits, speed_threshold), "tolls")
    return (
        visits.filter("is_entry")
        .join(broadcast_if_small(tolls), [*ROAD_SEGMENT, "minute"], "left")
        .select(*REPORT_KEY, *ROAD_SEGMENT, "toll_cents")
        .fillna(0, "toll_cents")
    )


def hourly_statements(entries: DataFrame) -> DataFrame:
    """Aggregate entries and tolls per vehicle and hour, with a running balance."""
    hourly_totals = group_by_window(tumble(entries, HOUR), "vid").agg(
        count("*").alias("n_entries"),
        count_if(col("toll_cents") > 0).alias("n_charged"),
        F.sum("toll_cents").alias("toll_cents"),
    )
    balance = F.sum("toll_cents").over(
        Window.partitionBy("vid").orderBy("window_start")
    )
    return hourly_totals.select(
        "vid", *hourly_totals.drop("vid").columns, balance.alias("balance_cents")
    )


def _visits(reports: DataFrame) -> DataFrame:
    """Aggregate per vehicle, segment and minute, with the time until the next visit there."""
    is_tolled = col("lane").between(ENTRY_LANE, EXIT_LANE - 1) & in_range("speed")
    minute_totals = (
        reports.filter(is_tolled & all_not_null(*REPORT_KEY, *ROAD_SEGMENT))
        .groupBy("vid", *ROAD_SEGMENT, floor_to("time_s", MINUTE).alias("minute"))
        .agg(
            F.min("time_s").alias("time_s"),
            F.max("time_s").alias("last_time"),
            count("*").alias("n_reports"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    visit_window = Window.partitionBy("vid", *ROAD_SEGMENT).orderBy("minute")
    gap_s = try_subtract("time_s", lag("last_time").over(visit_window))
    return minute_totals.withColumns(
        {
            "is_entry": ~(gap_s <= MAX_SILENCE).eqNullSafe(True),
            "until_next": try_subtract(lead("minute").over(visit_window), "minute"),
        }
    ).drop("last_time")


def _tolls(visits: DataFrame, speed_threshold: int) -> DataFrame:
    """Compute the toll for each segment and minute in which one applies.

    A vehicle contributes to a later minute only through its last visit before that minute. This
    makes distinct vehicle counts additive, so only the segment-minute totals need to be exploded
    across the following five minutes.
    """
    offsets = range(MINUTE, (TOLL_MINUTES + 1) * MINUTE, MINUTE)
    counts_by_offset = (
        struct(
            lit(offset).alias("delay"),
            (count("*") - count_if(col("until_next") < offset)).alias("n_vehicles"),
        )
        for offset in offsets
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_reports", "speed_sum")]
    return (
        visits.groupBy(*ROAD_SEGMENT, "minute")
        .agg(*sum_exprs, array(*counts_by_offset).alias("shares"))
        .select("*", inline("shares"))
        .groupBy(*ROAD_SEGMENT, try_add("minute", "delay").alias("minute"))
        .agg(*sum_exprs, F.sum("n_vehicles").alias("toll_cents"))
        .filter(col("speed_sum") < speed_threshold * col("n_reports"))
        .select(*ROAD_SEGMENT, "minute", "toll_cents")
    )
