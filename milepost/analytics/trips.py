"""Reconstruct vehicle trips from entry ramp to exit lane."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
)

from milepost.functions.predicates import all_of, all_not_null
from milepost.operators.sequences import (
    merge_spans,
    aggregate_time_slots,
    with_lookahead,
)
from milepost.road import ENTRY_LANE, EXIT_LANE, HOUR, MAX_SILENCE

RAMP_EVENT_SCHEMA = "vid bigint, time_s bigint, lane int, xway int, seg int"

_LOCATION_COLUMNS = ("xway", "seg", "lane")
_LOCATION_BITS = 10
_LOCATION_BASE = 2**_LOCATION_BITS


def vehicle_trips(reports: DataFrame, max_gap: int = MAX_SILENCE) -> DataFrame:
    """Sessionize each vehicle's reports into trips, splitting at gaps longer than ``max_gap``.

    Reports in the same second are ordered by expressway, segment and lane. A trip is ``complete``
    when it starts on the entry ramp and ends on the exit lane.
    """
    # Taking the min of a struct would force every task to sort its raw reports, so pack the time
    # and location into one integer. Locations outside the packable range are grouped separately.
    is_packable = all_of(
        col(name).between(0, _LOCATION_BASE - 1) for name in _LOCATION_COLUMNS
    )
    overflow_cols = {
        f"odd_{name}": when(~is_packable, col(name)) for name in _LOCATION_COLUMNS
    }
    packed_key = pmod("time_s", lit(max_gap + 1))
    for name in _LOCATION_COLUMNS:
        packed_key = packed_key * _LOCATION_BASE + when(
            is_packable, col(name)
        ).otherwise(0)
    measures = {
        "first": (F.min, packed_key),
        "last": (F.max, packed_key),
        "n_reports": (F.sum, lit(1)),
        "speed_sum": (F.sum, col("speed")),
        "n_speeds": (F.sum, all_not_null("speed").cast("int")),
    }
    valid_reports = reports.filter(
        all_not_null("time_s", "vid", *_LOCATION_COLUMNS)
    ).withColumns(overflow_cols)
    time_slots = aggregate_time_slots(
        valid_reports, ["vid", *overflow_cols], max_gap, measures
    ).withColumns(
        {
            "first": _unpack_location("first", "start_time"),
            "last": _unpack_location("last", "end_time"),
        }
    )
    trips = merge_spans(
        time_slots, ["vid"], max_gap, {name: m[0] for name, m in measures.items()}
    )
    is_complete = (col("first.lane") == ENTRY_LANE) & (col("last.lane") == EXIT_LANE)
    return trips.select(
        "vid",
        col("run_no").cast("int").alias("trip_no"),
        "start_time",
        "end_time",
        col("first.xway").alias("start_xway"),
        col("first.seg").alias("start_seg"),
        col("last.xway").alias("end_xway"),
        col("last.seg").alias("end_seg"),
        "n_reports",
        try_divide("speed_sum", "n_speeds").alias("avg_speed"),
        is_complete.alias("complete"),
    )


def _unpack_location(packed_col: str, time_col: str) -> Column:
    fields = [col(time_col).alias("time_s")]
    for position, name in enumerate(_LOCATION_COLUMNS, start=1):
        value = (
            shiftright(packed_col, _LOCATION_BITS * (len(_LOCATION_COLUMNS) - position))
            % _LOCATION_BASE
        )
        fields.append(coalesce(f"odd_{name}", value.cast("int")).alias(name))
    return struct(*fields)


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Compute the count and duration of complete trips for each origin-destination pair."""
    duration_s = col("end_time") - col("start_time")
    return (
        trips.filter("complete")
        .groupBy(
            col("start_xway").alias("from_xway"),
            col("start_seg").alias("from_seg"),
            col("end_xway").alias("to_xway"),
            col("end_seg").alias("to_seg"),
        )
        .agg(
            count("*").alias("n_trips"),
            avg(duration_s).alias("avg_seconds"),
            F.min(duration_s).alias("min_seconds"),
        )
    )


def ramp_reports(reports: DataFrame) -> DataFrame:
    """Return the reports of vehicles entering or leaving the road."""
    on_ramp = col("lane").isin(ENTRY_LANE, EXIT_LANE)
    return reports.filter(on_ramp & all_not_null("time_s", "vid", "xway", "seg"))


def ramp_events(reports: DataFrame, *extra_keys: Column) -> DataFrame:
    """Deduplicate ramp reports to at most one entry and one exit per vehicle and second.

    The report with the lowest expressway, then the lowest segment, is kept.
    """
    return (
        reports.groupBy("vid", "time_s", "lane", *extra_keys)
        .agg(F.min(struct("xway", "seg")).alias("place"))
        .select("vid", "time_s", "lane", "place.*")
    )


def with_next_exit(events: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Return each entry event with the vehicle's next ``exit`` within ``max_wait``, or null.

    Exits are backward-filled with a window function. A join would produce every entry-exit
    combination for an id shared by multiple vehicles.
    """
    is_exit = col("lane") == EXIT_LANE
    # Sort entries before exits within a second, so an entry only matches strictly later exits.
    reverse_time_window = (
        Window.partitionBy("vid", "block")
        .orderBy(desc("time_s"), "lane")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_exit = last(when(is_exit, struct("time_s", "xway", "seg")), ignorenulls=True)
    within_max_wait = col("exit.time_s") - col("time_s") <= max_wait
    return (
        with_lookahead(events, "time_s", max_wait, when=is_exit)
        .withColumn("exit", next_exit.over(reverse_time_window))
        .filter(~is_exit)
        .select(*events.columns, when(within_max_wait, col("exit")).alias("exit"))
    )


def entry_exit_columns() -> list[Column]:
    """Return the column expressions that flatten the output of `with_next_exit`."""
    return [
        col("vid"),
        col("time_s").alias("entry_time"),
        col("xway").alias("entry_xway"),
        col("seg").alias("entry_seg"),
        col("exit.time_s").alias("exit_time"),
        col("exit.xway").alias("exit_xway"),
        col("exit.seg").alias("exit_seg"),
    ]
