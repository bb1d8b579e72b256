"""Detect vehicles whose mean speed over a monitored section exceeds its speed limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from milepost.analytics.speeds import speed_reports, vehicle_totals
from milepost.functions.predicates import in_range, in_section, all_not_null
from milepost.functions.values import bracketed_list
from milepost.operators.joins import broadcast_if_small, join_summary
from milepost.operators.sequences import number_runs, sessionize
from milepost.operators.windows import Windowing, collect_per_window, tumble
from milepost.road import EAST, FEET_PER_MILE, HOUR, MAX_SILENCE, SEGMENTS, Section
from milepost.sources.folders import materialize

_SECTION_ARGUMENTS = (
    "window_seconds",
    "start_segment",
    "end_segment",
    "speed_limit",
    "dir",
)
_BITS_PER_WORD = 64


def mean_exceeds(total: Column, count: Column, limit: int | Column) -> Column:
    """Check whether a mean is strictly above the limit, avoiding division to stay exact."""
    return total > count * limit


def section_reports(reports: DataFrame, section: Section) -> DataFrame:
    """Return the speed reports from a monitored section."""
    return speed_reports(reports).filter(in_section(section))


def vehicles_over_limit(
    reports: DataFrame, section: Section, windowing: Windowing = tumble
) -> DataFrame:
    """Return one violation per window and speeding vehicle. A single report is enough."""
    windowed = windowing(section_reports(reports, section), section.window_seconds)
    return _filter_speeders(vehicle_totals(windowed), section.speed_limit)


def section_speeders(
    reports: DataFrame, section: Section, windowing: Windowing = tumble
) -> DataFrame:
    """Aggregate violations per window and expressway, with vehicle ids as a bracketed list."""
    violations = vehicles_over_limit(reports, section, windowing)
    return _collect_per_expressway(violations).select(
        "window_start",
        "first_time",
        "xway",
        "n_vehicles",
        bracketed_list("vids").alias("vids"),
    )


def skipped_sections(sections: DataFrame) -> DataFrame:
    """Return the sections that fail validation, with a ``reason`` column."""
    return sections.withColumn("reason", _section_skip_reason()).filter(
        all_not_null("reason")
    )


def multi_section_speeders(reports: DataFrame, sections: DataFrame) -> DataFrame:
    """Find speeders in one pass over many sections, each with its own window, range and limit.

    Each section is exploded to one row per segment so that reports can be matched with an
    equi-join. Out-of-range segments are clamped to one join key at each end of the road, which
    bounds the fan-out of any range.
    """

    def clamp_segment(col_name: str) -> Column:
        return greatest(lit(-1), least(col(col_name), lit(SEGMENTS)))

    section_segments = sections.filter(
        _section_skip_reason().isNull() & (col("start_segment") <= col("end_segment"))
    ).withColumn(
        "slot",
        explode(sequence(clamp_segment("start_segment"), clamp_segment("end_segment"))),
    )
    matched = (
        speed_reports(reports)
        .withColumn("slot", clamp_segment("seg"))
        .join(broadcast_if_small(section_segments), ["dir", "slot"])
        .filter(col("seg").between(col("start_segment"), col("end_segment")))
    )
    totals = vehicle_totals(
        tumble(matched, col("window_seconds")), ["section_id", "speed_limit"]
    )
    return _collect_per_expressway(
        _filter_speeders(totals, col("speed_limit")), ["section_id"]
    ).select("section_id", "window_start", "xway", "first_time", "n_vehicles", "vids")


def repeat_speeders(
    reports: DataFrame, section: Section, min_occasions: int = 2
) -> DataFrame:
    """Return vehicles that exceed the limit on at least ``min_occasions`` separate occasions.

    Consecutive speeding windows count as one occasion.
    """
    violations = vehicles_over_limit(reports, section)
    return (
        number_runs(
            violations, ["vid"], "window_start", "window_start", section.window_seconds
        )
        .groupBy("vid")
        .agg(
            F.max("run_no").alias("n_occasions"),
            F.count("*").alias("n_windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.max("avg_speed").alias("top_avg_speed"),
        )
        .filter(col("n_occasions") >= min_occasions)
    )


def speeder_evidence(reports: DataFrame, section: Section) -> DataFrame:
    """Return every report that contributed to a violation, with that violation's mean speed.

    Contributing reports at or below the speed limit are included.
    """
    columns = ["vid", "time_s", "speed", "xway", "lane", "seg", "pos"]
    windowed = tumble(
        section_reports(reports, section).select(columns), section.window_seconds
    )
    windowed = materialize(windowed, "section-reports")
    violations = _filter_speeders(vehicle_totals(windowed), section.speed_limit).select(
        "window_start", "vid", "n_reports", "avg_speed"
    )
    violations = materialize(violations, "findings")
    return join_summary(
        windowed, violations, ["window_start", "vid"], "n_reports"
    ).select("window_start", *columns, "avg_speed")


def section_crossing_speeds(reports: DataFrame, section: Section) -> DataFrame:
    """Compute the mean speed of each full section crossing from distance and elapsed time.

    Reported speeds are not used. A crossing is a session of one vehicle on one expressway with a
    report from every segment of the section.
    """
    n_segments = max(section.end_segment - section.start_segment + 1, 0)
    segment_index = col("seg") - section.start_segment
    segment_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), segment_index % _BITS_PER_WORD
    )
    bitmask_aggs = {
        f"seen_{offset}": (
            bit_or,
            when(
                segment_index.between(offset, offset + _BITS_PER_WORD - 1), segment_bit
            ).otherwise(0),
        )
        for offset in range(0, n_segments, _BITS_PER_WORD)
    }
    progress = col("pos") if section.direction == EAST else -col("pos")
    track_point = struct("time_s", progress.cast("bigint").alias("progress"))
    sessions = sessionize(
        reports.filter(
            in_section(section)
            & in_range("pos")
            & all_not_null("time_s", "vid", "xway")
        ),
        ["vid", "xway"],
        MAX_SILENCE,
        {"first": (F.min, track_point), "last": (F.max, track_point), **bitmask_aggs},
    )
    n_segments_seen = sum((bit_count(mask_col) for mask_col in bitmask_aggs), lit(0))
    duration_s = col("end_time") - col("start_time")
    distance_ft = col("last.progress") - col("first.progress")
    return sessions.filter((n_segments_seen == n_segments) & (duration_s > 0)).select(
        "vid",
        "xway",
        "start_time",
        "end_time",
        distance_ft.alias("feet"),
        (distance_ft / FEET_PER_MILE / (duration_s / HOUR)).alias("avg_speed"),
    )


def _filter_speeders(totals: DataFrame, limit: int | Column) -> DataFrame:
    total = col("speed_sum")
    count = col("n_reports")
    return (
        totals.filter(mean_exceeds(total, count, limit))
        .withColumn("avg_speed", total.cast("double") / count)
        .drop("speed_sum")
    )


def _collect_per_expressway(
    violations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    return collect_per_window(violations, [*keys, "xway"], "vid").withColumnsRenamed(
        {"n_members": "n_vehicles", "members": "vids"}
    )


def _section_skip_reason() -> Column:
    return when(~all_not_null(*_SECTION_ARGUMENTS), "missing_argument").when(
        col("window_seconds") < 1, "empty_window"
    )
