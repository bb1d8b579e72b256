"""The health of the feed: unreadable lines, wrong values, repeats, late reports and shared ids."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    split,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from milepost.functions.lines import JOB_LAYOUTS, FULL_REPORT_LAYOUT
from milepost.functions.predicates import all_of, in_range, all_not_null
from milepost.functions.time import floor_to
from milepost.functions.values import nulls_last
from milepost.operators.sequences import with_preceding_max
from milepost.road import FEET_PER_MILE, HOUR, REPORT_FIELDS, REPORT_KEY, TIE_FIELDS
from milepost.sources.folders import materialize

# One range check per field, plus a consistency check between segment and position.
RANGE_CHECKS = (*REPORT_FIELDS, "seg_pos")

# Upper bound on plausible movement, set slightly above the maximum vehicle speed.
MAX_FEET_PER_SECOND = 150


def strict_file_check(lines: DataFrame) -> DataFrame:
    """Report whether each file passes each job's strict parsing, and the first bad line if not."""
    line = col("raw_line")
    checked = lines.withColumn("plain", FULL_REPORT_LAYOUT.is_plain(line)).withColumns(
        {
            job: when(~(col("plain") | layout.accepts(line)), col("line_id"))
            for job, layout in JOB_LAYOUTS.items()
        }
    )
    job_results = (
        struct(
            lit(job).alias("job"),
            count("*").alias("n_lines"),
            count(job).alias("n_bad"),
            F.min(job).alias("first_bad_line_id"),
        )
        for job in JOB_LAYOUTS
    )
    return (
        checked.groupBy("file_name")
        .agg(array(*job_results).alias("verdicts"))
        .select("file_name", inline("verdicts"))
        .withColumn("accepted", col("n_bad") == 0)
    )


def _passes_range_check(check: str) -> Column:
    """Return whether a report passes a range check, or null if the value is null."""
    if check == "seg_pos":
        return col("seg") == floor(col("pos") / FEET_PER_MILE)
    return when(all_not_null(check), in_range(check))


def with_failed_fields(reports: DataFrame) -> DataFrame:
    """Add ``failed_fields``, listing range checks that fail or have null input; null if none."""
    passed = {
        check: _passes_range_check(check).eqNullSafe(True) for check in RANGE_CHECKS
    }
    failed_names = concat_ws(
        ",", *(when(~result, check) for check, result in passed.items())
    )
    return reports.withColumn(
        "failed_fields", when(~all_of(passed.values()), split(failed_names, ","))
    )


def range_check_summary(valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Count null and out-of-range values per delivery and range check."""
    valid_counts = valid.groupBy("delivery_no").count()
    invalid_counts = invalid.groupBy(
        "delivery_no", *(_passes_range_check(c).alias(c) for c in RANGE_CHECKS)
    ).count()

    def count_reports_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        valid_counts.withColumns(dict.fromkeys(RANGE_CHECKS, lit(True)))
        .unionByName(invalid_counts)
        .unpivot(["delivery_no", "count"], list(RANGE_CHECKS), "field_name", "passed")
        .groupBy("delivery_no", "field_name")
        .agg(
            F.sum("count").alias("n_reports"),
            count_reports_where(isnull("passed")).alias("n_null"),
            count_reports_where(~col("passed")).alias("n_out_of_range"),
        )
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first report received per vehicle and second, with copy and version counts.

    Exact duplicates are aggregated first, then the distinct versions of each key. Both steps use
    map-side aggregation, so neither heavy duplication nor a shared vehicle ID causes task skew.
    """
    versions = (
        reports.filter(all_not_null(*REPORT_KEY))
        .groupBy(*REPORT_FIELDS)
        .agg(F.min("received_s").alias("received_s"), count("*").alias("n_copies"))
    )
    return (
        versions.groupBy(*REPORT_KEY)
        .agg(
            F.min(struct("received_s", *nulls_last(TIE_FIELDS))).alias("first"),
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_versions"),
        )
        .select("*", "first.*")
        .select(*REPORT_FIELDS, "received_s", "n_copies", "n_versions")
    )


def late_report_audit(
    reports: DataFrame,
    window_sizes: Sequence[int] = (600, HOUR),
    delays: Sequence[int] = (0, 60, 600, HOUR, 2 * HOUR),
) -> DataFrame:
    """Count the reports a windowed stream would drop for each window size and watermark delay.

    The watermark is global: the maximum event time of all previously received reports, minus the
    delay. A report is late if the watermark is at or past the end of its window when it arrives.
    """
    windows = {size: f"window_{size}" for size in window_sizes}
    arrivals = (
        reports.filter(all_not_null("time_s"))
        .groupBy(
            "received_s",
            *(floor_to("time_s", s).alias(name) for s, name in windows.items()),
        )
        .agg(count("*").alias("n"), F.max("time_s").alias("latest"))
    )
    with_max_event_time = with_preceding_max(
        materialize(arrivals, "arrivals"),
        "received_s",
        "latest",
        "clock",
        block_size=HOUR,
    )

    def make_scenario(size: int, delay: int) -> Column:
        close_time = try_add(windows[size], lit(size + delay))
        return struct(
            lit(size).alias("window_seconds"),
            lit(delay).alias("allowance_seconds"),
            when(close_time <= col("clock"), col(windows[size])).alias("missed_window"),
        )

    # A zero-count placeholder row keeps every scenario in the result when the input is empty.
    placeholder = reports.sparkSession.range(0, 1, numPartitions=1).toDF("n")
    return (
        with_max_event_time.unionByName(placeholder, allowMissingColumns=True)
        .select(
            "n",
            inline(array(*(make_scenario(*pair) for pair in product(windows, delays)))),
        )
        .groupBy("window_seconds", "allowance_seconds")
        .agg(
            F.sum("n").alias("n_reports"),
            F.sum(when(all_not_null("missed_window"), col("n")).otherwise(0)).alias(
                "n_late"
            ),
            count_distinct("missed_window").alias("n_windows_hit"),
        )
    )


def suspect_vehicle_ids(reports: DataFrame) -> DataFrame:
    """Find vehicle IDs seen at two locations at once (clash) or moving implausibly fast (jump).

    Each ID is checked within hourly partitions first and across hour boundaries afterwards, so no
    window partition has to sort more than one row per second of an hour.
    """
    per_second = (
        reports.filter(all_not_null("time_s", "vid", "xway") & in_range("pos"))
        .groupBy("vid", "time_s")
        .agg(
            F.min("pos").alias("place"),
            ((F.min("pos") != F.max("pos")) | (F.min("xway") != F.max("xway"))).alias(
                "clash"
            ),
        )
        .withColumn("hour", floor_to("time_s", HOUR))
    )

    def is_jump(
        time_col: str, pos_col: str, prev_time: Column, prev_pos: Column
    ) -> Column:
        max_feet = try_multiply(
            try_subtract(time_col, prev_time), lit(MAX_FEET_PER_SECOND)
        )
        return F.abs(col(pos_col) - prev_pos) > max_feet

    by_second = Window.partitionBy("vid", "hour").orderBy("time_s")
    previous = [lag(name).over(by_second) for name in ("time_s", "place")]
    per_hour = (
        per_second.withColumn("jump", is_jump("time_s", "place", *previous))
        .groupBy("vid", "hour")
        .agg(
            count("*").alias("n_times"),
            count_if("clash").alias("n_clashes"),
            count_if("jump").alias("n_jumps"),
            F.min(when(col("clash") | col("jump"), col("time_s"))).alias("first_time"),
            F.min("time_s").alias("start_time"),
            min_by("place", "time_s").alias("start_place"),
            F.max("time_s").alias("end_time"),
            max_by("place", "time_s").alias("end_place"),
        )
    )
    by_hour = Window.partitionBy("vid").orderBy("hour")
    previous = [lag(name).over(by_hour) for name in ("end_time", "end_place")]
    first_time = when(col("jump"), col("start_time")).otherwise(col("first_time"))
    return (
        per_hour.withColumn("jump", is_jump("start_time", "start_place", *previous))
        .groupBy("vid")
        .agg(
            F.sum("n_times").alias("n_times"),
            F.sum("n_clashes").alias("n_clashes"),
            (F.sum("n_jumps") + count_if("jump")).alias("n_jumps"),
            F.min(first_time).alias("first_time"),
        )
        .filter(all_not_null("first_time"))
    )
