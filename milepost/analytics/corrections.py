"""Corrections to historical reports and the resulting restatements.

A correction applies to all reports with the same (vehicle, second) key. A retraction deletes them;
any other correction is an upsert that replaces them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from milepost.analytics.speeding import mean_exceeds, section_reports
from milepost.functions.predicates import in_section, all_not_null
from milepost.operators.windows import group_by_window, tumble
from milepost.road import REPORT_KEY, Section


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections that cannot match a report because the vehicle ID or time is null."""
    return corrections.filter(~all_not_null(*REPORT_KEY))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction per key, breaking ties by highest ID."""
    order_cols = ["issued_s", "correction_id"]
    value_cols = [
        name for name in corrections.columns if name not in (*REPORT_KEY, *order_cols)
    ]
    return (
        corrections.filter(all_not_null(*REPORT_KEY))
        .groupBy(*REPORT_KEY)
        .agg(F.max(struct(*order_cols, *value_cols)).alias("latest"))
        .select(*REPORT_KEY, "latest.*")
    )


def speeder_restatement(
    reports: DataFrame, corrections: DataFrame, section: Section
) -> DataFrame:
    """Return speeding violations added or withdrawn by corrections, with old and new mean speeds.

    Reports and corrections are unioned and aggregated by key instead of joined. A single scan then
    yields both old and new values, and duplicate reports are pre-aggregated before the shuffle.
    """
    originals = section_reports(reports, section).select(*REPORT_KEY, "speed")
    is_eligible = ~col("retracted") & in_section(section) & all_not_null("xway")
    changes = latest_corrections(corrections).select(
        *REPORT_KEY,
        "correction_id",
        when(is_eligible, col("speed")).alias("corrected_speed"),
    )
    is_corrected = count("correction_id") > 0
    per_key = (
        originals.unionByName(changes, allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("speed").alias("old_sum"),
            count("speed").alias("old_n"),
            when(is_corrected, F.sum("corrected_speed"))
            .otherwise(F.sum("speed"))
            .alias("new_sum"),
            when(is_corrected, count("corrected_speed"))
            .otherwise(count("speed"))
            .alias("new_n"),
        )
    )

    def is_speeding(prefix: str) -> Column:
        over_limit = mean_exceeds(
            col(f"{prefix}_sum"), col(f"{prefix}_n"), section.speed_limit
        )
        return over_limit.eqNullSafe(True)

    return (
        group_by_window(tumble(per_key, section.window_seconds), "vid")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("old_sum", "old_n", "new_sum", "new_n")
            )
        )
        .filter(is_speeding("old") != is_speeding("new"))
        .select(
            "window_start",
            "vid",
            when(is_speeding("new"), "added").otherwise("withdrawn").alias("outcome"),
            try_divide("old_sum", "old_n").alias("old_avg_speed"),
            try_divide("new_sum", "new_n").alias("new_avg_speed"),
        )
    )
