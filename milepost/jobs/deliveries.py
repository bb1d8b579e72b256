"""Incremental pipeline from raw deliveries to the exit-lane usage table, reconciling every line.

A store is a directory containing the tables ``quarantine``, ``reports``, ``usage`` and ``ledger``.
They are written in that order, and every write except the last is idempotent. A delivery is
committed once it is in the ledger, so a run that fails at any point can simply be restarted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    forall,
    get,
    isnull,
    when,
)

from milepost.analytics.quality import with_failed_fields
from milepost.functions.predicates import on_exit_lane, all_not_null
from milepost.jobs.exit_usage_table import (
    delivery_filter,
    update_exit_usage,
    usage_table,
)
from milepost.jobs.ingest import with_parse_results
from milepost.operators.joins import fits_broadcast
from milepost.road import REPORT_FIELDS, REPORT_KEY
from milepost.sources.folders import discard, materialize
from milepost.sources.sinks import read_output
from milepost.sources.tables import FEED_SCHEMA
from milepost.sources.upsert import PartitionedTable, overwrite_partitions

LEDGER_SCHEMA = (
    "delivery_no int, n_unreadable bigint, n_invalid bigint, n_repeats bigint, n_stored bigint, "
    "usage_rows bigint, usage_reports bigint"
)

_OUT_OF_RANGE = "out_of_range"


def refresh_store(lines: DataFrame, store_path: str) -> None:
    """Process the deliveries in ``lines`` that are not yet in the ledger.

    ``lines`` must contain complete deliveries, identified by ``delivery_no``. Malformed lines and
    reports with an out-of-range field are quarantined with the reason. The remaining reports are
    deduplicated and stored under the earliest of these deliveries, unless already stored.
    """
    spark = lines.sparkSession
    processed_deliveries = sorted(
        row.delivery_no for row in delivery_ledger(spark, store_path).collect()
    )
    validated = materialize(
        _validate_lines(lines.filter(~delivery_filter(processed_deliveries))),
        "deliveries",
    )
    new_deliveries = sorted(
        row[0] for row in validated.select("delivery_no").distinct().collect()
    )
    if new_deliveries:
        quarantine_cols = [
            "line_id",
            "file_name",
            "reason",
            "bad_field",
            "raw_line",
            "delivery_no",
        ]
        invalid = validated.filter(all_not_null("reason"))
        valid = validated.filter(isnull("reason"))
        overwrite_partitions(
            invalid.select(quarantine_cols), f"{store_path}/quarantine", "delivery_no"
        )
        stored = _store_new(valid, f"{store_path}/reports").filter(
            delivery_filter(new_deliveries)
        )
        update_exit_usage(stored, f"{store_path}/usage")
        usage = usage_table(spark, f"{store_path}/usage").read()
        entries = _ledger_entries(validated, stored, usage, new_deliveries)
        entries.coalesce(1).write.parquet(f"{store_path}/ledger", mode="append")
    discard(validated)


def delivery_ledger(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each delivery's line counts by outcome and the usage table's size after it."""
    return read_output(spark, f"{store_path}/ledger", LEDGER_SCHEMA)


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and range-check lines. Only rejected lines get a ``reason`` and keep their raw text."""
    reason = coalesce("reason", when(all_not_null("failed_fields"), _OUT_OF_RANGE))
    invalid_field = get("failed_fields", 0)
    error_cols = {
        "reason": reason,
        "bad_field": when(isnull("reason"), invalid_field).otherwise(col("bad_field")),
        "raw_line": when(reason.isNotNull(), col("raw_line")),
    }
    return (
        with_failed_fields(with_parse_results(lines))
        .withColumns(error_cols)
        .drop("failed_fields")
    )


def _store_new(valid: DataFrame, path: str) -> DataFrame:
    """Append reports not yet stored, and return all rows of the hour partitions in ``valid``."""
    schema = f"{FEED_SCHEMA}, hour_start bigint"
    table = PartitionedTable(valid.sparkSession, path, schema, "hour_start")
    partitions = table.touched_by(valid)
    existing = table.read_partitions(partitions)
    keys = valid.select(*REPORT_KEY)
    if fits_broadcast(keys):
        existing = existing.join(broadcast(keys), list(REPORT_KEY), "left_semi")
    deduplicated = valid.groupBy(*REPORT_FIELDS, "hour_start").agg(
        *(F.min(name).alias(name) for name in ("received_s", "delivery_no"))
    )
    new_reports = deduplicated.join(
        existing, [*REPORT_FIELDS, "hour_start"], "left_anti"
    )
    new_reports.write.parquet(path, mode="append", partitionBy="hour_start")
    return table.read_partitions(partitions)


def _ledger_entries(
    validated: DataFrame, stored: DataFrame, usage: DataFrame, new_deliveries: list[int]
) -> DataFrame:
    """Build one ledger row per delivery.

    A delivery's usage totals are the totals after this run, minus what its later deliveries added.
    """
    is_new_row = forall(
        "deliveries", lambda delivery_no: delivery_no.isin(new_deliveries)
    )
    inserted_by = when(is_new_row, array_min("deliveries")).alias("delivery_no")
    reason = col("reason")
    delivery_counts = [
        validated.groupBy("delivery_no").agg(
            count_if(reason != _OUT_OF_RANGE).alias("n_unreadable"),
            count_if(reason == _OUT_OF_RANGE).alias("n_invalid"),
            count_if(reason.isNull()).alias("n_valid"),
        ),
        stored.groupBy("delivery_no").agg(
            count("*").alias("n_stored"), count_if(on_exit_lane()).alias("n_exits")
        ),
        usage.groupBy(inserted_by).agg(count("*").alias("n_opened")),
    ]
    n_rows, n_reports = usage.agg(count("*"), F.sum("n_reports")).first()
    descending_window = Window.orderBy(desc("delivery_no"))

    def sum_later_deliveries(column: str) -> Column:
        return F.sum(column).over(descending_window) - col(column)

    return (
        reduce(
            lambda left, right: left.join(right, "delivery_no", "left"), delivery_counts
        )
        .fillna(0)
        .select(
            "delivery_no",
            "n_unreadable",
            "n_invalid",
            (col("n_valid") - col("n_stored")).alias("n_repeats"),
            "n_stored",
            (n_rows - sum_later_deliveries("n_opened")).alias("usage_rows"),
            ((n_reports or 0) - sum_later_deliveries("n_exits")).alias("usage_reports"),
        )
    )
