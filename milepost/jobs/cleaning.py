"""Jobs that validate and deduplicate the typed feed, or export it as raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from milepost.analytics.quality import (
    deduplicate_reports,
    range_check_summary,
    with_failed_fields,
)
from milepost.functions.predicates import all_not_null
from milepost.functions.time import floor_to
from milepost.road import HOUR, REPORT_FIELDS
from milepost.session import small_tasks
from milepost.sources.sinks import (
    ACCEPTED,
    QUARANTINED,
    outcome_column,
    read_outcome,
    write_by_outcome,
    write_table,
)


def validate_reports(reports: DataFrame, output_path: str) -> DataFrame:
    """Split reports into a clean table and a quarantine table that lists the ``failed_fields``.

    Returns counts per delivery and field, which require only one column of the clean table.
    """
    if "delivery_no" not in reports.columns:
        raise ValueError("the reports need a delivery_no to be tallied by")
    validated = with_failed_fields(reports)
    write_by_outcome(
        validated.select("*", outcome_column(isnull("failed_fields"))), output_path
    )
    valid, invalid = (
        read_outcome(reports.sparkSession, output_path, outcome, reports.schema)
        for outcome in (ACCEPTED, QUARANTINED)
    )
    return range_check_summary(valid, invalid)


def write_deduplicated(reports: DataFrame, output_path: str) -> DataFrame:
    """Write a table with one report per vehicle and second.

    Duplicates are rare, so each task holds nearly all of its input. The reports are counted first
    to keep partitions small; for a Parquet table, the count reads only metadata.
    """
    with small_tasks(reports.sparkSession, reports.count()):
        return write_table(deduplicate_reports(reports), output_path)


def export_reports(reports: DataFrame, output_path: str) -> None:
    """Write complete reports as raw lines, partitioned by hour and sorted by time in each file.

    Sorting within partitions avoids a shuffle, so a busy hour is spread over many files.
    """
    (
        reports.filter(all_not_null(*REPORT_FIELDS))
        .select(*REPORT_FIELDS, floor_to("time_s", HOUR).alias("hour_start"))
        .sortWithinPartitions("hour_start", "time_s")
        .write.partitionBy("hour_start")
        .option("partitionOverwriteMode", "static")
        .csv(output_path, mode="overwrite", header=False)
    )


def exported_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read an export as unparsed lines, each with its hour partition value."""
    lines = spark.read.csv(
        output_path, schema="csv_line string, hour_start bigint", sep="\t"
    )
    return lines.select("hour_start", "csv_line")
