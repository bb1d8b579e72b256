"""An hour-partitioned report table that supports upserting corrections.

A corrected key retains its latest correction, and a retracted key remains as a tombstone marked
``retracted``. Stale corrections that arrive late can therefore be detected, so batches can be
merged idempotently and in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from milepost.analytics.corrections import latest_corrections, rejected_corrections
from milepost.functions.predicates import all_not_null
from milepost.functions.time import floor_to
from milepost.operators.joins import fits_broadcast, shuffle_hash_if_smaller
from milepost.road import HOUR, REPORT_FIELDS, REPORT_KEY
from milepost.sources.folders import materialize, require_disjoint_paths
from milepost.sources.sinks import read_output, rejects_folder, write_table
from milepost.sources.tables import CORRECTION_SCHEMA
from milepost.sources.upsert import PartitionedTable


def store_reports(reports: DataFrame, table_path: str) -> None:
    """Create or overwrite the table with uncorrected reports."""
    uncorrected = reports.withColumns(
        {
            "correction_id": lit(None).cast("bigint"),
            "issued_s": lit(None).cast("bigint"),
            "retracted": lit(False),
        }
    )
    write_table(_to_storage_schema(uncorrected), table_path, ["hour_start"])


def merge_corrections(
    corrections: DataFrame, table_path: str, rejects_path: str | None = None
) -> None:
    """Upsert a batch of corrections, rewriting only the affected hour partitions.

    Corrections missing a vehicle or time are deduplicated and appended to the quarantine at
    ``rejects_path`` (by default ``_rejected`` inside the table).
    """
    spark = corrections.sparkSession
    require_disjoint_paths(spark, table_path, rejects_path)
    _quarantine(
        rejected_corrections(corrections), rejects_path or rejects_folder(table_path)
    )
    _report_table(spark, table_path).upsert(
        _to_storage_schema(corrections.filter(all_not_null(*REPORT_KEY))),
        _upsert_corrections,
    )


def stored_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current, non-retracted reports. ``correction_id`` is set on rows from corrections."""
    reports = _report_table(spark, table_path).read()
    return reports.filter(~col("retracted")).select(*REPORT_FIELDS, "correction_id")


def _report_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, f"{CORRECTION_SCHEMA}, hour_start bigint", "hour_start"
    )


def _quarantine(rejected: DataFrame, path: str) -> None:
    existing_ids = read_output(rejected.sparkSession, path, "correction_id bigint")
    rejected.distinct().join(existing_ids, "correction_id", "left_anti").write.parquet(
        path, mode="append"
    )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    hour_start = floor_to("time_s", HOUR).alias("hour_start")
    return df.select(
        "correction_id", "issued_s", "retracted", *REPORT_FIELDS, hour_start
    )


def _upsert_corrections(existing: DataFrame, lot: DataFrame) -> DataFrame:
    is_corrected = all_not_null("correction_id")
    latest = materialize(
        latest_corrections(existing.filter(is_corrected).unionByName(lot)), "in-force"
    )
    originals = existing.filter(~is_corrected)
    keys = latest.select(*REPORT_KEY)
    if fits_broadcast(keys):
        unchanged = originals.join(broadcast(keys), list(REPORT_KEY), "left_anti")
    else:
        has_join_key = all_not_null(*REPORT_KEY)
        keys = shuffle_hash_if_smaller(keys, originals)
        uncorrected = originals.filter(has_join_key).join(
            keys, list(REPORT_KEY), "left_anti"
        )
        # Rebalance to avoid small files: the join shuffle spreads each hour across all tasks.
        rebalanced = uncorrected.hint("rebalance", "hour_start")
        unchanged = rebalanced.unionByName(originals.filter(~has_join_key))
    return unchanged.unionByName(latest)
