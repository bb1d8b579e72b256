"""An hourly exit-lane usage table, updated incrementally with each delivery.

Each row lists the deliveries it includes, which prevents double counting even if a run fails
before updating the ledger. The ledger lets later runs skip deliveries that are already merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    when,
)

from milepost.functions.predicates import on_exit_lane, all_not_null
from milepost.functions.time import floor_to
from milepost.operators.windows import group_by_window
from milepost.road import HOUR
from milepost.sources.folders import materialize
from milepost.sources.sinks import read_output
from milepost.sources.upsert import PartitionedTable

_SCHEMA = "xway int, first_time bigint, n_reports bigint, deliveries array<int>, window_start bigint"


def update_exit_usage(reports: DataFrame, table_path: str) -> None:
    """Upsert new deliveries into the affected hour partitions. Deliveries must be complete."""
    spark = reports.sparkSession
    is_valid_exit = on_exit_lane() & all_not_null("time_s", "xway")
    # All other reports form one group per delivery, which avoids a second scan for the ledger.
    counts = (
        reports.filter(~delivery_filter(merged_deliveries(spark, table_path)))
        .groupBy(
            "delivery_no",
            when(is_valid_exit, floor_to("time_s", HOUR)).alias("window_start"),
            when(is_valid_exit, col("xway")).alias("xway"),
        )
        .agg(F.min("time_s").alias("first_time"), count("*").alias("n_reports"))
    )
    counts = materialize(counts, "exit-counts")
    usage_table(spark, table_path).upsert(
        counts.filter(all_not_null("window_start")), _merge_counts
    )
    counts.select("delivery_no").distinct().write.parquet(
        _ledger_path(table_path), mode="append"
    )


def merged_deliveries(spark: SparkSession, table_path: str) -> list[int]:
    """Return the delivery numbers in the ledger, in ascending order."""
    ledger = read_output(spark, _ledger_path(table_path), "delivery_no int")
    return sorted({row.delivery_no for row in ledger.collect()})


def stored_exit_usage(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the usage table with each row's delivery count and latest delivery number."""
    usage = usage_table(spark, table_path).read()
    return usage.select(
        "window_start",
        "xway",
        "first_time",
        "n_reports",
        size("deliveries").cast("bigint").alias("n_deliveries"),
        array_max("deliveries").alias("last_delivery_no"),
    )


def usage_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the underlying hour-partitioned table, in which each row lists its ``deliveries``."""
    return PartitionedTable(spark, f"{path}/hours", _SCHEMA, "window_start")


def _ledger_path(path: str) -> str:
    return f"{path}/ledger"


def delivery_filter(deliveries: list[int]) -> Column:
    """Build a predicate matching the given sorted delivery numbers.

    It uses only literals, usually a single range, so scans can skip files and row groups.
    """
    if not deliveries:
        return lit(False)
    first = deliveries[0]
    delivery_col = col("delivery_no")
    n_consecutive = sum(
        delivery_no == first + index for index, delivery_no in enumerate(deliveries)
    )
    return delivery_col.between(first, first + n_consecutive - 1) | delivery_col.isin(
        deliveries[n_consecutive:]
    )


def _merge_counts(existing: DataFrame, counts: DataFrame) -> DataFrame:
    merged_keys = existing.select(
        "window_start", "xway", explode("deliveries").alias("delivery_no")
    )
    new_counts = (
        counts.join(merged_keys, merged_keys.columns, "left_anti")
        .withColumn("deliveries", array("delivery_no"))
        .drop("delivery_no")
    )
    return group_by_window(existing.unionByName(new_counts), "xway").agg(
        F.min("first_time").alias("first_time"),
        F.sum("n_reports").alias("n_reports"),
        sort_array(flatten(collect_list("deliveries"))).alias("deliveries"),
    )
