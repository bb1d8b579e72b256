"""A streaming leaderboard of each hour's fastest vehicle on a segment, updated by late reports.

Hourly windows never close, and a leader's average speed can drop, so every vehicle's totals must be
retained indefinitely. They are stored in a Parquet table with one row per hour and vehicle. A
micro-batch scans the affected hours, but shuffles only its own vehicles and the fastest of the
rest. Writes alternate between two slot partitions per hour, preserving prior totals for a retry.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from milepost.analytics.speeds import fastest_vehicle, segment_reports, vehicle_totals
from milepost.functions.values import truncated_mean
from milepost.operators.joins import broadcast_if_small
from milepost.operators.windows import group_by_window, top_per_window, tumble
from milepost.road import HOUR
from milepost.sources.sinks import write_table
from milepost.sources.upsert import PartitionedTable, overwrite_partitions
from milepost.streaming.job import (
    StreamJob,
    StreamOptions,
    read_parquet_stream,
    batch_folder,
    materialize_batch,
)

LEADER_SCHEMA = "window_start bigint, delivery_no int, vid bigint, avg_speed bigint"

_TOTALS_SCHEMA = (
    "vid bigint, first_time bigint, n_reports bigint, speed_sum bigint, batch bigint, "
    "window_start bigint, slot int"
)
_VEHICLE_HOUR = ["window_start", "vid"]

# Sentinel step for totals from all previous micro-batches; sorts before every delivery number.
_HISTORY = -(2**32)


def fastest_vehicle_job(
    spark: SparkSession,
    input_path: str,
    leaderboard_path: str,
    changelog_path: str,
    options: StreamOptions,
    segment: int,
) -> StreamJob:
    """Maintain the hourly leaderboard and log each change with the delivery that caused it.

    The changelog is the same whether a micro-batch contains one complete delivery or many.
    """
    totals_table = PartitionedTable(
        spark, f"{options.checkpoint}/totals", _TOTALS_SCHEMA, "window_start"
    )

    def update_leaderboard(batch: DataFrame, batch_id: int) -> None:
        batch_totals = materialize_batch(
            vehicle_totals(batch, ["delivery_no"]).drop("xway"), options
        )
        hours = totals_table.touched_by(batch_totals)
        if not hours:
            return
        stored_totals = totals_table.read_partitions(hours)
        current_slot = _get_current_slot(stored_totals, hours, batch_id)
        previous_totals = stored_totals.filter(col("slot") == current_slot).drop(
            "slot", "batch"
        )
        batch_keys = broadcast_if_small(batch_totals.select(_VEHICLE_HOUR))
        unchanged_totals = previous_totals.join(batch_keys, _VEHICLE_HOUR, "left_anti")
        step_totals = _as_history(
            previous_totals.join(batch_keys, _VEHICLE_HOUR, "left_semi")
        ).unionByName(batch_totals.withColumnRenamed("delivery_no", "step"))

        changes = _find_leader_changes(
            step_totals.unionByName(_as_history(_get_leaders(unchanged_totals)))
        )
        changelog = write_table(changes, batch_folder(changelog_path, batch_id))
        overwrite_partitions(
            top_per_window(changelog, "delivery_no", []),
            leaderboard_path,
            "window_start",
        )
        updated_totals = group_by_window(step_totals, "vid").agg(
            F.min("first_time").alias("first_time"),
            *(F.sum(name).alias(name) for name in ("n_reports", "speed_sum")),
        )
        version_columns = {
            "batch": lit(batch_id).cast("bigint"),
            "slot": 1 - current_slot,
        }
        totals = unchanged_totals.unionByName(updated_totals).withColumns(
            version_columns
        )
        overwrite_partitions(totals, totals_table.path, "window_start", "slot")

    reports = tumble(
        segment_reports(read_parquet_stream(spark, input_path, options), segment), HOUR
    )
    projected = reports.select(
        "window_start", "delivery_no", "vid", "time_s", "xway", "speed"
    )
    return StreamJob(
        spark,
        options,
        {"board": projected.writeStream.foreachBatch(update_leaderboard)},
    )


def _get_current_slot(
    stored_totals: DataFrame, hours: list[int], batch_id: int
) -> Column:
    """Return the slot last written before this micro-batch for each row's hour."""
    previous_totals = stored_totals.filter(col("batch") < batch_id)
    slot_by_hour = dict(
        group_by_window(previous_totals).agg(max_by("slot", "batch")).collect()
    )
    return (
        col("window_start")
        .isin([hour for hour in hours if slot_by_hour.get(hour)])
        .cast("int")
    )


def _as_history(totals: DataFrame) -> DataFrame:
    return totals.withColumn("step", lit(_HISTORY))


def _get_leaders(totals: DataFrame) -> DataFrame:
    speeds = totals.withColumn("avg_speed", truncated_mean("speed_sum", "n_reports"))
    return fastest_vehicle(speeds).drop("avg_speed")


def _find_leader_changes(step_totals: DataFrame) -> DataFrame:
    """Return the steps at which an hour's leader or its average speed changes.

    The input has totals per vehicle and step. A vehicle's running average is valid from one of its
    steps until its next, and only the top-ranked vehicle for each such interval can lead. Intervals
    that start at the same step are split into non-overlapping ranges, so each step has at most one
    candidate from each step up to and including it.
    """
    vehicle_window = Window.partitionBy("window_start", "vid").orderBy("step")
    running_totals = step_totals.select(
        "window_start",
        "vid",
        "step",
        lead("step").over(vehicle_window).alias("until"),
        F.min("first_time").over(vehicle_window).alias("first_time"),
        F.sum("n_reports").over(vehicle_window).alias("n_reports"),
        F.sum("speed_sum").over(vehicle_window).alias("speed_sum"),
    )
    avg_speed = truncated_mean("speed_sum", "n_reports")
    leader = struct("vid", avg_speed.alias("avg_speed")).alias("leader")
    candidates = group_by_window(running_totals, "step", "until").agg(
        F.min(struct(-avg_speed, "first_time", leader)).alias("standing")
    )
    hour_window = Window.partitionBy("window_start")
    longest_first = Window.partitionBy("window_start", "step").orderBy(
        desc_nulls_first("until")
    )
    intervals = candidates.withColumns(
        {
            "standing": F.min("standing").over(longest_first),
            "since": coalesce(lead("until").over(longest_first), "step"),
            "steps": collect_set("step").over(hour_window),
        }
    )

    def in_interval(step: Column) -> Column:
        return (col("since") <= step) & (isnull("until") | (step < col("until")))

    return (
        intervals.withColumn("at", explode(F.filter("steps", in_interval)))
        .groupBy("window_start", "at")
        .agg(F.min("standing")["leader"].alias("leader"))
        .withColumn("before", lag("leader").over(hour_window.orderBy("at")))
        .filter((col("at") != _HISTORY) & ~col("leader").eqNullSafe(col("before")))
        .select("window_start", col("at").cast("int").alias("delivery_no"), "leader.*")
    )
