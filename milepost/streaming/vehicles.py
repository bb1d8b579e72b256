"""Streaming jobs that track individual vehicles: positions, trips, stops, entries and exits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    session_window,
    sort_array,
    struct,
    try_add,
    window,
)

from milepost.analytics.incidents import SPOT, STOP_REPORTS, stationary_reports
from milepost.analytics.trips import (
    RAMP_EVENT_SCHEMA,
    entry_exit_columns,
    ramp_events,
    ramp_reports,
    with_next_exit,
)
from milepost.functions.predicates import (
    all_of,
    on_exit_lane,
    on_travel_lane,
    all_not_null,
)
from milepost.functions.time import floor_to
from milepost.functions.values import nulls_last
from milepost.road import CARRIAGEWAY, HOUR, MAX_SILENCE, MINUTE, TIE_FIELDS
from milepost.sources.sinks import read_output
from milepost.streaming.clock import EventClock, to_report_time
from milepost.streaming.job import (
    StreamJob,
    StreamOptions,
    build_append_writer,
    read_parquet_stream,
    batch_folder,
    materialize_batch,
)

POSITION_SCHEMA = (
    "vid bigint, time_s bigint, speed int, xway int, lane int, dir int, seg int, pos int, "
    "n_reports bigint"
)
TRIP_SCHEMA = (
    "vid bigint, start_time bigint, end_time bigint, n_reports bigint, avg_speed double, "
    "max_speed int, exited boolean"
)
STOP_ALERT_SCHEMA = "vid bigint, xway int, dir int, lane int, pos int, start_time bigint, alert_time bigint"
ENTRY_EXIT_SCHEMA = (
    "vid bigint, entry_time bigint, entry_xway int, entry_seg int, "
    "exit_time bigint, exit_xway int, exit_seg int"
)

_PIECE_SECONDS = 20 * MINUTE


def last_position_job(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    options: StreamOptions,
    compact_every: int = 16,
) -> StreamJob:
    """Maintain a table of each vehicle's latest report and report count.

    Each micro-batch writes only the changed vehicles, and `read_last_positions` selects the latest
    row per vehicle. Changes go to a ring buffer of ``compact_every`` folders; this value must not
    change between runs. When the buffer is full, it is compacted with the newer of two snapshots,
    overwriting the older. Data is overwritten only once it is stored elsewhere, so any failed write
    can be retried.
    """
    # Bitwise NOT reverses the sort order of a bigint and, unlike negation, cannot overflow.
    newest_first = [bitwise_not("time_s"), bitwise_not("received_s")]
    positions = (
        read_parquet_stream(spark, input_path, options)
        .filter(all_not_null("vid", "time_s"))
        .groupBy("vid")
        .agg(
            F.max("time_s").alias("time_s"),
            F.min(struct(*newest_first, *nulls_last(TIE_FIELDS))).alias("latest"),
            count("*").alias("n_reports"),
        )
        .select(
            "vid", "time_s", *(f"latest.{name}" for name in TIE_FIELDS), "n_reports"
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cycle, slot = divmod(batch_id, compact_every)
        batch.write.parquet(f"{table_path}/changes/slot={slot}", mode="overwrite")
        if slot == compact_every - 1:
            merged = _get_latest_positions(
                spark, table_path, f"snapshots/slot={(cycle - 1) % 2}"
            )
            merged.write.parquet(
                f"{table_path}/snapshots/slot={cycle % 2}", mode="overwrite"
            )

    writer = positions.writeStream.outputMode("update").foreachBatch(upsert)
    return StreamJob(spark, options, {"positions": writer})


def read_last_positions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest row per vehicle from the table written by `last_position_job`."""
    return _get_latest_positions(spark, table_path, "snapshots")


def _get_latest_positions(
    spark: SparkSession, table_path: str, snapshot_subdir: str
) -> DataFrame:
    changes, snapshots = (
        read_output(spark, f"{table_path}/{subdir}", POSITION_SCHEMA)
        for subdir in ("changes", snapshot_subdir)
    )
    # Every update increases a vehicle's report count, so the count serves as the row version.
    latest_columns = [
        max_by(name, "n_reports").alias(name) for name in changes.drop("vid").columns
    ]
    return changes.union(snapshots).groupBy("vid").agg(*latest_columns)


def vehicle_trips_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    max_gap: int = MAX_SILENCE,
) -> StreamJob:
    """Sessionize reports into trips and append each summary after ``max_gap`` without a report."""
    reports = read_parquet_stream(spark, input_path, options).filter(
        all_not_null("vid", "time_s")
    )
    if options.sort_partitions:
        # These keys colocate long chunks of a trip and reduce skew from IDs shared by many vehicles.
        partition_keys = ["vid", *CARRIAGEWAY, floor_to("time_s", _PIECE_SECONDS)]
        reports = reports.repartition(options.sort_partitions, *partition_keys)
    # The extra half second keeps a gap of exactly max_gap within the same session.
    trip_window = session_window("clock", f"{max_gap} seconds 500 milliseconds")
    trips = (
        EventClock(options)
        .attach(reports)
        .groupBy("vid", "clock_offset", trip_window)
        .agg(
            F.min("time_s").alias("start_time"),
            F.max("time_s").alias("end_time"),
            count("*").alias("n_reports"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
            (count_if(on_exit_lane()) > 0).alias("exited"),
        )
        .drop("clock_offset", "session_window")
    )
    # Merging sessions before the shuffle reduces a shared ID to a few partial sessions per task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return StreamJob(
        spark, options, {"trips": build_append_writer(trips, output_path)}, settings
    )


def stopped_vehicles_job(
    spark: SparkSession, input_path: str, output_path: str, options: StreamOptions
) -> StreamJob:
    """Append one alert to a table each time a vehicle stops in a travel lane.

    Detecting the start of a stop requires only a few minutes of surrounding reports. Sliding
    windows over that range emit the alert while the vehicle is still stationary. Unlike session
    windows, their state does not grow with the duration of the stop.
    """
    slide_seconds = 2 * MAX_SILENCE
    window_seconds = slide_seconds + STOP_REPORTS * MAX_SILENCE
    stationary = stationary_reports(
        read_parquet_stream(spark, input_path, options)
    ).filter(on_travel_lane())
    windows = (
        EventClock(options)
        .attach(stationary)
        .withColumn(
            "window",
            window("clock", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
        )
        .groupBy("window", "clock_offset", "vid", *SPOT)
        .agg(sort_array(collect_set("time_s")).alias("times"))
    )

    def time_at(offset: int) -> Column:
        return get("times", col("index") + offset)

    def continues_stop(offset: int) -> Column:
        return (time_at(offset) - time_at(offset - 1) <= MAX_SILENCE).eqNullSafe(True)

    # Each event time is in this range for exactly one window, with enough lookback and lookahead.
    offset_in_window = col("start_time") - to_report_time("window.start")
    in_emit_range = offset_in_window.between(
        MAX_SILENCE, MAX_SILENCE + slide_seconds - 1
    )
    alerts = (
        windows.select("*", posexplode("times").alias("index", "start_time"))
        .filter(
            in_emit_range
            & ~continues_stop(0)
            & all_of(map(continues_stop, range(1, STOP_REPORTS)))
        )
        .select(
            "vid", *SPOT, "start_time", time_at(STOP_REPORTS - 1).alias("alert_time")
        )
    )
    return StreamJob(
        spark, options, {"stops": build_append_writer(alerts, output_path)}
    )


def entry_exit_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    options: StreamOptions,
    max_wait: int = HOUR,
) -> StreamJob:
    """Append each entry to a table with the vehicle's next exit, or unmatched after ``max_wait``.

    The watermark emits ramp events in event-time order, so the first exit seen after an entry is
    final. Pending entries are stored in two tables in the checkpoint folder. Each micro-batch
    reads one and writes the other, leaving its input intact for a retry.
    """
    reports = ramp_reports(read_parquet_stream(spark, input_path, options))
    watermarked = EventClock(options).attach(reports, announce_end=True, saturate=True)
    finalized_events = ramp_events(watermarked, window("clock", "1 second"))

    def get_pending_path(batch_id: int) -> str:
        return f"{options.checkpoint}/waiting-{batch_id % 2}"

    def match_entries_to_exits(batch: DataFrame, batch_id: int) -> None:
        events = materialize_batch(batch, options)
        max_event_time, end_of_input = events.agg(
            F.max("time_s"), bool_or(isnull("time_s"))
        ).first()
        pending = read_output(spark, get_pending_path(batch_id - 1), RAMP_EVENT_SCHEMA)
        entries = with_next_exit(
            pending.unionByName(events.filter(all_not_null("time_s"))), max_wait
        )
        is_expired = try_add("time_s", lit(max_wait)) <= lit(max_event_time).cast(
            "bigint"
        )
        is_final = (
            all_not_null("exit") | is_expired.eqNullSafe(True) | lit(bool(end_of_input))
        )
        results = entries.filter(is_final).select(entry_exit_columns())
        results.write.parquet(batch_folder(output_path, batch_id), mode="overwrite")
        entries.filter(~is_final).drop("exit").write.parquet(
            get_pending_path(batch_id), "overwrite"
        )

    return StreamJob(
        spark,
        options,
        {"ramps": finalized_events.writeStream.foreachBatch(match_entries_to_exits)},
    )
