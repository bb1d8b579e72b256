"""Per-task memory use and input volume must not grow with the size of the dataset."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from milepost import session
from milepost.analytics import incidents
from milepost.jobs import report_store
from milepost.jobs.cleaning import validate_reports, write_deduplicated
from milepost.operators import joins
from milepost.plans import streams
from milepost.sources.tables import (
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    read_reports,
    table_path,
)
from milepost.streaming import replay
from tests.support import assert_same_rows, create_feed_df, report


def create_dataset(spark, folder, n_rows, **fields):
    """Write a single-file report dataset and return its path. Fields are SQL expressions of ``id``."""
    values = report(0) | fields
    columns = [
        expr(str(values[field.name])).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(FEED_SCHEMA)
    ]
    reports = spark.range(n_rows, numPartitions=1).select(columns)
    reports.write.parquet(table_path(str(folder), "position_reports"))
    return str(folder)


@contextmanager
def recorded_tasks(spark):
    """Yield a list that is populated on exit with the metrics of each task run in the block."""
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_job_id():
        context.listenerBus().waitUntilEmpty()
        jobs = status_store.jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    tasks, previous_job_id = [], get_latest_job_id()
    yield tasks
    job_ids = range(previous_job_id + 1, get_latest_job_id() + 1)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in as_list(status_store.job(job_id).stageIds())
    }:
        for task in as_list(status_store.taskList(stage_id, 0, 10_000)):
            metrics = task.taskMetrics().get()
            tasks.append(
                SimpleNamespace(
                    memory=metrics.peakExecutionMemory(),
                    scanned=metrics.inputMetrics().recordsRead(),
                    received=metrics.shuffleReadMetrics().recordsRead(),
                    sent=metrics.shuffleWriteMetrics().recordsWritten(),
                    written=metrics.outputMetrics().recordsWritten(),
                )
            )


def get_last_plan_operators(spark):
    """Return the operator names in the physical plan of the most recent query."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    query = spark._jsparkSession.sharedState().statusStore().executionsList().last()
    return re.findall(r"^\(\d+\) (\w+)", query.physicalPlanDescription(), re.MULTILINE)


def test_stream_dedup_does_not_buffer_distinct_reports(spark, tmp_path):
    data_dir = create_dataset(spark, tmp_path, 20_000, time_s="id div 2")
    with recorded_tasks(spark) as tasks:
        deduplicated = streams.stream_report_dedup(spark, data_dir)
    assert deduplicated.count() == 10_000
    assert {task.memory for task in tasks if task.written or task.sent >= 10_000} == {0}


def test_stream_dedup_combines_duplicates_before_shuffle(spark, tmp_path):
    data_dir = create_dataset(spark, tmp_path, 50_000, speed="nullif(id % 2, 1)")
    with recorded_tasks(spark) as tasks:
        deduplicated = streams.stream_report_dedup(spark, data_dir)
    assert [row.speed for row in deduplicated.orderBy("speed").collect()] == [None, 0]
    assert max(task.received for task in tasks) < 100


def test_stream_dedup_writes_all_rows_when_backlog_hours_exceed_open_file_limit(
    spark, tmp_path
):
    data_dir = create_dataset(spark, tmp_path, 400, time_s="id % 40 * 3600", vid="id")
    deduplicated = streams.stream_report_dedup(spark, data_dir)
    assert sorted(row.vid for row in deduplicated.collect()) == list(range(400))


def test_trip_sort_for_single_large_file_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "ROWS_PER_SORT", 1_000, raising=False)
    data_dir = create_dataset(
        spark, tmp_path, 20_000, vid="id % 5000", time_s="1050 + id div 5000 * 90"
    )
    with recorded_tasks(spark) as tasks:
        trips = streams.stream_vehicle_trips(spark, data_dir)
    assert_same_rows(
        trips, [(vid, 1050, 1320, 4, 60.0, 60, False) for vid in range(5_000)]
    )
    merge_tasks = [task for task in tasks if task.memory and task.sent > 1]
    assert max(task.scanned + task.received for task in merge_tasks) < 2_000


def test_skewed_accident_join_is_distributed_without_shuffling_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incidents, "PAIRS_PER_TASK", 2_000, raising=False)
    accident_positions = range(264_100, 264_140)
    moving_vids = range(500)
    stopped_reports = [
        report(time, vid=2 * pos + vid_offset, speed=0, pos=pos)
        for pos in accident_positions
        for vid_offset in (0, 1)
        for time in range(1_100, 1_250, 30)
    ]
    # The earlier report is in the later segment, and the two are on opposite sides of a tile corner.
    moving_reports = [
        report(time, vid=vid, pos=pos)
        for vid in moving_vids
        for time, pos in ((1_195, 264_000), (1_205, 263_999))
    ]
    reports = create_feed_df(spark, stopped_reports + moving_reports).coalesce(1)
    with recorded_tasks(spark) as tasks:
        incidents.accident_warnings(reports).write.parquet(
            output_path := str(tmp_path / "warnings")
        )
    expected = [
        (0, 0, pos, 1_100, vid, 1_195, 50)
        for pos in accident_positions
        for vid in moving_vids
    ]
    assert_same_rows(spark.read.parquet(output_path), expected)
    assert max(task.written for task in tasks) < len(expected) / 5
    assert sum(task.sent for task in tasks) < len(expected) / 2


def test_valid_and_invalid_reports_are_split_without_a_sort(spark, tmp_path):
    reports = read_reports(
        spark, create_dataset(spark, tmp_path, 1_000, vid="id", speed="100 + id % 2")
    )
    original_conf = spark.conf.getAll
    with recorded_tasks(spark) as tasks:
        validate_reports(reports, output_path := str(tmp_path / "checked"))
    assert [(task.written, task.memory) for task in tasks] == [(1_000, 0)]
    outcome_counts = (
        spark.read.parquet(output_path)
        .groupBy("outcome", "speed", "failed_fields")
        .count()
    )
    assert_same_rows(
        outcome_counts,
        [("accepted", 100, None, 500), ("quarantined", 101, ["speed"], 500)],
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_rows", [10_000, 30_000])
def test_dedup_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch, n_rows):
    monkeypatch.setattr(session, "ROWS_PER_SMALL_TASK", 1_000, raising=False)
    # A fifth of the reports share one hot key: half are exact duplicates, half are distinct versions.
    data_dir = create_dataset(
        spark, tmp_path, n_rows, vid="if(id % 5 = 0, 0, id)", pos="id % 2 * id"
    )
    writer = read_reports(spark, data_dir).write.option("maxRecordsPerFile", 500)
    writer.parquet(input_path := str(tmp_path / "files"))
    original_conf = spark.conf.getAll
    with recorded_tasks(spark) as tasks:
        deduplicated = write_deduplicated(
            spark.read.parquet(input_path), str(tmp_path / "unique")
        )
    unique_key_rows = [(vid, 1, 1) for vid in range(n_rows) if vid % 5]
    hot_key_row = (0, n_rows // 5, n_rows // 10 + 1)
    assert_same_rows(
        deduplicated.select("vid", "n_copies", "n_versions"),
        [hot_key_row, *unique_key_rows],
    )
    assert max(task.scanned + task.received for task in tasks if task.memory) <= 1_500
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "budget", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_merge_corrections_does_not_sort_stored_reports(
    spark, tmp_path, monkeypatch, budget
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    # Every report appears twice, and the first pair has a null vehicle ID.
    fields = {"vid": "nullif(id div 2, 0)", "time_s": "id div 2 % 3 * 3600"}
    reports = read_reports(spark, create_dataset(spark, tmp_path, 6_000, **fields))
    report_store.store_reports(reports, table_dir := str(tmp_path / "table"))
    changes = [(None, 0, False), (1, 3600, False), (2, 7200, True), (3_000, 0, False)]
    corrections = [
        report(
            time,
            vid=vid,
            speed=70,
            correction_id=correction_id,
            issued_s=0,
            retracted=retracted,
        )
        for correction_id, (vid, time, retracted) in enumerate(changes)
    ]
    with session.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report_store.merge_corrections(
            spark.createDataFrame(corrections * 2, CORRECTION_SCHEMA), table_dir
        )
    operators = get_last_plan_operators(spark)
    merged = report_store.stored_reports(spark, table_dir).select(
        "vid", "speed", "correction_id"
    )
    unchanged = [(vid, 60, None) for vid in (None, *range(3, 3_000))] * 2
    assert_same_rows(merged, [(1, 70, 1), (3_000, 70, 3), *unchanged])
    assert "WriteFiles" in operators
    assert "Sort" not in operators
