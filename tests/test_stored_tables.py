"""Test jobs that write tables: idempotent reruns, out-of-order batches and crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from milepost.jobs import cleaning, deliveries, exit_usage_table, ingest, report_store
from milepost.jobs.section_watch import watch_sections
from milepost.operators import joins
from milepost.plans import amendments
from milepost.plans.amendments import (
    EXIT_LANE_USAGE_INCREMENTAL_SQL,
    REPORT_CORRECTIONS_MERGE_SQL,
)
from milepost.plans.loading import BAD_LINE_QUARANTINE_SQL
from milepost.sources import folders, upsert
from milepost.sources.tables import CORRECTION_SCHEMA, read_reports, read_table
from milepost.sources.text import BadLineError
from tests.support import (
    create_raw_lines_df,
    assert_matches_sql,
    create_feed_df,
    report,
    rows_of,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def test_every_line_is_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "report_lines")
    ingest.ingest_lines(lines_df, str(tmp_path))
    quarantined_df = ingest.quarantined_lines(spark, str(tmp_path))
    assert_matches_sql(quarantined_df, awkward_dir, BAD_LINE_QUARANTINE_SQL)
    loaded_df = ingest.loaded_reports(spark, str(tmp_path)).select("line_id")
    assert rows_of(loaded_df.union(quarantined_df.select("line_id"))) == rows_of(
        lines_df.select("line_id")
    )


def test_second_ingest_overwrites_table_and_quarantine(spark, tmp_path):
    ingest.ingest_lines(
        create_raw_lines_df(spark, ["0,1,1,1,1,1,1,1", "made-up bad line"]),
        str(tmp_path),
    )
    ingest.ingest_lines(create_raw_lines_df(spark, ["-1,2,1,1,1,1,1,1"]), str(tmp_path))
    with pytest.raises(BadLineError):
        ingest.ingest_lines(
            create_raw_lines_df(spark, ["made-up bad line"]), str(tmp_path), strict=True
        )
    assert [path.name for path in tmp_path.glob("outcome=*/*")] == ["hour_start=-3600"]
    assert rows_of(ingest.loaded_reports(spark, str(tmp_path)).select("vid")) == [(2,)]
    assert ingest.quarantined_lines(spark, str(tmp_path)).isEmpty()


def test_invalid_reports_are_quarantined_with_failed_fields(spark, tmp_path):
    reports = [report(0), report(1, speed=101, seg=49), report(2, pos=None), report(-1)]
    cleaning.validate_reports(create_feed_df(spark, reports), str(tmp_path))
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/outcome={outcome}").select(
            "time_s", "failed_fields"
        )
        for outcome in ("accepted", "quarantined")
    )
    assert rows_of(valid_df) == [(0, None)]
    assert rows_of(quarantined_df) == [
        (-1, ["time_s"]),
        (1, ["speed", "seg_pos"]),
        (2, ["pos", "seg_pos"]),
    ]


def test_deduplication_drops_null_keys_and_orders_nulls_last(spark, tmp_path):
    null_keys = [report(0, vid=None), report(None, received_s=0)]
    tied = [report(0, xway=None), report(0, xway=None), report(0, xway=9)]
    resent = [
        report(30, xway=xway, received_s=ts)
        for ts, xway in enumerate([None, None, 0], 30)
    ]
    cases = [
        ([], []),
        (null_keys, []),
        (null_keys + tied + resent, [(0, 9, 0, 3, 2), (30, None, 30, 3, 2)]),
    ]
    for reports, expected in cases:
        deduplicated_df = cleaning.write_deduplicated(
            create_feed_df(spark, reports), str(tmp_path)
        )
        actual_df = deduplicated_df.select(
            "time_s", "xway", "received_s", "n_copies", "n_versions"
        )
        assert rows_of(actual_df) == expected


def test_exported_files_are_partitioned_by_hour_and_sorted_by_time(
    spark, awkward_dir, tmp_path
):
    cleaning.export_reports(create_feed_df(spark, [report(360_000)]), str(tmp_path))
    multi_hour_df = read_reports(spark, awkward_dir).withColumn(
        "time_s", col("time_s") * 7
    )
    cleaning.export_reports(multi_hour_df.repartition(3), str(tmp_path))
    files = list(tmp_path.rglob("part-*.csv"))
    assert len(files) > 60
    assert not (tmp_path / "hour_start=360000").exists()
    for file in files:
        times = [int(line.split(",")[0]) for line in file.read_text().splitlines()]
        assert times == sorted(times)
        assert {f"hour_start={time // 3600 * 3600}" for time in times} == {
            file.parent.name
        }


def test_invalid_sections_are_skipped_with_reason(spark, awkward_dir, tmp_path):
    sections_df = read_table(spark, awkward_dir, "speed_sections")
    watch_sections(create_feed_df(spark, [report(0)]), sections_df, str(tmp_path))
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_sections").select(
        "section_id", "reason"
    )
    assert rows_of(skipped_df) == [
        (6, "empty_window"),
        (7, "empty_window"),
        (8, "missing_argument"),
    ]


@pytest.fixture
def table(spark, awkward_dir, tmp_path):
    report_store.store_reports(read_reports(spark, awkward_dir), str(tmp_path))
    return str(tmp_path)


@pytest.fixture
def corrections(spark, awkward_dir):
    return read_table(spark, awkward_dir, "report_corrections")


def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, table, corrections
):
    for issued_s in (2, 0, 1, 0):
        report_store.merge_corrections(
            corrections.filter(col("issued_s") == issued_s), table
        )
    merged_df = report_store.stored_reports(spark, table)
    assert_matches_sql(merged_df, awkward_dir, REPORT_CORRECTIONS_MERGE_SQL)
    assert assert_matches_sql(
        spark.read.parquet(f"{table}/_rejected").select(corrections.columns),
        awkward_dir,
        "SELECT DISTINCT * FROM report_corrections WHERE vid IS NULL OR time_s IS NULL",
    )


def test_merge_above_broadcast_threshold(
    spark, awkward_dir, table, corrections, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    report_store.merge_corrections(corrections, table)
    merged_df = report_store.stored_reports(spark, table)
    assert_matches_sql(merged_df, awkward_dir, REPORT_CORRECTIONS_MERGE_SQL)


@pytest.mark.parametrize("n_renames", [2, 3])
def test_merge_recovers_from_crash_between_renames(
    spark, awkward_dir, table, corrections, monkeypatch, n_renames
):
    renames = iter([folders.move] * n_renames)

    def crash(*_args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "move", lambda *paths: next(renames, crash)(*paths))
        report_store.merge_corrections(corrections, table)
    report_store.merge_corrections(corrections, table)
    merged_df = report_store.stored_reports(spark, table)
    assert_matches_sql(merged_df, awkward_dir, REPORT_CORRECTIONS_MERGE_SQL)


def test_merge_can_empty_partition_without_rewriting_others(spark, tmp_path):
    report_store.store_reports(
        create_feed_df(spark, [report(0), report(3600)]), str(tmp_path)
    )
    original_files = set(tmp_path.glob("hour_start=3600/*"))
    retraction = {
        "correction_id": 1,
        "issued_s": 0,
        "retracted": True,
        "time_s": 0,
        "vid": 1,
    }
    corrections_df = spark.createDataFrame([retraction], CORRECTION_SCHEMA)
    report_store.merge_corrections(corrections_df, str(tmp_path))
    assert rows_of(
        report_store.stored_reports(spark, str(tmp_path)).select("time_s")
    ) == [(3600,)]
    assert set(tmp_path.glob("hour_start=3600/*")) == original_files


def test_merge_writes_all_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    times = range(0, 40 * 3600, 3600)
    report_store.store_reports(
        create_feed_df(spark, [report(0), report(None, received_s=0)]), str(tmp_path)
    )
    batch = [
        report(time, correction_id=time, issued_s=0, retracted=False) for time in times
    ]
    report_store.merge_corrections(
        spark.createDataFrame(batch, CORRECTION_SCHEMA), str(tmp_path)
    )
    merged_df = report_store.stored_reports(spark, str(tmp_path)).select(
        "time_s", "correction_id"
    )
    assert rows_of(merged_df) == [*((time, time) for time in times), (None, None)]


def test_merge_writes_each_affected_partition_once(table, corrections, monkeypatch):
    original_write_marker = folders.write_marker
    inodes = set()

    def record_staged_inodes(spark, staging_dir, name):
        inodes.update(
            file.stat().st_ino for file in Path(staging_dir).glob("hour_start=*/part-*")
        )
        original_write_marker(spark, staging_dir, name)

    monkeypatch.setattr(folders, "write_marker", record_staged_inodes)
    report_store.merge_corrections(corrections, table)
    assert (
        set()
        < inodes
        <= {file.stat().st_ino for file in Path(table).glob("hour_start=*/*")}
    )


def test_deliveries_are_loaded_exactly_once_after_crashes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash(*_args):
        raise SimulatedCrash

    lines_df = read_table(spark, awkward_dir, "report_lines")
    store_path = str(tmp_path)
    for cutoff, step in enumerate(
        ("_store_new", "update_exit_usage", "_ledger_entries")
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(deliveries, step, crash)
            deliveries.refresh_store(
                lines_df.filter(col("delivery_no") < cutoff), store_path
            )
    for _ in range(2):
        deliveries.refresh_store(lines_df, store_path)
    ledger_df = deliveries.delivery_ledger(spark, store_path)
    entries = assert_matches_sql(
        ledger_df, awkward_dir, amendments.RAW_DELIVERY_REFRESH_SQL
    )
    _, n_unreadable, n_invalid, _, n_stored, *_ = map(sum, zip(*entries, strict=True))
    quarantined_df = spark.read.parquet(f"{store_path}/quarantine").dropna(
        subset=["raw_line", "reason"]
    )
    assert quarantined_df.count() == n_unreadable + n_invalid
    assert spark.read.parquet(f"{store_path}/reports").count() == n_stored


def test_discard_deletes_only_materialized_tables(spark, awkward_dir):
    reports_df = read_reports(spark, awkward_dir)
    materialized_df = folders.materialize(reports_df, "test")
    files = [df.inputFiles()[0] for df in (reports_df, materialized_df)]
    folders.discard(reports_df, materialized_df)
    assert [folders.exists(spark, file) for file in files] == [True, False]


def test_deliveries_are_not_double_counted_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    reports_df = read_reports(spark, awkward_dir)
    path = str(tmp_path)
    original_upsert = upsert.PartitionedTable.upsert

    def crash_before_ledger_update(*args):
        original_upsert(*args)
        raise SimulatedCrash

    exit_usage_table.update_exit_usage(reports_df.filter("delivery_no = 2"), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(upsert.PartitionedTable, "upsert", crash_before_ledger_update)
        exit_usage_table.update_exit_usage(reports_df.filter("delivery_no <= 0"), path)
    assert exit_usage_table.merged_deliveries(spark, path) == [2]
    for _ in range(2):
        exit_usage_table.update_exit_usage(reports_df, path)
    usage_df = exit_usage_table.stored_exit_usage(spark, path)
    assert_matches_sql(usage_df, awkward_dir, EXIT_LANE_USAGE_INCREMENTAL_SQL)
    expected = [
        number for (number,) in rows_of(reports_df.select("delivery_no").distinct())
    ]
    assert exit_usage_table.merged_deliveries(spark, path) == expected


def test_merged_deliveries_are_not_read_again(spark, tmp_path):
    source_path = str(tmp_path / "feed")
    table_path = str(tmp_path / "table")
    for delivery_no in (0, 1):
        df = create_feed_df(
            spark, [report(delivery_no, lane=4, delivery_no=delivery_no)]
        )
        df.write.parquet(source_path, mode="append", partitionBy="delivery_no")
        exit_usage_table.update_exit_usage(
            spark.read.schema(df.schema).parquet(source_path), table_path
        )
        for file in Path(source_path).rglob("part-*"):
            # Deliberately corrupt the file so that reading it again would fail.
            file.write_text("not Parquet")
    assert rows_of(exit_usage_table.stored_exit_usage(spark, table_path)) == [
        (0, 0, 0, 2, 2, 1)
    ]


def test_work_folders_are_created_under_shared_folder(spark):
    assert folders.make_work_folder(spark, "test").startswith(
        folders.get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
