"""Shared options, sources and lifecycle management for streaming jobs."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from milepost.session import session_settings
from milepost.sources import folders
from milepost.sources.sinks import DIRECT_WRITES, write_table
from milepost.sources.tables import FEED_SCHEMA
from milepost.sources.text import select_lines

_log = logging.getLogger(__name__)

_END_MARKER = "end"
# By default Spark silently skips a file that is over a week older than the newest it has seen.
_MAX_FILE_AGE = "36500000d"
_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with the number of vehicles on the road, so it is stored off-heap in RocksDB.
_STATE_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A plain rename is atomic on a mounted file system, where the default checkpoint file manager
# would spawn a process for each rename.
_MOUNTED_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        checkpoint: Folder on shared storage for progress and state; must be unique to the job.
        lateness_seconds: Watermark delay: how long a window stays open after event time passes its
            end. Later reports for it are dropped. None keeps all windows open until input ends.
        state_partitions: Number of state store partitions; fixed by the first run.
            None uses the session's number of shuffle partitions.
        max_files_per_batch: Maximum number of files per micro-batch, processed oldest first.
        sort_partitions: Number of partitions per micro-batch for jobs that sort reports; may
            change between runs. None sorts within the input partitions, which suits small
            micro-batches.
    """

    checkpoint: str
    lateness_seconds: int | None = 0
    state_partitions: int | None = None
    max_files_per_batch: int | None = None
    sort_partitions: int | None = None

    @property
    def end_folder(self) -> str:
        """The folder where the end-of-input marker file is written."""
        return f"{self.checkpoint}/end-of-input"


def read_parquet_stream(
    spark: SparkSession, path: str, options: StreamOptions, schema: str = FEED_SCHEMA
) -> DataFrame:
    """Stream Parquet files arriving under a folder, using the report feed schema by default."""
    return _build_stream_reader(spark, options).schema(schema).parquet(path)


def read_line_stream(
    spark: SparkSession, path: str, options: StreamOptions, *extra_cols: Column
) -> DataFrame:
    """Stream lines from raw report files arriving under a folder."""
    return select_lines(_build_stream_reader(spark, options).text(path), *extra_cols)


def _build_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if options.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.max_files_per_batch)
    return reader


def build_append_writer(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Build a writer that appends finalized rows to a folder exactly once."""
    return df.writeStream.format(file_format).option("path", path)


def batch_folder(path: str, batch_id: int) -> str:
    """Return the subfolder that a micro-batch overwrites, which makes retries idempotent."""
    return f"{path}/batch={batch_id}"


def materialize_batch(batch_df: DataFrame, options: StreamOptions) -> DataFrame:
    """Materialize a micro-batch in the checkpoint folder to avoid recomputing it on each read."""
    return write_table(batch_df, f"{options.checkpoint}/current-batch")


@dataclass(frozen=True)
class StreamJob:
    """One or more named streaming queries that start, stop and finish together."""

    spark: SparkSession
    options: StreamOptions
    writers: Mapping[str, DataStreamWriter]
    settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> None:
        """Process all available input, write the finalized results, and stop."""
        self._require_open()
        self._drain()

    def finish(self) -> None:
        """Signal the end of input, process the remaining files and close all open windows.

        This advances the watermark irreversibly. If interrupted, call it again.
        """
        if not self._has_ended():
            if self.options.max_files_per_batch:
                # Drain the backlog first, or the end marker would be read before the queued files.
                self.without_idle_batches()._drain()
            folders.write_marker(self.spark, self.options.end_folder, _END_MARKER)
        self._drain()

    def follow(self, interval: str = "10 seconds") -> None:
        """Process files as they arrive, until the application is stopped or a query fails."""
        with self.running(interval) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                continue

    @contextmanager
    def running(self, interval: str = "0 seconds") -> Iterator[list[StreamingQuery]]:
        """Run the queries in the background until the context exits."""
        self._require_open()
        with self._started(processingTime=interval) as queries:
            yield queries

    def without_idle_batches(self) -> "StreamJob":
        """Return a copy of the job with no-data micro-batches disabled.

        Use this when more input follows immediately and will close the same windows anyway.
        """
        settings = {
            **self.settings,
            f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false",
        }
        return replace(self, settings=settings)

    def _drain(self) -> None:
        with self._started(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    @contextmanager
    def _started(self, **trigger: str | bool) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            # Each query copies the settings on start, so the session's can be restored immediately.
            with session_settings(self.spark, self._all_settings()):
                for name, writer in self.writers.items():
                    checkpoint = f"{self.options.checkpoint}/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()
                _warn_of_late_rows(query)

    def _all_settings(self) -> dict[str, str]:
        defaults = _STATE_DEFAULTS | DIRECT_WRITES
        if folders.qualify_path(self.spark, self.options.checkpoint).startswith(
            "file:"
        ):
            defaults |= _MOUNTED_DEFAULTS
        conf = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        if self.options.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.options.state_partitions)
        return conf | dict(self.settings)

    def _has_ended(self) -> bool:
        return folders.exists(self.spark, f"{self.options.end_folder}/{_END_MARKER}")

    def _require_open(self) -> None:
        if self._has_ended():
            raise RuntimeError(
                f"the stream at {self.options.checkpoint} has been finished"
            )


def _warn_of_late_rows(query: StreamingQuery) -> None:
    n_dropped = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if n_dropped:
        _log.warning(
            "reports came too late: %d partial results were dropped", n_dropped
        )
