"""Partition-level reads and upserts for plain Parquet tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.sources import folders
from milepost.sources.sinks import empty_dataframe, read_output, write_table

_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by an integer column. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return read_output(self.spark, self.path, self.schema)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        values = [row[0] for row in df.select(self.partition).distinct().collect()]
        if None in values:
            raise ValueError(f"changes to {self.path} must have a {self.partition}")
        return values

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing files in the rest of the table."""
        paths = [f"{self.path}/{self.partition}={value}" for value in values]
        paths = [path for path in paths if folders.exists(self.spark, path)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def upsert(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_rows, changes)``.

        ``changes`` is read more than once. ``merge_fn`` must return at least one row for each
        affected partition.

        New partitions are written once, staged under ``_pending``, and swapped in by renaming. An
        interrupted swap is completed before the next upsert begins. Replaced partitions are kept
        under ``_retired``, which readers ignore, until the table's owner deletes them.
        """
        self.recover()
        affected_partitions = self.touched_by(changes)
        if not affected_partitions:
            return
        with folders.scratch_folder(self.spark, self._pending) as staging_path:
            merged = merge_fn(self.read_partitions(affected_partitions), changes)
            write_table(merged, staging_path, [self.partition])
            folders.write_marker(self.spark, staging_path, _READY_MARKER)
            self._apply(staging_path)

    def recover(self) -> None:
        """Complete any upsert that was fully staged but not applied."""
        for name in folders.list_subfolders(self.spark, self._pending):
            if folders.exists(self.spark, f"{self._pending}/{name}/{_READY_MARKER}"):
                self._apply(f"{self._pending}/{name}")

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    def _apply(self, staging_path: str) -> None:
        backup_path = f"{self.path}/_retired/{staging_path.rpartition('/')[2]}"
        for name in folders.list_subfolders(self.spark, staging_path):
            partition_path = f"{self.path}/{name}"
            if folders.exists(self.spark, partition_path):
                folders.make_folder(self.spark, backup_path)
                folders.move(self.spark, partition_path, f"{backup_path}/{name}")
            folders.move(self.spark, f"{staging_path}/{name}", partition_path)
        folders.move(
            self.spark,
            f"{staging_path}/{_READY_MARKER}",
            f"{staging_path}/{_APPLIED_MARKER}",
        )
