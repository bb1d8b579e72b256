"""Hadoop file system helpers and temporary storage in the shared folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import permutations
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return path


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subfolders, or an empty list if the path is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, source_path = _resolve_filesystem(spark, source)
    if not fs.rename(source_path, _resolve_filesystem(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Atomically write a one-line marker file to a folder."""
    temp_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.writeBytes(f"{name}\n")
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise `ValueError` for equal or nested paths, since overwriting one would destroy another."""
    folders = [qualify_path(spark, path).rstrip("/") + "/" for path in paths if path]
    for inner, outer in permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(
                f"inputs and outputs must not overlap, but {inner} is in {outer}"
            )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, used for data that must survive executor loss.

    In local mode, fall back to a temporary folder if none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='milepost-')}"


def make_work_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted when the application exits."""
    path = make_folder(
        spark, f"{get_shared_folder(spark)}/milepost-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a scratch folder under ``parent`` and delete it if the context exits without error."""
    path = make_folder(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
    yield path
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size.
    """
    spark = df.sparkSession
    path = make_work_folder(spark, label)
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`, which must not be read again.

    Other DataFrames are ignored, so only folders created in this run are ever deleted.
    """
    for df in dfs:
        if path := _MATERIALIZED.pop(df, None):
            fs, hadoop_path = _resolve_filesystem(df.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
