"""Helpers for Spark session setup, temporary config overrides, partition sizing and caching."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS_LOCK = threading.RLock()

_FEWEST_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 20_000_000

# Grouping and then sorting this many rows with a dozen numeric columns takes about 100 MB.
ROWS_PER_SMALL_TASK = 250_000

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one class loader, streams share generated code instead of each compiling its own.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "milepost",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster configuration.

    The library works in any session; the defaults applied here do not affect results.
    """
    conf = {**_SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(name).config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for caches and streaming state, which Spark cannot resize itself.

    Small tables get a few partitions, larger ones get one per core, and the largest get enough to
    bound the number of rows per task.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        2, min(cores, n_rows // _FEWEST_ROWS_PER_TASK), n_rows // _MOST_ROWS_PER_TASK
    )


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily use small scan and shuffle partitions for tasks that buffer all their rows.

    Spark sizes tasks by compressed bytes, which underestimates memory use tenfold for narrow rows.
    A scan is never split more finely than the row groups of its files.
    """
    n_tasks = str(
        max(
            choose_num_partitions(spark, n_rows),
            math.ceil(n_rows / ROWS_PER_SMALL_TASK),
        )
    )
    settings = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Partitions on lost executors are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
