"""Batch sinks. Each overwrites any existing output at its path."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from milepost.session import session_settings
from milepost.sources.folders import exists

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# By default a task sorts all its rows by partition before writing. With concurrent writers it keeps
# one file open per partition instead, and sorts the remaining rows only after reaching this limit.
DIRECT_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of headerless, unquoted CSV files in column order, and read it back."""
    df.write.csv(path, mode="overwrite", header=False)
    return read_output(df.sparkSession, path, df.schema, "csv")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back."""
    spark = df.sparkSession
    writer = df.write.option("partitionOverwriteMode", "static")
    settings = {
        key: spark.conf.get(key, None) or value for key, value in DIRECT_WRITES.items()
    }
    with session_settings(spark, settings) if partition_by else nullcontext():
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_output(spark, path, df.schema)


def read_output(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read only the columns in ``schema``, or return an empty DataFrame if the path is missing."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    return reader.load(path, file_format).select(schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def rejects_folder(output_path: str) -> str:
    """Return the default folder for rejected input, which readers of the output ignore."""
    return f"{output_path}/_rejected"


def outcome_column(is_accepted: Column) -> Column:
    """Build the ``outcome`` partition column used by `write_by_outcome`."""
    return when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("outcome")


def write_by_outcome(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the ``outcome=accepted`` and ``outcome=quarantined`` partitions under one folder.

    Both are written in a single pass and commit, so they always come from the same run.
    """
    write_table(df, path, ["outcome", *partition_by])


def read_outcome(
    spark: SparkSession, path: str, outcome: str, schema: StructType | str
) -> DataFrame:
    """Read one of the two outcome partitions written by `write_by_outcome`."""
    return read_output(spark, f"{path}/outcome={outcome}", schema)
