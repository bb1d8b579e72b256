"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from milepost.llm.arrays import SLICE_BYTES, text_slices
from milepost.sources.folders import materialize

_OVERSAMPLING_FACTOR = 1.25
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 4 MB unless it is already configured.

    Several copies of each batch are held off-heap and in the Python worker, so Spark's default of
    64 MB can run a small executor out of memory.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "4m")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias(column)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Null ids do not belong to any fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def hash_to_unit_interval(*keys: str | Column) -> Column:
    """Hash the keys to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, independent of partitioning.

    Each task pre-filters its rows, so the amount collected does not grow with the number of tasks.
    """
    fraction = _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return (
        df.filter(hash_to_unit_interval(key) < fraction)
        .orderBy(hash_to_unit_interval(key), *df.columns)
        .limit(max_rows)
    )


def with_text_fields(
    df: DataFrame,
    compute_fields: Callable[[pa.Array], dict[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``compute_fields`` derives from ``text``.

    Only the text column is sent to the Python worker, which processes it in size-bounded slices.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            compute_fields(texts[text_slice])
            for text_slice in text_slices(texts, slice_bytes)
        ]
        return pa.concat_batches(
            [pa.record_batch(result) for result in results]
        ).to_struct_array()

    set_default_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    fields_udf = arrow_udf(process_batch, schema).asNondeterministic()
    passthrough_columns = df.drop(*fields_udf.returnType.names).columns
    packed = df.select(
        as_struct(passthrough_columns).alias("kept"),
        fields_udf(text_or_empty()).alias("derived"),
    )
    return packed.select("kept.*", "derived.*")


def materialize_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize ``df`` with a unique ``id_column`` to distinguish duplicate rows and null ids."""
    return materialize(
        df.withColumn(id_column, monotonically_increasing_id()), id_column
    )


def as_struct(column_names: list[str]) -> Column:
    """Pack arbitrarily named columns into a struct to avoid collisions with temporary columns."""
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in column_names))
