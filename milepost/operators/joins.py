"""Join helpers for size-checked broadcasts and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

BROADCAST_BYTES = 64 * 2**20
HASHED_ROWS_PER_PARTITION = 1_000_000
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 100_000

_BYTES_PER_FIELD = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame has a flat schema and fits the broadcast limit."""
    row_bytes = lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            return False
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the broadcast limit.

    A larger one falls back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return broadcast(df) if fits_broadcast(df) else df


def shuffle_hash_if_smaller(keys: DataFrame, other: DataFrame) -> DataFrame:
    """Hint materialized, distinct keys as the build side of a shuffle hash join, avoiding a sort.

    The hash table cannot spill. If the keys outnumber the other side's rows, or are too many for
    the session's shuffle partitions, the hint is omitted, leaving a sort-merge join.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_build_rows = min(other.count(), n_partitions * HASHED_ROWS_PER_PARTITION)
    return keys.hint("shuffle_hash") if keys.count() <= max_build_rows else keys


def find_hot_keys(summary: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the summary rows of keys with too many rows for one task, capped for broadcast."""
    hot_keys = summary.filter(col(count_col) > HOT_KEY_ROWS)
    return hot_keys.orderBy(desc(count_col), *keys).limit(MAX_HOT_KEYS)


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, where ``count_col`` is the key's row count.

    A bounded number of the hottest keys use a broadcast join, so their rows are never shuffled.
    The remaining keys, none larger than those, use a shuffle join. Both sides are scanned more
    than once. ``how`` is "inner" or "left".
    """
    keys = list(keys)
    hot_keys = find_hot_keys(summary, keys, count_col)
    remaining_df = df.join(broadcast(hot_keys.select(keys)), keys, "left_anti")
    return df.join(broadcast(hot_keys), keys).unionByName(
        remaining_df.join(summary, keys, how)
    )
