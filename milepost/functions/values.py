"""Column expressions for sorting, averaging and formatting values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    lit,
    shiftleft,
    when,
)

from milepost.road import VEHICLE_CLASSES


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Build struct fields that sort ascending with nulls last, preserving the column names.

    Taking the minimum of this struct selects one whole row and, unlike a ranking window, allows
    map-side partial aggregation.
    """
    return [
        field
        for name in columns
        for field in (col(name).isNull().alias(f"{name}_is_null"), col(name))
    ]


def pack_sort_key(major: Column, minor: Column) -> Column:
    """Pack two ints into a bigint that sorts by ``major`` (must be non-negative), then ``minor``.

    This lets Spark use hash aggregation, whereas a struct would force sort aggregation.
    """
    return shiftleft(major.cast("bigint"), 32) + minor


def truncated_mean(sum_col: str, count_col: str) -> Column:
    """Compute the mean by integer division, truncating toward zero (71.5 becomes 71)."""
    return call_function("div", col(sum_col), col(count_col))


def bracketed_list(ids_col: str) -> Column:
    """Format an array of IDs as a single CSV-safe field, such as ``[ 1 - 9 - 10 ]``."""
    joined_ids = array_join(col(ids_col).cast("array<string>"), " - ")
    return concat(lit("[ "), joined_ids, lit(" ]"))


def normalize_vehicle_class(class_col: str) -> Column:
    """Map a registry value to a known vehicle class or null, ignoring padding and ASCII case."""
    normalized = lit(None).cast("string")
    for name in VEHICLE_CLASSES:
        normalized = when(col(class_col).rlike(rf"(?i)\A *{name} *\z"), name).otherwise(
            normalized
        )
    return normalized
