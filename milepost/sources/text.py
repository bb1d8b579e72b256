"""Read, write and parse raw report files: headerless text with one report per line."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from milepost.functions.lines import LineLayout, split_fields
from milepost.operators.joins import broadcast_if_small
from milepost.sources.folders import materialize

_BAD_LINE_MESSAGE = "unreadable line in %s: '%s'"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_IDS_PER_TASK = 2**33


class BadLineError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


def select_lines(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``file_name`` and ``raw_line`` from a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("raw_line"),
        *extra_cols
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, a glob, or all files under a folder."""
    return select_lines(spark.read.text(path, recursiveFileLookup=True))


def split_start() -> Column:
    """Return the ``split`` column: the byte offset that identifies each input split of a file."""
    return col("_metadata.file_block_start").alias("split")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based ``line_id`` within each file."""
    lines = select_lines(spark.read.text(path, recursiveFileLookup=True), split_start())
    return number_lines(lines, lambda offsets: materialize(offsets, "line-offsets"))


def number_lines(
    raw_lines: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``split`` with a per-file ``line_id``. The input must come directly from the scan.

    Large files stay split across tasks: a first pass counts the lines in each split to compute its
    starting offset. ``materialize_fn`` stores those offsets for the second pass.
    """
    lines = raw_lines.withColumn("row_id", monotonically_increasing_id())
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            "file_name", "split", (running_total - col("last_row_id")).alias("offset")
        )
    )
    return lines.join(
        broadcast_if_small(materialize_fn(offsets)), ["file_name", "split"]
    ).select((col("row_id") + col("offset")).alias("line_id"), "file_name", "raw_line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write archived lines to a new folder of text files so that they round-trip unchanged.

    Text readers strip a byte-order mark (BOM) at the start of a file, so an extra BOM is prepended
    when a file's first line starts with one.
    """
    line = col("raw_line")
    is_first_line = monotonically_increasing_id() % _IDS_PER_TASK == 0
    with_extra_bom = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    lines.select(with_extra_bom.otherwise(line)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def parse_lines(
    lines: DataFrame, layout: LineLayout, strict: bool = False
) -> DataFrame:
    """Add a ``readable`` flag and the layout's typed fields, which are null for malformed lines.

    With ``strict``, a malformed line fails the task instead.
    """
    line = col("raw_line")
    tokens = when(layout.accepts(line), split_fields(line))
    if strict:
        tokens = tokens.otherwise(
            raise_error(format_string(_BAD_LINE_MESSAGE, "file_name", line))
        )
    # The explode blocks predicate pushdown, so each line is validated and split only once,
    # no matter how many of its fields are used in downstream filters.
    return (
        lines.withColumn("texts", explode(array(tokens)))
        .withColumns({"readable": isnotnull("texts"), **layout.values("texts")})
        .drop("texts")
    )


def filter_bad_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Return the lines that are missing any of the layout's fields."""
    return lines.filter(~layout.accepts(col("raw_line")))


def raise_on_bad_lines(bad_lines: DataFrame) -> None:
    """Raise `BadLineError` with an example line if ``bad_lines`` is not empty."""
    example = bad_lines.select("file_name", "raw_line").first()
    if example is not None:
        raise BadLineError(_BAD_LINE_MESSAGE % tuple(example))
