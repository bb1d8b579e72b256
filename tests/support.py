"""Helpers for building small inputs and for comparing results."""

import math
from pathlib import Path

import duckdb

from milepost.road import REPORT_FIELDS
from milepost.sources.tables import FEED_SCHEMA

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "BIGINT[]": "array<bigint>"}
_DEFAULT_REPORT = dict(zip(REPORT_FIELDS, (0, 1, 60, 0, 1, 0, 50, 264000), strict=True))


def report(time_s, **overrides):
    """Build a position report, defaulting to vehicle 1 on segment 50 with no arrival delay."""
    return {
        **_DEFAULT_REPORT,
        "time_s": time_s,
        "received_s": time_s,
        "delivery_no": 0,
        **overrides,
    }


def create_feed_df(spark, reports):
    return spark.createDataFrame(reports, FEED_SCHEMA)


def create_raw_lines_df(spark, lines):
    """Create a DataFrame of numbered raw lines that share one file name."""
    rows = [(line_id, "file.csv", line) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, raw_line string"
    )


def rows_of(df):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def read_csv_lines(folder):
    """Read a folder's CSV part files as plain text and return the sorted lines."""
    files = Path(folder).rglob("part-*.csv")
    return sorted(line for file in files for line in file.read_text().splitlines())


def run_sql(data_dir, statement):
    """Run a statement in DuckDB and return its schema, mapped to Spark types, and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_same_rows(df, expected):
    """Assert that the rows match exactly, ignoring order and floating-point rounding."""
    actual = rows_of(df)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, statement):
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)
    return expected_rows


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row):
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]
