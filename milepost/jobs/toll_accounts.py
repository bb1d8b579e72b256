"""Congestion toll billing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.analytics.tolls import hourly_statements, priced_entries
from milepost.sources.sinks import write_table


def bill_tolls(reports: DataFrame, output_path: str) -> DataFrame:
    """Write the itemised ``charges`` and hourly ``statements`` tables, and return ``statements``.

    Both tables are fully overwritten, so a rerun never double-charges.
    """
    entries = priced_entries(reports)
    write_table(entries.filter(col("toll_cents") > 0), f"{output_path}/charges")
    return write_table(hourly_statements(entries), f"{output_path}/statements")
