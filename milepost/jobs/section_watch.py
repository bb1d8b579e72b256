"""Detect speeders across a table of monitored sections."""

import logging

from pyspark.sql import DataFrame

from milepost.analytics.speeding import multi_section_speeders, skipped_sections
from milepost.sources.sinks import write_table

_log = logging.getLogger(__name__)


def watch_sections(
    reports: DataFrame, sections: DataFrame, output_path: str
) -> DataFrame:
    """Write the ``speeders`` and ``skipped_sections`` tables, and return ``speeders``."""
    skipped_path = f"{output_path}/skipped_sections"
    n_skipped = write_table(skipped_sections(sections), skipped_path).count()
    if n_skipped:
        _log.warning(
            "%d sections have bad arguments and are listed in %s",
            n_skipped,
            skipped_path,
        )
    return write_table(
        multi_section_speeders(reports, sections), f"{output_path}/speeders"
    )
