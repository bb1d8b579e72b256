"""Result container for fitted models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost.sources.sinks import write_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Scored rows and a function that aggregates them into a short summary report."""

    scored: DataFrame
    summarize: Callable[[DataFrame], DataFrame]

    @property
    def report(self) -> DataFrame:
        """Summary of the model's evaluation metrics or findings."""
        return self.summarize(self.scored)

    def publish(self, output_path: str) -> DataFrame:
        """Write the ``scored`` and ``report`` tables, log the report, and return ``scored``."""
        scored = write_table(self.scored, f"{output_path}/scored")
        for row in write_table(
            self.summarize(scored), f"{output_path}/report"
        ).collect():
            _log.info("%s: %s", output_path, row.asDict())
        return scored
