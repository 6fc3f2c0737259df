"""Package logger and a helper for logging summary DataFrames."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("meterlake")


def log_rows(title: str, summary_df: DataFrame, level: int = logging.INFO) -> None:
    """Log every row of a summary DataFrame, fetching one partition at a time to the driver."""
    if log.isEnabledFor(level):
        for row in summary_df.toLocalIterator():
            log.log(
                level,
                "%s: %s",
                title,
                " ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )
