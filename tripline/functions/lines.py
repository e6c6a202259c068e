"""Formatting of status and alert lines. Log scrapers depend on the exact text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.times import MINUTE, format_precise_time

# Templates for each line type; {} is a value placeholder.
BATCH_STATUS_TEMPLATE = "Batch ID: {}, ERROR count: {}"
BATCH_ALERT_TEMPLATE = "ALERT! {} ERROR logs detected!"
WINDOW_STATUS_TEMPLATE = "Total ERROR logs in the last {} minutes: {}"
WINDOW_ALERT_TEMPLATE = (
    "ALERT! {} ERROR logs detected in the last {} minutes. Timestamp: {}"
)
PRODUCED_PREFIX = "Produced:"


def format_template(template: str, *cols: Column | str) -> Column:
    """Fill each `{}` in `template` with a column value. Return null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for col, literal in zip(cols, literals, strict=True):
        parts += [
            (F.col(col) if isinstance(col, str) else col).cast("string"),
            F.lit(literal),
        ]
    return F.concat(*parts)


def batch_status_line() -> Column:
    """Format the batch status line from `batch_id` and `error_count`."""
    return format_template(BATCH_STATUS_TEMPLATE, "batch_id", "error_count")


def batch_alert_line() -> Column:
    """Format the batch alert line from `error_count`."""
    return format_template(BATCH_ALERT_TEMPLATE, "error_count")


def window_status_line(window_seconds: int) -> Column:
    """Format the window status line from `error_count`, with the duration in whole minutes."""
    return format_template(
        WINDOW_STATUS_TEMPLATE, F.lit(window_seconds // MINUTE), "error_count"
    )


def window_alert_line(window_seconds: int, evaluated_at: Column | str) -> Column:
    """Format the window alert line from `error_count` and the evaluation timestamp."""
    minutes = F.lit(window_seconds // MINUTE)
    return format_template(
        WINDOW_ALERT_TEMPLATE, "error_count", minutes, format_precise_time(evaluated_at)
    )
