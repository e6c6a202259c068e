"""Predicates on `log_level`. Values are not trimmed, and a null level yields false, never null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

INFO, WARNING, ERROR = "INFO", "WARNING", "ERROR"


def has_exact_level(level: str) -> Column:
    """Match `level` case-sensitively, as batch alerts do."""
    return F.col("log_level").eqNullSafe(level)


def has_level(level: str) -> Column:
    """Match `level` case-insensitively, as trailing-window alerts do."""
    return F.upper("log_level").eqNullSafe(level.upper())


def is_error() -> Column:
    """Match the ERROR level case-insensitively."""
    return has_level(ERROR)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
