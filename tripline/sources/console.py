"""A console sink for monitoring a job on standard output."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Console:
    """A sink that prints lines to stdout, optionally limited to `max_rows` rows per call."""

    max_rows: int | None = None

    def show(self, lines: DataFrame) -> None:
        """Print the non-null text values, one per line. Rows are fetched a partition at a time."""
        if self.max_rows is not None:
            lines = lines.limit(self.max_rows + 1)
        for index, row in enumerate(lines.toLocalIterator()):
            if index == self.max_rows:
                row = [f"(only the first {self.max_rows} rows are shown)"]
            sys.stdout.writelines(f"{text}\n" for text in row if text is not None)
        sys.stdout.flush()
