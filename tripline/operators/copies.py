"""Row replication based on a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row `count_col` times, splitting counts above `chunk` across tasks."""
    chunked = (
        df.where(F.col(count_col) > chunk)
        .withColumn(
            "_left", F.explode(F.sequence(F.col(count_col), F.lit(1), F.lit(-chunk)))
        )
        .repartition("_left", *df.columns)
        .withColumn(count_col, F.least("_left", F.lit(chunk)))
        .drop("_left")
    )
    combined = df.where(F.col(count_col).between(1, chunk)).unionByName(chunked)
    return combined.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), count_col))
    ).drop(count_col)
