"""Tests that job results are unchanged when tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from tests.support import assert_matches_sql, fail_first_task_attempts
from tripline import jobs


@pytest.mark.parametrize(
    "job",
    [
        "trailing_error_counts",
        "retention_cleanup",
        "merge_redelivered_messages",
        "user_sessions",
    ],
)
def test_results_are_unchanged_by_parquet_read_task_retries(
    spark, odd_dir, monkeypatch, job
):
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: fail_first_task_attempts(read_parquet(*args)),
    )
    assert_matches_sql(getattr(jobs, job)(spark, odd_dir), job, odd_dir)
