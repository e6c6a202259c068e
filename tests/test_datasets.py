"""Tests for repartitioning topic files across tasks."""

from __future__ import annotations

import shutil

import pytest

from tests.support import assert_matches_sql
from tripline import jobs
from tripline.sources import datasets


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(datasets, "_PARSE_BYTES", 1_000)


def test_repartitions_only_small_single_file(
    spark, small_dir, tmp_path, tiny_tasks, monkeypatch
):
    path = f"{small_dir}/log_topic.parquet"
    cores = spark.sparkContext.defaultParallelism
    messages = datasets.read_table(spark, small_dir, "log_topic")
    partition_ids = datasets.repartition_small_file(messages, path).selectExpr(
        "spark_partition_id()"
    )
    assert min(cores, 2) <= partition_ids.distinct().count() <= cores
    shutil.copy(path, tmp_path)
    assert datasets.repartition_small_file(messages, str(tmp_path)) is messages
    monkeypatch.setattr(datasets, "_SPLIT_BYTES", 1_000)
    assert datasets.repartition_small_file(messages, path) is messages


@pytest.mark.parametrize(
    "job", ["ingest_logs", "trailing_error_counts", "trailing_alert_monitor"]
)
def test_repartitioning_preserves_results(spark, small_dir, tiny_tasks, job):
    assert_matches_sql(getattr(jobs, job)(spark, small_dir), job, small_dir)
