"""Tests for resuming failed pipeline stages and rejecting results built from different input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import row_multiset
from tripline.llm.stages import run_stages


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    rows = [(1, "één"), (2, None), (3, "three"), (None, "")]
    documents(spark, rows).write.parquet(str(tmp_path / "data" / "documents.parquet"))
    return str(tmp_path / "data"), str(tmp_path / "results")


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.where(condition)


def failing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("arranged by the test").cast("string"))


def test_rerun_skips_completed_stages(spark, folders):
    with pytest.raises(Exception, match="arranged by the test"):
        run_stages(
            spark,
            [("low", make_filter_stage("doc_id < 3")), ("last", failing)],
            *folders,
        )
    stages = [
        ("low", failing),
        ("last", make_filter_stage("doc_id > 1")),
        ("none", make_filter_stage("false")),
    ]
    results = run_stages(spark, stages, *folders)
    assert [(result.rows, result.text_bytes) for result in results] == [
        (2, 5),
        (1, 0),
        (0, 0),
    ]
    assert row_multiset(spark.read.parquet(results[1].path)) == Counter([(2, None)])


def test_rejects_results_built_from_different_input(spark, folders, small_dir):
    passthrough = make_filter_stage("true")
    run_stages(spark, [("first", passthrough), ("last", passthrough)], *folders)
    with pytest.raises(ValueError, match="2-last was made from other input"):
        run_stages(spark, [("another", passthrough), ("last", passthrough)], *folders)
    with pytest.raises(ValueError, match="1-first was made from other input"):
        run_stages(spark, [("first", passthrough)], small_dir, folders[1])
