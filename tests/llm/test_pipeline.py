"""End-to-end pipeline tests that validate each stage's output against its input."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    read_input_rows,
    read_input_texts,
    records,
    with_conflicting_columns,
)
from tests.support import row_multiset, fail_first_task_attempts
from tripline.llm import queries
from tripline.llm.__main__ import main
from tripline.llm.tables import read_corpus_table
from tripline.sources.scratch import materialize


def test_stage_outputs_on_generated_data_and_edge_cases(spark, given_dir):
    docs = read_corpus_table(spark, given_dir, "documents")
    edge_case_rows = [
        (-n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = docs.union(spark.createDataFrame(edge_case_rows, docs.schema))
    docs = with_conflicting_columns(
        docs, "score", "kept", "repeats", "contaminated", "rate"
    )
    dtypes, snapshots = docs.dtypes, [records(docs)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        docs = materialize(stage(spark, docs, given_dir))
        snapshots.append(records(docs))
    raw, non_toxic, near_deduped, suffix_deduped, decontaminated, mixed = (
        [(row["doc_id"], row["text"]) for row in snapshot] for snapshot in snapshots
    )

    dropped_ids = {doc_id for doc_id, _ in Counter(raw) - Counter(non_toxic)}
    assert dropped_ids == set(
        index_by_id(queries.toxicity_scores(spark, given_dir).where("predicted = 1"))
    )
    assert (
        Counter(row[:2] for row in edge_case_rows) <= Counter(non_toxic) < Counter(raw)
    )

    retained_ids = {
        row[0] for row in brute_force.near_copy_groups(non_toxic, 5, 80) if row[3]
    }
    assert (
        Counter(near_deduped)
        == Counter(row for row in non_toxic if row[0] in retained_ids)
        < Counter(non_toxic)
    )

    expected = Counter()
    for (doc_id, text), spans in zip(
        near_deduped, brute_force.repeated_spans(near_deduped, 50)
    ):
        remaining_text = "".join(
            gap.decode(errors="ignore") for gap in brute_force.gaps(text, spans)
        )
        expected[doc_id, remaining_text if spans else text] += bool(
            remaining_text or not spans
        )
    assert Counter(suffix_deduped) == expected != Counter(near_deduped)
    assert all(
        row["n_chars"] == len(row["text"])
        for row in snapshots[3]
        if row["text"] is not None
    )

    benchmark_items = read_input_texts(given_dir, "benchmark")
    overlaps = brute_force.contamination(
        [text for _, text in suffix_deduped], benchmark_items
    )
    assert Counter(decontaminated) == Counter(
        row for row, overlap in zip(suffix_deduped, overlaps) if not overlap[3]
    )
    assert set(mixed) < set(decontaminated) < set(suffix_deduped)
    assert max(row["copy"] for row in snapshots[-1]) > 0


def test_toxicity_stage_matches_labels_on_large_dataset(spark, large_dir):
    docs = read_corpus_table(spark, large_dir, "documents")
    non_toxic_by_id = index_by_id(
        corpus_pipeline.without_toxic(spark, docs, large_dir).select("doc_id")
    )
    labels = read_input_rows(large_dir, "labels")
    assert sum(
        (row["doc_id"] in non_toxic_by_id) == row["toxic"] for row in labels
    ) < 0.02 * len(labels)


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["chat_examples", "--data", small_dir, "--save", str(tmp_path / "examples")])
    saved_df = spark.read.parquet(str(tmp_path / "examples"))
    assert row_multiset(saved_df) == row_multiset(
        queries.chat_examples(spark, small_dir)
    )


def test_pipeline_runs_from_cli(spark, small_dir, tmp_path, capsys):
    corpus_pipeline.main(["--data", small_dir, "--save", str(tmp_path)])
    saved_rows = row_multiset(
        spark.read.parquet(str(tmp_path / "5-mixing")).drop("rate")
    )
    assert saved_rows == row_multiset(
        corpus_pipeline.run(spark, small_dir).drop("rate")
    )
    assert f"mixing: {saved_rows.total():,} rows" in capsys.readouterr().out


def test_handles_empty_inputs(spark, given_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{given_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job", ["repeated_passages", "near_copy_groups", "document_tokens"]
)
def test_task_retries_do_not_change_results(spark, small_dir, monkeypatch, job):
    expected = row_multiset(getattr(queries, job)(spark, small_dir))
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: fail_first_task_attempts(read_parquet(*args)),
    )
    assert row_multiset(getattr(queries, job)(spark, small_dir)) == expected
