"""Run pipeline stages sequentially, checkpointing each so that a failed run can resume.

Each stage's output is a plain Parquet directory, renamed to `<number>-<name>` only after the write
completes. A failed write leaves a `_draft-...` staging directory that is never read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripline.llm.tables import read_corpus_table
from tripline.sources.filesystem import Folder
from tripline.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_METADATA_FILE = "_stage.json"


class StageResult(NamedTuple):
    """A stage's name, output path, row count and total text size in UTF-8 bytes."""

    name: str
    path: str
    rows: int
    text_bytes: int


def _write_stage_output(
    docs: DataFrame, output_root: Folder, name: str, input_id: str
) -> None:
    """Write `docs` with metadata recording their size, input lineage and a unique output id."""
    output_id, metrics = uuid4().hex, Observation()
    staging_dir = f"_draft-{output_id}"
    text_bytes = F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("text_bytes")
    docs.observe(metrics, F.count("*").alias("rows"), text_bytes).write.parquet(
        output_root / staging_dir
    )
    output_root.write_text(
        f"{staging_dir}/{_METADATA_FILE}",
        json.dumps(metrics.get | {"origin": input_id, "id": output_id}),
    )
    if not output_root.rename(staging_dir, name):
        raise RuntimeError(f"another job is using {output_root.path}")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the stages on the `documents` table, skipping those already completed in `output_dir`.

    The contents of `data_dir` must not change between attempts. Output built from another data
    directory, or from a stage that has since been rerun, is rejected rather than reused or replaced.
    """
    output_root = Folder(spark, output_dir)
    input_id = data_dir.rstrip("/")
    results = []
    docs = read_corpus_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{number}-{name}"
        if not output_root.exists(stage_dir):
            with scratch_scope(spark):
                _write_stage_output(
                    stage(spark, docs, data_dir), output_root, stage_dir, input_id
                )
        metadata = json.loads(output_root.read_text(f"{stage_dir}/{_METADATA_FILE}"))
        if metadata["origin"] != input_id:
            raise ValueError(
                f"{output_root / stage_dir} was made from other input: choose a new folder"
            )
        results.append(
            StageResult(
                name, output_root / stage_dir, metadata["rows"], metadata["text_bytes"]
            )
        )
        docs = spark.read.parquet(output_root / stage_dir)
        input_id = metadata["id"]
    return results
