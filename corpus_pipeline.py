"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the previous stage's output, which is materialized as Parquet before the next
stage starts. All stages except the last preserve the input schema. Models are trained on the
documents and labels in the data directory, which also contains the benchmark.

Every stage accepts nulls in any column and texts of any length, and passes extra columns through.
Identical rows are kept or dropped together, and a row with a null id never counts as a duplicate.

When run as a script, it saves each stage's output to a directory and resumes from it after failure.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.decontamination import drop_contaminated
from tripline.llm.mixing import sample_mixture
from tripline.llm.near_copies import SimilarityConfig, drop_near_duplicates
from tripline.llm.queries import (
    TRAINING_MIXTURE,
    train_domain_classifier,
    train_toxicity_model,
)
from tripline.llm.repeats import remove_repeats
from tripline.llm.stages import run_stages
from tripline.llm.tables import read_corpus_table
from tripline.session import build_session
from tripline.sources.scratch import scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents match at 80% or higher Jaccard similarity of five-word shingles. Blank texts are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and drop documents emptied as a result.

    `n_chars` is recomputed from the remaining text, or left unchanged where the text is null.
    """
    deduped_df = remove_repeats(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    text_length = F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero or more times to match the training mixture."""
    return sample_mixture(
        docs, train_domain_classifier(spark, sf_dir), TRAINING_MIXTURE
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("suffix_dedup", without_repeats),
    ("decontamination", without_contaminated),
    ("mixing", mixed),
]


def _apply_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Apply the first `num_stages` stages, freeing each one's input once its output is written."""
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with scratch_scope(spark) as materialize_output:
        return materialize_output(
            stage(spark, _apply_stages(spark, sf_dir, num_stages - 1), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. Empty input produces empty output."""
    return _apply_stages(spark, sf_dir, len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Run any pending stages and print a summary of each stage's output."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--save", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for result in run_stages(spark, STAGES, args.data, args.save):
        print(
            f"{result.name}: {result.rows:,} rows, {result.text_bytes:,} bytes, in {result.path}"
        )


if __name__ == "__main__":
    main()
