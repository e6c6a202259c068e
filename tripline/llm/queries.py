"""Corpus jobs. Each runs one operator with production settings over a whole data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.chat import prefix_examples
from tripline.llm.decontamination import find_contamination
from tripline.llm.domains import DomainClassifier
from tripline.llm.language import LanguageModel
from tripline.llm.mixing import Mixture, plan_mixture
from tripline.llm.near_copies import SimilarityConfig, group_near_duplicates
from tripline.llm.quality import evaluate_quality
from tripline.llm.repeats import find_repeats
from tripline.llm.spans import covered_bytes, remaining_bytes
from tripline.llm.tables import read_corpus_table
from tripline.llm.token_counts import count_tokens
from tripline.llm.toxicity import ToxicityModel
from tripline.llm.url_filter import filter_urls, create_rules_table

LOW_QUALITY = "low_quality"
TRAINING_MIXTURE = Mixture(
    {"en": 0.45, "de": 0.20, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.03}
)
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string falls in `fold`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on `labels.toxic`, holding out the labels in fold 0 of 5 for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier on labelled documents, whose domain is `LOW_QUALITY` or their language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled_docs = docs.select("doc_id", "lang").join(labels, "doc_id")
    return DomainClassifier.fit(
        docs, labelled_docs.select("doc_id", domain.alias("domain"))
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers by language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings; return each document's removal counts and remaining-text hash."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text, spans = F.col("text"), F.col("repeats")
    return find_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        covered_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(text, spans), 256).alias("kept_sha256"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posterior and sampling rate for the training mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mixture(
        docs, train_domain_classifier(spark, data_dir), TRAINING_MIXTURE
    ).drop("version")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matching item ids."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with 85% similarity on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using the URL rules, falling back to the link graph."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_rules_table(spark, URL_RULES),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with all preceding turns as context."""
    return prefix_examples(read_corpus_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out fold 2 of 4 from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 2048-token context length.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = train_toxicity_model(spark, data_dir).score(docs)
    return scores.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


JOBS = (
    quality_outliers,
    repeated_passages,
    mixture_rates,
    benchmark_overlap,
    near_copy_groups,
    url_verdicts,
    chat_examples,
    document_languages,
    document_tokens,
    toxicity_scores,
)
