"""Lexicon-based toxicity scoring that tolerates misspellings.

The lexicon holds words and stems that distinguish toxic documents from clean ones, plus any seed
terms. Levenshtein automata match misspellings, the context of each match separates quotation from
abuse, and a logistic regression converts the weighted matches into a score.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.abuse import (
    STEM_MARK,
    Lexicon,
    TokenizedBatch,
    abuse_log_odds,
    is_abusive,
    misspelling_distances,
)
from tripline.llm.arrays import to_list_array
from tripline.llm.columns import with_struct_fields
from tripline.llm.lexicon import MAX_TERM_CHARS, NO_MATCH, Trie
from tripline.llm.memory import Batches, map_batches
from tripline.llm.near_copies import SimilarityConfig, approx_deduplicate_ids
from tripline.llm.texts import make_batched_udf, text_batch_slices
from tripline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_BATCH_BYTES = 4 << 20
# Mean and variance of the Gaussian prior on the feature weights and intercept.
_PRIOR = np.array([2.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, -3.0])
_PRIOR_VARIANCE = 4.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with a Gaussian prior, using Newton's method with step halving."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = _PRIOR

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (inputs @ candidate)).sum()
        return log_loss + np.square(candidate - _PRIOR).sum() / (2 * _PRIOR_VARIANCE)

    for _ in range(50):
        probabilities = _sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (probabilities - labels) + (weights - _PRIOR) / _PRIOR_VARIANCE
        )
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.solve(
            hessian + np.eye(len(weights)) / _PRIOR_VARIANCE, gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _learn_lexicon(
    examples: DataFrame,
    toxic_fraction: float,
    seed_terms: Collection[str],
    max_terms: int,
) -> Lexicon:
    """Learn the top `max_terms` terms from labelled texts, plus their most common fuzzy matches."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
                tokenized = TokenizedBatch(batch["text"][row_slice])
                yield from tokenized.document_counts(
                    batch["toxic"][row_slice].to_numpy()
                )

    counts = materialize(
        map_batches(examples, count_words, "word string, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    is_stem = F.col("word").endswith(STEM_MARK)
    terms = (
        counts.where(is_abusive(toxic, clean, is_stem, toxic_fraction))
        .where(F.length("word") <= MAX_TERM_CHARS)
        .orderBy(F.desc(abuse_log_odds(toxic, clean, toxic_fraction)), "word")
        .limit(max_terms)
        .toArrow()
    )
    trie = Trie(
        [
            *seed_terms,
            *(x for x in terms["word"].to_pylist() if not x.endswith(STEM_MARK)),
        ]
    )

    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        return pa.array(misspelling_distances(trie, words) < NO_MATCH)

    fuzzy_matches = (
        counts.where(~is_stem & F.arrow_udf(is_fuzzy_match, "boolean")("word"))
        .orderBy(F.desc("clean"), "word")
        .limit(20 * max_terms)
        .toArrow()
    )
    return Lexicon(
        trie, pa.concat_tables([terms, fuzzy_matches]), seed_terms, toxic_fraction
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its logistic regression weights, with the intercept last."""

    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        terms: Collection[str] = (),
        max_rows: int = 40_000,
        max_terms: int = 5_000,
    ) -> ToxicityModel:
        """Train on the `text` of up to `max_rows` labelled documents, sampled by hash.

        `labels` has `doc_id` and `toxic` (0 or 1). Nulls are dropped, and conflicting labels resolve
        to toxic. Documents are deduplicated by id and by similarity, since every word of a
        near-duplicate would otherwise look like an abusive term. `terms` are treated as abusive
        regardless of the labels; with no labels, they are scored using the prior weights.
        """
        labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        sampled_labels = (
            labels.where(
                F.pmod(F.xxhash64("doc_id"), max(labels.count(), 1)) < max_rows
            )
            .groupBy("doc_id")
            .agg(F.expr("int(max(int(toxic)) > 0) AS toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
        )
        seed_terms = TokenizedBatch(
            pa.array(list(terms), pa.string())
        ).vocabulary.to_pylist()
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        with scratch_scope(docs.sparkSession):
            labelled_df = materialize(
                docs.select("doc_id", "text")
                .join(F.broadcast(sampled_labels), "doc_id")
                .repartition(num_partitions, "doc_id")
                .groupBy("doc_id", "toxic")
                .agg(F.max("text").alias("text"))
            )
            deduplicated_ids = F.broadcast(
                approx_deduplicate_ids(labelled_df, SimilarityConfig())
            )
            examples, (num_examples, num_toxic) = materialize_with_metrics(
                labelled_df.join(deduplicated_ids, "doc_id", "semi"),
                F.count("*"),
                F.sum("toxic"),
            )
            toxic_fraction = min(((num_toxic or 0) + 1) / (num_examples + 2), 0.5)
            lexicon = _learn_lexicon(examples, toxic_fraction, seed_terms, max_terms)

            def extract_leave_one_out_features(
                texts: pa.Array, batch_labels: pa.Array
            ) -> dict:
                features = lexicon.features(texts, batch_labels.to_numpy())
                return {"x": to_list_array(features.ravel(), np.full(*features.shape))}

            features_udf = make_batched_udf(
                extract_leave_one_out_features, "x array<double>", _BATCH_BYTES
            )
            features_df = examples.select(
                "doc_id", features_udf("text", "toxic").x.alias("x"), "toxic"
            )
            table = features_df.toArrow().sort_by("doc_id")
        features = (
            table["x"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(num_examples, len(_PRIOR) - 1)
        )
        return cls(lexicon, _fit_weights(features, table["toxic"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score` (0 to 1) and `predicted` (1 if `score` >= 0.5, else 0).

        Both depend only on the full `text`, so ids, duplicate rows and other columns have no
        effect. Null or empty text scores the same as any text with no matching terms.
        """
        return with_struct_fields(docs, self._verdict())

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be non-toxic, with their columns unchanged."""
        return docs.where(self._verdict().predicted == 0)

    def _verdict(self) -> Column:
        lexicon, weights = self.lexicon, self.weights

        def predict(texts: pa.Array) -> dict:
            scores = _sigmoid(lexicon.features(texts) @ weights[:-1] + weights[-1])
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return make_batched_udf(predict, "score double, predicted int", _BATCH_BYTES)(
            "text"
        )
