"""A naive Bayes domain classifier for documents, using only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.sources.scratch import materialize

MAX_DOMAINS = 32

# Together with `MAX_DOMAINS`, this caps the broadcast weights table at about 16 MB.
_NUM_FEATURES = 1 << 17
_SMOOTHING = 0.2


def _explode_words(text_col: str) -> Column:
    """Split on each ASCII whitespace character and explode into (position, token) rows."""
    return F.posexplode(
        F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]")
    )


def _hash_feature(word_col: str) -> Column:
    return F.when(
        F.col(word_col) != "",
        F.hash(word_col).bitwiseAND(_NUM_FEATURES - 1).cast("long"),
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with each hashed word's per-domain log likelihoods in `w0`, `w1`, etc."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def fit(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_rows: int = 20_000
    ) -> DomainClassifier:
        """Train on the `text` of up to `max_rows` documents, roughly balanced across domains.

        `labels_df` has `doc_id` and `domain` columns. Labels with nulls are dropped, and a document
        with multiple domains counts towards each. With no labels, the only domain is `unknown`.
        """
        labels_df = materialize(
            labels_df.selectExpr("doc_id", "string(domain) AS domain").dropna()
        )
        domain_counts = dict(
            labels_df.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
        )
        if len(domain_counts) > MAX_DOMAINS:
            raise ValueError(f"there are more than {MAX_DOMAINS} domains")
        domain_counts = domain_counts or {"unknown": 1}
        domain_index = F.array_position(F.lit(list(domain_counts)), F.col("domain")) - 1
        sample_key = F.pmod(
            F.xxhash64("doc_id"), F.lit(list(domain_counts.values()))[F.col("number")]
        )
        sample_df = labels_df.select("doc_id", domain_index.alias("number")).where(
            sample_key < max_rows
        )
        sample_df = sample_df.orderBy(sample_key, "doc_id", "number").limit(max_rows)
        domain_indices = range(len(domain_counts))
        counts_df = materialize(
            docs_df.select("doc_id", "text")
            .join(F.broadcast(sample_df), "doc_id")
            .select("number", _explode_words("text").alias("place", "word"))
            .where("word != ''")
            .groupBy(_hash_feature("word").alias("feature"))
            .agg(
                *(
                    F.count_if(F.col("number") == k).alias(f"n{k}")
                    for k in domain_indices
                )
            )
        )
        n_features, *totals = counts_df.agg(
            F.count("*"), *(F.sum(f"n{k}") for k in domain_indices)
        ).first()
        totals = [total or 1 for total in totals]
        # Add the same probability floor to every domain so that smoothing favours none of them.
        prob_floor = _SMOOTHING / max(n_features, 1)
        weight_exprs = (
            f"float(ln(n{k} / {totals[k]} + {prob_floor}D)) AS w{k}"
            for k in domain_indices
        )
        log_priors = tuple(
            log(count / sum(domain_counts.values())) for count in domain_counts.values()
        )
        return cls(
            tuple(domain_counts),
            log_priors,
            counts_df.selectExpr("feature", *weight_exprs),
        )

    def classify(self, docs_df: DataFrame) -> DataFrame:
        """Return domain probabilities for each distinct `doc_id` and `version` (the text's hash).

        `n_rows` is the number of input rows, `n_tokens` is the word count per row, and `posterior`
        lists the probability of each domain. Words are not independent, so the log likelihood of
        n words is divided by sqrt(n). A text with no words gets the domain priors.
        """
        domain_indices = range(len(self.domains))
        logit_exprs = [
            f"{log_prior}D + coalesce(w{k}, 0) / n_rows / sqrt(greatest(words / n_rows, 1))"
            for k, log_prior in enumerate(self.log_priors)
        ]
        return (
            docs_df.select("doc_id", F.xxhash64("text").alias("version"), "text")
            .select("doc_id", "version", _explode_words("text").alias("place", "word"))
            .withColumn("feature", _hash_feature("word"))
            .join(F.broadcast(self.weights), "feature", "left")
            .groupBy("doc_id", "version")
            .agg(
                F.count_if(F.col("place") == 0).alias("n_rows"),
                F.count("feature").alias("words"),
                *(F.sum(f"w{k}").alias(f"w{k}") for k in domain_indices),
            )
            .withColumn("logits", F.expr(f"array({', '.join(logit_exprs)})"))
            .withColumn(
                "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
            )
            .selectExpr(
                "doc_id",
                "version",
                "n_rows",
                "words div n_rows AS n_tokens",
                "transform(odds, x -> x / aggregate(odds, 0D, (a, b) -> a + b)) AS posterior",
            )
        )
