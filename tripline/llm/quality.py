"""Flag documents whose text statistics are outliers for their language and source.

Outlier detection does not threshold individual statistics. A robust mean and covariance are
estimated per language and source, and each document is scored by its Mahalanobis distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    squared_distance,
)
from tripline.llm.text_statistics import COUNT_FIELDS, text_statistics
from tripline.operators.joins import join_small_table
from tripline.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Feature expressions, transformed towards normality, each mapped to the spread considered negligible.
FEATURES = {
    "ln(n_words)": 0.3,
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}

# A document's group keys, most specific first. JSON distinguishes nulls, which `xxhash64` skips.
_GROUP_KEY_EXPRS = (
    "xxhash64(0, to_json(struct(lang, source)))",
    "xxhash64(1, to_json(struct(lang)))",
    "xxhash64(2)",
)


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    min_group_size: int = 100,
    support: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` and these quality columns for each row of `docs`.

    - `base_failed`: the text has fewer than 20 words, or over 30% of them are in repeated windows;
    - `distance`: Mahalanobis distance from the documents that pass the base checks, or null if this
      document fails them;
    - `kept`: the document passes and lies within its group's Gaussian `confidence` ellipsoid.

    A document is compared with its `lang` and `source` group if that has at least `min_group_size`
    passing documents, falling back to its language and then to the whole corpus. A group's estimate
    tolerates an outlier fraction of up to 1 - `support`.

    Texts are not truncated. Null or blank texts have no words and fail. A null language or source
    is treated as a regular value. Ids are only passed through, so they may be null or duplicated,
    and identical rows get identical results. Other columns are ignored. Empty input gives empty
    output.
    """
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    doc_stats = materialize(
        docs.select("doc_id", "lang", "source", text_statistics("text").alias("counts"))
        .selectExpr(
            "doc_id", "counts.*", f"array({', '.join(_GROUP_KEY_EXPRS)}) AS groups"
        )
        .withColumn("base_failed", F.expr(failure_condition))
        .withColumn(
            "vector", F.expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
    )
    passing_docs = doc_stats.where("NOT base_failed")
    group_vectors = passing_docs.select(
        "doc_id", F.explode("groups").alias("grp"), "vector"
    )
    estimates = RobustCovariance(tuple(FEATURES.values()), support).fit(group_vectors)

    candidate_groups = (
        passing_docs.select("groups")
        .distinct()
        .selectExpr("groups", "posexplode(groups)")
    )
    eligible_estimates = estimates.where(
        f"estimate.size >= {min_group_size} OR grp = {_GROUP_KEY_EXPRS[-1]}"
    )
    selected_estimates = materialize(
        join_small_table(
            candidate_groups.toDF("groups", "breadth", "grp"),
            eligible_estimates,
            ["grp"],
        )
        .groupBy(F.col("groups")[0].alias("grp"))
        .agg(F.min_by("estimate", "breadth").alias("estimate"))
    )
    max_distance = chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    return (
        join_small_table(
            doc_stats.withColumn("grp", F.col("groups")[0]),
            selected_estimates,
            ["grp"],
            "left",
        )
        .withColumn("distance", F.sqrt(squared_distance(len(FEATURES))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
        .select(
            "doc_id",
            *COUNT_FIELDS[:-1],
            "base_failed",
            "kept",
            COUNT_FIELDS[-1],
            "distance",
        )
    )
