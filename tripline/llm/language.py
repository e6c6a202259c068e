"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import lengths_to_segment_ids, concat_ranges
from tripline.llm.byte_cnn import KERNEL_WIDTHS, WINDOW_BYTES, ByteCNN, extract_windows
from tripline.llm.columns import with_struct_fields
from tripline.llm.texts import TextBatch, make_batched_udf
from tripline.operators.joins import join_small_table
from tripline.sources.scratch import materialize

UNDETERMINED = "und"

_EXCERPT_CHARS = 1_000
_TRAINING_BATCH_SIZE = 64
# Overlap the windows just enough for every filter to cover each position of a text once.
_STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1
_INFERENCE_BATCH_SIZE = 512


def _has_letter(col_name: str) -> Column:
    return F.col(col_name).rlike(r"\p{L}")


def _sample_excerpts(
    labelled: DataFrame, rows_per_language: int, max_rows: int
) -> pa.Table:
    """Sample about `rows_per_language` distinct texts per language, excerpted at random offsets."""
    labelled = labelled.selectExpr("string(lang) AS lang", "text").dropna(subset="lang")
    lang_counts = materialize(labelled.groupBy("lang").count())
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), max_offset + 1) + 1, _EXCERPT_CHARS
    )
    return (
        join_small_table(labelled, lang_counts, ["lang"])
        .withColumn("draw", F.pmod(F.xxhash64("text"), F.col("count")))
        .where((F.col("draw") < rows_per_language) & _has_letter("text"))
        .select("draw", "lang", excerpt.alias("text"))
        .distinct()
        .orderBy("draw", "lang", "text")
        .limit(max_rows)
        .toArrow()
    )


def _training_batches(
    texts: TextBatch, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows. Half are truncated to mimic short texts."""
    weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(len(texts), _TRAINING_BATCH_SIZE, p=weights / weights.sum())
        lengths = np.minimum(rng.integers(6, 2 * WINDOW_BYTES, len(rows)), WINDOW_BYTES)
        lengths = np.minimum(lengths, texts.lengths[rows])
        starts = texts.starts[rows] + rng.integers(texts.lengths[rows] - lengths + 1)
        yield extract_windows(texts.octets, starts, starts + lengths), labels[rows]


def _predict(languages: tuple[str, ...], network: ByteCNN, column: pa.Array) -> dict:
    texts = TextBatch(column)
    class_names = pa.array([UNDETERMINED, *languages])
    scores = np.zeros((len(texts), len(class_names)))
    window_counts = -(-texts.lengths // _STRIDE) * bool(languages)
    text_ids = lengths_to_segment_ids(window_counts)
    starts = texts.starts[text_ids] + _STRIDE * concat_ranges(0, window_counts)
    ends = texts.ends[text_ids]
    weights = np.minimum(ends - starts, _STRIDE) / texts.lengths[text_ids]
    for offset in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch = slice(offset, offset + _INFERENCE_BATCH_SIZE)
        probs = network.predict(
            extract_windows(texts.octets, starts[batch], ends[batch])
        )
        np.add.at(scores[:, 1:], text_ids[batch], probs * weights[batch, None])
    predictions = class_names.take(scores.argmax(axis=1))
    return {"lang_pred": predictions, "score": scores.max(axis=1).clip(0, 1)}


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one class for each entry in `languages`."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        rows_per_language: int = 1_000,
        max_rows: int = 30_000,
        steps_per_language: int = 125,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on a sample of the `text` and `lang` columns.

        The sample has about `rows_per_language` rows per language and at most `max_rows` in total.
        Rows with a null label or no letters are dropped. If none remain, the model has no
        languages.
        """
        sample = _sample_excerpts(labelled, rows_per_language, max_rows)
        if not len(sample):
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(seed)
        network = ByteCNN.untrained(len(languages), rng)
        batches = _training_batches(
            TextBatch(sample["text"].combine_chunks()), labels, rng
        )
        network.train(
            batches, np.linspace(0.02, 0.001, steps_per_language * len(languages))
        )
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of `text`, adding or replacing `lang_pred` and `score`.

        The full text is split into windows. The score is the predicted language's mean probability
        across windows, weighted by byte length. Ties are broken by language name. Texts that are
        null or have no letters get `und` and 0, as do all texts if the model has no languages. Rows
        are scored independently, so IDs, duplicates and other columns have no effect.
        """
        predict_batch = partial(_predict, self.languages, self.network)
        predict_udf = make_batched_udf(predict_batch, "lang_pred string, score double")
        return with_struct_fields(
            docs, predict_udf(F.when(_has_letter("text"), F.col("text")))
        )
