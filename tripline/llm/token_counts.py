"""Count tokens per document without materializing token sequences.

A document's token count is the sum of frequency times piece count over its distinct pre-tokens.
Piece counts are computed once per distinct pre-token in the corpus and joined to the frequencies.

The join has two paths. The most common pre-tokens would be hot keys and dominate the shuffle, so a
bounded lookup table is shipped to the tasks for a map-side join and sum. The rest use a shuffle
join, salted for pre-tokens that are common but too long for the table, such as horizontal rules.
Common pre-tokens are estimated from a sample; the choice never affects the counts.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.arrays import to_list_array, to_struct_array
from tripline.llm.memory import Batches, map_batches
from tripline.llm.pre_tokens import PreTokenizer
from tripline.llm.sentence_pieces import WordSplitter
from tripline.llm.texts import make_batched_udf, text_batch_slices
from tripline.operators.joins import salted_join
from tripline.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
_SAMPLE_ROWS = 20_000
_MAX_COMMON_BYTES = 32

Splitter = PreTokenizer | WordSplitter


def load_splitter(tokenizer_file: str) -> Splitter:
    """Load a splitter from a SentencePiece `.model` file or a `tokenizers` JSON file."""
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        return WordSplitter(path.read_bytes())
    return PreTokenizer(path.read_text(encoding="utf-8"))


def _piece_count(splitter: Splitter) -> Column:
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return splitter.count_pieces(pre_tokens)

    return F.arrow_udf(count_pieces, "int")("pre_token").alias("pieces")


def _common_pre_tokens(docs: DataFrame, splitter: Splitter, limit: int) -> pa.Table:
    """Return the top `limit` short pre-tokens by sampled document frequency, with `pieces`."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], _BATCH_BYTES):
                pre_tokens, _, pre_token_ids, _ = splitter.frequencies(
                    batch["text"][row_slice]
                )
                yield pa.record_batch(
                    {"pre_token": pre_tokens, "holders": np.bincount(pre_token_ids)}
                )

    top_pre_tokens = (
        docs.select("text")
        .sample(min(1.0, _SAMPLE_ROWS / max(docs.count(), 1)), seed=0)
        .transform(
            map_batches, count_doc_frequencies, "pre_token string, holders bigint"
        )
        .where(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("holders").alias("holders"))
        .where("holders > 1")
        .withColumn("pieces", _piece_count(splitter))
        .orderBy(F.desc("holders"), "pre_token")
        .limit(limit)
    )
    return top_pre_tokens.toArrow()


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_lookup_size: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row of `docs`.

    Counts match the `tokenizers` library for a JSON file, or `sentencepiece` for a `.model` file,
    without added special tokens, truncation or padding. The file is read on the driver, so executors
    do not need it. `max_lookup_size` caps the rows in the lookup table shipped to the tasks.

    Texts are counted in full, and nulls are treated as empty. Ids are passed through, so they may be
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    splitter = load_splitter(tokenizer_file)
    lookup = _common_pre_tokens(docs, splitter, max_lookup_size)
    lookup_keys = lookup["pre_token"].combine_chunks()
    lookup_pieces = lookup["pieces"].combine_chunks()

    def join_common(column: pa.Array) -> dict:
        pre_tokens, text_ids, pre_token_ids, frequencies = splitter.frequencies(column)
        piece_counts = (
            lookup_pieces.take(pc.index_in(pre_tokens, lookup_keys))
            .fill_null(-1)
            .to_numpy()[pre_token_ids]
        )
        misses = np.flatnonzero(piece_counts < 0)
        unmatched = to_struct_array(
            pre_token=pre_tokens.take(pre_token_ids[misses]),
            frequency=frequencies[misses],
        )
        return {
            "tokens": np.bincount(
                text_ids, frequencies * np.maximum(piece_counts, 0), len(column)
            ),
            "rest": to_list_array(
                unmatched, np.bincount(text_ids[misses], minlength=len(column))
            ),
        }

    schema = "tokens bigint, rest array<struct<pre_token: string, frequency: int>>"
    # Materialize so the generated row ids stay stable.
    partial_counts = materialize(
        docs.select(
            "doc_id",
            F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
            make_batched_udf(join_common, schema, _BATCH_BYTES)("text").alias("joined"),
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_bytes",
            "joined.*",
        )
    )
    frequencies = partial_counts.select("row", F.inline("rest"))
    vocabulary = (
        frequencies.select("pre_token")
        .distinct()
        .select("pre_token", _piece_count(splitter))
    )
    remaining_counts = (
        salted_join(frequencies, materialize(vocabulary), ["pre_token"])
        .groupBy("row")
        .agg(F.expr("sum(bigint(frequency) * pieces) AS more"))
    )
    return partial_counts.join(remaining_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "tokens + coalesce(more, 0) AS n_tokens"
    )
