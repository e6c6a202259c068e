"""Bloom filtering to avoid shuffling wide rows when few of them have a join match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.columns import temp_column_name

# Maximum number of 64-bit words in the filter, which caps the broadcast at 16 MB.
_BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Uses a single-hash Bloom filter. Many millions of keys saturate it and raise the false positive
    rate, sending more rows to the first DataFrame, which needs an exact join in any case.
    """
    word_col = temp_column_name()
    mask_col = temp_column_name()
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _BLOOM_FILTER_WORDS)
    bit_index = F.pmod(F.xxhash64(key), 64).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit).alias(mask_col)
    )
    probed_df = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_set = F.coalesce(F.col(mask_col).bitwiseAND(bit) != 0, F.lit(False))
    return probed_df.where(is_set).drop(word_col, mask_col), probed_df.where(
        ~is_set
    ).drop(word_col, mask_col)
