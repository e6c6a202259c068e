"""Depth-limited radix sort of suffixes."""

from __future__ import annotations

import numpy as np

from tripline.llm.arrays import in_duplicate_run, run_start_mask
from tripline.llm.texts import TextBatch


def repeated_windows(
    texts: TextBatch, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `positions` by their first `depth` bytes and return duplicate groups.

    Each pass sorts the suffixes in every group by their next digit, most significant first, and
    splits the group where the digit changes. A digit is as many bytes as fit in a 64-bit key
    alongside the group id. Singleton groups cannot contain duplicates and are dropped.

    Returns indices into `positions` sorted by window content, and a mask of group starts.
    """
    indices = np.arange(len(positions))
    is_group_start = run_start_mask(np.zeros(len(positions)))
    offset = 0
    while offset < depth and len(indices):
        group_ids = np.cumsum(is_group_start, dtype=np.uint64) - np.uint64(1)
        digit_bytes = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        keys = texts.eights[offset:][positions].byteswap() >> (64 - 8 * digit_bytes)
        if digit_bytes < 8:
            keys |= group_ids << (8 * digit_bytes)
        num_out_of_order = np.count_nonzero(keys[1:] < keys[:-1])
        if num_out_of_order:
            # Keys are nearly sorted in later passes, and the stable sort is linear on such input.
            order = np.argsort(
                keys, kind="stable" if 16 * num_out_of_order < len(keys) else None
            )
            keys = keys[order]
            indices = indices[order]
            positions = positions[order]
        is_group_start = run_start_mask(keys)
        if not (is_tied := in_duplicate_run(is_group_start)).all():
            is_group_start = is_group_start[is_tied]
            indices = indices[is_tied]
            positions = positions[is_tied]
        offset += digit_bytes
    return indices, is_group_start
