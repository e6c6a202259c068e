"""Tests that bitmap-based gap detection matches a sequential scan of the offsets."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

from tests.support import row_multiset
from tripline.plans.quality.gaps import find_offset_gaps


def test_finds_gaps_at_every_bitmap_position(spark):
    rng, offsets = Random(0), range(-200, 900)
    captured = [
        [n for n in offsets if rng.random() < fraction]
        for fraction in (0.01, 0.5, 0.99, 1)
    ]
    captured += [[63, 128], [62, 64, 2**63 - 1], [5], []]
    redelivered = [set(rng.sample(offsets, 300)) for _ in captured]
    expected_gaps = Counter(
        (
            partition,
            low + 1,
            high - 1,
            high - low - 1,
            sum(low < n < high for n in redelivered[partition]),
        )
        for partition, partition_offsets in enumerate(captured)
        for low, high in pairwise(partition_offsets)
        if high > low + 1
    )

    def create_df_with_duplicates(partitions):
        rows = [
            (partition, n)
            for partition, partition_offsets in enumerate(partitions)
            for n in partition_offsets
        ]
        return spark.createDataFrame(
            rows * 2, "topic_partition bigint, msg_offset bigint"
        )

    assert (
        row_multiset(
            find_offset_gaps(
                create_df_with_duplicates(captured),
                create_df_with_duplicates(redelivered),
            )
        )
        == expected_gaps
    )
