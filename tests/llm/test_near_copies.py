"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tripline.llm import hyperminhash
from tripline.llm.arrays import lengths_to_segment_ids, mix64
from tripline.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tripline.llm.queries import near_copy_groups
from tripline.llm.tiles import linked_components


def build_sketches(starts, size: int) -> np.ndarray:
    hashes = mix64(np.concatenate([np.arange(start, start + size) for start in starts]))
    return hyperminhash.sketch_sets(
        hashes, lengths_to_segment_ids([size] * len(starts)), len(starts)
    )


def edge_case_rows() -> list[tuple]:
    rng = Random(5)
    base_words = random_text(rng, 400).split()
    long_text = random_text(rng, 200_000)
    # The first two texts share exactly 85% of their three-word shingles.
    texts = [
        " ".join(base_words[:102]),
        " ".join(base_words[:87]),
        " ".join(base_words[:74]),
    ]
    texts += [
        " ".join(base_words[start : start + 100]).upper()
        for start in range(150, 300, 6)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one  two",
        "a a a",
        "a a a a",
        long_text,
        f"{long_text} and more",
    ]
    texts += [" ".join(base_words[:60])] * 70
    for _ in range(100):
        edited_words = base_words[300:]
        for position in rng.sample(range(100), rng.randint(1, 4)):
            edited_words[position] = random_text(rng, 1)
        texts.append(" ".join(edited_words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "the same id with another text"),
        (None, texts[0]),
    ]


@pytest.mark.parametrize("size", [18, 900, 18_000])
def test_jaccard_estimates_are_unbiased(size):
    starts = np.arange(60) * 10 * size
    left_sketches = build_sketches(starts, size)
    right_sketches = build_sketches(starts + size // 9, size)
    estimates = [
        hyperminhash.compare_sketches(a, size, b[None], np.array([size]))[0]
        for a, b in zip(left_sketches, right_sketches)
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.035
    )


def test_expected_collisions_match_observed_collisions():
    sketches = build_sketches(np.arange(200) * 5_000, 5_000)
    collisions = [
        (sketches[k + 1 :] == sketches[k]).sum(axis=1) for k in range(len(sketches))
    ]
    (predicted,) = hyperminhash.expected_collisions(5_000, np.array([5_000]))
    assert np.concatenate(collisions).mean() == pytest.approx(predicted, rel=0.12)


def test_multi_block_group_preserves_components_and_bounds_tile_size(spark):
    # Nodes are linked if their values differ by at most one. The values form a clique, a chain,
    # pairs and isolated nodes.
    values = [0] * 300 + list(range(10, 50)) + [100 + 5 * (k // 2) for k in range(40)]
    values += list(range(1_000, 1_100, 5))
    payloads_df = documents(spark, enumerate(values), "node bigint, payload bigint")

    def build_matcher(tile):
        assert len(tile) < 90
        tile_values = tile.to_numpy()
        return (
            lambda index, candidates: abs(tile_values[candidates] - tile_values[index])
            <= 1
        )

    components = defaultdict(set)
    members_df = payloads_df.selectExpr("1L AS grp", "node", "1 AS weight")
    for node, component in row_multiset(
        linked_components(members_df, payloads_df, build_matcher, block_weight=20)
    ):
        components[component].add(node)
    expected = [
        range(300),
        range(300, 340),
        *(range(k, k + 2) for k in range(340, 380, 2)),
    ]
    assert sorted(map(sorted, components.values())) == [
        list(nodes) for nodes in expected
    ]


@pytest.mark.parametrize("width, percent", [(3, 85), (1, 100)])
def test_matches_brute_force_on_edge_cases(spark, width, percent):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "kept", "component_id", "payload"
    )
    expected = brute_force.near_copy_groups(edge_case_rows(), width, percent)
    assert (
        row_multiset(group_near_duplicates(docs, SimilarityConfig(width, percent)))
        == expected
    )


def test_keeps_one_document_per_group(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "kept")
    groups = brute_force.near_copy_groups(edge_case_rows(), 5, 80)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert row_multiset(deduped_df.select("doc_id")) == Counter(
        row[:1] for row in groups.elements() if row[3]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_generated_data(spark, given_dir):
    expected = brute_force.near_copy_groups(read_input_texts(given_dir), 3, 85)
    assert row_multiset(near_copy_groups(spark, given_dir)) == expected
