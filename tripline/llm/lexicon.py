"""Fuzzy matching of misspelled words against the terms of a lexicon.

Each word is a Levenshtein automaton, stored as one bit mask per edit count (Wu and Manber, 1992).
The automaton traverses a trie of the terms, and a branch is pruned as soon as no state is active.
The traversal is vectorized over all words in a batch, one trie level at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tripline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

MAX_EDIT_DISTANCE = 2
# Ensures that any word within the edit limit of a term fits one state per prefix in 32 bits.
MAX_TERM_CHARS = 28
NO_MATCH = MAX_EDIT_DISTANCE + 1

# Minimum word lengths for one and two edits. Shorter words would give too many false matches.
_EDIT_LENGTH_THRESHOLDS = (4, 8)
_STATES_PER_CHUNK = 1 << 16


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Return the maximum edit distance allowed for each word length."""
    return np.searchsorted(_EDIT_LENGTH_THRESHOLDS, lengths, "right")


class _TrieLevel(NamedTuple):
    """The nodes at one depth of the trie, grouped by parent node.

    `terms` holds the ID of the term that ends at each node, or -1.
    """

    first_child: np.ndarray
    children: np.ndarray
    letters: np.ndarray
    terms: np.ndarray


class Trie:
    """A trie of terms of up to `MAX_TERM_CHARS` characters, with IDs assigned in sorted order."""

    def __init__(self, terms: Iterable[str]):
        terms = {term: term_id for term_id, term in enumerate(sorted(set(terms)))}
        if any(not 0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_CHARS} characters")
        self.size = len(terms)
        self._alphabet = np.array([*sorted(map(ord, set("".join(terms)))), 0x110000])
        self._levels, parent_index = [], {"": 0}
        for depth in range(1, max(map(len, terms), default=0) + 1):
            nodes = sorted({term[:depth] for term in terms if len(term) >= depth})
            child_counts = np.bincount(
                [parent_index[node[:-1]] for node in nodes], minlength=len(parent_index)
            )
            letters = np.searchsorted(self._alphabet, [ord(node[-1]) for node in nodes])
            term_ids = np.array([terms.get(node, -1) for node in nodes])
            self._levels.append(
                _TrieLevel(
                    lengths_to_offsets(child_counts), child_counts, letters, term_ids
                )
            )
            parent_index = {node: i for i, node in enumerate(nodes)}

    def nearest_other(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the edit distance and ID of each word's nearest term, excluding exact matches.

        `code_points` holds the concatenated words. A match must be within the `allowed_edits` of
        both word and term. Ties go to the lowest term ID. Unmatched words get `NO_MATCH` and 0.
        """
        matches = np.full(len(lengths), NO_MATCH << 32)
        starts = lengths_to_offsets(lengths)
        edit_limits = allowed_edits(lengths) * (
            lengths <= len(self._levels) + MAX_EDIT_DISTANCE
        )
        for max_edits in range(1, MAX_EDIT_DISTANCE + 1):
            word_ids = np.flatnonzero(edit_limits == max_edits)
            width = max(
                [
                    len(self._alphabet),
                    *(len(x.letters) for x in self._levels[: max_edits + 1]),
                ]
            )
            chunk_size = max(_STATES_PER_CHUNK // width, 1)
            for offset in range(0, len(word_ids), chunk_size):
                chunk = word_ids[offset : offset + chunk_size]
                chunk_code_points = code_points[
                    concat_ranges(starts[chunk], lengths[chunk])
                ]
                matches[chunk] = self._intersect(
                    chunk_code_points, lengths[chunk], max_edits
                )
        return np.divmod(matches, 1 << 32)

    def _letter_masks(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build a bit mask per word and alphabet letter of the states reachable on that letter."""
        letters = np.searchsorted(self._alphabet, code_points)
        bits = (self._alphabet[letters] == code_points) << concat_ranges(1, lengths)
        masks = np.zeros(len(lengths) * len(self._alphabet), np.uint32)
        np.add.at(
            masks,
            lengths_to_segment_ids(lengths) * len(self._alphabet) + letters,
            bits.astype(np.uint32),
        )
        return masks

    def _intersect(
        self, code_points: np.ndarray, lengths: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return each word's best match, packed as edit distance (high 32 bits) and term ID (low).

        Bit i of `states[e]` is set if e edits turn the word's first i letters into the node's
        prefix.
        """
        masks = self._letter_masks(code_points, lengths)
        accept_masks = (1 << lengths).astype(np.uint32)
        best_matches = np.full(len(lengths), NO_MATCH << 32)
        word_ids, nodes = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        states = [
            np.full(len(word_ids), (2 << e) - 1, np.uint32)
            for e in range(max_edits + 1)
        ]
        for depth, level in enumerate(self._levels, 1):
            child_counts = level.children[nodes]
            word_ids, nodes = word_ids.repeat(child_counts), concat_ranges(
                level.first_child[nodes], child_counts
            )
            match_masks = masks[word_ids * len(self._alphabet) + level.letters[nodes]]
            prev_states = [state.repeat(child_counts) for state in states]
            states = [(prev_states[0] << 1) & match_masks]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                states.append(
                    (same_edits << 1) & match_masks
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )
            active = np.flatnonzero(states[-1])
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            terminals = np.flatnonzero(level.terms[nodes] >= 0)
            accepting = accept_masks[word_ids[terminals]]
            distances = sum(
                (state[terminals] & accepting == 0).astype(np.int64) for state in states
            )
            is_match = (distances > 0) & (
                distances <= min(max_edits, allowed_edits(depth))
            )
            matches = (distances << 32) + level.terms[nodes[terminals]]
            np.minimum.at(
                best_matches, word_ids[terminals[is_match]], matches[is_match]
            )
            if not len(word_ids):
                break
        return best_matches
