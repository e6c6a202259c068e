"""An FM-index (Ferragina and Manzini, 2000) over the token IDs of one shard.

All methods are vectorized: they take arrays and process every query in the same few passes.
"""

from __future__ import annotations

import numpy as np

from tripline.llm.arrays import lengths_to_offsets, in_duplicate_run, run_start_mask

END_SYMBOL = 0


class _RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next level by its given bit, with zeros ordered before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Supports rank queries on a symbol sequence. Each level's nodes share one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max((alphabet_size - 1).bit_length(), 1)):
            bits = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaves = np.zeros(alphabet_size, np.int64)
        self._leaves[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols & (1 << level))
        return positions - self._leaves[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions)
            symbols |= bits.astype(np.int64) << level
            positions = bit_vector.descend(positions, bits)
        return symbols, positions - self._leaves[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. End symbols sort first, ordered by position."""
    size = len(symbols)
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    unsorted_rows = np.arange(size)
    keys = np.where(symbols == END_SYMBOL, order, symbols.astype(np.int64) + size)
    prefix_len = 1
    while len(unsorted_rows):
        sort_idx = np.argsort(keys)
        suffixes = order[unsorted_rows][sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        order[unsorted_rows] = suffixes
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            unsorted_rows * is_run_start
        )
        tied = np.flatnonzero(in_duplicate_run(is_run_start))
        unsorted_rows = unsorted_rows[tied]
        keys = group_ranks[tied] * size + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return order


class FMIndex:
    """A phrase index over texts encoded as positive symbols, each terminated by `END_SYMBOL`."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._tree = WaveletTree(bwt, len(self._smaller) - 1)
        # Also sample the start of each text, so that LF-mapping never crosses a text boundary.
        is_sampled = (suffixes % sample_every == 0) | (bwt == END_SYMBOL)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each phrase, using backward search.

        Phrase i is the `lengths[i]` symbols before `ends[i]`. `END_SYMBOL` marks an
        out-of-vocabulary word.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._smaller[-1])
        active, steps = np.arange(len(ends)), 0
        while len(active):
            steps += 1
            symbol = symbols[ends[active] - steps]
            for bound in (low, high):
                next_bound = self._smaller[symbol] + self._tree.rank(
                    symbol, bound[active]
                )
                bound[active] = np.where(symbol == END_SYMBOL, 0, next_bound)
            active = active[(low[active] < high[active]) & (lengths[active] > steps)]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by LF-mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
