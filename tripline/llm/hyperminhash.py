"""HyperMinHash sketches (Yu and Weber, 2020) of sets of 64-bit hashes.

Each hash maps to one of 256 buckets. A bucket stores its minimum hash in floating-point form, as a
16-bit register: the leading zero count, and the ten bits after the first set bit.
"""

from __future__ import annotations

import numpy as np

from tripline.llm.arrays import GOLDEN_RATIO_64, mix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10
EMPTY_REGISTER = 0

_FRACTION_BITS = 52
# For each bucket, the fixed random order in which other buckets are probed when it is empty.
_DENSIFICATION_SOURCES = np.argsort(
    mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS)).reshape(NUM_BUCKETS, -1), axis=0
)
_DENSIFICATION_SOURCES = _DENSIFICATION_SOURCES.astype(np.uint8)
# Boundaries of the hash intervals with 0, 1, 2... leading zeros.
_LEADING_ZERO_SCALES = 0.5 ** np.arange(28)


def sketch_sets(hashes: np.ndarray, set_ids: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set.

    The mantissa is inverted, so a smaller hash gives a larger register value.
    """
    fraction, exponent = np.frexp(
        ((hashes >> (64 - _FRACTION_BITS)) | 1).astype(np.float64)
    )
    leading_zeros = _FRACTION_BITS - exponent
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32)
    values = ((leading_zeros + 1) << MANTISSA_BITS) | (
        ~mantissa & ((1 << MANTISSA_BITS) - 1)
    )
    registers = np.full(num_sets * NUM_BUCKETS, EMPTY_REGISTER, np.uint16)
    buckets = (hashes & (NUM_BUCKETS - 1)).astype(np.int64)
    np.maximum.at(registers, set_ids * NUM_BUCKETS + buckets, values.astype(np.uint16))
    return registers.reshape(num_sets, NUM_BUCKETS)


def band_width(similarity: float, false_negative_rate: float) -> int:
    """Return the widest LSH band, in registers, that meets `false_negative_rate` at `similarity`."""
    for width in range(16, 1, -1):
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= false_negative_rate:
            return width
    return 1


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of each sketch.

    Empty buckets are first filled by densification (Shrivastava, 2017). Otherwise all small sets
    would collide on their empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFICATION_SOURCES:
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == EMPTY_REGISTER]
        buckets = buckets[fill_values == EMPTY_REGISTER]
        if not len(rows):
            break
    num_bands = NUM_BUCKETS // width
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for offset in range(width):
        keys = mix64(keys + densified[:, offset : num_bands * width : width])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. For each leading zero count,
    the product of the two densities is integrated and weighted by the width of one mantissa step.
    """
    a = size / NUM_BUCKETS
    b = other_sizes / NUM_BUCKETS
    interval_probs = np.diff(np.exp(-np.outer(a + b, _LEADING_ZERO_SCALES)), axis=1)
    return (
        NUM_BUCKETS
        * a
        * b
        / (a + b)
        * (interval_probs @ _LEADING_ZERO_SCALES[1:])
        / (1 << MANTISSA_BITS)
    )


def compare_sketches(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare one sketch with several others.

    For each pair, return the estimated Jaccard similarity, the number of buckets occupied in either
    sketch, and the number of buckets that differ.
    """
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    num_differing = np.count_nonzero(other_registers != registers, axis=1)
    matches = num_occupied - num_differing - expected_collisions(size, other_sizes)
    return np.maximum(matches, 0) / num_occupied, num_occupied, num_differing
