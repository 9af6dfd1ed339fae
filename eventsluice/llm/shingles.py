"""Word shingle sets stored as sorted 64-bit hashes, with digests, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from eventsluice.llm.texts import (
    HASH_MULTIPLIER,
    counts_to_bounds,
    change_mask,
    splitmix64,
    bounds_to_group_ids,
    concat_ranges,
    rolling_hashes,
)

_COLUMN_BATCH_SIZE = 1 << 14


class ShingleSets(NamedTuple):
    """Shingle sets packed into a flat array, where set ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def digests(self) -> list[np.ndarray]:
        """Return each set's digest as two 64-bit halves. All sets must be non-empty."""
        return [
            np.add.reduceat(hashes, self.bounds[:-1]).view(np.int64)
            for hashes in (self.values, splitmix64(self.values))
        ]

    def minhashes(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature using fixed permutations. All sets must be non-empty."""
        keys = (self.values >> np.uint64(32)).astype(np.uint32)
        multipliers = splitmix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ).astype(np.uint32) | np.uint32(1)
        signatures = np.empty((num_permutations, len(self.bounds) - 1), np.uint32)
        permuted = np.empty_like(keys)
        for row, multiplier in zip(signatures, multipliers):
            np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), self.bounds[:-1], out=row
            )
        return signatures.T

    def overlaps(self, start: int, end: int) -> np.ndarray:
        """Return pairwise intersection sizes for the sets in ``[start, end)``. Only off-diagonal entries are valid."""
        bounds = self.bounds[start : end + 1]
        values = self.values[bounds[0] : bounds[-1]]
        order = np.argsort(values, kind="stable")
        is_first = change_mask(values[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = bounds_to_group_ids(bounds)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1
        intersection_sizes = np.zeros((end - start,) * 2, np.int64)
        num_columns = int(is_first[is_shared].sum())
        for offset in range(0, num_columns, _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [offset, offset + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (end - start, min(num_columns - offset, _COLUMN_BATCH_SIZE)), np.float32
            )
            incidence[rows[batch], columns[batch] - offset] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return intersection_sizes


def build_shingle_sets(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> ShingleSets:
    """Build the set of ``width``-word shingles for each range. A shorter, non-empty range yields one shingle."""
    lengths = ends - starts
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    bounds = counts_to_bounds(counts)
    values = rolling_hashes(np.append(word_hashes, np.zeros(width, np.uint64)), width)[
        concat_ranges(starts, counts)
    ]
    for length in range(1, width):
        short_ranges = np.flatnonzero(lengths == length)
        short_range_hashes = word_hashes[
            concat_ranges(starts[short_ranges], lengths[short_ranges])
        ]
        values[bounds[short_ranges]] = rolling_hashes(short_range_hashes, length)[
            ::length
        ] + np.uint64(length)
    values = splitmix64(values)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_distinct = change_mask(values)
    is_distinct[bounds[:-1][counts > 0]] = True
    return ShingleSets(values[is_distinct], counts_to_bounds(is_distinct)[bounds])
