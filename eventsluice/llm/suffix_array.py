"""Vectorised DC3 (difference cover) suffix array construction (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from eventsluice.llm.texts import change_mask, uint64_windows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])

    # Sort the triples at positions 1 and 2 modulo 3. The first half always ends in a padded triple,
    # which separates its suffixes from the second half when recursing on the triple ranks.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    pairs = _encode_pairs(text[:-1], text[1:])
    triples = _encode_pairs(pairs[sample], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.cumsum(change_mask(triples[order]))
    if triple_ranks[-1] < len(sample):
        reduced_text = np.empty_like(triple_ranks)
        reduced_text[order] = triple_ranks
        order = build_suffix_array(reduced_text)
    sample = sample[order]
    sample = sample[sample < size]
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Compare each non-sample suffix with those at 0 or 1 modulo 3 using one symbol and a rank, and with those
    # at 2 modulo 3 using two symbols and a rank. Its merged position is the number of smaller suffixes.
    symbol_keys = _encode_pairs(text[:size], rank[1:-1])
    pair_keys = _encode_pairs(pairs[:size], rank[2:])
    non_sample = 3 * np.argsort(symbol_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        symbol_keys[sample[is_mod1]], symbol_keys[non_sample]
    ) + np.searchsorted(pair_keys[sample[~is_mod1]], pair_keys[non_sample])
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def shares_prefix_with_previous(
    data: bytes, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes match those of the previous suffix."""
    windows = uint64_windows(data)
    candidates = np.arange(1, len(suffixes))
    for offset in reversed(range(0, length, 8)):
        mask = np.uint64((1 << 8 * min(8, length - offset)) - 1)
        candidates = candidates[
            (
                windows[suffixes[candidates] + offset]
                ^ windows[suffixes[candidates - 1] + offset]
            )
            & mask
            == 0
        ]
    shares_prefix = np.zeros(len(suffixes), bool)
    shares_prefix[candidates] = True
    return shares_prefix


def _encode_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode each pair as an order-preserving integer, rank-encoding ``major`` first if int64 would overflow."""
    base = int(minor.max()) + 1
    if (int(major.max()) + 1) * base >= 1 << 63:
        major = np.unique(major, return_inverse=True)[1]
    return major * base + minor
