"""Array helpers for tasks: a batch of texts as one run of bytes, its words, and hashes of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: Iterable[int]) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns every separator into a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = ord(" ")
    return bytes(table)


SPLIT_AT_SPACE = build_translation_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class Words(NamedTuple):
    """The words of some texts. Text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that working memory follows ``size`` or one long text, not the batch."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_by_weight(lengths + 16, size):
            yield batch.slice(start, end - start)
        # Workers outlive their tasks, and Arrow's allocator would keep all that it has ever needed.
        pa.default_memory_pool().release_unused()


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like ``slices`` for rows sorted by ``key``, but never cutting between rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, column, size):
        keys = batch[key].to_numpy()
        cut = int(np.argmax(keys == keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def chunk_by_weight(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges that each weigh at most ``size`` plus their last element."""
    cuts = np.flatnonzero(change_mask(counts_to_bounds(weights)[:-1] // size)).tolist()
    return zip(cuts, [*cuts[1:], len(weights)])


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as UTF-8, each followed by a line feed, and where each starts. Null counts as empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b"\n".join([*parts, b""]), counts_to_bounds(
        np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    )


def find_words(
    data: bytes, offsets: np.ndarray, table: bytes = SPLIT_AT_SPACE
) -> Words:
    """Split the result of ``joined`` at the separators of an ``alphabet``."""
    data = data.translate(table)
    starts, ends = find_runs(np.frombuffer(data, np.uint8) != ord(" "))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def change_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value, and wherever a value differs from the one before."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Running totals from zero: the boundaries of consecutive groups of these sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The group of each element, given the groups' boundaries."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, concatenated."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge spans that overlap or touch, giving them in order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gap = starts[1:] > ends[:-1]
    return starts[np.append(True, gap)], ends[np.append(gap, True)]


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """One Arrow list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_span_lists(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """One list of ``(start, end)`` per group."""
    return lists(
        bounds,
        pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts, ends)], ["start", "end"]
        ),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: bytes) -> np.ndarray:
    """For every position, the eight bytes from there as a little-endian number, with zeros past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each non-empty span."""
    view = uint64_windows(data)
    lengths = ends - starts
    hashes = (
        splitmix64(view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) // 8
        span = np.repeat(long, counts)
        skip = 8 * concat_ranges(1, counts)
        more = (
            view[starts[span] + skip]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skip, 8)]
        )
        hashes[long] += np.add.reduceat(
            splitmix64(splitmix64(more) + skip.astype(np.uint64)),
            counts_to_bounds(counts)[:-1],
        )
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hashes of all runs of ``width`` symbols, by doubling from hashes that cover ``covered`` symbols each."""
    while covered < width:
        step = min(covered, width - covered)
        wider = hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * covered))
        wider ^= wider >> np.uint64(32)
        wider += hashes[step:]
        hashes, covered = wider, covered + step
    return hashes * HASH_MULTIPLIER


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, the index of the one with the least upper half; the first among ties."""
    least = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return (least & np.uint64(0xFFFFFFFF)).view(np.int64)
