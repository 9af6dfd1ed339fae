"""Exact substring deduplication using a sharded suffix array built with the difference cover algorithm (DC3).

Only the first ``length`` bytes of a suffix, its *window*, are compared. Suffixes are partitioned into shards
by their window's *anchor* (a minimizer: the substring with the smallest hash among those a third of the
window's length), so equal windows are co-located. Consecutive suffixes usually share an anchor and are shuffled
together as one *piece* of text. A piece with a unique anchor has no duplicates and is filtered out beforehand.

Within a shard, identical pieces are deduplicated, keeping the first. The rest are suffix-sorted with DC3,
adjacent suffixes with equal windows are grouped, and all but the earliest in each group are duplicates.
A skewed anchor that is too large for one shard is salted across several. The first occurrences from each of
those shards are split into pieces by longer anchors, eventually the whole window, and sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.llm.corpus import (
    KEY_COLUMNS,
    SPANS_TYPE,
    Workspace,
    extract_span_bytes,
    with_document_keys,
    materialize,
    with_spans,
)
from eventsluice.llm.suffix_array import shares_prefix_with_previous, build_suffix_array
from eventsluice.llm.texts import (
    change_mask,
    uint64_windows,
    concat_texts,
    bounds_to_group_ids,
    concat_ranges,
    rolling_hashes,
    find_runs,
    slice_batches,
    build_span_lists,
    merge_spans,
    slice_batches_by_key,
    window_minima,
)

_SPAN_SCHEMA = "doc_key bigint, text_key bigint, start int, end int"
_WINDOW_BATCH_SIZE = 1 << 15
_OFFSET_MASK = 0xFFFFFFFF


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove all bytes covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap, never cross documents, and are found in the
    original input. Earlier means a smaller id, or a smaller offset in the same document. Each suffix array
    covers about ``shard_bytes`` of pieces; this setting does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed_spans`` (maximal runs, end exclusive)
    and the ``kept`` bytes, which may contain partial characters. Null text is treated as empty. Duplicate rows
    count as one document and get the same result, different texts with the same id are ordered by hash, and
    null ids sort last. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < 4 * length <= shard_bytes:
        raise ValueError(
            "length must be positive, and a shard must hold at least four windows"
        )
    with Workspace(docs.sparkSession) as workspace:
        duplicate_spans = materialize(
            reduce(
                DataFrame.union,
                _find_duplicate_spans(docs, workspace, length, shard_bytes),
            )
        )
    output_schema = (
        f"doc_id bigint, n_bytes bigint, removed_spans {SPANS_TYPE}, kept binary"
    )
    return (
        with_spans(docs, duplicate_spans)
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_duplicate_spans, output_schema)
    )


def _find_duplicate_spans(
    docs: DataFrame, workspace: Workspace, length: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the byte spans covered by duplicate windows."""
    full_texts = with_document_keys(docs).selectExpr(
        *KEY_COLUMNS, "0 AS start", "binary(text) AS piece"
    )
    piece_spans = _pieces(full_texts, length, -(-length // 3), with_bytes=False)
    pieces = extract_span_bytes(
        docs,
        workspace.keep(_filter_shared_anchors(piece_spans, workspace, shard_bytes)),
    )
    sort_shards = partial(_sort_shards, length=length, shard_bytes=shard_bytes)
    for iteration in count(1):
        shards = pieces.selectExpr(
            "*", "anchor ^ pmod(xxhash64(doc_key, text_key, start), shards) AS shard"
        )
        shards = shards.repartition("shard").sortWithinPartitions("shard")
        results = workspace.keep(
            shards.mapInArrow(sort_shards, f"{_SPAN_SCHEMA}, piece binary")
        )
        yield results.filter("piece IS NULL").drop("piece")
        unresolved = results.filter("piece IS NOT NULL")
        if unresolved.isEmpty():
            return
        refined_pieces = workspace.keep(
            _pieces(
                unresolved, length, length - length // 3**iteration, with_bytes=True
            )
        )
        pieces = _filter_shared_anchors(refined_pieces, workspace, shard_bytes)


def _filter_shared_anchors(
    pieces: DataFrame, workspace: Workspace, shard_bytes: int
) -> DataFrame:
    """Keep pieces whose anchor occurs more than once, and add the number of ``shards`` that anchor needs."""
    totals = pieces.groupBy("anchor").agg(
        expr("sum(copies) AS copies"), expr("sum(end - start) AS size")
    )
    shared_anchors = workspace.keep(
        totals.filter("copies > 1").selectExpr(
            "anchor", f"ceil(size / {shard_bytes}) AS shards"
        )
    )
    return pieces.join(shared_anchors.hint("shuffle_hash"), "anchor")


def _pieces(
    segments: DataFrame, length: int, width: int, with_bytes: bool
) -> DataFrame:
    """Split document segments into pieces whose windows share an anchor; ``copies`` counts its occurrences."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, "piece", max(1 << 12, (length - width + 1) << 14)
        ):
            data, offsets = concat_texts(batch["piece"])
            is_full_window = np.ones(len(data), bool)
            tail_lengths = np.minimum(np.diff(offsets), length)
            is_full_window[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
                False
            )
            chunk_starts = range(0, len(data) - length, _WINDOW_BATCH_SIZE)
            runs = [
                _anchor_runs(data, is_full_window, chunk_start, length, width)
                for chunk_start in chunk_starts
            ]
            start, end, anchor, copies = np.hstack([np.zeros((4, 0), np.int64), *runs])
            row = np.searchsorted(offsets, start, "right") - 1
            shift = batch["start"].to_numpy()[row] - offsets[row]
            columns = _build_span_columns(batch, row, start + shift, end + shift) | {
                "anchor": anchor,
                "copies": copies,
            }
            if with_bytes:
                columns["piece"] = _slice_bytes(data, start, end)
            yield pa.record_batch(columns)

    return segments.mapInArrow(
        split_segments,
        f"{_SPAN_SCHEMA}, anchor bigint, copies bigint" + ", piece binary" * with_bytes,
    )


def _anchor_runs(
    data: bytes, is_full_window: np.ndarray, chunk_start: int, length: int, width: int
) -> np.ndarray:
    """Return the start, end, anchor and copies of each piece in one chunk, ignoring partial windows."""
    chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + length - 1]
    seed_width = min(width, 8)
    seeds = uint64_windows(chunk)[: len(chunk) - seed_width + 1] & np.uint64(
        (1 << 8 * seed_width) - 1
    )
    hashes = rolling_hashes(seeds, width, seed_width)
    min_indices = window_minima(hashes, length - width + 1)
    is_full_window = is_full_window[chunk_start : chunk_start + len(min_indices)]
    run_bounds = np.append(
        np.flatnonzero(change_mask(min_indices) | change_mask(is_full_window)),
        len(min_indices),
    )
    start = run_bounds[:-1][is_full_window[run_bounds[:-1]]]
    end = run_bounds[1:][is_full_window[run_bounds[:-1]]]
    anchor = hashes[min_indices[start]].view(np.int64)
    # Merge adjacent runs with the same anchor, so that periodic text stays in one piece.
    is_piece_start = change_mask(anchor)
    is_piece_start[1:] |= start[1:] != end[:-1]
    bounds = np.append(np.flatnonzero(is_piece_start), len(start))
    return np.stack(
        [
            chunk_start + start[is_piece_start],
            chunk_start + end[bounds[1:] - 1] + length - 1,
            anchor[is_piece_start],
            np.diff(bounds),
        ]
    )


def _sort_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (null ``piece``) and unresolved pieces whose windows may occur earlier in another shard."""
    for shard in slice_batches_by_key(batches, "shard", "piece", shard_bytes):
        shard = shard.sort_by([(name, "ascending") for name in (*KEY_COLUMNS, "start")])
        is_new_doc = change_mask(shard["doc_key"].to_numpy()) | change_mask(
            shard["text_key"].to_numpy()
        )
        # A position packs the document's first row index into the high 32 bits and a byte offset into the low 32.
        doc_bits = np.maximum.accumulate(np.arange(len(shard)) * is_new_doc) << 32
        start_pos = doc_bits | shard["start"].to_numpy()
        end_pos = doc_bits | shard["end"].to_numpy()

        piece_ids = shard["piece"].dictionary_encode().indices.to_numpy()
        distinct_rows = np.unique(piece_ids, return_index=True)[1]
        is_duplicate = start_pos > start_pos[distinct_rows[piece_ids]]
        anchor_ids = np.unique(
            shard["anchor"].to_numpy()[distinct_rows], return_inverse=True
        )[1]
        candidate_rows = distinct_rows[
            np.bincount(anchor_ids, shard["copies"].to_numpy()[distinct_rows])[
                anchor_ids
            ]
            > 1
        ]
        duplicate_positions = _find_duplicate_windows(
            shard["piece"].take(candidate_rows), start_pos[candidate_rows], length
        )

        start, end = merge_spans(
            np.append(start_pos[is_duplicate], duplicate_positions),
            np.append(end_pos[is_duplicate], duplicate_positions + length),
        )
        duplicate_spans = _build_span_columns(
            shard, start >> 32, start & _OFFSET_MASK, end & _OFFSET_MASK
        )
        yield pa.record_batch(
            duplicate_spans | {"piece": pa.nulls(len(start), pa.binary())}
        )
        salted_rows = distinct_rows[shard["shards"].to_numpy()[distinct_rows] > 1]
        if len(salted_rows):
            yield _remove_windows(
                shard.take(salted_rows),
                start_pos[salted_rows],
                duplicate_positions,
                length,
            )


def _remove_windows(
    pieces: pa.RecordBatch,
    piece_positions: np.ndarray,
    window_positions: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Return the pieces that remain after removing the windows at ``window_positions``."""
    data, offsets = concat_texts(pieces["piece"])
    row = bounds_to_group_ids(offsets)
    is_full_window = np.arange(len(data)) + length < offsets[row + 1]
    start, end = find_runs(
        is_full_window
        & ~np.isin(concat_ranges(piece_positions, np.diff(offsets)), window_positions)
    )
    end += length - 1
    shift = pieces["start"].to_numpy()[row[start]] - offsets[row[start]]
    return pa.record_batch(
        _build_span_columns(pieces, row[start], start + shift, end + shift)
        | {"piece": _slice_bytes(data, start, end)}
    )


def _find_duplicate_windows(
    pieces: pa.Array, piece_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions of windows that also occur at an earlier position."""
    data, offsets = concat_texts(pieces)
    suffixes = build_suffix_array(np.frombuffer(data, np.uint8).astype(np.int64) + 1)
    piece_ids = bounds_to_group_ids(offsets)[suffixes]
    is_full_window = suffixes + length < offsets[piece_ids + 1]
    positions = (piece_positions[piece_ids] + suffixes - offsets[piece_ids])[
        is_full_window
    ]
    is_group_start = ~shares_prefix_with_previous(
        data, suffixes[is_full_window], length
    )
    return positions[
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    ]


def _build_span_columns(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, pa.Array]:
    keys = {name: batch[name].take(rows) for name in KEY_COLUMNS}
    return keys | {
        "start": pa.array(start, pa.int32()),
        "end": pa.array(end, pa.int32()),
    }


def _slice_bytes(data: bytes, start: np.ndarray, end: np.ndarray) -> pa.Array:
    return pa.array(
        [data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = concat_texts(batch["text"])
        spans = batch["spans"].flatten()
        shift = offsets[pc.list_parent_indices(batch["spans"]).to_numpy()]
        start, end = merge_spans(
            spans.field("start").to_numpy() + shift,
            spans.field("end").to_numpy() + shift,
        )
        bounds = np.searchsorted(start, offsets)
        span_edges = np.column_stack([start, end]).ravel().tolist()
        deduped_texts = []
        for row in range(len(batch)):
            edges = [
                offsets[row],
                *span_edges[2 * bounds[row] : 2 * bounds[row + 1]],
                offsets[row + 1] - 1,
            ]
            deduped_texts.append(
                b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            )
        shift = offsets[bounds_to_group_ids(bounds)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets) - 1,
                "removed_spans": build_span_lists(bounds, start - shift, end - shift),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
