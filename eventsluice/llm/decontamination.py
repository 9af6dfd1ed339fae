"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is a table of segments. Each covers a few megabytes of whole documents and stores a posting
list of positions for every term. Partitioning by document keeps posting lists short, even for the most
frequent words, and needs no shuffle. A window of benchmark words is looked up by subtracting its rarest
term's offset from that term's postings and intersecting them with the other posting lists, rarest first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A term is a
word's 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from eventsluice.llm.corpus import (
    KEY_COLUMNS,
    SPANS_TYPE,
    BroadcastValue,
    Workspace,
    with_document_keys,
    materialize,
)
from eventsluice.llm.texts import (
    SPLIT_AT_PUNCTUATION,
    counts_to_bounds,
    find_words,
    concat_texts,
    lists,
    bounds_to_group_ids,
    chunk_by_weight,
    concat_ranges,
    slice_batches,
    build_span_lists,
    merge_spans,
)

_DOCUMENT_SCHEMA = "doc_id bigint, doc_key bigint, text_key bigint, n_words bigint"
_CANDIDATE_BATCH_SIZE = 1 << 20

# Sort spans by start and merge those that overlap or are adjacent.
_MERGED_SPANS = f"""aggregate(array_sort(flatten(collect_list(hit_spans))), CAST(array() AS {SPANS_TYPE}), (done, span) ->
    IF(size(done) > 0 AND try_element_at(done, -1).end >= span.start,
       array_append(slice(done, 1, size(done) - 1), named_struct(
           'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, span.end))),
       array_append(done, span))) AS hit_spans"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs`` in scratch space and ``search`` it. To check several benchmarks, store the index instead."""
    with Workspace(docs.sparkSession) as work:
        return search(work.keep(build_index(docs)), benchmark, window, slop)


def build_index(docs: DataFrame, segment_bytes: int = 4 << 20) -> DataFrame:
    """Build a full-text positional index with one row per segment. Materialize it before searching."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=segment_bytes):
            words = find_words(*concat_texts(batch["text"]), SPLIT_AT_PUNCTUATION)
            codes, terms = pd.factorize(words.hashes())
            postings = np.sort(codes << 32 | np.arange(len(codes)))
            id_columns = ["doc_id", *KEY_COLUMNS]
            documents = pa.StructArray.from_arrays(
                [
                    *(batch[name] for name in id_columns),
                    pa.array(np.diff(words.bounds)),
                ],
                [*id_columns, "n_words"],
            )
            yield pa.record_batch(
                {
                    "documents": lists([0, len(batch)], documents),
                    "terms": [terms.astype("<u8").tobytes()],
                    "frequencies": [np.bincount(codes).astype("<u4").tobytes()],
                    "positions": [postings.astype("<u4").tobytes()],
                }
            )

    schema = f"documents array<struct<{_DOCUMENT_SCHEMA}>>, terms binary, frequencies binary, positions binary"
    return (
        with_document_keys(docs)
        .mapInArrow(build_segments, schema)
        .withColumn("segment", monotonically_increasing_id())
    )


def search(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that match each indexed row, and the matching spans.

    Each item is split into sliding windows of ``window`` words; a shorter item is a single window. A
    window matches where its words occur in order with at most ``slop`` other words among them, so 0
    requires an exact phrase match. The benchmark is broadcast in blocks of about ``block_bytes``, with
    one index scan per block.

    Returns ``doc_id``, the ``KEY_COLUMNS``, ``n_words``, ``hit_spans`` (merged ranges of matched word
    positions, end exclusive), ``n_hit`` (the number of words in them) and the sorted, distinct ``item_ids``.

    Null and empty texts have no words and match nothing. Duplicate rows and rows with null ids are
    preserved. An item with a null id contributes hits but is omitted from ``item_ids``. Either input may
    be empty, and other columns are ignored.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop not negative")
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .where("text <> ''")
        .distinct()
    )
    with Workspace(index.sparkSession) as work:
        items = work.keep(items)
        num_blocks = (
            1
            + (items.selectExpr("sum(octet_length(text))").first()[0] or 0)
            // block_bytes
        )
        block_results = []
        for block in range(num_blocks):
            rows = items.where(
                f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
            ).collect()
            matched = _search_block(index, _QueryWindows(rows, window), slop)
            # The first block returns every document, so later blocks only need to add rows with hits.
            block_results.append(
                work.keep(matched.where("size(hit_spans) > 0") if block else matched)
            )
        hits = reduce(DataFrame.union, block_results)
        if num_blocks > 1:
            hits = hits.groupBy(
                "segment", "place", "doc_id", *KEY_COLUMNS, "n_words"
            ).agg(
                expr(_MERGED_SPANS), expr("flatten(collect_list(item_ids)) AS item_ids")
            )
        return materialize(
            hits.selectExpr(
                "doc_id",
                *KEY_COLUMNS,
                "n_words",
                "hit_spans",
                "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
                "array_sort(array_distinct(array_compact(item_ids))) AS item_ids",
            )
        )


class _QueryWindows:
    """The distinct word windows of benchmark items, stored as rows of indices into ``terms`` and padded with -1."""

    def __init__(self, items: list, width: int):
        words = find_words(
            *concat_texts(pa.array([item.text for item in items], pa.large_string())),
            SPLIT_AT_PUNCTUATION,
        )
        codes, self.terms = pd.factorize(words.hashes())
        lengths = np.diff(words.bounds)
        window_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        item_idx = bounds_to_group_ids(counts_to_bounds(window_counts))
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        padded = np.append(codes, -1).astype(np.int32)[
            np.where(positions < words.bounds[item_idx + 1, None], positions, -1)
        ]
        self.words, window_ids = np.unique(padded, axis=0, return_inverse=True)
        self.item_ids = [item.item_id for item in items]
        self.items = item_idx[np.argsort(window_ids.ravel(), kind="stable")]
        self.item_bounds = counts_to_bounds(np.bincount(window_ids.ravel()))


class _IndexSegment:
    """A segment's postings as one sorted array of ``term << 32 | position``, so a seek is a binary search."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.documents = row["documents"].values
        self.bounds = counts_to_bounds(self.documents.field("n_words").to_numpy())
        self.terms = pd.Index(np.frombuffer(row["terms"].as_py(), "<u8"))
        self.frequencies = np.frombuffer(row["frequencies"].as_buffer(), "<u4").astype(
            np.int64
        )
        self.lists = counts_to_bounds(self.frequencies)
        positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        self.postings = np.append(
            bounds_to_group_ids(self.lists) << 32 | positions,
            np.iinfo(np.int64).max >> 1,
        )

    def matches(self, windows: _QueryWindows, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as arrays with four rows: window, document, start and end."""
        term_ids = self.terms.get_indexer(windows.terms)
        candidate_windows = np.flatnonzero(
            np.append(term_ids >= 0, True)[windows.words].all(axis=1)
        )
        terms = np.append(term_ids, -1)[windows.words[candidate_windows]]
        by_rarity = np.argsort(np.append(self.frequencies, 1 << 40)[terms], axis=1)
        rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
        for chunk_start, chunk_end in chunk_by_weight(
            self.frequencies[rarest], _CANDIDATE_BATCH_SIZE
        ):
            counts = self.frequencies[rarest[chunk_start:chunk_end]]
            anchors = (
                self.postings[
                    concat_ranges(self.lists[rarest[chunk_start:chunk_end]], counts)
                ]
                & 0xFFFFFFFF
            )
            for num_inserted in range(slop + 1):
                window = np.repeat(np.arange(chunk_start, chunk_end), counts)
                start = anchors - by_rarity[window, 0] - num_inserted
                for offsets in by_rarity.T[1:]:
                    term = terms[window, offsets[window]]
                    expected = start + offsets[window]
                    within_slop = (term < 0) | (
                        self._seek(term, expected) <= expected + slop
                    )
                    window = window[within_slop]
                    start = start[within_slop]
                hits = self._in_order(
                    terms, window[start >= 0], start[start >= 0], slop
                )
                hits[0] = candidate_windows[hits[0]]
                yield hits

    def _in_order(
        self, terms: np.ndarray, window: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the candidates whose words occur in order from ``start``, within ``slop`` and in one document."""
        end, length = start, 0
        for column in terms.T:
            term = column[window]
            end = np.where(term < 0, end, self._seek(term, end) + 1)
            length = length + (term >= 0)
        document = np.searchsorted(self.bounds, start, "right") - 1
        matches_at_start = self._seek(terms[window, 0], start) == start
        is_match = (
            matches_at_start
            & (end - start <= length + slop)
            & (end <= self.bounds[document + 1])
        )
        return np.stack([window, document, start, end])[:, is_match]

    def _seek(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after ``position``, or a sentinel far past the end of the segment."""
        base = term << 32
        return np.minimum(
            self.postings[np.searchsorted(self.postings, base + position)] - base,
            1 << 31,
        )


def _search_block(index: DataFrame, windows: _QueryWindows, slop: int) -> DataFrame:
    broadcast_windows = BroadcastValue(index.sparkSession, windows)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                yield _search_segment(
                    row["segment"].as_py(),
                    _IndexSegment(row),
                    broadcast_windows.value,
                    slop,
                )

    return index.mapInArrow(
        search_partition,
        f"segment bigint, place bigint, {_DOCUMENT_SCHEMA}, hit_spans {SPANS_TYPE}, item_ids array<string>",
    )


def _search_segment(
    segment_id: int, segment: _IndexSegment, windows: _QueryWindows, slop: int
) -> pa.RecordBatch:
    window, document, start, end = np.hstack(
        [np.zeros((4, 0), np.int64), *segment.matches(windows, slop)]
    )
    doc_indices = np.arange(len(segment.documents) + 1)
    shift = (document << 32) - segment.bounds[document]
    starts, ends = merge_spans(start + shift, end + shift)

    hit_keys = np.unique(document << 32 | window)
    window_ids = hit_keys & 0xFFFFFFFF
    counts = np.diff(windows.item_bounds)[window_ids]
    item_keys = np.unique(
        np.repeat(hit_keys - window_ids, counts)
        | windows.items[concat_ranges(windows.item_bounds[window_ids], counts)]
    )
    item_ids = pa.array(windows.item_ids, pa.string()).take(item_keys & 0xFFFFFFFF)
    return pa.record_batch(
        {
            "segment": np.full(len(segment.documents), segment_id),
            "place": doc_indices[:-1],
            **{
                field.name: segment.documents.field(field.name)
                for field in segment.documents.type
            },
            "hit_spans": build_span_lists(
                np.searchsorted(starts >> 32, doc_indices),
                starts & 0xFFFFFFFF,
                ends & 0xFFFFFFFF,
            ),
            "item_ids": lists(np.searchsorted(item_keys >> 32, doc_indices), item_ids),
        }
    )
