"""Deduplicate paragraphs with MinHash LSH banding.

Paragraphs whose signatures match on every row of a band become candidates and are verified by exact Jaccard
similarity. Only the first paragraph of each connected component is kept. This misses passages copied into
otherwise dissimilar paragraphs, which ``passages`` detects with a sliding-window MinHash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventsluice.llm.corpus import (
    KEY_COLUMNS,
    SPANS_TYPE,
    Workspace,
    with_document_keys,
    materialize,
    with_spans,
)
from eventsluice.llm.linking import (
    DIGEST_COLUMNS,
    LOCATION_STRUCT,
    Linker,
    SimilarityConfig,
)
from eventsluice.llm.passages import find_repeated_passages, extend_span
from eventsluice.llm.shingles import build_shingle_sets
from eventsluice.llm.texts import (
    Words,
    change_mask,
    find_words,
    concat_texts,
    lists,
    splitmix64,
    slice_batches,
    merge_spans,
)

MAX_HASHES = 64
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def deduplicate_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
    min_words: int = 20,
    passage_words: int | None = 50,
    block_size: int = 64,
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence of each.

    A paragraph is a line of at least ``min_words`` words, or consecutive shorter lines that total at least
    that many. Two paragraphs exactly at the threshold collide with probability ``recall``; identical ones
    always do. Any sequence of ``passage_words`` words that also occurs in an earlier document is removed
    wherever it appears; pass None to disable this. Words are split on ASCII whitespace, with A-Z lowercased.
    Occurrences are ordered by id, then by offset.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` (in words), ``n_spans``,
    ``removed_spans`` (UTF-8 byte offsets, end exclusive) and the remaining ``text``. Null and empty texts are
    unchanged. Duplicate rows count as one document and share a result, different texts with the same id are
    ordered by hash, and null ids sort last. Empty input returns no rows, and other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        paragraphs = workspace.keep(
            _compute_paragraph_signatures(docs, similarity, recall, min_words)
        )
        linker = Linker(
            workspace, docs, paragraphs, _explode_band_buckets, similarity, block_size
        )
        duplicates = paragraphs.join(
            linker.leaders(linker.open_buckets), DIGEST_COLUMNS
        ).filter(f"{LOCATION_STRUCT} <> leader")
        duplicates = duplicates.selectExpr(
            *KEY_COLUMNS,
            "start",
            "end",
            "binary(NULL) AS before",
            "binary(NULL) AS after",
        )
        if passage_words:
            duplicates = duplicates.unionByName(
                find_repeated_passages(docs, workspace, passage_words)
            )
        duplicates = materialize(duplicates)
    output_schema = f"doc_id bigint, n_words bigint, n_removed bigint, n_spans bigint, removed_spans {SPANS_TYPE}, text string"
    return (
        with_spans(docs, duplicates)
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_duplicate_spans, output_schema)
    )


def tune_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return (bands, rows per band) that reach ``recall`` at the threshold, maximizing rows within ``max_hashes``."""
    if not 0 < recall < 1:
        raise ValueError("recall must lie strictly between 0 and 1")
    for rows_per_band in range(max_hashes, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.ceil(
                math.log1p(-recall) / math.log1p(-(threshold**rows_per_band))
            )
        )
        if bands * rows_per_band <= max_hashes or rows_per_band == 1:
            return bands, rows_per_band
    raise ValueError("banding needs at least one hash")


def _compute_paragraph_signatures(
    docs: DataFrame, similarity: SimilarityConfig, recall: float, min_words: int
) -> DataFrame:
    bands, rows_per_band = tune_bands(similarity.threshold, recall)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = concat_texts(batch["text"])
            words = find_words(data, offsets)
            row_indices, start_words, end_words = _find_paragraphs(
                data, words, min_words
            )
            shingle_sets = build_shingle_sets(
                words.hashes(), start_words, end_words, similarity.words
            )
            buckets = np.arange(bands, dtype=np.uint64)[None] << np.uint64(32)
            for minhashes in np.split(
                shingle_sets.minhashes(bands * rows_per_band), rows_per_band, axis=1
            ):
                buckets = splitmix64(buckets + minhashes)
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
                | {
                    "start": pa.array(
                        words.starts[start_words] - offsets[row_indices], pa.int32()
                    )
                }
                | {
                    "end": pa.array(
                        words.ends[end_words - 1] - offsets[row_indices], pa.int32()
                    )
                }
                | dict(zip(DIGEST_COLUMNS, shingle_sets.digests()))
                | {
                    "signature": lists(
                        np.arange(len(row_indices) + 1) * bands,
                        buckets.ravel().view(np.int64),
                    )
                }
            )

    paragraph_schema = "doc_key bigint, text_key bigint, start int, end int, digest_high bigint, digest_low bigint"
    return with_document_keys(docs).mapInArrow(
        compute_signatures, f"{paragraph_schema}, signature array<bigint>"
    )


def _explode_band_buckets(items: DataFrame) -> DataFrame:
    return items.selectExpr("explode(signature) AS bucket", "item")


def _find_paragraphs(
    data: bytes, words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each paragraph's row index, start word index and exclusive end word index."""
    newline_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    line_bounds = np.unique(
        np.append(0, np.searchsorted(words.starts, newline_offsets))
    )
    row_indices = np.searchsorted(words.bounds, line_bounds[:-1], "right") - 1
    is_long_line = np.diff(line_bounds) >= min_words
    is_paragraph_start = (
        is_long_line | change_mask(is_long_line) | change_mask(row_indices)
    )
    bounds = np.append(line_bounds[:-1][is_paragraph_start], line_bounds[-1])
    has_min_words = np.diff(bounds) >= min_words
    return (
        row_indices[is_paragraph_start][has_min_words],
        bounds[:-1][has_min_words],
        bounds[1:][has_min_words],
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        spans = [
            _merged(text, duplicates) if duplicates else []
            for text, duplicates in zip(texts, batch["spans"].to_pylist())
        ]
        removed_word_counts = [
            sum(len(text[start:end].split()) for start, end in doc_spans)
            for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(find_words(*concat_texts(batch["text"])).bounds),
                "n_removed": removed_word_counts,
                "n_spans": [len(doc_spans) for doc_spans in spans],
                "removed_spans": pa.array(spans, _SPAN_TYPE),
                "text": pa.array(map(_remove_spans, texts, spans), pa.binary()).view(
                    pa.string()
                ),
            }
        )


def _merged(text: bytes, duplicates: list[dict]) -> list[tuple[int, int]]:
    starts, ends = merge_spans(
        *np.array([extend_span(text, **duplicate) for duplicate in duplicates]).T
    )
    return list(zip(starts.tolist(), ends.tolist()))


def _remove_spans(text: bytes | None, spans: list[tuple[int, int]]) -> bytes | None:
    """Remove the spans from ``text``, collapsing the whitespace around each into a single newline or space."""
    if not spans:
        return text
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    output_parts, whitespace = [], b""
    for start, end in zip(offsets[::2], offsets[1::2]):
        segment = text[start:end]
        stripped = segment.strip()
        whitespace += segment[: len(segment) - len(segment.lstrip())]
        if stripped:
            output_parts += [b"\n" if b"\n" in whitespace else b" ", stripped]
            whitespace = segment[len(segment.rstrip()) :]
    return b"".join(output_parts[1:])
