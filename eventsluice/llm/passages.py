"""Find passages repeated verbatim across documents, regardless of paragraph boundaries.

Each sliding window of ``length`` words is treated as a paragraph with a single MinHash value, computed over
shingles of half its length. Adjacent windows usually select the same shingle, which keeps the row count low,
while identical windows always collide and the selected shingles leave no gaps inside a repeated passage. Both
ends of the passage are then compared with the earlier document's text to find its exact boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.llm.corpus import (
    KEY_COLUMNS,
    Workspace,
    extract_span_bytes,
    with_document_keys,
)
from eventsluice.llm.linking import LOCATION_STRUCT
from eventsluice.llm.texts import (
    SPLIT_AT_SPACE,
    change_mask,
    find_words,
    concat_texts,
    concat_ranges,
    rolling_hashes,
    slice_batches,
    window_minima,
)

_SHINGLE_KEY = ["minhash", "checksum"]
_CONTEXT_BYTES_PER_WORD = 10


def find_repeated_passages(
    docs: DataFrame, workspace: Workspace, length: int
) -> DataFrame:
    """Return spans of at least ``length / 2`` words that also occur in an earlier document.

    Each row has ``KEY_COLUMNS``, ``start`` and ``end``. Spans at a passage boundary also include the bytes
    ``before`` and ``after`` their first occurrence, for use by ``extend_span``.
    """
    shingles = workspace.keep(_select_shingles(docs, length))
    duplicate_hashes = (
        shingles.groupBy("minhash").count().filter("`count` > 1").select("minhash")
    )
    shingles = workspace.keep(
        shingles.join(workspace.keep(duplicate_hashes).hint("shuffle_hash"), "minhash")
    )
    first_occurrences = workspace.keep(
        shingles.groupBy(*_SHINGLE_KEY).agg(expr(f"min({LOCATION_STRUCT}) AS first"))
    )

    window_spec = "OVER (PARTITION BY doc_key, text_key ORDER BY start)"
    is_interior = (
        f"lag(end) {window_spec} >= start AND lead(start) {window_spec} <= end"
    )
    duplicates = shingles.join(first_occurrences, _SHINGLE_KEY).filter(
        "doc_key <> first.doc_key OR text_key <> first.text_key"
    )
    duplicates = workspace.keep(
        duplicates.selectExpr("*", f"({is_interior}) IS NOT TRUE AS at_edge")
    )

    context_bytes = _CONTEXT_BYTES_PER_WORD * length
    context_bounds = [
        f"greatest(first.start - {context_bytes}, 0) AS start",
        f"first.end + {context_bytes} AS end",
    ]
    source_spans = duplicates.filter("at_edge").selectExpr(
        *_SHINGLE_KEY, "first", "first.doc_key", "first.text_key", *context_bounds
    )
    contexts = extract_span_bytes(docs, source_spans.distinct()).selectExpr(
        *_SHINGLE_KEY,
        "substring(piece, 1, first.start - start) AS before",
        "substring(piece, first.end - start + 1) AS after",
    )
    boundary_spans = duplicates.filter("at_edge").join(
        workspace.keep(contexts.distinct()), _SHINGLE_KEY
    )
    return boundary_spans.unionByName(duplicates.filter("NOT at_edge"), True).select(
        *KEY_COLUMNS, "start", "end", "before", "after"
    )


def extend_span(
    text: bytes, start: int, end: int, before: bytes | None, after: bytes | None
) -> tuple[int, int]:
    """Extend a span over adjacent whole words that match the context ``before`` and ``after`` its first occurrence."""
    if before is None or after is None:
        return start, end
    left_context = text[max(0, start - len(before) - 1) : start]
    return start - _common_word_prefix_length(
        left_context[::-1], before[::-1]
    ), end + _common_word_prefix_length(text[end : end + len(after) + 1], after)


def _common_word_prefix_length(context: bytes, source_context: bytes) -> int:
    prefix = commonprefix(
        [side.translate(SPLIT_AT_SPACE) + b" " for side in (context, source_context)]
    )
    return len(prefix[: prefix.rfind(b" ") + 1].rstrip())


def _select_shingles(docs: DataFrame, length: int) -> DataFrame:
    shingle_width = length // 2 + 1

    def select_min_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = concat_texts(batch["text"])
            words = find_words(data, offsets)
            hashes = words.hashes()
            shingles = rolling_hashes(hashes, shingle_width)
            window_starts = concat_ranges(
                words.bounds[:-1], np.maximum(np.diff(words.bounds) - length + 1, 0)
            )
            shingle_starts = window_minima(shingles, length - shingle_width + 1)[
                window_starts
            ]
            shingle_starts = shingle_starts[change_mask(shingle_starts)]
            row_indices, prefix_sums = np.searchsorted(
                words.bounds, shingle_starts, "right"
            ) - 1, np.cumsum(hashes)
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
                | {
                    "start": pa.array(
                        words.starts[shingle_starts] - offsets[row_indices], pa.int32()
                    ),
                    "end": pa.array(
                        words.ends[shingle_starts + shingle_width - 1]
                        - offsets[row_indices],
                        pa.int32(),
                    ),
                    "minhash": shingles[shingle_starts].view(np.int64),
                    "checksum": (
                        prefix_sums[shingle_starts + shingle_width - 1]
                        - prefix_sums[shingle_starts]
                    ).astype(np.int32),
                }
            )

    return with_document_keys(docs).mapInArrow(
        select_min_shingles,
        "doc_key bigint, text_key bigint, start int, end int, minhash bigint, checksum int",
    )
