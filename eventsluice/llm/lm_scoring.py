"""Score documents with a byte-level context-tree model and a word-level unigram baseline.

Each model is a lookup table from an *event* (a byte with its context, or a word) to a log probability,
with events counted across all documents. A bounded number of the most frequent events are broadcast and
looked up within each task. The rest are scored with a join, so the tables can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from eventsluice.llm.context_tree import MAX_DEPTH, compute_byte_scores
from eventsluice.llm.corpus import BroadcastValue, Workspace, materialize
from eventsluice.llm.texts import (
    counts_to_bounds,
    uint64_windows,
    find_words,
    concat_texts,
    lists,
    concat_ranges,
    slice_batches,
)

# Word events have negative keys derived from their hash; byte events have non-negative keys.
_END_WORD = np.iinfo(np.int64).min
# This byte never occurs in UTF-8, so it marks the end of a text and pads the context before its start.
_END_BYTE = b"\xff"
_EVENT_BATCH_SIZE = 1 << 22
_MAX_BUFFERED_COUNTS = 1 << 21


def score_documents(
    docs: DataFrame, training: Column, depth: int = 4, head_size: int = 1 << 20
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score the full text of every row.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token.
    The context-tree model reads the words joined by single spaces and uses ``depth`` bytes of context. The
    baseline gives each token the smoothed probability ``(c + 0.5) / (N + 0.5 * (V + 1))``. At most
    ``head_size`` events per model are broadcast; this limit does not affect the results.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` (log10 probabilities), ``n_bytes`` (encoded length, including the end marker)
    and ``bits_per_byte``. A null or empty text consists only of the end-of-text token. Duplicate rows each
    count in training and scoring, ids may be null, and a null ``training`` is treated as false. Without
    training data, every byte costs eight bits. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    spark = docs.sparkSession
    held_out = (~training.eqNullSafe(True)).alias("held_out")
    docs = docs.select(
        expr("bigint(doc_id) AS doc_id"), held_out, expr("string(text) AS text")
    )
    with Workspace(spark) as workspace:
        counts = docs.mapInArrow(
            partial(_count_events, depth=depth),
            "key bigint, learnt bigint, uses bigint",
        )
        counts = workspace.keep(
            counts.groupBy("key").agg(
                F.sum("learnt").alias("learnt"), F.sum("uses").alias("uses")
            )
        )
        histogram = counts.groupBy(
            expr("key < 0 AS word"), expr("floor(4 * log2(uses))")
        ).agg(
            *map(
                expr,
                [
                    "min(uses) AS uses",
                    "count(*) AS keys",
                    "sum(learnt) AS total",
                    "count_if(learnt > 0) AS known",
                ],
            )
        )
        histogram = sorted(histogram.collect(), key=lambda bucket: -bucket.uses)
        train_tokens, vocab_size = (
            sum(bucket[name] for bucket in histogram if bucket.word)
            for name in ("total", "known")
        )
        smoothed_total = train_tokens + 0.5 * (vocab_size + 1)

        word_scores = counts.where("key < 0").selectExpr(
            "key", "uses", f"log10((learnt + 0.5D) / {smoothed_total}D) AS score"
        )
        event_scores = workspace.keep(
            word_scores.union(
                compute_byte_scores(counts.where("key >= 0"), depth, workspace)
            )
        )
        is_common = f"uses >= IF(key < 0, {_common_event_threshold(histogram, True, head_size)}, {_common_event_threshold(histogram, False, head_size)})"
        common_scores = event_scores.where(is_common).select("key", "score").toArrow()
        common_scores = BroadcastValue(
            spark, (common_scores["key"].to_numpy(), common_scores["score"].to_numpy())
        )
        # Out-of-vocabulary words score below this threshold; words seen in training score above it.
        known_above = -math.log10(smoothed_total)

        score_schema = "n_tokens bigint, n_bytes bigint, n_known bigint, base_score double, score double, rare array<bigint>"
        score_batches = partial(
            _score_common, head=common_scores, depth=depth, known_above=known_above
        )
        scored = docs.mapInArrow(
            score_batches, f"doc_id bigint, held_out boolean, {score_schema}"
        )
        scored = workspace.keep(scored.withColumn("row", monotonically_increasing_id()))
        rare_scores = scored.selectExpr("row", "explode(rare) AS key").join(
            event_scores.where(f"NOT ({is_common})"), "key"
        )
        rare_scores = rare_scores.groupBy("row").agg(
            expr(f"count_if(key < 0 AND score > {known_above}D) AS more_known"),
            expr("sum(IF(key < 0, score, 0)) AS more_base"),
            expr("sum(IF(key < 0, 0, score)) AS more"),
        )
        scored = scored.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known + coalesce(more_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            "base_score + coalesce(more_base, 0) AS base_score",
            "score + coalesce(more, 0) AS score",
            "n_bytes",
        )
        return materialize(
            scored.selectExpr("*", "-score * log2(10) / n_bytes AS bits_per_byte")
        )


def _common_event_threshold(histogram: list, is_word: bool, head_size: int) -> int:
    """Return the minimum frequency for a common event, such that at most ``head_size`` of a model's events qualify."""
    min_frequency = np.iinfo(np.int64).max
    for bucket in (bucket for bucket in histogram if bucket.word == is_word):
        head_size -= bucket["keys"]
        if head_size < 0:
            break
        min_frequency = bucket.uses
    return min_frequency


def _word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the event key of every token, and the offsets that delimit each text's keys."""
    words = find_words(*concat_texts(texts))
    keys = np.insert(
        words.hashes().view(np.int64) | _END_WORD, words.bounds[1:], _END_WORD
    )
    return keys, words.bounds + np.arange(len(words.bounds))


def _byte_events(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the event key of every byte with its context, and the offsets that delimit each text's keys."""
    normalized = [
        b" ".join(text.lower().split())
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    sizes = np.fromiter(map(len, normalized), np.int64, len(normalized)) + 1
    windows = uint64_windows(
        _END_BYTE * depth + (_END_BYTE * (depth + 1)).join([*normalized, b""])
    )
    is_valid = np.ones(len(windows) - depth, bool)
    is_valid[
        concat_ranges(np.cumsum(sizes + depth) - depth, np.full(len(sizes), depth))
    ] = False
    keys = (windows[: len(is_valid)] & np.uint64((1 << 8 * depth + 8) - 1))[is_valid]
    return keys.view(np.int64), counts_to_bounds(sizes)


def _count_events(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate event counts map-side in a bounded buffer, so few rows are shuffled even for hot keys."""
    buffer: list[np.ndarray] = []
    for batch in slice_batches(batches, size=_EVENT_BATCH_SIZE):
        for held_out in (False, True):
            rows = batch.filter(pc.equal(batch["held_out"], held_out))
            for extract_events in (_word_events, partial(_byte_events, depth=depth)):
                keys = pa.chunked_array(
                    [
                        extract_events(chunk["text"])[0]
                        for chunk in slice_batches([rows])
                    ],
                    pa.int64(),
                )
                keys, counts = (
                    column.to_numpy() for column in keys.value_counts().flatten()
                )
                buffer.append(np.stack([keys, counts * (not held_out), counts]))
        if sum(chunk.shape[1] for chunk in buffer) > _MAX_BUFFERED_COUNTS:
            buffer = [_merge_counts(buffer)]
            if buffer[0].shape[1] > _MAX_BUFFERED_COUNTS // 2:
                yield pa.record_batch(list(buffer.pop()), ["key", "learnt", "uses"])
    if buffer:
        yield pa.record_batch(list(_merge_counts(buffer)), ["key", "learnt", "uses"])


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    codes, keys = pd.factorize(np.concatenate([chunk[0] for chunk in partial_counts]))
    sums = [
        np.bincount(
            codes, np.concatenate([chunk[row] for chunk in partial_counts])
        ).astype(np.int64)
        for row in (1, 2)
    ]
    return np.stack([keys, *sums])


def _score_common(
    batches: Iterator[pa.RecordBatch],
    head: BroadcastValue,
    depth: int,
    known_above: float,
) -> Iterator[pa.RecordBatch]:
    """Sum each text's common event scores from the broadcast table, and return unmatched keys in ``rare``."""
    key_index = None
    for batch in slice_batches(batches):
        if key_index is None:
            key_index = pd.Index(head.value[0])
            scores = np.append(head.value[1], 0.0)
        (word_keys, word_bounds), (ngram_keys, ngram_bounds) = _word_events(
            batch["text"]
        ), _byte_events(batch["text"], depth)
        word_indices = key_index.get_indexer(word_keys)
        ngram_indices = key_index.get_indexer(ngram_keys)
        rare_words = np.flatnonzero(word_indices < 0)
        rare_ngrams = np.flatnonzero(ngram_indices < 0)
        row_numbers = np.append(
            np.searchsorted(word_bounds, rare_words, "right"),
            np.searchsorted(ngram_bounds, rare_ngrams, "right"),
        )
        rare_keys = np.append(word_keys[rare_words], ngram_keys[rare_ngrams])[
            np.argsort(row_numbers, kind="stable")
        ]
        is_known = (word_indices >= 0) & (scores[word_indices] > known_above)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(word_bounds),
                "n_bytes": np.diff(ngram_bounds),
                "n_known": np.add.reduceat(is_known, word_bounds[:-1], dtype=np.int64),
                "base_score": np.add.reduceat(scores[word_indices], word_bounds[:-1]),
                "score": np.add.reduceat(scores[ngram_indices], ngram_bounds[:-1]),
                "rare": lists(
                    counts_to_bounds(
                        np.bincount(row_numbers - 1, minlength=len(batch))
                    ),
                    rare_keys,
                ),
            }
        )
