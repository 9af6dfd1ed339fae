"""Count tokens with a persistent cache keyed by digest, so each text is encoded once per tokenizer across runs."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from eventsluice.llm.texts import counts_to_bounds, chunk_by_weight, slice_batches
from eventsluice.sinks.folder import Folder

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_SLICE_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 1 << 18
_WORD_CACHE_BYTES = 16 << 20


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. Texts are encoded
    in full, without added special tokens, truncation or padding. ``cache_dir`` is a shared cache of counts,
    partitioned by a digest of the tokenizer file and its library version, and keyed by the SHA-256 of the
    normalised text. Only distinct cache misses are encoded, and their counts are appended to the cache.

    Normalisation only replaces null with an empty string, because case and whitespace affect counts.
    Duplicate rows and null ids are counted like any other row, empty input returns no rows, and other
    columns are ignored. Cache entries appended by concurrent runs are deduplicated on read.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(tokenizer_file)
    if tokenizer_path.suffix not in _LIBRARIES:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_LIBRARIES)}, unlike {tokenizer_path.name!r}"
        )
    library = _LIBRARIES[tokenizer_path.suffix]
    model_bytes = tokenizer_path.read_bytes()
    partition = (
        "tokenizer="
        + hashlib.sha256(
            f"{library} {version(library)}\n".encode() + model_bytes
        ).hexdigest()
    )
    broadcast_model = spark.sparkContext.broadcast(model_bytes)

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(f"{cache_dir}/{partition}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            counter = counter or _build_token_counter(library, broadcast_model.value)
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": counter(batch["text"])}
            )
            pa.default_memory_pool().release_unused()

    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    texts = texts.withColumn("digest", expr("unhex(sha2(text, 256))"))
    cache_misses = texts.select("digest", "text").dropDuplicates(["digest"])
    if Folder(spark, cache_dir).exists(partition):
        cache_misses = cache_misses.join(read_cache(), "digest", "left_anti")
    cache_misses.mapInArrow(encode, _CACHE_SCHEMA).write.parquet(
        f"{cache_dir}/{partition}", mode="append"
    )

    counts = read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    sizes = texts.selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "digest"
    )
    # A separate shuffle before the join lets Spark split a partition skewed by a heavily duplicated text.
    return sizes.join(counts.hint("rebalance"), "digest", "left").drop("digest")


def _build_token_counter(
    library: str, model_bytes: bytes
) -> Callable[[pa.Array], np.ndarray]:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        return _make_batched_counter(
            lambda texts: processor.encode(texts, num_threads=1)
        )
    # Disable parallelism: a task has one core, and each extra thread would keep its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counter = _make_batched_counter(
        lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )
    return _CachedWordCounter(counter) if _splits_before_spaces(tokenizer) else counter


def _make_batched_counter(
    encode: Callable[[list[str]], list],
) -> Callable[[pa.Array], np.ndarray]:
    """Return a counter that encodes in small batches, because an encoding uses far more memory than its text."""

    def count_in_batches(texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for start, end in chunk_by_weight(
            pc.binary_length(texts).to_numpy() + 16, _ENCODE_BATCH_BYTES
        ):
            counts[start:end] = list(map(len, encode(texts[start:end].to_pylist())))
        return counts

    return count_in_batches


def _splits_before_spaces(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return True if no token can span a word and the following space, as with plain byte-level BPE."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.get("type") == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )


class _CachedWordCounter:
    """Sums per-word token counts, calling the tokenizer only for words missing from this task's cache."""

    def __init__(self, counter: Callable[[pa.Array], np.ndarray]):
        self._count = counter
        self._forget()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self._words.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        parts = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(parts), np.uint8)
        offsets = counts_to_bounds([len(part) for part in parts])
        # Visible ASCII and two-byte characters from U+00C0 onwards are never whitespace.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        cumulative_counts = counts_to_bounds(
            self._look_up(words.dictionary)[words.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, offsets)])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._counts = np.concatenate([self._counts, self._count(new_words)])
        return self._counts[indices]

    def _forget(self) -> None:
        self._words, self._counts = pa.array([], pa.large_string()), np.zeros(
            0, np.int64
        )
