"""Language identification by kernel ridge regression on a blended-spectrum presence kernel.

The kernel of two texts is the number of distinct byte n-grams they share, over all lengths up to
``longest``, normalized by the geometric mean of their distinct n-gram counts. The Nystroem method
restricts the regression to the span of a few landmark texts. Because the kernel is an inner product of
presence vectors, the landmarks reduce to one weight matrix, and scoring a batch is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from eventsluice.llm.corpus import BroadcastValue, Workspace, annotate
from eventsluice.llm.texts import (
    HASH_MULTIPLIER,
    build_translation_table,
    uint64_windows,
    concat_texts,
    bounds_to_group_ids,
    slice_batches,
)
from eventsluice.runtime import collect_settings

UNDETERMINED = "und"
LETTER = r"\p{L}"
_LETTERS_ONLY = build_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)
_MATRIX_CELLS = 1 << 20
_FITTING_TASKS = 8


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes n-grams of lower-cased letters, 1 to ``longest`` bytes long (at most 8), into ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield binary feature matrices in batches, with one row per text in input order."""
        batch_size = max(1, _MATRIX_CELLS >> self.bits)
        for start in range(0, len(texts), batch_size):
            data, offsets = concat_texts(
                pc.utf8_lower(texts[start : start + batch_size])
            )
            windows = uint64_windows(data.translate(_LETTERS_ONLY)).copy()
            row_offsets = bounds_to_group_ids(offsets) << self.bits
            features = np.zeros(((len(offsets) - 1) << self.bits) + 1, np.uint8)
            for length in range(1, self.longest + 1):
                ngrams = windows & np.uint64((1 << 8 * length) - 1)
                ngrams *= HASH_MULTIPLIER
                ngrams >>= np.uint64(64 - self.bits)
                indices = ngrams.view(np.int64)
                indices += row_offsets
                # Map n-grams that cross a text boundary to an extra trailing element, which is discarded.
                for distance in range(1, length):
                    indices[np.maximum(offsets[1:] - distance, offsets[:-1])] = -1
                features[indices] = 1
            yield features[:-1].reshape(-1, 1 << self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier whose ``weights`` have one row per ``spectrum`` feature and one column per language."""

    spectrum: NgramFeaturizer
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            batch_outputs = [
                matrix.astype(np.float32) @ self.weights
                for matrix in self.spectrum.presence(texts)
            ]
            # No normalization is needed: a text's norm scales all its outputs equally and cancels out of the score.
            outputs = np.concatenate(batch_outputs).astype(np.float64)
            positive_outputs = np.maximum(outputs, 0)
            has_letters = (
                pc.match_substring_regex(texts, LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions = np.where(has_letters, outputs.argmax(axis=1), predictions)
            scores = (
                has_letters
                * positive_outputs.max(axis=1)
                / np.maximum(positive_outputs.sum(axis=1), 1e-30)
            )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            pa.array(scores),
        ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's share of the positive one-vs-rest outputs.

    Predictions depend only on the full ``text``, so ids may be null or duplicated. A text that is null
    or has no letters gets ``und`` and a score of 0, as do all texts if the model has no languages. Ties
    are broken by language name. Other columns pass through, but existing ``lang_pred`` and ``score``
    columns are replaced.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model)
    return annotate(
        docs,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )


def fit_languages(
    training_df: DataFrame,
    max_rows: int = 4096,
    num_landmarks: int = 256,
    reg_param: float = 0.01,
    featurizer: NgramFeaturizer = NgramFeaturizer(),
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from at most ``max_rows`` distinct rows, balanced across languages.

    Rows are sampled by text hash. Rows with a null language or no letters are ignored, and empty input
    produces a model with no languages.
    """
    training_df = training_df.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).filter("lang IS NOT NULL")
    with Workspace(training_df.sparkSession) as work:
        sample = _balanced_sample(training_df, max_rows, work)
        sample = annotate(
            sample, "grams binary", lambda texts: [_pack_features(featurizer, texts)]
        )
        sample = work.keep(sample.select("lang", "turn", "grams"))
        languages = sorted(
            row["lang"] for row in collect_settings(sample.select("lang").distinct())
        )
        if not languages:
            return LanguageModel(
                featurizer, [], np.zeros((1 << featurizer.bits, 0), np.float32)
            )
        landmarks = [
            bytes(row.grams)
            for row in sample.orderBy("turn", "lang").take(
                max(num_landmarks, len(languages))
            )
        ]
        moments = _kernel_moments(sample, landmarks, languages)

    basis = _unpack_and_normalize(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    gram = whitening.T @ moments[:, : len(landmarks)] @ whitening
    targets = whitening.T @ moments[:, len(landmarks) :]
    coefficients = whitening @ np.linalg.solve(
        gram + reg_param * np.eye(len(gram)), targets
    )
    weights = basis.T @ coefficients.astype(np.float32)
    # Quantize the weights to integers whose sums are exact in float32, so scores don't depend on batching.
    return LanguageModel(
        featurizer,
        languages,
        np.round(weights * (2**23 / np.abs(weights).sum(axis=0).max())),
    )


def _balanced_sample(
    training_df: DataFrame, max_rows: int, work: Workspace
) -> DataFrame:
    """Downsample each language to about twice its quota before shuffling, then rank the rows and apply the quota."""
    lang_counts = work.keep(training_df.groupBy("lang").count())
    quota = max_rows / max(1, len(collect_settings(lang_counts)))
    return (
        training_df.join(broadcast(lang_counts), "lang")
        .filter(
            f"shiftrightunsigned(xxhash64(text), 11) / pow(2, 53) * `count` < {2 * quota + 8}"
        )
        .filter(col("text").rlike(LETTER))
        .select("lang", "text")
        .distinct()
        .withColumn(
            "turn",
            expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text))"),
        )
        .filter(f"turn <= {max(1, int(quota))}")
    )


def _kernel_moments(
    sample: DataFrame, landmarks: list[bytes], languages: list[str]
) -> np.ndarray:
    """Compute ``K'[K Y]``, where K is the sample-by-landmark kernel matrix and Y holds the one-vs-rest targets."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _unpack_and_normalize(landmarks)
        total = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for batch in slice_batches(batches, "grams", _MATRIX_CELLS // 2):
            kernel = (
                _unpack_and_normalize(batch["grams"].to_pylist()) @ basis.T
            ).astype(np.float64)
            targets = np.eye(len(languages))[
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    sorted_sample = sample.coalesce(_FITTING_TASKS).sortWithinPartitions("turn", "lang")
    partial_sums = sorted_sample.mapInArrow(accumulate, "total binary").collect()
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        len(landmarks), -1
    )


def _pack_features(featurizer: NgramFeaturizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            row.tobytes()
            for matrix in featurizer.presence(texts)
            for row in np.packbits(matrix, axis=1)
        ]
    )


def _unpack_and_normalize(packed: list[bytes]) -> np.ndarray:
    features = (
        np.unpackbits(np.frombuffer(b"".join(packed), np.uint8))
        .reshape(len(packed), -1)
        .astype(np.float32)
    )
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features
