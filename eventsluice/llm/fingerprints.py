"""A homomorphic multiset hash of a document's paragraphs, similar to a lattice hash.

Each paragraph (a line, without its line feed) is expanded by SHAKE-128 into a wide vector. A fingerprint
is the hex-encoded sum of these vectors modulo 2 ** 16. It is therefore order-independent but sensitive
to duplicates, and inserting or deleting a paragraph takes one addition or subtraction.

The first lanes are uniformly distributed and determine equality. Each remaining lane holds plus or minus
the square root of the paragraph's length. Their sum is a random projection, whose cosine similarity
estimates the fraction of two documents' bytes that are in shared paragraphs. The vector width protects
against accidental collisions, not adversarial ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from eventsluice.llm.corpus import annotate
from eventsluice.llm.texts import change_mask, slice_batches

EQUALITY_LANES = 64
SIMILARITY_LANES = 256
_LANES = EQUALITY_LANES + SIMILARITY_LANES
_DIGEST_BYTES = 2 * EQUALITY_LANES + SIMILARITY_LANES // 8
_PARAGRAPH_BATCH_SIZE = 2048


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's full ``text``, replacing any existing column of that name.

    Empty lines are ignored, so null and empty texts have an all-zero fingerprint. Rows are processed
    independently: ids may be null or duplicated, and empty input produces empty output.
    """
    return annotate(
        docs,
        "fingerprint string",
        lambda texts: [_to_hex(_sum_paragraph_vectors(_split_paragraphs(texts)))],
    )


def update_fingerprint(
    fingerprint: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in ``inserted`` and removing those in ``deleted``.

    The original document isn't needed. Null is treated as an empty document, or as no paragraphs.
    """

    def update(
        fingerprints: pd.Series, insertions: pd.Series, deletions: pd.Series
    ) -> pd.Series:
        added, removed = (
            _sum_paragraph_vectors(
                _split_paragraphs(pa.array(texts, pa.large_string()))
            )
            for texts in (insertions, deletions)
        )
        return _to_hex(_from_hex(fingerprints) + added - removed).to_pandas()

    return pandas_udf(update, "string")(fingerprint, inserted, deleted)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity to within about 0.06: 1 only for equal fingerprints, near 0 if no paragraphs are shared."""

    def compare(left_hex: pd.Series, right_hex: pd.Series) -> pd.Series:
        return pd.Series(_compute_similarity(_from_hex(left_hex), _from_hex(right_hex)))

    return pandas_udf(compare, "double")(left, right)


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and compare it with its ``edited`` version and with the ``other`` text.

    The edited fingerprint is computed incrementally, by hashing only the inserted and deleted paragraphs.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_other`` for each row. Null texts are treated as empty, and extra columns
    are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            old_paragraphs, new_paragraphs = _split_paragraphs(
                batch["text"]
            ), _split_paragraphs(batch["edited"])
            counts = [
                (Counter(old), Counter(new))
                for old, new in zip(old_paragraphs, new_paragraphs)
            ]
            before = _sum_paragraph_vectors(old_paragraphs)
            after = before + _sum_paragraph_vectors(
                [list((new - old).elements()) for old, new in counts]
            )
            after -= _sum_paragraph_vectors(
                [list((old - new).elements()) for old, new in counts]
            )
            results = {
                "fingerprint": _to_hex(before),
                "edited_fingerprint": _to_hex(after),
                "near_edited": _compute_similarity(before, after),
                "near_other": _compute_similarity(
                    before, _sum_paragraph_vectors(_split_paragraphs(batch["other"]))
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "n_chars", "edited_sha256")}
                | results
            )

    return revisions.selectExpr(
        "bigint(doc_id) AS doc_id",
        "bigint(coalesce(length(text), 0)) AS n_chars",
        "sha2(coalesce(edited, ''), 256) AS edited_sha256",
        *(f"string({name}) AS {name}" for name in ("text", "edited", "other")),
    ).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_other double",
    )


def _split_paragraphs(texts: pa.Array) -> list[list[bytes]]:
    return [
        list(filter(None, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _sum_paragraph_vectors(documents: list[list[bytes]]) -> np.ndarray:
    """Sum the paragraph vectors into one row per document, relying on unsigned overflow to reduce modulo 2 ** 16."""
    sums = np.zeros((len(documents), _LANES), np.uint16)
    paragraphs = [paragraph for document in documents for paragraph in document]
    doc_indices = np.repeat(
        np.arange(len(documents)), [len(document) for document in documents]
    )
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        chunk = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        doc_starts = np.flatnonzero(change_mask(doc_indices[chunk]))
        sums[doc_indices[chunk][doc_starts]] += np.add.reduceat(
            _hash_paragraphs(paragraphs[chunk]), doc_starts, dtype=np.uint16
        )
    return sums


def _hash_paragraphs(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        [hashlib.shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in paragraphs]
    )
    lanes = np.frombuffer(digests, "<u2").reshape(len(paragraphs), -1)
    signs = (
        np.unpackbits(lanes[:, EQUALITY_LANES:].copy().view(np.uint8), axis=1).astype(
            np.uint16
        )
        * 2
        - 1
    )
    sqrt_lengths = np.ceil(
        np.sqrt([len(paragraph) for paragraph in paragraphs])
    ).astype(np.uint16)
    return np.hstack([lanes[:, :EQUALITY_LANES], signs * sqrt_lengths[:, None]])


def _compute_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b = (
        vectors[:, EQUALITY_LANES:].astype(np.int16).astype(np.float64)
        for vectors in (left, right)
    )
    cosine = (a * b).sum(axis=1) / np.maximum(
        np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)), 1
    )
    return np.where((left == right).all(axis=1), 1.0, np.clip(cosine, 0, 1 - 1e-6))


def _to_hex(sums: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in sums.astype(">u2")], pa.string())


def _from_hex(fingerprints: pd.Series) -> np.ndarray:
    hex_digits = "".join(fingerprints.fillna("0000" * _LANES))
    return (
        np.frombuffer(bytes.fromhex(hex_digits), ">u2")
        .reshape(len(fingerprints), _LANES)
        .astype(np.uint16)
    )
