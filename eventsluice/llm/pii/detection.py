"""Detect and mask PII in a DataFrame of documents. Rows are processed within their partition, with no shuffle."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventsluice.llm.corpus import BroadcastValue, annotate
from eventsluice.llm.pii.crf import SkipChainCrf
from eventsluice.llm.pii.examples import generate_synthetic_examples

DEFAULT_EXAMPLES = 400
_SPANS_DDL = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@cache
def default_model() -> SkipChainCrf:
    """Return a CRF trained on ``DEFAULT_EXAMPLES`` synthetic texts.

    If you have labelled data, fit a ``SkipChainCrf`` on that instead.
    """
    return SkipChainCrf().fit(generate_synthetic_examples(DEFAULT_EXAMPLES))


def find_personal_data(docs: DataFrame, model: SkipChainCrf | None = None) -> DataFrame:
    """Add a ``spans`` column with the PII found in each row's full ``text``, ordered by start and kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag.
    Pattern matches (email, ip, card, phone) are always retained, even if they overlap. The model adds names,
    secrets, local phone numbers and repeated mentions. Null and empty texts have no spans. Rows are processed
    independently, so IDs may be null or duplicated. Other columns pass through, except an existing ``spans``.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model or default_model())
    return annotate(
        docs,
        f"spans {_SPANS_DDL}",
        lambda texts: [
            pa.array(broadcast_model.value.find(_decode_texts(texts)), _SPAN_TYPE)
        ],
    )


def mask_personal_data(docs: DataFrame, model: SkipChainCrf | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null, and all other
    columns are unchanged.
    """
    broadcast_model = BroadcastValue(docs.sparkSession, model or default_model())

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        decoded = _decode_texts(texts)
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        return [
            pa.array(
                list(map(_mask_spans, decoded, broadcast_model.value.find(decoded))),
                pa.string(),
                mask=null_mask,
            )
        ]

    return annotate(docs, "text string", mask_batch).select(
        *(col(f"`{name}`") for name in docs.columns)
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
