import hashlib
import math

import pytest

from eventsluice.llm.fingerprints import (
    compare_revisions,
    fingerprint_similarity,
    update_fingerprint,
    with_fingerprints,
)
from tests.llm.support import documents, make_edge_case_rows, prose, assert_same_rows

LINES = [prose(line, 40) for line in range(12)]


def brute_force(text):
    lanes = [0] * 320
    for paragraph in filter(None, (text or "").encode().split(b"\n")):
        digest, weight = hashlib.shake_128(paragraph).digest(160), math.ceil(
            math.sqrt(len(paragraph))
        )
        vector = [int.from_bytes(digest[i : i + 2], "little") for i in range(0, 128, 2)]
        vector += [
            weight if bit == "1" else -weight
            for byte in digest[128:]
            for bit in f"{byte:08b}"
        ]
        lanes = [a + b for a, b in zip(lanes, vector)]
    return "".join(f"{lane % 65536:04x}" for lane in lanes)


def test_fingerprints_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows() + [(1, "a\n" * 5000)]
    result = (
        with_fingerprints(documents(spark, rows))
        .select("doc_id", "fingerprint", "score")
        .collect()
    )
    assert_same_rows(
        result, [(doc_id, brute_force(text), "clash") for doc_id, text in rows]
    )


def test_fingerprint_ignores_paragraph_order_but_not_duplicates_or_case(spark):
    rows = list(enumerate(["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC"]))
    original, shuffled, duplicated, case_changed = (
        row.fingerprint
        for row in sorted(with_fingerprints(documents(spark, rows)).collect())
    )
    assert original == shuffled and len({original, duplicated, case_changed}) == 3


def test_incremental_update_matches_recomputed_fingerprint(spark):
    rows = [
        (brute_force("a\nb\nb"), "c\nd", "b\na"),
        (None, "a", None),
        (brute_force("a"), None, "a"),
    ]
    edits_df = spark.createDataFrame(rows, "before string, plus string, minus string")
    edits_df = edits_df.withColumn(
        "after", update_fingerprint("before", "plus", "minus")
    )
    result = edits_df.select(
        "after",
        fingerprint_similarity("before", update_fingerprint("after", "minus", "plus")),
    ).collect()
    assert list(map(tuple, result)) == [
        (brute_force(text), 1.0) for text in ("b\nc\nd", "a", "")
    ]


def test_compare_revisions_updates_fingerprints_and_estimates_overlap(spark):
    original_text = "\n".join(LINES[:6])
    rows = [
        (shift, original_text, "\n".join(LINES[shift : shift + 6]), original_text)
        for shift in range(7)
    ] + [(None, None, "é", "")]
    df = spark.createDataFrame(
        rows, "doc_id bigint, text string, edited string, other string"
    )
    for row, (shift, text, edited, _) in zip(
        compare_revisions(df).collect(), rows, strict=True
    ):
        assert (row.n_chars, row.edited_sha256) == (
            len(text or ""),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        assert (row.fingerprint, row.edited_fingerprint, row.near_other) == (
            brute_force(text),
            brute_force(edited),
            1,
        )
        assert row.near_edited == pytest.approx(
            0 if shift is None else 1 - shift / 6, abs=0.17
        )
        assert (row.near_edited == 1) == (shift == 0)
    assert (
        compare_revisions(df.limit(0)).collect()
        == with_fingerprints(documents(spark, [])).collect()
        == []
    )
