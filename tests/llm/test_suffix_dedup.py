import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventsluice.llm.queries import substring_repeats
from eventsluice.llm.suffix_array import build_suffix_array
from eventsluice.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    replace_words,
    documents,
    sort_distinct_documents,
    make_edge_case_rows,
    prose,
    assert_same_rows,
    sample_folder,
    read_sample_rows,
)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            retained_bytes,
        )
    return [results[row[:2]] for row in rows]


def run(spark, rows, **options):
    results = remove_repeated_substrings(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in results
    ]


@settings(max_examples=400)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2**40]), max_size=70))
def test_suffix_array_sorts_all_suffixes(symbols):
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_sample_corpus_matches_brute_force(spark):
    reference_rows = brute_force(read_sample_rows(), 100)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_rows
    ]
    assert_same_rows(substring_repeats(spark, sample_folder()).collect(), expected)


def test_handles_edge_cases_and_minimum_length_duplicates(spark):
    text = prose("edge", 60, "abcdefgh")
    rows = make_edge_case_rows() + [
        (1, text),
        (2, f"#{text[:99]}#"),
        (3, f"#{text[120:220]}#"),
        (4, text[:50]),
        (5, text[50:130]),
    ]
    actual = run(spark, rows)
    assert_same_rows(actual, brute_force(rows, 100))
    assert (3, 102, [(1, 101)], b"##") in actual and (
        908,
        3000,
        [(1, 3000)],
        b"x",
    ) in actual


@pytest.mark.parametrize("length", [7, 100])
def test_splitting_skewed_anchors_preserves_results(spark, length):
    boilerplate = prose("notice", 11)
    base_text = prose("base", 60)
    rows = [
        (
            i,
            f"{prose(i, 15)} {boilerplate} {prose(-i, 15)} {replace_words(base_text, i, i % 3)}",
        )
        for i in range(150)
    ]
    rows += [rows[0], (200, "na" * 2000), (201, "ba" + "na" * 700)]
    assert_same_rows(
        run(spark, rows, length=length, shard_bytes=600), brute_force(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert run(spark, []) == []
