import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventsluice.llm.lm_scoring import score_documents
from eventsluice.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    sample_folder,
    read_sample_rows,
    split_words,
    write_data_folder,
)


def decisions(text, depth):
    """Yield ``(bit prefix, context, bit)`` for each binary decision, with the most recent context byte first."""
    data = b"\xff" * depth + b" ".join(split_words(text)) + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:k], data[pos - depth : pos][::-1], bits[k]) for k in range(8)
        )


def weighted(seen):
    """Return the log probability of ``(context, bit)`` pairs using the recursive definition of context-tree weighting."""
    counts = Counter()
    estimate = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        estimate += math.log((counts[bit] + 0.5) / (counts.total() + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        np.logaddexp(estimate, sum(map(weighted, children.values()))) - math.log(2)
        if children
        else estimate
    )


def compute_baseline(rows):
    held_out = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 1 for row in rows
    ]
    tokenized_docs = [[*split_words(row[1]), None] for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for row, is_held_out, tokens in zip(rows, held_out, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield row[0], is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_matches_baseline(result, rows):
    actual, expected = (
        sorted(records, key=lambda row: (repr(row[:5]), row[5]))
        for records in ([row[:6] for row in result], compute_baseline(rows))
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("depth, head_size", [(2, 1 << 20), (3, 8), (0, 0)])
def test_scores_match_reference_with_broadcast_or_joined_events(
    spark, depth, head_size
):
    rows = [(doc_id, prose(doc_id, 6, "abé")) for doc_id in range(6)] + [
        (6, "Ab  bA\nzz"),
        (7, None),
        (2, prose(2, 6, "abé")),
    ]
    trees = defaultdict(list)
    for prefix, context, bit in (
        decision
        for doc_id, text in rows
        if doc_id < 4
        for decision in decisions(text, depth)
    ):
        trees[prefix].append((context, bit))
    result = score_documents(
        documents(spark, rows), col("doc_id") < 4, depth, head_size
    ).collect()
    assert len(result) == len(rows)
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id < 4
        for token in [*split_words(text), None]
    )
    for row in result:
        text = dict(rows)[row.doc_id]
        log_probs = [
            weighted([*trees[prefix], (context, bit)]) - weighted(trees[prefix])
            for prefix, context, bit in decisions(text, depth)
        ]
        assert row.score == pytest.approx(sum(log_probs) / math.log(10), rel=1e-7)
        assert row.bits_per_byte == pytest.approx(
            -8 * np.mean(log_probs) / math.log(2), rel=1e-7
        )
        token_counts = np.array([counts[token] for token in [*split_words(text), None]])
        assert row.n_known == (token_counts > 0).sum()
        assert row.base_score == pytest.approx(
            np.log10(
                (token_counts + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            ).sum()
        )


def test_sample_corpus_matches_baseline_and_has_low_held_out_bits_per_byte(spark):
    result = language_model_scores(spark, sample_folder()).collect()
    assert_matches_baseline(result, read_sample_rows())
    assert np.median([row.bits_per_byte for row in result if row.held_out]) < 2.7


def test_scores_edge_case_rows(spark, tmp_path):
    result = language_model_scores(
        spark, write_data_folder(tmp_path, make_edge_case_rows())
    ).collect()
    assert_matches_baseline(result, make_edge_case_rows())
    assert all(-math.inf < row.score < 0 for row in result)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    [row] = score_documents(
        documents(spark, [(1, "some text")]), lit(None).cast("boolean"), depth=1
    ).collect()
    assert (row.held_out, row.n_known, row.train_tokens, row.bits_per_byte) == (
        True,
        0,
        0,
        pytest.approx(8),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(True)).collect() == []
