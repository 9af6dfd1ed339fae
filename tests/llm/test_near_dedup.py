import re

import pytest

from eventsluice.llm import near_dedup
from eventsluice.llm.corpus import Workspace
from eventsluice.llm.linking import SimilarityConfig
from eventsluice.llm.near_dedup import find_near_duplicates, trees_for_recall
from eventsluice.llm.queries import near_duplicate_components
from tests.llm.support import (
    replace_words,
    documents,
    find_component_roots,
    sort_distinct_documents,
    make_edge_case_rows,
    prose,
    assert_same_rows,
    sample_folder,
    read_sample_rows,
    make_shingles,
    split_words,
)
from tests.test_physical_plans import get_physical_plan

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force(rows, width, threshold):
    docs = sort_distinct_documents(rows)
    shingle_sets = [make_shingles(split_words(text), width) for _, text in docs]
    roots = find_component_roots(shingle_sets, threshold)
    results = {
        doc: (doc[0], len(shingles), docs[root][0], docs[root] == doc)
        for doc, shingles, root in zip(docs, shingle_sets, roots)
    }
    return [results[row[:2]] for row in rows]


def test_sample_corpus_matches_brute_force(spark):
    result_df = near_duplicate_components(spark, sample_folder())
    assert result_df.columns == COLUMNS
    assert_same_rows(result_df.collect(), brute_force(read_sample_rows(), 3, "0.85"))


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = prose("chain", 400).split()
    rows = make_edge_case_rows() + [
        (100 - step, " ".join(words[8 * step : 8 * step + 100])) for step in range(30)
    ]
    for pair_id in range(150):
        pair_words = prose(pair_id, 54).split()
        # Sharing 40 of 50 shingles exactly meets the Jaccard threshold; 39 falls just below it.
        rows += [
            (1000 + 2 * pair_id, " ".join(pair_words)),
            (
                1001 + 2 * pair_id,
                " ".join(pair_words[: 44 - pair_id % 2]).upper().replace("É", "é"),
            ),
        ]
    expected = brute_force(rows, 5, "0.8")
    assert {
        (1001, 40, 1000, False),
        (1003, 39, 1003, True),
        (100, 96, 71, False),
    } <= set(expected)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).select(COLUMNS).collect(), expected
    )


def test_splits_oversized_nodes_without_losing_matches(spark, monkeypatch):
    recorded_args = []
    original_descend = near_dedup._descend
    monkeypatch.setattr(
        near_dedup,
        "_descend",
        lambda *args: recorded_args.append(args[1]) or original_descend(*args),
    )
    base_text = prose("base", 200)
    template = prose("template", 70)
    rows = [
        (copy_id, replace_words(base_text, copy_id, 1 + copy_id % 6))
        for copy_id in range(120)
    ] + [(200 + copy_id, base_text) for copy_id in range(50)]
    for variant in range(100):
        text = f"{template} {prose(('form', variant), 30)}"
        rows += [
            (400 + 2 * variant, text),
            (401 + 2 * variant, replace_words(text, variant, 1)),
        ]
    actual = (
        find_near_duplicates(documents(spark, rows), block_size=4)
        .select(COLUMNS)
        .collect()
    )
    assert near_dedup.SUBTREES in recorded_args
    assert_same_rows(actual, brute_force(rows, 5, "0.8"))


def test_unmerged_bucket_anti_join_runs_once_per_merge(spark, monkeypatch):
    plans, original_keep = [], Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda self, df: plans.append(get_physical_plan(df)) or original_keep(self, df),
    )
    rows = [
        (doc_id, f"{prose('template', 80)} {prose(('form', doc_id), 20)}")
        for doc_id in range(30)
    ]
    actual = (
        find_near_duplicates(documents(spark, rows), block_size=8)
        .select(COLUMNS)
        .collect()
    )
    assert_same_rows(actual, brute_force(rows, 5, "0.8"))
    assert (
        len(
            re.findall(
                r"Right keys \[1\]: \[core#\w+\]\nJoin type: LeftAnti", "".join(plans)
            )
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_needs_more_trees_and_invalid_parameters_raise():
    assert (
        trees_for_recall(1, 0.999)
        == 1
        < trees_for_recall(0.85, 0.99)
        < trees_for_recall(0.85, 0.999999)
    )
    with pytest.raises(ValueError):
        trees_for_recall(0.8, 1)
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
