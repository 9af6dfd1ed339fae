import itertools
import random
import re

from eventsluice.llm import linking
from eventsluice.llm.paragraph_dedup import deduplicate_paragraphs, tune_bands
from eventsluice.llm.queries import paragraph_repeats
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


def split_paragraphs(text, min_words=20):
    lines = list(re.finditer(rb"\S(?:[^\n]*\S)?", (text or "").encode().lower()))
    for is_long, consecutive_lines in itertools.groupby(
        lines, lambda line: len(line[0].split()) >= min_words
    ):
        for paragraph_lines in (
            [[line] for line in consecutive_lines]
            if is_long
            else [list(consecutive_lines)]
        ):
            words = [word for line in paragraph_lines for word in line[0].split()]
            if len(words) >= min_words:
                yield (paragraph_lines[0].start(), paragraph_lines[-1].end()), words


def find_repeated_paragraphs(rows):
    paragraphs = [
        (doc, span, make_shingles(words, 5))
        for doc in sort_distinct_documents(rows)
        for span, words in split_paragraphs(doc[1])
    ]
    duplicate_spans = {doc: [] for doc in sort_distinct_documents(rows)}
    for index, root in enumerate(
        find_component_roots([shingles for _, _, shingles in paragraphs], "0.8")
    ):
        if root != index:
            duplicate_spans[paragraphs[index][0]].append(paragraphs[index][1])
    return duplicate_spans


def test_paragraph_only_dedup_matches_brute_force_with_edge_cases_and_oversized_buckets(
    spark,
):
    base_text = prose("base", 150)
    verse = "\n".join(prose(("verse", line_no), 6) for line_no in range(5))
    rows = make_edge_case_rows() + [
        (
            doc_id,
            f"{prose(doc_id, 25)}\n\n{replace_words(base_text, doc_id, doc_id % 6)}\nshort line",
        )
        for doc_id in range(150)
    ]
    rows += [
        (300, f"{verse}\n{prose('a', 30)}\n{verse}"),
        (301, f"{prose('b', 30)}\r\n{verse}\r\n"),
    ]
    actual = deduplicate_paragraphs(
        documents(spark, rows), passage_words=None, block_size=4
    ).collect()
    expected = find_repeated_paragraphs(rows)
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.removed_spans))) for row in actual],
        [(row[0], expected[row]) for row in rows],
    )
    actual_by_id = {row.doc_id: row for row in actual}
    assert actual_by_id[6].text == f"{prose(6, 25)}\nshort line"
    assert (
        actual_by_id[6].n_words,
        actual_by_id[6].n_removed,
        actual_by_id[6].n_spans,
    ) == (177, 150, 1)
    assert [actual_by_id[doc_id].text for doc_id in (301, 901, 902, 911)] == [
        prose("b", 30),
        None,
        "",
        "",
    ]


def test_splits_oversized_buckets_of_templated_text_without_losing_matches(
    spark, monkeypatch
):
    calls, original_split = [], linking.split_crowds
    monkeypatch.setattr(
        linking, "split_crowds", lambda *args: calls.append(1) or original_split(*args)
    )
    template = prose("template", 60).split()
    rng = random.Random(0)
    rows = []
    for doc_id in range(400):
        suffix_words = prose(("filling", rng.randrange(150)), 22).split()[
            : rng.randint(3, 22)
        ]
        rows.append((doc_id, " ".join(template[rng.randrange(14) :] + suffix_words)))
    actual = deduplicate_paragraphs(
        documents(spark, rows), recall=0.999999, passage_words=None, block_size=8
    ).collect()
    expected = {
        doc_id for (doc_id, _), spans in find_repeated_paragraphs(rows).items() if spans
    }
    assert calls and 100 < len(expected) < 350
    assert {row.doc_id for row in actual if row.n_removed} == expected


def test_removes_duplicate_passages_and_preserves_surrounding_text(spark):
    rows, expected = [], {}
    for doc_id in range(120):
        passage = prose(("passage", doc_id % 40), 50 + doc_id % 40)
        prefix = prose(("head", doc_id), 60)
        suffix = prose(("tail", doc_id), doc_id % 3 * 30)
        rows.append((doc_id, f"{prefix} {passage} {suffix}".strip()))
        expected[doc_id] = rows[-1][1] if doc_id < 40 else f"{prefix} {suffix}".strip()
    actual = deduplicate_paragraphs(
        documents(spark, rows + make_edge_case_rows())
    ).collect()
    assert len(actual) == len(rows + make_edge_case_rows())
    assert {
        row.doc_id: row.text for row in actual if row.doc_id in expected
    } == expected
    assert [row.n_removed for row in actual if row.doc_id in (907, 909, 910)] == [0] * 4


def test_removes_duplicates_from_sample_corpus_and_preserves_unique_text(spark):
    actual_by_id = {
        row.doc_id: row for row in paragraph_repeats(spark, sample_folder()).collect()
    }
    seen_by_width = {26: set(), 50: set()}
    for (doc_id, text), duplicate_spans in find_repeated_paragraphs(
        read_sample_rows()
    ).items():
        words, word_offsets = split_words(text), [
            word.start() for word in re.finditer(rb"\S+", text.encode())
        ]
        removed_indices, duplicate_indices = (
            {
                i
                for i, offset in enumerate(word_offsets)
                if any(start <= offset < end for start, end in spans)
            }
            for spans in (actual_by_id[doc_id].removed_spans, duplicate_spans)
        )
        covered_indices = {}
        for width, seen in seen_by_width.items():
            ngram_hashes = [
                hash(tuple(words[start : start + width]))
                for start in range(len(words) - width + 1)
            ]
            covered_indices[width] = {
                i
                for start, ngram_hash in enumerate(ngram_hashes)
                if ngram_hash in seen
                for i in range(start, start + width)
            }
            seen.update(ngram_hashes)
        assert (
            duplicate_indices
            <= removed_indices
            <= duplicate_indices | covered_indices[26]
        )
        assert (
            len(covered_indices[50] - removed_indices) <= len(covered_indices[50]) // 2
        )
        assert actual_by_id[doc_id].n_removed == len(removed_indices)
        assert split_words(actual_by_id[doc_id].text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_paragraphs(documents(spark, [])).collect() == []


def test_tune_bands_returns_minimum_bands_for_target_recall():
    for threshold, recall in itertools.product((0.3, 0.8, 0.95), (0.9, 0.999)):
        bands, rows_per_band = tune_bands(threshold, recall)
        assert (
            (1 - threshold**rows_per_band) ** bands
            <= 1 - recall
            < (1 - threshold**rows_per_band) ** (bands - 1)
        )
