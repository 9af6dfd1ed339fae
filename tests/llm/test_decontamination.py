import hashlib
import re
from collections import defaultdict

import pytest

from eventsluice.llm.corpus import materialize
from eventsluice.llm.decontamination import build_index, find_contamination, search
from eventsluice.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    assert_same_rows,
    sample_folder,
    read_sample_rows,
    write_data_folder,
)

ITEM_COLUMNS = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window=10, slop=0):
    by_first_word = defaultdict(list)
    for item_id, text in items:
        words = split_words(text)
        for offset in range(max(len(words) - window + 1, bool(words))):
            by_first_word[words[offset]].append(
                (item_id, words[offset : offset + window])
            )
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for start, word in enumerate(words):
            for item_id, phrase in by_first_word.get(word, ()):
                lookahead = iter(
                    range(start, min(start + len(phrase) + slop, len(words)))
                )
                positions = [
                    next((pos for pos in lookahead if words[pos] == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def summaries(rows, items):
    for doc_id, n_words, hits, matched_ids in brute_force(rows, items):
        yield doc_id, n_words, len(hits), len(matched_ids), hashlib.sha256(
            ",".join(matched_ids).encode()
        ).hexdigest(), bool(hits)


def test_sample_corpus_matches_brute_force(spark):
    result = benchmark_contamination(spark, sample_folder()).collect()
    assert any(row.contaminated for row in result)
    assert_same_rows(
        result, summaries(read_sample_rows(), read_sample_rows("benchmark"))
    )


def test_edge_case_documents_and_items_match_brute_force(spark, tmp_path):
    words = prose("item", 14).split()
    items = [
        (2, " ".join(words)),
        (10, " ".join(words[2:])),
        (3, "One!"),
        (3, "One!"),
        (4, None),
        (5, "?!"),
        (6, "ab " * 50),
    ]
    items += [
        (None, "日本語 🙂"),
        (7, prose("twice", 70)),
        (7, prose(("long", 1500), 90)),
    ]
    rows = make_edge_case_rows() + [
        (1, " ".join(words[:5])),
        (2, " ".join(words[5:])),
        (3, "x_" + ",\n".join(words) + " y"),
    ]
    assert_same_rows(
        benchmark_contamination(
            spark, write_data_folder(tmp_path, rows, items)
        ).collect(),
        summaries(rows, items),
    )


@pytest.mark.parametrize("slop, block_bytes", [(0, 1 << 20), (2, 60)])
def test_exact_and_proximity_phrase_search_across_segments_and_blocks(
    spark, slop, block_bytes
):
    rows = [(doc_id, " ".join(prose(doc_id, 8, "abcdef"))) for doc_id in range(60)]
    items = [
        (item_id, " ".join(prose(-item_id, 1, "abcdef"))) for item_id in range(1, 12)
    ]
    index_df = materialize(build_index(documents(spark, rows), segment_bytes=700))
    result = search(
        index_df, spark.createDataFrame(items, ITEM_COLUMNS), 4, slop, block_bytes
    ).collect()
    hits = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.hit_spans for i in range(*span)],
            row.item_ids,
        )
        for row in result
    ]
    assert_same_rows(hits, brute_force(rows, items, 4, slop))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a b")], ITEM_COLUMNS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]),
        spark.createDataFrame([], ITEM_COLUMNS),
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        [(1, 2, 0, []), (2, 0, 0, [])],
    )
