"""Tests for the corpus pipeline. The email address in the test documents is fictitious."""

from corpus_pipeline import STAGES, keep_identified_languages, run
from eventsluice.llm.corpus import DOCUMENT_COLUMNS, materialize
from tests.llm.support import (
    replace_words,
    documents,
    make_edge_case_rows,
    prose,
    write_data_folder,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "mnopqrst"}
CLEAN_ROWS = [
    (doc_id, prose(doc_id, 120, ALPHABETS[lang]), lang, f"source{doc_id % 3}")
    for doc_id, lang in enumerate(["aa", "bb"] * 15)
]
BENCHMARK_QUESTION = prose("question", 25, ALPHABETS["aa"])
DIRTY_ROWS = [
    (100, "12 34 !!", "aa", "source0"),
    (101, CLEAN_ROWS[0][1], "aa", "source1"),
    (102, replace_words(CLEAN_ROWS[1][1], 0, 1), "bb", "source1"),
    (103, f"{prose(103, 90, ALPHABETS['aa'])} {BENCHMARK_QUESTION}", "aa", "source2"),
    (104, f"{prose(104, 90, ALPHABETS['bb'])} nobody@example.org", None, None),
]


def test_each_stage_handles_its_dirty_rows_and_preserves_clean_rows(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, [], [(1, BENCHMARK_QUESTION)])
    docs_df, stage_outputs = (
        documents(spark, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows()),
        [],
    )
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == DOCUMENT_COLUMNS
        stage_outputs.append(docs_df.collect())
        assert set(CLEAN_ROWS) <= {row[:4] for row in stage_outputs[-1]}
        docs_df = docs_df.selectExpr(
            "*", "1 AS doc_key", "1 AS row", "1 AS spans", "1 AS position"
        )

    remaining_dirty_ids = [
        sorted(row.doc_id for row in rows if row.doc_id in range(100, 105))
        for rows in stage_outputs
    ]
    assert remaining_dirty_ids == [[101, 102, 103, 104], [103, 104], [104], [104]]
    assert not any(row.doc_id in (901, 902, 903) for row in stage_outputs[0])
    assert [
        row.doc_id for row in stage_outputs[1] if row.text == prose("twice", 70)
    ] == [910]
    assert sum(row.doc_id == 912 for row in stage_outputs[3]) == 2
    masked = DIRTY_ROWS[-1][1].replace("nobody@example.org", "<EMAIL>")
    assert (104, masked, "bb", None, len(masked)) in stage_outputs[3]
    assert sorted(
        row.position for row in STAGES[-1][1](spark, docs_df, data_dir).collect()
    ) == list(range(len(stage_outputs[3])))


def test_run_mixes_only_documents_that_pass_filters(spark, tmp_path):
    result = run(
        spark,
        write_data_folder(
            tmp_path, CLEAN_ROWS + DIRTY_ROWS[:-1], [(1, BENCHMARK_QUESTION)]
        ),
    ).collect()
    assert sorted(row[:4] for row in result if row.epoch == 0) == sorted(
        {row[:4] for row in result}
    )
    assert {row[:4] for row in result} <= set(CLEAN_ROWS) and len(result) == len(
        CLEAN_ROWS
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_data_folder(tmp_path, [])).collect() == []


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, tmp_path
):
    filtered_df = keep_identified_languages(
        spark, documents(spark, [(1, "abc"), (2, "123"), (3, None)]), str(tmp_path)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
