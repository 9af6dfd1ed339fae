import os
import random

import pyarrow.dataset as ds
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventsluice.llm.queries import token_counts
from eventsluice.llm.token_counts import count_tokens
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    assert_same_rows,
    sample_folder,
    read_sample_rows,
)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force(rows, tokenizer_name):
    texts = [row[1] or "" for row in rows]
    if tokenizer_name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(tokenizer_name)
        ).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(tokens))
        for row, text, tokens in zip(rows, texts, encoded)
    ]


def test_sample_corpus_matches_reference_tokenizer(spark):
    expected = [
        (*row, row[2] > 1024)
        for row in brute_force(read_sample_rows(), "byte_bpe_50k.json")
    ]
    assert_same_rows(token_counts(spark, sample_folder()).collect(), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_cases_and_token_boundaries(spark, tmp_path, name):
    fragments = [*"   \n\t\u00a0\u0085\u2003\x1càÅ日'7!", "the", "'s", "<|endoftext|>"]
    rows = make_edge_case_rows() + [
        (doc_id, "".join(random.Random(doc_id).choices(fragments, k=25)))
        for doc_id in range(800)
    ]
    result_df = count_tokens(
        documents(spark, rows), tokenizer_file(name), str(tmp_path)
    )
    assert_same_rows(result_df.collect(), brute_force(rows, name))


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    def run_and_count_cache_entries(texts, name="byte_bpe_50k.json"):
        rows = list(enumerate(texts))
        assert_same_rows(
            count_tokens(
                documents(spark, rows), tokenizer_file(name), str(tmp_path)
            ).collect(),
            brute_force(rows, name),
        )
        return ds.dataset(tmp_path).count_rows()

    assert run_and_count_cache_entries([]) == 0
    assert run_and_count_cache_entries(["ONE  two", "ONE  two", "", None]) == 2
    assert run_and_count_cache_entries(["ONE  two", "three", "three"]) == 3
    assert run_and_count_cache_entries(["ONE  two", "three"]) == 3
    assert run_and_count_cache_entries(["ONE  two"], "word_bpe_49k.json") == 4
