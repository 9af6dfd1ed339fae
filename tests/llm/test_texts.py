import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from eventsluice.llm.shingles import build_shingle_sets
from eventsluice.llm.texts import (
    find_words,
    concat_texts,
    slice_batches,
    merge_spans,
    slice_batches_by_key,
    window_minima,
)
from tests.llm.support import make_shingles, split_words

TEXTS = st.lists(st.none() | st.text("abAé\x00 \n", max_size=60), max_size=6)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in split_words(text)]
    hashes = find_words(*concat_texts(pa.array(texts, pa.string()))).hashes().tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_brute_force(texts, width):
    words = find_words(*concat_texts(pa.array(texts, pa.string())))
    shingle_sets = build_shingle_sets(
        words.hashes(), words.bounds[:-1], words.bounds[1:], width
    )
    expected = [make_shingles(split_words(text), width) for text in texts]
    overlaps = shingle_sets.overlaps(0, len(texts))
    np.fill_diagonal(overlaps, np.diff(shingle_sets.bounds))
    assert overlaps.tolist() == [[len(a & b) for b in expected] for a in expected]


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 9))
def test_window_minima_returns_leftmost_index_on_ties(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    actual = window_minima(np.array(values, np.uint64) << np.uint64(32), width)
    assert actual.tolist() == [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_neither_overlap_nor_touch(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    assert {i for a, b in zip(merged_starts, merged_ends) for i in range(a, b)} == {
        i for a, n in spans for i in range(a, a + n)
    }
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(
    st.lists(st.integers(0, 8), min_size=1).map(sorted),
    st.integers(1, 80),
    st.integers(1, 80),
)
def test_rows_with_same_key_stay_in_one_slice(keys, batch_size, slice_size):
    batches = slice_batches(
        [pa.record_batch({"key": keys, "text": ["abc"] * len(keys)})], size=batch_size
    )
    keys_per_slice = [
        batch["key"].to_pylist()
        for batch in slice_batches_by_key(batches, "key", "text", slice_size)
    ]
    assert sum(keys_per_slice, []) == keys
    assert all(a[-1] < b[0] for a, b in zip(keys_per_slice, keys_per_slice[1:]))
