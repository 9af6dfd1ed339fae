"""Build the factor graph for a batch of texts: candidate tokens, their features, and the edges between them.

A token is a run of letters, digits and underscores. Tokens with only lower-case letters are treated as non-PII
unless they overlap a pattern match or follow ``=`` or ``:``, so they get no node and break the chain.
Chain edges connect adjacent nodes. Skip edges connect matching mentions anywhere in a document: words that
match case-insensitively, and numbers with the same last four digits. Each mention is connected to the next
one and to its anchor, the first mention supported by a cue word or pattern match. This introduces cycles.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from eventsluice.llm.pii.patterns import PATTERN_KINDS, Span
from eventsluice.llm.texts import (
    counts_to_bounds,
    change_mask,
    splitmix64,
    concat_ranges,
    find_runs,
    span_hashes,
)

LABELS = ("other", *PATTERN_KINDS, "name", "secret")

# Cue words that typically precede PII, grouped by usage.
CUES = {
    "title": [
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "monsieur",
        "madame",
        "señor",
        "señora",
    ],
    "greeting": ["dear", "regards", "sincerely"],
    "name": ["name", "surname", "author", "patient", "customer"],
    "secret": [
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "access_key",
    ],
    "phone": ["phone", "tel", "mobile", "fax", "call"],
    "copula": ["is", "was"],
}

_TRIGGER_CUE_IDS = [cue_id for cue_id, group in enumerate(CUES, 1) if group != "copula"]
_LOWER, _UPPER, _DIGIT, _UNDERSCORE = 1, 2, 4, 8
_TOKEN_CHAR_MASK = _LOWER | _UPPER | _DIGIT | _UNDERSCORE
# Token separators, ordered from weakest to strongest boundary. Unlisted characters rank after ",".
_GAP_CHAR_GROUPS = [" \t\"'", "-()/", ".", ",", "", "=:", "!?\n"]
_PLAIN_GAP = 0
_JOINING_GAP = 1
_OTHER_GAP = 4
_ASSIGNING_GAP = 5
_LOWER_CASE, _CAPITALISED, _UPPER_CASE, _NUMBER, _CODE, _NO_TOKEN = range(6)
_LENGTH_BINS = [2, 3, 4, 5, 8, 16]

_GAPS = len(_GAP_CHAR_GROUPS)
_SHAPES = _NO_TOKEN + 1
_CUES = len(CUES) + 1
_LENGTHS = len(_LENGTH_BINS) + 1
_FEATURE_TEMPLATES = [
    (len(PATTERN_KINDS) + 1,),
    (_SHAPES, _LENGTHS),
    (_SHAPES, _CUES),
    (_SHAPES, _GAPS, _CUES),
    (_SHAPES, _GAPS, _CUES + _SHAPES, _GAPS, _CUES),
]
NUM_FEATURES = sum(map(math.prod, _FEATURE_TEMPLATES))
NUM_EDGE_KINDS = _GAPS + 3


class Graph(NamedTuple):
    """Node attributes in text order, plus a pair of endpoint index arrays for each edge kind."""

    document: np.ndarray
    start: np.ndarray
    end: np.ndarray
    pattern: np.ndarray
    continues: np.ndarray
    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


class GraphBuilder:
    """Builds factor graphs using character lookup tables that cover the Basic Multilingual Plane."""

    def __init__(self):
        characters = [chr(code_point) for code_point in range(1 << 16)]
        self._classes = np.array(
            [_character_class(character) for character in characters], np.uint16
        )
        self._folded = np.array(
            [ord(character.lower()[0]) for character in characters], "<u2"
        )
        cue_words = [
            (word, group)
            for group, cues in enumerate(CUES.values(), 1)
            for word in cues
        ]
        bounds = 2 * counts_to_bounds([len(word) for word, _ in cue_words])
        hashes = span_hashes(
            "".join(word for word, _ in cue_words).encode("utf-16-le"),
            bounds[:-1],
            bounds[1:],
        )
        self._cue_hashes = np.sort(hashes)
        self._cue_groups = np.array([group for _, group in cue_words])[hashes.argsort()]

    def build(self, texts: list[str], pattern_spans: list[list[Span]]) -> Graph:
        offsets = counts_to_bounds([len(text) + 1 for text in texts])
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_classes = self._classes.take(code_points, mode="clip")
        lowercased = self._folded.take(code_points, mode="clip").tobytes()
        start, end = find_runs(char_classes & _TOKEN_CHAR_MASK != 0)
        class_bits = np.bitwise_or.reduceat(
            char_classes, np.column_stack([start, end]).ravel()
        )
        shape = _token_shapes(class_bits[::2], char_classes[start])
        gap = np.frexp(np.roll(class_bits[1::2], 1) >> 5)[1]
        pattern = label_tokens(start, end, offsets, pattern_spans)

        token_idx = np.flatnonzero(
            (shape != _LOWER_CASE) | (gap == _ASSIGNING_GAP) | (pattern > 0)
        )
        doc_idx = np.searchsorted(offsets, start[token_idx], "right") - 1
        position_in_doc = token_idx - np.searchsorted(start, offsets)[doc_idx]
        prev_idx = np.maximum(token_idx - 1, 0)
        prev2_idx = np.maximum(token_idx - 2, 0)
        token_cue, prev_cue, prev2_cue = (
            self._cues(span_hashes(lowercased, 2 * start[idx], 2 * end[idx]))
            * (position_in_doc >= lag)
            for lag, idx in enumerate((token_idx, prev_idx, prev2_idx))
        )
        prev_class = np.where(
            prev_cue > 0,
            prev_cue,
            _CUES + np.where(position_in_doc >= 1, shape[prev_idx], _NO_TOKEN),
        )
        prev_gap = np.where(position_in_doc >= 1, gap[prev_idx], _GAPS - 1)
        start, end, shape, gap, pattern = (
            column[token_idx] for column in (start, end, shape, gap, pattern)
        )
        has_evidence = (
            (pattern > 0)
            | np.isin(prev_cue, _TRIGGER_CUE_IDS)
            | np.isin(prev2_cue, _TRIGGER_CUE_IDS)
        )
        # Map all contexts without a cue to the same feature, so an unseen context does not lower confidence.
        feature_values = [
            (pattern,),
            (shape, np.searchsorted(_LENGTH_BINS, end - start, "right")),
            (shape, token_cue),
            (shape, *(has_evidence * value for value in (gap, prev_cue))),
            (
                shape,
                *(
                    has_evidence * value
                    for value in (gap, prev_class, prev_gap, prev2_cue)
                ),
            ),
        ]
        features = np.stack(
            [
                np.ravel_multi_index(*pair)
                for pair in zip(feature_values, _FEATURE_TEMPLATES)
            ]
        )
        features += counts_to_bounds(list(map(math.prod, _FEATURE_TEMPLATES)))[
            :-1, None
        ]

        follows_node = (np.diff(token_idx, prepend=-2) == 1) & (position_in_doc >= 1)
        edges = [
            (node - 1, node)
            for node in (
                np.flatnonzero(follows_node & (gap == kind)) for kind in range(_GAPS)
            )
        ]
        key_start = np.where(shape == _NUMBER, end - 4, start)
        mentions = np.flatnonzero(
            (shape != _LOWER_CASE)
            & (key_start >= start)
            & (end - key_start >= 3)
            & (token_cue == 0)
        )
        mention_keys = span_hashes(
            lowercased, 2 * key_start[mentions], 2 * end[mentions]
        ) + splitmix64(doc_idx[mentions].astype(np.uint64))
        edges += _skip_edges(mentions, mention_keys, has_evidence[mentions])
        continues_span = follows_node & ((gap == _PLAIN_GAP) | (gap == _JOINING_GAP))
        return Graph(
            doc_idx,
            start - offsets[doc_idx],
            end - offsets[doc_idx],
            pattern,
            continues_span,
            features,
            edges,
        )

    def _cues(self, hashes: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self._cue_hashes, hashes) % len(self._cue_hashes)
        return self._cue_groups[idx] * (self._cue_hashes[idx] == hashes)


def label_tokens(
    start: np.ndarray, end: np.ndarray, offsets: np.ndarray, spans: list[list[Span]]
) -> np.ndarray:
    """Return the ``LABELS`` index of a span overlapping each token. Spans are relative to their text's offset."""
    absolute_spans = [
        (LABELS.index(kind), offset + lo, offset + hi)
        for offset, doc_spans in zip(offsets.tolist(), spans)
        for kind, lo, hi in doc_spans
    ]
    span_labels, span_starts, span_ends = (
        np.array(absolute_spans, np.int64).reshape(-1, 3).T
    )
    span_starts = np.searchsorted(end, span_starts, "right")
    span_ends = np.searchsorted(start, span_ends)
    labels = np.zeros(len(start), np.int8)
    labels[concat_ranges(span_starts, span_ends - span_starts)] = np.repeat(
        span_labels, span_ends - span_starts
    )
    return labels


def _character_class(character: str) -> int:
    """Return the character's class flag: one of the low four bits for token characters, or a higher bit for gaps."""
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character in "0123456789_":
        return _UNDERSCORE if character == "_" else _DIGIT
    return 16 << next(
        (
            kind
            for kind, separators in enumerate(_GAP_CHAR_GROUPS)
            if character in separators
        ),
        _OTHER_GAP,
    )


def _token_shapes(class_bits: np.ndarray, first_char_class: np.ndarray) -> np.ndarray:
    shape_lookup = np.full(_TOKEN_CHAR_MASK + 1, _CODE, np.int8)
    shape_lookup[[_LOWER, _UPPER, _DIGIT]] = _LOWER_CASE, _UPPER_CASE, _NUMBER
    return np.where(
        (class_bits == _LOWER | _UPPER) & (first_char_class == _UPPER),
        _CAPITALISED,
        shape_lookup[class_bits],
    )


def _skip_edges(
    mentions: np.ndarray, mention_keys: np.ndarray, has_evidence: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build skip edges within each group of mentions that share a key.

    The three edge kinds link consecutive mentions in groups without an anchor, consecutive mentions in
    groups with one, and each anchor to the rest of its group.
    """
    order = np.argsort(mention_keys, kind="stable")
    mentions, is_group_start, candidates = (
        mentions[order],
        change_mask(mention_keys[order]),
        np.flatnonzero(has_evidence[order]),
    )
    group_ids = np.cumsum(is_group_start) - 1
    candidates = candidates[change_mask(group_ids[candidates])]
    anchors = np.full(len(mentions), -1)
    anchors[group_ids[candidates]] = mentions[candidates]
    anchors = anchors[group_ids]
    successors = [
        np.flatnonzero(~is_group_start & ((anchors >= 0) == has_anchor))
        for has_anchor in (False, True)
    ]
    links_to_anchor = (anchors >= 0) & (anchors != mentions)
    return [
        *((mentions[idx - 1], mentions[idx]) for idx in successors),
        (anchors[links_to_anchor], mentions[links_to_anchor]),
    ]
