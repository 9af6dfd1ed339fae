"""Tests for PII detection and masking. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventsluice.llm.pii.crf import SkipChainCrf
from eventsluice.llm.pii.detection import (
    default_model,
    find_personal_data,
    mask_personal_data,
)
from eventsluice.llm.pii.examples import generate_synthetic_examples
from eventsluice.llm.pii.patterns import PATTERN_KINDS, find_pattern_spans
from eventsluice.llm.queries import personal_data
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    assert_same_rows,
    sample_folder,
    read_sample_rows,
)

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force(text):
    spans = []
    for kind, pattern in PLAIN_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            is_valid = {
                "email": True,
                "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if (
                max(map(int, match[0].split("."))) <= 255
                if kind == "ip"
                else is_valid[kind]
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def find_pii(text, model=None):
    return [
        (kind, text[start:end])
        for kind, start, end, _ in (model or default_model()).find([text])[0]
    ]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@@.. -+(é", "b.c", "1.", "0255.", "256", "0", "0000", "+1 ", "4242"]
        ),
        max_size=25,
    ).map("".join)
)
def test_optimized_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == brute_force(text)


def test_detects_pattern_spans_in_sample_corpus_without_false_positives(spark):
    actual_by_id = {
        row.doc_id: row for row in personal_data(spark, sample_folder()).collect()
    }
    for doc_id, text, *_ in read_sample_rows():
        pattern_spans = brute_force(text)
        expected = [":".join(map(str, span)) for span in pattern_spans]
        assert list(actual_by_id[doc_id][1:5]) == [
            sum(span[0] == kind for span in pattern_spans) for kind in PATTERN_KINDS
        ]
        assert (
            actual_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in actual_by_id[doc_id].spans.split(",")
            if span and not span.startswith("secret")
        ] == expected
        assert ("secret" in actual_by_id[doc_id].spans) == (
            "password=" in text or "token = " in text
        )


def test_precision_and_recall_exceed_95_percent_on_held_out_examples():
    texts, ground_truth = zip(*generate_synthetic_examples(300, seed=1))
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(ground_truth) for span in spans
    }
    predicted = {
        (doc_id, *span[:3])
        for doc_id, spans in enumerate(default_model().find(list(texts)))
        for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_skip_edges_propagate_labels_to_distant_mentions():
    suffix = (
        f" {prose('filler', 3000)} and then Okafor left for Lisbon. Ask OKAFOR about it"
    )
    assert find_pii("we met Dr. Amara Okafor today" + suffix) == [
        ("name", "Amara Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert find_pii("we met nobody today" + suffix) == []
    assert default_model().find(["we met Dr. Okafor and Mrs.", "Okafor left"])[1] == []

    linear_crf = SkipChainCrf()
    linear_crf.emissions, linear_crf.transitions[:-3] = (
        default_model().emissions,
        default_model().transitions[:-3],
    )
    assert ("name", "OKAFOR") not in find_pii(
        "we met Dr. Amara Okafor today" + suffix, linear_crf
    )


def test_detects_repeated_mentions_of_secrets_and_phone_numbers():
    secret = ("secret", "9f2c41d07be3a6c5")
    text = f'set token = "{secret[1]}" or ring +1 (555) 010-4477 in 2024, else 010-4477 with {secret[1]} not 77aa01bc9d'
    assert find_pii(text) == [
        secret,
        ("phone", "+1 (555) 010-4477"),
        ("phone", "010-4477"),
        secret,
    ]


def test_belief_propagation_on_chain_matches_exact_marginals():
    model = SkipChainCrf()
    rng = np.random.default_rng(0)
    for weights in (model.emissions, model.transitions):
        weights[:] = rng.normal(size=weights.shape)
    graph = model._builder.build(["Ab Cd, Ef"], [[]])
    a, b, c = np.exp(model.emissions[:, graph.features].sum(axis=1)).T
    joint = np.einsum(
        "i,j,k,ij,jk->ijk",
        a,
        b,
        c,
        np.exp(model.transitions[0]),
        np.exp(model.transitions[3]),
    )
    beliefs = np.exp(model._propagate(graph)[0])
    marginals = np.array(
        [joint.sum(axis=other_axes) for other_axes in ((1, 2), (0, 2), (0, 1))]
    ).T
    assert np.allclose(
        beliefs / beliefs.sum(axis=0), marginals / joint.sum(), atol=1e-4
    )


def test_handles_edge_cases_and_overlapping_spans(spark):
    long_text = "1" * 100_000 + " " + "a" * 100_000 + " 🙂 me@10.0.0.1 end"
    rows = make_edge_case_rows() + [(1, long_text)]
    actual = find_personal_data(documents(spark, rows)).collect()
    expected_spans = [("email", 200_004, 200_015, True), ("ip", 200_007, 200_015, True)]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual],
        [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + [(1, expected_spans)],
    )

    masked_df = mask_personal_data(documents(spark, rows))
    assert masked_df.columns == documents(spark, []).columns
    assert_same_rows(
        masked_df.select("doc_id", "text").collect(),
        make_edge_case_rows() + [(1, long_text.replace("me@10.0.0.1", "<EMAIL>"))],
    )
    assert find_personal_data(
        documents(spark, [])
    ).collect() == [] and default_model().find(["", "?"]) == [[], []]
