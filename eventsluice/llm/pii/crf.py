"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

All edges of the same kind share a potential matrix, so evidence at one mention of a name or number
propagates to its other mentions. Message passing runs for a fixed number of iterations, which keeps a
document's labels independent of the other documents in its batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np

from eventsluice.llm.pii.graph import (
    NUM_EDGE_KINDS,
    NUM_FEATURES,
    LABELS,
    Graph,
    GraphBuilder,
    label_tokens,
)
from eventsluice.llm.pii.patterns import Span, find_pattern_spans
from eventsluice.llm.texts import counts_to_bounds, change_mask

NUM_PASSES = 5


class SkipChainCrf:
    """Skip-chain CRF for PII tagging.

    ``emissions`` has one column of label weights per feature, and ``transitions`` has one matrix per edge kind.
    """

    def __init__(self):
        self._builder = GraphBuilder()
        self.emissions = np.zeros((len(LABELS), NUM_FEATURES), np.float32)
        self.transitions = np.zeros(
            (NUM_EDGE_KINDS, len(LABELS), len(LABELS)), np.float32
        )

    def fit(
        self,
        examples: Iterable[tuple[str, list[Span]]],
        max_examples: int = 5000,
        steps: int = 80,
        weight_decay: float = 0.05,
    ) -> SkipChainCrf:
        """Train on up to ``max_examples`` labelled texts, using Adam on the L2-regularised log-likelihood.

        The gradient is the observed minus the expected counts, with beliefs approximating the marginals.
        """
        texts, true_spans = map(list, zip(*islice(examples, max_examples)))
        graph = self._builder.build(texts, [find_pattern_spans(text) for text in texts])
        offsets = counts_to_bounds([len(text) for text in texts])
        labels = label_tokens(
            graph.start + offsets[graph.document],
            graph.end + offsets[graph.document],
            offsets,
            true_spans,
        )
        observed = np.eye(len(LABELS), dtype=np.float32)[:, labels]
        params = (self.emissions, self.transitions)
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, steps + 1):
            for param, gradient, (first_moment, second_moment) in zip(
                params, self._gradients(graph, observed), moments
            ):
                gradient -= weight_decay * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.1 * (gradient**2 - second_moment)
                learning_rate = 0.3 * (1 - step / (steps + 1))
                param += (
                    learning_rate
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.1)
                )
        return self

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return sorted ``(kind, start, end, by_pattern)`` spans per text: all pattern matches plus CRF predictions."""
        pattern_spans = [find_pattern_spans(text) for text in texts]
        graph = self._builder.build(texts, pattern_spans)
        labels = np.where(
            graph.pattern > 0, 0, self._propagate(graph)[0].argmax(axis=0)
        )
        bounds = np.append(
            np.flatnonzero(change_mask(labels) | ~graph.continues), len(labels)
        )
        first_nodes = bounds[:-1]
        last_nodes = bounds[1:] - 1
        spans = [[(*span, True) for span in doc_spans] for doc_spans in pattern_spans]
        for first, last in zip(
            first_nodes[labels[first_nodes] > 0], last_nodes[labels[first_nodes] > 0]
        ):
            spans[graph.document[first]].append(
                (
                    LABELS[labels[first]],
                    int(graph.start[first]),
                    int(graph.end[last]),
                    False,
                )
            )
        return [
            sorted(doc_spans, key=lambda span: (span[1], LABELS.index(span[0])))
            for doc_spans in spans
        ]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return node log beliefs and, per edge kind, both endpoints' cavity beliefs (excluding that edge)."""
        senders = [nodes for endpoints in graph.edges for nodes in endpoints]
        receivers = np.concatenate(
            [nodes for endpoints in graph.edges for nodes in reversed(endpoints)]
        )
        potentials = [
            matrix
            for potential in np.exp(self.transitions)
            for matrix in (potential.T, potential)
        ]
        messages = [
            np.zeros((len(LABELS), len(sender)), np.float32) for sender in senders
        ]
        beliefs = unary_scores = sum(
            self.emissions.take(feature, axis=1) for feature in graph.features
        )
        for _ in range(NUM_PASSES):
            # Messages come in pairs, so flipping the last bit of an index gives the opposite direction.
            cavities = [
                _softmax(beliefs.take(sender, axis=1) - messages[i ^ 1])
                for i, sender in enumerate(senders)
            ]
            messages = [
                np.log(potential @ cavity)
                for potential, cavity in zip(potentials, cavities)
            ]
            incoming = [
                np.bincount(receivers, row, unary_scores.shape[1])
                for row in np.hstack(messages)
            ]
            beliefs = unary_scores + np.array(incoming, np.float32)
        return beliefs, cavities

    def _gradients(
        self, graph: Graph, observed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        beliefs, cavities = self._propagate(graph)
        residuals = np.tile(observed - _softmax(beliefs), len(graph.features))
        emission_grad = np.array(
            [
                np.bincount(graph.features.ravel(), row, NUM_FEATURES)
                for row in residuals
            ]
        )
        transition_grad = np.zeros(self.transitions.shape)
        for kind, (left, right) in enumerate(graph.edges):
            potential = np.exp(self.transitions[kind])
            left_cavity = cavities[2 * kind]
            right_cavity = cavities[2 * kind + 1]
            normalisers = (left_cavity * (potential @ right_cavity)).sum(axis=0)
            transition_grad[kind] = observed[:, left] @ observed[
                :, right
            ].T - potential * ((left_cavity / normalisers) @ right_cavity.T)
        return emission_grad, transition_grad


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -60))
    return exp_scores / exp_scores.sum(axis=0)
