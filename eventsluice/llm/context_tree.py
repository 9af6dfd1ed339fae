"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a table of byte n-gram counts.

A byte is decomposed into eight binary decisions. Each decision, conditioned on the byte's earlier bits,
has a context tree in which a node at depth ``d`` represents the preceding ``d`` bytes. A node averages
its own Krichevsky-Trofimov estimate with the product of its children's weighted probabilities, giving a
mixture over all pruned trees. Weights are aggregated bottom-up and predictions propagated top-down, one
level per shuffle. A node has at most 256 children, so there are no hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventsluice.llm.corpus import Workspace

MAX_DEPTH = 6


def compute_byte_scores(ngrams: DataFrame, depth: int, work: Workspace) -> DataFrame:
    """Return each n-gram's ``key``, ``uses`` and ``score``, the log10 probability of its last byte.

    A key packs ``depth`` context bytes followed by the predicted byte, with the oldest byte least
    significant. The input column ``learnt`` is the n-gram's count in the training texts, which may be zero.
    """
    # A node id stores its context in the low bytes, and above them a 1 bit followed by the byte's earlier bits.
    # Dropping the lowest byte therefore gives the parent id.
    byte_expr = f"shiftright(key, {8 * depth})"
    decisions = ngrams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "key",
        "uses",
        "learnt",
        f"shiftleft(shiftright({byte_expr} + 256, 8 - place), {8 * depth}) + (key & {(1 << 8 * depth) - 1}) AS node",
        f"bit_get({byte_expr}, 7 - place) AS bit",
    )
    counts = decisions.groupBy("node").agg(
        expr("sum(learnt * (1 - bit)) AS zeros"), expr("sum(learnt * bit) AS ones")
    )
    levels = [
        work.keep(
            counts.selectExpr("*", f"{_log_kt_estimate()} AS weighted", "1D AS own")
        )
    ]
    for _ in range(depth):
        levels.append(work.keep(_aggregate_parent_level(levels[-1])))

    mixture = None
    for level in reversed(levels):
        if mixture is None:
            level = level.selectExpr("*", "0D AS zero", "0D AS one", "1D AS left_over")
        else:
            level = level.selectExpr("*", "shiftright(node, 8) AS parent")
            level = level.join(mixture.withColumnRenamed("node", "parent"), "parent")
        mixture = level.selectExpr(
            "node",
            "zero + left_over * own * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
            "one + left_over * own * (ones + 0.5D) / (zeros + ones + 1) AS one",
            "left_over * (1 - own) AS left_over",
        )
    return (
        decisions.join(mixture, "node")
        .groupBy("key", "uses")
        .agg(expr("sum(log10(IF(bit = 0, zero, one))) AS score"))
    )


def _aggregate_parent_level(nodes: DataFrame) -> DataFrame:
    """Return the parent nodes, each with its log ``weighted`` probability and the posterior of its ``own`` estimate."""
    totals = nodes.groupBy(expr("shiftright(node, 8) AS node")).agg(
        expr("sum(zeros) AS zeros"),
        expr("sum(ones) AS ones"),
        expr("sum(weighted) AS children"),
    )
    return totals.selectExpr("*", f"{_log_kt_estimate()} AS estimate").selectExpr(
        "node",
        "zeros",
        "ones",
        "ln(0.5D) + greatest(estimate, children) + log1p(exp(-abs(estimate - children))) AS weighted",
        "1 / (1 + exp(children - estimate)) AS own",
    )


def _log_kt_estimate() -> str:
    """Return SQL for the log Krichevsky-Trofimov probability of a sequence, given its ``zeros`` and ``ones`` counts."""
    return f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')} - {_log_gamma('zeros + ones + 1D')} - ln(pi())"


def _log_gamma(x: str) -> str:
    """Return SQL for log-gamma, using Stirling's series at ``x + 8``, where it is accurate to ten decimal places."""
    z = f"({x} + 8)"
    correction = f"(1 - (1 - 2 / (7 * {z} * {z})) / (30 * {z} * {z})) / (12 * {z})"
    series = f"({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {correction}"
    return f"({series} - ln({' * '.join(f'({x} + {step})' for step in range(8))}))"
