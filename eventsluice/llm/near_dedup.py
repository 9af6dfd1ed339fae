"""Find near-duplicate documents with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is reduced to a signature of MinHash tokens. Each tree node uses its own hash to sample
``1 / threshold`` token positions on average, and every document in the node follows one path per sampled
token. Similar documents therefore keep colliding, while dissimilar ones diverge within a few levels. Small
nodes are compared exhaustively, large nodes are split further, and enough independent trees are built to
reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.corpus import (
    KEY_COLUMNS,
    Workspace,
    annotate,
    with_document_keys,
    materialize,
)
from eventsluice.llm.linking import (
    DIGEST_COLUMNS,
    LOCATION_STRUCT,
    Linker,
    SimilarityConfig,
)
from eventsluice.llm.shingles import build_shingle_sets
from eventsluice.llm.texts import (
    HASH_MULTIPLIER,
    find_words,
    concat_texts,
    splitmix64,
    concat_ranges,
    slice_batches,
)

NUM_MINHASH_TOKENS = 128
# Paths depend only on a document's own tokens, so it can descend several levels between shuffles.
LEVELS_PER_STEP = 4
# Each large node is expanded into several subtrees to compensate for the recall lost in the extra levels.
MAX_EXTRA_STEPS = 2
SUBTREES = 3
_PATH_BATCH_SIZE = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999999,
    block_size: int = 64,
) -> DataFrame:
    """Return one row per input row, labelled with its connected component of similar documents.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle length forms a
    single shingle. Every match is verified on the full shingle sets, and a pair exactly at the threshold is
    found with probability ``recall``. A node is small if at most ``block_size`` of its documents are outside
    its largest component.

    Returns ``doc_id``, ``KEY_COLUMNS``, ``n_shingles``, ``component_id`` (the component's minimum id) and
    ``kept``, which is true for the component's first document. Null texts and texts without words never
    match. Duplicate rows count as one document and share a result. Different texts with the same id are
    separate documents, ordered by ``text_key``. Null ids sort last and are used as ``component_id`` only if
    the component has no other id. Empty input returns no rows, and other columns are ignored.
    """
    trees = trees_for_recall(similarity.threshold, recall)

    def assign_buckets(items: DataFrame) -> DataFrame:
        return _descend(
            items.selectExpr("*", "0L AS bucket"), trees, similarity.threshold
        ).drop("parent")

    with Workspace(docs.sparkSession) as workspace:
        sketch_schema = (
            "n_shingles bigint, digest_high bigint, digest_low bigint, signature binary"
        )
        sketches = annotate(
            with_document_keys(docs),
            sketch_schema,
            lambda texts: _compute_minhash_sketches(texts, similarity.words),
        )
        sketches = workspace.keep(
            sketches.selectExpr("*", "0 AS start", "octet_length(text) AS end").drop(
                "text"
            )
        )
        non_empty_sketches = sketches.filter("n_shingles IS NOT NULL")
        linker = Linker(
            workspace, docs, non_empty_sketches, assign_buckets, similarity, block_size
        )
        representatives = linker.leaders(
            _split_large_nodes(
                linker, workspace, trees, similarity.threshold, block_size
            )
        )
        empty_sketches = sketches.filter("n_shingles IS NULL").selectExpr(
            "*", f"{LOCATION_STRUCT} AS leader"
        )
        return materialize(
            non_empty_sketches.join(representatives, DIGEST_COLUMNS)
            .unionByName(empty_sketches)
            .selectExpr(
                "doc_id",
                *KEY_COLUMNS,
                "coalesce(n_shingles, 0) AS n_shingles",
                "IF(leader.doc_key = doc_key, doc_id, leader.doc_key) AS component_id",
                "leader.doc_key = doc_key AND leader.text_key = text_key AS kept",
            )
        )


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the fewest trees for a pair at the threshold to share a node, at any depth, with probability ``recall``.

    Given the fraction of matching tokens, the pair's shared paths form a branching process whose generating
    function gives the extinction probability. The number of matching tokens is binomially distributed.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie strictly between 0 and 1")
    match_counts = np.arange(NUM_MINHASH_TOKENS + 1)
    match_count_probs = np.array(
        [
            math.comb(NUM_MINHASH_TOKENS, k)
            * threshold**k
            * (1 - threshold) ** (NUM_MINHASH_TOKENS - k)
            for k in range(NUM_MINHASH_TOKENS + 1)
        ]
    )
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros(NUM_MINHASH_TOKENS + 1)
    for _ in range(1 + MAX_EXTRA_STEPS):
        miss_prob **= SUBTREES
        for _ in range(LEVELS_PER_STEP):
            path_miss_prob = 1 - match_counts / NUM_MINHASH_TOKENS * (1 - miss_prob)
            miss_prob = path_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * path_miss_prob
            )
    for trees in range(1, 1000):
        if match_count_probs @ miss_prob**trees <= 1 - recall:
            return trees
    raise ValueError(
        f"{NUM_MINHASH_TOKENS} minwise tokens can't give a recall of {recall} at a threshold of {threshold}"
    )


def _compute_minhash_sketches(texts: pa.Array, width: int) -> list[pa.Array]:
    """Return each text's shingle count, digest and MinHash signature, or nulls if it has no words."""
    words = find_words(*concat_texts(texts))
    has_words = np.diff(words.bounds) > 0
    shingle_sets = build_shingle_sets(
        words.hashes(), words.bounds[:-1][has_words], words.bounds[1:][has_words], width
    )
    signatures = pa.array(
        [
            row.tobytes()
            for row in shingle_sets.minhashes(NUM_MINHASH_TOKENS).astype("<u2")
        ],
        pa.binary(),
    )
    row_indices = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
    return [
        column.take(row_indices)
        for column in (
            *map(pa.array, (np.diff(shingle_sets.bounds), *shingle_sets.digests())),
            signatures,
        )
    ]


def _descend(members: DataFrame, trees: int, threshold: float) -> DataFrame:
    """Expand each ``bucket`` into ``trees`` subtrees and return the nodes that each ``item`` reaches in one step."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    slice_bytes = (
        int(
            _PATH_BATCH_SIZE
            * 2
            * NUM_MINHASH_TOKENS
            * threshold**LEVELS_PER_STEP
            / trees
        )
        + 1
    )

    def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "signature", slice_bytes):
            signatures = np.frombuffer(
                b"".join(batch["signature"].to_pylist()), "<u2"
            ).reshape(-1, NUM_MINHASH_TOKENS)
            row_indices, tree_indices = np.divmod(np.arange(len(batch) * trees), trees)
            node_hashes = splitmix64(
                (batch["bucket"].to_numpy()[row_indices] + tree_indices + 1).view(
                    np.uint64
                )
                * HASH_MULTIPLIER
            )
            for _ in range(LEVELS_PER_STEP):
                branch_counts = int(min_branches) + (
                    splitmix64(node_hashes) < np.uint64(extra_branch_prob * 2.0**64)
                )
                row_indices = np.repeat(row_indices, branch_counts)
                branch_hashes = splitmix64(
                    np.repeat(node_hashes, branch_counts)
                    + concat_ranges(1, branch_counts).view(np.uint64) * HASH_MULTIPLIER
                )
                node_hashes = splitmix64(
                    branch_hashes
                    + signatures[
                        row_indices, branch_hashes % np.uint64(NUM_MINHASH_TOKENS)
                    ]
                )
            yield pa.record_batch(
                {
                    "parent": batch["bucket"].take(row_indices),
                    "bucket": node_hashes.view(np.int64),
                    "item": batch["item"].take(row_indices),
                }
            )

    return members.select("bucket", "item", "signature").mapInArrow(
        expand_paths, "parent bigint, bucket bigint, item bigint"
    )


def _split_large_nodes(
    linker: Linker, workspace: Workspace, trees: int, threshold: float, small: int
) -> DataFrame:
    """Replace large unresolved nodes with their descendants, unless their documents are too similar to separate."""
    if linker.open_buckets.filter(f"outside > {small}").isEmpty():
        return linker.open_buckets
    # Pairs that collide in n nodes would still collide n * (n * SUBTREES / trees) ** steps times after splitting.
    # If that is at least 1, it is cheaper to compare them once now.
    break_even = (trees / SUBTREES) ** (MAX_EXTRA_STEPS / (MAX_EXTRA_STEPS + 1))
    *leaves, members = linker.merge_by_core(linker.open_buckets, saving=break_even)
    # Materialize these rows so that the steps below don't each rescan all unresolved buckets.
    members = workspace.keep_ids(members)
    for _ in range(MAX_EXTRA_STEPS):
        large_nodes = members.filter(f"outside > {small}")
        if large_nodes.isEmpty():
            break
        children = linker.unsettled(
            workspace.keep(
                _descend(large_nodes.join(linker.items, "item"), SUBTREES, threshold)
            )
        )
        # Each member of a node costs one comparison per non-core member of that node.
        savings = large_nodes.selectExpr("bucket", "outside AS saved").union(
            children.selectExpr("parent", "-outside")
        )
        dense_nodes = workspace.keep_ids(
            savings.groupBy("bucket")
            .agg(F.sum("saved").alias("saved"))
            .filter("saved <= 0")
            .drop("saved")
        )
        leaves += [
            members.filter(f"outside <= {small}"),
            large_nodes.join(dense_nodes, "bucket", "left_semi"),
        ]
        members = workspace.keep_ids(
            children.join(dense_nodes.toDF("parent"), "parent", "left_anti").drop(
                "parent"
            )
        )
    return workspace.keep_ids(reduce(DataFrame.unionByName, leaves, members))
