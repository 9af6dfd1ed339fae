"""Cluster candidate buckets into connected components of verified matches, without enumerating candidate pairs.

Records with identical shingle sets are deduplicated into one *item*. Items are compared in *tiles*:
bounded groups for which a task computes exact pairwise Jaccard similarity with a matrix product and
returns only a spanning forest. The first pass assigns each item to one tile, together with the smallest
item id it shares a bucket with. This resolves most buckets, even very large ones of near-duplicates,
because their items are then connected or already compared. The remaining buckets are split into blocks,
and each pair of blocks is compared unless both belong to the bucket's largest component, its *core*.
Before that, buckets with the same core are merged if it saves comparisons, and hot buckets are split
(see ``crowds``). The result is equivalent to comparing every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    xxhash64,
)

from eventsluice.llm.components import connected_components, find_local_roots
from eventsluice.llm.corpus import Workspace, extract_span_bytes
from eventsluice.llm.crowds import split_crowds
from eventsluice.llm.shingles import build_shingle_sets
from eventsluice.llm.texts import (
    change_mask,
    find_words,
    concat_texts,
    slice_batches_by_key,
)

DIGEST_COLUMNS = ["digest_high", "digest_low"]
LOCATION_STRUCT = "struct(doc_key, text_key, start, end)"
_HOT_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the minimum Jaccard similarity (``threshold``) for two texts to match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spanning forest edges between matching components.

        Input batches must contain ``tile``, ``component`` and ``piece``, and be sorted by tile.
        """
        threshold = self.fraction
        for batch in slice_batches_by_key(batches, "tile", "piece"):
            words = find_words(*concat_texts(batch["piece"]))
            shingle_sets = build_shingle_sets(
                words.hashes(), words.bounds[:-1], words.bounds[1:], self.words
            )
            sizes = np.diff(shingle_sets.bounds)
            tile_starts = np.flatnonzero(change_mask(batch["tile"].to_numpy())).tolist()
            pairs = []
            for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)]):
                intersection = shingle_sets.overlaps(start, end)
                union = sizes[start:end, None] + sizes[start:end] - intersection
                pairs.append(
                    np.argwhere(
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    )
                    + start
                )
            items, roots = find_local_roots(
                *batch["component"].to_numpy()[np.concatenate(pairs)].T
            )
            yield pa.record_batch(
                {"item": items[items != roots], "other": roots[items != roots]}
            )


class Linker:
    """Cluster text spans of ``docs`` by similarity.

    ``sketches`` must be materialized and contain the ``LOCATION_STRUCT`` fields, ``DIGEST_COLUMNS`` and
    ``signature``. ``assign_buckets`` maps (``item``, ``signature``) rows to (``bucket``, ``item``) rows.
    After construction, ``open_buckets`` holds the members of buckets that the first pass left unresolved.
    """

    def __init__(
        self,
        workspace: Workspace,
        docs: DataFrame,
        sketches: DataFrame,
        assign_buckets: Callable[[DataFrame], DataFrame],
        similarity: SimilarityConfig,
        block_size: int,
    ):
        self._work = workspace
        self._similarity = similarity
        self._block_size = block_size
        unique_sketches = sketches.groupBy(*DIGEST_COLUMNS).agg(
            expr(f"min({LOCATION_STRUCT}) AS place"),
            first("signature").alias("signature"),
        )
        self.items = workspace.keep(
            unique_sketches.withColumn("item", monotonically_increasing_id())
        )

        members = assign_buckets(self.items.select("item", "signature"))
        shared_buckets = members.groupBy("bucket").agg(
            F.min("item").alias("host"), count("*").alias("size")
        )
        shared_buckets = workspace.keep_ids(
            shared_buckets.filter("size > 1").drop("size")
        )
        members = workspace.keep_ids(
            members.join(shared_buckets.hint("shuffle_hash"), "bucket")
        )

        assignments = workspace.keep_ids(
            members.groupBy("item").agg(F.min("host").alias("host"))
        )
        candidate_spans = self.items.join(assignments, "item", "left_semi").select(
            "item", "place.*"
        )
        self._pieces = workspace.keep(
            extract_span_bytes(docs, candidate_spans)
            .select("item", "piece")
            .dropDuplicates(["item"])
        )
        tile_expr = f"xxhash64(host, pmod(xxhash64(item), ceil(`count` / {block_size}))) AS tile"
        host_counts = workspace.keep_ids(assignments.groupBy("host").count())
        assignments = workspace.keep_ids(
            assignments.join(host_counts, "host").selectExpr("item", "host", tile_expr)
        )
        tile_members = assignments.selectExpr(
            "tile", "explode(array(item, host)) AS item"
        ).distinct()
        self._links = self._compare(tile_members.selectExpr("*", "item AS component"))
        self._components = connected_components(self._links, workspace)

        labelled = assignments.join(self._components, "item", "left")
        self._whereabouts = workspace.keep_ids(
            labelled.selectExpr(
                "item", "tile", "coalesce(component, item) AS component"
            )
        )
        self.open_buckets = self.unsettled(members.drop("host"))

    def unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of unresolved buckets, which span multiple tiles and multiple components.

        Adds each member's ``component`` and its bucket's ``size``, ``core`` and non-core member count (``outside``).
        """
        members = members.join(self._whereabouts, "item")
        component_stats = members.groupBy("bucket", "component").agg(
            expr("count(*) AS size"),
            expr("min(tile) AS low"),
            expr("max(tile) AS high"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            expr("sum(size) AS size"),
            expr("sum(size) - max(size) AS outside"),
            expr("max(struct(size, component)).component AS core"),
            expr("min(low) < max(high) AS scattered"),
        )
        members = members.join(
            self._work.keep_ids(bucket_stats.filter("outside > 0 AND scattered")),
            "bucket",
        )
        return self._work.keep_ids(members.drop("tile", "scattered"))

    def leaders(self, open_buckets: DataFrame) -> DataFrame:
        """Resolve the remaining buckets and map each digest to ``leader``, the minimum location in its component."""
        components = self._components
        if not open_buckets.isEmpty():
            edges = self._compare(self._block_pairs(self._thinned(open_buckets)))
            components = connected_components(self._links.union(edges), self._work)
        items = self.items.join(components, "item", "left")
        first_locations = (
            items.filter("component IS NOT NULL")
            .groupBy("component")
            .agg(F.min("place").alias("first"))
        )
        items = items.withColumn("component", coalesce("component", "item"))
        items = items.join(self._work.keep_ids(first_locations), "component", "left")
        return self._work.keep_ids(
            items.selectExpr(*DIGEST_COLUMNS, "coalesce(first, place) AS leader")
        )

    def merge_by_core(
        self, members: DataFrame, saving: float = 1
    ) -> tuple[DataFrame, DataFrame]:
        """Merge buckets that share a core if this reduces comparisons by a factor of at least ``saving``.

        Returns the members of the merged buckets and of the unmerged ones. A large group of near-duplicates
        is the core of a bucket in every band or tree, but only needs to be shuffled once.
        """
        merged = self._work.keep_ids(
            members.select("core", "item", "component").distinct()
        )
        merged_sizes = merged.groupBy("core").agg(
            expr("count(*) AS size"), expr("count_if(component <> core) AS outside")
        )
        unmerged_costs = members.groupBy("core").agg(
            expr("sum(double(outside)) AS comparisons")
        )
        cores_to_merge = self._work.keep_ids(
            merged_sizes.join(unmerged_costs, "core").filter(
                f"{saving}D * size * outside <= comparisons"
            )
        )
        columns = ["bucket", "item", "component", "core", "size", "outside"]
        merged = (
            merged.join(cores_to_merge, "core")
            .withColumn("bucket", xxhash64("core"))
            .select(*columns)
        )
        return merged, members.join(cores_to_merge, "core", "left_anti").select(
            *columns
        )

    def _thinned(self, members: DataFrame) -> DataFrame:
        """Merge unresolved buckets by core and split hot buckets, reducing comparisons without losing matches."""
        members = self._work.keep_ids(DataFrame.union(*self.merge_by_core(members)))
        is_hot = f"outside > {_HOT_BUCKET_BLOCKS * self._block_size}"
        if members.filter(is_hot).isEmpty():
            return members
        hot_members = (
            members.filter(is_hot)
            .select("bucket", "size", "item")
            .join(self._pieces, "item")
        )
        plain_buckets, mixed_buckets = split_crowds(
            hot_members, self._similarity.words, self._similarity.fraction, self._work
        )
        sizes = mixed_buckets.groupBy("bucket").agg(
            expr("count(*) AS size"), expr("count_if(NOT frail) AS outside")
        )
        # Treat members flagged ``frail`` as the core, so they are only compared with unflagged members.
        mixed_buckets = mixed_buckets.join(self._work.keep_ids(sizes), "bucket").join(
            self._whereabouts, "item"
        )
        mixed_buckets = mixed_buckets.withColumn(
            "core", expr("IF(frail, component, NULL)")
        ).select(*members.columns)
        return (
            members.filter(f"NOT ({is_hot})")
            .union(mixed_buckets)
            .unionByName(self.unsettled(plain_buckets))
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Assign members to deduplicated tiles that pair each non-core block with every other block in its bucket."""
        non_core_blocks = f"ceil(outside / {self._block_size})"
        core_blocks = f"ceil((size - outside) / {self._block_size})"
        block_expr = f"IF(component = core, {non_core_blocks} + pmod(xxhash64(item), {core_blocks}), pmod(xxhash64(item), {non_core_blocks})) AS block"
        partners_expr = f"array_remove(sequence(0, {non_core_blocks} - 1 + IF(component = core, 0, {core_blocks})), block)"
        return (
            members.selectExpr("*", block_expr)
            .selectExpr(
                "bucket",
                "item",
                "component",
                "block",
                f"explode({partners_expr}) AS partner",
            )
            .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
            .agg(expr("sort_array(collect_set(struct(item, component))) AS seats"))
            .select("seats")
            .distinct()
            .selectExpr("xxhash64(seats) AS tile", "inline(seats)")
        )

    def _compare(self, tile_members: DataFrame) -> DataFrame:
        tiles = (
            tile_members.join(self._pieces, "item")
            .drop("item")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return self._work.keep(
            tiles.mapInArrow(self._similarity.forests, "item bigint, other bigint")
        )
