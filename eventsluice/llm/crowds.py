"""Split oversized buckets of texts that share a template but mostly fall below the similarity threshold.

All-pairs comparison is quadratic in the bucket size. To avoid it, a small hash-based sample of members
determines which shingles are *common*; correctness doesn't depend on the sample. Two matching members
either share a rare shingle, which prefix filtering guarantees is among the first few of both, or reach
the threshold on common shingles alone. Each rare prefix shingle therefore gets its own small bucket, and
only members with enough common shingles remain grouped together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from eventsluice.llm.corpus import Workspace
from eventsluice.llm.shingles import build_shingle_sets
from eventsluice.llm.texts import (
    counts_to_bounds,
    change_mask,
    find_words,
    concat_texts,
    lists,
    bounds_to_group_ids,
    concat_ranges,
    slice_batches_by_key,
)

_SAMPLE_SIZE = 48
_COMMON_SHINGLE_FRACTION = 0.2
_MEMBERS_PER_TILE = 256
_PROFILE_SCHEMA = "bucket bigint, item bigint, shingles bigint, largest_partner bigint, rare array<bigint>"


def split_crowds(
    members: DataFrame, width: int, threshold: Fraction, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets so that every matching pair still shares a bucket.

    ``members`` has the columns ``bucket``, ``size`` (of the bucket), ``item`` and ``piece``. Returns two
    DataFrames of bucket assignments. In the second, pairs where both members are marked ``frail`` can be
    skipped. A member is ``frail`` if it can't match a set of its own size on common shingles alone.
    """
    num_tiles_expr = f"ceil(size / {_MEMBERS_PER_TILE})"
    sample = members.filter(f"pmod(xxhash64(item, bucket), size) < {_SAMPLE_SIZE}")
    salted = members.selectExpr(
        "*", f"pmod(xxhash64(item), {num_tiles_expr}) AS part", "false AS juror"
    ).union(
        sample.selectExpr("*", f"explode(sequence(0, {num_tiles_expr} - 1))", "true")
    )
    salted = (
        salted.withColumn("tile", xxhash64("bucket", "part"))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    profiles = work.keep(
        salted.mapInArrow(
            partial(_build_profiles, width=width, threshold=threshold), _PROFILE_SCHEMA
        )
    )

    # If two members match on common shingles alone, at least one has enough to match a set of its own size.
    profiles = profiles.withColumn("frail", expr("largest_partner < shingles"))
    size_limits = profiles.groupBy("bucket").agg(
        expr("min(IF(frail, NULL, shingles)) AS smallest_sturdy"),
        expr("max(IF(frail, largest_partner, NULL)) AS reach_of_frail"),
    )
    mixed_buckets = profiles.join(work.keep_ids(size_limits), "bucket").filter(
        "IF(frail, smallest_sturdy <= largest_partner, shingles <= reach_of_frail)"
    )
    by_shingle = profiles.selectExpr("*", "explode(rare) AS shingle").selectExpr(
        "xxhash64(bucket, shingle)", "item"
    )
    all_pairs_buckets = (
        profiles.filter("NOT frail").select("bucket", "item").union(by_shingle)
    )
    return work.keep_ids(all_pairs_buckets), work.keep_ids(
        mixed_buckets.selectExpr("~bucket AS bucket", "item", "frail")
    )


def _build_profiles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each member's shingle count, the largest set size it can match on common shingles, and its rare prefix."""
    for batch in slice_batches_by_key(batches, "tile", "piece"):
        tile_starts = np.flatnonzero(change_mask(batch["tile"].to_numpy())).tolist()
        for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)]):
            tile = batch.slice(start, end - start)
            words = find_words(*concat_texts(tile["piece"]))
            is_sample = tile["juror"].to_numpy(zero_copy_only=False)
            sets = build_shingle_sets(
                words.hashes(), words.bounds[:-1], words.bounds[1:], width
            )
            sample_shingles, doc_freqs = np.unique(
                sets.values[is_sample[bounds_to_group_ids(sets.bounds)]],
                return_counts=True,
            )
            is_rare = ~np.isin(
                sets.values,
                sample_shingles[doc_freqs > _COMMON_SHINGLE_FRACTION * is_sample.sum()],
            )

            sizes = np.diff(sets.bounds)
            rare_bounds = counts_to_bounds(is_rare)[sets.bounds]
            num_common = sizes - np.diff(rare_bounds)
            max_unmatched = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            prefix_lengths = np.minimum(np.diff(rare_bounds), max_unmatched + 1)
            profile = {
                "bucket": tile["bucket"],
                "item": tile["item"],
                "shingles": sizes,
                "largest_partner": num_common
                + num_common * threshold.denominator // threshold.numerator
                - sizes,
                "rare": lists(
                    counts_to_bounds(prefix_lengths),
                    sets.values[is_rare][
                        concat_ranges(rare_bounds[:-1], prefix_lengths)
                    ].view(np.int64),
                ),
            }
            yield pa.record_batch(profile).filter(~is_sample)
