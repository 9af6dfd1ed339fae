"""Each operator as a job over a folder that holds ``documents.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from eventsluice.llm.corpus import read_table
from eventsluice.llm.decontamination import find_contamination
from eventsluice.llm.language import fit_languages, identify_languages
from eventsluice.llm.linking import SimilarityConfig
from eventsluice.llm.lm_scoring import score_documents
from eventsluice.llm.mixing import mix_sources
from eventsluice.llm.near_dedup import find_near_duplicates
from eventsluice.llm.paragraph_dedup import deduplicate_paragraphs
from eventsluice.llm.pii.detection import find_personal_data
from eventsluice.llm.pii.patterns import PATTERN_KINDS
from eventsluice.llm.suffix_dedup import remove_repeated_substrings
from eventsluice.llm.token_counts import count_tokens
from eventsluice.runtime import new_scratch_path

CONTEXT_TOKENS = 1024


def paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with duplicate paragraphs and passages removed, keeping the first occurrence."""
    return deduplicate_paragraphs(read_table(spark, folder, "documents"))


def substring_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.85 on three-word shingles."""
    components = find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(words=3, threshold=0.85),
    )
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(doc_id = component_id, kept) AS kept",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of pattern matches, plus all PII spans as ``kind:start:end``."""
    detections = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({span_list_sql.format('base')}, 256) AS base_sha256",
        f"{span_list_sql.format('spans')} AS spans",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained on four of five folds; the other is ``held_out``."""
    return score_documents(
        read_table(spark, folder, "documents"), training=~_is_held_out(folds=5, fold=1)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds; the other is ``held_out``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _is_held_out(folds=4, fold=2))
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training order the same length as the corpus, weighting each source by the square root of its size."""
    return mix_sources(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    ).drop("text")


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents over the context limit. Uses a new cache by default."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    cache_path = cache_path or new_scratch_path(spark, "token-cache")
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file, cache_path
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null ID are never held out."""
    return expr(f"crc32(string(doc_id)) % {folds} <=> {fold}")
