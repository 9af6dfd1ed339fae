"""Training corpus pipeline: language filtering, deduplication, decontamination, PII masking and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
corpus table directory. All but the last return the five ``documents`` columns; extra input columns are
dropped regardless of name. All columns are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from eventsluice.llm.corpus import (
    DOCUMENT_COLUMNS,
    KEY_COLUMNS,
    KEY_EXPRS,
    Workspace,
    read_table,
    materialize,
)
from eventsluice.llm.decontamination import find_contamination
from eventsluice.llm.language import LETTER, fit_languages, identify_languages
from eventsluice.llm.mixing import mix_sources
from eventsluice.llm.near_dedup import find_near_duplicates
from eventsluice.llm.pii.detection import mask_personal_data

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The model is trained on rows with a ``lang`` label and fills in the missing labels. If no rows are
    labelled, all documents containing a letter are kept. Duplicate rows get the same result.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER))
    identified_df = identify_languages(docs, model).filter(
        f"score >= {MIN_LANGUAGE_SCORE}"
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Null ids sort last. Rows with the same id and text are deduplicated. Texts without words are not clustered.
    """
    keyed_df = docs.selectExpr(
        *KEY_EXPRS, f"struct({', '.join(DOCUMENT_COLUMNS)}) AS row"
    )
    deduped_df = keyed_df.groupBy(*KEY_COLUMNS).agg(F.max("row").alias("row"))
    return deduped_df.join(
        find_near_duplicates(docs).filter("NOT kept"), KEY_COLUMNS, "left_anti"
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a word 10-gram, or an entire shorter item, from the ``benchmark`` table.

    Null and empty texts never match. A clean text is kept even if it shares its id with a contaminated one.
    """
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    hit_keys = (
        contamination_df.filter("n_hit > 0")
        .select(*KEY_COLUMNS)
        .distinct()
        .hint("shuffle_hash")
    )
    return (
        docs.selectExpr(*DOCUMENT_COLUMNS, *KEY_EXPRS)
        .join(hit_keys, KEY_COLUMNS, "left_anti")
        .select(*DOCUMENT_COLUMNS)
    )


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. Keeps all rows, even null texts."""
    return mask_personal_data(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", expr("bigint(length(text))")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a training order with the input's row count, weighting each source by the square root of its size.

    Null counts as a separate source, and all rows are eligible regardless of text or id. Sort the result by ``position``.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
