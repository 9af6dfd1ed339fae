"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import itertools
import os
import random
from collections.abc import Hashable, Iterable
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """item other bucket piece start end spans doc_key text_key digest signature key row rank count score
    lang_pred fingerprint position slot epoch size anchor held_out n_tokens n_bytes n_words kept grams turn""".split()


def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_sample_rows(table: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder()}/{table}.parquet").to_pylist()
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame with an extra column per name in ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_data_folder(
    data_dir: Path, rows: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, item)) for item in items], schema),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def prose(
    seed: Hashable, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_words(text: str, seed: Hashable, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with generated ones."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_replacements):
        words[index] = prose((seed, index), 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, empty, tiny, periodic and very long texts, duplicate rows and ids, and null and extreme ids."""
    duplicate_text = prose("twice", 70)
    long_text = "\n".join(prose(("long", line), 90) for line in range(1700))
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "one"),
        (905, "ONE\n"),
        (906, "Één twee drie \x00 日本語 🙂"),
        (907, "ab " * 400),
        (908, "x" * 3000),
        (909, long_text),
        (910, duplicate_text),
        (910, duplicate_text),
        (911, duplicate_text),
        (912, prose("same id", 60)),
        (912, prose("other text", 60)),
        (None, duplicate_text),
        (None, prose("no id", 60)),
        (None, None),
        (-(2**63), prose("lowest", 30)),
        (2**63 - 2, long_text[40_000:43_000]),
    ]


def sort_distinct_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct ``(doc_id, text)`` pairs sorted by id, nulls last."""
    return sorted(
        {row[:2] for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""),
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def make_shingles(words: list[bytes], width: int) -> frozenset:
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_component_roots(sets: list[frozenset], threshold: str) -> list[int]:
    """Return the smallest index in each set's connected component, linking sets with Jaccard similarity >= ``threshold``."""
    inverted_index = {}
    parent = list(range(len(sets)))
    for index, members in enumerate(sets):
        for member in members:
            inverted_index.setdefault(member, []).append(index)

    def find_root(index: int) -> int:
        while parent[index] != index:
            index = parent[index]
        return index

    min_similarity = Fraction(threshold)
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(group, 2)
    }:
        overlap = len(sets[a] & sets[b])
        if overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return [find_root(index) for index in range(len(sets))]
