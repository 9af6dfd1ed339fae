"""Check Spark queries that have a SQL equivalent against the results of running that SQL in DuckDB."""

import duckdb
import pytest

from eventsluice.llm import queries, sql
from tests.llm.support import (
    make_edge_case_rows,
    prose,
    assert_same_rows,
    read_sample_rows,
    write_data_folder,
)

QUERIES = [
    queries.substring_repeats,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the sample corpus and benchmark to a temporary folder, adding edge-case texts with new IDs."""
    rows = [row[:2] for row in read_sample_rows()] + [
        (-index, row[1]) for index, row in enumerate(make_edge_case_rows(), 1)
    ]
    benchmark_texts = [row[1] for row in read_sample_rows("benchmark")] + [
        None,
        "",
        "?!",
        "One",
        "ab, ab",
        prose("twice", 70),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"), rows, enumerate(benchmark_texts)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_duckdb_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(sql.read(query.__name__))
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
