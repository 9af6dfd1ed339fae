"""Tests for table write validation, exactly-once batches, and snapshot isolation."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from eventsluice import Table
from eventsluice.runtime import run_concurrently, new_scratch_path
from eventsluice.sinks.table import (
    ORIGIN,
    Batch,
    SchemaMismatchError,
    UnsafeWriteError,
    origin,
)
from tests.awkward_data import SPECIAL_CHARS_NAME
from tests.support import assert_same_rows, collect_rows

COLUMNS = "id bigint, date date"


@pytest.fixture
def table(lake):
    return lake.table("numbers", COLUMNS, partition_by="date")


@pytest.fixture
def numbers(spark):
    """Return a DataFrame factory for ID ranges, with even IDs dated 2024-01-01 and odd IDs 2024-01-02."""
    return lambda *bounds: spark.range(*bounds).selectExpr(
        "id", "DATE'2024-01-01' + int(id % 2) AS date"
    )


def collect_ids(df):
    return sorted(row[0] for row in collect_rows(df))


def test_empty_table_preserves_schema(table, numbers):
    assert table.read().dtypes == [("id", "bigint"), ("date", "date")]
    table.append(numbers(0))
    assert table.read().dtypes == [("id", "bigint"), ("date", "date")]
    assert table.read().isEmpty()


def test_append_preserves_existing_files(table, numbers):
    table.append(numbers(4))
    existing_files = set(table.read().inputFiles())
    table.append(numbers(2))
    assert existing_files < set(table.read().inputFiles())
    assert collect_ids(table.read()) == [0, 0, 1, 1, 2, 3]
    assert collect_ids(table.read([date(2024, 1, 2)])) == [1, 1, 3]


def test_schema_mismatch_raises_before_writing(lake, table, numbers):
    table.append(numbers(2))
    mismatched = numbers(2).selectExpr("string(id) AS id", "date")
    with pytest.raises(SchemaMismatchError):
        table.append(mismatched)
    with pytest.raises(SchemaMismatchError):
        lake.table("numbers", mismatched.schema, partition_by="date").append(mismatched)
    assert collect_ids(table.read()) == [0, 1]
    assert table.unlisted_folders() == []


@pytest.mark.parametrize(
    ("found", "reason"),
    [("_spark_metadata", "file sink"), ("date=2024-01-01", "holds files")],
)
def test_append_rejects_folder_containing_external_data(table, numbers, found, reason):
    Path(table.path, found).mkdir(parents=True)
    with pytest.raises(UnsafeWriteError, match=reason):
        table.append(numbers(2))


def test_batch_append_is_idempotent_per_writer(table, numbers):
    for writer, batch_id in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        table.append(numbers(batch_id, batch_id + 1), Batch(writer, batch_id))
    assert collect_ids(table.read()) == [0, 0, 1]


def test_staged_rows_are_not_visible_until_published(table, numbers):
    staged = table.stage(numbers(2))
    assert table.read().isEmpty()
    assert len(table.unlisted_folders()) == 2
    table.publish(staged)
    assert collect_ids(table.read()) == [0, 1]


def test_replace_preserves_concurrent_appends_and_reader_snapshots(table, numbers):
    table.append(numbers(2))
    folders, snapshot = table.folders(), table.read()
    table.append(numbers(2, 4))
    table.replace(folders, numbers(8, 9))
    assert collect_ids(table.read()) == [2, 3, 8]
    assert collect_ids(snapshot) == [0, 1]
    with pytest.raises(UnsafeWriteError, match="another job"):
        table.replace(folders, numbers(9, 10))


def test_concurrent_appends_do_not_lose_rows(lake, table, numbers):
    def append_row(row_id):
        lake.table("numbers", COLUMNS, partition_by="date").append(
            numbers(row_id, row_id + 1)
        )

    run_concurrently(lake.spark, [partial(append_row, row_id) for row_id in range(11)])
    assert collect_ids(table.read()) == list(range(11))


def test_commit_size_does_not_grow_with_history(lake, table):
    folders = [f"load-id=x{batch_id:04}/date=2024-01-01" for batch_id in range(120)]
    for batch_id, folder in enumerate(folders):
        table.create().publish([folder], batch=Batch("stream", batch_id))
    table.publish([], folders[:1])
    assert Table.find(lake.spark, table.path).folders() == folders[1:]
    table.publish(["load-id=xall/date=2024-01-01"], folders[2:])
    assert table.folders() == [folders[1], "load-id=xall/date=2024-01-01"]
    assert Table.find(lake.spark, table.path).folders() == table.folders()
    commit_sizes = [
        commit_file.stat().st_size
        for commit_file in sorted(Path(table.path).glob("listings/*.json"))
    ]
    assert max(commit_sizes) < 1.5 * commit_sizes[10]


def test_origin_column_is_returned_only_when_requested(table, numbers):
    table.append(numbers(1))
    table.append(numbers(1, 2).selectExpr("*", origin("file", "7", "3")))
    assert table.read().columns == ["id", "date"]
    lineage = table.read(with_origin=True).selectExpr(
        "id", f"{ORIGIN}.id AS file_id", f"{ORIGIN}.part"
    )
    assert_same_rows(lineage, [(0, None, None), (1, "7", 3)])


def test_stored_tables_can_be_found_and_queried(lake, table, numbers):
    assert Table.find(lake.spark, table.path) is None
    table.append(numbers(3))
    lake.table("numbers", COLUMNS, role="rejects").append(numbers(5, 6))
    lake.register_views()
    assert collect_ids(
        lake.spark.sql("TABLE numbers UNION ALL TABLE `numbers.rejects`")
    ) == [0, 1, 2, 5]


def test_table_paths_are_unique_and_stay_under_lake_root(lake):
    names = [SPECIAL_CHARS_NAME, "..", "", "_a", "a", "a.rejects", "a/b", "a~2f~b"]
    paths = {Path(lake.path(name)).resolve() for name in names} | {
        Path(lake.path("a", "rejects")).resolve()
    }
    assert len(paths) == len(names) + 1
    assert {path.parent for path in paths} == {Path(lake.root, "lake").resolve()}


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
