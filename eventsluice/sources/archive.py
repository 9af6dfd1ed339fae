"""Read archives: export files with one payload per line, stored in a folder or as rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventsluice.functions.sql import literal
from eventsluice.functions.utf8 import decode_latin1, encode_latin1
from eventsluice.operators.frames import add_columns, summarize
from eventsluice.sources.messages import GLOB_CHARACTERS, build_stream_options

# The lines and the per-split totals both use all these columns, so Spark can reuse one scan and shuffle.
_SPLIT_KEYS = ["file_id", "file_size", "split"]
_SPLIT_COLUMNS = (
    "_metadata.file_size",
    "_metadata.file_block_start AS split",
    "binary(value) AS payload",
)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as input for ``split_archive_lines``. Files are identified by path and can be any size."""
    return spark.read.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id", *_SPLIT_COLUMNS
    )


def stream_archive_folder(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Streaming version of ``read_archive_folder`` that tracks which files have been processed."""
    lines_df = spark.readStream.load(
        folder, "text", lineSep="\n", **build_stream_options(options)
    )
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    error_expr = f"raise_error(concat('glob characters in a file name would load files twice: ', {path_expr}))"
    file_id_expr = f"IF({path_expr} RLIKE {literal(GLOB_CHARACTERS)}, {error_expr}, _metadata.file_path) AS file_id"
    return lines_df.selectExpr(file_id_expr, *_SPLIT_COLUMNS)


def split_archive_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``file_id``, 1-based ``line_no`` and binary ``payload``.

    ``files_df`` is either a table of ``file_id`` and binary ``content`` or a batch read from a folder. LF is
    the only line terminator. Blank lines (only spaces, tabs and carriage returns) still count towards line
    numbers. Files are scanned once, and the lines of a large file are distributed across tasks.
    """
    lines_df = (
        _split_contents(files_df)
        if "content" in files_df.columns
        else _assign_line_numbers(files_df)
    )
    return lines_df.filter("trim(BOTH X'20090D' FROM payload) <> X''")


def _split_contents(df: DataFrame) -> DataFrame:
    lines_df = df.selectExpr(
        "file_id",
        rf"posexplode(split({decode_latin1('content')}, '\n')) AS (position, line)",
    )
    lines_df = lines_df.selectExpr(
        "file_id", "position + 1L AS line_no", f"{encode_latin1('line')} AS payload"
    )
    return lines_df.hint("rebalance")


def _assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines within each file split, then offset them by the line count of preceding splits."""
    lines_df = add_columns(lines_df, position="monotonically_increasing_id()")
    lines_df = add_columns(
        lines_df,
        place="row_number() OVER (PARTITION BY file_id, split ORDER BY position)",
    )
    splits_df = summarize(
        lines_df, *_SPLIT_KEYS, lines="max(place)", size="sum(length(payload) + 1)"
    )
    splits_df = splits_df.selectExpr(
        *_SPLIT_KEYS,
        "sum(lines) OVER (PARTITION BY file_id ORDER BY split) - lines AS earlier",
        "file_size > sum(size) OVER (PARTITION BY file_id) AS marked",
    )
    # The text reader strips a byte-order mark (BOM). Detect it from the file size and restore it to the first payload.
    payload_expr = "IF(marked AND earlier + place = 1, concat(X'EFBBBF', payload), payload) AS payload"
    return lines_df.join(splits_df, _SPLIT_KEYS).selectExpr(
        "file_id", "earlier + place AS line_no", payload_expr
    )
