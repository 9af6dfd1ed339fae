"""Corpus table helpers, document keys and scratch storage for multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, struct
from pyspark.sql.types import StructType

from eventsluice.llm.texts import slice_batches
from eventsluice.runtime import new_scratch_path
from eventsluice.sinks.folder import Folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Documents use a composite key of id and text hash, so ids may be duplicated or null. Null ids sort last.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_EXPRS = [
    "coalesce(bigint(doc_id), 9223372036854775807) AS doc_key",
    "xxhash64(string(text)) AS text_key",
]

_SMALL_FILE_BYTES = range(1 << 20, 128 << 20)
_ID_FILES_PER_CORE = 2
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so the writer checks its buffer size early and keeps row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning a single small file so it isn't processed by just one task."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, folder).size(f"{name}.parquet") in _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and add the two ``KEY_COLUMNS``."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", *KEY_EXPRS
    )


def annotate(
    docs: DataFrame, columns_ddl: str, compute: Callable[[pa.Array], list]
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by applying ``compute`` to text batches, replacing any of the same name."""
    new_fields = StructType.fromDDL(columns_ddl)
    docs = docs.drop(*(set(new_fields.names) - {"text"})).withColumn(
        "text", expr("string(text)")
    )
    passthrough_indices = [
        i for i, name in enumerate(docs.columns) if name not in new_fields.names
    ]
    schema = StructType([*(docs.schema[i] for i in passthrough_indices), *new_fields])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *compute(batch["text"])],
                schema.names,
            )

    return docs.mapInArrow(append_columns, schema)


def with_spans(docs: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to their distinct spans on ``KEY_COLUMNS``, collected into a ``spans`` array column."""
    fields = [name for name in spans.columns if name not in KEY_COLUMNS]
    grouped = spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct(*fields)).alias("spans")
    )
    return with_document_keys(docs).join(grouped.hint("shuffle_hash"), KEY_COLUMNS, how)


def extract_span_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``piece``, the document bytes in ``[start, end)``, to each span, once per matching document row."""
    fields = [name for name in spans.columns if name not in KEY_COLUMNS]
    schema = StructType([*spans.select(*KEY_COLUMNS, *fields).schema]).add(
        "piece", "binary"
    )

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            flat_spans, rows = batch["spans"].flatten(), pc.list_parent_indices(
                batch["spans"]
            )
            ranges = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (
                        rows,
                        flat_spans.field("start"),
                        flat_spans.field("end"),
                    )
                )
            )
            span_bytes = pa.array(
                [texts[row][start:end] for row, start, end in ranges], pa.binary()
            )
            yield pa.record_batch(
                [
                    *(batch[name].take(rows) for name in KEY_COLUMNS),
                    *flat_spans.flatten(),
                    span_bytes,
                ],
                schema.names,
            )

    return (
        with_spans(docs, spans, "inner").drop("doc_id").mapInArrow(slice_texts, schema)
    )


class BroadcastValue:
    """A value of bounded size, broadcast with its class definition and deserialized once per task."""

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self):
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage. Defaults to a new shared scratch path."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "result")
    with _temporary_conf(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager that stores a job's intermediate tables in a new shared scratch folder, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        return materialize(df, f"{self._folder}/{self._tables}")

    def keep_ids(self, df: DataFrame) -> DataFrame:
        """Coalesce and materialize narrow numeric rows. Partitions sized for text would produce many small files."""
        return self.keep(
            df.coalesce(
                _ID_FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
            )
        )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
