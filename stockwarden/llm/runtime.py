"""Shared Spark utilities for the corpus operators: package shipping, scratch tables, partition sizing and batching."""

import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from itertools import islice
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stockwarden.llm.words import SLICE_BYTES, iter_slices
from stockwarden.session import SHUFFLE_PARTITIONS, materialize, get_shared_folder
from stockwarden.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_STEPS = 2**40
_ROWS_PER_BATCH = 256

_contexts_with_package = WeakSet()
_ship_package_lock = threading.Lock()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without having it installed."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, code in _iter_source_files(
                package_files("stockwarden"), "stockwarden"
            ):
                archive.writestr(name, code)
        folder = files.ScratchFolder(spark, get_shared_folder(spark)).location
        zip_path = files.child(folder, f"stockwarden-{uuid.uuid4().hex}.zip")
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _contexts_with_package.add(spark.sparkContext)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table in the shared folder and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_partition_count(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the partition count needed to stay within `partition_size`, at least the session's shuffle partitions."""
    return max(
        math.ceil((total_size or 0) / partition_size),
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def in_sample(value: Column, fraction: Column | float) -> Column:
    """Return whether `value` is in a sample of the given fraction. Sampling is hash-based, so it is reproducible."""
    return pmod(xxhash64(value), lit(_SAMPLE_STEPS)) < lit(fraction) * _SAMPLE_STEPS


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `slice_bytes` of `text`, to bound memory use."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], result_schema: pa.Schema
) -> DataFrame:
    """Apply `func` to text batches without a shuffle, returning `doc_id` and the `result_schema` columns per row."""
    ship_package(docs.sparkSession)
    schema = result_schema.insert(0, pa.field("doc_id", pa.int64()))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *func(batch["text"])], schema=schema
            )

    return id_and_text(docs).mapInArrow(map_partition, from_arrow_schema(schema))


def batched(items: Iterable, batch_size: int = _ROWS_PER_BATCH) -> Iterator[list]:
    """Yield consecutive lists of `batch_size` items; the last may be shorter."""
    iterator = iter(items)
    while batch := list(islice(iterator, batch_size)):
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `func` as dictionaries, in small batches to bound memory use."""
    ship_package(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(as_rows(batches))):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dictionaries, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()
