"""The `warc` Spark data source, which reads and writes web archives on any filesystem that PyArrow supports.

Files are never split across input partitions. Predicates on header columns are pushed down and evaluated
as soon as a record's header is parsed. Blocks are not decoded for records that are filtered out, or when
the schema selects only header columns.

Spark 4.1 retains the predicates pushed into a Python source on the loaded DataFrame, and applies them to
other queries on that DataFrame too. Pushdown is therefore opt-in, and `read_warc` enables it safely.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from gzip import BadGzipFile
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stockwarden.llm.runtime import as_rows, ship_package
from stockwarden.llm.warc_records import (
    Record,
    WarcError,
    encode_record,
    gzip_member,
    iter_records,
)
from stockwarden.sources import files

# Maps each header column to its WARC header field.
FIELD_OF_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(FIELD_OF_COLUMN, pa.string()),
        "content_length": pa.int64(),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_SUFFIXES = (".warc", ".warc.gz")
_HTTP_HEAD_END = b"\r\n\r\n"
_UNCOMMITTED_PREFIX = "_uncommitted-"
_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10


def _get_pushdown_column(predicate: ds.Filter) -> str | None:
    """Return the header column that a predicate filters on, or None if it cannot be pushed down."""
    if isinstance(predicate, ds.Not):
        return _get_pushdown_column(predicate.child)
    is_supported = isinstance(
        predicate, (*_FILTER_OPERATORS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return (
        predicate.attribute[0]
        if is_supported and predicate.attribute[0] in FIELD_OF_COLUMN
        else None
    )


def _evaluate_predicate(predicate: ds.Filter, value: str | int | None) -> bool | None:
    """Evaluate a predicate on a column value using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, value)
        return None if child_result is None else not child_result
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _header_columns(record: Record) -> dict:
    other_fields = dict(record.fields)
    row = {
        column: other_fields.pop(field.lower(), None)
        for column, field in FIELD_OF_COLUMN.items()
    }
    return {
        **row,
        "content_length": int(row["content_length"]),
        "other_fields": other_fields,
    }


def _block_columns(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    head, _, payload = block.partition(_HTTP_HEAD_END)
    return {"http_head": head, "payload": payload}


class WarcReader(ds.DataSourceReader):
    """Reads a single file, or the `.warc` and `.warc.gz` files under a directory.

    Files are packed into partitions of up to `partition_bytes`, or less if needed for `min_partitions`.
    """

    def __init__(
        self,
        location: str,
        columns: Sequence[str],
        partition_bytes: int,
        min_partitions: int,
        push_down: bool,
    ) -> None:
        self._location = location
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._push_down = push_down
        self._schema = pa.schema([_RECORD_SCHEMA.field(name) for name in columns])
        self._predicates: list[tuple[str, ds.Filter]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self._push_down:
            return filters
        self._predicates = [
            (column, predicate)
            for predicate in filters
            if (column := _get_pushdown_column(predicate))
        ]
        return [
            predicate for predicate in filters if not _get_pushdown_column(predicate)
        ]

    def partitions(self) -> Sequence[ds.InputPartition]:
        fs, path = FileSystem.from_uri(self._location)
        archives = [fs.get_file_info(path)]
        if archives[0].type != FileType.File:
            listing = fs.get_file_info(FileSelector(path, recursive=True))
            visible = (
                info
                for info in listing
                if info.is_file and not info.base_name.startswith(("_", "."))
            )
            archives = sorted(
                (info for info in visible if info.path.endswith(_SUFFIXES)),
                key=lambda info: info.path,
            )
        max_bytes = min(
            self._partition_bytes,
            sum(info.size for info in archives) / self._min_partitions,
        )
        file_groups, group_bytes = [[]], 0
        for info in archives:
            if group_bytes and group_bytes + info.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(info.path)
            group_bytes += info.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(self._location)
        batch, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(fs, path) for path in partition.value
        ):
            batch.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, self._schema)
                batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, self._schema)

    def _rows(self, fs: FileSystem, path: str) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        try:
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
                for record in iter_records(file):
                    row = _header_columns(record)
                    if all(
                        _evaluate_predicate(predicate, row[column])
                        for column, predicate in self._predicates
                    ):
                        block = (
                            _block_columns(record.read_block(), row["content_type"])
                            if needs_block
                            else {}
                        )
                        yield {**row, **block, "file": path}
        except (WarcError, zlib.error, BadGzipFile, EOFError) as error:
            raise WarcError(f"{path}: {error}") from error


@dataclass
class _WrittenFiles(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends archives of about `file_bytes` to a directory, compressed unless `compression_level` is 0.

    Tasks write to hidden staging files, and only those from attempts that Spark accepts are renamed on
    commit, so failed or retried tasks never produce duplicate records.
    """

    def __init__(self, location: str, file_bytes: int, compression_level: int) -> None:
        self._location = location
        self._file_bytes = file_bytes
        self._level = compression_level

    def _encoded(self, row: dict) -> bytes:
        if missing := [column for column in _REQUIRED_COLUMNS if not row.get(column)]:
            raise WarcError(f"A record needs a value in {', '.join(missing)}.")
        headers = [
            (field, row.get(column)) for column, field in FIELD_OF_COLUMN.items()
        ]
        fields = {
            name: str(value)
            for name, value in [*headers, *(row.get("other_fields") or [])]
            if value is not None
        }
        head = (
            b"" if row.get("http_head") is None else row["http_head"] + _HTTP_HEAD_END
        )
        record = encode_record(fields, head + (row.get("payload") or b""))
        return gzip_member(record, self._level) if self._level else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WrittenFiles:
        fs, directory = FileSystem.from_uri(self._location)
        fs.create_dir(directory)
        records = map(self._encoded, as_rows(iterator))
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}{_SUFFIXES[bool(self._level)]}")
            with fs.open_output_stream(
                f"{directory}/{_UNCOMMITTED_PREFIX}{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WrittenFiles(names)

    def commit(self, messages: list[_WrittenFiles]) -> None:
        fs, directory = FileSystem.from_uri(self._location)
        fs.create_dir(directory)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{directory}/{_UNCOMMITTED_PREFIX}{name}", f"{directory}/{name}")

    def abort(self, messages: list[_WrittenFiles | None]) -> None:
        fs, directory = FileSystem.from_uri(self._location)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            with suppress(FileNotFoundError):
                fs.delete_file(f"{directory}/{_UNCOMMITTED_PREFIX}{name}")


class WarcDataSource(ds.DataSource):
    """The `warc` data source.

    Read options: `partition_bytes`, `min_partitions`, `push_down`.
    Write options: `file_bytes`, `compression_level`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        max_bytes = self.options.get("partition_bytes", 128 << 20)
        min_parts = self.options.get("min_partitions", 1)
        push_down = self.options.get("push_down", "false").lower() == "true"
        return WarcReader(
            self.options["path"],
            schema.names,
            int(max_bytes),
            int(min_parts),
            push_down,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise WarcError(
                "Archives are only ever added to a folder. Use the mode append."
            )
        file_bytes = self.options.get("file_bytes", 128 << 20)
        level = self.options.get("compression_level", 1)
        return WarcWriter(self.options["path"], int(file_bytes), int(level))


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format in a session and enable the Python filter pushdown that it requires."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources from the calling thread's active session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(_RECORD_SCHEMA.names),
    where: Column | str | None = None,
    **options,
) -> DataFrame:
    """Read `columns` from the records under `path` that match `where`, pushing down predicates on header columns.

    Missing fields are null. `other_fields` maps the remaining field names, in lower case, to their values.
    The block of an HTTP record is split into `http_head` and `payload`; any other block goes entirely into
    `payload`. A directory without archives returns no rows, and a corrupt archive fails the job with an
    error that names the file.
    """
    register_warc(spark)
    schema = from_arrow_schema(
        pa.schema([_RECORD_SCHEMA.field(name) for name in columns])
    )
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("min_partitions", spark.sparkContext.defaultParallelism)
    )
    rows = reader.options(push_down=where is not None, **options).load(
        files.qualify_path(spark, path)
    )
    # The non-deterministic filter blocks further pushdown, so every query on the result pushes the same predicates.
    return (
        rows
        if where is None
        else rows.where(where).where(monotonically_increasing_id() >= 0)
    )


def write_warc(rows: DataFrame, path: str, **options) -> None:
    """Append one record per row to the directory `path`. Columns outside the `read_warc` schema are ignored."""
    register_warc(rows.sparkSession)
    warc_df = rows.to(
        from_arrow_schema(
            pa.schema([field for field in _RECORD_SCHEMA if field.name in rows.columns])
        )
    )
    warc_df.write.format("warc").mode("append").options(**options).save(
        files.qualify_path(rows.sparkSession, path)
    )
