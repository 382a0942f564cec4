"""A Spark data source for WARC files on any file system that Arrow supports.

Large files are split into byte ranges, and small files are packed into shared partitions. Predicates on header
columns are pushed down to the reader, which evaluates them after parsing the headers and before reading the payload.
The payload is decoded only if it is in the read schema.
"""

import io
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, starmap
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from dealflow.llm.batches import iter_rows, limit_arrow_batch_size, to_record_batches
from dealflow.llm.warc_records import WarcRecord, encode_record, read_records

FILE_BYTES = 128 * 2**20
PARTITION_BYTES = 32 * 2**20
COMPRESSION_LEVEL = 1


def _header_column(name: str) -> tuple[pa.DataType, Callable[[WarcRecord], object]]:
    return pa.string(), lambda record: record.headers.get(name)


# Arrow type and getter for each column, in the order the values become available while parsing a record.
_COLUMNS = {
    "record_type": _header_column("warc-type"),
    "record_id": _header_column("warc-record-id"),
    "warc_date": _header_column("warc-date"),
    "target_uri": _header_column("warc-target-uri"),
    "refers_to": _header_column("warc-refers-to"),
    "payload_digest": _header_column("warc-payload-digest"),
    "content_type": _header_column("content-type"),
    "content_length": (
        pa.int64(),
        lambda record: int(record.headers["content-length"]),
    ),
    "headers": (
        pa.map_(pa.string(), pa.string()),
        lambda record: list(record.headers.items()),
    ),
    "http_status": (pa.int32(), lambda record: record.http[0]),
    "http_content_type": (
        pa.string(),
        lambda record: record.http[1].get("content-type"),
    ),
    "http_headers": (
        pa.map_(pa.string(), pa.string()),
        lambda record: list(record.http[1].items()),
    ),
    "payload": (pa.binary(), lambda record: record.payload),
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(_COLUMNS),
    where: Column | str | None = None,
) -> DataFrame:
    """Read records matching ``where`` from a WARC file, or all ``.warc`` and ``.warc.gz`` files under a folder.

    ``where`` may reference any of the ``columns``. Keys in ``headers`` are lowercase, and missing headers are null.
    Files and folders whose names begin with ``.`` or ``_`` are skipped. A corrupt file fails the job.
    Large files are split across tasks if compressed per record (the usual layout); others are streamed by one task.
    """
    _register(spark)
    schema = from_arrow_schema(pa.schema({name: _COLUMNS[name][0] for name in columns}))
    reader = spark.read.format(WarcDataSource.name()).schema(schema)
    if where is None:
        return reader.load(path)
    filtered_df = reader.option("pushFilters", True).load(path).where(where)
    # The generator blocks pushdown of downstream filters, so the source only ever receives the filter above.
    return filtered_df.select(F.inline(F.array(F.struct(*columns))))


def write_warc(records: DataFrame, folder: str) -> None:
    """Add rows ``(headers map<string,string>, block binary)`` to a folder, as new ``.warc.gz`` files."""
    _register(records.sparkSession)
    limit_arrow_batch_size(records).select("headers", "block").write.format(
        WarcDataSource.name()
    ).mode("append").save(folder)


class WarcDataSource(api.DataSource):
    """The ``warc`` data source, with the options ``partitionBytes``, ``pushFilters``, ``fileBytes`` and ``level``.

    Spark reuses the filters pushed down to a loaded Python source for all later queries on it. ``pushFilters`` is
    therefore off by default, and only safe if every query uses the same filter, which :func:`read_warc` guarantees.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(
            pa.schema({name: data_type for name, (data_type, _) in _COLUMNS.items()})
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Plans input partitions and streams their matching records as Arrow batches."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path = options["path"]
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        if self._partition_bytes < 1:
            raise ValueError("partitionBytes must be at least 1")
        self._pushes = options.get("pushFilters", "false").lower() == "true"
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushed_filters = [
            predicate
            for predicate in filters
            if self._pushes and _get_pushdown_column(predicate)
        ]
        self._filters = sorted(
            pushed_filters,
            key=lambda predicate: list(_COLUMNS).index(_get_pushdown_column(predicate)),
        )
        return [predicate for predicate in filters if predicate not in pushed_filters]

    def partitions(self) -> list[api.InputPartition]:
        """Pack byte ranges ``(path, start, end)``, largest first, into partitions of at most ``partitionBytes``."""
        splits = [
            (file.path, start, min(start + self._partition_bytes, file.size))
            for file in _list_warc_files(self._path)
            for start in range(0, file.size, self._partition_bytes)
        ]
        groups, group_bytes = [[]], 0
        for path, start, end in sorted(
            splits, key=lambda split: (split[1] - split[2], split)
        ):
            if group_bytes + end - start > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append((path, start, end))
            group_bytes += end - start
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            chain.from_iterable(starmap(self._rows, partition.value)), self._schema
        )

    def _rows(self, path: str, start: int, end: int) -> Iterator[tuple]:
        getters = [_COLUMNS[name][1] for name in self._schema.names]
        with io.BufferedReader(
            _resolve_path(self._path)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for record in read_records(file, start, end):
                    if all(
                        _evaluate_filter(predicate, record)
                        for predicate in self._filters
                    ):
                        yield tuple(getter(record) for getter in getters)
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Stages task output in hidden files and renames only those from the attempts that Spark commits."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self._level = int(options.get("level", COMPRESSION_LEVEL))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, folder = _resolve_path(self._path)
        file_system.create_dir(folder)
        rows = iter_rows(batch.select(["headers", "block"]) for batch in iterator)
        members = (
            encode_record(headers or (), block or b"", self._level)
            for headers, block in rows
        )
        names = []
        for first_member in members:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{folder}/.{names[-1]}", compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, folder = _resolve_path(self._path)
        file_system.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{folder}/.{name}", f"{folder}/{name}")


def _register(spark: SparkSession) -> None:
    # Spark rejects a Python source that implements filter pushdown unless this is enabled. Others are unaffected.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _list_warc_files(path: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_path(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]

    def is_warc_file(file: fs.FileInfo) -> bool:
        is_hidden = any(
            name.startswith((".", "_"))
            for name in posixpath.relpath(file.path, root).split("/")
        )
        return (
            file.is_file and file.path.endswith((".warc", ".warc.gz")) and not is_hidden
        )

    return list(
        filter(
            is_warc_file,
            file_system.get_file_info(fs.FileSelector(root, recursive=True)),
        )
    )


def _get_pushdown_column(predicate: api.Filter) -> str | None:
    """Return the header column a filter references, or ``None`` if the filter can't be pushed down."""
    if isinstance(predicate, api.Not):
        return _get_pushdown_column(predicate.child)
    is_supported = (
        type(predicate) in (api.IsNull, api.IsNotNull, *_COMPARISONS)
        and len(predicate.attribute) == 1
    )
    return (
        predicate.attribute[0]
        if is_supported and predicate.attribute[0] != "payload"
        else None
    )


def _evaluate_filter(predicate: api.Filter, record: WarcRecord) -> bool | None:
    """Evaluate a filter on a record using SQL three-valued logic: comparing a null returns ``None``."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, record)
        return None if child_result is None else not child_result
    value = _COLUMNS[predicate.attribute[0]][1](record)
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
