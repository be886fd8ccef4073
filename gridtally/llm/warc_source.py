"""The ``warc`` Spark data source for reading and writing directories of web archives.

Files are bin-packed into partitions by size, and large files are split into byte ranges to avoid straggler tasks.
Filters on header columns are pushed down to the reader and evaluated before a record's payload is read. Any
filesystem supported by PyArrow works. Use this source through ``warc.py``.

=================== =========================================================================================
``payloads``        ``false`` reads only the headers, leaving ``http_head`` and ``payload`` null
``decodeHttp``      ``true`` decodes chunked and compressed HTTP bodies on read
``partitionBytes``  maximum total size of small files per partition; a larger file gets its own partition
``minPartitions``   approximate minimum number of partitions, provided there are enough files
``splitFiles``      unless ``false``, files larger than both ``partitionBytes`` and the total size divided by
                    ``minPartitions`` are split into ranges of ``partitionBytes``
``headerColumns``   JSON object mapping additional column names to header names
``fileBytes``       file size at which a write task rolls over to a new file
=================== =========================================================================================
"""

from __future__ import annotations

import json
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.filesystems import resolve_filesystem
from gridtally.llm.http_bodies import decode_body
from gridtally.llm.warc_format import (
    compress_record,
    read_records,
    open_record_range,
    split_http,
)

# Standard headers exposed as top-level columns. All headers are also available in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = (
    ", ".join(f"{name} string" for name in HEADER_COLUMNS)
    + ", content_length long, headers map<string, string>, http_head string, payload binary, file string"
)

_SUFFIXES = (".warc", ".warc.gz")
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_RECORD = 1024
_BUFFER_BYTES = 2**20
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            [SCHEMA, *(f"{name} string" for name in self._header_columns())]
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            self.options.get("payloads", "true").lower() == "true",
            int(self.options.get("partitionBytes", 128 * 2**20)),
            int(self.options.get("minPartitions", 1)),
            self.options.get("splitFiles", "true").lower() == "true",
            HEADER_COLUMNS | self._header_columns(),
            self.options.get("decodeHttp", "false").lower() == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", 128 * 2**20))
        )

    def _header_columns(self) -> dict[str, str]:
        return json.loads(self.options.get("headerColumns", "{}"))


class FileRange(NamedTuple):
    """A file split covering the records that start in the byte range ``[start, end)``."""

    path: str
    file_size: int
    start: int
    end: int


@dataclass
class WarcReader(api.DataSourceReader):
    path: str
    schema: pa.Schema
    with_payloads: bool
    partition_bytes: int
    min_partitions: int
    split_files: bool = True
    header_columns: Mapping[str, str] = field(default_factory=HEADER_COLUMNS.copy)
    decode_http: bool = False
    filters: Sequence[api.Filter] = ()

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        columns = [*self.header_columns, "content_length"]
        self.filters = [
            condition
            for condition in filters
            if _is_supported_filter(columns, condition)
        ]
        return [
            condition
            for condition in filters
            if not _is_supported_filter(columns, condition)
        ]

    def partitions(self) -> list[api.InputPartition]:
        files = sorted(self._files(), key=lambda file: (-file.size, file.path))
        target_bytes = sum(file.size for file in files) / self.min_partitions
        partitions, remaining_bytes = [], -1
        for file_range in chain.from_iterable(
            self._ranges(file, target_bytes) for file in files
        ):
            if file_range.end - file_range.start > remaining_bytes:
                partitions.append([])
                remaining_bytes = min(self.partition_bytes, target_bytes)
            partitions[-1].append(file_range)
            remaining_bytes -= file_range.end - file_range.start
        return [api.InputPartition(file_ranges) for file_ranges in partitions or [[]]]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _BYTES_PER_RECORD + len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _files(self) -> list[arrow_fs.FileInfo]:
        filesystem, root = resolve_filesystem(self.path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        return [
            file for file in entries if file.is_file and file.path.endswith(_SUFFIXES)
        ]

    def _ranges(self, file: arrow_fs.FileInfo, target_bytes: float) -> list[FileRange]:
        should_split = self.split_files and file.size > target_bytes
        starts = range(0, file.size, self.partition_bytes) if should_split else [0]
        return [
            FileRange(file.path, file.size, start, end)
            for start, end in zip(starts, [*starts[1:], file.size])
        ]

    def _rows(self, file_range: FileRange) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self.path)
        with filesystem.open_input_file(file_range.path) as file:
            stream = open_record_range(
                file, file_range.file_size, file_range.start, file_range.end
            )
            try:
                for headers, block in read_records(
                    stream, self._is_wanted, self.with_payloads
                ):
                    is_http = block is not None and headers.get(
                        "content-type", ""
                    ).startswith("application/http")
                    http_head, payload = split_http(block) if is_http else (None, block)
                    if is_http and self.decode_http:
                        payload = decode_body(http_head, payload)
                    content = {
                        "headers": headers,
                        "http_head": http_head,
                        "payload": payload,
                        "file": file_range.path,
                    }
                    yield self._header_values(headers) | content
            except ValueError as error:
                is_split = file_range.end - file_range.start < file_range.file_size
                hint = (
                    "; if the file holds other archives, read it without splitting"
                    if is_split
                    else ""
                )
                raise ValueError(f"{file_range.path}: {error}{hint}") from error

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        values = self._header_values(headers)
        return all(_evaluate_filter(condition, values) for condition in self.filters)

    def _header_values(self, headers: dict[str, str]) -> dict[str, str | int | None]:
        values = {
            name: headers.get(header.lower())
            for name, header in self.header_columns.items()
        }
        return values | {"content_length": int(headers["content-length"])}


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writer for rows with any subset of the reader's columns. Tasks write temporary files, and only files from
    committed attempts are renamed to be visible to readers, so task retries do not create duplicate records.
    """

    path: str
    file_bytes: int

    def write(self, iterator: Iterable[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = resolve_filesystem(self.path)
        filesystem.create_dir(root)
        records = (
            _encode_record(row) for batch in iterator for row in batch.to_pylist()
        )
        temp_paths = []
        for first_record in records:
            temp_paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz.open")
            with filesystem.open_output_stream(
                temp_paths[-1], compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(temp_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for temp_path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(temp_path, temp_path.removesuffix(".open"))


def _encode_record(row: dict) -> bytes:
    standard_headers = {
        header: row.get(name) for name, header in HEADER_COLUMNS.items()
    }
    reserved_names = {
        "content-length",
        *(header.lower() for header in standard_headers),
    }
    extra_headers = {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved_names
    }
    http_head = (
        b""
        if row.get("http_head") is None
        else row["http_head"].encode("latin-1") + b"\r\n\r\n"
    )
    return compress_record(
        standard_headers | extra_headers, http_head + (row.get("payload") or b"")
    )


def _is_supported_filter(columns: Sequence[str], condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_supported_filter(columns, condition.child)
    is_supported_type = isinstance(
        condition, (api.IsNull, api.IsNotNull, api.EqualNullSafe, api.In, *_COMPARISONS)
    )
    return is_supported_type and condition.attribute in [(name,) for name in columns]


def _evaluate_filter(
    condition: api.Filter, values: dict[str, str | int | None]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, api.Not):
        return {True: False, False: True, None: None}[
            _evaluate_filter(condition.child, values)
        ]
    value = values[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, api.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
