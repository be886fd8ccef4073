"""Distributed listing and reading of the stage, the landing folder or bucket for API pages.

Spark's built-in file sources are unsuitable here. They skip empty files and names starting with ``_`` or ``.``,
keep the entire listing in one process, and cannot read only the files selected by a join.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from gridtally.filesystems import resolve_filesystem, qualify_path
from gridtally.session import checkpoint

FILES_PER_FOLDER = 100_000
BYTES_PER_TASK = 128 * 2**20
ENTRIES_PER_BATCH = 10_000

_SHARD_FOLDER = re.compile(r"\Ashard=\d+/")
_FILE_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp_ntz"
_LISTING_SCHEMA = f"{_FILE_SCHEMA}, path string"
_ENTRY = pa.struct(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "path": pa.string(),
    }
)
_LISTING_TASKS_PER_CORE = 2
_BYTES_PER_BATCH = 8 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 2**10


@dataclass(frozen=True)
class Stage:
    """A landing location on any file system that Arrow supports, such as a shared mount, HDFS or S3.

    Each folder is listed by a single task, so set ``shards`` for a stage with more than about ``FILES_PER_FOLDER``
    files. New files are then hashed by name into that many ``shard=N`` folders, which readers discover
    automatically. A file is identified by its ``file_name``: its path relative to the stage, without the shard folder.

    Pass ``filesystem`` for stores that a URI cannot describe, such as one with a custom endpoint or role;
    ``uri`` is then the path within that file system.
    """

    uri: str
    shards: int = 1
    filesystem: FileSystem | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str, shards: int = 1) -> Stage:
        return cls(qualify_path(spark, path), shards)

    def open(self) -> tuple[FileSystem, str]:
        """Return the file system and the stage's root path within it."""
        filesystem, root = (
            (self.filesystem, self.uri)
            if self.filesystem
            else resolve_filesystem(self.uri)
        )
        return filesystem, root.rstrip("/")

    def subfolder(self, file_name: str) -> str:
        """Return a new file's shard folder with a leading slash, or an empty string if the stage is unsharded."""
        return (
            f"/shard={zlib.crc32(file_name.encode()) % self.shards:05d}"
            if self.shards > 1
            else ""
        )


class _DirEntry(NamedTuple):
    """A directory entry. ``size_bytes`` is None for folders."""

    size_bytes: int | None
    modified_micros: int
    path: str


def list_files(spark: SparkSession, stage: Stage) -> DataFrame:
    """Return a snapshot of each file's ``file_name``, ``size_bytes``, ``modified_at`` (UTC) and ``path``.

    Folders at each depth are listed in parallel, and no file is opened. Marker and checksum files from other
    writers are excluded, as are folders whose names start with ``_`` or ``.``.
    """
    # The listing inherits the seed DataFrame's size estimate. Unlike a range, an RDD-backed seed has none, so
    # Spark never broadcasts the listing, or files read from it, without knowing their actual size.
    folders = spark.createDataFrame(
        spark.sparkContext.parallelize([(None,)], 1), "path string"
    )
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    files_by_depth = []
    while True:
        entries = checkpoint(
            folders.mapInArrow(
                partial(_list_directories, stage, ENTRIES_PER_BATCH), _LISTING_SCHEMA
            )
        )
        files_by_depth.append(entries.filter(col("size_bytes").isNotNull()))
        folders = entries.filter(col("size_bytes").isNull()).select("path")
        if not (num_folders := folders.count()):
            return reduce(DataFrame.union, files_by_depth)
        folders = folders.repartition(min(num_folders, max_tasks))


def read_stage(spark: SparkSession, stage: Stage) -> DataFrame:
    """Read all staged files, returning the ``list_files`` columns with binary ``content`` in place of ``path``."""
    listing = list_files(spark, stage)
    return _with_contents(listing, stage, max(_estimate_read_tasks(listing), 1))


def read_files(listing: DataFrame, stage: Stage) -> DataFrame | None:
    """Checkpoint ``listing`` and read only its files, as ``read_stage`` does. Return None if it is empty."""
    listing = checkpoint(listing)
    num_tasks = _estimate_read_tasks(listing)
    return _with_contents(listing, stage, num_tasks) if num_tasks else None


def _estimate_read_tasks(listing: DataFrame) -> int:
    """Estimate the number of read tasks from the file sizes. Small inputs get up to one task per core."""
    num_files, total_bytes = listing.agg(count("*"), F.sum("size_bytes")).first()
    cost_bytes = (total_bytes or 0) + num_files * _OPEN_COST_BYTES
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(cost_bytes / BYTES_PER_TASK),
        min(num_cores, math.ceil(cost_bytes / _BYTES_PER_BATCH)),
    )


def _with_contents(listing: DataFrame, stage: Stage, num_tasks: int) -> DataFrame:
    # Keep the earliest file per name. Duplicates occur only if a file landed again after the shard count changed.
    earliest = F.min(struct("modified_at", "path", "size_bytes")).alias("first")
    deduplicated = (
        listing.repartition(num_tasks, "file_name").groupBy("file_name").agg(earliest)
    )
    files = deduplicated.select(
        "file_name", "first.size_bytes", "first.modified_at", "first.path"
    )
    return files.mapInArrow(
        partial(_read_contents, stage), f"{_FILE_SCHEMA}, content binary"
    )


def _list_directories(
    stage: Stage, batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder non-recursively. A null path means the stage root."""
    filesystem, root = stage.open()
    rows = (
        (_SHARD_FOLDER.sub("", entry.path.removeprefix(f"{root}/")), *entry)
        for batch in batches
        for folder in batch["path"].to_pylist()
        for entry in _iter_dir_entries(filesystem, folder or root)
        if _is_data_entry(entry)
    )
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY))


def _iter_dir_entries(filesystem: FileSystem, folder: str) -> Iterator[_DirEntry]:
    """Yield a folder's entries, lazily if it is local. Arrow loads other listings whole; sharding keeps them small."""
    if not isinstance(filesystem, LocalFileSystem):
        for info in filesystem.get_file_info(
            FileSelector(folder, allow_not_found=True)
        ):
            yield _DirEntry(
                info.size if info.is_file else None,
                (info.mtime_ns or 0) // 1000,
                info.path,
            )
    elif os.path.exists(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    stat = entry.stat()
                    yield _DirEntry(
                        None if entry.is_dir() else stat.st_size,
                        stat.st_mtime_ns // 1000,
                        entry.path,
                    )


def _is_data_entry(entry: _DirEntry) -> bool:
    name = entry.path.rpartition("/")[2]
    if entry.size_bytes is None:
        return not name.startswith(("_", "."))
    return name != "_SUCCESS" and not (name.startswith(".") and name.endswith(".crc"))


def _read_contents(
    stage: Stage, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = stage.open()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == batch.num_rows:
                rows = batch.slice(
                    files_read - len(contents), len(contents)
                ).drop_columns("path")
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
