"""Write files with explicit names to the stage from executors, which Spark's built-in writers cannot do.

Each file is written to a hidden temp folder and then moved to its final path, so readers never see a partial
file. Files that already exist in the stage are skipped, so rerunning a task or a whole job is idempotent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gridtally.functions.json_values import on_one_line
from gridtally.session import checkpoint
from gridtally.sources.stage import Stage

_FAILURE_SCHEMA = "run_id bigint, page int, error string"
_TEMP_FILE_SCHEMA = (
    "run_id bigint, page int, file_name string, draft string, error string"
)


def land_pages(pages: DataFrame, stage: Stage) -> DataFrame:
    """Write each page's ``body`` as a single line to ``file_name``, deduplicating by file name.

    A failed write stops only its own run, whose later pages are not published. To enforce this without
    assigning a whole run to one task, all pages are written to temp files in parallel, and those before their
    run's first failure are moved into place. Returns that failure's ``run_id``, ``page`` and ``error`` per run.
    """
    content = on_one_line(col("body")).cast("binary").alias("content")
    with _temp_folder(stage) as folder:
        temp_files = checkpoint(
            pages.select("run_id", "page", "file_name", content).mapInArrow(
                partial(_write_temp_pages, stage, folder), _TEMP_FILE_SCHEMA
            )
        )
        failed_writes = temp_files.filter(col("error").isNotNull()).select(
            "run_id", "page", "error"
        )
        first_failed_pages = failed_writes.groupBy("run_id").agg(
            F.min("page").alias("stop")
        )
        publishable = temp_files.join(first_failed_pages, "run_id", "left").filter(
            col("draft").isNotNull()
            & (col("stop").isNull() | (col("page") < col("stop")))
        )
        to_publish = publishable.repartition(
            pages.sparkSession.sparkContext.defaultParallelism, "file_name"
        )
        to_publish = to_publish.dropDuplicates(["file_name"])
        failed_moves = checkpoint(
            to_publish.mapInArrow(
                partial(_publish_pages, stage, folder), _FAILURE_SCHEMA
            )
        )
    first_failure = F.min(struct("page", "error")).alias("first")
    return (
        failed_writes.unionByName(failed_moves)
        .groupBy("run_id")
        .agg(first_failure)
        .select("run_id", "first.*")
    )


def restore_files(files: DataFrame, stage: Stage) -> None:
    """Restore files from rows of ``file_name``, ``modified_at`` and ``content``, e.g. from an archive.

    File names may include subfolders. Modification times are restored where the file system supports it. Any
    failed write fails the job.
    """
    df = files.select("file_name", "modified_at", col("content").cast("binary"))
    with _temp_folder(stage) as folder:
        df.mapInArrow(
            partial(_restore_batches, stage, folder), "file_name string"
        ).count()


@contextmanager
def _temp_folder(stage: Stage) -> Iterator[str]:
    """Create a hidden temp folder in the stage and delete it on exit, along with any unpublished files."""
    filesystem, root = stage.open()
    folder = f"{root}/_drafts-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        yield folder
    finally:
        with suppress(OSError):
            filesystem.delete_dir(folder)


class _FileWriter:
    """Writes files to the stage for one task. Each task attempt uses its own temp folder."""

    def __init__(self, stage: Stage, temp_folder: str) -> None:
        self._stage = stage
        self._filesystem, self._root = stage.open()
        self._drafts = f"{temp_folder}/{uuid.uuid4().hex}"
        self._made_folders: set[str] = set()

    def draft(self, file_name: str, content: pa.Buffer) -> str | None:
        """Write a temp file and return its path, or return None if the target file already exists."""
        if {"", ".", ".."} & set(file_name.split("/")):
            raise OSError(f"{file_name!r} is not a path below the stage")
        target_type = self._filesystem.get_file_info(self._target(file_name)).type
        if target_type == FileType.File:
            return None
        if target_type == FileType.Directory:
            raise IsADirectoryError(f"a folder is in the place of {file_name}")
        temp_path = self._with_folder(f"{self._drafts}/{file_name}")
        with self._filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        return temp_path

    def backdate(self, temp_path: str, mtime_micros: int) -> None:
        if isinstance(self._filesystem, LocalFileSystem):
            os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))

    def publish(self, temp_path: str, file_name: str) -> None:
        target = self._with_folder(self._target(file_name))
        try:
            self._filesystem.move(temp_path, target)
        except OSError:
            # An earlier attempt of this task may have already moved the temp file.
            if not self._filesystem.get_file_info(target).is_file:
                raise

    def _target(self, file_name: str) -> str:
        return f"{self._root}{self._stage.subfolder(file_name)}/{file_name}"

    def _with_folder(self, path: str) -> str:
        if (folder := path.rpartition("/")[0]) not in self._made_folders:
            self._filesystem.create_dir(folder)
            self._made_folders.add(folder)
        return path


def _write_temp_pages(
    stage: Stage, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer = _FileWriter(stage, folder)
    for batch in batches:
        temp_paths = [None] * batch.num_rows
        errors = [None] * batch.num_rows
        for index, (name, content) in enumerate(
            zip(batch["file_name"].to_pylist(), batch["content"])
        ):
            try:
                if "/" in name:
                    raise OSError(f"{name!r} is not a file name")
                temp_paths[index] = writer.draft(name, content.as_buffer())
            except OSError as error:
                errors[index] = str(error)
        yield (
            batch.drop_columns("content")
            .append_column("draft", pa.array(temp_paths, pa.string()))
            .append_column("error", pa.array(errors, pa.string()))
        )


def _publish_pages(
    stage: Stage, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer = _FileWriter(stage, folder)
    for batch in batches:
        errors = [None] * batch.num_rows
        for index, page in enumerate(batch.select(["draft", "file_name"]).to_pylist()):
            try:
                writer.publish(page["draft"], page["file_name"])
            except OSError as error:
                errors[index] = str(error)
        yield batch.select(["run_id", "page"]).append_column(
            "error", pa.array(errors, pa.string())
        ).drop_null()


def _restore_batches(
    stage: Stage, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer = _FileWriter(stage, folder)
    for batch in batches:
        mtimes = batch["modified_at"].cast(pa.int64()).to_pylist()
        for name, mtime_micros, content in zip(
            batch["file_name"].to_pylist(), mtimes, batch["content"]
        ):
            if temp_path := writer.draft(name, content.as_buffer()):
                writer.backdate(temp_path, mtime_micros)
                writer.publish(temp_path, name)
        yield batch.select(["file_name"])
