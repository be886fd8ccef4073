"""Parquet tables with atomic commits.

Retrying a plain append duplicates its rows, and a failed plain overwrite leaves the table empty.
To avoid both, every commit is written to a hidden folder and then renamed into place::

    commit=0000000007/_contents.json               manifest listing the folders in this version
    commit=0000000007/span=2024-12-01/*.parquet    data for one daily or monthly partition (span)
    commit=0000000008/rows/*.parquet               unpartitioned data
    commit=0000000008/rewrites-earlier-rows        marker that fails streams that would double-count rows

Nothing is overwritten or deleted, so readers get snapshot isolation. The file system must support
atomic folder renames, which streaming checkpoints also require.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    avg,
    col,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridtally.filesystems import Folder
from gridtally.operators.relational import rows_with_keys, rows_without_keys
from gridtally.session import overridden, tune_partitions_for_scan

Grain = Literal["day", "month"]
Audit = Callable[[DataFrame], None]

# By default, a file stream skips files that are much older than the newest one it has seen.
ANY_FILE_AGE = "36500d"
# Imported data is shuffled by partition only if its output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 25_000

_MANIFEST_FILE = "_contents.json"
_REWRITE_MARKER = "rewrites-earlier-rows"
_COMMIT_IN_PATH = r".*/commit=(\d+)/"
_UNPARTITIONED_SUFFIX = "/rows"
_DATA_FOLDERS = (f"commit=*{_UNPARTITIONED_SUFFIX}", "commit=*/span=*", "_pending-*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each task keeps one file open per partition, and falls back to sorting by partition only at this limit.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_IMPORT_SETTINGS = {"spark.sql.session.timeZone": "UTC"} | UNSORTED_WRITE_SETTINGS


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table first. Nothing was committed, so the job is safe to retry."""


class SourceOffset(NamedTuple):
    """The ``position`` in ``source`` that a commit advances the table to. Makes commits idempotent."""

    source: str
    position: int


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table by the day or month of a column, so a commit rewrites only the affected partitions."""

    column: str
    grain: Grain = "month"

    def start(self) -> Column:
        day = col(self.column).cast("date")
        return trunc(day, "month") if self.grain == "month" else day

    def within(self, partition_values: Collection[date | None]) -> Column:
        """Return a predicate for rows in the given partitions. Its lower bound lets scans skip older row groups."""
        start_dates = sorted(start.isoformat() for start in partition_values if start)
        time_col = col(self.column)
        in_null_partition = time_col.isNull() & lit(None in partition_values)
        if not start_dates:
            return in_null_partition
        return in_null_partition | (
            time_col.isNotNull()
            & (time_col >= start_dates[0])
            & self.start().isin(start_dates)
        )


@dataclass(frozen=True)
class HashPartitioning:
    """Partitions a table that has no time column into hash buckets of ``columns``, numbered from 1."""

    columns: Sequence[str]
    count: int

    @property
    def grain(self) -> str:
        return f"{self.count} buckets"

    def start(self) -> Column:
        return pmod(xxhash64(*self.columns), lit(self.count)) + 1

    def within(self, bucket_ids: Collection[int]) -> Column:
        return self.start().isin(list(bucket_ids))


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)
    columns: list[str] = field(default_factory=list)
    grain: str | None = None
    last_rewrite: int = 0


class Table:
    """A versioned table with a declared schema. A table with no commits reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        spans: TimePartitioning | HashPartitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.spans = spans
        self._folder = Folder(spark, self.path)

    @property
    def version(self) -> int:
        """The current version, which is the number of commits so far."""
        latest_commit = self._folder.last_name("commit=*")
        return int(latest_commit.removeprefix("commit=")) if latest_commit else 0

    def position(self, source: str, version: int | None = None) -> int | None:
        """Return the last committed offset for ``source``, optionally as of ``version``."""
        return self._contents(version).positions.get(source)

    def only_grew_since(self, version: int) -> bool:
        """Return whether all commits after ``version`` were appends, so ``added_since`` returns only new rows."""
        return self._contents().last_rewrite <= version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at ``version``."""
        return self._scan(self._contents(version).folders)

    def read_spans(self, partition_values: Collection[date | None]) -> DataFrame:
        """Read the given partitions, identified by start date. Other partition folders are not opened."""
        return self._scan(self._in_spans(self._contents(), partition_values)).filter(
            self.spans.within(partition_values)
        )

    def read_keys(self, keys: DataFrame, exact: bool = True) -> DataFrame:
        """Read the rows that ``replace_keys`` would delete, scanning only the partitions of ``keys``."""
        return rows_with_keys(self._read_spans_of(keys), keys, exact)

    def added_since(self, version: int) -> DataFrame:
        """Read the rows in folders written after ``version``."""
        previous_folders = set(self._contents(version).folders)
        return self._scan(
            [name for name in self._contents().folders if name not in previous_folders]
        )

    def kept_since(self, version: int) -> DataFrame:
        """Read the complement of ``added_since``: current rows in folders that already existed at ``version``."""
        previous_folders = set(self._contents(version).folders)
        return self._scan(
            [name for name in self._contents().folders if name in previous_folders]
        )

    def read_stream(self, after_version: int = 0) -> DataFrame:
        """Stream the rows appended after ``after_version``. All rows of a commit arrive in the same micro-batch.

        A stream cannot retract rows. If the table is rewritten, whether the stream is running or stopped at
        the time, the stream fails before emitting any more rows.
        """
        error_message = (
            f"{self.path} was rewritten, so a stream would see some of its rows twice"
        )
        if not self.only_grew_since(after_version):
            raise ValueError(error_message)
        self._folder.create()
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge=ANY_FILE_AGE
        )
        is_append = assert_true(
            col("_metadata.file_name") != _REWRITE_MARKER, error_message
        ).isNull()
        return reader.parquet(self.path).filter(
            when(_row_commit_version() > after_version, is_append).otherwise(False)
        )

    def spans_of(self, df: DataFrame) -> list[date | None]:
        """Collect the distinct partition values of ``df``. The result is bounded by the number of days or months."""
        return [
            value for (value,) in df.select(self.spans.start()).distinct().collect()
        ]

    def current_folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot, for use by external readers."""
        return [f"{self.path}/{name}" for name in self._contents().folders]

    def unused_folders(self) -> list[str]:
        """Return folders left by rewrites and failed writes. They are safe to delete once no job is using them."""
        all_folders = [
            name for pattern in _DATA_FOLDERS for name in self._folder.names(pattern)
        ]
        return [
            f"{self.path}/{name}"
            for name in _exclude_folders(all_folders, self._contents().folders)
        ]

    def append(
        self,
        df: DataFrame,
        offset: SourceOffset | None = None,
        audit: Audit | None = None,
    ) -> bool:
        """Append rows. ``audit`` receives them as read back from storage, and can raise to abort the commit.

        Like the other write methods, does nothing and returns False if ``offset`` was already committed.
        """
        base = self._base()
        return self._commit(base, base.folders, self._laid_out(df), offset, audit)

    def append_files(self, paths: Sequence[str]) -> None:
        """Append rows from Parquet files or folders, using the table's partitioning and UTC timestamps."""
        with overridden(self.spark, _IMPORT_SETTINGS):
            base = self._base()
            df = tune_partitions_for_scan(
                self.spark.read.option("mergeSchema", True).parquet(*paths)
            )
            self._commit(
                base,
                base.folders,
                self._with_span(df) if self._fills_files(df) else self._laid_out(df),
            )

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows not already in the table, respecting duplicate counts (``EXCEPT ALL``)."""
        if self.version:
            df = df.to(self.schema).exceptAll(self._read_spans_of(df))
        self.append(df.hint("rebalance"))

    def replace(
        self, df: DataFrame, offset: SourceOffset | None = None, in_order: bool = False
    ) -> bool:
        """Atomically overwrite the table. Readers see either the old or the new snapshot, never a mix.

        Set ``in_order`` to skip the shuffle when ``df`` is already sorted by the partition column.
        """
        return self._commit(
            self._contents(),
            [],
            self._with_span(df) if in_order else self._laid_out(df),
            offset,
        )

    def replace_spans(
        self, partition_values: Collection[date | None], df: DataFrame
    ) -> bool:
        """Overwrite the given partitions, identified by start date, and leave the others unchanged."""
        base = self._base()
        return self._commit(
            base,
            _exclude_folders(base.folders, self._in_spans(base, partition_values)),
            self._laid_out(df),
        )

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        offset: SourceOffset | None = None,
        exact: bool = True,
    ) -> bool:
        """Delete the rows matching ``keys`` (null-safe) and insert ``df`` in a single commit.

        Only the partitions of ``keys`` are rewritten, so it must include the partition column. Unpartitioned
        tables rewrite only the commits that contain a key. ``keys`` is evaluated several times. Retained rows are
        copied without a shuffle, except for a small fraction if ``keys`` is too large to broadcast. With
        ``exact=False`` that fraction is deleted too, which saves a scan when ``df`` reinserts everything
        returned by an inexact ``read_keys``.
        """
        base = self._base()
        affected_folders = self._holding(base, keys)
        if not affected_folders:
            output_df = self._laid_out(df)
        else:
            unshuffled_df, shuffled_df = rows_without_keys(
                self._scan(affected_folders), keys, exact
            )
            output_df = self._laid_out(self._typed(df).union(shuffled_df)).union(
                self._with_span(unshuffled_df)
            )
        # A large task covers only a few partitions, so it can write rows as they arrive instead of buffering them.
        with overridden(self.spark, UNSORTED_WRITE_SETTINGS):
            return self._commit(
                base,
                _exclude_folders(base.folders, affected_folders),
                output_df,
                offset,
            )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], offset: SourceOffset | None = None
    ) -> bool:
        """Insert ``df``, replacing existing rows that match on ``key_cols``. See ``replace_keys``."""
        return self.replace_keys(df.select(*key_cols), df, offset)

    def _commit(
        self,
        base: _Manifest,
        retained_folders: list[str],
        df: DataFrame,
        offset: SourceOffset | None = None,
        audit: Audit | None = None,
    ) -> bool:
        if (
            offset
            and offset.source in base.positions
            and offset.position <= base.positions[offset.source]
        ):
            return False

        pending_dir = _pending_dir_name()
        subfolders = self._write(df, pending_dir)
        if audit:
            audit(self._scan([pending_dir + subfolder for subfolder in subfolders]))
        self._publish(base, retained_folders, pending_dir, subfolders, offset)
        return True

    def _publish(
        self,
        base: _Manifest,
        retained_folders: list[str],
        pending_dir: str,
        subfolders: list[str],
        offset: SourceOffset | None = None,
    ) -> None:
        """Publish ``retained_folders`` and the data in ``pending_dir`` as the next version after ``base``."""
        commit_dir = _commit_dir_name(base.version + 1)
        is_append = len(retained_folders) == len(base.folders)
        manifest = {
            "folders": retained_folders
            + [commit_dir + subfolder for subfolder in subfolders],
            "positions": base.positions | (dict([offset]) if offset else {}),
            "columns": self.schema.names,
            "grain": self.spans and self.spans.grain,
            "last_rewrite": base.last_rewrite if is_append else base.version + 1,
        }
        self._folder.write_text(f"{pending_dir}/{_MANIFEST_FILE}", json.dumps(manifest))
        if not is_append:
            self._folder.write_text(f"{pending_dir}/{_REWRITE_MARKER}", commit_dir)
        # If a concurrent writer has just created the target, the rename nests our folder in it, where it stays hidden.
        renamed = not self._folder.exists(commit_dir) and self._folder.rename(
            pending_dir, commit_dir
        )
        if not renamed or self._folder.exists(f"{commit_dir}/{pending_dir}"):
            raise ConcurrentWriteError(
                f"version {base.version + 1} of {self.path} was written by another job"
            )

    def _read_spans_of(self, df: DataFrame) -> DataFrame:
        return self.read_spans(self.spans_of(df)) if self.spans else self.read()

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _with_span(self, df: DataFrame) -> DataFrame:
        typed_df = self._typed(df)
        return (
            typed_df.withColumn("span", self.spans.start()) if self.spans else typed_df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition, so a small partition gets one file and a large one is split across tasks."""
        return (
            self._with_span(df).hint("rebalance", "span")
            if self.spans
            else self._with_span(df)
        )

    def _fills_files(self, df: DataFrame) -> bool:
        """Return whether ``df`` yields large enough files without a shuffle. Reads only the partition column."""
        if not self.spans:
            return True
        rows_per_file = (
            self._with_span(df)
            .select("span")
            .groupBy(spark_partition_id(), "span")
            .count()
        )
        (mean_rows,) = rows_per_file.agg(avg("count")).first()
        return (mean_rows or 0) >= MIN_ROWS_PER_FILE

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` under ``folder`` and return the subfolders written."""
        if self.spans is None:
            df.write.parquet(f"{self.path}/{folder}{_UNPARTITIONED_SUFFIX}")
            return [_UNPARTITIONED_SUFFIX]
        df.write.partitionBy("span").parquet(f"{self.path}/{folder}")
        return [
            name.removeprefix(folder) for name in self._folder.names(f"{folder}/span=*")
        ]

    def _contents(self, version: int | None = None) -> _Manifest:
        version = self.version if version is None else version
        if version == 0:
            return _Manifest()
        manifest_json = self._folder.read_text(
            f"{_commit_dir_name(version)}/{_MANIFEST_FILE}"
        )
        return _Manifest(version, **json.loads(manifest_json))

    def _base(self) -> _Manifest:
        """Return the base manifest for an incremental write. Rejects mismatched columns, which would lose values."""
        base = self._contents()
        self._check_grain(base)
        if base.folders and base.columns != self.schema.names:
            raise ValueError(
                f"{self.path} has the columns {base.columns}; replace it to change them"
            )
        return base

    def _holding(self, manifest: _Manifest, keys: DataFrame) -> list[str]:
        """Return the folders that may contain rows matching ``keys``."""
        if self.spans and manifest.folders:
            return self._in_spans(manifest, self.spans_of(keys))
        if len(manifest.folders) <= 1:
            return manifest.folders
        keys_with_commit = self._scan(manifest.folders).select(
            *keys.columns, _row_commit_version().alias("_commit")
        )
        commits = rows_with_keys(keys_with_commit, keys).select("_commit").distinct()
        return [
            _commit_dir_name(version) + _UNPARTITIONED_SUFFIX
            for (version,) in commits.collect()
        ]

    def _in_spans(
        self, manifest: _Manifest, partition_values: Collection[date | None]
    ) -> list[str]:
        """Return the folders that may contain rows of the given partitions."""
        self._check_grain(manifest)
        suffixes = tuple(
            f"/span={value or _NULL_PARTITION}" for value in partition_values
        )
        return [name for name in manifest.folders if name.endswith(suffixes)]

    def _check_grain(self, manifest: _Manifest) -> None:
        if manifest.folders and manifest.grain != (self.spans and self.spans.grain):
            raise ValueError(
                f"{self.path} has the grain {manifest.grain}; replace it to change its layout"
            )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return tune_partitions_for_scan(
            reader.parquet(*[f"{self.path}/{name}" for name in folders])
        )


def _exclude_folders(folders: list[str], excluded: list[str]) -> list[str]:
    return sorted(set(folders) - set(excluded))


def _row_commit_version() -> Column:
    return regexp_extract("_metadata.file_path", _COMMIT_IN_PATH, 1).cast("bigint")


def _pending_dir_name() -> str:
    return f"_pending-{uuid.uuid4().hex}"


def _commit_dir_name(version: int) -> str:
    return f"commit={version:010d}"
