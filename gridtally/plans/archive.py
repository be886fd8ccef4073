"""Compact the stage's many small files into a few Parquet files per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2

from gridtally.sinks.landing import restore_files
from gridtally.sinks.table import TimePartitioning, Table
from gridtally.sources.stage import Stage, list_files, read_files

ARCHIVE_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"

_FILE_VERSION = ["file_name", "modified_at"]


class ArchiveMismatchError(RuntimeError):
    """Raised when the written data does not match the source files. The write is not committed."""


class Archive:
    """Stores files byte for byte with their names and modification times, partitioned by modification date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, ARCHIVE_SCHEMA, TimePartitioning("modified_at", "day")
        )

    def add(self, files: DataFrame) -> None:
        """Archive rows of ``file_name``, ``modified_at`` and ``content``, skipping those already archived."""
        self._append_verified(self._lacking(files))

    def add_stage(self, stage: Stage) -> None:
        """Archive the files in a stage. Only new files are read, and the stage is not modified."""
        new_files = read_files(
            self._lacking(list_files(self.table.spark, stage)), stage
        )
        if new_files is not None:
            self._append_verified(new_files)

    def restore(self, stage: Stage) -> None:
        """Restore the latest version of every archived file to a stage."""
        files = self.table.read()
        latest_versions = files.groupBy("file_name").agg(
            F.max("modified_at").alias("modified_at")
        )
        restore_files(files.join(latest_versions, _FILE_VERSION, "semi"), stage)

    def _lacking(self, files: DataFrame) -> DataFrame:
        """A file that was rewritten counts as lacking, so the archive keeps each of its versions."""
        return files.join(self.table.read(), _FILE_VERSION, "anti")

    def _append_verified(self, files: DataFrame) -> None:
        """Append files, reading them back to verify their checksums against the originals before committing."""
        new_files = files.withColumn("content", col("content").cast("binary"))

        def verify_checksums(written: DataFrame) -> None:
            checksums = (
                compute_checksums(new_files)
                .withColumn("side", lit(1))
                .union(compute_checksums(written).withColumn("side", lit(-1)))
            )
            count_diffs = checksums.groupBy(*_FILE_VERSION, "sha256").agg(
                F.sum("side").alias("balance")
            )
            if mismatch := count_diffs.filter(col("balance") != 0).first():
                raise ArchiveMismatchError(
                    f"the archived {mismatch.file_name} differs from the original"
                )

        self.table.append(new_files, audit=verify_checksums)


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return each file's name, modification time, ``size_bytes`` and ``sha256``."""
    return files.select(
        *_FILE_VERSION,
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )
