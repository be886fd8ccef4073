"""Readers for datasets: folders with one Parquet file or folder per table in ``schemas.DATASET_TABLES``.

A warehouse folder can also be read as a dataset, exposing the current snapshot of its raw and fact tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.filesystems import Folder
from gridtally.operators.readings import daily_readings
from gridtally.schemas import DATASET_TABLES, FACT_SCHEMA, SERIES, WAREHOUSE_FOLDERS
from gridtally.session import apply_defaults, tune_partitions_for_scan, new_work_folder
from gridtally.sinks.table import ANY_FILE_AGE, Table

# Small tables have too few row groups to use all cores, so repartition those whose rows are expensive to parse.
_DOCUMENT_TABLES = ("landed_files", "raw_documents")
_SMALL_BYTES_PER_CORE = 2**19


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the Parquet file or folder paths of a dataset table."""
    root = str(data_dir).rstrip("/")
    if name in WAREHOUSE_FOLDERS and Folder(spark, root).exists(
        WAREHOUSE_FOLDERS[name]
    ):
        return Table(
            spark, f"{root}/{WAREHOUSE_FOLDERS[name]}", DATASET_TABLES[name]
        ).current_folders()
    return [f"{root}/{name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    apply_defaults(spark)
    paths = get_table_paths(spark, data_dir, name)
    df = spark.read.schema(DATASET_TABLES[name]).parquet(*paths)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        name in _DOCUMENT_TABLES
        and sum(Folder(spark, path).size() for path in paths)
        < num_cores * _SMALL_BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return tune_partitions_for_scan(df) if DATASET_TABLES[name] == FACT_SCHEMA else df


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's fact history."""
    return read_table(spark, data_dir, "generation_facts")


def read_daily_readings(
    spark: SparkSession, data_dir: str, partition_cols: Sequence[str] = SERIES
) -> DataFrame:
    """Compute ``daily_readings`` from a dataset's fact history."""
    return daily_readings(read_facts(spark, data_dir), partition_cols)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Stream all rows of a dataset table in approximately ``num_batches`` micro-batches.

    A file stream reads whole files from one folder, so a table with several paths or too few files is copied first.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    paths = get_table_paths(spark, data_dir, name)
    if len(paths) == 1 and len(df.inputFiles()) >= max(num_batches, 2):
        (folder,) = paths
    else:
        folder = new_work_folder(spark, "deliveries")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_trigger = math.ceil(len(df.inputFiles()) / num_batches)
    reader = spark.readStream.schema(df.schema)
    return reader.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge=ANY_FILE_AGE
    ).parquet(folder)
