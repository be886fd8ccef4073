"""Working copies of a dataset's stage and tables, for queries that need physical files or modify tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.warehouse import Warehouse
from gridtally.session import reading_facts, new_work_folder
from gridtally.sinks.landing import restore_files
from gridtally.sources.dataset import read_table, get_table_paths
from gridtally.sources.stage import FILES_PER_FOLDER, Stage


def create_empty_stage(df: DataFrame) -> Stage:
    """Create an empty stage with enough subfolders for about one file per row of ``df``."""
    spark = df.sparkSession
    return Stage.at(
        spark, new_work_folder(spark, "stage"), math.ceil(df.count() / FILES_PER_FOLDER)
    )


def create_restored_stage(spark: SparkSession, data_dir: str) -> Stage:
    """Create a stage and write each row of ``landed_files`` to it as a file."""
    files = read_table(spark, data_dir, "landed_files")
    stage = create_empty_stage(files)
    restore_files(files, stage)
    return stage


def create_warehouse(
    spark: SparkSession, data_dir: str, *, raw: bool = False, facts: bool = False
) -> Warehouse:
    """Create a warehouse, optionally seeded with ``raw_documents`` (as pending rows) and ``generation_facts``."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    if raw:
        warehouse.raw.append(read_table(spark, data_dir, "raw_documents"))
    if facts and (fact_paths := get_table_paths(spark, data_dir, "generation_facts")):
        with reading_facts(spark):
            warehouse.facts.append_files(fact_paths)
    return warehouse
