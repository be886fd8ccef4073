"""Materialise intermediate tables in the shared work directory to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import overridden, new_work_folder

Store = Callable[[DataFrame], DataFrame]

# A table's upstream shuffle files are no longer needed once it has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 16 * 2**20


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared work directory and read it back. The table is not cleaned up."""
    return _write_and_read(df, new_work_folder(df.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialise`` that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = new_work_folder(spark, "scratch")
    try:
        yield lambda df: _write_and_read(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
