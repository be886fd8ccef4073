"""DataFrame helpers for referencing columns, running Arrow UDFs on small batches, and packing rows into structs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 * 2**20))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    key, value = _ARROW_BATCH_BYTES
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def column(name: str) -> Column:
    """Return the column with this exact name, treating dots as literal characters."""
    return col(_quote_identifier(name))


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, one batch of rows at a time."""

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(on_batch, from_arrow_type(return_type))(*columns)


def pack_row() -> Column:
    """Pack all input columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the struct built by ``pack_row`` and add ``result_columns``, replacing any columns of the same name."""
    row = col("row")
    for name, value in (result_columns or {}).items():
        row = row.withField(_quote_identifier(name), value)
    return df.select(row.alias("row")).select("row.*")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
