"""Array column expressions, plus a NumPy UDF wrapper for operations that have no Spark built-in."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Thousands of integers below this magnitude can be summed as doubles without losing precision.
_SAFE_DOUBLE_MAGNITUDE = 2**40


def map_arrays(
    func: Callable,
    return_type: str,
    *arrays: Column,
    as_numpy: Callable = pa.Array.to_numpy,
) -> Column:
    """Apply ``func`` to each row's numeric arrays, passed as NumPy arrays. ``return_type`` is a DDL type string.

    Only ``arrays`` are serialized to Python, in Arrow batches; all other columns stay in the JVM.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = ([as_numpy(cell.values) for cell in row] for row in zip(*columns))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(process_batch, spark_type)(*arrays)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once no matter how often ``func`` references it."""
    return get(transform(F.array(expr), func), 0)


def as_doubles(col_name: str) -> Column:
    return col(col_name).cast("array<double>")


def to_shifted_doubles(amounts: Column) -> Column:
    """Cast integer amounts to doubles, median-centering arrays with large values to preserve their differences."""

    def subtract_median(median: Column) -> Column:
        return transform(
            amounts,
            lambda amount: coalesce(
                try_subtract(amount, median), amount.cast("double") - median
            ),
        )

    in_safe_range = (array_min(amounts) > -_SAFE_DOUBLE_MAGNITUDE) & (
        array_max(amounts) < _SAFE_DOUBLE_MAGNITUDE
    )
    shifted = evaluate_once(
        get(sort_array(amounts), shiftright(size(amounts), 1)), subtract_median
    )
    return when(in_safe_range, amounts.cast("array<double>")).otherwise(shifted)


def squared_distance(left: Column, right: Column) -> Column:
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def total(array: Column) -> Column:
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)
