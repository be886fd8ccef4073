"""Exact column profiling for the fact table, which has no constraints to enforce data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from gridtally.schemas import FIELDS, TEXT, Field


def profile_columns(facts: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Return one row per column with its min, max and counts of nulls, distinct values and empty or padded strings.

    Value counts for all columns are computed in a single scan, so only distinct values are shuffled.
    """
    column_names = [field.column for field in fields]
    value_counts = facts.groupingSets(
        [[name] for name in column_names], *column_names
    ).agg(
        count("*").alias("rows"),
        (grouping(column_names[0]) == 0).alias("of_first_column"),
    )
    total_rows = _count_rows_where(col("of_first_column"))
    profiles = array(*[_profile_column(field, total_rows) for field in fields])
    return value_counts.agg(profiles.alias("profiles")).select(inline("profiles"))


def _profile_column(field: Field, total_rows: Column) -> Column:
    """Build a struct of profile statistics for one column.

    A column is null outside its own grouping set, so its non-null values are exactly its distinct values.
    """
    value = col(field.column)
    is_empty_or_padded = (
        (value == "") | value.startswith(" ") | value.endswith(" ")
        if field.type == TEXT
        else lit(False)
    )
    return struct(
        lit(field.column).alias("column_name"),
        total_rows.alias("total_rows"),
        (total_rows - _count_rows_where(value.isNotNull())).alias("null_rows"),
        count(value).alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        _count_rows_where(is_empty_or_padded).alias("untidy_rows"),
    )


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("rows"))), lit(0))
