"""The monthly rollup and its published sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_first

from gridtally.functions.dates import month_start
from gridtally.operators.relational import with_global_row_number
from gridtally.schemas import ROLLUP_LABELS


def with_month(rows: DataFrame, date_col: str = "period") -> DataFrame:
    """Add a ``month`` column with ``date_col`` truncated to the first day of the month."""
    return rows.withColumn("month", month_start(date_col))


def rollup_with_counts(facts: DataFrame) -> DataFrame:
    """Compute ``monthly_rollup`` with an extra ``fact_rows`` column counting the facts in each group."""
    return (
        with_month(facts)
        .groupBy("month", *ROLLUP_LABELS)
        .agg(
            F.sum("amount_generated").alias("amount_generated"),
            count("*").alias("fact_rows"),
        )
    )


def monthly_rollup(facts: DataFrame) -> DataFrame:
    """Sum the facts by month, fuel, respondent and units.

    Facts are not deduplicated, so a day reported in several time zones or loaded twice is counted each time. A
    changed label starts a new group. ``analytics.monthly.corrected_rollup`` counts each day once.
    """
    return rollup_with_counts(facts).drop("fact_rows")


def rollup_to_facts(rollup: DataFrame) -> DataFrame:
    """Convert each rollup row to a fact dated the first of its month. Re-aggregating these reproduces the rollup."""
    return rollup.withColumnRenamed("month", "period")


def published_order() -> list[Column]:
    """Return the sort order: month ascending, amount descending, then labels as tiebreakers. Nulls rank highest."""
    return [
        asc_nulls_last("month"),
        desc_nulls_first("amount_generated"),
        *[asc_nulls_last(label) for label in ROLLUP_LABELS],
    ]


def numbered_rollup(rollup: DataFrame) -> DataFrame:
    """Sort the rollup in published order and add a 1-based ``position`` column."""
    return with_global_row_number(rollup, published_order()).orderBy("position")
