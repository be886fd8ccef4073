"""Pairwise correlations between fuel families within each respondent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
)

from gridtally.functions.arrays import to_shifted_doubles
from gridtally.functions.dates import month_start
from gridtally.functions.fuels import fuel_family
from gridtally.schemas import text_schema

FAMILY_GROUP_KEYS = ["respondent_code", "timezone", "units"]


def compute_family_correlations(
    readings: DataFrame, min_days: int = 30, families_per_tile: int = 32
) -> DataFrame:
    """Compute the Pearson correlation of daily totals for each pair of fuel families.

    Only days present in both families are used. The correlation is null if either is constant on those days.

    To avoid a self-join on day, each family's history is collected into one row, and the correlation matrix
    for each respondent, time zone and unit is computed in square tiles. One tile usually covers the whole
    matrix, and no task holds more than ``2 * families_per_tile`` families at a time.
    """
    # Grouping by month does not change the groups, but avoids a shuffle when readings are partitioned by month.
    histories = (
        readings.filter(col("fuel_type_code").isNotNull())
        .groupBy(
            *FAMILY_GROUP_KEYS,
            month_start("period"),
            fuel_family().alias("family"),
            unix_date("period").alias("day"),
        )
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*FAMILY_GROUP_KEYS, "family")
        .agg(collect_list(struct("day", "amount")).alias("history"))
        .filter(size("history") >= min_days)
        .select(
            *FAMILY_GROUP_KEYS,
            "family",
            col("history.day").alias("days"),
            col("history.amount").alias("amounts"),
        )
        .withColumn("amounts", to_shifted_doubles(col("amounts")))
    )
    group_window = Window.partitionBy(*FAMILY_GROUP_KEYS)
    tiled = (
        histories.withColumn(
            "band",
            ceil(row_number().over(group_window.orderBy("family")) / families_per_tile),
        )
        .withColumn("bands", F.max("band").over(group_window))
        .withColumn("other_band", explode(sequence(lit(1), "bands")))
        .withColumns(
            {
                "row_band": least("band", "other_band"),
                "column_band": greatest("band", "other_band"),
            }
        )
    )

    def correlate(families: pa.Table) -> pa.Table:
        return _correlate_tile(families.sort_by("family"), min_days)

    tile_keys = [*FAMILY_GROUP_KEYS, "row_band", "column_band"]
    schema = f"{text_schema([*FAMILY_GROUP_KEYS, 'family_a', 'family_b'])}, days int, correlation double"
    return (
        tiled.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(correlate, schema)
    )


def _correlate_tile(families: pa.Table, min_days: int) -> pa.Table:
    amounts = _build_daily_matrix(families)
    band = families["band"].to_numpy()
    row_mask = band == families["row_band"].to_numpy()
    column_mask = band == families["column_band"].to_numpy()

    has_value = ~np.isnan(amounts)
    common_days = has_value.astype(np.float64) @ has_value.T
    left_idx, right_idx = np.nonzero(
        np.triu(np.outer(row_mask, column_mask), 1) & (common_days >= min_days)
    )
    correlations = _compute_pearson(
        amounts[left_idx],
        amounts[right_idx],
        has_value[left_idx] & has_value[right_idx],
    )
    return (
        families.select(FAMILY_GROUP_KEYS)
        .take(left_idx)
        .append_column("family_a", families["family"].take(left_idx))
        .append_column("family_b", families["family"].take(right_idx))
        .append_column(
            "days", pa.array(common_days[left_idx, right_idx].astype(np.int32))
        )
        .append_column(
            "correlation", pa.array(correlations, mask=np.isnan(correlations))
        )
    )


def _build_daily_matrix(families: pa.Table) -> np.ndarray:
    """Build a family-by-day matrix of totals, with NaN for missing values."""
    days = families["days"].combine_chunks()
    amounts = families["amounts"].combine_chunks()
    unique_days, day_index = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((families.num_rows, len(unique_days)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), day_index] = (
        amounts.flatten().to_numpy()
    )
    return matrix


def _compute_pearson(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute row-wise Pearson correlations over the days selected by ``mask``; NaN if either row is constant."""

    def center_rows(rows: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so a constant row becomes exactly zero.
        shifted = rows - rows.min(axis=1, where=mask, initial=np.inf, keepdims=True)
        return np.where(
            mask, shifted - shifted.mean(axis=1, where=mask, keepdims=True), 0.0
        )

    left = center_rows(left)
    right = center_rows(right)
    with np.errstate(invalid="ignore"):
        correlations = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
    return correlations.clip(-1, 1)
