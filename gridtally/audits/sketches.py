"""Approximate statistics over the full fact table, using fixed-size sketches to avoid shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from gridtally.functions.dates import month_start
from gridtally.functions.fuels import fuel_family
from gridtally.operators.relational import null_safe_join
from gridtally.schemas import AMOUNT, RECORD_KEY, SERIES
from gridtally.session import checkpoint

KEY_SUMMARY_SCHEMA = (
    "month date, fact_rows bigint, series_sketch binary, key_sketch binary"
)
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**15 HyperLogLog registers give a standard error of 0.6 percent in at most 32 KB.
_HLL_LG_CONFIG_K = 15
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SKETCH_TASKS = 10_000


def build_key_summaries(facts: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of the series and record keys, in ``KEY_SUMMARY_SCHEMA``.

    Summaries from different batches can be stored together; ``distinct_keys`` merges them.
    """
    return (
        _prepare_sketch_input(facts, "period")
        .withColumns(
            {
                "month": month_start("period"),
                "series": _key_hash(SERIES),
                "key": _key_hash(RECORD_KEY),
            }
        )
        .groupBy("month")
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg("series", _HLL_LG_CONFIG_K).alias("series_sketch"),
            hll_sketch_agg("key", _HLL_LG_CONFIG_K).alias("key_sketch"),
        )
    )


def distinct_keys(summaries: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct series and key counts per month.

    An additional row with a null month holds the grand total.
    """
    agg_exprs = [
        coalesce(F.sum("fact_rows"), lit(0)).alias("fact_rows"),
        hll_sketch_estimate(hll_union_agg("series_sketch")).alias("distinct_series"),
        hll_sketch_estimate(hll_union_agg("key_sketch")).alias("distinct_keys"),
    ]
    return (
        summaries.groupBy("month")
        .agg(*agg_exprs)
        .unionByName(summaries.agg(*agg_exprs), allowMissingColumns=True)
    )


def estimate_amount_quantiles(
    facts: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the count and approximate quantiles of amounts per fuel family and unit.

    Each quantile is an observed amount whose rank is off by at most ``rank_error`` times the group size.
    """
    group_keys = ["fuel_family", "units"]
    amounts = _prepare_sketch_input(facts, "amount_generated").select(
        fuel_family().alias("fuel_family"), "units", "amount_generated"
    )
    double_amount = col("amount_generated").cast("double")
    approx_quantiles = percentile_approx(
        double_amount, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    estimates = checkpoint(
        amounts.groupBy(*group_keys).agg(
            count("*").alias("amounts"), approx_quantiles.alias("estimates")
        )
    )

    # The sketch stores doubles, which can lose precision at 16 or more digits, so look up the exact values of
    # those amounts. The filter lets the scan skip row groups that contain none.
    large_amounts = amounts.filter(
        ~col("amount_generated").between(
            -_MAX_EXACT_DOUBLE_INT + 1, _MAX_EXACT_DOUBLE_INT - 1
        )
    )
    quantile_exprs = []
    for index, name in enumerate(quantiles):
        estimate = col("estimates")[index]
        exact_amount = F.min(when(double_amount == estimate, col("amount_generated")))
        quantile_exprs.append(
            coalesce(exact_amount, F.min(estimate).try_cast(AMOUNT)).alias(name)
        )
    return (
        null_safe_join(estimates, large_amounts, group_keys, "left")
        .groupBy(*group_keys, "amounts")
        .agg(*quantile_exprs)
    )


def find_frequent_respondents(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find respondents that account for at least ``min_share`` of the rows.

    The result may include false positives with a share above ``0.75 * min_share``. A frequent-items sketch
    tracking k items has a count error of at most ``3.5 * total_rows / k``, and k is chosen to keep the error
    below a tenth of ``min_share``.
    """
    share_threshold = 0.85 * min_share
    top_k = call_function(
        "approx_top_k",
        col("respondent_code"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(35 / min_share)),
    )
    return (
        _prepare_sketch_input(facts, "respondent_code")
        .agg(top_k.alias("heaviest"), count("*").alias("total_rows"))
        .select(
            inline("heaviest").alias("respondent_code", "estimated_rows"), "total_rows"
        )
        .filter(col("estimated_rows") >= share_threshold * col("total_rows"))
    )


def _prepare_sketch_input(facts: DataFrame, required_col: str) -> DataFrame:
    """Drop rows where ``required_col`` is null, and cap the partition count so one task can merge all sketches."""
    return facts.filter(col(required_col).isNotNull()).coalesce(_MAX_SKETCH_TASKS)


def _key_hash(columns: Sequence[str]) -> Column:
    """Hash the columns along with a null indicator for each, because Spark's hash functions skip nulls."""
    return xxhash64(*columns, *[isnull(name) for name in columns])
