"""Monthly reports. All except ``calendar_subtotals`` take the output of ``operators.readings.daily_readings``."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    grouping,
    lit,
    month,
    rank,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from gridtally.functions.dates import month_start
from gridtally.functions.fuels import fuel_family
from gridtally.operators.readings import daily_megawatthours
from gridtally.operators.relational import (
    fits_single_task,
    top_n_per_key,
    null_safe_join,
    with_global_row_number,
    with_group_totals,
)
from gridtally.schemas import SERIES
from gridtally.session import checkpoint

CORRECTED_SCHEMA = "month date, respondent_code string, fuel_type_code string, days int, megawatthours decimal(38,3)"

# Block size for distributing the fuel codes of one respondent and month across tasks.
RANK_BLOCK_ROWS = 2**16

_PEERS = ("month", "respondent_code", "timezone", "units")
_TIME_LEVELS = ("month", "quarter", "year")


def monthly_series(readings: DataFrame) -> DataFrame:
    """Aggregate each series by month into the number of ``days`` with a reading and the total ``amount``."""
    return readings.groupBy(month_start("period").alias("month"), *SERIES).agg(
        F.count("*").cast("int").alias("days"), F.sum("amount").alias("amount")
    )


def corrected_rollup(readings: DataFrame) -> DataFrame:
    """Compute deduplicated monthly totals, using one time zone and unit per day and not grouping by label."""
    return (
        daily_megawatthours(readings)
        .groupBy(
            month_start("period").alias("month"), "respondent_code", "fuel_type_code"
        )
        .agg(
            F.count("*").cast("int").alias("days"),
            F.sum("megawatthours").alias("megawatthours"),
        )
    )


def fuel_mix_share(readings: DataFrame) -> DataFrame:
    """Compute each fuel's ``share`` and ``fuel_rank`` per month, respondent, time zone and unit.

    The denominator is the sum of positive amounts, so storage with net consumption has a negative share.
    Ties get the same rank.
    """
    months = monthly_series(readings).drop("days")
    ranked = (
        _rank_with_windows(months)
        if fits_single_task(months)
        else _rank_with_global_sort(months)
    )
    share = col("amount").cast("double") / col("generated")
    return ranked.select(
        "month", *SERIES, "amount", share.alias("share"), col("fuel_rank").cast("int")
    )


def _rank_with_windows(months: DataFrame) -> DataFrame:
    group_window = Window.partitionBy(*_PEERS)
    fuel_rank = rank().over(group_window.orderBy(desc("amount")))
    return months.withColumns(
        {
            "fuel_rank": fuel_rank,
            "generated": F.sum(_positive_amount()).over(group_window),
        }
    )


def _rank_with_global_sort(months: DataFrame) -> DataFrame:
    """Rank fuels with a global sort, for when a respondent has too many fuel codes for one task.

    Equivalent to ``_rank_with_windows``. An untied row's rank follows from its position, so only ties need a lookup.
    """

    def get_block_id(position_col: str) -> Column:
        return expr(f"{position_col} div {RANK_BLOCK_ROWS}")

    # A sort reads its input twice, first to sample range boundaries. Checkpointing is cheaper than re-aggregating.
    ordered = with_global_row_number(
        checkpoint(months), [*_PEERS, desc("amount"), "fuel_type_code"]
    )
    ties = (
        ordered.groupBy(*_PEERS, "amount")
        .agg(
            F.min("position").alias("first_tied"), F.max("position").alias("last_tied")
        )
        .filter(col("first_tied") < col("last_tied"))
        .withColumn(
            "block",
            explode(sequence(get_block_id("first_tied"), get_block_id("last_tied"))),
        )
    )
    block_id = get_block_id("position")
    group_aggs = {
        "first_peer": (F.min, col("position")),
        "generated": (F.sum, _positive_amount()),
    }
    with_totals = with_group_totals(ordered, _PEERS, block_id, group_aggs).withColumn(
        "block", block_id
    )
    with_ties = null_safe_join(with_totals, ties, [*_PEERS, "amount", "block"], "left")
    return with_ties.withColumn(
        "fuel_rank", coalesce("first_tied", "position") - col("first_peer") + 1
    )


def _positive_amount() -> Column:
    return when(col("amount") > 0, col("amount"))


def get_top_respondents(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` producers per month, fuel family, time zone and unit.

    Ties are broken by ascending respondent code.
    """
    group_keys = ["month", "fuel_family", "timezone", "units"]
    totals = (
        readings.filter(
            col("respondent_code").isNotNull() & col("fuel_type_code").isNotNull()
        )
        .withColumns({"month": month_start("period"), "fuel_family": fuel_family()})
        .groupBy(*group_keys, "respondent_code")
        .agg(F.sum("amount").alias("amount"))
    )
    top_respondents = top_n_per_key(
        totals, group_keys, [desc("amount"), "respondent_code"], count
    )
    return top_respondents.select(*group_keys, "place", "respondent_code", "amount")


def monthly_change(readings: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes and the year-to-date total for each series.

    A change is null if the comparison month has no readings. Partial months are not scaled; see ``days``.
    """
    month_window = Window.partitionBy(*SERIES).orderBy(
        year("month") * 12 + month("month")
    )
    prev_month_amount = F.max("amount").over(month_window.rangeBetween(-1, -1))
    prev_year_amount = F.max("amount").over(month_window.rangeBetween(-12, -12))
    year_change = col("amount") - prev_year_amount
    return monthly_series(readings).withColumns(
        {
            "month_change": col("amount") - prev_month_amount,
            "year_change": year_change,
            "year_growth": try_divide(
                year_change.cast("double"), F.abs(prev_year_amount)
            ),
            "year_to_date": F.sum("amount").over(
                Window.partitionBy(*SERIES, year("month")).orderBy("month")
            ),
        }
    )


def calendar_subtotals(facts: DataFrame) -> DataFrame:
    """Roll up facts by month, quarter, year and all time, with subtotals across respondents and fuels.

    ``all_respondents`` and ``all_fuels`` distinguish subtotals from groups with a null code. Units are never
    mixed. Facts are pre-aggregated by month, so only the monthly totals are expanded into the 16 grouping sets.
    """
    code_cols = ["respondent_code", "fuel_type_code"]
    months = (
        facts.filter(col("period").isNotNull())
        .groupBy("units", month_start("period").alias("month"), *code_cols)
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("amount_generated").alias("amount_generated"),
        )
        .withColumns({level: trunc("month", level) for level in _TIME_LEVELS[1:]})
    )
    combinations = product(
        [*_TIME_LEVELS, None], *[[code_col, None] for code_col in code_cols]
    )
    grouping_sets = [
        ["units", *filter(None, combination)] for combination in combinations
    ]
    time_level = coalesce(
        *[when(col(level).isNotNull(), level) for level in _TIME_LEVELS], lit("all")
    )
    return (
        months.groupingSets(grouping_sets, "units", *_TIME_LEVELS, *code_cols)
        .agg(
            (grouping("respondent_code") == 1).alias("all_respondents"),
            (grouping("fuel_type_code") == 1).alias("all_fuels"),
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("amount_generated").alias("amount_generated"),
        )
        .select(
            "units",
            time_level.alias("time_level"),
            coalesce(*_TIME_LEVELS).alias("time_start"),
            "all_respondents",
            "respondent_code",
            "all_fuels",
            "fuel_type_code",
            "fact_rows",
            "amount_generated",
        )
    )
