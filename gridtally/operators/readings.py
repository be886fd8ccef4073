"""Deduplicate the append-only facts into one reading per series and day.

A series is identified by respondent, fuel code, time zone and unit. It has at most one reading per calendar
day regardless of its fact count, so windows and arrays over a single series stay small at any table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    max_by,
    sort_array,
    struct,
    when,
)

from gridtally.functions.dates import month_start
from gridtally.functions.fuels import KILOWATTHOURS, MEGAWATTHOURS
from gridtally.operators.relational import fits_single_task, greatest_per_key
from gridtally.schemas import AMOUNT, RECORD_KEY, SERIES

PREFERRED_ZONE = "Eastern"
PLANT = ("respondent_code", "fuel_type_code")
# Grouping key for series that report the same output and differ only in time zone.
ALL_ZONES = (*PLANT, "units")


def daily_readings(facts: DataFrame, together: Sequence[str] = SERIES) -> DataFrame:
    """Return the most recently loaded ``amount`` for each series and ``period``.

    Ties within a load go to the largest amount, with nulls ranked lowest. Null periods are dropped, as are days
    whose selected amount is null. ``together`` lists the downstream grouping columns, which can save a shuffle
    and never affects the result.
    """
    dated_facts = facts.filter(col("period").isNotNull())
    if fits_single_task(dated_facts):
        latest = greatest_per_key(
            dated_facts, RECORD_KEY, ["loaded_at", "amount_generated"], together
        )
    else:
        latest = _latest_of_many(dated_facts, together or RECORD_KEY)
    readings = latest.select(*SERIES, "period", col("amount_generated").alias("amount"))
    return readings.filter(col("amount").isNotNull())


def _latest_of_many(facts: DataFrame, together: Sequence[str]) -> DataFrame:
    """Return the latest amount per key using two shuffles and no sort, partitioned to avoid a third downstream.

    The first shuffle yields one row per key and load, with hot keys reduced by map-side aggregation. The second
    partitions by ``together``, plus month if a group would otherwise hold a respondent's full history for all fuels.
    """
    by_month = (
        []
        if "period" in together or set(PLANT) <= set(together)
        else [month_start("period")]
    )
    amount = col("amount_generated")
    latest = when(count("loaded_at") > 0, max_by(amount, "loaded_at")).otherwise(
        F.max(amount)
    )
    # A high-precision decimal takes 24 bytes per shuffled row and compresses poorly, so encode amounts as
    # 64-bit integers for the second shuffle, falling back to strings for the rare values that overflow.
    long_amount = amount.try_cast("bigint")
    overflow_amount = when(long_amount.isNull(), amount.cast("string"))
    return (
        facts.groupBy(*RECORD_KEY, "loaded_at")
        .agg(F.max(amount).alias("amount_generated"))
        .select(
            "period",
            "loaded_at",
            *SERIES,
            long_amount.alias("narrow"),
            overflow_amount.alias("wide"),
        )
        .repartition(*together, *by_month)
        .withColumn(
            "amount_generated",
            coalesce(col("narrow").cast(AMOUNT), col("wide").cast(AMOUNT)),
        )
        .groupBy(*RECORD_KEY, *by_month)
        .agg(latest.alias("amount_generated"))
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by period."""
    return Window.partitionBy(*SERIES).orderBy("period")


def aggregate_over_days(
    agg_sql: str, start_days_ago: int, end_days_ago: int = 0
) -> Column:
    """Apply ``agg_sql`` per series over a rolling window from ``start_days_ago`` to ``end_days_ago``, inclusive.

    Only SQL supports a range frame over dates. Ordering by day number instead would require another sort.
    """
    frame = f"RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING"
    return expr(
        f"{agg_sql} OVER (PARTITION BY {', '.join(SERIES)} ORDER BY period {frame})"
    )


def series_histories(readings: DataFrame, min_days: int = 1) -> DataFrame:
    """Collect time-ordered ``periods`` and ``amounts`` arrays for each series with at least ``min_days`` readings."""
    history = sort_array(collect_list(struct("period", "amount")))
    return (
        readings.groupBy(*SERIES)
        .agg(history.alias("history"), count("*").alias("days"))
        .filter(col("days") >= min_days)
        .select(
            *SERIES,
            col("history.period").alias("periods"),
            col("history.amount").alias("amounts"),
        )
    )


def preferred_timezone_amount(amount: Column) -> Column:
    """Return an aggregate that picks one non-null amount for a day reported in multiple time zones.

    The preferred zone ranks first, then the others in ascending order, nulls last. Ties go to the largest amount.
    """
    zone = col("timezone")
    zone_priority = (
        when(zone == PREFERRED_ZONE, 0).when(zone.isNotNull(), 1).otherwise(2)
    )
    sort_key = struct(zone_priority, zone, (-amount).alias("negated"))
    return -F.min(when(amount.isNotNull(), sort_key))["negated"]


def daily_megawatthours(readings: DataFrame) -> DataFrame:
    """Return one ``megawatthours`` value per respondent, fuel code and day. Readings in unknown units are ignored."""
    units = col("units")
    factor = when(units.rlike(rf"(?i)\A{MEGAWATTHOURS}\z"), Decimal(1)).when(
        units.rlike(rf"(?i)\A{KILOWATTHOURS}\z"), Decimal("0.001")
    )
    return (
        readings.withColumn("megawatthours", col("amount") * factor)
        .groupBy(*PLANT, "period")
        .agg(preferred_timezone_amount(col("megawatthours")).alias("megawatthours"))
        .filter(col("megawatthours").isNotNull())
    )
