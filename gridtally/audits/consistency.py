"""Time zone and unit consistency checks per respondent and fuel. Both checks take daily readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct

from gridtally.functions.dates import month_start
from gridtally.operators.readings import ALL_ZONES, PLANT


def zone_disagreements(readings: DataFrame, tolerance_percent: int = 25) -> DataFrame:
    """Find days where readings in two time zones differ by more than ``tolerance_percent`` of the larger magnitude.

    Day boundaries are only a few hours apart, so a large difference suggests a bad value in one time zone.
    Unlike outlier detection, this check needs no history and does not flag real changes in output.
    """
    reading = struct("amount", "timezone")
    low = col("low.amount")
    high = col("high.amount")
    return (
        readings.groupBy(*ALL_ZONES, "period")
        .agg(F.min(reading).alias("low"), F.max(reading).alias("high"))
        .filter(
            (high - low) * 100 > greatest(F.abs(low), F.abs(high)) * tolerance_percent
        )
        .select(
            "period",
            *PLANT,
            "units",
            col("low.timezone").alias("low_zone"),
            low.alias("low_amount"),
            col("high.timezone").alias("high_zone"),
            high.alias("high_amount"),
        )
    )


def mixed_units(readings: DataFrame) -> DataFrame:
    """Find months where a respondent reported a fuel in multiple units, which splits its total in the rollup.

    Returns the number of distinct units (including null), the most frequent unit (``main_units``) and the
    number of readings in other units.
    """
    unit_counts = readings.groupBy(
        month_start("period").alias("month"), *PLANT, "units"
    ).agg(count("*").alias("uses"))
    return (
        unit_counts.groupBy("month", *PLANT)
        .agg(
            count("*").alias("distinct_units"),
            F.max(struct("uses", "units"))["units"].alias("main_units"),
            (F.sum("uses") - F.max("uses")).alias("other_readings"),
        )
        .filter(col("distinct_units") > 1)
    )
