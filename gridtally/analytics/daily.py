"""Reports on the daily series. All take ``operators.readings.daily_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    element_at,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from gridtally.functions.fuels import NAMED_FAMILIES, RENEWABLE_FAMILIES, fuel_family
from gridtally.operators.readings import series_window, aggregate_over_days
from gridtally.schemas import SERIES

PIVOT_KEY = ("period", "respondent_code", "timezone", "units")
PROFILE_PERCENTILES = (10, 50, 90)


def pivot_by_fuel_family(readings: DataFrame) -> DataFrame:
    """One row per day, respondent, zone and unit, with a column per fuel family and the ``renewable_share``.

    The share is of the positive readings, so charging storage does not inflate it.
    """
    family, amount = col("family"), col("amount")
    is_named = coalesce(family.isin(*NAMED_FAMILIES), lit(False))
    generated = when(amount > 0, amount.cast("double"))
    renewable = coalesce(
        F.sum(when(family.isin(*RENEWABLE_FAMILIES), generated)), lit(0)
    )
    return (
        readings.withColumn("family", fuel_family())
        .groupBy(*PIVOT_KEY)
        .agg(
            *[
                F.sum(when(family == code, amount)).alias(name)
                for code, name in NAMED_FAMILIES.items()
            ],
            F.sum(when(~is_named, amount)).alias("other_fuels"),
            F.sum(amount).alias("total"),
            (renewable / F.sum(generated)).alias("renewable_share"),
        )
    )


def add_rolling_stats(readings: DataFrame) -> DataFrame:
    """Each reading with the count and mean of its last 7 and 28 calendar days, and the 28-day maximum."""
    # A sliding frame is read anew for every row, and wide decimals are slow to read. So the maximum is taken
    # over 64-bit integers, and separately over the rare amounts that do not fit in one.
    narrow = col("amount").try_cast("bigint")
    forms = {
        "real": col("amount").cast("double"),
        "narrow": narrow,
        "wide": when(narrow.isNull(), col("amount")),
    }
    return readings.withColumns(forms).select(
        *readings.columns,
        aggregate_over_days("count(*)", 6).cast("int").alias("days_7"),
        aggregate_over_days("avg(real)", 6).alias("mean_7"),
        aggregate_over_days("count(*)", 27).cast("int").alias("days_28"),
        aggregate_over_days("avg(real)", 27).alias("mean_28"),
        greatest(
            aggregate_over_days("max(narrow)", 27), aggregate_over_days("max(wide)", 27)
        ).alias("max_28"),
    )


def compute_yearly_profile(readings: DataFrame) -> DataFrame:
    """Each series' year: its peak, exact percentiles of daily output, and the steepest change in one day.

    A percentile is the reading at that share of the year's ``days``, counted upwards without interpolation.
    """
    ramp = when(col("days_apart") == 1, F.abs(col("amount") - col("previous")))
    percentiles = [
        element_at("ascending", ceil(col("days") * percent / 100).cast("int")).alias(
            f"p{percent}"
        )
        for percent in PROFILE_PERCENTILES
    ]
    return (
        _with_previous_reading(readings)
        .groupBy(*SERIES, year("period").alias("year"))
        .agg(
            count("*").cast("int").alias("days"),
            sort_array(collect_list("amount")).alias("ascending"),
            max_by("period", struct("amount", -unix_date("period"))).alias("peak_day"),
            F.max(ramp).alias("max_ramp"),
        )
        .withColumn("peak", element_at("ascending", -1))
        .select(*SERIES, "year", "days", "peak", "peak_day", *percentiles, "max_ramp")
    )


def find_constant_runs(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Runs of consecutive days with one and the same reading: ``zero_output``, or else a ``stuck`` meter."""
    continues = (col("days_apart") == 1) & (col("amount") == col("previous"))
    first_day = F.max(when(col("continues"), None).otherwise(col("period"))).over(
        series_window()
    )
    days = datediff("last_day", "first_day") + 1
    kind = when(col("amount") == 0, "zero_output").otherwise("stuck")
    return (
        _with_previous_reading(readings)
        .withColumn("continues", continues)
        .withColumn("first_day", first_day)
        .filter(datediff("period", "first_day") + 1 >= min_days)
        .groupBy(*SERIES, "first_day", "amount")
        .agg(F.max("period").alias("last_day"))
        .select(
            *SERIES,
            "first_day",
            "last_day",
            days.alias("days"),
            "amount",
            kind.alias("kind"),
        )
    )


def fill_short_gaps(readings: DataFrame, max_days: int = 7) -> DataFrame:
    """An ``estimate`` for each day of each gap of up to ``max_days``, on the line between the readings around it."""
    step = col("step")
    days_apart = col("days_apart")
    # Weighting in exact decimals and dividing once keeps the estimate between its two readings.
    weighted = col("previous") * (days_apart - step) + col("amount") * step
    return (
        _with_previous_reading(readings)
        .filter(days_apart.between(2, max_days + 1))
        .withColumn("step", explode(sequence(lit(1), days_apart - 1)))
        .select(
            *SERIES,
            date_sub("period", days_apart - step).alias("period"),
            (days_apart - 1).alias("gap_days"),
            (weighted.cast("double") / days_apart).alias("estimate"),
        )
    )


def _with_previous_reading(readings: DataFrame) -> DataFrame:
    """Add the series' ``previous`` reading, and how many ``days_apart`` the two are."""
    return readings.withColumns(
        {
            "previous": lag("amount").over(series_window()),
            "days_apart": datediff("period", lag("period").over(series_window())),
        }
    )
