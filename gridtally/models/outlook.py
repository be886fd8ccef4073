"""A bottom-up monthly forecast that is coherent across the fuel, respondent and overall levels.

Each respondent's fuel code is forecast as its recent level times its family's seasonal index. Aggregates are
sums of those forecasts, so all levels agree by construction. Prediction intervals come from backtesting the
method on the history: the errors give a spread for each family and horizon, and a cross-series correlation
that determines how much they cancel out when aggregated.
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    dayofmonth,
    explode,
    get,
    greatest,
    grouping,
    lead,
    least,
    lit,
    month,
    posexplode,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    year,
)

from gridtally.functions.arrays import total
from gridtally.functions.dates import month_start
from gridtally.functions.fuels import FAMILIES, OTHER_FAMILY, fuel_family
from gridtally.operators.readings import PLANT, daily_megawatthours
from gridtally.session import checkpoint

# Months with fewer readings than this are down-weighted proportionally.
_FULL_WEIGHT_DAYS = 7
# Minimum number of readings needed to detect a spike from a single month's data.
_MIN_SPIKE_CHECK_DAYS = 3
_LEVEL_MONTHS = 6
_REPORTING_WINDOW_MONTHS = 12
# Seasonal indexes shrink towards 1 and spreads towards this prior, each weighted as _PRIOR_WEIGHT observations.
_PRIOR_SPREAD = 0.25
_PRIOR_WEIGHT = 2


def monthly_outlook(
    readings: DataFrame,
    months: int = 12,
    coverage: float = 0.9,
    spike_factor: float | None = 10.0,
    closed_after_days: int = 60,
) -> DataFrame:
    """Forecast MWh for ``months`` months after the last reading's month, with ``coverage`` prediction intervals.

    Returns a row per respondent and fuel family, subtotals for each dimension and a grand total, flagged by
    ``all_respondents`` and ``all_fuels``. A null respondent forms its own group, and null or unrecognized fuel
    codes map to ``OTHER_FAMILY``. The forecast is of reported generation, so a fuel code that reports every
    seventh day contributes only those days.

    A daily value above ``spike_factor`` times its monthly median is treated as bad data and replaced by that
    median; None disables this. Fuel codes with no reading in the last ``closed_after_days`` are excluded as closed.
    """
    rates = checkpoint(_daily_rates(readings, spike_factor))
    seasonality = checkpoint(_seasonal_indexes(rates))
    history = checkpoint(_with_levels(_with_seasonal_index(rates, seasonality)))
    errors = _backtest_errors(history, months)
    spreads = _error_spreads(errors)
    correlation = _error_correlation(errors)

    (last_day,) = history.agg(F.max("last_day")).first()
    horizons = _with_seasonal_index(
        _build_forecast_horizons(history, last_day, months, closed_after_days),
        seasonality,
    )
    # Safe to broadcast: at most ten families times the number of horizons, regardless of input size.
    horizons = horizons.join(broadcast(spreads), ["fuel_family", "horizon"], "left")
    monthly_factor = (
        col("season") * col("reported_share") * dayofmonth(F.last_day("month"))
    )
    plant_forecasts = horizons.withColumns(
        {
            "forecast": col("level") * monthly_factor,
            "sigma": col("scale")
            * coalesce("spread", lit(_PRIOR_SPREAD))
            * monthly_factor,
        }
    )

    variance = (1 - correlation) * F.sum(F.pow("sigma", 2)) + correlation * F.pow(
        F.sum("sigma"), 2
    )
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * sqrt(variance)
    floor = when(F.min("lowest") >= 0, 0.0)
    grouping_sets = [
        ["respondent_code", "fuel_family"],
        ["respondent_code"],
        ["fuel_family"],
        [],
    ]
    return (
        plant_forecasts.groupingSets(
            [["month", *keys] for keys in grouping_sets], "month", *grouping_sets[0]
        )
        .agg(
            (grouping("respondent_code") == 1).alias("all_respondents"),
            (grouping("fuel_family") == 1).alias("all_fuels"),
            F.sum("forecast").alias("forecast"),
            greatest(F.sum("forecast") - margin, floor).alias("low"),
            (F.sum("forecast") + margin).alias("high"),
        )
        .select(
            "month",
            "all_respondents",
            "respondent_code",
            "all_fuels",
            "fuel_family",
            "forecast",
            "low",
            "high",
        )
    )


def _daily_rates(readings: DataFrame, spike_factor: float | None) -> DataFrame:
    """Compute the mean MWh per reported day, the day count and the resulting ``weight`` by plant and month."""
    family = when(fuel_family().isin(*FAMILIES), fuel_family()).otherwise(OTHER_FAMILY)
    monthly_df = (
        daily_megawatthours(readings)
        .groupBy(*PLANT, month_start("period").alias("month"))
        .agg(
            collect_list(col("megawatthours").cast("double")).alias("amounts"),
            count("*").alias("days"),
            F.min("period").alias("first_day"),
            F.max("period").alias("last_day"),
        )
    )
    derived_columns = {
        "fuel_family": family,
        "rate": total(col("amounts")) / col("days"),
        "weight": least(col("days") / _FULL_WEIGHT_DAYS, lit(1.0)),
    }
    cleaned_df = (
        monthly_df if spike_factor is None else _remove_spikes(monthly_df, spike_factor)
    )
    return cleaned_df.withColumns(derived_columns).drop("amounts")


def _remove_spikes(monthly_df: DataFrame, factor: float) -> DataFrame:
    """Replace spikes with the median. Sparse months are also checked against the plant's median across months."""
    median = get("magnitudes", shiftright(size("magnitudes"), 1))
    plant_median = when(
        size("magnitudes") < _MIN_SPIKE_CHECK_DAYS,
        F.median(median).over(Window.partitionBy(*PLANT)),
    )

    def replace_spike(amount: Column) -> Column:
        return when(
            F.abs(amount) > factor * col("typical"), signum(amount) * col("typical")
        ).otherwise(amount)

    return (
        monthly_df.withColumn(
            "magnitudes", sort_array(array_remove(transform("amounts", F.abs), 0.0))
        )
        .withColumn("typical", least(median, plant_median))
        .withColumn("amounts", transform("amounts", replace_spike))
        .drop("magnitudes", "typical")
    )


def _seasonal_indexes(rates: DataFrame) -> DataFrame:
    """Estimate each calendar month's ratio to the plant mean by family, using plants with 12 or more months of data."""
    plant_window = Window.partitionBy(*PLANT)
    is_eligible = (count("*").over(plant_window) >= 12) & (
        F.min("rate").over(plant_window) >= 0
    )
    return (
        rates.withColumn(
            "ratio",
            when(is_eligible, try_divide("rate", avg("rate").over(plant_window))),
        )
        .groupBy("fuel_family", month("month").alias("month_of_year"))
        .agg(_shrink_to_prior(col("ratio"), 1.0).alias("season"))
    )


def _with_seasonal_index(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    # The indexes are safe to broadcast: at most ten families times twelve months, regardless of input size.
    keyed = df.withColumn("month_of_year", month("month"))
    return keyed.join(
        broadcast(seasonality), ["fuel_family", "month_of_year"], "left"
    ).fillna(1.0, ["season"])


def _with_levels(rates: DataFrame) -> DataFrame:
    """Add the seasonally ``adjusted`` rate, and its ``level``, ``scale`` and ``lowest`` value as of each month.

    ``habit_days`` is the number of days the plant reported in the trailing window starting at ``habit_since``.
    """
    expanding_window = _plant_month_window()
    reporting_window = expanding_window.rowsBetween(1 - _REPORTING_WINDOW_MONTHS, 0)

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return F.sum(value * col("weight")).over(window) / F.sum("weight").over(window)

    return rates.withColumn("adjusted", col("rate") / col("season")).withColumns(
        {
            "level": weighted_mean(
                col("adjusted"), expanding_window.rowsBetween(1 - _LEVEL_MONTHS, 0)
            ),
            "scale": weighted_mean(F.abs("adjusted"), expanding_window),
            "habit_days": F.sum("days").over(reporting_window),
            "habit_since": F.min("first_day").over(reporting_window),
            "lowest": F.min("adjusted").over(expanding_window),
            "is_latest": lead("month").over(expanding_window).isNull(),
        }
    )


def _backtest_errors(history: DataFrame, months: int) -> DataFrame:
    """Compute the count, sum and sum of squares of the relative errors by family, origin month and horizon."""
    actuals = [
        F.max("adjusted").over(_plant_month_window().rangeBetween(step, step))
        for step in range(1, months + 1)
    ]
    error = try_divide(
        col("outcome") - col("level"), greatest("scale", F.abs("outcome"))
    )
    return checkpoint(
        history.withColumn("later", array(*actuals))
        .select(
            "fuel_family",
            "month",
            "level",
            "scale",
            posexplode("later").alias("step", "outcome"),
        )
        .groupBy("fuel_family", "month", (col("step") + 1).alias("horizon"))
        .agg(
            count(error).alias("errors"),
            F.sum(error).alias("summed"),
            F.sum(error * error).alias("squared"),
        )
        .filter(col("errors") > 0)
    )


def _error_spreads(errors: DataFrame) -> DataFrame:
    mse = (F.sum("squared") + _PRIOR_WEIGHT * _PRIOR_SPREAD**2) / (
        F.sum("errors") + _PRIOR_WEIGHT
    )
    return errors.groupBy("fuel_family", "horizon").agg(sqrt(mse).alias("spread"))


def _error_correlation(errors: DataFrame) -> float:
    """Estimate cross-series correlation: the mean pairwise error product (same origin and horizon) divided by MSE."""
    error_totals = errors.groupBy("month", "horizon").agg(
        *[
            F.sum(name).cast("double").alias(name)
            for name in ("errors", "summed", "squared")
        ]
    )
    pair_count = F.sum(col("errors") * (col("errors") - 1))
    mean_product = try_divide(F.sum(F.pow("summed", 2) - col("squared")), pair_count)
    (correlation,) = error_totals.agg(
        try_divide(mean_product * F.sum("errors"), F.sum("squared"))
    ).first()
    return min(max(correlation or 0.0, 0.0), 1.0)


def _build_forecast_horizons(
    history: DataFrame, last_day: date | None, months: int, closed_after_days: int
) -> DataFrame:
    """Return one row per active plant and future ``month``, with its 1-based ``horizon`` and share of days reported."""
    as_of_date = lit(last_day).cast("date")
    reported_share = col("habit_days") / (datediff(as_of_date, "habit_since") + 1)
    return (
        history.filter(
            col("is_latest") & (datediff(as_of_date, "last_day") < closed_after_days)
        )
        .select(
            "respondent_code",
            "fuel_family",
            "level",
            "scale",
            "lowest",
            reported_share.alias("reported_share"),
        )
        .withColumn("horizon", explode(sequence(lit(1), lit(months))))
        .withColumn("month", add_months(month_start(as_of_date), col("horizon")))
    )


def _plant_month_window() -> WindowSpec:
    return Window.partitionBy(*PLANT).orderBy(year("month") * 12 + month("month"))


def _shrink_to_prior(value: Column, prior: float) -> Column:
    weight = when(value.isNotNull(), col("weight"))
    total_weight, weighted_sum = (
        coalesce(F.sum(term), lit(0.0)) for term in (weight, value * weight)
    )
    return (weighted_sum + _PRIOR_WEIGHT * prior) / (total_weight + _PRIOR_WEIGHT)
