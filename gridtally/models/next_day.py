"""A one-day-ahead forecast for every series.

The forecast multiplies the previous day's reading by a factor that is log-linear in that reading's deviation
from the recent level and in weekend indicators for both days. Modelling ratios lets all series in a fuel
family share one model regardless of scale, so a new series gets a good forecast from its second day.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    create_map,
    date_sub,
    exp,
    lag,
    least,
    lit,
    try_divide,
    try_element_at,
    when,
)

from gridtally.functions.dates import is_weekend
from gridtally.functions.fuels import FAMILIES, fuel_family
from gridtally.models.least_squares import fit_least_squares
from gridtally.operators.readings import series_window, aggregate_over_days
from gridtally.schemas import SERIES
from gridtally.session import checkpoint

log = logging.getLogger(__name__)

# Maximum history needed to compute a forecast.
LOOKBACK = timedelta(days=28)

# A reading is treated as a spike if its log magnitude exceeds the recent level by this much (about 7x).
_SPIKE_THRESHOLD = 2.0
_UNKNOWN_FAMILY = "unknown"


class Model(NamedTuple):
    """Coefficients per fuel family (at most eleven), and the first day after the training period."""

    coefficients: dict[str, list[float]]
    first_day: date


class Backtest(NamedTuple):
    """Forecasts and actuals, with the mean symmetric errors of the model and the previous-day baseline."""

    forecasts: DataFrame
    model_error: float | None
    baseline_error: float | None


def train(readings: DataFrame, cutoff_date: date) -> Model:
    """Fit the model on all readings before ``cutoff_date``."""
    features_df = _with_lag_features(readings.filter(col("period") < cutoff_date))
    is_not_spike = _log_magnitude("actual") - col("level") < _SPIKE_THRESHOLD
    train_df = features_df.filter(_is_active_series() & is_not_spike).withColumn(
        "model", _model_name()
    )
    log_ratio = _log_magnitude("actual") - _log_magnitude("previous")
    fits = fit_least_squares(train_df, ["model"], _features(), log_ratio, ridge=1.0)
    return Model(dict(fits.select("model", "coefficients").collect()), cutoff_date)


def backtest(model: Model, readings: DataFrame) -> Backtest:
    """Evaluate the model on every out-of-sample reading that has a reading on the previous day."""
    test_df = _with_lag_features(readings).filter(col("period") >= model.first_day)
    forecast = _forecast(model.coefficients).alias("forecast")
    forecasts = checkpoint(
        test_df.select(*SERIES, "period", "actual", "previous", forecast)
    )
    errors = forecasts.agg(
        *[avg(symmetric_error(name, "actual")) for name in ("forecast", "previous")]
    ).first()
    log.info(
        "mean error from %s on: model %s, previous day %s", model.first_day, *errors
    )
    return Backtest(forecasts, *errors)


def symmetric_error(forecast_col: str, actual_col: str) -> Column:
    """Return the absolute error divided by the sum of both magnitudes (0 to 1), so series of any scale weigh equally."""
    forecast = col(forecast_col).cast("double")
    actual = col(actual_col).cast("double")
    return coalesce(
        try_divide(F.abs(forecast - actual), F.abs(forecast) + F.abs(actual)), lit(0.0)
    )


def _with_lag_features(readings: DataFrame) -> DataFrame:
    """Add features computed from earlier days only, and drop rows without a previous-day reading."""

    def lag_amount(days: int) -> Column:
        """Return the amount ``days`` days earlier, or null if that day or any day since is missing."""
        is_contiguous = lag("period", days).over(series_window()) == date_sub(
            "period", days
        )
        return when(is_contiguous, lag("amount", days).over(series_window()))

    return (
        readings.withColumn("size", _log_magnitude("amount"))
        .select(
            *SERIES,
            "period",
            col("amount").alias("actual"),
            lag_amount(1).alias("previous"),
            lag_amount(1).eqNullSafe(lag_amount(2)).alias("is_stuck"),
            aggregate_over_days("avg(size)", LOOKBACK.days, 1).alias("level"),
        )
        .filter(col("previous").isNotNull())
    )


def _forecast(coefficients: dict[str, list[float]]) -> Column:
    """Build the forecast, falling back to the previous value if it is zero or stuck, or the family has no model."""
    previous = col("previous").cast("double")
    if not coefficients:
        return previous
    weights_by_model = create_map(
        *[lit(item) for entry in coefficients.items() for item in entry]
    )
    weights = try_element_at(weights_by_model, _model_name())
    log_ratio = reduce(
        add, [weights[index] * feature for index, feature in enumerate(_features())]
    )
    factor = when(
        _is_active_series() & weights.isNotNull(),
        exp(least(log_ratio, lit(_SPIKE_THRESHOLD))),
    ).otherwise(1.0)
    return previous * factor


def _features() -> list[Column]:
    deviation = _log_magnitude("previous") - col("level")
    after_spike = (deviation > _SPIKE_THRESHOLD).cast("double")
    return [
        deviation * (1 - after_spike),
        deviation * after_spike,
        is_weekend("period").cast("double"),
        is_weekend(date_sub("period", 1)).cast("double"),
    ]


def _is_active_series() -> Column:
    return (col("previous") != 0) & ~col("is_stuck")


def _model_name() -> Column:
    return when(fuel_family().isin(*FAMILIES), fuel_family()).otherwise(_UNKNOWN_FAMILY)


def _log_magnitude(amount_col: str) -> Column:
    """Return the log of the column's absolute value, or null for zero."""
    return F.log(F.abs(col(amount_col).cast("double")))
