"""Trend, annual seasonality and weekend effect of each series."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, datediff, lit, sin

from gridtally.functions.dates import DAYS_PER_YEAR, is_weekend
from gridtally.models.least_squares import fit_least_squares
from gridtally.schemas import SERIES


def fit_seasonal_trend(
    readings: DataFrame, origin: date = date(2023, 1, 1), min_days: int = 365
) -> DataFrame:
    """Fit ``intercept + trend*t + sine*sin(2*pi*t) + cosine*cos(2*pi*t) + weekend*w`` to each series.

    ``t`` is years since ``origin`` and ``w`` is 1 on weekends. Uses ordinary least squares without removing spikes.
    Series with fewer than ``min_days`` readings or no unique solution (e.g. no weekend readings) are dropped.
    """
    years = datediff("period", lit(origin)) / DAYS_PER_YEAR
    terms = {
        "intercept": lit(1),
        "trend": years,
        "sine": sin(math.tau * years),
        "cosine": cos(math.tau * years),
        "weekend": is_weekend("period"),
    }
    fits = fit_least_squares(
        readings, SERIES, list(terms.values()), col("amount"), min_days
    )
    coefficients = [
        col("coefficients")[index].alias(name) for index, name in enumerate(terms)
    ]
    return fits.select(
        *SERIES, col("observations").cast("int").alias("days"), *coefficients, "rmse"
    )
