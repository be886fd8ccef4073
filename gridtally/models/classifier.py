"""Classify each series' fuel family from time series features alone, to flag possibly mislabelled series."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    lit,
    sha2,
    transform,
    unix_date,
)

from gridtally.functions.arrays import as_doubles, map_arrays
from gridtally.functions.dates import DAYS_PER_YEAR
from gridtally.functions.fuels import FAMILIES, OTHER_FAMILY, fuel_family
from gridtally.operators.readings import series_histories
from gridtally.schemas import SERIES
from gridtally.session import checkpoint

log = logging.getLogger(__name__)


class Classification(NamedTuple):
    """Actual and predicted fuel family for each held-out series, and the overall accuracy."""

    predictions: DataFrame
    accuracy: float | None


def classify_held_out(
    readings: DataFrame, min_days: int = 60, seed: int = 1
) -> Classification:
    """Train a random forest on 75% of the respondents and classify the remaining respondents' series.

    The train/test split hashes the respondent code to avoid leakage, because the same series is nearly
    identical across time zones. If the training set is empty, every prediction is ``OTHER_FAMILY``.
    """
    eligible = readings.filter(
        col("respondent_code").isNotNull() & fuel_family().isin(*FAMILIES)
    )
    features = map_arrays(
        shape_features,
        "array<double>",
        transform("periods", unix_date),
        as_doubles("amounts"),
    )
    families = lit(list(FAMILIES))
    examples = checkpoint(
        series_histories(eligible, min_days).select(
            *SERIES,
            fuel_family().alias("fuel_family"),
            (array_position(families, fuel_family()) - 1).alias("label"),
            array_to_vector(features).alias("features"),
        )
    )

    is_held_out = sha2("respondent_code", 256) < "4"
    train_df = examples.filter(~is_held_out)
    test_df = examples.filter(is_held_out)
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", lit(FAMILIES.index(OTHER_FAMILY)))
    else:
        labelled = train_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "vals": list(FAMILIES)}}
        )
        scored = (
            RandomForestClassifier(numTrees=30, maxDepth=7, seed=seed)
            .fit(labelled)
            .transform(test_df)
        )

    predicted_family = families[col("prediction").cast("int")]
    predictions = scored.select(
        *SERIES, "fuel_family", predicted_family.alias("predicted_family")
    )
    (accuracy,) = predictions.agg(
        avg((col("fuel_family") == col("predicted_family")).cast("int"))
    ).first()
    log.info("accuracy on the held-out series: %s", accuracy)
    return Classification(predictions, accuracy)


def shape_features(days: np.ndarray, amounts: np.ndarray) -> list[float]:
    """Extract scale-invariant features from a series. ``days`` are days since 1970-01-01.

    Returns the fractions of negative and zero readings, followed by features of the winsorized log magnitudes:
    dispersion, median daily and weekly change, annual seasonality, weekend effect and residual autocorrelation.
    """
    sign_fractions = [np.mean(amounts < 0), np.mean(amounts == 0)]
    days, log_amounts = days[amounts != 0], np.log(np.abs(amounts[amounts != 0]))
    if len(log_amounts) < 14:
        days, log_amounts = np.arange(14), np.zeros(14)
    log_amounts = np.clip(
        log_amounts, *np.quantile(log_amounts, [0.02, 0.98])
    ) - np.median(log_amounts)

    angle = math.tau * days / DAYS_PER_YEAR
    is_weekend = ~np.is_busday(days.astype("datetime64[D]"))
    design_matrix = np.column_stack(
        [np.ones(len(days)), np.sin(angle), np.cos(angle), is_weekend]
    )
    # Ridge regularization prevents overfitting the annual seasonality on series only a few months long.
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(4), design_matrix.T @ log_amounts
    )
    residuals = log_amounts - design_matrix @ coefficients
    autocorrelation = residuals[1:] @ residuals[:-1] / max(residuals @ residuals, 1e-12)

    median_changes = [
        np.median(np.abs(log_amounts[lag:] - log_amounts[:-lag])) for lag in (1, 7)
    ]
    return [
        *sign_fractions,
        np.median(np.abs(log_amounts)),
        *median_changes,
        *coefficients[1:],
        autocorrelation,
    ]
