"""Outlier detection on daily amounts using iterative sigma clipping."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, inline

from gridtally.functions.arrays import map_arrays, to_shifted_doubles
from gridtally.operators.readings import series_histories
from gridtally.schemas import SERIES


def find_sigma_clipped_outliers(
    readings: DataFrame,
    deviations: float = 4.0,
    max_passes: int = 10,
    min_days: int = 30,
) -> DataFrame:
    """Return the readings that lie more than ``deviations`` standard deviations from their series' mean.

    A large spike inflates the standard deviation and masks smaller ones, so outliers are removed and the rest
    rescored. ``removed_in`` is the pass that flagged a reading, and ``score`` is its z-score in that pass.
    All passes over a series run in memory, so extra passes add no scans or shuffles.
    """
    clip = partial(_sigma_clip, deviations=deviations, max_passes=max_passes)
    outliers = map_arrays(
        clip,
        "array<struct<index: int, removed_in: int, score: double>>",
        col("shifted"),
    )
    return (
        series_histories(readings, min_days)
        .withColumn("shifted", to_shifted_doubles(col("amounts")))
        .select("*", inline(outliers))
        .withColumns(
            {"period": get("periods", "index"), "amount": get("amounts", "index")}
        )
        .select(*SERIES, "period", "amount", "removed_in", "score")
    )


def _sigma_clip(
    amounts: np.ndarray, deviations: float, max_passes: int
) -> list[tuple[int, int, float]]:
    outliers = []
    remaining = np.arange(len(amounts))
    for pass_number in range(1, max_passes + 1):
        values = amounts[remaining]
        if len(values) < 2 or np.ptp(values) == 0:
            break
        z_scores = (values - values.mean()) / values.std(ddof=1)
        is_outlier = np.abs(z_scores) > deviations
        if not is_outlier.any():
            break
        outliers += [
            (index, pass_number, score)
            for index, score in zip(remaining[is_outlier], z_scores[is_outlier])
        ]
        remaining = remaining[~is_outlier]
    return outliers
