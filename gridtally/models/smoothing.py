"""Exponential smoothing of each series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrays_zip, col, inline, lit, size

from gridtally.functions.arrays import as_doubles, map_arrays
from gridtally.operators.readings import series_histories
from gridtally.schemas import SERIES


def smoothed_levels(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return each reading with its smoothed ``level`` and ``surprise`` (the amount minus the previous level).

    The level is initialized to the first reading and updated as ``alpha * amount + (1 - alpha) * level``.
    Missing days are skipped and apply no decay.
    """

    def smooth(amounts: np.ndarray) -> np.ndarray:
        return pd.Series(amounts).ewm(alpha=alpha, adjust=False).mean().to_numpy()

    return (
        series_histories(readings)
        .withColumn(
            "levels", map_arrays(smooth, "array<double>", as_doubles("amounts"))
        )
        .withColumn(
            "levels_before",
            F.slice(array_prepend("levels", lit(None)), 1, size("levels")),
        )
        .select(
            *SERIES, inline(arrays_zip("periods", "amounts", "levels", "levels_before"))
        )
        .toDF(*SERIES, "period", "amount", "level", "level_before")
        .select(
            *SERIES,
            "period",
            "amount",
            "level",
            (col("amount") - col("level_before")).alias("surprise"),
        )
    )
