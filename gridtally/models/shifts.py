"""Level shift detection using binary segmentation with Pettitt's rank statistic."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, inline

from gridtally.functions.arrays import map_arrays
from gridtally.operators.readings import series_histories
from gridtally.schemas import SERIES

_CHANGE_POINTS_TYPE = "array<struct<index: int, depth: int, strength: double>>"


def level_shifts(
    readings: DataFrame,
    min_side: int = 28,
    min_strength: float = 0.9,
    max_depth: int = 3,
) -> DataFrame:
    """Return the days on which a series shifted to a new level. The test is rank-based, so it is robust to spikes.

    A split's statistic is the number of increasing minus decreasing pairs of readings across it, and ``strength``
    divides that by the number of pairs. The split with the largest absolute statistic and at least ``min_side``
    readings on each side is accepted if it meets ``min_strength``, and both sides are then searched recursively.
    """
    detect = partial(
        _find_change_points,
        min_side=min_side,
        min_strength=min_strength,
        max_depth=max_depth,
    )
    change_points = map_arrays(
        detect, _CHANGE_POINTS_TYPE, col("amounts"), as_numpy=_ranks
    )
    return (
        series_histories(readings, 2 * min_side)
        .select(*SERIES, "periods", inline(change_points))
        .select(*SERIES, get("periods", "index").alias("period"), "depth", "strength")
    )


def _ranks(amounts: pa.Array) -> np.ndarray:
    """Return dense ranks, which preserve exact ordering where doubles would lose precision beyond 15 digits."""
    return pc.rank(amounts, tiebreaker="dense").to_numpy()


def _find_change_points(
    values: np.ndarray, min_side: int, min_strength: float, max_depth: int
) -> list[tuple[int, int, float]]:
    change_points = []
    segments = [(0, len(values), 1)]
    while segments:
        start, end, depth = segments.pop()
        size = end - start
        if depth > max_depth or size < 2 * min_side:
            continue
        statistics = _change_point_statistics(values[start:end])[
            min_side - 1 : size - min_side
        ]
        best_index = int(np.abs(statistics).argmax())
        left_size = min_side + best_index
        strength = statistics[best_index] / (left_size * (size - left_size))
        if abs(strength) >= min_strength:
            change_points.append((start + left_size, depth, strength))
            segments += [
                (start, start + left_size, depth + 1),
                (start + left_size, end, depth + 1),
            ]
    return change_points


def _change_point_statistics(values: np.ndarray) -> np.ndarray:
    """Compute Pettitt's statistic for a split after each value, without enumerating pairs.

    Each value contributes the number of greater values minus the number of smaller values in the segment.
    Pairs within the left side cancel out in the cumulative sum, leaving only those that span the split.
    """
    _, ranks, counts = np.unique(values, return_inverse=True, return_counts=True)
    cumulative_counts = np.cumsum(counts)
    num_greater = len(values) - cumulative_counts
    num_smaller = cumulative_counts - counts
    return np.cumsum((num_greater - num_smaller)[ranks])
