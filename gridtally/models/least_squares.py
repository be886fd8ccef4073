"""Grouped linear regression, with one least-squares fit per key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, sqrt

from gridtally.functions.arrays import map_arrays

# Below this ratio of smallest to largest eigenvalue, the features are treated as linearly dependent.
_SINGULARITY_THRESHOLD = 1e-12


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    target: Column,
    min_rows: int = 1,
    ridge: float = 0.0,
) -> DataFrame:
    """Regress ``target`` on ``features`` per key, returning ``observations``, ``coefficients`` and ``rmse``.

    Only sums of products are shuffled, so a key may have any number of rows. Keys without a unique
    solution are dropped. ``ridge`` is the L2 regularization strength.
    """
    term_names = [f"_term_{index}" for index in range(len(features) + 1)]
    terms = [
        term.cast("double").alias(name)
        for term, name in zip([*features, target], term_names)
    ]
    product_sums = [
        expr(f"sum({left} * {right})")
        for left, right in combinations_with_replacement(term_names, 2)
    ]
    upper_triangle = np.triu_indices(len(term_names))

    def solve(sums: np.ndarray) -> list[tuple[np.ndarray, float]]:
        moments = np.zeros((len(term_names), len(term_names)))
        moments[upper_triangle] = moments.T[upper_triangle] = sums
        gram = moments[:-1, :-1] + ridge * np.eye(len(term_names) - 1)
        eigenvalues = np.linalg.eigvalsh(gram)
        if eigenvalues[0] <= _SINGULARITY_THRESHOLD * eigenvalues[-1]:
            return []
        coefficients = np.linalg.solve(gram, moments[:-1, -1])
        residual_weights = np.append(coefficients, -1.0)
        return [(coefficients, max(0.0, residual_weights @ moments @ residual_weights))]

    solutions = map_arrays(
        solve, "array<struct<coefficients: array<double>, error: double>>", col("sums")
    )
    rmse = sqrt(col("error") / col("observations"))
    return (
        df.select(*keys, *terms)
        .groupBy(*keys)
        .agg(count("*").alias("observations"), array(*product_sums).alias("sums"))
        .filter(col("observations") >= min_rows)
        .select(*keys, "observations", inline(solutions))
        .select(*keys, "observations", "coefficients", rmse.alias("rmse"))
    )
