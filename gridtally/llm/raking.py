"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities capped at 1.

A *cell* is one combination of classes, and its probability is the product of its class factors, capped at 1. Each sweep
iterates over the marginals in reverse order and scales each class's factor towards its target. Capped cells cannot
increase, so a class below its target is scaled to cover the shortfall from its uncapped cells.

Each step has two implementations: NumPy for tables that fit in memory, and Spark for tables of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from gridtally.llm.scratch import Store

# Diverging factors indicate that the targets cannot all be met.
_FACTOR_LIMIT = 1e30
# Rounding error can leave a capped cell's probability just below 1.
_CAP_THRESHOLD = 1 - 1e-12


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Raking stops when every class proportion is within ``tolerance`` of its target, or after ``max_sweeps``."""

    tolerance: float = 1e-9
    max_sweeps: int = 1000

    def __post_init__(self) -> None:
        if self.tolerance < 1e-11:
            raise ValueError("rounding errors allow no tolerance below 1e-11")


def allocate_targets(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each class at its ``available`` amount."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        rate = (budget - available[is_capped].sum()) / (weights[~is_capped].sum() or 1)
        targets = np.where(is_capped, available, weights * rate)
        if not (exceeds_available := targets > available).any():
            return targets
        is_capped |= exceeds_available


def rake(
    cell_sizes: np.ndarray,
    class_indices: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    convergence: ConvergenceCriteria = ConvergenceCriteria(),
) -> tuple[list[np.ndarray], float]:
    """Fit class factors so that the expected class totals match ``targets``. Return the factors and maximum error."""
    factors = [np.ones(len(target)) for target in targets]
    budget = targets[0].sum() or 1

    def sum_by_class(axis: int, rates: np.ndarray) -> np.ndarray:
        return np.bincount(class_indices[axis], cell_sizes * rates, len(targets[axis]))

    def scale_factors(axis: int, desired: np.ndarray, current: np.ndarray) -> None:
        factors[axis] *= np.divide(
            desired, current, out=np.ones(len(desired)), where=current > 0
        )

    def update_marginal(axis: int) -> float:
        probability = compute_probabilities(factors, class_indices)
        expected = sum_by_class(axis, probability)
        residual = targets[axis] - expected
        adjustable = np.where(
            residual > 0,
            sum_by_class(axis, probability * (probability < _CAP_THRESHOLD)),
            expected,
        )
        scale_factors(axis, adjustable + residual, adjustable)
        return np.abs(residual).max(initial=0, where=adjustable > 0) / budget

    def reset_marginal(axis: int) -> None:
        scale_factors(
            axis,
            targets[axis],
            sum_by_class(axis, _multiply_factors(factors, class_indices)),
        )

    def measure_convergence() -> tuple[float, float]:
        probability = compute_probabilities(factors, class_indices)
        max_error = max(
            np.abs(sum_by_class(axis, probability) - target).max()
            for axis, target in enumerate(targets)
        )
        return float(max_error / budget), max(factor.max() for factor in factors)

    return factors, _run_sweeps(
        range(len(targets)),
        update_marginal,
        reset_marginal,
        measure_convergence,
        convergence,
    )


def compute_probabilities(
    factors: Sequence[np.ndarray], class_indices: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the product of each cell's class factors, capped at 1."""
    return np.minimum(_multiply_factors(factors, class_indices), 1)


def with_targets(class_df: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column to a materialised class table with ``weight`` and ``available`` (token count) columns.

    This is the Spark equivalent of ``allocate_targets``.
    """
    weight = col("weight")
    available = col("available")
    rate = 0.0
    while True:
        is_capped = weight * rate > available
        capped_tokens, uncapped_weight = class_df.agg(
            F.sum(when(is_capped, available)), F.sum(when(~is_capped, weight))
        ).first()
        required_rate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if required_rate <= rate:
            return class_df.withColumn("target", least(weight * rate, available))
        rate = required_rate


def rake_tables(
    cells: DataFrame,
    target_dfs: Mapping[str, DataFrame],
    budget: float,
    convergence: ConvergenceCriteria,
    store: Store,
) -> tuple[dict[str, DataFrame], float]:
    """Add a fitted ``factor`` column to each table in ``target_dfs``, which are keyed by a column of ``cells``.

    This is the Spark equivalent of ``rake``. Only the factors are materialised at each step, and cells are aggregated
    map-side before the shuffle.
    """
    factor_dfs = {
        name: df.withColumn("factor", lit(1.0)) for name, df in target_dfs.items()
    }
    expected = col("tokens") * col("probability")
    residual = col("target") - col("reached")
    adjustable = when(residual > 0, col("below_cap")).otherwise(col("reached"))

    def with_class_totals(name: str) -> DataFrame:
        totals_df = (
            with_probability(cells, factor_dfs.values())
            .groupBy(name)
            .agg(
                F.sum(expected).alias("reached"),
                F.sum(when(col("probability") < _CAP_THRESHOLD, expected)).alias(
                    "below_cap"
                ),
                F.sum(col("tokens") * col("product")).alias("without_cap"),
            )
        )
        return (
            factor_dfs[name]
            .select(*target_dfs[name].columns, "factor")
            .join(totals_df, name)
        )

    def scale_factors(name: str, desired: Column, current: Column) -> None:
        ratio = when(current > 0, desired / current).otherwise(1.0)
        factor_dfs[name] = store(
            with_class_totals(name).withColumn("factor", col("factor") * ratio)
        )

    def update_marginal(name: str) -> float:
        scale_factors(name, adjustable + residual, adjustable)
        (max_error,) = (
            factor_dfs[name].filter(adjustable > 0).agg(F.max(F.abs(residual))).first()
        )
        return (max_error or 0) / (budget or 1)

    def reset_marginal(name: str) -> None:
        scale_factors(name, col("target"), col("without_cap"))

    def measure_convergence() -> tuple[float, float]:
        all_classes_df = reduce(DataFrame.union, map(with_class_totals, target_dfs))
        max_error, max_factor = all_classes_df.agg(
            F.max(F.abs(residual)), F.max("factor")
        ).first()
        return max_error / (budget or 1), max_factor

    return factor_dfs, _run_sweeps(
        list(target_dfs),
        update_marginal,
        reset_marginal,
        measure_convergence,
        convergence,
    )


def with_probability(cells: DataFrame, factor_dfs: Iterable[DataFrame]) -> DataFrame:
    """Add each cell's ``probability`` and the uncapped ``product`` of its factors.

    This is the Spark equivalent of ``compute_probabilities``. Each factor table's first column must be its join key.
    """
    product_df = cells.withColumn("product", lit(1.0))
    for factor_df in factor_dfs:
        join_key = factor_df.columns[0]
        joined_df = product_df.join(factor_df.select(join_key, "factor"), join_key)
        product_df = joined_df.select(
            *cells.columns, (col("product") * col("factor")).alias("product")
        )
    return product_df.withColumn("probability", least("product", lit(1.0)))


def _multiply_factors(
    factors: Sequence[np.ndarray], class_indices: Sequence[np.ndarray]
) -> np.ndarray:
    return reduce(
        mul, (factor[indices] for factor, indices in zip(factors, class_indices))
    )


def _run_sweeps(
    axes: Sequence,
    update_marginal: Callable,
    reset_marginal: Callable,
    measure_convergence: Callable,
    convergence: ConvergenceCriteria,
) -> float:
    """Run the raking loop and return the maximum error between a class proportion and its target.

    ``update_marginal`` adjusts one marginal and returns the maximum error among its adjustable classes.
    ``reset_marginal`` rescales a marginal, ignoring the cap. ``measure_convergence`` returns the maximum error and the
    maximum factor across all marginals.
    """
    for _ in range(convergence.max_sweeps):
        for axis in reversed(axes):
            update_marginal(axis)
        error, max_factor = measure_convergence()
        if error < convergence.tolerance:
            return error
        if max_factor > _FACTOR_LIMIT:
            break
    # Without convergence, the first marginal takes precedence. A reset leaves its classes at or below their targets,
    # and each update then either meets a target or caps a cell.
    reset_marginal(axes[0])
    while update_marginal(axes[0]) >= convergence.tolerance:
        continue
    return measure_convergence()[0]
