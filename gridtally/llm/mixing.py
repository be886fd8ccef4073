"""Sample a corpus to match target token proportions by source, language and topic simultaneously.

Token counts are aggregated per *cell* (a combination of classes), and iterative proportional fitting (raking) adjusts
one factor per class until every marginal matches its target. A document's sampling probability is the product of its
class factors. Sampling is without replacement, so the product is capped at 1, and raking accounts for the cap.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gridtally.functions.arrays import evaluate_once
from gridtally.llm import raking
from gridtally.llm.frames import unpack_row, pack_row
from gridtally.llm.raking import ConvergenceCriteria
from gridtally.llm.scratch import Store, scratch_tables, materialise
from gridtally.llm.words import WORD_PATTERN

# Lower-case keywords per topic, for corpora without a topic column. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "software": ("token =", "function(", "import "),
    "science": ("theorem", "et al."),
}
GENERAL_TOPIC = "general"

_SAMPLING_HASH_BITS = 53


@dataclass(frozen=True)
class Marginal:
    """A stratification dimension and the target token proportions of its ``classes``. Null is its own class.

    If ``weights`` is set, it defines the proportions, and unlisted classes share ``other_weight``. Otherwise each class
    is weighted by its token count raised to ``exponent``; an exponent below 1 upweights small classes.
    """

    classes: Column
    weights: Mapping[str | None, float] | None = None
    other_weight: float = 0.0
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.listed_weights()):
            raise ValueError("weights must be finite and not negative")

    def class_id(self) -> Column:
        """Return the class's index in ``listed_weights``, or a hash of its name if ``weights`` is not set."""
        class_key = coalesce(concat(lit("="), self.classes.cast("string")), lit(""))
        if self.weights is None:
            return xxhash64(class_key)
        listed_keys = ["" if value is None else f"={value}" for value in self.weights]
        return array_position(lit(listed_keys).cast("array<string>"), class_key).cast(
            "int"
        )

    def listed_weights(self) -> list[float]:
        """Return ``other_weight`` followed by the explicit weights, or an empty list if ``weights`` is not set."""
        return (
            []
            if self.weights is None
            else [*map(float, [self.other_weight, *self.weights.values()])]
        )


@dataclass(frozen=True)
class Mixture:
    """Documents (``row``) with their sampling ``probability``, and the maximum error of any expected proportion."""

    documents: DataFrame
    error: float

    def draws(self, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
        """Return every document with its ``probability`` and a ``drawn`` flag that marks it as sampled.

        Sampling is deterministic by id: rows with the same id, including null, get the same random number.
        """
        sampling_columns = {
            "probability": col("probability"),
            "drawn": _is_sampled(id_column, seed),
        }
        return unpack_row(self.documents, sampling_columns)

    def sample(self, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
        """Return the documents that ``draws`` flags as sampled, with their original columns."""
        return unpack_row(self.documents.filter(_is_sampled(id_column, seed)))


def calibrate_mixture(
    documents: DataFrame,
    token_count: Column,
    marginals: Sequence[Marginal],
    keep: float,
    convergence: ConvergenceCriteria = ConvergenceCriteria(),
    cells_in_memory: int = 200_000,
) -> Mixture:
    """Compute sampling probabilities that retain the fraction ``keep`` of all tokens and satisfy every marginal.

    A class with too few tokens is included in full, and its shortfall is redistributed proportionally to the others. If
    marginals conflict, the first takes precedence and ``Mixture.error`` reports the residual. Null, negative and
    non-finite token counts are treated as 0. Documents with no tokens are sampled like the others in their classes; if
    all counts are 0, every document is sampled unless a zero weight excludes it. Duplicate rows are counted separately,
    and empty input produces an empty mixture.

    Every class has its own target, regardless of cardinality. Up to ``cells_in_memory`` cells are raked on the driver
    and broadcast, which avoids shuffling the documents. Larger cell tables are raked in Spark, with the same result.
    """
    if not 0 < keep <= 1 or not marginals:
        raise ValueError(
            "give at least one marginal, and keep more than 0 and at most 1"
        )
    axes = {f"class_{index}": marginal for index, marginal in enumerate(marginals)}
    class_ids = [marginal.class_id().alias(name) for name, marginal in axes.items()]
    valid_count = evaluate_once(
        token_count.cast("double"),
        lambda n: when((n > 0) & (n < math.inf), n).otherwise(0),
    )
    cells = documents.groupBy(*class_ids).agg(
        F.sum(valid_count).alias("tokens"), count("*").alias("documents")
    )
    classified_df = documents.select(pack_row(), *class_ids)

    with scratch_tables(documents.sparkSession) as store:
        cells = store(cells)
        if not (num_cells := cells.count()):
            return Mixture(classified_df.withColumn("probability", lit(1.0)), 0.0)
        if num_cells <= cells_in_memory:
            cells, error = _rake_in_memory(cells, axes, keep, convergence)
            return Mixture(
                classified_df.join(broadcast(cells), list(axes), "left"), error
            )
        cells, error = _rake_in_spark(cells, axes, keep, convergence, store)
        return Mixture(
            _skew_join_cells(
                classified_df, materialise(cells), list(axes), cells_in_memory
            ),
            error,
        )


def word_count(text: Column) -> Column:
    """Count words, as a cheap proxy for corpora that have no token counts."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or ``GENERAL_TOPIC`` if none matches or the text is null."""

    def match_topic(lower_text: Column) -> Column:
        matches = [
            when(reduce(or_, map(lower_text.contains, phrases)), topic)
            for topic, phrases in keywords.items()
        ]
        return coalesce(*matches, lit(GENERAL_TOPIC))

    return evaluate_once(lower(text), match_topic)


def _rake_in_memory(
    cells: DataFrame,
    axes: Mapping[str, Marginal],
    keep: float,
    convergence: ConvergenceCriteria,
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(name, "ascending") for name in axes])
    cell_sizes = table["tokens"].to_numpy()
    class_indices = []
    available = []
    weights = []
    for name, marginal in axes.items():
        ids, indices = np.unique(table[name].to_numpy(), return_inverse=True)
        totals, explicit_weights = (
            np.bincount(indices, cell_sizes),
            marginal.listed_weights(),
        )
        class_indices.append(indices)
        available.append(totals)
        weights.append(
            np.take(explicit_weights, ids)
            if explicit_weights
            else np.where(totals > 0, totals, 1.0) ** marginal.exponent
        )

    budget = min(
        keep * cell_sizes.sum(),
        *(totals[weight > 0].sum() for totals, weight in zip(available, weights)),
    )
    targets = [
        raking.allocate_targets(weight, totals, budget)
        for weight, totals in zip(weights, available)
    ]
    factors, error = raking.rake(cell_sizes, class_indices, targets, convergence)
    probability = raking.compute_probabilities(
        [factor * (weight > 0) for factor, weight in zip(factors, weights)],
        class_indices,
    )
    return (
        cells.sparkSession.createDataFrame(
            table.append_column("probability", pa.array(probability))
        ),
        error,
    )


def _rake_in_spark(
    cells: DataFrame,
    axes: Mapping[str, Marginal],
    keep: float,
    convergence: ConvergenceCriteria,
    store: Store,
) -> tuple[DataFrame, float]:
    available = col("available")
    has_weight = col("weight") > 0
    class_dfs = {}
    for name, marginal in axes.items():
        explicit_weights = marginal.listed_weights()
        weight = (
            lit(explicit_weights)[col(name)]
            if explicit_weights
            else when(available > 0, available).otherwise(1.0) ** marginal.exponent
        )
        class_dfs[name] = store(
            cells.groupBy(name)
            .agg(F.sum("tokens").alias("available"))
            .withColumn("weight", weight)
        )

    max_budget = least(
        keep * F.sum(available), F.sum(when(has_weight, available).otherwise(0.0))
    )
    budget = min(df.agg(max_budget).first()[0] for df in class_dfs.values())
    target_dfs = {
        name: raking.with_targets(df, budget) for name, df in class_dfs.items()
    }
    factor_dfs, error = raking.rake_tables(
        cells, target_dfs, budget, convergence, store
    )
    factor = when(has_weight, col("factor")).otherwise(0.0)
    return (
        raking.with_probability(
            cells, [df.withColumn("factor", factor) for df in factor_dfs.values()]
        ),
        error,
    )


def _skew_join_cells(
    documents: DataFrame, cells: DataFrame, join_keys: list[str], broadcast_limit: int
) -> DataFrame:
    """Join documents to cells, broadcasting the largest cells so that hot keys are never shuffled."""
    hot_cells = broadcast(
        materialise(cells.orderBy(desc("documents"), *join_keys).limit(broadcast_limit))
    )
    non_skewed_df = documents.join(hot_cells, join_keys, "left_anti").join(
        cells.hint("merge"), join_keys
    )
    return documents.join(hot_cells, join_keys).unionByName(non_skewed_df)


def _is_sampled(id_column: str, seed: int) -> Column:
    uniform_hash = (
        shiftrightunsigned(
            xxhash64(col("row")[id_column], lit(seed)), 64 - _SAMPLING_HASH_BITS
        )
        / 2**_SAMPLING_HASH_BITS
    )
    return uniform_hash < col("probability")
