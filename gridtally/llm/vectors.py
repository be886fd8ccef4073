"""Shared helpers for embedding operators: vector validation, matrix conversion and sampling."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from gridtally.llm.frames import column

SEED = 7


def is_valid_vector(vector: Column) -> Column:
    """Return true for non-zero vectors whose components are all finite."""
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def is_usable_vector(df: DataFrame, vector_column: str) -> Column:
    """Return true for valid vectors that have the most common dimension."""
    vector = column(vector_column)
    dimension_counts = (
        df.filter(is_valid_vector(vector)).groupBy(size(vector).alias("length")).count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    return (
        is_valid_vector(vector) & (size(vector) == most_common.length)
        if most_common
        else lit(False)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def bounded_sample(df: DataFrame, count: int, max_rows: int) -> pa.RecordBatch:
    """Sample about ``max_rows`` of the ``count`` input rows uniformly by hashing ``node``.

    The sample has at least one row and at most ``max_rows``.
    """
    bucket = pmod(xxhash64("node", lit(SEED)), lit(count))
    sample = (
        df.filter(bucket < max_rows).limit(max_rows).toArrow() or df.limit(1).toArrow()
    )
    return pa.concat_batches(sample.sort_by("node").to_batches())
