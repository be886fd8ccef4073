"""General-purpose join and ordering operators that tolerate heavy key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    shiftright,
    when,
    xxhash64,
)

from gridtally.session import checkpoint, estimated_bytes, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 2**20
HARMLESS_INPUT_BYTES = 32 * 2**20
HOT_KEY_ROWS = 100_000
# A range partition with fewer rows than this does not justify its own task and output file.
MIN_RANGE_ROWS = 50_000
# Size of the ``split_by_bloom_filter`` filter in 64-bit words. At five million keys, the false positive rate
# is a few percent.
SIEVE_WORDS = 2**19

_BYTES_PER_FIELD = 24
_SAMPLES_PER_HOT_KEY = 10
# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def with_expensive_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated only once per row, regardless of how they are used downstream.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    It does not do this for generators, so the columns are added through a single-row generator.
    """
    return with_struct_fields(
        rows, F.struct(*[value.alias(name) for name, value in columns.items()])
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into columns, evaluating it once per row. See ``with_expensive_columns``."""
    return rows.select("*", inline(array(struct)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Join keys appear once in the output."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether ``rows`` is small enough to broadcast. Expects a checkpointed DataFrame with a flat schema.

    Spark's own estimate is based on file sizes, but this data is about 50 times larger in memory.
    """
    lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(rows.columns)}L", *lengths])
    (total_bytes,) = rows.agg(F.expr(f"sum({row_bytes})")).first()
    return (total_bytes or 0) <= BROADCAST_LIMIT_BYTES


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Add a broadcast join hint if ``rows`` passes ``fits_broadcast``, otherwise a sort-merge join hint."""
    return rows.hint("broadcast" if fits_broadcast(rows) else "merge")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling them.

    Broadcasts a fixed-size Bloom filter. More keys raise the false positive rate, but there are no false negatives.
    """
    common_schema = rows.select(keys.columns).union(keys).schema
    key_hash = xxhash64(
        *[col(field.name).cast(field.dataType) for field in common_schema]
    )
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(40, 64, 6)
    ]
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ],
    )
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(
        bloom_filter.hint("broadcast"), word_index == col("_word"), "left"
    )
    might_match = coalesce(col("_bits"), lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def rows_with_keys(rows: DataFrame, keys: DataFrame, exact: bool = True) -> DataFrame:
    """Null-safe semi join ``rows`` to ``keys``, shuffling at most the rows that pass the Bloom filter.

    If ``exact`` is false, Bloom filter false positives count as matches, both here and in ``rows_without_keys``.
    The two results remain complementary, and each takes a single scan with no shuffle of ``rows``.
    """
    if fits_broadcast(keys):
        return null_safe_join(rows, keys.hint("broadcast"), keys.columns, "semi")
    candidates, _ = split_by_bloom_filter(rows, keys)
    return (
        null_safe_join(candidates, keys.hint("merge"), keys.columns, "semi")
        if exact
        else candidates
    )


def rows_without_keys(
    rows: DataFrame, keys: DataFrame, exact: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the complement of ``rows_with_keys`` in two parts: unshuffled rows, and the few that needed a shuffle."""
    if fits_broadcast(keys):
        return null_safe_join(
            rows, keys.hint("broadcast"), keys.columns, "anti"
        ), rows.limit(0)
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return unmatched, (
        null_safe_join(candidates, keys.hint("merge"), keys.columns, "anti")
        if exact
        else rows.limit(0)
    )


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether the input files are small enough for one task, regardless of skew. Does not read any data."""
    return estimated_bytes(rows) <= HARMLESS_INPUT_BYTES


def repartition_if_small(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` if ``rows`` passes ``fits_single_task``, so later per-key steps need no shuffle.

    Larger inputs are returned unchanged, so the next aggregation can reduce them map-side before shuffling.
    """
    return rows.repartition(*keys) if fits_single_task(rows) else rows


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix ``keys`` with their hash to speed up windows and struct aggregates, which Spark computes by sorting.

    The groups are unchanged, but the leading hash resolves most sort comparisons without comparing strings.
    """
    return [xxhash64(*keys), *keys]


def greatest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Return the greatest row per key, comparing the ``order_by`` columns in order with nulls ranked lowest.

    Uses an aggregation, so hot keys are reduced map-side before the shuffle. Callers that next group by a
    subset of the keys can pass it as ``together``. If the input fits in a single task, it is partitioned
    by that subset up front, so both steps share one shuffle and one sort.
    """
    if together and fits_single_task(rows):
        remaining_keys = [key for key in keys if key not in together]
        window = Window.partitionBy(*together).orderBy(*remaining_keys, *order_by)
        is_last = lead(lit(False), default=True).over(window)
        for key in remaining_keys:
            is_last |= ~lead(key).over(window).eqNullSafe(col(key))
        return (
            rows.withColumn("_is_last", is_last)
            .filter("_is_last")
            .select(*keys, *order_by)
        )

    grouped = rows.groupBy(*hash_prefixed_keys(keys))
    return grouped.agg(F.max(F.struct(*order_by)).alias("_greatest")).select(
        *keys, "_greatest.*"
    )


def greatest_per_key_sorted(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute ``greatest_per_key``, range-partitioned and sorted by the first key, in a single shuffle.

    Sorted rows compress much better. One pass counts rows per value of the first key, whose cardinality should be
    bounded by the calendar, and samples full keys. The counts set the range boundaries, and hot keys detected in
    the sample are pre-aggregated. Neither affects the result.
    """
    rows = rows.select(*keys, *order_by)
    sampled_key = when(
        rand(seed=1) < _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, F.struct(*keys)
    )
    counts = checkpoint(rows.groupBy(keys[0], sampled_key.alias("_sampled")).count())
    is_hot = col("_sampled").isNotNull() & (col("count") >= _SAMPLES_PER_HOT_KEY)
    total, num_hot_keys = counts.agg(F.sum("count"), count_if(is_hot)).first()
    if num_hot_keys:
        hot_keys = counts.filter(is_hot).select("_sampled.*")
        pre_aggregated = greatest_per_key(
            rows_with_keys(rows, hot_keys), keys, order_by
        )
        rows = reduce(
            DataFrame.union, rows_without_keys(rows, hot_keys), pre_aggregated
        )
    partitioned = _range_partition_by_counts(rows, keys, counts, total or 1)
    descending_order = [desc_nulls_last(name) for name in order_by]
    return top_n_per_key(
        partitioned, [*keys, "_range"], descending_order, 1, "_place"
    ).select(rows.columns)


def _range_partition_by_counts(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame, total: int
) -> DataFrame:
    """Repartition into evenly sized ranges (``_range``) of the first key, using its precomputed ``counts``.

    This avoids the extra scan that ``repartitionByRange`` needs. Rows of a value that spans several ranges are
    distributed across them by a hash of all keys.
    """
    num_partitions = min(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total / MIN_RANGE_ROWS)
    )
    sizes = counts.groupBy(keys[0]).agg(F.sum("count").alias("_size"))
    offsets = sizes.withColumn(
        "_start", F.sum("_size").over(Window.orderBy(keys[0])) - col("_size")
    )
    position = coalesce(col("_start") + pmod(xxhash64(*keys), "_size"), lit(0))
    return (
        null_safe_join(rows, offsets.hint("broadcast"), keys[:1], "left")
        .select(
            *rows.columns,
            (position * num_partitions / total).cast("int").alias("_range"),
        )
        .repartitionById(num_partitions, "_range")
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= count)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to one partition. ``order_by`` must have no ties.

    Rows are sorted into range partitions, and each partition offsets its row index by the sizes of those before it.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_rows.withColumn(
        name, partition_offset + col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add per-key aggregates to each row, like a window aggregate but salted to handle skew.

    ``aggregates`` maps each new column name to a function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
    ``rows`` is read twice, so checkpoint it if it is expensive to compute.
    """
    salted = rows.withColumn("_salt", salt)
    partials = salted.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return null_safe_join(salted, totals, [*keys, "_salt"]).drop("_salt")


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order_by: str, value: str, large_groups: bool
) -> DataFrame:
    """Add a 1-based row number per key (``turn``) and the lag (``before``) and lead (``after``) of ``value``.

    ``order_by`` must have no ties within a key. With ``large_groups``, a group need not fit in one task: rows are
    numbered in a single global sort and self-joined on adjacent row numbers.
    """
    if not large_groups:
        window = Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(order_by)
        window_exprs = {
            "turn": F.row_number(),
            "before": lag(value),
            "after": lead(value),
        }
        return rows.withColumns(
            {name: expr.over(window) for name, expr in window_exprs.items()}
        )

    numbered = with_global_row_number(rows, [*keys, order_by], "_number")
    row_number = col("_number")
    group_bounds = {"_first": (F.min, row_number), "_last": (F.max, row_number)}
    output_cols = {
        "turn": row_number - col("_first") + 1,
        "before": when(row_number > col("_first"), col("before")),
        "after": when(row_number < col("_last"), col("after")),
    }
    return (
        with_group_totals(numbered, keys, shiftright(row_number, 16), group_bounds)
        .join(
            numbered.select(row_number + 1, value).toDF("_number", "before"),
            "_number",
            "left",
        )
        .join(
            numbered.select(row_number - 1, value).toDF("_number", "after"),
            "_number",
            "left",
        )
        .withColumns(output_cols)
        .drop("_number", *group_bounds)
    )
