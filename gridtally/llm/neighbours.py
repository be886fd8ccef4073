"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Indexed rows and queries are range-partitioned and sorted together along each curve. A query's candidates come from the
ranges within a window around its position on any curve; they are merged and ranked by exact distance. See Zhang, Li and
Jestes, "Efficient parallel kNN joins for large data in MapReduce" (2012).

The window size is calibrated on a sample of queries to reach the target recall. Clustered embeddings need only narrow
windows. Uniformly distributed high-dimensional vectors need windows so wide that the search costs as much as brute
force, as it does with any index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from gridtally.llm.batches import expand_ranges, sizes_to_offsets, find_run_boundaries
from gridtally.llm.frames import apply_arrow_udf, column, limit_batch_bytes
from gridtally.llm.hilbert import HilbertCurve
from gridtally.llm.scratch import Store, scratch_tables, materialise
from gridtally.llm.tiles import iter_tiles, assign_tiles
from gridtally.llm.vectors import SEED, bounded_sample, to_matrix, is_usable_vector
from gridtally.operators.relational import top_n_per_key

_PAIR_BATCH_SIZE = 8192


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    curves: int = 4,
    num_axes: int = 8,
    rows_per_range: int = 1024,
    vector_sample_size: int = 10_000,
    query_sample_size: int = 128,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), the neighbour's id and ``score``, the exact Euclidean distance in double
    precision. Ties are broken by the smaller id. A query never matches its own id, and matches all others if there are
    fewer than ``k``. The result is empty if there are no vectors or no queries.

    All valid rows are indexed; sampling is used only to fit the curves (``vector_sample_size``) and calibrate the
    window (``query_sample_size``). Rows are excluded if their id is null or their vector is null, zero, of an
    unexpected length, or has a null or non-finite component. Matches are deduplicated by id, keeping the minimum
    distance.
    """
    if min(k, curves, num_axes, rows_per_range) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "counts must be positive, and the recall above 0 and at most 1"
        )
    limit_batch_bytes(vectors.sparkSession)
    is_valid = is_usable_vector(vectors, vector_column) & column(id_column).isNotNull()

    def to_points(df: DataFrame, is_member: bool) -> DataFrame:
        columns = [column(id_column).alias("id"), column(vector_column).alias("vector")]
        return df.filter(is_valid).select(*columns, lit(is_member).alias("is_member"))

    with scratch_tables(vectors.sparkSession) as store:
        points = to_points(vectors, True).union(to_points(queries, False)).distinct()
        points = store(points.withColumn("node", monotonically_increasing_id()))
        num_indexed, num_queries = points.agg(
            count_if("is_member"), count_if(~col("is_member"))
        ).first()
        if not (num_indexed and num_queries):
            empty_df = (
                to_points(vectors, True)
                .limit(0)
                .selectExpr("id AS query_id", "id", "0D AS score")
            )
            return _rank_top_k(empty_df, k).withColumnRenamed("id", id_column)

        sample = to_matrix(
            bounded_sample(points.filter("is_member"), num_indexed, vector_sample_size)[
                "vector"
            ]
        )
        rng = np.random.default_rng(SEED)
        positions = _compute_curve_positions(
            points,
            [HilbertCurve.fit(sample, num_axes, rng) for _ in range(curves)],
            num_indexed,
            store,
        )
        query_sample = bounded_sample(
            points.filter("NOT is_member"), num_queries, query_sample_size
        )
        radius = (
            k + 1 + _estimate_search_radius(points, positions, query_sample, k, recall)
        )

        bucketed_df = store(
            _assign_ranges(points, positions, radius, rows_per_range, num_indexed)
        )
        tiled_df = assign_tiles(
            bucketed_df.select(*points.columns, explode("buckets").alias("bucket")),
            rows_per_range,
            store,
        )
        candidates = tiled_df.mapInArrow(
            partial(_search_tiles, k), _match_schema(points)
        )
        return materialise(_rank_top_k(candidates, k)).withColumnRenamed(
            "id", id_column
        )


def _compute_curve_positions(
    points: DataFrame, curves: Sequence[HilbertCurve], num_indexed: int, store: Store
) -> DataFrame:
    """Compute each point's position (``place``) on each ``curve``: the number of indexed rows that precede it.

    Queries sort before indexed rows with the same key, so a query with many duplicates is adjacent to the smallest ids.
    """
    keys = apply_arrow_udf(
        partial(_compute_curve_keys, curves), pa.list_(pa.int64()), "vector"
    )
    keyed_df = points.select(
        "node", "is_member", "id", posexplode(keys).alias("curve", "key")
    )
    sort_keys = ("curve", "key", "is_member", "id", "node")
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.select(
        "node", "is_member", "curve", spark_partition_id().alias("part")
    )
    counts_df = store(
        sorted_df.mapInArrow(
            _count_preceding_members,
            "node long, is_member boolean, curve int, part int, before long",
        )
    )
    partition_sizes = dict(
        counts_df.groupBy("part").agg(count_if("is_member")).collect()
    )
    offsets = sizes_to_offsets(
        [
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes))
        ]
    )
    partition_offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[part]"
    )
    return counts_df.select(
        "node",
        "curve",
        (partition_offset + expr(f"before - curve * {num_indexed}L")).alias("place"),
    )


def _estimate_search_radius(
    points: DataFrame,
    positions: DataFrame,
    query_sample: pa.RecordBatch,
    k: int,
    recall: float,
) -> int:
    """Estimate the radius, in rows, that covers ``recall`` of the sample's true neighbours on at least one curve."""
    exact_matches = points.filter("is_member").mapInArrow(
        partial(_search_brute_force, query_sample, k), _match_schema(points)
    )
    pairs = (
        top_n_per_key(exact_matches, ["query_node"], ["score", "id"], k)
        .select("query_node", "node")
        .collect()
    )
    if not pairs:
        return 0
    nodes_sql = ", ".join(
        f"{node}L" for node in {node for pair in pairs for node in pair}
    )
    curve_positions = sort_array(collect_list(struct("curve", "place")))["place"]
    positions_by_node = dict(
        positions.filter(f"node IN ({nodes_sql})")
        .groupBy("node")
        .agg(curve_positions)
        .collect()
    )
    min_radii = [
        np.abs(np.subtract(positions_by_node[query], positions_by_node[node])).min()
        for query, node in pairs
    ]
    return int(np.quantile(min_radii, recall, method="higher"))


def _assign_ranges(
    points: DataFrame,
    positions: DataFrame,
    radius: int,
    rows_per_range: int,
    num_indexed: int,
) -> DataFrame:
    """Assign each indexed row to one range per curve, and each query to all ranges that overlap its search windows."""
    point_radius = when(col("is_member"), 0).otherwise(radius)

    def get_bucket_ids(entry: Column) -> Column:
        first = greatest(entry.place - point_radius, lit(0))
        last = least(entry.place + point_radius, lit(num_indexed - 1))
        curve_offset = entry.curve.cast("long") * (num_indexed // rows_per_range + 1)
        return sequence(
            curve_offset + floor(first / rows_per_range),
            curve_offset + floor(last / rows_per_range),
        )

    entries = positions.groupBy("node").agg(
        collect_list(struct("curve", "place")).alias("entries")
    )
    return (
        points.join(entries, "node")
        .withColumn("buckets", flatten(transform("entries", get_bucket_ids)))
        .drop("entries")
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("query_id", "id").agg(
        F.min("score").alias("score")
    )
    return top_n_per_key(
        deduplicated_df, ["query_id"], ["score", "id"], k, "rank"
    ).select("query_id", "rank", "id", "score")


def _match_schema(points: DataFrame) -> str:
    id_type = points.schema["id"].dataType.simpleString()
    return f"query_node long, query_id {id_type}, node long, id {id_type}, score double"


def _compute_curve_keys(curves: Sequence[HilbertCurve], vectors: pa.Array) -> pa.Array:
    matrix = to_matrix(vectors)
    keys = np.stack([curve.keys(matrix) for curve in curves], axis=1).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(keys) + 1, len(curves), np.int32), keys
    )


def _count_preceding_members(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        preceding_counts = running_total + sizes_to_offsets(
            batch["is_member"].to_numpy(zero_copy_only=False)
        )
        running_total = preceding_counts[-1]
        yield batch.append_column("before", pa.array(preceding_counts[:-1]))


def _search_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, members in iter_tiles(batches):
        yield _find_k_nearest(queries, members, k)


def _search_brute_force(
    queries: pa.RecordBatch, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in batches:
        yield _find_k_nearest(queries, members, k)


def _find_k_nearest(
    queries: pa.RecordBatch, members: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest members: prefilter with a matrix product, then rerank by exact distance."""
    members = members.sort_by("id")
    query_matrix = to_matrix(queries["vector"])
    member_matrix = to_matrix(members["vector"])
    ids_differ = np.not_equal.outer(
        *(batch["id"].to_numpy(zero_copy_only=False) for batch in (queries, members))
    )
    sq_norm_sums = np.add.outer(
        (query_matrix**2).sum(axis=1), (member_matrix**2).sum(axis=1)
    )
    approx_sq_distances = np.where(
        ids_differ, sq_norm_sums - 2 * query_matrix @ member_matrix.T, np.inf
    )
    kth = min(k, len(member_matrix)) - 1
    cutoff = np.partition(approx_sq_distances, kth, axis=1)[
        :, kth
    ] + 1e-10 * sq_norm_sums.max(axis=1)
    query_idx, member_idx = np.nonzero(
        ids_differ & (approx_sq_distances <= cutoff[:, None])
    )

    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        distances[chunk] = np.sqrt(
            (
                (query_matrix[query_idx[chunk]] - member_matrix[member_idx[chunk]]) ** 2
            ).sum(axis=1)
        )
    top_k = np.lexsort((distances, query_idx))[
        expand_ranges(0, np.diff(find_run_boundaries(query_idx)))[1] < k
    ]
    query_columns = {
        f"query_{name}": queries[name].take(query_idx[top_k]) for name in ("node", "id")
    }
    member_columns = {
        name: members[name].take(member_idx[top_k]) for name in ("node", "id")
    }
    return pa.record_batch(query_columns | member_columns | {"score": distances[top_k]})
