"""Clusters embeddings by cosine similarity, comparing only vectors within the same spherical k-means cell.

See Abbas et al., "SemDeDup" (2023). Plain cell partitioning misses pairs that span a cell boundary. If two vectors on
opposite sides of a boundary are a distance ``d`` apart, one is within ``d / 2`` of it. Each vector therefore also
probes every cell whose boundary is that close, so no pair is missed regardless of centroid placement.

A dense cluster of near-duplicates would still have quadratic cost. Such a cluster gets a single centroid, and vectors
within half the threshold angle of it form its *core*. All pairs in a core match, so they are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.batches import sizes_to_offsets
from gridtally.llm.components import compute_component_minima, find_local_components
from gridtally.llm.frames import apply_arrow_udf, column, limit_batch_bytes
from gridtally.llm.scratch import Store, scratch_tables, materialise
from gridtally.llm.tiles import iter_tiles, assign_tiles
from gridtally.llm.vectors import SEED, bounded_sample, is_valid_vector, to_matrix
from gridtally.operators.relational import with_join_hint

_KMEANS_ITERATIONS = 10
_SAMPLE_ROWS_PER_CELL = 8
_BATCH_ROWS = 1024
_CELL_ASSIGNMENT_TYPE = pa.struct({"home": pa.int64(), "visits": pa.list_(pa.int64())})
# Safety margin for cosine bounds, well above any floating-point rounding error.
_EPSILON = 1e-7


@dataclass(frozen=True)
class _CellIndex:
    """An index with one cell per centroid. A dense cell's core is a separate cell, its id offset by ``len(centroids)``."""

    centroids: np.ndarray
    is_crowded: np.ndarray
    threshold: float

    def assign(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's ``home`` cell and cells to probe (``visits``): all it is in or near, except its own core."""
        margin = math.sqrt(2 - 2 * self.threshold) / 2
        assignments = []
        for start in range(0, len(vectors), _BATCH_ROWS):
            cosines = _cosine_similarities(
                vectors[start : start + _BATCH_ROWS], self.centroids
            )
            nearest = cosines.argmax(axis=1)
            max_cosines = cosines.max(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * self.centroids[nearest] @ self.centroids.T, 0)
            )
            is_near = (
                max_cosines[:, None] - cosines <= margin * centroid_distances + _EPSILON
            )
            in_core = self.is_crowded[nearest] & (
                max_cosines >= _core_cosine_threshold(self.threshold)
            )
            home_cells = nearest + in_core * len(self.centroids)
            probe_mask = np.hstack([is_near, is_near & self.is_crowded])
            probe_mask[in_core, home_cells[in_core]] = False
            offsets = sizes_to_offsets(probe_mask.sum(axis=1)).astype(np.int32)
            probed_cells = pa.ListArray.from_arrays(offsets, np.nonzero(probe_mask)[1])
            assignments.append(
                pa.StructArray.from_arrays(
                    [home_cells, probed_cells], type=_CELL_ASSIGNMENT_TYPE
                )
            )
        return pa.concat_arrays(assignments)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    sample_rows: int = 32_000,
    block_rows: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and, when ``within`` is
    set, they have the same non-null value in that column. A row is kept if its id equals its component id. Vectors that
    are null, zero, or contain a null or non-finite element have no links; others link only to vectors of the same
    dimension. Duplicate rows link to each other and get the same result, and a row with a null id is never kept.
    Centroids are fitted on at most ``sample_rows`` vectors; like ``block_rows``, this affects only performance.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies from -1 to 1")
    limit_batch_bytes(vectors.sparkSession)
    scope = column(within) if within else lit(0)
    vector = column(vector_column)
    digest = struct(
        xxhash64(scope, vector).alias("high"), xxhash64(vector, scope).alias("low")
    )
    dedup_key = when(is_valid_vector(vector) & scope.isNotNull(), digest)
    keyed_df = vectors.select(
        column(id_column).alias("id"),
        dedup_key.alias("key"),
        scope.alias("scope"),
        vector.alias("vector"),
    )

    with scratch_tables(vectors.sparkSession) as store:
        duplicate_groups = keyed_df.filter("key IS NOT NULL").groupBy(
            "key", "scope", "vector"
        )
        distinct_df = duplicate_groups.agg(
            F.min("id").alias("value"), count("*").alias("copies")
        )
        distinct_df = store(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        links_df = store(
            _find_similarity_links(
                distinct_df,
                _fit_cells(distinct_df, threshold, sample_rows, block_rows),
                block_rows,
                store,
            )
        )
        edges_df = links_df.filter("node != other").select("node", "other")
        components_df = compute_component_minima(
            distinct_df.drop("scope", "vector"), edges_df, store
        )
        components_df = components_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        clusters_df = materialise(
            components_df.selectExpr(
                "key", "least", "coalesce(links, 0) + copies - 1 AS n_links"
            )
        )

    component_id = coalesce("least", "id")
    return keyed_df.join(clusters_df, "key", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def fit_spherical_kmeans(
    sample: np.ndarray, num_cells: int, max_cosine: float = math.inf
) -> np.ndarray:
    """Fit unit-length centroids to ``sample`` by cosine similarity. An empty cell keeps its previous centroid.

    An initial centroid is dropped if its cosine with an earlier one exceeds ``max_cosine``, so near-duplicates share a cell.
    """
    sample = _l2_normalise(sample)
    centroids = sample[
        np.random.default_rng(SEED).choice(len(sample), num_cells, replace=False)
    ]
    centroids = centroids[
        [
            not (centroids[:i] @ centroid > max_cosine).any()
            for i, centroid in enumerate(centroids)
        ]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids), sample)
        centroids = _l2_normalise(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _find_similarity_links(
    distinct_df: DataFrame, cell_index: _CellIndex, block_rows: int, store: Store
) -> DataFrame:
    """Return (``node``, ``other``) edges within each component. Summing ``links`` by node gives its link count."""

    def bucket_key(cell_column: str) -> Column:
        return xxhash64("scope", size("vector"), cell_column).alias("bucket")

    assigned_df = store(
        distinct_df.withColumn(
            "cells", apply_arrow_udf(cell_index.assign, _CELL_ASSIGNMENT_TYPE, "vector")
        )
    )
    exploded_df = assigned_df.select(
        "*", posexplode(array_prepend("cells.visits", col("cells.home")))
    )
    is_member = col("pos") == 0
    membership_columns = [
        is_member.alias("is_member"),
        "cells.home",
        when(is_member, col("cells.visits")).alias("visits"),
    ]
    blocks_df = assign_tiles(
        exploded_df.select(
            bucket_key("col"), *membership_columns, "node", "copies", "vector"
        ),
        block_rows,
        store,
    )
    links_df = blocks_df.mapInArrow(
        partial(_compare_blocks, cell_index.threshold),
        "node long, other long, links long",
    )
    if not cell_index.is_crowded.any():
        return links_df

    core_members_df = assigned_df.filter(
        col("cells.home") >= len(cell_index.centroids)
    ).withColumn("bucket", bucket_key("cells.home"))
    cores_df = store(
        core_members_df.groupBy("bucket").agg(
            F.min("node").alias("other"), F.sum("copies").alias("rows")
        )
    )
    return links_df.union(
        core_members_df.join(with_join_hint(cores_df), "bucket").selectExpr(
            "node", "other", "rows - copies"
        )
    )


def _fit_cells(
    distinct_df: DataFrame, threshold: float, sample_rows: int, block_rows: int
) -> _CellIndex:
    """Fit cells to vectors of the most common dimension. A cell is dense if its core would exceed the block size."""
    scope_counts_df = distinct_df.groupBy(
        "scope", size("vector").alias("width")
    ).count()
    dim_counts_df = scope_counts_df.groupBy("width").agg(
        F.sum("count").alias("rows"), F.max("count").alias("largest_scope")
    )
    if not (dim_stats := dim_counts_df.orderBy(desc("rows"), "width").first()):
        return _CellIndex(np.ones((1, 1)), np.zeros(1, bool), threshold)
    same_dim_df = distinct_df.filter(size("vector") == dim_stats.width).select(
        "node", "vector"
    )
    sample = _l2_normalise(
        to_matrix(bounded_sample(same_dim_df, dim_stats.rows, sample_rows)["vector"])
    )
    num_cells = min(
        math.sqrt(dim_stats.largest_scope) / 2, len(sample) / _SAMPLE_ROWS_PER_CELL
    )
    centroids = fit_spherical_kmeans(sample, math.ceil(num_cells), threshold)
    home_cells = _find_nearest_centroids(sample, centroids)
    in_core = np.vecdot(sample, centroids[home_cells]) >= _core_cosine_threshold(
        threshold
    )
    core_size_threshold = max(
        block_rows * len(sample) / dim_stats.rows, _SAMPLE_ROWS_PER_CELL
    )
    return _CellIndex(
        centroids,
        np.bincount(home_cells, in_core, len(centroids)) > core_size_threshold,
        threshold,
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, math.ceil(len(vectors) / _BATCH_ROWS))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _core_cosine_threshold(threshold: float) -> float:
    """Return the cosine of slightly less than half the threshold angle."""
    return math.sqrt((1 + threshold) / 2) + _EPSILON


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Cosines are unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(vectors: pa.Array, centroids: np.ndarray) -> np.ndarray:
    """Return each vector's cosine similarity to each centroid, treating the shorter of the two as zero-padded."""
    dims = vectors.value_lengths().to_numpy()
    cosines = np.empty((len(vectors), len(centroids)))
    for dim in np.unique(dims):
        unit_vectors = _l2_normalise(to_matrix(vectors.filter(dims == dim)))
        cosines[dims == dim] = (
            unit_vectors[:, : centroids.shape[1]] @ centroids[:, :dim].T
        )
    return cosines


def _compare_blocks(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the local component root and the number of linked rows for each linked vector in a block."""
    for probes, members in iter_tiles(batches):
        left, right = (
            _rescale_rows(to_matrix(side["vector"])) for side in (probes, members)
        )
        cosines = (
            left
            @ right.T
            / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        )
        probe_idx, member_idx = np.nonzero(
            (cosines >= threshold) & _canonical_pair_mask(probes, members)
        )
        endpoints = (
            probes["node"].to_numpy()[probe_idx],
            members["node"].to_numpy()[member_idx],
        )
        link_increments = (
            members["copies"].to_numpy()[member_idx],
            probes["copies"].to_numpy()[probe_idx],
        )
        nodes, roots = find_local_components(*endpoints)
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            link_counts,
            np.searchsorted(nodes, np.concatenate(endpoints)),
            np.concatenate(link_increments),
        )
        yield pa.record_batch({"node": nodes, "other": roots, "links": link_counts})


def _canonical_pair_mask(probes: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
    """Return a mask that deduplicates pairs probing each other's cells, keeping the one whose probe has the lower node id."""
    home_cells, home_idx = np.unique(probes["home"].to_numpy(), return_inverse=True)
    probed_cells = members["visits"].flatten().to_numpy()
    member_idx = np.repeat(np.arange(len(members)), members["visits"].value_lengths())
    is_probe_home = np.isin(probed_cells, home_cells)
    has_reverse_probe = np.zeros((len(home_cells), len(members)), bool)
    has_reverse_probe[
        np.searchsorted(home_cells, probed_cells[is_probe_home]),
        member_idx[is_probe_home],
    ] = True
    return ~has_reverse_probe[home_idx] | np.less.outer(
        probes["node"].to_numpy(), members["node"].to_numpy()
    )
