"""Clusters near-duplicate documents by SimHash, using multi-index hashing to find all similar fingerprints.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in one of their ``m`` segments. Each
distinct fingerprint is therefore indexed in one table per segment. Candidates are found by probing the small Hamming
ball around each segment, then verified against the full distance, with no false negatives. See Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from gridtally.llm.batches import (
    expand_ranges,
    find_run_boundaries,
    chunk_texts,
    rebatch_by_key,
)
from gridtally.llm.components import compute_component_minima, find_local_components
from gridtally.llm.frames import (
    apply_arrow_udf,
    column,
    limit_batch_bytes,
    unpack_row,
    to_utf8_bytes,
    pack_row,
)
from gridtally.llm.scratch import Store, scratch_tables, materialise
from gridtally.llm.tiles import TILE_KEY, assign_tiles
from gridtally.llm.words import WordBuffer
from gridtally.operators.relational import top_n_per_key

BAND_ROWS = 256

_BITS = 64
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a signed long) and ``component_id``, the minimum id in its cluster.

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``. A text shorter than
    ``shingle_words`` is a single shingle. Null and empty texts have fingerprint zero and are clustered like any other.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if all ids in the cluster are.
    """
    fingerprints_df = _materialise_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    clusters_df = fingerprints_df.join(
        _find_components(fingerprints_df, max_distance).drop("value"), "node"
    )
    return clusters_df.select("value.id", "node", "least.id").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each ``cluster_by_simhash`` cluster, with all its columns.

    Ties on id are broken by a hash of the text. If rows share both id and text, exactly one is kept.
    """
    clusters_df = _find_components(
        _materialise_fingerprints(documents, shingle_words, id_column, text_column),
        max_distance,
    )
    # The join and the window share one shuffle only if their keys are plain columns.
    join_keys = {"owner": xxhash64("value.id"), "content": col("value.content")}
    canonical_keys_df = (
        clusters_df.filter(col("value") == col("least"))
        .withColumns(join_keys)
        .select(*join_keys)
    )
    keyed_df = documents.select(
        pack_row(), _document_sort_key(id_column, text_column)
    ).withColumns(join_keys)
    canonical_df = keyed_df.join(canonical_keys_df, list(join_keys), "left_semi")
    return unpack_row(
        top_n_per_key(
            canonical_df, list(join_keys), [xxhash64(col("row").cast("string"))], 1
        )
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, store: Store
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints (``node``).

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    num_segments = max(max_distance // 2 + 1, 2)
    index_buckets, probe_buckets = [], []
    for table_id, (low, high) in enumerate(
        pairwise(_BITS * index // num_segments for index in range(num_segments + 1))
    ):
        bucket = shiftrightunsigned("node", low).bitwiseAND(2 ** (high - low) - 1) + (
            table_id << 32
        )
        index_buckets.append(bucket)
        probe_buckets.append(
            _lower_hamming_ball(bucket, high - low, max_distance // num_segments)
        )

    def explode_buckets(buckets: Column, is_member: bool) -> DataFrame:
        return fingerprints.select(
            "node", explode(buckets).alias("bucket"), lit(is_member).alias("is_member")
        )

    bucketed_df = explode_buckets(array(*index_buckets), True).union(
        explode_buckets(concat(*probe_buckets), False)
    )
    return assign_tiles(bucketed_df, BAND_ROWS, store).mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node long, other long"
    )


def _materialise_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    limit_batch_bytes(documents.sparkSession)
    fingerprint = apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words),
        pa.int64(),
        to_utf8_bytes(text_column),
    )
    return materialise(
        documents.select(
            _document_sort_key(id_column, text_column), fingerprint.alias("node")
        )
    )


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum document key of each distinct fingerprint (``value``) and of its component (``least``).

    The fingerprint itself is in ``node``.
    """
    with scratch_tables(fingerprints.sparkSession) as store:
        distinct_df = store(
            fingerprints.groupBy("node").agg(F.min("value").alias("value"))
        )
        return materialise(
            compute_component_minima(
                distinct_df, find_hamming_links(distinct_df, max_distance, store), store
            )
        )


def _document_sort_key(id_column: str, text_column: str) -> Column:
    """Build a sort key that orders documents by id, nulls last, and breaks ties by content hash."""
    doc_id = column(id_column)
    content_hash = xxhash64(column(text_column))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    ).alias("value")


def _lower_hamming_ball(bucket: Column, width: int, radius: int) -> Column:
    """Return the buckets within ``radius`` bits of ``bucket`` that are less than or equal to it.

    Greater buckets are skipped because their own probes cover this one.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]
    neighbours = transform(lit(flip_masks), lambda mask: bucket.bitwiseXOR(mask))
    return F.filter(neighbours, lambda neighbour: neighbour <= bucket)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash as the bitwise majority of its shingle hashes. Only ASCII letters are lowercased."""
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for chunk in chunk_texts(texts):
        words = WordBuffer(
            pa.array(
                [text.lower() for text in texts[chunk].to_pylist()], pa.large_binary()
            )
        )
        shingle_counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        text_idx, shingle_starts = expand_ranges(words.bounds[:-1], shingle_counts)
        hashes = words.hashes(
            shingle_starts, np.minimum(words.counts, shingle_words)[text_idx]
        )
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_idx * 256 + byte_values, minlength=len(shingle_counts) * 256
            ).reshape(-1, 256)
            fingerprints[chunk, byte_idx] = np.packbits(
                2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None]
            )
    return pa.array(fingerprints.view(np.int64).ravel())


def _verify_candidate_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check full Hamming distances for each batch of tiles, and emit one edge per fingerprint to its local root."""
    for tiles in rebatch_by_key(batches, TILE_KEY, 16 * BAND_ROWS):
        fingerprints = tiles["node"].to_numpy()
        is_member = tiles["is_member"].to_numpy(zero_copy_only=False)
        bounds = find_run_boundaries(*[tiles[key].to_numpy() for key in TILE_KEY])
        member_counts = np.add.reduceat(is_member, bounds[:-1])
        tile_idx, probe_rows = expand_ranges(
            bounds[:-1], np.diff(bounds) - member_counts
        )
        probe_idx, member_rows = expand_ranges(
            (bounds[1:] - member_counts)[tile_idx], member_counts[tile_idx]
        )
        left = fingerprints[probe_rows[probe_idx]]
        right = fingerprints[member_rows]
        is_close = (left != right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        nodes, roots = find_local_components(left[is_close], right[is_close])
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
