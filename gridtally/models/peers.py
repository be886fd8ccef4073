"""Approximate nearest-neighbour search over respondents' fuel mixes, without a cross join.

Mixes are sorted along a Z-order curve, which tends to keep similar vectors adjacent, and are packed into
fixed-size leaf boxes. A respondent's initial peers are the nearest ones in its own box. In dense regions,
these are already within the tolerance.

The remaining respondents traverse a bounding-box tree, with one join per level. A box is pruned unless it could
contain a peer that beats the respondent's current worst by more than the tolerance. The number of boxes searched
is never capped, so the tolerance holds for any data, and a tolerance of 0 gives exact results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    get,
    inline,
    lit,
    sqrt,
    struct,
    transform,
)

from gridtally.functions.arrays import map_arrays, total
from gridtally.functions.fuels import FAMILIES
from gridtally.models.mixes import sum_by_fuel_family
from gridtally.operators.relational import (
    BROADCAST_LIMIT_BYTES,
    top_n_per_key,
    with_global_row_number,
)
from gridtally.session import checkpoint

_DIMENSIONS = range(len(FAMILIES))
_BITS_PER_DIMENSION = 6
_BYTES_PER_BOUNDING_BOX = 256
# Maximum number of queries a task processes at a time, however many target the same box.
_QUERY_BATCH_SIZE = 4096
_HITS_TYPE = (
    "struct<visitor: array<int>, member: array<int>, similarity: array<double>>"
)
_NO_PEER_SIMILARITY = -1.0


def similar_respondents(
    readings: DataFrame, count: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each respondent's top ``count`` peers by cosine ``similarity`` of their all-time fuel mixes.

    Similarities are exact. At each rank (``place``), the true peer is at most ``tolerance`` more similar.
    """
    mixes = sum_by_fuel_family(readings, ["respondent_code"]).withColumnRenamed(
        "respondent_code", "code"
    )
    return nearest_mixes(mixes, count, tolerance).withColumnRenamed(
        "code", "respondent_code"
    )


def nearest_mixes(
    mixes: DataFrame, count: int, tolerance: float, box_size: int = 512
) -> DataFrame:
    """Find the nearest neighbours of ``sums`` vectors keyed by a unique ``code``. ``box_size`` is the tree fan-out."""
    points = _with_curve_position(mixes)
    leaves = _pack_into_boxes(points, box_size).hint("merge")
    own_box_id = _position_bucket(box_size)

    def find_candidates(queries: DataFrame) -> DataFrame:
        # Request one extra neighbour, because a mix may match itself.
        matches = _search_boxes(
            queries, leaves, ["mix"], partial(_select_nearest_members, count=count + 1)
        )
        pairs = matches.select(
            "code", col("member.code").alias("peer_code"), "similarity"
        )
        return pairs.filter(col("peer_code") != col("code"))

    peers = _top_k_peers(
        find_candidates(
            points.withColumns({"worst": lit(_NO_PEER_SIMILARITY), "box": own_box_id})
        ),
        count,
    )
    levels = _build_tree_levels(points, box_size)
    if not levels:
        return peers

    peers = checkpoint(peers)
    kth_similarities = peers.filter(col("place") == count).select(
        "code", col("similarity").alias("worst")
    )
    frontier = (
        points.join(kth_similarities.hint("merge"), "code", "left")
        .fillna(_NO_PEER_SIMILARITY, ["worst"])
        .filter(col("worst") + tolerance < 1)
        .withColumn("box", lit(0))
    )
    for boxes in reversed(levels):
        box_hits = _search_boxes(
            frontier,
            boxes,
            ["low", "high"],
            partial(_select_candidate_boxes, tolerance=tolerance),
        )
        frontier = box_hits.select(
            *points.columns, "worst", col("member.position").alias("box")
        )
    closer_peers = find_candidates(frontier.filter(col("box") != own_box_id))
    return _top_k_peers(closer_peers.unionByName(peers.drop("place")), count)


def _with_curve_position(mixes: DataFrame) -> DataFrame:
    """Return each L2-normalized ``mix`` with its 0-based ``position`` on the Z-order curve."""
    norm = sqrt(total(transform("sums", lambda amount: amount * amount)))
    cells = transform(
        "mix", lambda share: (share * (2**_BITS_PER_DIMENSION - 1)).cast("bigint")
    )
    z_order_expr = " | ".join(
        f"((cells[{dimension}] >> {bit} & 1) << {bit * len(FAMILIES) + dimension})"
        for bit in range(_BITS_PER_DIMENSION)
        for dimension in _DIMENSIONS
    )
    encoded = (
        mixes.withColumn("length", norm)
        .select(
            "code",
            transform("sums", lambda amount: amount / col("length")).alias("mix"),
        )
        .withColumn("cells", cells)
        .select("code", "mix", expr(z_order_expr).alias("z"))
    )
    return with_global_row_number(encoded, ["z", "code"]).select(
        "code", "mix", (col("position") - 1).alias("position")
    )


def _position_bucket(bucket_size: int) -> Column:
    """Return the row's bucket index, where each bucket spans ``bucket_size`` consecutive positions."""
    return expr(f"position div {bucket_size}")


def _pack_into_boxes(df: DataFrame, box_size: int) -> DataFrame:
    """Return one row per ``box``, with up to ``box_size`` consecutive rows collected into ``members``."""
    return df.groupBy(_position_bucket(box_size).alias("box")).agg(
        collect_list(struct(*df.columns)).alias("members")
    )


def _build_tree_levels(points: DataFrame, box_size: int) -> list[DataFrame]:
    """Build the internal tree levels up to a single root. Each member is a box bounded by ``low`` and ``high``."""
    bounds = points.select(
        "position", col("mix").alias("low"), col("mix").alias("high")
    )
    levels, node_count = [], points.count()
    while node_count > box_size:
        node_count = math.ceil(node_count / box_size)
        bounds = checkpoint(
            bounds.groupBy(_position_bucket(box_size).alias("position")).agg(
                array(*[F.min(col("low")[index]) for index in _DIMENSIONS]).alias(
                    "low"
                ),
                array(*[F.max(col("high")[index]) for index in _DIMENSIONS]).alias(
                    "high"
                ),
            )
        )
        can_broadcast = node_count * _BYTES_PER_BOUNDING_BOX <= BROADCAST_LIMIT_BYTES
        levels.append(
            _pack_into_boxes(bounds, box_size).hint(
                "broadcast" if can_broadcast else "merge"
            )
        )
    return levels


def _search_boxes(
    queries: DataFrame,
    boxes: DataFrame,
    vector_fields: Sequence[str],
    selector: Callable,
) -> DataFrame:
    """Pair each query with every ``member`` of its ``box`` that ``selector`` picks based on ``vector_fields``."""
    batches = queries.groupBy("box", _position_bucket(_QUERY_BATCH_SIZE)).agg(
        collect_list(struct(*queries.columns)).alias("visitors")
    )

    def search_batch(
        worst: np.ndarray, *flattened: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        similarities, hit_mask = selector(
            worst[:, None], *[values.reshape(-1, len(FAMILIES)) for values in flattened]
        )
        return *np.array(hit_mask.nonzero(), np.int32), similarities[hit_mask]

    matrices = [
        flatten("visitors.mix"),
        *[flatten(f"members.{name}") for name in vector_fields],
    ]
    return (
        batches.join(boxes, "box")
        .withColumn(
            "hits",
            map_arrays(search_batch, _HITS_TYPE, col("visitors.worst"), *matrices),
        )
        .select(
            "visitors",
            "members",
            inline(arrays_zip("hits.visitor", "hits.member", "hits.similarity")),
        )
        .withColumns(
            {"visitor": get("visitors", "visitor"), "member": get("members", "member")}
        )
        .select("visitor.*", "member", "similarity")
    )


def _select_nearest_members(
    worst: np.ndarray, mixes: np.ndarray, members: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cosine similarity matrix and a mask of each mix's top ``count`` members that exceed ``worst``."""
    similarities = np.minimum(mixes @ members.T, 1.0)
    top_k_indices = np.argpartition(
        -similarities, min(count, len(members)) - 1, axis=1
    )[:, :count]
    is_top_k = np.zeros(similarities.shape, bool)
    np.put_along_axis(is_top_k, top_k_indices, True, axis=1)
    return similarities, is_top_k & (similarities > worst)


def _select_candidate_boxes(
    worst: np.ndarray,
    mixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an upper bound on cosine similarity for each mix and box, and a mask of the boxes to search."""
    squared_distances = np.zeros((len(mixes), len(low)))
    for index in _DIMENSIONS:
        shares = mixes[:, [index]]
        squared_distances += (shares - shares.clip(low[:, index], high[:, index])) ** 2
    # For unit vectors, cosine similarity is 1 minus half the squared distance.
    upper_bounds = 1 - squared_distances / 2
    return upper_bounds, upper_bounds > worst + tolerance


def _top_k_peers(candidates: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_key(
        candidates, ["code"], [desc("similarity"), "peer_code"], count
    )
    return ranked.select("code", "place", "peer_code", "similarity")
