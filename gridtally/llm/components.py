"""Connected components of an edge list, computed by randomised contraction.

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This removes a
constant fraction of the nodes regardless of topology, so even a long chain takes O(log n) iterations. See Bögeholz,
Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from gridtally.llm.scratch import Store

# Contraction stops once at most this many edges remain. A single task then labels the remaining graph.
LINKS_PER_TASK = 500_000


def compute_component_minima(
    nodes: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Add ``least`` to ``nodes`` (``node``, ``value``): the minimum value per component of ``links`` (``node``, ``other``)."""
    labelled = store(
        nodes.select("node", "value").join(
            _label_components(store(links), store), "node"
        )
    )
    component_minima = store(
        labelled.groupBy("label").agg(F.min("value").alias("least"))
    )
    node_minima = labelled.join(component_minima, "label").select("node", "least")
    return nodes.join(node_minima, "node", "left").withColumn(
        "least", coalesce("least", "value")
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and, for each, the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges.compress(edges[0] != edges[1], axis=1)
    return nodes, nodes[parent]


def _label_components(links: DataFrame, store: Store, depth: int = 0) -> DataFrame:
    """Assign each node in ``links`` a ``label`` that uniquely identifies its connected component."""
    if links.count() <= LINKS_PER_TASK:
        return links.coalesce(1).mapInArrow(
            _label_remaining_components, "node long, label long"
        )

    def hash_priority(col_name: str) -> Column:
        return struct(
            xxhash64(lit(depth), col_name).alias("draw"), col(col_name).alias("id")
        )

    endpoints = links.select(
        least(hash_priority("node"), hash_priority("other")).alias("best"),
        explode(array("node", "other")),
    )
    leaders = store(
        endpoints.groupBy(col("col").alias("node")).agg(
            F.min("best")["id"].alias("leader")
        )
    )
    half_contracted = links.join(leaders, "node").selectExpr(
        "other AS node", "leader AS other"
    )
    contracted = half_contracted.join(leaders, "node").filter("leader != other")
    contracted = contracted.selectExpr(
        "least(leader, other) AS node", "greatest(leader, other) AS other"
    ).distinct()
    leader_labels = _label_components(
        store(contracted), store, depth + 1
    ).withColumnRenamed("node", "leader")
    return store(
        leaders.join(leader_labels, "leader", "left").select(
            "node", coalesce("label", "leader").alias("label")
        )
    )


def _label_remaining_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.concat_batches(batches)
        nodes, labels = find_local_components(
            links["node"].to_numpy(), links["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "label": labels})
