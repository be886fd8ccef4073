"""Partitions the rows of each bucket into bounded-size tiles for pairwise comparison.

A bucket has *members* (indexed rows) and *probes* (rows to match against them). Both sides of a large bucket are split
into bands, and each pair of bands forms one tile, so every probe is compared with every member exactly once and a
skewed bucket is spread over many tasks. Pairs are only materialised as arrays within a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gridtally.llm.batches import find_run_boundaries, rebatch_by_key
from gridtally.llm.scratch import Store

TILE_KEY = ("bucket", "tile")


def assign_tiles(df: DataFrame, band_rows: int, store: Store) -> DataFrame:
    """Assign rows with a ``bucket``, a unique ``node`` and an ``is_member`` flag to tiles, each sorted probes first.

    A band has about ``band_rows`` rows. Buckets without both members and probes are dropped. ``df`` is read twice.
    """
    is_member = col("is_member")
    band_counts_df = df.groupBy("bucket").agg(
        ceil(count_if(is_member) / band_rows).alias("member_bands"),
        ceil(count_if(~is_member) / band_rows).alias("visitor_bands"),
    )
    member_bands = col("member_bands")
    probe_bands = col("visitor_bands")
    band_id = pmod(
        xxhash64("node"), when(is_member, member_bands).otherwise(probe_bands)
    )
    tile_ids = when(
        is_member, sequence(band_id * probe_bands, (band_id + 1) * probe_bands - 1)
    ).otherwise(sequence(band_id, member_bands * probe_bands - 1, probe_bands))
    tiled_df = df.join(
        store(band_counts_df.filter((member_bands > 0) & (probe_bands > 0))), "bucket"
    )
    tiled_df = tiled_df.select(*df.columns, explode(tile_ids).alias("tile"))
    return tiled_df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "is_member")


def iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield ``(probes, members)`` for each tile that has both, given one partition of ``assign_tiles`` output."""
    for tiles in rebatch_by_key(batches, TILE_KEY, 1024):
        for start, end in pairwise(
            find_run_boundaries(*[tiles[key].to_numpy() for key in TILE_KEY])
        ):
            first_member = start + tiles["is_member"][start:end].false_count
            if start < first_member < end:
                yield tiles[start:first_member], tiles[first_member:end]
